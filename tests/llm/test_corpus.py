"""Corpus operators against brute force, round trips and held-out accuracy, on rows made up here."""

import hashlib
import io
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatline.llm import (decontamination, exact_dedup, line_dedup, mixing, near_dedup, personal_data, sharding,
                          substring_dedup, toxicity, warc)

DOCS = "doc_id long, text string, source string, shard string, score double, key long"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ba", "re", "tí", "mo", "ün", "sk"]) for _ in range(pick.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 300)
    words = base.split()
    near = " ".join(words[:150] + ["changed"] + words[151:])
    texts = [base, base, re.sub("[a-z]", lambda m: m[0].upper(), base), near, None, "", "  ", "x", prose(2, 40), prose(3, 4), prose(4, 4000),
             "intro " + base[200:900] + " outro", "ab" * 700, "one line\nshared line\n\nlast", "shared line\nother", "shared line"]
    out = [(k, t, None if k % 5 == 4 else f"s{k % 3}", "old", 0.5, 1) for k, t in enumerate(texts)]
    return [*out, out[1], (None, "no id", "s1", "old", 0.5, 1), (None, base, "s1", "old", 0.5, 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_exact_copies_match_brute_force(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[(text or "").translate(FOLD)].append(i)
    for options in ({}, {"chunk_bytes": 64}, {"moduli": ((3, 2), (5, 2)), "chunk_bytes": 100}):  # tiny moduli make fingerprints clash
        got = exact_dedup.mark_copies(docs, **options).collect()
        want = Counter((i, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
        assert sum(r.kept for r in got) == len(groups)


def test_chunk_hashes_combine():
    data = np.frombuffer(b"composable fingerprints", np.uint8)
    p, b = exact_dedup.MODULI[0]
    whole, = exact_dedup.chunk_hashes(data, np.array([0, 23]), p, b)
    left, right = exact_dedup.chunk_hashes(data, np.array([0, 9, 23]), p, b)
    assert whole == (left * pow(b, 14, p) + right) % p


def test_repeated_passages_match_brute_force(docs, rows):
    length = 50
    texts = [(t or "").encode() for _, t, *_ in rows]
    seen = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    want = []
    for (i, *_), t in zip(rows, texts):
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        want.append((i, len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    for steps in ((32, 1), (1,)):
        got = substring_dedup.remove_repeated_passages(docs, length, steps=steps).collect()
        assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == Counter(want)


def test_near_copies(docs, rows):
    got = near_dedup.near_classes(docs).collect()
    assert len(got) == len(rows)
    classes = {r.doc_id: r.class_id for r in got if r.doc_id is not None}
    assert classes[0] == classes[1] == classes[2] == classes[3] == 0
    assert classes[4] == classes[5] == classes[6] == 4
    assert len({classes[k] for k in (7, 8, 9, 10, 11, 12)}) == 6
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r.kept for r in got) == len({r.class_id for r in got if r.class_id is not None}) + 1


def test_near_copies_within_a_family_of_templated_texts(spark):
    # All texts share 264 words and resemble each other at 0.78; texts 2k and 2k + 1 share 6 more words, which makes 0.82.
    template = prose(20, 264)
    rows = [(k, f"{template} {' '.join(f'pair{k // 2}x{i}' for i in range(6))} {' '.join(f'own{k}x{i}' for i in range(30))}") for k in range(200)]
    got = near_dedup.near_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {k: k - k % 2 for k in range(200)}


def test_dart_signatures_estimate_weighted_similarity():
    pick = np.random.default_rng(3)
    elements = pick.integers(0, 2 ** 63, 300).astype(np.uint64)
    a, b = pick.uniform(0.2, 3, 300), pick.uniform(0.2, 3, 300)
    ranks = near_dedup.dart_signatures(np.r_[elements, elements], np.array([0, 300, 600]), 4000, np.r_[a, b])
    assert abs((ranks[0] == ranks[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_connected_follows_long_chains(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(100, 101), (7, 7)], "a long, b long"))
    labels = {r.node: r.label for r in near_dedup.connected(links).collect()}
    assert len({labels[k] for k in range(61)}) == 1 and labels[100] == labels[101] != labels[0]


def test_benchmark_passages_match_brute_force(spark, docs, rows):
    words = prose(4, 4000).split()
    items = [(1, " ".join(words[20:45])), (2, "One, LINE"), (3, None), (4, "!!"), (10, " ".join(words[30:41]) + "?")]
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    by_text = {(r.doc_id, r.n_words): r for r in found}
    long = by_text[10, 4000]
    assert (long.n_hit, long["items"]) == (25, ["1", "10"])
    text = rows[10][1]
    assert [WORD.findall(text[s.start:s.end].translate(FOLD)) for s in long.spans] == [words[20:45]]
    assert by_text[13, 5].n_hit == 2 and by_text[14, 3].n_hit == 0 and len(found) == len(rows)
    kept = decontamination.drop_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == docs.columns and kept.count() == len(rows) - 2


def test_source_mix_reaches_targets(spark):
    pick = random.Random(5)
    rows = [(k, prose(k, pick.randint(0, 30)), pick.choice(["a", "a", "a", "a", "b", "c", None])) for k in range(400)] + [(400, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.schedule(docs).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in plan:
        assert r.size == len((rows[r.id][1] or "").split()) and 0 <= r.taken <= 3 * r.size
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 3 * size[s] for s in target)
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6 and target["empty"] == 0
    mixed = Counter(r.source for r in mixing.mix(docs).collect())
    assert set(mixed) <= set(target)
    served = mixing.in_mix_order(mixing.schedule(docs)).collect()
    assert [r.finish for r in served] == sorted(r.finish for r in served) and sum(r.words for r in served) == sum(taken.values())


def test_source_mix_passes_over_a_long_document(spark):
    sizes = [("a", 3000), *[("a", 10)] * 60, *[("b", 10)] * 100, *[("c", 10)] * 140]  # source a has a target of 1,000 words
    docs = spark.createDataFrame([(k, "w " * n, s) for k, (s, n) in enumerate(sizes)], "doc_id long, text string, source string")
    assert sorted(r.doc_id for r in mixing.mix(docs).filter("source = 'a'").collect()) == list(range(1, 61))


def test_shards_fit_their_limit(spark, docs, rows):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("y"), (F.col("id") % 97).cast("int")).alias("text"))
    got = sharding.assign_shards(many, limit=500).collect()
    held = Counter()
    for r in got:
        held[r.shard] += len(r.text)
    assert len(got) == 3000 and max(held.values()) <= 500 and not any(r.over_limit for r in got)
    assert all(held[r.shard] == r.shard_bytes for r in got)
    odd = sharding.assign_shards(docs, limit=1000)
    assert odd.count() == len(rows) and odd.columns.count("shard") == 1
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_repeated_rows_split_over_shards(spark):
    copies = spark.range(60).select(F.when(F.col("id") >= 40, F.col("id")).alias("doc_id"), F.repeat(F.lit("y"), 100).alias("text"))
    got = sharding.assign_shards(copies, limit=500).collect()
    held = Counter(r.shard for r in got)
    assert len(got) == 60 and max(held.values()) <= 5 and not any(r.over_limit for r in got)
    assert all(held[r.shard] == r.shard_rows for r in got)


def test_spread_lines_go(docs, rows, spark):
    many = spark.createDataFrame([(k, f"line {k}\nAll rights reserved. \n", f"s{k % 40}") for k in range(80)] + [(90, None, None), (91, "line 1", "z")], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in line_dedup.remove_spread_lines(many, min_sites=30).collect()}
    assert got[5].text == "line 5\n" and got[5].n_removed == 1 and got[90].text is None and got[91].text == "line 1"
    assert line_dedup.remove_spread_lines(docs).count() == len(rows)


def test_personal_data(spark):
    # Addresses and numbers are made up for the test.
    text = "é a.b@mail.example.com, 10.1.2.300 10.1.2.30 4539 1488 0343 6467 +1 (555) 010-9999 x@y a@b.c@d.e 4539148803436468"
    spans = personal_data.pattern_spans(text)
    assert [[text[s:e] for s, e in own] for own in spans] == [["a.b@mail.example.com", "a@b.c"], ["10.1.2.30"], [], ["+1 (555) 010-9999"]]  # the card number joins the digits before it and fails
    pick = random.Random(1)
    train = [f"{prose(k, 12)} +1 ({pick.randint(100, 999)}) 555-{pick.randint(1000, 9999)} {prose(k + 1, 9)} w{k}@mail.example.org {prose(k, 3)} {pick.random()}" for k in range(300)]
    docs = spark.createDataFrame([*enumerate(train), (1000, "please ring (212) 555-0100 today"), (1001, None), (1002, "the 3 of 1999")], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, personal_data.train(docs)).collect()}
    assert [(s.kind, s.start, s.end) for s in found[1000].added] == [("phone", 12, 26)]
    assert found[1001].base == found[1001].added == found[1002].added == []


def test_segment_probabilities_add_up():
    window = ["ring", "(212)", "555-0100", "today"]
    spans, feats = personal_data.candidates(window)
    scores = personal_data._potentials(spans, feats @ np.random.default_rng(1).normal(size=(personal_data.N_FEATURES, 5)))
    p = personal_data.marginals(len(window), spans, scores)
    covered = [sum(p[k].sum() for k, (i, j) in enumerate(spans) if i <= t < j) for t in range(len(window))]
    assert np.allclose(covered, 1)


def test_archives_round_trip(spark, tmp_path):
    long = prose(1, 200_00)
    rows = [(5, "http://a/ü", long), (3, None, long), (9, "http://b\r\nX: y", long), (1, "u", None), (2, "u", "short"), (4, "u", "short"), (None, "u", "lost")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_records(warc.archive_pages(pages, str(tmp_path))).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {5: ("revisit", 3), 3: ("response", None), 9: ("revisit", 3), 1: ("response", None), 2: ("response", None), 4: ("response", None), None: ("response", None)}
    assert all(got[i].payload_bytes == len((h or "").encode()) for i, _, h in rows)
    assert bytes(got[3].payload) == long.encode() and got[5].payload is None


def test_normaliser_reads_streams_of_any_make():
    records = [warc.record(k, "u", bytes([65 + k]) * size, "00", None) for k, size in enumerate((0, 10, 3_000_000))]
    joined = zlib.compressobj(wbits=31)
    monolithic = joined.compress(b"".join(records)) + joined.flush()
    members = b"".join((c := zlib.compressobj(wbits=31)).compress(r) + c.flush() for r in records)
    for raw in (monolithic, members):
        sink = io.BytesIO()
        index = list(warc.normalise(io.BytesIO(raw), sink))
        assert [zlib.decompress(sink.getvalue()[o:o + n], 31) for *_, o, n in index] == records


def test_toxicity_on_held_out_texts(spark):
    # Insults are invented words that start with "zork".
    pick = random.Random(2)
    rows = [(k, prose(k, 60) + (f" {pick.choice(['zorka', 'zorkel', 'zorkus'])} " if k % 4 == 0 else " ") + prose(k + 9000, 20), int(k % 4 == 0)) for k in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.filter("doc_id < 300").select("doc_id", "toxic"))
    got = {r.doc_id: r.score for r in model.score(docs).collect()}
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == len(rows) + 2
    assert sum((got[k] >= 0.5) == bool(t) for k, _, t in rows[300:]) >= 95
    assert toxicity.fit(docs.drop("toxic"), docs.limit(0).select("doc_id", "toxic")).score(docs).count() == len(got)
    assert toxicity.drop_toxic(docs, model).columns == docs.columns


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for result in (exact_dedup.mark_copies(none), near_dedup.near_classes(none), substring_dedup.remove_repeated_passages(none), mixing.schedule(none),
                   line_dedup.remove_spread_lines(none), decontamination.find_passages(none, docs.select(F.col("doc_id").alias("item_id"), "text"))):
        assert result.count() == 0
