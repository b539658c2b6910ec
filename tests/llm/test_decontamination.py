"""Benchmark passages against a search of every window in every document, on texts made up here."""

import random
import re
from collections import Counter

from beatline.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(docs, items, width):
    split = lambda t: WORD.findall((t or "").translate(FOLD))
    found = {i: {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if (w := split(t)) else set() for i, t in items}
    out = []
    for i, text in docs:
        words, hit, owners = split(text), set(), set()
        for item, own in found.items():
            for size in {len(w) for w in own}:
                for k in range(len(words) - size + 1):
                    if tuple(words[k:k + size]) in own:
                        hit.update(range(k, k + size))
                        owners.add(str(item))
        out.append((i, len(words), len(hit), ",".join(sorted(owners))))
    return Counter(out)


def test_passages_match_brute_force_in_one_pass_and_in_many(spark):
    pick = random.Random(4)
    text = lambda n: "".join(pick.choice(["a", "B", "ü", "x1", "zz"]) + pick.choice([" ", ", ", "\n"]) for _ in range(n))
    docs = [(k, text(pick.randrange(60))) for k in range(120)] + [(200, None), (201, ""), (202, "!?"), (3, "a a a")]
    items = [(k, text(pick.choice([2, 5, 9]))) for k in range(15)] + [(50, None), (51, "..."), (52, "missing")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, row int, items string").repartition(3)
    benchmark = spark.createDataFrame([(*i, 7) for i in items], "item_id long, text string, item int")
    want = brute(docs, items, 4)
    assert sum(n_hit > 0 for _, _, n_hit, _ in want) > 20
    for max_windows in (decontamination.MAX_WINDOWS, 15):
        got = decontamination.find_passages(table, benchmark, width=4, max_windows=max_windows).collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, ",".join(r["items"])) for r in got) == want
        texts = dict(docs)
        assert all(sum(len(WORD.findall(texts[r.doc_id][s.start:s.end].translate(FOLD))) for s in r.spans) == r.n_hit for r in got if r.doc_id != 3)
    assert decontamination.find_passages(table.limit(0), benchmark).count() == 0
    assert decontamination.find_passages(table, benchmark.limit(0)).agg({"n_hit": "sum"}).first()[0] == 0
