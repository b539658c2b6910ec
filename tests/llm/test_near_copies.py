"""Classes of near copies against all pairs of texts, on families made up here."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatline.llm import near_dedup


def brute_classes(texts, threshold=0.8):
    """Every text with every other one; the smallest id names the class."""
    sets = {}
    for i, text in texts:
        w = (text or "").lower().split()
        sets[i] = frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()
    label = {i: i for i in sets}
    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1:]:
            a, b = sets[i], sets[j]
            if (a == b or len(a & b) >= threshold * len(a | b)) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def family(pick, base, n, changes):
    """Copies of ``base`` with some words replaced by words of their own."""
    out = []
    for _ in range(n):
        words = list(base)
        for _ in range(pick.randint(*changes)):
            words[pick.randrange(len(words))] = f"own{pick.randrange(10 ** 9)}"
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_classes_equal_those_of_all_pairs(spark, seed):
    # Copies lie around 0.8, so some reach it with one relative and not with the next.
    pick = random.Random(seed)
    texts = [t for k in range(6) for t in family(pick, [f"f{k}w{i}" for i in range(pick.choice([30, 200, 400]))], 40, [(0, 2), (2, 6), (4, 12)][k % 3])]
    rows = [*enumerate(texts + texts[:10]), (900, None), (901, ""), (902, "?"), (903, "four words are few"), (904, "Four words, are few!")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, label int, node int").repartition(4)
    got = {r.doc_id: r.class_id for r in near_dedup.near_classes(docs).collect()}
    want = brute_classes([(i, (t or "").replace(",", "").replace("!", "").replace("?", "")) for i, t in rows])
    assert got == want and 20 < len(set(want.values())) < len(rows) - 10


def test_a_text_is_linked_through_either_of_two_that_are_nearly_equal(spark):
    rows = []
    for k in range(100):
        words = [f"f{k}w{i}" for i in range(404)]
        # a and b: 400 shingles, 399 of them shared.  c: 320 of a's and none besides, one more than it shares with b.
        rows += [(3 * k, " ".join(words)), (3 * k + 1, " ".join([*words[:-1], "other"])), (3 * k + 2, " ".join(words[80:]))]
    want = brute_classes(rows)
    got = {r.doc_id: r.class_id for r in near_dedup.near_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == want


def test_questions_grow_with_texts_and_not_with_pairs(spark):
    # One large class and many texts that come close to it without a link.
    pick = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    texts = family(pick, base, 300, (0, 2)) + family(pick, base, 300, (9, 11))
    sets = near_dedup._shingle_sets(spark.createDataFrame(list(enumerate(texts)), "key long, text string"), 5).withColumnRenamed("key", "node")
    placed = sets.select("node", F.when(F.col("node") < 300, 0).otherwise(F.col("node")).cast("long").alias("label"), F.pmod("node", F.lit(6)).alias("block"), "set")
    assert near_dedup._questions(placed, 0.8).count() <= 6 * len(texts)


def test_empty_table_and_long_text(spark):
    docs = spark.createDataFrame([(1, "w " * 300_000), (2, "w " * 300_001), (3, "字" * 300_000), (4, " ".join(f"w{i}" for i in range(60_000)))], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_dedup.near_classes(docs).collect()} == {1: 1, 2: 1, 3: 3, 4: 4}
    assert near_dedup.near_classes(docs.limit(0)).count() == near_dedup.drop_near_copies(docs.limit(0)).count() == 0


def test_set_hashes_ignore_order_and_repeats():
    sets = [[1, 2, 3], [3, 1, 2, 2, 1], [1, 2], [], [1, 2, 4]]
    flat = np.array([x for s in sets for x in s], np.uint64)
    h = near_dedup.set_hashes(flat, np.r_[0, np.cumsum([len(s) for s in sets])])
    assert h[0] == h[1] and len(set(h.tolist())) == 4
