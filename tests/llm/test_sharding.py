"""Shards against plain extendible hashing."""

import random

from pyspark.sql import functions as F

from beatline.llm import sharding


def plain_shards(rows, limit, depth=0, name=""):
    """The shard of every ``(hash bits, bytes)`` row: a bucket over the limit splits on its next bit."""
    if not rows:
        return {}
    total = sum(size for _, size in rows)
    if total <= limit or len({bits for bits, _ in rows}) == 1:
        return {bits: (f"shard-{name}", total, len(rows), total > limit) for bits, _ in rows}
    half = lambda bit: plain_shards([r for r in rows if r[0][depth] == bit], limit, depth + 1, name + bit)
    return half("0") | half("1")


def test_shards_equal_plain_extendible_hashing(spark):
    pick = random.Random(9)
    # A few texts are larger than a shard; one document has no text and one no id.
    rows = [(k, "é" * pick.choice([0, 3, 40, 200, 900])) for k in range(700)] + [(1000, None), (None, "x" * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bits = F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0")
    got = sharding.assign_shards(docs, limit=1500).withColumn("bits", bits).collect()
    want = plain_shards([(r.bits, len((r.text or "").encode())) for r in got], 1500)
    assert len(got) == len(rows) and len({r.shard for r in got}) > 100
    assert all((r.shard, r.shard_bytes, r.shard_rows, r.over_limit) == want[r.bits] for r in got)
