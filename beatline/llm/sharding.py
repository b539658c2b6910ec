"""Shards under a byte limit by extendible hashing.

A directory is indexed by the leading bits of a row hash.  A bucket that holds
more bytes than the limit splits on its next bit, and only that bucket, until
every shard fits.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions.joins import broadcast_if_small
from beatline.llm.grouping import small
from beatline.session import stage

SHARD_BYTES = 64 * 1024 * 1024

#: Bits that one pass over the sizes looks ahead, and all bits of the hash.
STEP_BITS = 8
HASH_BITS = 64


def _leading(bits: int) -> Column:
    return F.shiftrightunsigned("hash", HASH_BITS - bits) if bits else F.lit(0).cast("long")


def shard_name(prefix: Column, depth: Column) -> Column:
    """The name of the shard at ``depth`` bits: its prefix in binary."""
    return F.concat(F.lit("shard-"), F.when(depth == 0, "").otherwise(F.call_function("lpad", F.bin(prefix), depth, F.lit("0"))))


def build_directory(sizes: DataFrame, limit: int) -> DataFrame:
    """The shards of (hash, bytes) rows: ``depth``, ``prefix``, ``shard``, ``shard_bytes``, ``shard_rows``, ``over_limit``.

    Each pass sums the bytes under every prefix of the next bits and settles the
    buckets that fit.  A bucket whose rows share one hash cannot split; it stays
    whole, and ``over_limit`` tells if it exceeds the limit.
    """
    settled, base, open_buckets = [], 0, None
    while open_buckets is None or open_buckets.head(1):
        deep = min(base + STEP_BITS, HASH_BITS)
        rows = sizes if open_buckets is None else sizes.join(small(open_buckets), _leading(base) == F.col("open"), "left_semi")
        cells = rows.groupBy(_leading(deep).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("rows"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        bucket = Window.partitionBy("depth", "prefix")
        levels = (cells.withColumn("depth", F.explode(F.sequence(F.lit(base), F.lit(deep))))
                  .withColumn("prefix", F.when(F.col("depth") == 0, F.lit(0).cast("long")).otherwise(F.expr(f"shiftrightunsigned(cell, {deep} - depth)")))
                  .withColumn("shard_bytes", F.sum("bytes").over(bucket)).withColumn("shard_rows", F.sum("rows").over(bucket))
                  .withColumn("fits", (F.col("shard_bytes") <= limit) | (F.min("low").over(bucket) == F.max("high").over(bucket))))
        first = F.min(F.when(F.col("fits"), F.struct("depth", "prefix", "shard_bytes", "shard_rows")))
        found = stage(levels.groupBy("cell").agg(first.alias("leaf")), "shard-directory")
        settled.append(found.filter("leaf is not null").select("leaf.*").distinct())
        open_buckets, base = found.filter("leaf is null").select(F.col("cell").alias("open")), deep
    directory = settled[0]
    for more in settled[1:]:
        directory = directory.unionByName(more)
    return directory.withColumn("shard", shard_name(F.col("prefix"), F.col("depth"))).withColumn("over_limit", F.col("shard_bytes") > limit)


def assign_shards(df: DataFrame, limit: int = SHARD_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``shard``, ``shard_bytes``, ``shard_rows`` and ``over_limit`` to every row of ``df``.

    A row weighs the UTF-8 bytes of its text; null and empty texts weigh nothing.
    Rows are hashed by id and text, so rows without an id spread as well.  Rows
    that repeat both share a shard unless they exceed the limit together; then
    each is hashed with a number of its own.  Columns of ``df`` with the names of the
    result are replaced.  An empty table gives an empty result.
    """
    added = ["shard", "shard_bytes", "shard_rows", "over_limit"]
    row_hash = F.xxhash64(F.col(id_col), F.col(text_col))
    sizes = stage(df.select(row_hash.alias("hash"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes")), "shard-sizes")
    directory = stage(build_directory(sizes, limit), "shard-directory")
    out = df.drop(*added).withColumn("_hash", row_hash)
    if directory.filter("over_limit and shard_rows > 1").head(1):
        crowded = sizes.groupBy("hash").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")).filter((F.col("bytes") > limit) & (F.col("rows") > 1))
        crowded = small(stage(crowded.select(F.col("hash").alias("_hash")), "shard-repeated"))
        # Written once, so that a row has the same number here and in the directory.
        numbered = stage(out.join(crowded, "_hash", "left_semi").withColumn("_hash", F.xxhash64("_hash", F.monotonically_increasing_id())), "shard-repeated-rows")
        out = out.join(crowded, "_hash", "left_anti").unionByName(numbered)
        bytes_of = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes")
        sizes = stage(sizes.join(crowded, F.col("hash") == F.col("_hash"), "left_anti").unionByName(numbered.select(F.col("_hash").alias("hash"), bytes_of)), "shard-sizes")
        directory = stage(build_directory(sizes, limit), "shard-directory")
    # Shards lie at a few depths, of at most 64: one lookup for each.  It holds three numbers a shard, and the
    # shard's name is read off the row's own hash, so the lookup stays a broadcast up to over a million shards a depth.
    depths = sorted(r["depth"] for r in directory.select("depth").distinct().collect())
    hits = []
    for depth in depths:
        leading = F.shiftrightunsigned("_hash", HASH_BITS - depth) if depth else F.lit(0).cast("long")
        entries = directory.filter(F.col("depth") == depth).select(
            F.col("prefix").alias(f"_prefix{depth}"), F.col("shard_bytes").alias(f"_bytes{depth}"), F.col("shard_rows").alias(f"_rows{depth}"))
        out = out.join(broadcast_if_small(entries), leading == F.col(f"_prefix{depth}"), "left")
        hits.append(F.when(F.col(f"_prefix{depth}").isNotNull(), F.struct(
            shard_name(leading, F.lit(depth)).alias("shard"), F.col(f"_bytes{depth}").alias("shard_bytes"),
            F.col(f"_rows{depth}").alias("shard_rows"), (F.col(f"_bytes{depth}") > limit).alias("over_limit"))))
    empty = F.lit(None).cast("struct<shard:string,shard_bytes:bigint,shard_rows:bigint,over_limit:boolean>")
    hit = F.coalesce(*hits, empty)
    return out.withColumn("_hit", hit).select(*[c for c in df.columns if c not in added], *[F.col("_hit")[c].alias(c) for c in added])


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one Parquet file in a folder of its own below ``path``."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, with the bytes and documents that the shard holds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs).withColumn("doc_bytes", F.coalesce(F.octet_length("text"), F.lit(0))).drop("text")
