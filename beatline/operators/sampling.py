"""Seeded sampling that does not depend on partitioning: exact draws and splits.

Every random number is a hash of the seed and a row key, mapped to
``[0, 1)``, so the same seed gives the same result however the data are
partitioned or ordered, and a retried task draws the same numbers.

Exact-size draws rank rows in hash order without a global sort: the top 16
bits of the hash split rows into 65,536 buckets, the bucket counts (a small,
bounded table) give each bucket's offset, and a window inside each bucket
gives the rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1
_BUCKET_SHIFT = 37  # 53-bit hash -> 16-bit bucket


def hash_bits(seed: int, *keys: Column) -> Column:
    """A 53-bit non-negative integer hash of the seed and the keys."""
    return F.xxhash64(F.lit(seed), *keys).bitwiseAND(F.lit(_MANTISSA))


def uniform(seed: int, *keys: Column) -> Column:
    """A uniform number in ``[0, 1)`` determined by the seed and the keys."""
    return hash_bits(seed, *keys) / float(1 << 53)


def hash_rank(df: DataFrame, seed: int, key_cols: list[str], group_col: str | None = None,
              below: int | None = None) -> DataFrame:
    """Add ``_rank`` (0-based) in order of ``(hash(seed, keys), keys)`` within ``group_col``.

    The per-bucket counts (at most 65,536 rows per group) are summed into
    bucket offsets and joined back.  With ``below``, only rows of buckets
    starting before that rank are kept and ranked, so drawing a few rows from
    a large table sorts only the buckets that can hold them.
    """
    keys = [F.col(c) for c in key_cols]
    groups = [group_col] if group_col else []
    h = df.withColumn("_h", hash_bits(seed, *keys)).withColumn(
        "_bucket", F.shiftright(F.col("_h"), _BUCKET_SHIFT))
    counts = h.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = (counts.withColumn("_offset", F.sum("_cnt").over(
        Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .select(*groups, "_bucket", F.coalesce("_offset", F.lit(0)).alias("_offset")))
    if below is not None:
        offsets = offsets.filter(F.col("_offset") < below)
        if not groups:
            # At most 65,536 small rows: all other rows of ``df`` are dropped where they are read.
            offsets = F.broadcast(offsets)
    in_bucket = Window.partitionBy(*groups, "_bucket").orderBy("_h", *key_cols)
    return (h.join(offsets, [*groups, "_bucket"])
            .withColumn("_rank", F.col("_offset") + F.row_number().over(in_bucket) - 1)
            .drop("_bucket", "_offset"))


def sample_exact(df: DataFrame, n: int, seed: int, key_cols: list[str]) -> DataFrame:
    """Exactly ``n`` distinct rows chosen uniformly without replacement.

    Raises ``ValueError`` when ``df`` has fewer than ``n`` rows.
    """
    available = df.count()
    if available < n:
        raise ValueError(f"cannot draw {n} rows without replacement from {available}")
    return hash_rank(df, seed, key_cols, below=n).filter(F.col("_rank") < n).drop("_h", "_rank")


def downsample(beats: DataFrame, label: int = 0, n: int = 8000, seed: int = 126,
               key_cols: tuple[str, ...] = ("beat_id",)) -> DataFrame:
    """Cut one class to exactly ``n`` beats without replacement; other classes unchanged."""
    chosen = sample_exact(beats.filter(F.col("label") == label), n, seed, list(key_cols))
    return beats.filter(F.col("label") != label).unionByName(chosen)


def upsample(beats: DataFrame, targets: dict[int, tuple[int, int]],
             key_cols: tuple[str, ...] = ("beat_id",)) -> DataFrame:
    """Resample classes to exact sizes with replacement; other classes unchanged.

    ``targets`` maps a label to ``(size, seed)``.  Draw ``j`` of a class picks
    the beat at hash rank ``floor(u_j * m)`` where ``m`` is the class size.
    """
    spark = beats.sparkSession
    keep = beats.filter(~F.col("label").isin(list(targets)))
    out = keep
    for label, (size, seed) in sorted(targets.items()):
        members = beats.filter(F.col("label") == label)
        m = members.count()
        if m == 0:
            raise ValueError(f"class {label} has no beats to resample")
        ranked = hash_rank(members, seed, list(key_cols)).drop("_h")
        draws = spark.range(size).select(
            F.floor(uniform(seed, F.lit("draw"), F.col("id")) * m).cast("long").alias("_rank"))
        out = out.unionByName(draws.join(ranked, "_rank").drop("_rank"))
    return out


def split_parts(beats: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 7,
                key_cols: tuple[str, ...] = ("beat_id",)) -> DataFrame:
    """Add ``part``: 'train' or 'test', drawn per key; copies of a key share their part."""
    train_share = weights[0] / (weights[0] + weights[1])
    u = uniform(seed, *[F.col(c) for c in key_cols])
    return beats.withColumn("part", F.when(u < train_share, F.lit("train")).otherwise(F.lit("test")))
