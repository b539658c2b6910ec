"""Group summaries handed back to every row without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.functions.joins import broadcast_if_small

SALTS = 64

# Broadcasts of this package stay under this size in any session.
BROADCAST_BYTES = 8 * 1024 * 1024


def small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it is proven small; otherwise the join shuffles."""
    return broadcast_if_small(df, max_bytes=BROADCAST_BYTES)


def with_group_summary(rows: DataFrame, keys: list[str], spread: str,
                       partial: dict[str, Column], final: dict[str, Column]) -> DataFrame:
    """Add aggregates of each row's group to the row.

    A group may hold a third of all rows, so each is dealt into up to ``SALTS``
    parts by a hash of the column ``spread``.  Parts are aggregated first
    (``partial``), then rolled up per group (``final``, over the partial
    columns), and the result returns to each part.  Keys are never null.
    """
    salted = rows.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(SALTS)))
    parts = salted.groupBy(*keys, "_part").agg(*[c.alias(n) for n, c in partial.items()])
    whole = (parts.groupBy(*keys)
             .agg(*[c.alias(n) for n, c in final.items()], F.collect_set("_part").alias("_parts"))
             .select(*[F.col(k).alias(f"_g_{k}") for k in keys], *final, F.explode("_parts").alias("_g_part")))
    on = [salted[k] == whole[f"_g_{k}"] for k in keys] + [salted["_part"] == whole["_g_part"]]
    joined = salted.join(whole, on, "inner")
    return joined.select(*[salted[c] for c in rows.columns], *[whole[n] for n in final])
