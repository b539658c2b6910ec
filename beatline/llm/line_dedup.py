"""Remove boilerplate lines that spread over many sites.

Each distinct line gets a HyperLogLog sketch of the sites it occurs on; sketches
merge by aggregation, so a line that is on every page costs no more than a rare
one.  Where the estimate is too close to the threshold to decide, the sites are
counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm.grouping import small
from beatline.session import stage

MIN_SITES = 10
SKETCH_BITS = 10


def line_key(line):
    """Lines count as equal if they agree but for surrounding white space: two hashes of the trimmed line."""
    trimmed = F.trim(F.regexp_replace(line, r"[\r\t]", " "))
    return F.struct(F.xxhash64(trimmed).alias("a"), F.hash(trimmed).alias("b"))


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """The keys of (key, site) rows that occur on at least ``min_sites`` distinct sites, with ``sites``.

    A null site counts as one site.  The sketch's relative error is about
    ``1.04 / sqrt(2^bits)``; estimates within five times that of the threshold
    are replaced by exact counts.
    """
    site = F.coalesce(F.concat(F.lit("="), F.col("site")), F.lit("-"))
    margin = 5 * 1.04 / math.sqrt(2 ** sketch_bits)
    estimates = stage(lines.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg(site, sketch_bits)).alias("sites"))
                      .filter(F.col("sites") >= min_sites * (1 - margin) - 1), "line-spread")
    near = F.col("sites") <= min_sites * (1 + margin) + 1
    exact = (lines.withColumn("site", site).join(small(estimates.filter(near).select("key")), "key", "left_semi")
             .distinct().groupBy("key").agg(F.count("*").alias("sites")).filter(F.col("sites") >= min_sites))
    return estimates.filter(~near).unionByName(exact)


def remove_spread_lines(documents: DataFrame, min_sites: int = MIN_SITES, id_col: str = "doc_id",
                        text_col: str = "text", site_col: str = "source") -> DataFrame:
    """The documents without the lines that at least ``min_sites`` sites share.

    Keeps every row and column, replaces the text, and adds ``n_lines`` and
    ``n_removed``.  Blank lines are never removed; a null text stays null with no
    lines.  A document may end up empty.
    """
    pieces = F.split(text_col, "\n", -1)
    lines = (documents.select(F.col(site_col).cast("string").alias("site"), F.explode(F.array_distinct(pieces)).alias("line"))
             .filter(F.trim(F.regexp_replace("line", r"[\r\t]", " ")) != "").select(line_key(F.col("line")).alias("key"), "site"))
    spread = stage(spread_lines(lines, min_sites), "spread-lines").select("key")
    rows = documents.withColumn("_row", F.xxhash64(F.col(id_col), F.col(text_col)))
    # Positions of spread lines, of affected documents only, return to the texts.
    found = (rows.select("_row", F.posexplode(pieces).alias("at", "line")).select("_row", "at", line_key(F.col("line")).alias("key"))
             .join(small(spread), "key", "left_semi").groupBy("_row").agg(F.collect_set("at").alias("_gone")))
    joined = rows.join(small(stage(found, "spread-line-positions")), "_row", "left")
    kept = F.filter(pieces, lambda line, at: ~F.array_contains("_gone", at))
    return (joined.withColumn("n_lines", F.when(F.col(text_col).isNull(), 0).otherwise(F.size(pieces)))
            .withColumn("n_removed", F.coalesce(F.size("_gone"), F.lit(0)))
            .withColumn(text_col, F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
            .drop("_row", "_gone"))


def boilerplate_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return remove_spread_lines(docs)
