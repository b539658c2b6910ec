"""Mix sources to target weights by weighted fair queueing.

Every source shuffles its documents and serves them at a rate in proportion to
its target.  A document's virtual finish time is the number of words its source
has served by its end, divided by the source's target.  Sorting all documents by
that time interleaves the sources evenly; the mix ends when the total budget is
served, which is at virtual time ``budget / sum of targets`` for every source.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.llm.grouping import small
from beatline.llm.text import runs, slices, utf8
from beatline.session import stage

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
SEED = 11
ROWS_PER_BUCKET = 1000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def count_words(batches):
    """Replace ``text`` by ``size``, its number of runs of other characters than ASCII white space."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        size = np.zeros(batch.num_rows, np.int64)
        for i, j in slices(offsets):
            _, _, before = runs(~_SPACE[data[offsets[i]:offsets[j]]], offsets[i:j + 1] - offsets[i])
            size[i:j] = np.diff(before)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("source"), batch.column("shuffle"), pa.array(size)],
                                         names=["id", "source", "shuffle", "size"])


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source_size``, ``weight`` and its ``target`` in words.

    The sources share the total size by weight.  No target exceeds
    ``max_repeats`` times its source's size; what that leaves over goes to the
    other sources by weight.  A source is capped if its size per weight is below
    the share per weight that remains once all smaller ones are capped.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    cap = max_repeats * F.col("source_size")
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
            .withColumn("ratio", cap / F.col("weight"))
            .withColumn("left_size", F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(by_ratio), F.lit(0)))
            .withColumn("left_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_ratio), F.lit(0.0)))
            .withColumn("share", F.col("left_size") / F.col("left_weight"))
            .withColumn("capped", F.col("ratio") <= F.col("share"))
            # The first source that is not capped sees what is left for all others.
            .withColumn("share", F.min(F.when(~F.col("capped"), F.struct("ratio", F.col("source").isNull(), "source", "share"))).over(everything)["share"])
            .select("source", "source_size", "weight", F.when(F.col("capped"), cap.cast("double")).otherwise(F.col("weight") * F.col("share")).alias("target")))


def _served_before(sizes: DataFrame, n_rows: int) -> DataFrame:
    """Add ``before``: the words of the source's documents that come earlier in its shuffled order.

    The order is that of a hash, so its leading bits split every source, however
    large, into buckets of about equal size; bucket totals carry the sum across.
    """
    bits = max(0, math.ceil(math.log2(max(1, n_rows) / ROWS_PER_BUCKET)))
    bucket = F.shiftrightunsigned("shuffle", 64 - bits) if bits else F.lit(0).cast("long")
    rows = sizes.withColumn("bucket", bucket)
    totals = rows.groupBy("source", "bucket").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "bucket").orderBy(F.shiftrightunsigned("shuffle", 1), "shuffle", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(small(starts), F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
            .withColumn("before", F.col("start") + F.col("inside"))
            .drop("_source", "_bucket", "start", "inside", "bucket"))


def document_sizes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", seed: int = SEED) -> DataFrame:
    """(id, source, shuffle, size) of every document; ``shuffle`` is a seeded hash that orders a source's documents."""
    return documents.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        shuffle_key(id_col, text_col, seed).alias("shuffle"), F.col(text_col).alias("text"),
    ).transform(lambda d: d.mapInArrow(count_words, f"id {d.schema['id'].dataType.simpleString()}, source string, shuffle long, size long"))


def shuffle_key(id_col: str, text_col: str, seed: int):
    """The hash that shuffles documents: of the id, and of the text where ids are missing."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text_col)))


def schedule(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
             budget_share: float = 1.0, **columns) -> DataFrame:
    """The documents with the words that the mix takes of each.

    Returns one row per input row: ``id``, ``source``, ``shuffle``, ``size``,
    ``source_size``, ``target``, ``before`` (words of its source that come
    earlier) and ``taken``.  A source that is asked for more than it holds
    starts over, at most ``max_repeats`` times in all; the document in service when
    the budget ends is taken in part.  ``budget_share`` scales the total budget.
    Null text has size 0, a null source is a source of its own and comes last,
    and documents without words take part with nothing taken.
    """
    sizes = stage(document_sizes(documents, **columns), "mix-sizes")
    targets = stage(source_targets(sizes, weights, max_repeats), "mix-targets").withColumnRenamed("source", "_source")
    served = F.floor(F.col("target") * budget_share + 0.5)
    taken = sum((F.greatest(F.least(served - F.col("source_size") * k - F.col("before"), F.col("size")), F.lit(0)) for k in range(max_repeats)), F.lit(0))
    return (_served_before(sizes, sizes.count())
            .join(small(targets), F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "weight")
            .withColumn("taken", taken.cast("long")))


def in_mix_order(scheduled: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per time that a document is served, globally range-sorted by virtual ``finish`` time."""
    size, start = F.col("size"), F.col("source_size") * F.col("turn") + F.col("before")
    served = F.floor(F.col("target") + 0.5)
    return (scheduled.filter("taken > 0").withColumn("turn", F.explode(F.array(*[F.lit(k) for k in range(max_repeats)])))
            .withColumn("words", F.least(served - start, size)).filter("words > 0")
            .withColumn("finish", (start + size) / F.col("target"))
            .orderBy("finish", "source", "id", "turn"))


def _fill(plan: DataFrame, times: Column) -> DataFrame:
    """(source, shuffle) of the documents that take the words left by one that did not fit.

    The source goes on in its order and passes over every document of which less
    than half would be taken, until none fits.
    """
    same = F.col("source").eqNullSafe(F.col("_source"))
    rows = plan.filter("size > 0").select("id", "source", "shuffle", "size", "taken", times.alias("times"))
    left = rows.groupBy(F.col("source").alias("_source")).agg(F.sum(F.col("taken") - F.col("size") * F.col("times")).alias("left"), F.min("times").alias("turns"))
    fits = F.col("size") <= 2 * F.col("left")
    rest = stage(rows.join(small(stage(left, "mix-left")), same).filter(fits & (F.col("times") == F.col("turns")))
                 .select("id", "source", "shuffle", "size", "left"), "mix-rest")
    found = rest.select("source", "shuffle").limit(0)
    while n := rest.count():
        judged = stage(_served_before(rest, n).withColumn("served", F.col("before") + F.col("size") / 2 <= F.col("left")), "mix-fill")
        found = found.unionByName(judged.filter("served").select("source", "shuffle"))
        spent = stage(judged.filter("served").groupBy(F.col("source").alias("_source")).agg(F.sum("size").alias("spent")), "mix-spent")
        rest = stage(judged.filter("not served").join(small(spent), same).withColumn("left", F.col("left") - F.col("spent")).filter(fits)
                     .select("id", "source", "shuffle", "size", "left"), "mix-rest")
    return stage(found.distinct(), "mix-found")


def mix(documents: DataFrame, max_repeats: int = MAX_REPEATS, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", seed: int = SEED, **options) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix serves it, with the columns of the input.

    A document served in part stays whole if at least half of it was taken; otherwise
    later ones of its source that fit take its place.
    Since a source serves in the order of a hash, the mix is told by one
    last hash per source and turn, and no text is shuffled.
    """
    plan = schedule(documents, max_repeats=max_repeats, id_col=id_col, text_col=text_col, source_col=source_col, seed=seed, **options)
    order = F.struct(F.shiftrightunsigned("shuffle", 1), "shuffle")
    whole = [F.max(F.when(F.col("taken") - F.col("size") * k >= F.col("size") / 2, order)).alias(f"last_{k}") for k in range(max_repeats)]
    plan = stage(plan, "mix-plan")
    served = sum((F.when(F.col("taken") - F.col("size") * k >= F.col("size") / 2, 1).otherwise(0) for k in range(max_repeats)), F.lit(0))
    more = _fill(plan, served).select(F.col("source").alias("_more_source"), F.col("shuffle").alias("_more"))
    last = stage(plan.filter("size > 0").groupBy(F.col("source").alias("_source")).agg(*whole), "mix-last")
    key = shuffle_key(id_col, text_col, seed)
    own = F.struct(F.shiftrightunsigned(key, 1), key)
    times = sum((F.when(own <= F.col(f"last_{k}"), 1).otherwise(0) for k in range(max_repeats)), F.lit(0))
    joined = documents.join(small(last), F.col(source_col).cast("string").eqNullSafe(F.col("_source")))
    joined = joined.join(small(more), (key == F.col("_more")) & F.col("_source").eqNullSafe(F.col("_more_source")), "left")
    times = times + F.when(F.col("_more").isNotNull(), 1).otherwise(0)
    return joined.withColumn("_turn", F.explode(F.array_repeat(F.lit(1), times))).select(*[documents[c] for c in documents.columns])


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix that weighs the sources 1, 2, 3 and so on."""
    plan = schedule(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")
