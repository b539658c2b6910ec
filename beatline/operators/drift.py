"""How far two sets of beats differ, sample by sample.

The measure is the two-sample Kolmogorov-Smirnov statistic: the largest gap between
the shares of values up to some number.  Values travel once, packed by place and
by narrow ranges of values.  Each range finds its own largest and smallest gap;
one row per range and group then carries the counts across, so no task orders all
values of a sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.functions.joins import small_side
from beatline.operators.series import list_array

#: Ranges are 1/8 wide between -16 and 16, which suits z-scores; what lies beyond shares the outermost two.
RANGES_PER_UNIT, OUTERMOST = 8, 16
#: Beats that are packed at once, 37 MB of windows.
BEATS_AT_ONCE = 1 << 14


def _pack(batches):
    """One row per group, place and range for many beats at once: the distinct values and how often each occurs."""
    def packed(beats: pa.Table) -> pa.RecordBatch:
        windows = beats.column("features").combine_chunks()
        # Adding zero turns -0.0 into 0.0, so that both are one value.
        values = windows.flatten().to_numpy(zero_copy_only=False) + 0.0
        sizes = pc.list_value_length(windows).to_numpy(zero_copy_only=False)
        groups = beats.column("group").combine_chunks().dictionary_encode(null_encoding="encode")
        group = np.repeat(groups.indices.to_numpy(), sizes)
        sample = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order = np.lexsort((values, sample, group))
        values, sample, group = values[order], sample[order], group[order]
        reach = RANGES_PER_UNIT * OUTERMOST
        place = np.floor(np.clip(values * RANGES_PER_UNIT, -reach, reach - 1)).astype(np.int32)
        changed = lambda *columns: np.append(True, np.logical_or.reduce([c[1:] != c[:-1] for c in columns]))
        row = changed(group, sample, place)
        distinct = np.flatnonzero(row | changed(values))
        first = np.flatnonzero(row)
        offsets = np.append(np.searchsorted(distinct, first), len(distinct))
        sizes_of_groups = beats.column("size").to_numpy()[np.unique(groups.indices.to_numpy(), return_index=True)[1]]
        return pa.record_batch({
            "group": groups.dictionary.take(pa.array(group[first])), "size": pa.array(sizes_of_groups[group[first]]),
            "sample": pa.array(sample[first].astype(np.int32)), "range": pa.array(place[first]), "value": list_array(values[distinct], offsets),
            "n": list_array(np.diff(np.append(distinct, len(values))), offsets)})

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= BEATS_AT_ONCE:
            yield packed(pa.Table.from_batches(held))
            held, n = [], 0
    if n:
        yield packed(pa.Table.from_batches(held))


def _counted(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All values in order, and how many values lie before each of them and in all."""
    flat = lambda name: rows.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    values, inverse = np.unique(flat("value"), return_inverse=True)
    return values, np.append(0, np.cumsum(np.bincount(inverse, flat("n"), len(values)).astype(np.int64)))


def sample_drift(beats: DataFrame, reference: DataFrame, group: str) -> DataFrame:
    """``(group, sample, n, drift)``: the distance of each group's beats from the reference beats.

    ``beats`` holds ``group`` (null is a group of its own) and ``features``,
    ``reference`` holds ``features``; no feature is NaN.  ``n`` counts the group's
    beats.  Without any reference beat ``drift`` is null.

    Between two values of a group its own share stands still, and the reference's
    only grows, so the largest gap lies at one of the group's values or just below it.
    """
    n_reference = reference.count()
    kind = beats.schema[group].dataType
    sizes = small_side(beats.groupBy(F.col(group).alias("_size_of")).agg(F.count("*").alias("size")), "drift-sizes")
    own = beats.join(sizes, F.col(group).eqNullSafe(F.col("_size_of"))).select(F.col(group).alias("group"), "size", "features")
    columns = [T.StructField("group", kind), T.StructField("size", T.LongType()), T.StructField("sample", T.IntegerType()), T.StructField("range", T.IntegerType())]
    packs = T.StructType([*columns, T.StructField("value", T.ArrayType(T.DoubleType())), T.StructField("n", T.ArrayType(T.LongType()))])
    # The reference has size 0.
    other = reference.select(F.lit(None).cast(kind).alias("group"), F.lit(0).cast("long").alias("size"), "features")
    values = own.mapInArrow(_pack, packs).unionByName(other.mapInArrow(_pack, packs))

    counts = ["n", "r", "n_high", "r_high", "n_low", "r_low"]
    found = T.StructType([*columns, *(T.StructField(c, T.LongType()) for c in counts)])

    def gaps(key, rows):
        """The counts of a range's values, and those where each group is farthest above and below the reference."""
        is_own = pc.greater(rows.column("size"), 0)
        theirs, up_to = _counted(rows.filter(pc.invert(is_own)))
        out = [(None, 0, 0, int(up_to[-1]), 0, 0, 0, 0)]
        rows = rows.filter(is_own)
        groups = rows.column("group").combine_chunks().dictionary_encode(null_encoding="encode")
        for i, name in enumerate(groups.dictionary.to_pylist()):
            part = rows.filter(pc.equal(groups.indices, i))
            mine, n = _counted(part)
            size = part.column("size")[0].as_py()
            n_at = np.concatenate([n[:-1], n[1:]])
            r_at = np.concatenate([up_to[np.searchsorted(theirs, mine, side)] for side in ("left", "right")])
            gap = n_at * n_reference - r_at * size
            high, low = int(gap.argmax()), int(gap.argmin())
            out.append((name, size, int(n[-1]), 0, *(int(c[k]) for k in (high, low) for c in (n_at, r_at))))
        group, size, *rest = zip(*out)
        long = lambda values: pa.array(values, pa.int64())
        return pa.table({"group": pa.array(group, rows.schema.field("group").type), "size": long(size), "sample": pa.array([key[0].as_py()] * len(out), pa.int32()),
                         "range": pa.array([key[1].as_py()] * len(out), pa.int32()), **{c: long(v) for c, v in zip(counts, rest)}})

    ranges = values.groupBy("sample", "range").applyInArrow(gaps, found)
    r_before = F.sum("r").over(Window.partitionBy("sample").orderBy("range").rangeBetween(Window.unboundedPreceding, -1))
    n_before = F.sum("n").over(Window.partitionBy("sample", "group", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    placed = (ranges.withColumn("r_before", F.coalesce(r_before, F.lit(0))).withColumn("n_before", F.coalesce(n_before, F.lit(0))).filter("size > 0"))
    gap = lambda at: F.abs((F.col("n_before") + F.col(f"n_{at}")) / F.col("size") - (F.col("r_before") + F.col(f"r_{at}")) / F.lit(n_reference))
    drift = F.max(F.greatest(gap("high"), gap("low"))) if n_reference else F.lit(None).cast("double")
    return (placed.groupBy("group", "sample", "size").agg(drift.alias("drift"))
            .select(F.col("group").alias(group), "sample", F.col("size").alias("n"), "drift"))
