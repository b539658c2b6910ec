"""Per-recording sample series: complete index grid, gap filling, z-scores.

A recording's series ``x[i], i = 0..n-1`` takes the first-lead amplitude of the
line carrying sample ``i`` when it is valid, else the closest earlier valid
value; indices before the first valid value take that value.  ``n`` is one
more than the largest sample number seen, valid or not.

A series has two forms.  As *blocks*, ``(record_name, block, x)``, one row holds
the values of up to ``BLOCK`` consecutive indices; as *rows*,
``(record_name, sample_idx, x)``, it holds one.  Blocks take a few bytes per sample
wherever they are shuffled or written, so jobs work on blocks and expand them last.

Recordings can be very long (one may hold a tenth of all lines), so nothing
here partitions by recording alone: lines meet by ``(record, block)``, and a small
table of block edges carries the last valid value across.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions.joins import broadcast_if_small, small_side
from beatline.functions.parsing import integer_values
from beatline.session import stage
from beatline.sources.files import signal_files
from beatline.sources.packed import BLOCK, LINES_AT_ONCE, Unpacked, list_array, pack_lines, text_order

#: Lines that are packed at once.
_LINES_AT_ONCE = LINES_AT_ONCE

_FOUND = "record_name string, block long, n int, lead int, first int, last int, x array<int>"


def _block(block_size: int) -> Column:
    return F.floor(F.col("sample_idx") / block_size).cast("long")


# ---------------------------------------------------------------------------
# Blocks and rows.

def to_rows(blocks: DataFrame, *values: str, index: str = "sample_idx", block_size: int = BLOCK) -> DataFrame:
    """One row per index of the arrays ``values``; all other columns of ``blocks`` stay."""
    others = [c for c in blocks.columns if c not in ("block", *values)]
    place = (F.col("block") * block_size + F.col("_place")).alias(index)
    if len(values) == 1:
        return blocks.select(*others, "block", F.posexplode(values[0]).alias("_place", values[0])).select(*others, place, *values)
    return (blocks.select(*others, "block", F.posexplode(F.arrays_zip(*values)).alias("_place", "_v"))
            .select(*others, place, *(F.col(f"_v.{v}").alias(v) for v in values)))


def to_blocks(rows: DataFrame, *values: str, index: str = "sample_idx", keys: tuple[str, ...] = ("record_name",),
              block_size: int = BLOCK) -> DataFrame:
    """Pack complete rows, every index present once, into ``(keys, block, values)``."""
    points = F.sort_array(F.collect_list(F.struct(F.col(index).alias("_i"), *values)))
    return (rows.groupBy(*keys, F.floor(F.col(index) / block_size).cast("long").alias("block")).agg(points.alias("_p"))
            .select(*keys, "block", *(F.col(f"_p.{v}").alias(v) for v in values)))


def as_blocks(series: DataFrame, value: str = "x", block_size: int = BLOCK) -> DataFrame:
    """A series of either form as blocks."""
    return series if "block" in series.columns else stage(to_blocks(series, value, block_size=block_size), "series-blocks")


def with_following(blocks: DataFrame, value: str, reach: int) -> DataFrame:
    """Extend every block by the ``reach`` values that follow it, so that a window that begins in it lies inside."""
    own = F.struct("block", F.lit(0).alias("part"), F.col(value).alias("v"))
    ahead = F.struct((F.col("block") - 1).alias("block"), F.lit(1).alias("part"), F.slice(value, 1, reach).alias("v"))
    parts = blocks.select("record_name", F.explode(F.array(own, ahead)).alias("_p")).select("record_name", "_p.*").filter("block >= 0")
    return (parts.groupBy("record_name", "block").agg(F.sort_array(F.collect_list(F.struct("part", "v"))).alias("_p"))
            .select("record_name", "block", F.flatten("_p.v").alias(value)))


def block_offsets(n: int, block_size: int = BLOCK) -> np.ndarray:
    """Where the blocks of ``n`` values begin, and ``n``."""
    return np.append(np.arange(0, n, block_size), n)


# ---------------------------------------------------------------------------
# From lines to series.

def _found(key, place: np.ndarray, values: np.ndarray, known: np.ndarray) -> pa.Table:
    """One block with each known value carried forward; ``lead`` places lie before the first one."""
    n = int(place.max()) + 1
    source = np.full(n, -1)
    source[place[known]] = np.flatnonzero(known)
    latest = np.maximum.accumulate(np.where(source >= 0, np.arange(n), -1))
    lead = int((latest < 0).sum())
    x = values[source[latest[lead:]]].astype(np.int32)
    edge = lambda at: pa.array([int(x[at]) if len(x) else None], pa.int32())
    return pa.table({"record_name": pa.array([key[0].as_py()], pa.string()), "block": pa.array([key[1].as_py()], pa.int64()),
                     "n": pa.array([n], pa.int32()), "lead": pa.array([lead], pa.int32()), "first": edge(0), "last": edge(-1),
                     "x": list_array(x, np.array([0, len(x)]))})


def _merge_lines(key, rows):
    """The lines of one block: the smallest line number wins an index, then the earliest delivery, then the smallest text."""
    lines = Unpacked(rows)
    place, cells = lines.sample_no - key[1].as_py() * BLOCK, lines.cells("lead_1")
    coded = cells.cast(pa.binary()).dictionary_encode()
    code = coded.indices.to_numpy()
    values, known = integer_values(coded.dictionary.to_pylist())
    if len(np.unique(place)) < len(place):
        order = np.lexsort((text_order(cells), lines.received, lines.line_no, place))
        kept = order[np.append(True, np.diff(place[order]) != 0)]
        place, code = place[kept], code[kept]
    return _found(key, place, values[code], known[code])


def _complete(found: DataFrame, block_size: int) -> DataFrame:
    """Fill what single blocks cannot: their first places, their last ones, and blocks without any line.

    Only the edges of the blocks are compared across a recording.  A gap of any
    length spreads over many tasks.
    """
    found = stage(found, "series-blocks")
    by_rec = Window.partitionBy("record_name").orderBy("block")
    whole = by_rec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.last("last", ignorenulls=True).over(by_rec.rowsBetween(Window.unboundedPreceding, -1))
    edges = small_side(found.select("record_name", "block", F.coalesce(before, F.first("first", ignorenulls=True).over(whole)).alias("carry"), "last",
                                    F.lead("block").over(by_rec).alias("next"), F.lag("block").over(by_rec).alias("previous")), "series-edges")
    latest = F.coalesce("last", "carry")
    size = F.when(F.col("next").isNull(), F.col("n")).otherwise(block_size)
    x = F.concat(F.array_repeat("carry", F.col("lead")), "x", F.array_repeat(latest, size - F.col("n")))
    own = (found.drop("last").join(edges, ["record_name", "block"])
           .select("record_name", "block", F.when((F.col("lead") == 0) & (size == F.col("n")), F.col("x")).otherwise(x).alias("x")))
    after = edges.filter("next > block + 1").select("record_name", latest.alias("x"), F.explode(F.expr("sequence(block + 1, next - 1)")).alias("block"))
    leading = (edges.filter("previous is null and block > 0")
               .select("record_name", F.col("carry").alias("x"), F.explode(F.expr("sequence(0L, block - 1)")).alias("block")))
    gaps = after.unionByName(leading).repartition("record_name", "block")
    return own.unionByName(gaps.select("record_name", "block", F.array_repeat("x", F.lit(block_size)).alias("x")))


def series_blocks(files: DataFrame, samples: DataFrame) -> DataFrame:
    """The gap-filled first-lead series of every signal record as blocks ``(record_name, block, x)``.

    Repeated deliveries of a line collapse to the earliest one (the line with the
    smallest number when two lines claim one sample number).  The merged lines
    are written once, so the result can be read repeatedly.
    """
    sig = broadcast_if_small(signal_files(files).select("file_id", "record_name"))
    lines = (samples.filter((F.col("line_no") >= 2) & (F.col("sample_no") >= 0)).join(sig.select("file_id"), "file_id", "left_semi")
             .withColumn("lead_1", F.coalesce("lead_1", F.lit(""))))
    packed = pack_lines(lines, "file_id", "sample_no", ("lead_1",), at_once=_LINES_AT_ONCE).join(sig, "file_id")
    return _complete(packed.groupBy("record_name", "block").applyInArrow(_merge_lines, _FOUND), BLOCK)


def record_series(files: DataFrame, samples: DataFrame) -> DataFrame:
    """The gap-filled first-lead series of every signal record as rows."""
    return to_rows(series_blocks(files, samples), "x")


def fill_series(values: DataFrame, block_size: int = BLOCK) -> DataFrame:
    """Complete, gap-filled series ``(record_name, sample_idx, x)`` from sparse values.

    ``values`` holds ``(record_name, sample_idx, amplitude)`` with at most one
    row per index.  Every index ``0..n-1`` appears once in the output.
    """
    def merge(key, rows):
        amplitude = rows.column("amplitude").combine_chunks()
        return _found(key, rows.column("sample_idx").to_numpy() - key[1].as_py() * block_size,
                      amplitude.fill_null(0).to_numpy(), amplitude.is_valid().to_numpy(zero_copy_only=False))

    found = (values.select("record_name", "sample_idx", F.col("amplitude").cast("int").alias("amplitude"), _block(block_size).alias("block"))
             .groupBy("record_name", "block").applyInArrow(merge, _FOUND))
    return to_rows(_complete(found, block_size), "x", block_size=block_size)


def denoised_length(n):
    """Length of the denoised series: one more than ``n`` when ``n`` is odd and >= 14."""
    return F.when((n % 2 == 1) & (n >= 14), n + 1).otherwise(n)


def zscore(series: DataFrame, value_col: str = "x") -> DataFrame:
    """``(record_name, sample_idx, value)``: per-record z-scores with population sd.

    A record whose values are all equal gets null at every index instead of a
    division by zero.  Statistics are one partially aggregated row per record,
    joined to the blocks before they are expanded.
    """
    blocks = as_blocks(series, value_col)
    v = F.col(value_col)
    stats = small_side(to_rows(blocks, value_col).groupBy("record_name")
                       .agg(F.avg(v).alias("_mean"), F.stddev_pop(v).alias("_sd"),
                            F.coalesce(F.min(v) == F.max(v), F.lit(True)).alias("_constant")), "zscore_stats")
    return (to_rows(blocks.join(stats, "record_name"), value_col)
            .select("record_name", "sample_idx", F.when(~F.col("_constant"), (v - F.col("_mean")) / F.col("_sd")).alias("value")))
