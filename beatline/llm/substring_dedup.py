"""Remove long passages that occur more than once, with a sampled suffix array.

Every window of ``length`` bytes picks the suffix inside it whose first bytes have
the smallest hash.  Windows with equal text pick the same suffix, so it is enough
to sort the picked ones, about one in a hundred.  Spark samples splitters and
range-partitions the suffixes by their leading bytes; each bucket sorts locally,
key after key, and neighbours are compared, also across bucket borders.

A picked suffix stands for a range of windows.  If the text that all of them cover
has an equal neighbour, the range is repeated as a whole.  If neighbours share only
the leading bytes, the range goes on to the next level, which looks at single windows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.llm.grouping import small
from beatline.llm.text import slices, utf8
from beatline.session import stage

LENGTH = 400

#: Widths of the window ranges at the levels after the first.
STEPS = (32, 1)

#: Positions that one pass holds in memory, and the bits that number them.
BLOCK = 1 << 20
_POSITION = np.uint64((1 << 21) - 1)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

SUFFIXES = "key long, at long, low long, high long, lead long, whole long"
_COLUMNS = ["key", "at", "low", "high", "lead", "whole"]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Ranges:
    """Hashes of any range of a text in constant time: equal bytes give equal hashes."""

    _up = _powers(_BASE, BLOCK + 2)
    _down = _powers(_INVERSE, BLOCK + 2)

    def __init__(self, data: np.ndarray):
        if len(data) >= len(Ranges._up):
            Ranges._up, Ranges._down = _powers(_BASE, 2 * len(data)), _powers(_INVERSE, 2 * len(data))
        self.data = data
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[:len(data)], out=self.sums[1:])

    def __call__(self, start, end) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self._down[start])

    def lead(self, start: np.ndarray, end) -> np.ndarray:
        """Sorts by the first four bytes, then by a hash of the range."""
        first = np.zeros(len(start), np.uint64)
        for k in range(4):
            first = first << np.uint64(8) | self.data[start + k]
        return (first << np.uint64(32) | self(start, end) >> np.uint64(32)).view(np.int64)


def picked_suffixes(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The picked suffixes of rows that lie side by side in ``data``, with the windows each stands for.

    ``at``, ``low`` and ``high`` are positions in ``data``: of the suffix, and of its first and last window start.
    """
    width = max(4, length * 8 // 25)  # leading bytes that choose the suffix
    n = len(data) - length + 1
    inside = np.zeros(max(n, 0) + 1, np.int8)
    fits = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][fits], 1)
    np.add.at(inside, offsets[1:][fits] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[:-1]))
    if not len(starts):
        return {c: np.empty(0, np.int64) for c in _COLUMNS[1:]}
    hashes = Ranges(data)
    every = np.arange(len(data) - width + 1)
    smallest = hashes(every, every + width) & ~_POSITION | every.astype(np.uint64)
    left, span = length - width + 1, 1
    while span * 2 <= left:  # minima over twice as many positions at each turn
        smallest = np.minimum(smallest[:-span], smallest[span:])
        span *= 2
    if span < left:
        smallest = np.minimum(smallest[:len(smallest) - (left - span)], smallest[left - span:])
    at = (smallest[starts] & _POSITION).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)])
    low, high, at = starts[first], starts[np.r_[first[1:], len(starts)] - 1], at[first]
    place = _mixed(((at - low) << 20 | (at - high)).astype(np.uint64))
    return {"at": at, "low": low, "high": high, "lead": hashes.lead(at, at + width), "whole": (hashes(low, high + length) ^ place).view(np.int64)}


def narrower(data: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, length: int, step: int) -> dict[str, np.ndarray]:
    """Cut window ranges into pieces of ``step`` windows, aligned to the suffix; ``lead`` is the text that all windows of a piece share."""
    least, most = (at - high) // step, (at - low) // step
    count = most - least + 1
    which = np.repeat(np.arange(len(at)), count)
    piece = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + least[which]
    at = at[which]
    newest, oldest = np.minimum(high[which], at - piece * step), np.maximum(low[which], at - piece * step - step + 1)
    shared = at - piece * step
    hashes = Ranges(data)
    place = _mixed(((at - oldest) << 20 | (at - newest)).astype(np.uint64))
    return {"at": at, "low": oldest, "high": newest, "lead": hashes.lead(shared, shared - step + 1 + length),
            "whole": (hashes(oldest, newest + length) ^ place).view(np.int64)}


def _suffix_batch(key: np.ndarray, found: dict[str, np.ndarray], base) -> pa.RecordBatch:
    shifted = {c: found[c] - base if c in ("at", "low", "high") else found[c] for c in _COLUMNS[1:]}
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (key, *shifted.values())], names=_COLUMNS)


def first_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """The picked suffixes of all (key, text) rows, as positions in their texts."""
    def suffixes(batches):
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            keys = batch.column("key").to_numpy()
            for i, j in slices(offsets, BLOCK):
                for begin in range(offsets[i], max(offsets[j] - length + 1, offsets[i] + 1), BLOCK):  # a longer row in overlapping blocks
                    end = min(begin + BLOCK + length - 1, offsets[j])
                    borders = np.clip(offsets[i:j + 1], begin, end)
                    found = picked_suffixes(data[begin:end], borders - begin, length)
                    row = np.searchsorted(offsets[i:j + 1], found["low"] + begin, "right") - 1 + i
                    yield _suffix_batch(keys[row], found, offsets[row] - begin)
    return texts.mapInArrow(suffixes, SUFFIXES)


def next_suffixes(work: DataFrame, length: int, step: int) -> DataFrame:
    """Narrower window ranges of (key, text, ranges) rows."""
    def suffixes(batches):
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for i, (key, ranges) in enumerate(zip(batch.column("key").to_pylist(), batch.column("ranges"))):
                at, low, high = (ranges.values.field(k).to_numpy() for k in range(3))
                for part in range(0, len(at), 20_000):
                    cut = slice(part, part + 20_000)
                    found = narrower(data[offsets[i]:offsets[i + 1]], at[cut], low[cut], high[cut], length, step)
                    yield _suffix_batch(np.full(len(found["at"]), key), found, 0)
    return work.select("key", "text", "ranges").mapInArrow(suffixes, SUFFIXES)


def compare_neighbours(suffixes: DataFrame) -> DataFrame:
    """Sort suffixes and tell, per suffix, if a neighbour equals it (``same``) or only starts alike (``alike``).

    Ties are broken by position, so that a passage of any frequency spreads over
    many buckets.  The first and last row of each bucket are compared across
    the borders afterwards; there are two for each bucket.
    """
    order = ["lead", "whole", "key", "at", "low"]

    def compared(batches):
        bucket, held = TaskContext.get().partitionId(), None

        def judged(rows: np.ndarray, before: np.ndarray | None, after: np.ndarray | None) -> pa.RecordBatch:
            around = np.concatenate([rows[:1] if before is None else before, rows, rows[-1:] if after is None else after])
            lead, whole = around[:, 4], around[:, 5]
            start, equal = lead[1:] == lead[:-1], (lead[1:] == lead[:-1]) & (whole[1:] == whole[:-1])
            if before is None:
                start[0] = equal[0] = False
            if after is None:
                start[-1] = equal[-1] = False
            unlike = start & ~equal
            same, alike = equal[1:] | equal[:-1], unlike[1:] | unlike[:-1]
            edge = np.zeros(len(rows), bool)
            edge[0] |= before is None
            edge[-1] |= after is None
            keep = same | alike | edge
            return pa.RecordBatch.from_arrays(
                [*(pa.array(rows[keep, k]) for k in range(6)), pa.array(same[keep]), pa.array(alike[keep]), pa.array(edge[keep]),
                 pa.array(np.full(keep.sum(), bucket), pa.int32())], names=[*_COLUMNS, "same", "alike", "edge", "bucket"])

        before = None
        for batch in batches:
            if batch.num_rows:
                rows = np.column_stack([batch.column(c).to_numpy() for c in _COLUMNS])
                if held is not None:
                    yield judged(held, before, rows[:1])
                    before = held[-1:]
                held = rows
        if held is not None:
            yield judged(held, before, None)

    # Written first, since splitters are sampled from the suffixes before they are dealt out.
    ranged = stage(suffixes, "suffixes").repartitionByRange(*order).sortWithinPartitions(*order)
    judged = stage(ranged.mapInArrow(compared, f"{SUFFIXES}, same boolean, alike boolean, edge boolean, bucket int"), "suffix-neighbours")
    across = Window.orderBy("bucket", *order)
    edges = judged.filter("edge").select("bucket", *order, "high", "same", "alike")
    for side in (F.lag, F.lead):
        touches = F.coalesce((side("bucket").over(across) != F.col("bucket")) & (side("lead").over(across) == F.col("lead")), F.lit(False))
        equal = touches & (side("whole").over(across) == F.col("whole"))
        edges = edges.withColumn(f"same_{side.__name__}", equal).withColumn(f"alike_{side.__name__}", touches & ~equal)
    settled = edges.select("key", "at", "low", "high", (F.col("same") | F.col("same_lag") | F.col("same_lead")).alias("same"),
                           (F.col("alike") | F.col("alike_lag") | F.col("alike_lead")).alias("alike"))
    return judged.filter("not edge").select(*settled.columns).unionByName(settled).filter("same or alike")


def repeated_ranges(texts: DataFrame, length: int = LENGTH, steps: tuple[int, ...] = STEPS) -> tuple[DataFrame, DataFrame]:
    """The repeated byte ranges of (key, text) rows as (key, start, end), which may overlap, and the texts that hold them."""
    found = stage(compare_neighbours(first_suffixes(texts, length)), "repeated-ranges")
    # Only texts that share something go on; later levels never touch the others.
    shared = found.groupBy("key").agg(F.count("*").alias("n")).select("key")
    active = stage(texts.join(small(stage(shared, "shared-texts")), "key", "left_semi"), "repeating-texts")
    ranges = found.filter("same").select("key", F.col("low").alias("start"), (F.col("high") + length).alias("end"))
    for step in steps:
        work = found.filter("alike").groupBy("key").agg(F.collect_set(F.struct("at", "low", "high")).alias("ranges"))
        found = stage(compare_neighbours(next_suffixes(active.join(work, "key"), length, step)), "repeated-ranges")
        ranges = ranges.unionByName(found.filter("same").select("key", F.col("low").alias("start"), (F.col("high") + length).alias("end")))
    return ranges, active


def remove_repeated_passages(documents: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text",
                             steps: tuple[int, ...] = STEPS) -> DataFrame:
    """Remove every byte that lies in a ``length``-byte string which also starts elsewhere in the table.

    One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256`` of the remaining bytes, and ``spans``, the removed
    runs.  All occurrences go, the first one included; a cut may fall inside a
    character.  Null counts as empty; rows that repeat both id and text are
    copies of each other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = documents.select(F.xxhash64(F.col(id_col), text).alias("key"), text.cast("binary").alias("text"))
    ranges, active = repeated_ranges(texts, length, steps)

    def cut(batches):
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            removed, digests, spans = [], [], []
            for i, own in enumerate(batch.column("ranges")):
                text = data[offsets[i]:offsets[i + 1]]
                depth = np.zeros(len(text) + 1, np.int64)
                np.add.at(depth, own.values.field(0).to_numpy(), 1)
                np.add.at(depth, own.values.field(1).to_numpy(), -1)
                gone = np.cumsum(depth[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2)
                removed.append(int(gone.sum()))
                digests.append(hashlib.sha256(text[~gone].tobytes()).hexdigest())
                spans.append([{"start": int(s), "end": int(e)} for s, e in edges])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(removed, pa.int64()), pa.array(digests, pa.string()), pa.array(spans, pa.list_(span))],
                                             names=["key", "n_removed", "sha", "spans"])

    owned = ranges.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    changed = (active.join(owned, "key").select("key", "text", "ranges")
               .mapInArrow(cut, "key long, n_removed long, sha string, spans array<struct<start:bigint,end:bigint>>").dropDuplicates(["key"]))
    every = documents.select(F.col(id_col), F.xxhash64(F.col(id_col), text).alias("key"), F.octet_length(text).cast("long").alias("n_bytes"),
                             F.sha2(text.cast("binary"), 256).alias("full_sha"))
    return every.join(changed, "key", "left").select(
        id_col, "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("sha", "full_sha").alias("kept_sha256"), "spans")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the passages of 400 bytes or more removed that occur elsewhere too."""
    return remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
