"""Signal lines packed in blocks, so that repeated deliveries of a line meet at a few bytes per line.

One packed row holds the lines of one key (a file or a record) whose place, a line
or sample number, falls into one block.  Lines that follow each other and arrived
together form a stretch, which needs one line number, sample number and time
(``line_no``, ``sample_no``, ``received``, ``counts``).  The text of a cell
column stands in ``<column>_text``, cut by ``<column>_sizes``; size -1 is null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places per block.
BLOCK = 1 << 16
#: Lines that are packed at once.
LINES_AT_ONCE = 1 << 18
#: Stands for a null number or time; like null, it comes before all others.
NOTHING = -1 << 63

LEADS = ("lead_1", "lead_2")


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Lists of consecutive values; NaN becomes null."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, from_pandas=True))


def packed_schema(key: str, cells: tuple[str, ...] = LEADS) -> str:
    """The columns of packed lines; ``key`` is a name and a type."""
    texts = "".join(f", {c}_sizes array<int>, {c}_text binary" for c in cells)
    return f"{key}, block long, sample_no array<long>, line_no array<long>, received array<long>, counts array<int>{texts}"


def _key(lines: DataFrame, key: str) -> str:
    return f"{key} {lines.schema[key].dataType.simpleString()}"


def _number(value) -> Column:
    return F.coalesce(value.cast("long"), F.lit(NOTHING))


def pack_lines(lines: DataFrame, key: str, place: str = "line_no", cells: tuple[str, ...] = LEADS, block_size: int = BLOCK,
               at_once: int = LINES_AT_ONCE) -> DataFrame:
    """Pack lines, in whatever order they come, into rows of one ``key`` and one block of ``place``."""
    def packed(lines: pa.Table) -> pa.RecordBatch:
        code = lambda: lines.column(key).combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        lines = lines.take(np.lexsort((lines.column(place).to_numpy(), code())))
        number, line, received = (lines.column(c).to_numpy() for c in ("sample_no", "line_no", "received"))
        block, n = lines.column(place).to_numpy() // block_size, lines.num_rows
        new_row = np.append(True, (np.diff(code()) != 0) | (np.diff(block) != 0))
        begins = new_row | np.append(True, (np.diff(number) != 1) | (np.diff(line) != 1) | (np.diff(received) != 0))
        row, first = np.flatnonzero(new_row), np.flatnonzero(begins)
        of_rows = np.append(np.searchsorted(first, row), len(first))
        out = {key: lines.column(key).combine_chunks().take(pa.array(row)), "block": block[row], "sample_no": list_array(number[first], of_rows),
               "line_no": list_array(line[first], of_rows), "received": list_array(received[first], of_rows),
               "counts": list_array(np.diff(np.append(first, n)).astype(np.int32), of_rows)}
        for c in cells:
            known = lines.column(c).is_valid().to_numpy()
            text = pc.fill_null(pc.cast(lines.column(c), pa.large_binary()), b"").combine_chunks()
            at = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + n + 1]
            ends = pa.array(at[np.append(row, n)] - at[0], pa.int32())
            data = (text.buffers()[2] or pa.py_buffer(b""))[int(at[0]):int(at[-1])]
            out[f"{c}_sizes"] = list_array(np.where(known, np.diff(at), -1).astype(np.int32), np.append(row, n))
            out[f"{c}_text"] = pa.Array.from_buffers(pa.binary(), len(row), [None, ends.buffers()[1], data])
        return pa.record_batch(out)

    def pack(batches):
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= at_once:
                yield packed(pa.Table.from_batches(held))
                held, n = [], 0
        if n:
            yield packed(pa.Table.from_batches(held))

    rows = lines.select(key, *(_number(F.col(c)).alias(c) for c in ("sample_no", "line_no")),
                        _number(F.unix_micros("received_at")).alias("received"), *cells)
    return rows.mapInArrow(pack, packed_schema(_key(lines, key), cells))


class Unpacked:
    """The lines of some packed rows as arrays, in the order in which they stand there."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        counts = self._flat("counts")
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        spread = lambda name: np.repeat(self._flat(name), counts)
        self.sample_no, self.line_no, self.received = spread("sample_no") + within, spread("line_no") + within, spread("received")

    def _flat(self, name: str) -> np.ndarray:
        return self.rows.column(name).combine_chunks().flatten().to_numpy()

    def cells(self, name: str) -> pa.Array:
        """The text of a cell column."""
        sizes = self._flat(f"{name}_sizes")
        ends = np.concatenate([[0], np.cumsum(np.maximum(sizes, 0))]).astype(np.int32)
        data = pa.py_buffer(b"".join(self.rows.column(f"{name}_text").to_pylist()))
        return pa.Array.from_buffers(pa.string(), len(sizes), [pa.array(sizes >= 0).buffers()[1], pa.py_buffer(ends), data])


def text_order(cells: pa.Array) -> np.ndarray:
    """Numbers that order texts by their bytes, null first."""
    coded = cells.cast(pa.binary()).dictionary_encode()
    texts = coded.dictionary.to_pylist()
    rank = np.empty(len(texts) + 1, np.int64)
    rank[sorted(range(len(texts)), key=texts.__getitem__)] = np.arange(len(texts))
    rank[-1] = -1
    return rank[coded.indices.fill_null(-1).to_numpy()]


def earliest_lines(packed: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` and line: its earliest delivery, and how many ``copies`` came.

    Deliveries of the same instant are ordered by their cells, then by sample
    number, so the choice never depends on the order of the lines.
    """
    def merge(group, rows):
        lines = Unpacked(rows)
        leads = {c: lines.cells(c) for c in LEADS}
        order = np.argsort(lines.line_no, kind="stable")
        begins = np.append(True, np.diff(lines.line_no[order]) != 0)
        if not begins.all():
            order = np.lexsort((lines.sample_no, *(text_order(leads[c]) for c in reversed(LEADS)), lines.received, lines.line_no))
        first = np.flatnonzero(begins)
        kept = order[first]
        return pa.table({key: pa.repeat(group[0], len(kept)), "line_no": lines.line_no[kept], "sample_no": lines.sample_no[kept],
                         **{c: v.take(pa.array(kept)) for c, v in leads.items()}, "received": lines.received[kept],
                         "copies": np.diff(np.append(first, len(order)))})

    found = packed.groupBy(key, "block").applyInArrow(
        merge, f"{_key(packed, key)}, line_no long, sample_no long, lead_1 string, lead_2 string, received long, copies long")
    known = lambda c, value: F.when(F.col(c) != NOTHING, value)
    return found.select(key, *(known(c, F.col(c)).alias(c) for c in ("line_no", "sample_no")), *LEADS,
                        known("received", F.timestamp_micros("received")).alias("received_at"), "copies")
