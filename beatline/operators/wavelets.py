"""Multilevel sym4 wavelet denoising of every recording.

Denoising decomposes each series to depth ``L = max(0, floor(log2(n / 7)))``
with symmetric boundary extension, soft-thresholds every detail band at
``ratio`` times the band's largest signed coefficient, and reconstructs.
Depth and thresholds depend on the whole recording, so a recording is never
cut into independent pieces.

Two exact execution paths give the same result:

- recordings of at most ``max_group_samples`` samples are handled whole by one
  task each, which gets and returns blocks of values (see ``series``);
- longer recordings are cut into blocks that overlap by what the filters reach.
  A block filters its whole array through ``PASS_LEVELS`` levels at once, so a
  pass shortens the series 256-fold and a few passes do for any length.  No task
  ever holds a whole recording.

Band numbering: band 0 is the final approximation, band ``j`` the detail
coefficients of level ``j`` (band 1 the finest).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.functions.joins import small_side
from beatline.operators.beats import slice_windows
from beatline.operators.series import BLOCK, as_blocks, block_offsets, list_array, to_blocks, to_rows
from beatline.session import cut_lineage

# sym4 decomposition low-pass filter taps.
SYM4_LO = [
    -0.07576571478927333, -0.02963552764599851, 0.49761866763201545, 0.8037387518059161,
    0.29785779560527736, -0.09921954357684722, -0.012603967262037833, 0.0322231006040427,
]
# High-pass taps follow from the quadrature mirror relation hi[k] = (-1)^(k+1) lo[7-k].
SYM4_HI = [(-1) ** (k + 1) * SYM4_LO[7 - k] for k in range(8)]
FILTER_LEN = len(SYM4_LO)

DEFAULT_RATIO = 0.04
DEFAULT_MAX_GROUP_SAMPLES = 4_000_000

_LO = np.array(SYM4_LO)
_HI = np.array(SYM4_HI)


# ---------------------------------------------------------------------------
# Array kernels, run inside tasks on one recording's NumPy array.

def max_level(n: int) -> int:
    """Largest ``L >= 0`` with ``7 * 2**L <= n``; 0 when ``n < 14``."""
    level = 0
    while 7 * (2 ** (level + 1)) <= n:
        level += 1
    return level


def dwt_step(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One analysis step: approximation and detail, each ``(p + 7) // 2`` long."""
    q = (len(s) + FILTER_LEN - 1) // 2
    ext = np.pad(s, FILTER_LEN - 1, mode="symmetric")
    a = np.convolve(ext, _LO)[FILTER_LEN:FILTER_LEN + 2 * q:2]
    d = np.convolve(ext, _HI)[FILTER_LEN:FILTER_LEN + 2 * q:2]
    return a, d


def idwt_step(a: np.ndarray, d: np.ndarray) -> np.ndarray:
    """One synthesis step from equal-length bands, ``2q - 6`` values."""
    q = len(a)
    up_a = np.zeros(2 * q)
    up_d = np.zeros(2 * q)
    up_a[::2] = a
    up_d[::2] = d
    y = np.convolve(up_a, _LO[::-1]) + np.convolve(up_d, _HI[::-1])
    return y[FILTER_LEN - 2:FILTER_LEN - 2 + 2 * q - (FILTER_LEN - 2)]


def wavedec(x: np.ndarray, level: int) -> list[np.ndarray]:
    """Bands ``[A_L, D_L, ..., D_1]`` in storage order band 0, L, ..., 1."""
    details = []
    a = np.asarray(x, dtype=float)
    for _ in range(level):
        a, d = dwt_step(a)
        details.append(d)
    return [a] + details[::-1]


def waverec(coeffs: list[np.ndarray]) -> np.ndarray:
    """Inverse of :func:`wavedec`."""
    a = coeffs[0]
    for d in coeffs[1:]:
        if len(a) == len(d) + 1:
            a = a[:-1]
        a = idwt_step(a, d)
    return a


def shrink(d: np.ndarray, t: float) -> np.ndarray:
    """``sign(d) * max(|d| - t, 0)``."""
    return np.sign(d) * np.maximum(np.abs(d) - t, 0.0)


def soft_threshold(d: np.ndarray, ratio: float) -> np.ndarray:
    """:func:`shrink` with ``t = ratio * max(d)`` (signed maximum)."""
    return shrink(d, ratio * np.max(d)) if len(d) else d


def denoise_array(x: np.ndarray, ratio: float = DEFAULT_RATIO) -> np.ndarray:
    coeffs = wavedec(x, max_level(len(x)))
    coeffs = [coeffs[0]] + [soft_threshold(d, ratio) for d in coeffs[1:]]
    return waverec(coeffs)


# ---------------------------------------------------------------------------
# Spark expressions.

def level_expr(n: Column) -> Column:
    """Decomposition depth as a column: the largest ``L`` with ``7 * 2^L <= n``."""
    def span(level: Column) -> Column:
        return F.lit(7.0) * F.pow(F.lit(2.0), level)

    guess = F.greatest(F.lit(0), F.floor(F.log2(n / 7.0)).cast("int"))
    up = F.when(span(guess + 1) <= n, guess + 1).otherwise(guess)
    return F.when(n < 14, F.lit(0)).otherwise(
        F.when(span(up) > n, up - 1).otherwise(up)).cast("int")


# ---------------------------------------------------------------------------
# Grouped (one recording per task) path.

#: Bands come in stretches: the coefficients of consecutive indices from ``start`` on.
BANDS = "record_name string, band int, start long, coeff array<double>"
SERIES_BLOCKS = "record_name string, block long, value array<double>"


def _clean_schema(columns: tuple[str, ...]) -> str:
    return ", ".join(["record_name string, block long", *(f"{c} array<double>" for c in columns)])


def _joined(table: pa.Table, column: str, place: str = "block") -> np.ndarray:
    """The values of consecutive blocks or stretches as one array."""
    return table.sort_by(place).column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)


def _named(key, n: int) -> pa.Array:
    return pa.array([key[0].as_py()] * n, pa.string())


def _decompose_group(key, table):
    x = _joined(table, "x")
    coeffs = wavedec(x, max_level(len(x)))
    bands = [0] + list(range(len(coeffs) - 1, 0, -1))
    offsets = [block_offsets(len(c)) for c in coeffs]
    counts = [len(o) - 1 for o in offsets]
    starts = np.cumsum([0] + [len(c) for c in coeffs])
    return pa.table({"record_name": _named(key, sum(counts)), "band": pa.array(np.repeat(bands, counts), pa.int32()),
                     "start": pa.array(np.concatenate([o[:-1] for o in offsets]), pa.int64()),
                     "coeff": list_array(np.concatenate(coeffs), np.concatenate([o[:-1] + s for o, s in zip(offsets, starts)] + [starts[-1:]]))})


def _reconstruct_group(key, table):
    band = table.column("band").to_numpy()
    own = lambda b: _joined(table.filter(pa.array(band == b)), "coeff", "start")
    y = waverec([own(b) for b in [0, *range(int(band.max()), 0, -1)]])
    offsets = block_offsets(len(y))
    return pa.table({"record_name": _named(key, len(offsets) - 1), "block": pa.array(np.arange(len(offsets) - 1)), "value": list_array(y, offsets)})


def _make_denoise_group(ratio: float, columns: tuple[str, ...], reach: int):
    def denoise_group(key, table):
        x = _joined(table, "x")
        y = denoise_array(x, ratio)
        out = {"y": y}
        if "z" in columns:
            flat = len(x) == 0 or np.isnan(x).any() or np.all(x == x[0])
            out["z"] = np.full(len(y), np.nan) if flat else (y - y.mean()) / y.std()
        offsets = block_offsets(len(y))
        if reach:
            parts = [slice(a, b + reach) for a, b in zip(offsets[:-1], offsets[1:])]
            out = {c: np.concatenate([v[p] for p in parts]) for c, v in out.items()}
            offsets = np.cumsum([0] + [len(y[p]) for p in parts])
        return pa.table({"record_name": _named(key, len(offsets) - 1), "block": pa.array(np.arange(len(offsets) - 1)),
                         **{c: list_array(out[c], offsets) for c in columns}})
    return denoise_group


# ---------------------------------------------------------------------------
# Path by overlapping blocks, for recordings too long for one task.

#: Levels that a block goes through at once.
PASS_LEVELS = 8
#: Samples per task.  Denoising returns these blocks as those of a series.
BLOCK_SAMPLES = BLOCK
#: A step reaches 6 values back, and an end mirrors up to 7; counted at the deepest level of a pass.
ANALYSIS_HALO = 16
#: Coefficients beyond a block's end that its samples need, at any level.
SYNTHESIS_HALO = 8

#: Long series and bands travel as stretches: the values ``v`` of consecutive indices from ``start`` on.
_APPROXIMATIONS = "record_name string, p long, level int, length long, peaks array<double>, start long, v array<double>"
_BAND_STRETCHES = "record_name string, band int, start long, v array<double>"
_STRETCHES = "record_name string, start long, v array<double>"


def _dwt_part(s: np.ndarray, start: int, p: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """:func:`dwt_step` for the stretch of a series of length ``p`` that begins at ``start``.

    Returns the coefficients that the stretch determines, the index of the first
    one, and the length of the whole band.
    """
    q, reach = (p + FILTER_LEN - 1) // 2, FILTER_LEN - 1
    at_start, at_end = start == 0, start + len(s) == p
    ext = np.pad(s, (reach * at_start, reach * at_end), mode="symmetric")
    origin = start - reach * at_start
    first = 0 if at_start else (start + reach) // 2
    last = q - 1 if at_end else (start + len(s)) // 2 - 1
    wanted = slice(2 * first + 1 - origin, 2 * last + 2 - origin, 2)
    return np.convolve(ext, _LO)[wanted], np.convolve(ext, _HI)[wanted], first, q


def _idwt_part(values: np.ndarray, first: int, detail: np.ndarray, start: int) -> tuple[np.ndarray, int]:
    """:func:`idwt_step` where a stretch of approximations and one of details overlap, and the first index of the result."""
    low, high = max(first, start), min(first + len(values), start + len(detail))
    if high - low < FILTER_LEN // 2:
        return np.empty(0), 2 * low
    return idwt_step(values[low - first:high - first], detail[low - start:high - start]), 2 * low


def _in_order(table: pa.Table) -> tuple[np.ndarray, int]:
    """The values of stretches that follow each other, and the first index."""
    if not table.num_rows:
        return np.empty(0), 0
    table = table.sort_by("start")
    return table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False), table.column("start")[0].as_py()


def _stretches(name: str, parts: list[tuple[int, np.ndarray]], **columns) -> pa.Table:
    """``(start, values)`` of one record as rows, without the empty ones; ``columns`` hold a value per part."""
    kept = [i for i, (_, v) in enumerate(parts) if len(v)]
    return pa.table({"record_name": pa.array([name] * len(kept), pa.string()),
                     **{c: pa.array([values[i] for i in kept], kind) for c, (values, kind) in columns.items()},
                     "start": pa.array([parts[i][0] for i in kept], pa.int64()),
                     "v": pa.array([parts[i][1] for i in kept], pa.list_(pa.float64()))})


def _dealt(stretches: DataFrame, size: Column, halo: Column) -> DataFrame:
    """Add ``block``: every block of ``size`` indices gets its own values and ``halo`` more on both sides."""
    end = F.col("start") + F.size("v")
    first, last = F.floor((F.col("start") - halo) / size), F.floor((end - 1 + halo) / size)
    low = F.greatest(F.col("start"), F.col("block") * size - halo)
    high = F.least(end, (F.col("block") + 1) * size + halo)
    others = [c for c in stretches.columns if c not in ("start", "v")]
    return (stretches.withColumn("block", F.explode(F.sequence(F.greatest(first, F.lit(0).cast("long")), last)))
            .select(*others, "block", low.alias("start"), F.slice("v", (low - F.col("start") + 1).cast("int"), (high - low).cast("int")).alias("v")))


def _analysed(values: np.ndarray, first: int, p: int, depths: int) -> tuple[np.ndarray, list[tuple[np.ndarray, int, int]]]:
    """The deepest approximations of a stretch, and each level's details with their first index and the length of their band."""
    details = []
    for _ in range(depths):
        values, detail, first, p = _dwt_part(values, first, p)
        details.append((detail, first, p))
    return values, details


def _own_parts(details: list[tuple[np.ndarray, int, int]], number: int, p: int, size: int) -> list[tuple[int, np.ndarray]]:
    """What block ``number``, of ``size`` samples, of a series of length ``p`` adds to the band of each level: its first index and its details."""
    own, is_last = number * size, number == (p - 1) // size
    return [(own >> d, v[(own >> d) - first:(q if is_last else (own + size) >> d) - first]) for d, (v, first, q) in enumerate(details, 1)]


def _long_series(series: DataFrame, levels: DataFrame) -> DataFrame:
    """Blocks ``(record_name, block, x)`` as stretches, with the length ``p`` and the depth ``level`` of their record."""
    return (series.join(levels.select("record_name", F.col("n").alias("p"), "level"), "record_name")
            .select("record_name", (F.col("block") * BLOCK).alias("start"), F.col("x").cast("array<double>").alias("v"), "p", "level"))


def _analysis_passes(values: DataFrame, top: int, reach: int = 0) -> list[tuple[int, DataFrame, DataFrame]]:
    """``(base, blocks, found)`` per pass of ``PASS_LEVELS`` levels.

    ``blocks`` are the approximations of level ``base`` as they are dealt to tasks.
    ``found`` holds those of the pass's deepest level, 256 times fewer, the
    ``length`` at level ``base``, and each block's largest detail per level
    (``peaks``).  Only ``found`` is written.  ``reach`` widens the blocks.
    """
    block_size, passes = BLOCK_SAMPLES, PASS_LEVELS

    def approximations(base: int):
        def approximate(key, table):
            name, number, p, level = (k.as_py() for k in key)
            deepest, details = _analysed(*_in_order(table), p, min(passes, level - base))
            own = _own_parts(details, number, p, block_size)
            _, first, q = details[-1]
            low, last = own[-1]
            return _stretches(name, [(low, deepest[low - first:low - first + len(last)])], p=([q], pa.int64()), level=([level], pa.int32()),
                              length=([p], pa.int64()), peaks=([[float(v.max()) for _, v in own]], pa.list_(pa.float64())))
        return approximate

    out = []
    for base in range(0, top, passes):
        blocks = _dealt(values.filter(F.col("level") > base), F.lit(block_size), F.lit((ANALYSIS_HALO << passes) + reach)).filter(F.col("block") * block_size < F.col("p"))
        found = cut_lineage(blocks.groupBy("record_name", "block", "p", "level").applyInArrow(approximations(base), _APPROXIMATIONS))
        out.append((base, blocks, found))
        values = found.select("record_name", "start", "v", "p", "level")
    return out


def _top_level(levels: DataFrame) -> int:
    return levels.agg(F.max("level")).first()[0] or 0


def decompose_distributed(series: DataFrame, levels: DataFrame) -> DataFrame:
    """Bands ``(record_name, band, start, v)`` of long recordings, in stretches.

    ``series`` holds blocks ``(record_name, block, x)``; ``levels`` is
    ``(record_name, n, level)`` for the same records, each of one level or more.
    """
    block_size, passes = BLOCK_SAMPLES, PASS_LEVELS

    def details_of(base: int):
        def detail(key, table):
            name, number, p, level = (k.as_py() for k in key)
            parts = _own_parts(_analysed(*_in_order(table), p, min(passes, level - base))[1], number, p, block_size)
            return _stretches(name, parts, band=([base + d for d in range(1, len(parts) + 1)], pa.int32()))
        return detail

    approximation = lambda rows: rows.select("record_name", F.lit(0).alias("band"), "start", "v")
    out = None
    for base, blocks, found in _analysis_passes(_long_series(series, levels), _top_level(levels)):
        own = (blocks.groupBy("record_name", "block", "p", "level").applyInArrow(details_of(base), _BAND_STRETCHES)
               .unionByName(approximation(found.filter(F.col("level") <= base + passes))))
        out = own if out is None else out.unionByName(own)
    return out


def reconstruct_distributed(coeffs: DataFrame) -> DataFrame:
    """Inverse transform of bands ``(record_name, band, start, v)``: stretches ``(record_name, start, v)`` of long recordings."""
    block_size, passes = BLOCK_SAMPLES, PASS_LEVELS

    def synthesise(key, table):
        """The samples of one block from its coefficients, the deepest ones first."""
        own = key[1].as_py() * block_size
        depths, details = table.column("depth").to_numpy(), table.column("detail").to_numpy(zero_copy_only=False)
        part = lambda mask: _in_order(table.filter(pa.array(mask)))
        values, first = part(~details)
        for depth in range(int(depths[~details].max()) if len(values) else 0, 0, -1):
            values, first = _idwt_part(values, first, *part(details & (depths == depth)))
        return _stretches(key[0].as_py(), [(own, values[max(own - first, 0):max(own + block_size - first, 0)])])

    levels = small_side(coeffs.groupBy("record_name").agg(F.max("band").alias("level")), "band_levels")
    rows = coeffs.join(levels, "record_name")
    columns = ["record_name", "start", "v"]
    approx = None
    for base in range((_top_level(levels) - 1) // passes * passes, -1, -passes):
        # A recording joins in the pass that holds its deepest level.
        start = rows.filter((F.col("band") == 0) & (F.col("level") > base) & (F.col("level") <= base + passes)).select(*columns, (F.col("level") - base).alias("depth"))
        detail = rows.filter((F.col("band") > base) & (F.col("band") <= base + passes)).select(*columns, (F.col("band") - base).alias("depth"))
        both = (start if approx is None else start.unionByName(approx)).withColumn("detail", F.lit(False)).unionByName(detail.withColumn("detail", F.lit(True)))
        blocks = _dealt(both, F.expr(f"shiftright({block_size}L, depth)"), F.lit(SYNTHESIS_HALO))
        approx = blocks.groupBy("record_name", "block").applyInArrow(synthesise, _STRETCHES)
        approx = (cut_lineage(approx) if base else approx).withColumn("depth", F.lit(passes))
    return approx.select(*columns)


def _cleaned(base: int, blocks: DataFrame, above: DataFrame, facts: DataFrame, make, schema: str, reach: int = 0) -> DataFrame:
    """What ``make(name, own, y, facts)`` returns for the denoised values ``y`` of every block, from index ``own`` on.

    ``above`` holds the denoised approximations of the pass's deepest level,
    ``facts`` one row per record.  Details are computed again from the signal,
    since they take several times its space.
    """
    block_size, passes = BLOCK_SAMPLES, PASS_LEVELS
    known = [c for c in facts.columns if c != "record_name"]

    def clean(key, table):
        fact, own = {c: table.column(c)[0].as_py() for c in known}, key[1].as_py() * block_size
        signal = table.column("signal").to_numpy(zero_copy_only=False)
        part = lambda mask: _in_order(table.filter(pa.array(mask)))
        _, details = _analysed(*part(signal), fact["length"], min(passes, fact["level"] - base))
        y, first = part(~signal)
        for (detail, start, _), limit in reversed(list(zip(details, fact["limits"]))):
            y, first = _idwt_part(y, first, shrink(detail, limit), start)
        return make(key[0].as_py(), own, y[own - first:own - first + block_size + reach], fact)

    size = F.expr(f"shiftright({block_size}L, least({passes}, level - {base}))")
    columns = ["record_name", "block", "start", "v"]
    deep = _dealt(above.join(facts.select("record_name", "level"), "record_name"), size, F.lit(SYNTHESIS_HALO + reach))
    both = (blocks.select(*columns, F.lit(True).alias("signal")).unionByName(deep.select(*columns, F.lit(False).alias("signal"))))
    return (both.join(facts, "record_name").filter(F.col("block") * block_size < F.col("length"))
            .groupBy("record_name", "block").applyInArrow(clean, schema))


def denoise_distributed(series: DataFrame, lengths: DataFrame, ratio: float, columns: tuple[str, ...], reach: int) -> DataFrame:
    """:func:`denoise_blocks` for long recordings, each of one level or more."""
    above = None
    for base, blocks, found in reversed(_analysis_passes(_long_series(series, lengths), _top_level(lengths), reach)):
        deepest = found.filter(F.col("level") <= base + PASS_LEVELS).select("record_name", "start", "v")
        above = deepest if above is None else above.unionByName(deepest)
        limits = F.array(*[F.max(F.get("peaks", F.lit(i))) * ratio for i in range(PASS_LEVELS)])
        facts = small_side(found.groupBy("record_name").agg(F.max("length").alias("length"), F.max("level").alias("level"), limits.alias("limits")), "denoising-limits")
        if base:
            above = cut_lineage(_cleaned(base, blocks, above, facts, lambda name, own, y, _: _stretches(name, [(own, y)]), _STRETCHES))

    if "z" in columns:
        def moments(name, own, y, _):
            return pa.table({"record_name": pa.array([name]), "n": pa.array([len(y)]), "mean": pa.array([y.mean()]), "squares": pa.array([((y - y.mean()) ** 2).sum()])})

        parts = cut_lineage(_cleaned(0, blocks, above, facts, moments, "record_name string, n long, mean double, squares double"))
        means = parts.groupBy("record_name").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_m"))
        spread = F.sqrt(F.sum(F.col("squares") + F.col("n") * F.pow(F.col("mean") - F.col("_m"), 2)) / F.sum("n"))
        scales = parts.join(means, "record_name").groupBy("record_name", F.col("_m").alias("mean")).agg(spread.alias("sd"))
        facts = small_side(facts.join(scales, "record_name").join(lengths.select("record_name", "flat"), "record_name"), "denoised-scales")

    def finished(name, own, y, fact):
        out = {"y": y}
        if "z" in columns:
            out["z"] = np.full(len(y), np.nan) if fact["flat"] else (y - fact["mean"]) / fact["sd"]
        return pa.table({"record_name": pa.array([name]), "block": pa.array([own // BLOCK]), **{c: list_array(out[c], np.array([0, len(y)])) for c in columns}})

    return _cleaned(0, blocks, above, facts, finished, _clean_schema(columns), reach)


def _spread(stretches: DataFrame, value: str, index: str) -> DataFrame:
    """One row per index of stretches."""
    others = [c for c in stretches.columns if c not in ("start", value)]
    return (stretches.select(*others, "start", F.posexplode(value).alias("_place", value))
            .select(*others, (F.col("start") + F.col("_place")).alias(index), value))


def threshold_coeffs(coeffs: DataFrame, ratio: float = DEFAULT_RATIO) -> DataFrame:
    """Soft-threshold every detail band at ``ratio`` times its largest signed coefficient.

    Band 0, the approximation, is unchanged.  The band maxima are one row per
    record and band, joined back.  ``coeffs`` may be rows or stretches; the result is rows.
    """
    packed = "start" in coeffs.columns
    largest = F.array_max("coeff") if packed else F.col("coeff")
    peaks = small_side(coeffs.filter(F.col("band") >= 1).groupBy("record_name", "band")
                       .agg((F.max(largest) * F.lit(ratio)).alias("_t")), "band_peaks")
    c = F.col("coeff")
    shrunk = F.signum(c) * F.greatest(F.abs(c) - F.col("_t"), F.lit(0.0))
    joined = coeffs.join(peaks, ["record_name", "band"], "left")
    return ((_spread(joined, "coeff", "coeff_idx") if packed else joined)
            .select("record_name", "band", "coeff_idx",
                    F.when(F.col("band") == 0, c).otherwise(shrunk).alias("coeff")))


# ---------------------------------------------------------------------------
# Hybrid entry points.  Those named ``_blocks`` and ``_stretches`` return arrays, the others rows; a series may come in either form.

def _split_by_length(series: DataFrame, lengths: DataFrame, max_group_samples: int):
    # Fewer than 14 values have no levels and need no passes.
    max_group_samples = max(max_group_samples, 13)
    small = lengths.filter(F.col("n") <= max_group_samples).select("record_name")
    large = lengths.filter(F.col("n") > max_group_samples)
    has_large = large.limit(1).count() > 0
    return (series.join(small, "record_name", "left_semi") if has_large else series,
            large if has_large else None)


def series_lengths_of(series: DataFrame) -> DataFrame:
    return (as_blocks(series).groupBy("record_name")
            .agg(F.max(F.col("block") * BLOCK + F.size("x")).alias("n"),
                 F.min(F.array_min("x")).alias("_lo"), F.max(F.array_max("x")).alias("_hi"))
            .select("record_name", "n", level_expr(F.col("n")).alias("level"),
                    F.coalesce(F.col("_lo") == F.col("_hi"), F.lit(True)).alias("flat")))


def wavelet_levels(series: DataFrame) -> DataFrame:
    """``(record_name, n, level)`` for every record of a series."""
    return series_lengths_of(series).select("record_name", "n", "level")


def decompose_stretches(series: DataFrame, max_group_samples: int = DEFAULT_MAX_GROUP_SAMPLES) -> DataFrame:
    """Wavelet bands of every record, in stretches: ``(record_name, band, start, coeff)``."""
    series = as_blocks(series)
    lengths = small_side(series_lengths_of(series), "series_lengths")
    small, large = _split_by_length(series, lengths, max_group_samples)
    out = small.groupBy("record_name").applyInArrow(_decompose_group, BANDS)
    return out if large is None else out.unionByName(decompose_distributed(series, large).withColumnRenamed("v", "coeff"))


def decompose(series: DataFrame, max_group_samples: int = DEFAULT_MAX_GROUP_SAMPLES) -> DataFrame:
    """Wavelet bands of every record: ``(record_name, band, coeff_idx, coeff)``."""
    return _spread(decompose_stretches(series, max_group_samples), "coeff", "coeff_idx")


def reconstruct(coeffs: DataFrame, max_group_samples: int = DEFAULT_MAX_GROUP_SAMPLES) -> DataFrame:
    """Series ``(record_name, sample_idx, value)`` rebuilt from wavelet bands, given as rows or stretches."""
    if "start" not in coeffs.columns:
        blocks = to_blocks(coeffs, "coeff", index="coeff_idx", keys=("record_name", "band"))
        coeffs = cut_lineage(blocks.select("record_name", "band", (F.col("block") * BLOCK).alias("start"), "coeff"))
    sizes = small_side(coeffs.filter(F.col("band") <= 1).groupBy("record_name").agg(F.sum(F.size("coeff")).alias("n")), "band_sizes")
    small, large = _split_by_length(coeffs, sizes, max_group_samples)
    out = to_rows(small.groupBy("record_name").applyInArrow(_reconstruct_group, SERIES_BLOCKS), "value")
    if large is not None:
        big = coeffs.join(large.select("record_name"), "record_name", "left_semi").withColumnRenamed("coeff", "v")
        out = out.unionByName(_spread(reconstruct_distributed(big).withColumnRenamed("v", "value"), "value", "sample_idx"))
    return out


def denoise_blocks(series: DataFrame, ratio: float = DEFAULT_RATIO, max_group_samples: int = DEFAULT_MAX_GROUP_SAMPLES,
                   columns: tuple[str, ...] = ("y", "z"), reach: int = 0) -> DataFrame:
    """Denoised (``y``) and z-scored (``z``) series in blocks: ``(record_name, block)`` and the ``columns`` asked for.

    ``z`` is null at every index of a record whose input values are all equal.
    With ``reach``, blocks also hold that many values that follow them; then
    ``columns`` names one.
    """
    series = as_blocks(series)
    lengths = small_side(series_lengths_of(series), "series_lengths")
    small, large = _split_by_length(series, lengths, max_group_samples)
    out = small.groupBy("record_name").applyInArrow(_make_denoise_group(ratio, columns, reach), _clean_schema(columns))
    return out if large is None else out.unionByName(denoise_distributed(series, large, ratio, columns, reach))


def denoised_windows(series: DataFrame, positions: DataFrame, w: int, ratio: float = DEFAULT_RATIO,
                     max_group_samples: int = DEFAULT_MAX_GROUP_SAMPLES) -> DataFrame:
    """Add ``features`` to every position ``pos`` of a record: the ``2 * w`` values around it of the denoised, z-scored series.

    A recording that one task handles meets its positions there, so only the
    windows leave the task and the denoised series is never shuffled.
    """
    series = as_blocks(series)
    lengths = small_side(series_lengths_of(series), "series_lengths")
    small, large = _split_by_length(series, lengths, max_group_samples)
    if large is not None:
        positions = cut_lineage(positions)
    columns = positions.columns
    clean = _make_denoise_group(ratio, ("z",), 0)

    def cut(key, blocks, at):
        n = at.num_rows if blocks.num_rows else 0
        at = at.select(columns).slice(0, n)
        z = _joined(clean(key, blocks), "z") if n else np.empty(0)
        windows = z[at.column("pos").to_numpy()[:, None] + np.arange(-w, w)] if n else z
        return at.append_column("features", list_array(windows.ravel(), np.arange(n + 1) * 2 * w))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in positions.schema) + ", features array<double>"
    out = small.groupBy("record_name").cogroup(positions.groupBy("record_name")).applyInArrow(cut, schema)
    if large is None:
        return out
    return out.unionByName(slice_windows(denoise_distributed(series, large, ratio, ("z",), 2 * w - 1), positions, w, value_col="z"))


def denoise(series: DataFrame, ratio: float = DEFAULT_RATIO,
            max_group_samples: int = DEFAULT_MAX_GROUP_SAMPLES) -> DataFrame:
    """Denoised and z-scored series ``(record_name, sample_idx, y, z)``; see :func:`denoise_blocks`."""
    return to_rows(denoise_blocks(series, ratio, max_group_samples), "y", "z")
