"""R peaks of heartbeats, found from the signal alone.

A heartbeat's main peak is steep on both sides, so it shows as a burst of slope
energy.  A burst counts when it is the largest within the dead time and reaches
a share of what beats nearby usually have; its peak is the sample farthest from
the local baseline.

"Nearby" is a few seconds, never the whole recording.  A peak therefore depends
on a bounded stretch of signal, recordings are cut into blocks that overlap by
that stretch, and the result is the same for any block size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.operators.series import BLOCK, as_blocks

#: All lengths are samples; 360 of them are one second.
DEAD_TIME = 72        # two peaks are at least 200 ms apart
SLOPE_SPAN = 4        # the slope at i is x[i + 4] - x[i - 4]
BURST = 27            # energy is summed over 75 ms to both sides
SECONDS_AROUND = 4    # usual energy: the median over 9 windows, one second apart
WINDOW = 360          # each of them reaches one second to both sides
MIN_SHARE = 1 / 16    # of the usual energy, which is a quarter of the usual slope
BASELINE = 72

#: How far a peak looks: it may lose to a neighbour, whose burst looks around in turn.
HALO = 2 * (DEAD_TIME + 2 * BURST) + SECONDS_AROUND * 360 + WINDOW + BURST + SLOPE_SPAN + BASELINE

_MAX_SLOPE = 1 << 20  # keeps sums of squares within 64-bit integers


def _largest_within(values: np.ndarray, reach: int) -> np.ndarray:
    """Per index, the largest value at most ``reach`` places away (van Herk's two running maxima)."""
    width = 2 * reach + 1
    n = len(values)
    padded = np.full(-(-(n + 2 * reach) // width) * width, -1, values.dtype)
    padded[reach:reach + n] = values
    rows = padded.reshape(-1, width)
    ahead = np.maximum.accumulate(rows, axis=1).ravel()
    behind = np.maximum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.maximum(behind[:n], ahead[2 * reach:2 * reach + n])


def _usual_energy(energy: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The median over windows around ``at`` of each window's largest energy; windows centred outside the signal don't count."""
    largest = _largest_within(energy, WINDOW)
    centres = at[:, None] + 360 * np.arange(-SECONDS_AROUND, SECONDS_AROUND + 1)
    inside = (centres >= 0) & (centres < len(energy))
    found = np.where(inside, largest[np.clip(centres, 0, len(energy) - 1)], np.iinfo(np.int64).max)
    found.sort(axis=1)
    return found[np.arange(len(at)), inside.sum(axis=1) // 2]


def find_peaks(x: np.ndarray) -> np.ndarray:
    """Indices of the R peaks of one integer series, ascending.  A flat series has none."""
    n = len(x)
    if not n:
        return np.empty(0, np.int64)
    x = x.astype(np.int64)
    wide = np.pad(x, SLOPE_SPAN, mode="edge")
    slope = np.clip(wide[2 * SLOPE_SPAN:] - wide[:-2 * SLOPE_SPAN], -_MAX_SLOPE, _MAX_SLOPE)
    energy = sliding_sum(slope * slope, BURST)
    # The first of equal maxima stands for all of them.
    top = (energy > 0) & (energy == _largest_within(energy, DEAD_TIME - 1))
    at = np.flatnonzero(top)
    before = np.pad(energy, (DEAD_TIME - 1, 0), constant_values=-1)
    at = at[sliding_window_view(before, DEAD_TIME - 1)[at].max(axis=1) < energy[at]] if len(at) else at
    at = at[energy[at] >= _usual_energy(energy, at) * MIN_SHARE]
    if not len(at):
        return at

    around = lambda reach: at[:, None] + np.arange(-reach, reach + 1)
    baseline = np.median(x[np.clip(around(BASELINE), 0, n - 1)], axis=1)
    place = around(BURST)
    height = np.where((place >= 0) & (place < n), np.abs(x[np.clip(place, 0, n - 1)] - baseline[:, None]), -1)
    peak = at + height.argmax(axis=1) - BURST

    # Peaks moved towards each other: the weaker burst gives way.
    close = np.diff(peak) < DEAD_TIME
    first_wins = energy[at][:-1] >= energy[at][1:]
    lost = np.zeros(len(at), bool)
    lost[1:] |= close & first_wins
    lost[:-1] |= close & ~first_wins
    return peak[~lost]


def sliding_sum(values: np.ndarray, reach: int) -> np.ndarray:
    """Per index, the sum of all values at most ``reach`` places away."""
    total = np.concatenate([[0], np.cumsum(np.pad(values, reach))])
    return total[2 * reach + 1:] - total[:-2 * reach - 1]


def detect_r_peaks(series: DataFrame, block_size: int = BLOCK) -> DataFrame:
    """``(record_name, pos)`` of every heartbeat in complete integer series, given as rows or, of ``BLOCK`` indices, as blocks."""
    if HALO > block_size:
        raise ValueError(f"blocks of {block_size} samples cannot overlap by {HALO}")

    def found(key, parts):
        parts = parts.sort_by("part")
        own = int(np.searchsorted(parts.column("part").to_numpy(), 0))
        before = sum(map(len, parts.column("x")[:own]))
        x = parts.column("x").combine_chunks().flatten()
        pos = find_peaks(x.to_numpy()) - before if not x.null_count else np.empty(0, np.int64)
        pos = pos[(pos >= 0) & (pos < block_size)] + key[1].as_py() * block_size
        return pa.table({"record_name": pa.array([key[0].as_py()] * len(pos), pa.string()), "pos": pa.array(pos, pa.int64())})

    # Each block goes to its own task whole, and to its neighbours' as far as they look.
    part = lambda shift, x: F.struct((F.col("block") + shift).alias("block"), F.lit(-shift).alias("part"), x.alias("x"))
    ends = F.when(F.size("x") == block_size, part(1, F.slice("x", block_size - HALO + 1, HALO)))
    parts = F.array_compact(F.array(part(0, F.col("x")), part(-1, F.slice("x", 1, HALO)), ends))
    blocks = as_blocks(series, block_size=block_size).select("record_name", F.explode(parts).alias("_p")).select("record_name", "_p.*")
    return blocks.filter("block >= 0").groupBy("record_name", "block").applyInArrow(found, "record_name string, pos long")
