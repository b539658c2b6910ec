"""Groups of similar heartbeats within each recording.

K-means on the beats' windows.  Centres are fitted on a bounded random sample of
each recording, then every beat joins its nearest centre and centres move to the
mean of all their beats.  A recording of any length therefore spreads over many
tasks, and its groups depend on its own beats alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.functions.classes import N_CLASSES
from beatline.functions.joins import broadcast_if_small, small_side
from beatline.operators.sampling import hash_rank
from beatline.session import stage

SEED = 17
FIT_BEATS = 5000       # beats of one recording that centres are fitted on, 11 MB of windows
STARTS, MAX_STEPS = 4, 50
REFINEMENTS = 2        # times that centres move to the mean of all beats; a sample of 5,000 leaves little to move
MAX_BROADCAST = 5000   # recordings whose centres are broadcast, about 55 MB


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, float]:
    """The nearest centre of every row, and the sum of squared distances to them."""
    squares = (x * x).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(axis=1)
    return squares.argmin(axis=1), float(np.maximum(squares.min(axis=1), 0).sum())


def fit_centres(x: np.ndarray, k: int, seed: int = SEED) -> np.ndarray:
    """At most ``k`` centres of the rows of ``x``, those of large groups first: the best of several seeded starts."""
    rng, best, least = np.random.default_rng(seed), x[:1], np.inf
    for _ in range(STARTS):
        # Each further start centre is a row drawn in proportion to its squared distance from the others.
        centres = x[rng.integers(len(x))][None]
        away = ((x - centres[0]) ** 2).sum(axis=1)
        while len(centres) < k and away.sum() > 0:
            centres = np.vstack([centres, x[rng.choice(len(x), p=away / away.sum())]])
            away = np.minimum(away, ((x - centres[-1]) ** 2).sum(axis=1))
        group = None
        for _ in range(MAX_STEPS):
            now, total = _nearest(x, centres)
            if group is not None and (now == group).all():
                break
            group = now
            centres = np.stack([x[group == g].mean(axis=0) for g in np.unique(group)])
            group = np.unique(group, return_inverse=True)[1]
        if total < least:
            best, least = centres[np.argsort(-np.bincount(group), kind="stable")], total
    return best


def _square_distance(a, b) -> Column:
    """The squared Euclidean distance of two arrays of equal length."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, square: total + square)


def _join_nearest(beats: DataFrame, centres: DataFrame) -> DataFrame:
    """Add ``shape``, the number of the record's nearest centre; the lower number wins a tie."""
    nearest = F.array_min(F.transform("centres", lambda c: F.struct(_square_distance("features", c["centre"]), c["shape"].alias("shape"))))
    return (beats.join(broadcast_if_small(centres, max_rows=MAX_BROADCAST), "record_name")
            .select("record_name", "pos", "features", nearest["shape"].alias("shape")))


def group_means(grouped: DataFrame) -> DataFrame:
    """``(record_name, shape, beats, mean)``: every group's mean beat and its number of beats."""
    per_place = (grouped.select("record_name", "shape", F.posexplode("features").alias("place", "value"))
                 .groupBy("record_name", "shape", "place").agg(F.avg("value").alias("mean"), F.count("*").alias("beats")))
    return (per_place.groupBy("record_name", "shape")
            .agg(F.max("beats").alias("beats"), F.transform(F.sort_array(F.collect_list(F.struct("place", "mean"))), lambda p: p["mean"]).alias("mean")))


def _as_centres(means: DataFrame) -> DataFrame:
    return means.groupBy("record_name").agg(F.collect_list(F.struct("shape", F.col("mean").alias("centre"))).alias("centres"))


def group_shapes(beats: DataFrame, k: int = N_CLASSES, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Split each record's beats ``(record_name, pos, features)`` into at most ``k`` groups of similar shape.

    Returns the beats as ``(record_name, pos, shape, distance)``, with the Euclidean
    distance from the mean beat of their group, and the groups as in
    :func:`group_means`.  Shapes are numbered from 0 within each record.  No beats
    give no groups.
    """
    def fit(key, rows):
        rows = rows.sort_by("pos")
        windows = rows.column("features").combine_chunks()
        centres = fit_centres(windows.flatten().to_numpy().reshape(len(windows), -1), k, seed)
        return pa.table({"record_name": pa.array([key[0].as_py()] * len(centres), pa.string()),
                         "shape": pa.array(range(len(centres)), pa.int32()), "mean": pa.array(list(centres), pa.list_(pa.float64()))})

    beats = stage(beats.select("record_name", "pos", "features"), "shape-beats")
    drawn = (hash_rank(beats.select("record_name", "pos"), seed, ["record_name", "pos"], "record_name", below=FIT_BEATS)
             .filter(F.col("_rank") < FIT_BEATS).select("record_name", "pos"))
    means = (beats.join(small_side(drawn, "shape-sample"), ["record_name", "pos"]).groupBy("record_name")
             .applyInArrow(fit, "record_name string, shape int, mean array<double>"))
    for _ in range(REFINEMENTS):
        centres = stage(_as_centres(means), "shape-centres")
        # Found anew wherever it is read: written, it would hold every window once more.
        grouped = _join_nearest(beats, centres)
        means = stage(group_means(grouped), "shape-means")
    own = broadcast_if_small(means.select("record_name", "shape", "mean"), max_rows=MAX_BROADCAST * k)
    distance = F.sqrt(_square_distance("features", "mean"))
    return grouped.join(own, ["record_name", "shape"]).select("record_name", "pos", "shape", distance.alias("distance")), means
