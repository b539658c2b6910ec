"""Jobs that sample, split, search neighbours and oversample the wide beat export."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.operators import neighbours as nb
from beatline.operators import oversampling as ov
from beatline.operators import sampling as sp
from beatline.session import cut_lineage, new_output_path
from beatline.sources import tables as tb
from beatline.plans.sheet import ANY_NAN_SQL, SAMPLES_LIST_SQL
from beatline.sources.wide import LABEL_COLUMN, clean_beats, round_features

# Class-by-class plan of the rebalancing step: class 0 is cut to 8,000 beats
# (seed 126); class 4 then gets 12 synthetic batches from 10 neighbours, and
# class 3 two batches from 4 neighbours (seed 1 for both).
MAJORITY_LABEL, MAJORITY_TARGET, MAJORITY_SEED = 0, 8000, 126
OVERSAMPLING_PLAN = [
    {"label": 4, "k": 10, "batches": 12, "seed": 1},
    {"label": 3, "k": 4, "batches": 2, "seed": 1},
]
# Targets of resampling with replacement: class -> (rows, seed).
UPSAMPLE_TARGETS = {1: (10000, 122), 2: (10000, 123), 3: (5000, 124), 4: (10000, 125)}


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_beats(tb.read_beat_sheet(spark, tables_dir))


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean beats of all earlier extractions, which hold enough normal beats to cut."""
    return clean_beats(tb.read_beat_archive(spark, tables_dir))


def _class(spark: SparkSession, tables_dir: str, label: int) -> DataFrame:
    """Clean ``(beat_id, features)`` of one class; the class filter reaches the scan."""
    sheet = tb.read_beat_sheet(spark, tables_dir)
    return nb.class_points(clean_beats(sheet.filter(F.col(LABEL_COLUMN) == float(label))), label)


def downsample_majority_job(spark: SparkSession, tables_dir: str, label: int = MAJORITY_LABEL,
                            n: int = MAJORITY_TARGET, seed: int = MAJORITY_SEED) -> DataFrame:
    """Exactly ``n`` beats of ``label`` without replacement; other classes kept. Errors when too few."""
    return sp.downsample(_archive(spark, tables_dir), label, n, seed)


def upsample_with_replacement_job(spark: SparkSession, tables_dir: str,
                                  targets: dict | None = None) -> DataFrame:
    """Each minority class resampled with replacement to an exact size; class 0 kept."""
    return sp.upsample(_clean(spark, tables_dir), targets or UPSAMPLE_TARGETS)


def train_test_split_job(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """``(beat_id, label, part)``: an 80/20 train/test assignment, repeatable by seed."""
    return sp.split_parts(_clean(spark, tables_dir), (0.8, 0.2), seed).select("beat_id", "label", "part")


def pair_distances_job(spark: SparkSession, tables_dir: str, label: int = 4,
                       threshold: float = math.inf) -> DataFrame:
    """Every ordered pair of distinct beats of one class with its Euclidean distance."""
    return nb.pair_distances(_class(spark, tables_dir, label), threshold)


def nearest_k_job(spark: SparkSession, tables_dir: str, label: int = 4, k: int = 10) -> DataFrame:
    """The exact ``k`` nearest other beats of the same class for every beat of ``label``."""
    return nb.nearest_k(_class(spark, tables_dir, label), k)


def lsh_neighbour_candidates_job(spark: SparkSession, tables_dir: str, label: int = 4, k: int = 10,
                                 bucket_length: float = 80.0, seed: int = 1) -> DataFrame:
    """Approximate ``k`` nearest neighbours within a class through bucketed random projections."""
    return nb.lsh_neighbours(_class(spark, tables_dir, label), k, bucket_length, 1, seed)


def pick_neighbour_job(spark: SparkSession, tables_dir: str, label: int = 4, k: int = 10,
                       seed: int = 1) -> DataFrame:
    """One random neighbour among each beat's ``k`` nearest."""
    return nb.pick_neighbour(nearest_k_job(spark, tables_dir, label, k), seed)


def synthesize_points_job(spark: SparkSession, tables_dir: str, label: int = 4, k: int = 10,
                          seed: int = 1) -> DataFrame:
    """One synthetic beat per beat of ``label``, moved away from its nearest neighbour."""
    points = _class(spark, tables_dir, label)
    return ov.synthesize_from_nearest(points, nb.nearest_k(points, k), seed)


def smote_oversample_job(spark: SparkSession, tables_dir: str, label: int = 4, k: int = 10,
                         batches: int = 12, seed: int = 1) -> DataFrame:
    """All clean beats plus ``batches`` synthetic beats per minority beat with a neighbour."""
    return ov.smote(_clean(spark, tables_dir), label, k, batches, seed, mode=ov.EXTRAPOLATE)


def smote_interpolate_job(spark: SparkSession, tables_dir: str, label: int = 4, k: int = 10,
                          batches: int = 12, seed: int = 1) -> DataFrame:
    """As :func:`smote_oversample_job`, with synthetic beats between a beat and its neighbour."""
    return ov.smote(_clean(spark, tables_dir), label, k, batches, seed, mode=ov.INTERPOLATE)


def rebalance(beats: DataFrame, majority_target: int = MAJORITY_TARGET,
              lower_to_available: bool = False) -> DataFrame:
    """Cut class 0 to ``majority_target`` rows, then oversample classes 4 and 3.

    With ``lower_to_available`` the target drops to the class-0 count when
    that is smaller; otherwise too few class-0 rows is an error.  Features are
    rounded once, at the end: neighbours are those of the beats as measured.
    """
    target = majority_target
    if lower_to_available:
        available = beats.filter(F.col("label") == MAJORITY_LABEL).count()
        target = min(target, available)
    out = cut_lineage(ov.as_output(sp.downsample(beats, MAJORITY_LABEL, target, MAJORITY_SEED)))
    for step in OVERSAMPLING_PLAN:
        out = cut_lineage(ov.oversample(out, step["label"], step["k"], step["batches"], step["seed"]))
    return round_features(out)


def rebalance_beats_job(spark: SparkSession, tables_dir: str, majority_target: int = MAJORITY_TARGET,
                        out_path: str | None = None) -> DataFrame:
    """Write and return the rebalanced training table of the beat archive."""
    path = out_path or new_output_path(spark, "rebalanced")
    rebalance(_archive(spark, tables_dir), majority_target).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): clean class-4 points and their exact distances.

_CLEAN_POINTS_SQL = f"""
WITH packed AS (
  SELECT beat_id, CAST(class_code AS INTEGER) AS label, {SAMPLES_LIST_SQL} AS features,
         ({ANY_NAN_SQL}) AS nan
  FROM beat_sheet
), points AS (
  SELECT beat_id, first(features) AS features FROM packed WHERE NOT nan AND label = 4 GROUP BY beat_id
), pairs AS (
  SELECT a.beat_id, b.beat_id AS neighbour_id, list_distance(a.features, b.features) AS distance
  FROM points a JOIN points b ON a.beat_id <> b.beat_id
)
"""

PAIR_DISTANCES_SQL = _CLEAN_POINTS_SQL + "SELECT beat_id, neighbour_id, distance FROM pairs WHERE distance > 0"

NEAREST_K_SQL = _CLEAN_POINTS_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY beat_id ORDER BY distance, neighbour_id) AS rank
  FROM pairs WHERE distance > 0
)
SELECT beat_id, CAST(rank AS INTEGER) AS rank, neighbour_id, distance FROM ranked WHERE rank <= 10
"""
