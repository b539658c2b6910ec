"""The wide beat export: 280 sample columns and a class code per beat.

The export is packed into the model input form ``(beat_id, label, features
array<double>)`` with one ``select``; the array stays a Spark array until the
MLlib boundary, where :func:`to_vector` turns it into a dense vector.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_SAMPLES = 280
LABEL_COLUMN = "class_code"


def sample_columns(n: int = N_SAMPLES) -> list[str]:
    """Names of the sample columns ``s000 .. s279``."""
    return [f"s{i:03d}" for i in range(n)]


def features_array(n: int = N_SAMPLES) -> Column:
    return F.array(*[F.col(c).cast("double") for c in sample_columns(n)])


def has_nan(features: Column) -> Column:
    """True when any element is NaN or null."""
    return F.exists(features, lambda x: x.isNull() | F.isnan(x))


def load_wide_beats(sheet: DataFrame) -> DataFrame:
    """Every export row as ``(beat_id, label int, features array<double>)``, copies kept."""
    return sheet.select("beat_id", F.col(LABEL_COLUMN).try_cast("int").alias("label"),
                        features_array().alias("features"))


def clean_beats(sheet: DataFrame) -> DataFrame:
    """Training beats: copies once, rows with a NaN sample dropped.

    Copies share their ``beat_id`` and values, so one aggregation keyed by
    ``beat_id`` removes them without comparing whole rows.
    """
    beats = load_wide_beats(sheet)
    return (beats.filter(~has_nan(F.col("features")))
            .groupBy("beat_id")
            .agg(F.first("label").alias("label"), F.first("features").alias("features")))


def to_wide(beats: DataFrame, n: int = N_SAMPLES) -> DataFrame:
    """Unpack ``features`` back into ``s000 .. s279`` plus ``class_code``."""
    cols = [F.get(F.col("features"), i).alias(c) for i, c in enumerate(sample_columns(n))]
    return beats.select("beat_id", *cols, F.col("label").cast("double").alias(LABEL_COLUMN))


def to_vector(beats: DataFrame, features: str = "features") -> DataFrame:
    """Replace the feature array by an MLlib dense vector, and cast the label to double."""
    out = beats.withColumn(features, array_to_vector(F.col(features)))
    if "label" in beats.columns:
        out = out.withColumn("label", F.col("label").cast("double"))
    return out


def _nearest_multiple(x: Column, scale: float) -> Column:
    """``x * scale`` as the nearest whole number, exact ties to even.

    A product that ends in .5 may owe that to its own rounding.  Its error is exact
    when ``x`` is multiplied in two halves, and its sign tells the nearer side.
    """
    product = x * scale
    high = x * 134217729.0 - (x * 134217729.0 - x)  # the upper 26 bits of x
    error = (high * scale - product) + (x - high) * scale
    tie = F.abs(product - F.rint(product)) == 0.5
    return (F.when(tie & (error > 0), product + 0.5)
            .when(tie & (error < 0), product - 0.5).otherwise(F.rint(product)))


def round_features(beats: DataFrame, digits: int = 5, features: str = "features") -> DataFrame:
    """Round every feature to the nearest multiple of ``10^-digits`` (at most 8), exact ties to even; NaN stays NaN."""
    scale = float(10 ** digits)
    return beats.withColumn(features, F.transform(F.col(features), lambda x: _nearest_multiple(x, scale) / scale))
