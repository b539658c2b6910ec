"""The five heartbeat classes and the annotation symbols that map to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Annotation symbols of each beat class, compared exactly with case:
# 0 normal, 1 supraventricular, 2 ventricular, 3 fusion, 4 unknown.
CLASS_SYMBOLS = [
    ["N", "L", "R", "e", "j"],
    ["A", "a", "J", "S"],
    ["V", "E"],
    ["F"],
    ["Q"],
]

# Display names of the classes 0..4, as printed in the reports.
CLASS_NAMES = [
    "Normal beat (N)",
    "SuperaVentricular ectopic beat (SVEB)",
    "Ventricular Ectopic beat (VEB)",
    "Fusion of ventricular and normal beat (F)",
    "Unknown Beat (Q)",
]

N_CLASSES = len(CLASS_SYMBOLS)


def beat_class(symbol: Column, classes: list[list[str]] = CLASS_SYMBOLS) -> Column:
    """Class index of an annotation symbol, or null for symbols outside the classes.

    A CASE expression keeps the lookup inside generated code; no join is needed.
    """
    expr = None
    for label, symbols in enumerate(classes):
        cond = symbol.isin(symbols)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("int")).cast("int")


def class_names_frame(spark: SparkSession, names: list[str] = CLASS_NAMES) -> DataFrame:
    """A five-row frame ``(label int, class_name string)``; fixed size, safe to broadcast."""
    return spark.createDataFrame([(i, n) for i, n in enumerate(names)],
                                 "label int, class_name string")


def all_labels_frame(spark: SparkSession, n_classes: int = N_CLASSES) -> DataFrame:
    """One row per class index ``0..n_classes-1``, for zero-filled reports."""
    return spark.range(n_classes).select(F.col("id").cast("int").alias("label"))
