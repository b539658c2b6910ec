"""Classification metrics derived from one confusion table.

Scoring a test set is one distributed aggregation to ``(label, prediction,
n)``; that table has at most ``classes^2`` rows, and every metric below is a
small transformation of it.  Totals reach each class row through an
``explode`` of the class range, never a join of all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.functions.classes import CLASS_NAMES, N_CLASSES, class_names_frame


def confusion_counts(scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """``(label int, prediction int, n long)`` for every pair that occurs."""
    return (scored.groupBy(F.col(label_col).cast("int").alias("label"),
                           F.col(prediction_col).cast("int").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def class_stats(confusion: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Per class ``0..n_classes-1``: support, predicted, tp, fp and the total row count."""
    classes = F.sequence(F.lit(0), F.lit(n_classes - 1))
    spread = confusion.select(
        "label", "prediction", "n", F.explode(classes).alias("c"))
    return (spread.groupBy("c")
            .agg(F.sum(F.when(F.col("label") == F.col("c"), F.col("n")).otherwise(0)).alias("support"),
                 F.sum(F.when(F.col("prediction") == F.col("c"), F.col("n")).otherwise(0)).alias("predicted"),
                 F.sum(F.when((F.col("label") == F.col("c")) & (F.col("prediction") == F.col("c")),
                              F.col("n")).otherwise(0)).alias("tp"),
                 F.sum("n").alias("total"))
            .select(F.col("c").cast("int").alias("label"),
                    *[F.col(c).cast("long").alias(c) for c in ["support", "predicted", "tp", "total"]])
            .withColumn("fp", F.col("predicted") - F.col("tp")))


def _precision():
    return F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))


def _recall():
    return F.when(F.col("support") > 0, F.col("tp") / F.col("support"))


def _fbeta(beta: float):
    b2 = beta * beta
    p, r = _precision(), F.coalesce(_recall(), F.lit(0.0))
    denom = b2 * p + r
    return F.when((F.col("support") > 0) & (denom > 0), (1 + b2) * p * r / denom).otherwise(F.lit(0.0))


def class_precision(confusion: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """``(label, precision)`` per class; 0 when the class is never predicted."""
    return class_stats(confusion, n_classes).select("label", _precision().alias("precision"))


def class_recall(confusion: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """``(label, recall)`` for every class that occurs as a label."""
    return (class_stats(confusion, n_classes).filter(F.col("support") > 0)
            .select("label", _recall().alias("recall")))


def class_fbeta(confusion: DataFrame, betas: tuple[float, ...] = (1.0, 0.5),
                n_classes: int = N_CLASSES) -> DataFrame:
    """``(label, beta, fbeta)`` per class and beta; 0 for a class absent from the labels."""
    stats = class_stats(confusion, n_classes)
    out = None
    for beta in betas:
        part = stats.select("label", F.lit(float(beta)).alias("beta"), _fbeta(beta).alias("fbeta"))
        out = part if out is None else out.unionByName(part)
    return out


def class_fpr(confusion: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """``(label, fp, fpr)``: false positives over rows of other classes; null when none exist."""
    return class_stats(confusion, n_classes).select(
        "label", "fp",
        F.when(F.col("total") > F.col("support"), F.col("fp") / (F.col("total") - F.col("support")))
        .alias("fpr"))


def _weighted_f1_by_class(stats: DataFrame, n_classes: int) -> DataFrame:
    """Every class row paired with the weighted F1 over all classes."""
    contrib = stats.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1))).alias("label"),
        F.when(F.col("support") > 0, F.col("support") / F.col("total") * _fbeta(1.0))
        .otherwise(F.lit(0.0)).alias("w"))
    return contrib.groupBy("label").agg(F.sum("w").alias("weighted_f1"))


def weighted_f1(confusion: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """One row: support-weighted F1 over the classes present among labels."""
    stats = class_stats(confusion, n_classes)
    return stats.agg(F.sum(F.when(F.col("support") > 0, F.col("support") / F.col("total") * _fbeta(1.0))
                           .otherwise(F.lit(0.0))).alias("weighted_f1"))


def classification_report(confusion: DataFrame, names: list[str] = CLASS_NAMES) -> DataFrame:
    """Per class: name, support, precision, recall, F1, false positive rate and weighted F1."""
    n_classes = len(names)
    stats = class_stats(confusion, n_classes)
    wf1 = _weighted_f1_by_class(stats, n_classes)
    return (stats.join(class_names_frame(confusion.sparkSession, names), "label")
            .join(wf1, "label")
            .select("label", "class_name", "support",
                    _precision().alias("precision"), _recall().alias("recall"),
                    _fbeta(1.0).alias("f1"),
                    F.when(F.col("total") > F.col("support"),
                           F.col("fp") / (F.col("total") - F.col("support"))).alias("fpr"),
                    "weighted_f1"))


def evaluation_table(confusion: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Per class: support, predicted, precision, recall, f1 and the weighted F1 on every row."""
    stats = class_stats(confusion, n_classes)
    wf1 = _weighted_f1_by_class(stats, n_classes)
    return (stats.join(wf1, "label")
            .select("label", "support", "predicted", _precision().alias("precision"),
                    _recall().alias("recall"), _fbeta(1.0).alias("f1"), "weighted_f1"))


def per_group_scores(scored: DataFrame, key: str = "record_name", normal_label: int = 0,
                     label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Per group (by default per recording): beats, correct predictions, accuracy and rare-class recall.

    Columns: ``key``, beats, correct, accuracy, rare_beats (label other than
    ``normal_label``), rare_correct, rare_recall (null without rare beats).
    One partially aggregated pass; a group holding many beats is combined
    map-side, not gathered in one task.
    """
    label, prediction = F.col(label_col), F.col(prediction_col)
    hit = label == prediction
    rare = label != normal_label
    return (scored.groupBy(key)
            .agg(F.count(F.lit(1)).alias("beats"), F.count_if(hit).alias("correct"),
                 F.count_if(rare).alias("rare_beats"), F.count_if(rare & hit).alias("rare_correct"))
            .select(key, "beats", "correct", (F.col("correct") / F.col("beats")).alias("accuracy"),
                    "rare_beats", "rare_correct",
                    F.when(F.col("rare_beats") > 0, F.col("rare_correct") / F.col("rare_beats"))
                    .alias("rare_recall")))
