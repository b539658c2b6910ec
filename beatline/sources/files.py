"""The landing-folder listing: file kinds, record names and signal/annotation pairs.

A signal file is ``<record>.csv`` and an annotation file
``<record>annotations.txt``; names compare exactly, case included.  Pairing is
by record name, never by position in a sorted list, so stray or missing files
cannot shift the pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIGNAL_SUFFIX = ".csv"
ANNOTATION_SUFFIX = "annotations.txt"


def file_kind(file_name: Column) -> Column:
    """'signal', 'annotation' or 'other', by exact suffix."""
    return (F.when(file_name.endswith(SIGNAL_SUFFIX), F.lit("signal"))
            .when(file_name.endswith(ANNOTATION_SUFFIX), F.lit("annotation"))
            .otherwise(F.lit("other")))


def record_name(file_name: Column) -> Column:
    """The record a file belongs to, or null for files of other kinds."""
    n = F.length(file_name)
    return (F.when(file_name.endswith(SIGNAL_SUFFIX),
                   F.substring(file_name, F.lit(1), n - len(SIGNAL_SUFFIX)))
            .when(file_name.endswith(ANNOTATION_SUFFIX),
                  F.substring(file_name, F.lit(1), n - len(ANNOTATION_SUFFIX))))


def distinct_files(files: DataFrame) -> DataFrame:
    """One row per file_id; listing copies are identical rows."""
    return files.dropDuplicates(["file_id"])


def list_recordings(files: DataFrame) -> DataFrame:
    """Every listed file with its kind and record name.

    Columns: file_id, path, kind, record_name, device_id, modified_at.
    """
    return (distinct_files(files)
            .select("file_id",
                    F.concat(F.col("folder"), F.col("file_name")).alias("path"),
                    file_kind(F.col("file_name")).alias("kind"),
                    record_name(F.col("file_name")).alias("record_name"),
                    "device_id", "modified_at"))


def classified_files(files: DataFrame) -> DataFrame:
    """Signal and annotation files only, with kind, record name, folder and name."""
    return (distinct_files(files)
            .select("file_id", "device_id", "folder", "file_name", "modified_at",
                    file_kind(F.col("file_name")).alias("kind"),
                    record_name(F.col("file_name")).alias("record_name"))
            .filter(F.col("kind") != "other"))


def _latest(kind: str) -> Column:
    """The newest file of one kind per record: later modified_at, ties to larger file_id."""
    return F.max_by(
        F.struct("file_id", "folder", "file_name", "device_id", "modified_at"),
        F.when(F.col("kind") == kind, F.struct("modified_at", "file_id")))


def record_catalogue(files: DataFrame) -> DataFrame:
    """One row per record having a signal or an annotation file.

    Columns: record_name, signal (struct or null), annotation (struct or null),
    each struct holding file_id, folder, file_name, device_id, modified_at.
    """
    return (classified_files(files)
            .groupBy("record_name")
            .agg(_latest("signal").alias("signal"), _latest("annotation").alias("annotation")))


def pair_status(signal: Column, annotation: Column) -> Column:
    return (F.when(signal.isNotNull() & annotation.isNotNull(), F.lit("paired"))
            .when(signal.isNotNull(), F.lit("no_annotations"))
            .otherwise(F.lit("no_signal")))


def pair_recordings(files: DataFrame) -> DataFrame:
    """Match signal and annotation files by record name and report orphans.

    Columns: record_name, signal_file_id, annotation_file_id, signal_path,
    annotation_path, status ('paired', 'no_annotations', 'no_signal').
    """
    cat = record_catalogue(files)
    return cat.select(
        "record_name",
        F.col("signal.file_id").alias("signal_file_id"),
        F.col("annotation.file_id").alias("annotation_file_id"),
        F.concat(F.col("signal.folder"), F.col("signal.file_name")).alias("signal_path"),
        F.concat(F.col("annotation.folder"), F.col("annotation.file_name")).alias("annotation_path"),
        pair_status(F.col("signal"), F.col("annotation")).alias("status"))


def signal_files(files: DataFrame) -> DataFrame:
    """``(file_id, record_name, device_id)`` of every signal file."""
    return (classified_files(files).filter(F.col("kind") == "signal")
            .select("file_id", "record_name", "device_id"))


def annotation_files(files: DataFrame) -> DataFrame:
    """``(file_id, record_name)`` of every annotation file."""
    return (classified_files(files).filter(F.col("kind") == "annotation")
            .select("file_id", "record_name"))


def paired_records(files: DataFrame) -> DataFrame:
    """Record names having both a signal and an annotation file."""
    return (pair_recordings(files).filter(F.col("status") == "paired")
            .select("record_name"))
