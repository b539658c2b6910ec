"""Readers for the landing tables, with explicit column selection.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers select
only the columns a step needs so the scan's ``ReadSchema`` stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ECG_FILES = "ecg_files"
ECG_SAMPLES = "ecg_samples"
ANNOTATION_LINES = "annotation_lines"
HOLTER_DEVICES = "holter_devices"
BEAT_SHEET = "beat_sheet"
BEAT_ARCHIVE = "beat_archive"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ECG_FILES)


def read_samples(spark: SparkSession, tables_dir: str,
                 columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, ECG_SAMPLES, columns)


def read_annotation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ANNOTATION_LINES)


def read_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HOLTER_DEVICES)


def read_beat_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BEAT_SHEET)


def read_beat_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BEAT_ARCHIVE)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None):
    """A streaming read of one landing table, with the schema taken from the table.

    A table stored as a folder is streamed file by file as files land in it;
    a table stored as a single file is picked out of its folder by name.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
