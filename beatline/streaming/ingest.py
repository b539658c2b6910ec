"""Streaming ingestion of signal and annotation lines into restartable staged tables.

Each micro-batch is written to its own folder named by batch id, so a batch
replayed after a failure overwrites its own output and never duplicates it;
the checkpoint records which input files were consumed.  Repeated deliveries
and late chunks are resolved when the staged table is read: one row per
``(record, line_no)`` with the earliest arrival.  Nothing waits on a
watermark, so lines arriving hours or days late are still included.  Lines are
staged by file id and take their record names when the table is read, so a file
may be listed long after its lines have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.classes import beat_class
from beatline.functions.joins import broadcast_if_small
from beatline.functions.parsing import annotation_parts, integer_text_value
from beatline.plans.landing import FILES_SQL
from beatline.session import new_output_path, path_exists
from beatline.sources import files as fl
from beatline.sources.packed import earliest_lines, pack_lines
from beatline.sources import tables as tb


def _batch_writer(root: str, split):
    """foreachBatch sink writing ``split(batch)`` outputs to ``root/<name>/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        for name, df in split(batch).items():
            df.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")
    return write


def _run(stream: DataFrame, root: str, split, trigger_once: bool = True):
    query = (stream.writeStream.foreachBatch(_batch_writer(root, split))
             .option("checkpointLocation", f"{root}/_checkpoint"))
    query = query.trigger(availableNow=True) if trigger_once else query
    handle = query.start()
    if trigger_once:
        handle.awaitTermination()
    return handle


def _staged(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The staged batches below ``root/name``; empty when no batch has been written yet."""
    path = f"{root}/{name}"
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------------------
# Signal lines.

SIGNAL_STAGE_SCHEMA = ("file_id long, line_no long, sample_no long, lead_1 string, lead_2 string, "
                       "received_at timestamp")


def signal_line_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Data lines of signal files as a stream."""
    return (tb.read_stream(spark, tables_dir, tb.ECG_SAMPLES, max_files_per_trigger)
            .filter(F.col("line_no") >= 2)
            .select("file_id", "line_no", "sample_no", "lead_1", "lead_2", "received_at"))


def _split_signal(batch: DataFrame) -> dict[str, DataFrame]:
    return {"lines": batch,
            "quarantine": batch.filter(integer_text_value(F.col("lead_1")).isNull())
            .select("file_id", "line_no", F.col("lead_1").alias("raw"), "received_at")}


def with_record_names(staged: DataFrame, listed: DataFrame) -> DataFrame:
    """Staged lines of the files in ``listed`` (file_id, record_name), as the listing stands now."""
    return staged.join(broadcast_if_small(listed.select("file_id", "record_name")), "file_id")


def staged_signal_lines(staged: DataFrame) -> DataFrame:
    """One row per ``(record_name, line_no)``: earliest arrival, parsed leads and validity."""
    return with_parsed_leads(earliest_lines(pack_lines(staged, "record_name"), "record_name"))


def with_parsed_leads(lines: DataFrame) -> DataFrame:
    """Signal lines that are already unique, with parsed leads and validity."""
    return lines.select("record_name", "line_no", "sample_no",
                        integer_text_value(F.col("lead_1")).alias("lead_1_value"),
                        integer_text_value(F.col("lead_2")).alias("lead_2_value"),
                        F.col("received_at").alias("first_received_at"),
                        integer_text_value(F.col("lead_1")).isNotNull().alias("valid"))


def stream_ingest_samples_job(spark: SparkSession, tables_dir: str, root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the signal lines into a staged table and return its deduplicated view."""
    root = root or new_output_path(spark, "stream_samples")
    _run(signal_line_stream(spark, tables_dir, max_files_per_trigger), root, _split_signal)
    staged = _staged(spark, root, "lines", SIGNAL_STAGE_SCHEMA)
    return staged_signal_lines(with_record_names(staged, fl.signal_files(tb.read_files(spark, tables_dir))))


# ---------------------------------------------------------------------------
# Annotation lines.

ANNOTATION_STAGE_SCHEMA = "file_id long, line_no long, line string, received_at timestamp"


def annotation_line_stream(spark: SparkSession, tables_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Data lines of annotation files as a stream."""
    return (tb.read_stream(spark, tables_dir, tb.ANNOTATION_LINES, max_files_per_trigger)
            .filter(F.col("line_no") >= 2)
            .select("file_id", "line_no", "line", "received_at"))


def parsed_annotations(lines: DataFrame) -> DataFrame:
    """Position, symbol, label and validity of annotation lines."""
    parts = annotation_parts(F.col("line"))
    return lines.select("*", parts["pos"].alias("pos"), parts["symbol"].alias("symbol"),
                        parts["valid"].alias("valid"), parts["reason"].alias("reason")) \
        .withColumn("label", beat_class(F.col("symbol")))


def _split_annotations(batch: DataFrame) -> dict[str, DataFrame]:
    parsed = parsed_annotations(batch)
    return {"lines": batch,
            "quarantine": parsed.filter(~F.col("valid"))
            .select("file_id", "line_no", "reason", F.col("line").alias("raw"), "received_at")}


def staged_annotations(staged: DataFrame) -> DataFrame:
    """One row per ``(record_name, line_no)`` with parsed fields and the earliest arrival."""
    lines = (staged.groupBy("record_name", "line_no")
             .agg(F.min("line").alias("line"), F.min("received_at").alias("received_at")))
    return parsed_annotations(lines).select("record_name", "line_no", "pos", "symbol", "label",
                                            "received_at", "valid")


def stream_ingest_annotations_job(spark: SparkSession, tables_dir: str, root: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream annotation lines into a staged table and return its parsed, deduplicated view."""
    root = root or new_output_path(spark, "stream_annotations")
    _run(annotation_line_stream(spark, tables_dir, max_files_per_trigger), root, _split_annotations)
    staged = _staged(spark, root, "lines", ANNOTATION_STAGE_SCHEMA)
    return staged_annotations(with_record_names(staged, fl.annotation_files(tb.read_files(spark, tables_dir))))


# ---------------------------------------------------------------------------
# Running class counts.

def class_count_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts ``(file_id, label, n)`` of classified annotations, each line once.

    Repeated deliveries are dropped by a stateful de-duplication on
    ``(file_id, line_no)``; the counts are a streaming aggregation whose state
    lives in the checkpoint.
    """
    parsed = parsed_annotations(annotation_line_stream(spark, tables_dir, max_files_per_trigger))
    return (parsed.filter(F.col("valid") & F.col("label").isNotNull())
            .dropDuplicates(["file_id", "line_no"])
            .groupBy("file_id", "label")
            .agg(F.count(F.lit(1)).alias("n")))


def stream_class_counts_job(spark: SparkSession, tables_dir: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish updated counts per micro-batch and return the latest count per record and class."""
    root = root or new_output_path(spark, "stream_class_counts")
    counts = class_count_stream(spark, tables_dir, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/updates/batch={batch_id}")

    (counts.writeStream.outputMode("update").foreachBatch(publish)
     .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True)
     .start().awaitTermination())
    latest = latest_counts(_staged(spark, root, "updates", "file_id long, label int, n long, batch long"))
    return (with_record_names(latest, fl.annotation_files(tb.read_files(spark, tables_dir)))
            .groupBy("record_name", "label").agg(F.sum("n").alias("n")))


def latest_counts(updates: DataFrame) -> DataFrame:
    """The most recent published count per file and class."""
    return (updates.groupBy("file_id", "label")
            .agg(F.max_by("n", "batch").alias("n"))
            .select("file_id", F.col("label").cast("int").alias("label"), F.col("n").cast("long").alias("n")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the final staged views, once every line has arrived.

STREAM_INGEST_SAMPLES_SQL = FILES_SQL + """
SELECT record_name, line_no, sample_no, amp AS lead_1_value, amp_2 AS lead_2_value, first_received_at,
       amp IS NOT NULL AS valid
FROM sig
"""

STREAM_INGEST_ANNOTATIONS_SQL = FILES_SQL + """
SELECT record_name, line_no, pos, symbol, label, received_at, valid FROM ann_labelled
"""

STREAM_CLASS_COUNTS_SQL = FILES_SQL + """
SELECT record_name, label, count(*) AS n FROM classified GROUP BY record_name, label
"""
