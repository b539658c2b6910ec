"""Signal CSV lines and annotation text lines, parsed, deduplicated and validated.

Lines arrive as rows of ``ecg_samples`` and ``annotation_lines``; line 1 of every
file is its header.  Repeated deliveries of a line carry equal cells, so a
line is keyed by ``(file_id, line_no)`` and its copies are collapsed in packed blocks.
The file listing is joined with a checked broadcast, so the large line tables
are never shuffled to attach record names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.functions.classes import beat_class
from beatline.functions.joins import broadcast_if_small
from beatline.functions.parsing import annotation_parts, integer_text_value
from beatline.sources.files import annotation_files, signal_files
from beatline.sources.packed import earliest_lines, pack_lines


def signal_lines(files: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per data line of every signal file, copies collapsed to the earliest delivery.

    Columns: file_id, record_name, device_id, line_no, sample_no, lead_1,
    lead_2, first_received_at, copies, lead_1_value, lead_2_value, valid.
    """
    sig = broadcast_if_small(signal_files(files).select("file_id", "record_name", "device_id"))
    # Collapse copies by file, then attach the file's names with a map-side
    # join: the shuffle carries no per-file strings.
    own = samples.filter(F.col("line_no") >= 2).join(sig.select("file_id"), "file_id", "left_semi")
    lines = (earliest_lines(pack_lines(own, "file_id"), "file_id").join(sig, "file_id")
             .select("file_id", "line_no", "record_name", "device_id", "sample_no", "lead_1", "lead_2",
                     F.col("received_at").alias("first_received_at"), "copies"))
    return (lines
            .withColumn("lead_1_value", integer_text_value(F.col("lead_1")))
            .withColumn("lead_2_value", integer_text_value(F.col("lead_2")))
            .withColumn("valid", F.col("lead_1_value").isNotNull()))


def parse_signal_lines(files: DataFrame, samples: DataFrame) -> DataFrame:
    """Valid signal lines as ``(record_name, line_no, sample_idx, amplitude)``."""
    return (signal_lines(files, samples).filter("valid")
            .select("record_name", "line_no",
                    F.col("sample_no").alias("sample_idx"),
                    F.col("lead_1_value").alias("amplitude")))


def annotation_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines of every annotation file, copies collapsed, with parsed fields.

    Columns: file_id, record_name, line_no, line, received_at, pos, symbol,
    label, valid, reason.
    """
    ann = broadcast_if_small(annotation_files(files))
    base = (lines.filter(F.col("line_no") >= 2)
            .join(ann.select("file_id"), "file_id", "left_semi")
            .groupBy("file_id", "line_no")
            .agg(F.min("line").alias("line"),
                 F.min("received_at").alias("received_at"))
            .join(ann, "file_id"))
    parts = annotation_parts(F.col("line"))
    return (base.select("file_id", "record_name", "line_no", "line", "received_at",
                        parts["pos"].alias("pos"), parts["symbol"].alias("symbol"),
                        parts["valid"].alias("valid"), parts["reason"].alias("reason"))
            .withColumn("label", beat_class(F.col("symbol"))))


def parse_annotation_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Valid annotation lines as ``(record_name, line_no, pos, symbol)``."""
    return (annotation_records(files, lines).filter("valid")
            .select("record_name", "line_no", "pos", "symbol"))


def map_classes(parsed: DataFrame) -> DataFrame:
    """Keep annotations whose symbol belongs to a beat class and add its label."""
    return (parsed.withColumn("label", beat_class(F.col("symbol")))
            .filter(F.col("label").isNotNull()))


def classified_annotations(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``(record_name, line_no, pos, symbol, label)`` of every classified annotation."""
    return map_classes(parse_annotation_lines(files, lines))


def quarantine_lines(files: DataFrame, samples: DataFrame, lines: DataFrame) -> DataFrame:
    """Every signal or annotation line that cannot be parsed, with the reason.

    Columns: file_id, record_name, kind, line_no, reason, raw.  Text is kept
    exactly as received.
    """
    bad_signal = (signal_lines(files, samples).filter(~F.col("valid"))
                  .select("file_id", "record_name", F.lit("signal").alias("kind"), "line_no",
                          F.lit("amplitude").alias("reason"), F.col("lead_1").alias("raw")))
    bad_ann = (annotation_records(files, lines).filter(~F.col("valid"))
               .select("file_id", "record_name", F.lit("annotation").alias("kind"), "line_no",
                       "reason", F.col("line").alias("raw")))
    return bad_signal.unionByName(bad_ann)


def lead_headers(files: DataFrame, samples: DataFrame) -> DataFrame:
    """Lead names from each signal file's header line.

    Columns: record_name, lead_1_name, lead_2_name, first_is_mlii.  One row per
    signal file that has any line; names are null without a header row.
    """
    sig = broadcast_if_small(signal_files(files))
    strip = " '"
    per_file = (samples.select("file_id", "line_no", "lead_1", "lead_2")
                .join(sig, "file_id")
                .groupBy("file_id", "record_name")
                .agg(F.min(F.when(F.col("line_no") == 1, F.col("lead_1"))).alias("h1"),
                     F.min(F.when(F.col("line_no") == 1, F.col("lead_2"))).alias("h2")))
    return per_file.select(
        "record_name",
        F.btrim(F.col("h1"), F.lit(strip)).alias("lead_1_name"),
        F.btrim(F.col("h2"), F.lit(strip)).alias("lead_2_name"),
        F.coalesce(F.btrim(F.col("h1"), F.lit(strip)) == "MLII", F.lit(False)).alias("first_is_mlii"))
