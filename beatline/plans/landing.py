"""Jobs over the landing folder: listing, pairing, parsing, quarantine and staging.

Every job takes the folder holding the landing tables and returns a
DataFrame.  Jobs that stage data write Parquet below the session's work
folder (``spark.checkpoint.dir``) and read it back, so later steps never
re-parse raw lines.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.classes import all_labels_frame, beat_class
from beatline.functions.joins import broadcast_if_small
from beatline.session import new_output_path, work_dir
from beatline.sources import files as fl
from beatline.sources import lines as ln
from beatline.sources import tables as tb


def _stage_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A stable folder per job and input, so a rerun overwrites the same tables."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/{job}/{key}"


def list_recordings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed file with its kind (signal, annotation, other) and record name."""
    return fl.list_recordings(tb.read_files(spark, tables_dir))


def pair_recordings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal and annotation file per record, by record name, with orphan status."""
    return fl.pair_recordings(tb.read_files(spark, tables_dir))


def parse_signal_lines_job(spark: SparkSession, tables_dir: str,
                           quarantine_path: str | None = None) -> DataFrame:
    """Valid signal lines ``(record_name, line_no, sample_idx, amplitude)``.

    Lines whose first-lead cell is not an integer are written to a quarantine
    table with the raw cell text instead of failing the run.
    """
    files = tb.read_files(spark, tables_dir)
    samples = tb.read_samples(spark, tables_dir)
    staged_path = new_output_path(spark, "signal_lines")
    ln.signal_lines(files, samples).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    (staged.filter(~F.col("valid"))
     .select("file_id", "record_name", "line_no", F.col("lead_1").alias("raw"))
     .write.mode("overwrite").parquet(quarantine_path or new_output_path(spark, "quarantine_signal")))
    return (staged.filter("valid")
            .select("record_name", "line_no", F.col("sample_no").alias("sample_idx"),
                    F.col("lead_1_value").alias("amplitude")))


def parse_annotation_lines_job(spark: SparkSession, tables_dir: str,
                               quarantine_path: str | None = None) -> DataFrame:
    """Valid annotation lines ``(record_name, line_no, pos, symbol)``.

    Invalid lines (too few fields or a non-numeric position) are written to a
    quarantine table with their text.
    """
    files = tb.read_files(spark, tables_dir)
    lines = tb.read_annotation_lines(spark, tables_dir)
    staged_path = new_output_path(spark, "annotation_lines")
    ln.annotation_records(files, lines).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    (staged.filter(~F.col("valid"))
     .select("file_id", "record_name", "line_no", "reason", F.col("line").alias("raw"))
     .write.mode("overwrite").parquet(quarantine_path or new_output_path(spark, "quarantine_annotation")))
    return staged.filter("valid").select("record_name", "line_no", "pos", "symbol")


def map_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified annotations ``(record_name, line_no, pos, symbol, label)``."""
    return ln.classified_annotations(tb.read_files(spark, tables_dir),
                                     tb.read_annotation_lines(spark, tables_dir))


def symbol_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every annotation symbol as written, its class (or null), lines and records."""
    parsed = ln.parse_annotation_lines(tb.read_files(spark, tables_dir),
                                       tb.read_annotation_lines(spark, tables_dir))
    return (parsed.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("record_name").alias("n_records"))
            .select("symbol", beat_class(F.col("symbol")).alias("label"), "n", "n_records"))


def paired_annotation_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Classified annotations per class over paired records, zero-filled: ``(label, n)``."""
    ann = ln.classified_annotations(files, lines).join(fl.paired_records(files), "record_name", "left_semi")
    counts = ann.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    labels = all_labels_frame(files.sparkSession)
    return (labels.join(counts, "label", "left")
            .select("label", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def annotation_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified annotations per class 0..4 over paired recordings, before bounds."""
    return paired_annotation_counts(tb.read_files(spark, tables_dir),
                                    tb.read_annotation_lines(spark, tables_dir))


def quarantine_bad_lines_job(spark: SparkSession, tables_dir: str,
                             out_path: str | None = None) -> DataFrame:
    """Every unparseable signal or annotation line with its reason, written and returned."""
    files = tb.read_files(spark, tables_dir)
    bad = ln.quarantine_lines(files, tb.read_samples(spark, tables_dir),
                              tb.read_annotation_lines(spark, tables_dir))
    path = out_path or new_output_path(spark, "quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def lead_header_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead names of each signal file's header, flagging files whose first lead is not MLII."""
    return ln.lead_headers(tb.read_files(spark, tables_dir), tb.read_samples(spark, tables_dir))


def ingest_recordings_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pair, parse, validate and stage the landing folder; one report row per record.

    Writes below ``out_dir``: ``signals`` (record_name, sample_idx, amplitude),
    ``annotations`` (record_name, line_no, pos, symbol), ``quarantine`` (file
    id, line number, text) and ``other_files``.  Tables are overwritten, so a
    rerun leaves them unchanged.
    """
    out_dir = out_dir or _stage_dir(spark, "ingest", tables_dir)
    files = tb.read_files(spark, tables_dir)
    cat = fl.pair_recordings(files)
    # One chosen file per record: a small listing-derived table, broadcast so
    # a record holding many lines never concentrates in one join task.
    chosen_sig = broadcast_if_small(
        cat.select("record_name", F.col("signal_file_id").alias("file_id")).filter("file_id is not null"))
    chosen_ann = broadcast_if_small(
        cat.select("record_name", F.col("annotation_file_id").alias("file_id")).filter("file_id is not null"))

    sig = (ln.signal_lines(files, tb.read_samples(spark, tables_dir))
           .join(chosen_sig, ["record_name", "file_id"], "left_semi"))
    sig.write.mode("overwrite").parquet(f"{out_dir}/signal_lines_all")
    sig = spark.read.parquet(f"{out_dir}/signal_lines_all")
    ann = (ln.annotation_records(files, tb.read_annotation_lines(spark, tables_dir))
           .join(chosen_ann, ["record_name", "file_id"], "left_semi"))
    ann.write.mode("overwrite").parquet(f"{out_dir}/annotation_lines_all")
    ann = spark.read.parquet(f"{out_dir}/annotation_lines_all")

    (sig.filter("valid").select("record_name", F.col("sample_no").alias("sample_idx"),
                                F.col("lead_1_value").alias("amplitude"))
     .write.mode("overwrite").parquet(f"{out_dir}/signals"))
    ann.filter("valid").select("record_name", "line_no", "pos", "symbol") \
        .write.mode("overwrite").parquet(f"{out_dir}/annotations")
    (sig.filter(~F.col("valid")).select("file_id", "line_no", F.col("lead_1").alias("raw"))
     .unionByName(ann.filter(~F.col("valid")).select("file_id", "line_no", F.col("line").alias("raw")))
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    (fl.list_recordings(files).filter(F.col("kind") == "other")
     .write.mode("overwrite").parquet(f"{out_dir}/other_files"))

    sig_counts = sig.groupBy("record_name").agg(
        F.count_if(F.col("valid")).alias("n_samples"), F.count_if(~F.col("valid")).alias("n_bad_samples"))
    ann_counts = ann.groupBy("record_name").agg(
        F.count_if(F.col("valid")).alias("n_annotations"), F.count_if(~F.col("valid")).alias("n_bad_annotations"))
    zero = F.lit(0).cast("long")
    return (cat.join(sig_counts, "record_name", "left").join(ann_counts, "record_name", "left")
            .select("record_name", "signal_file_id", "annotation_file_id",
                    F.coalesce("n_samples", zero).alias("n_samples"),
                    F.coalesce("n_bad_samples", zero).alias("n_bad_samples"),
                    F.coalesce("n_annotations", zero).alias("n_annotations"),
                    F.coalesce("n_bad_annotations", zero).alias("n_bad_annotations"),
                    "status"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).
# Shared steps: the listing with kinds and record names, the chosen file of
# each kind per record, deduplicated signal lines with parsed amplitudes, and
# parsed annotation lines with their classes.

FILES_SQL = """
WITH files AS (
  SELECT DISTINCT file_id, device_id, folder, file_name, modified_at FROM ecg_files
), kinds AS (
  SELECT *,
    CASE WHEN suffix(file_name, '.csv') THEN 'signal'
         WHEN suffix(file_name, 'annotations.txt') THEN 'annotation' ELSE 'other' END AS kind,
    CASE WHEN suffix(file_name, '.csv') THEN left(file_name, length(file_name) - 4)
         WHEN suffix(file_name, 'annotations.txt') THEN left(file_name, length(file_name) - 15) END AS record_name
  FROM files
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_name, kind ORDER BY modified_at DESC, file_id DESC) AS rn
  FROM kinds WHERE kind <> 'other'
), chosen_sig AS (
  SELECT * FROM ranked WHERE kind = 'signal' AND rn = 1
), chosen_ann AS (
  SELECT * FROM ranked WHERE kind = 'annotation' AND rn = 1
), pairs AS (
  SELECT coalesce(s.record_name, a.record_name) AS record_name,
         s.file_id AS signal_file_id, a.file_id AS annotation_file_id,
         s.folder || s.file_name AS signal_path, a.folder || a.file_name AS annotation_path,
         CASE WHEN s.file_id IS NOT NULL AND a.file_id IS NOT NULL THEN 'paired'
              WHEN s.file_id IS NOT NULL THEN 'no_annotations' ELSE 'no_signal' END AS status,
         s.device_id AS signal_device_id, s.folder AS signal_folder, a.folder AS annotation_folder,
         a.device_id AS annotation_device_id, s.modified_at AS signal_modified_at,
         a.modified_at AS annotation_modified_at
  FROM chosen_sig s FULL OUTER JOIN chosen_ann a ON s.record_name = a.record_name
), sig_lines AS (
  SELECT k.record_name, x.file_id, x.line_no,
         first(x.sample_no ORDER BY x.received_at, x.lead_1, x.lead_2, x.sample_no) AS sample_no,
         first(x.lead_1 ORDER BY x.received_at, x.lead_1, x.lead_2, x.sample_no) AS lead_1,
         first(x.lead_2 ORDER BY x.received_at, x.lead_1, x.lead_2, x.sample_no) AS lead_2,
         min(x.received_at) AS first_received_at, count(*) AS copies
  FROM ecg_samples x JOIN kinds k ON x.file_id = k.file_id AND k.kind = 'signal'
  WHERE x.line_no >= 2
  GROUP BY k.record_name, x.file_id, x.line_no
), sig AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(lead_1), '[+-]?[0-9]+') THEN CAST(trim(lead_1) AS INTEGER) END AS amp,
    CASE WHEN regexp_full_match(trim(lead_2), '[+-]?[0-9]+') THEN CAST(trim(lead_2) AS INTEGER) END AS amp_2
  FROM sig_lines
), ann_lines AS (
  SELECT k.record_name, x.file_id, x.line_no, min(x.line) AS line, min(x.received_at) AS received_at
  FROM annotation_lines x JOIN kinds k ON x.file_id = k.file_id AND k.kind = 'annotation'
  WHERE x.line_no >= 2
  GROUP BY k.record_name, x.file_id, x.line_no
), ann_pieces AS (
  SELECT *, list_filter(string_split(line, ' '), lambda p: p <> '') AS pieces FROM ann_lines
), ann AS (
  SELECT record_name, file_id, line_no, line, received_at,
    len(pieces) >= 3 AND coalesce(regexp_full_match(pieces[2], '[0-9]+'), false) AS valid,
    CASE WHEN len(pieces) < 3 THEN 'short'
         WHEN NOT coalesce(regexp_full_match(pieces[2], '[0-9]+'), false) THEN 'position' END AS reason,
    CASE WHEN len(pieces) >= 3 AND regexp_full_match(pieces[2], '[0-9]+') THEN CAST(pieces[2] AS BIGINT) END AS pos,
    CASE WHEN len(pieces) >= 3 AND regexp_full_match(pieces[2], '[0-9]+') THEN pieces[3] END AS symbol
  FROM ann_pieces
), ann_labelled AS (
  SELECT *,
    CASE WHEN symbol IN ('N', 'L', 'R', 'e', 'j') THEN 0 WHEN symbol IN ('A', 'a', 'J', 'S') THEN 1
         WHEN symbol IN ('V', 'E') THEN 2 WHEN symbol = 'F' THEN 3 WHEN symbol = 'Q' THEN 4 END AS label
  FROM ann
), classified AS (
  SELECT record_name, file_id, line_no, pos, symbol, label FROM ann_labelled WHERE valid AND label IS NOT NULL
), paired_counts AS (
  SELECT c.label, count(*) AS n FROM classified c
  JOIN pairs p ON p.record_name = c.record_name AND p.status = 'paired'
  GROUP BY c.label
), all_labels AS (
  SELECT range::INTEGER AS label FROM range(5)
)
"""

LIST_RECORDINGS_SQL = FILES_SQL + """
SELECT file_id, folder || file_name AS path, kind, record_name, device_id, modified_at FROM kinds
"""

PAIR_RECORDINGS_SQL = FILES_SQL + """
SELECT record_name, signal_file_id, annotation_file_id, signal_path, annotation_path, status FROM pairs
"""

PARSE_SIGNAL_LINES_SQL = FILES_SQL + """
SELECT record_name, line_no, sample_no AS sample_idx, amp AS amplitude FROM sig WHERE amp IS NOT NULL
"""

PARSE_ANNOTATION_LINES_SQL = FILES_SQL + """
SELECT record_name, line_no, pos, symbol FROM ann WHERE valid
"""

MAP_CLASSES_SQL = FILES_SQL + """
SELECT record_name, line_no, pos, symbol, label FROM classified
"""

SYMBOL_INVENTORY_SQL = FILES_SQL + """
SELECT symbol, min(label) AS label, count(*) AS n, count(DISTINCT record_name) AS n_records
FROM ann_labelled WHERE valid GROUP BY symbol
"""

ANNOTATION_COUNTS_SQL = FILES_SQL + """
SELECT l.label, coalesce(c.n, 0) AS n FROM all_labels l LEFT JOIN paired_counts c ON c.label = l.label
"""

QUARANTINE_BAD_LINES_SQL = FILES_SQL + """
SELECT file_id, record_name, 'signal' AS kind, line_no, 'amplitude' AS reason, lead_1 AS raw
FROM sig WHERE amp IS NULL
UNION ALL
SELECT file_id, record_name, 'annotation' AS kind, line_no, reason, line AS raw FROM ann WHERE NOT valid
"""

LEAD_HEADER_CHECK_SQL = FILES_SQL + """
, headers AS (
  SELECT k.record_name, x.file_id,
    min(CASE WHEN x.line_no = 1 THEN x.lead_1 END) AS h1, min(CASE WHEN x.line_no = 1 THEN x.lead_2 END) AS h2
  FROM ecg_samples x JOIN kinds k ON x.file_id = k.file_id AND k.kind = 'signal'
  GROUP BY k.record_name, x.file_id
)
SELECT record_name, trim(h1, ' ''') AS lead_1_name, trim(h2, ' ''') AS lead_2_name,
       coalesce(trim(h1, ' ''') = 'MLII', false) AS first_is_mlii
FROM headers
"""

INGEST_RECORDINGS_SQL = FILES_SQL + """
, sig_counts AS (
  SELECT s.record_name, count(*) FILTER (WHERE amp IS NOT NULL) AS n_samples,
         count(*) FILTER (WHERE amp IS NULL) AS n_bad_samples
  FROM sig s JOIN pairs p ON p.signal_file_id = s.file_id GROUP BY s.record_name
), ann_counts AS (
  SELECT a.record_name, count(*) FILTER (WHERE valid) AS n_annotations,
         count(*) FILTER (WHERE NOT valid) AS n_bad_annotations
  FROM ann a JOIN pairs p ON p.annotation_file_id = a.file_id GROUP BY a.record_name
)
SELECT p.record_name, p.signal_file_id, p.annotation_file_id,
       coalesce(s.n_samples, 0) AS n_samples, coalesce(s.n_bad_samples, 0) AS n_bad_samples,
       coalesce(a.n_annotations, 0) AS n_annotations, coalesce(a.n_bad_annotations, 0) AS n_bad_annotations,
       p.status
FROM pairs p LEFT JOIN sig_counts s USING (record_name) LEFT JOIN ann_counts a USING (record_name)
"""
