"""Incremental maintenance of staged tables: upserts, catalogues and resumable beat cutting.

The staged signal table is a log of pieces.  A merge appends its batch as a new
piece and rewrites nothing; readers merge the pieces by key.  When pieces pile up,
those of like size are merged into one, so a line is rewritten a few times in all
and one late line never touches the large pieces.  Merges keep the earliest arrival
per key, which makes them idempotent and independent of batch order; copies that
arrive at the same instant are ordered by their cells, so the choice never depends
on which batch or task saw them first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.joins import broadcast_if_small
from beatline.operators import models as md
from beatline.plans.beats import beat_table
from beatline.session import cut_lineage, new_output_path, path_exists
from beatline.sources import files as fl
from beatline.sources import tables as tb
from beatline.sources.packed import earliest_lines, pack_lines, packed_schema
from beatline.plans.landing import FILES_SQL
from beatline.streaming.ingest import (STREAM_INGEST_SAMPLES_SQL, annotation_line_stream, signal_line_stream, with_parsed_leads)

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts) -> F.Column:
    """Days since the epoch of a timestamp, in UTC whatever the session time zone."""
    return F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("long")


# ---------------------------------------------------------------------------
# Upsert of signal lines.

STAGED_SIGNAL_SCHEMA = "record_name string, line_no long, sample_no long, lead_1 string, lead_2 string, received_at timestamp"
STAGED_SIGNAL_COLUMNS = [c.split()[0] for c in STAGED_SIGNAL_SCHEMA.split(", ")]
ARRIVALS_SCHEMA = f"{STAGED_SIGNAL_SCHEMA}, day long"
BEATS_SCHEMA = "line_no long, pos long, label int, features array<double>, record_name string"

#: Pieces of one level that are merged into a piece of the next one.
PIECES_PER_LEVEL = 8


def _pieces(spark: SparkSession, staged_path: str) -> dict[int, list[str]]:
    """The pieces in use per level.  The log holds one row per piece ever written and names those that it replaces."""
    if not path_exists(spark, f"{staged_path}/log"):
        return {}
    log = spark.read.schema("piece string, level int, replaces array<string>").parquet(f"{staged_path}/log").collect()
    gone = {p for r in log for p in r["replaces"]}
    levels: dict[int, list[str]] = {}
    for r in sorted(log, key=lambda r: r["piece"]):
        if r["piece"] not in gone:
            levels.setdefault(r["level"], []).append(r["piece"])
    return levels


def _add_piece(rows: DataFrame, staged_path: str, level: int, replaces: list[str]) -> None:
    """Write a piece, packed, then log it: a run that stops in between leaves the table as it was."""
    spark, piece = rows.sparkSession, uuid.uuid4().hex
    pack_lines(rows, "record_name").write.option("compression", "zstd").parquet(f"{staged_path}/pieces/{piece}")
    (spark.createDataFrame([(piece, level, replaces)], "piece string, level int, replaces array<string>").coalesce(1)
     .write.mode("append").parquet(f"{staged_path}/log"))


def _merged(spark: SparkSession, staged_path: str, pieces: list[str]) -> DataFrame:
    """One row per record and line of some pieces: its earliest arrival."""
    packed = spark.read.schema(packed_schema("record_name string")).parquet(*[f"{staged_path}/pieces/{p}" for p in pieces])
    return earliest_lines(packed, "record_name").select(*STAGED_SIGNAL_COLUMNS)


def merge_signal_batch(batch: DataFrame, staged_path: str) -> None:
    """Upsert ``batch`` (the columns of ``STAGED_SIGNAL_SCHEMA``) into the staged signal table."""
    spark = batch.sparkSession
    _add_piece(batch, staged_path, 0, [])
    levels, level = _pieces(spark, staged_path), 0
    while len(full := levels.get(level, [])) >= PIECES_PER_LEVEL:
        _add_piece(_merged(spark, staged_path, full), staged_path, level + 1, full)
        levels, level = _pieces(spark, staged_path), level + 1


def merged_signal_lines(spark: SparkSession, staged_path: str) -> DataFrame:
    """The staged signal table as it stands: one row per record and line, earliest arrival kept."""
    pieces = [p for level in _pieces(spark, staged_path).values() for p in level]
    return _merged(spark, staged_path, pieces) if pieces else spark.createDataFrame([], STAGED_SIGNAL_SCHEMA)


def merge_late_chunks_job(spark: SparkSession, tables_dir: str, staged_path: str | None = None) -> DataFrame:
    """Merge the signal lines day by day (by UTC arrival date) into a staged table.

    Returns the final staged view: one row per record and line, earliest arrival kept.
    """
    staged_path = staged_path or new_output_path(spark, "merged_signal_lines")
    sig = broadcast_if_small(fl.signal_files(tb.read_files(spark, tables_dir)).select("file_id", "record_name"))
    lines = (tb.read_samples(spark, tables_dir).filter(F.col("line_no") >= 2).join(sig, "file_id")
             .select(*STAGED_SIGNAL_COLUMNS, utc_day(F.col("received_at")).alias("day")))
    # The arrivals are written once, partitioned by day, so every batch reads
    # only its own partition instead of rescanning the sample table.
    arrivals_path = new_output_path(spark, "arrivals_by_day")
    lines.write.option("compression", "zstd").partitionBy("day").parquet(arrivals_path)
    arrivals = spark.read.schema(ARRIVALS_SCHEMA).parquet(arrivals_path)
    days = [r[0] for r in arrivals.select("day").distinct().orderBy("day").collect()]
    for day in days:
        merge_signal_batch(arrivals.filter(F.col("day") == day), staged_path)
    return with_parsed_leads(merged_signal_lines(spark, staged_path))


# ---------------------------------------------------------------------------
# Recording catalogue.

CATALOGUE_SCHEMA = ("record_name string, signal struct<file_id:bigint,folder:string,file_name:string,"
                    "device_id:bigint,modified_at:timestamp>, annotation struct<file_id:bigint,folder:string,"
                    "file_name:string,device_id:bigint,modified_at:timestamp>")


def merge_catalogue(catalogue: DataFrame, listing: DataFrame) -> DataFrame:
    """Fold a listing batch into the catalogue: the newest file of each kind per record wins."""
    new = fl.record_catalogue(listing)
    both = catalogue.unionByName(new)

    def newest(col: str) -> F.Column:
        return F.max_by(F.col(col), F.struct(F.col(f"{col}.modified_at"), F.col(f"{col}.file_id")))

    return both.groupBy("record_name").agg(newest("signal").alias("signal"), newest("annotation").alias("annotation"))


def catalogue_view(catalogue: DataFrame) -> DataFrame:
    return catalogue.select(
        "record_name",
        F.coalesce(F.col("signal.device_id"), F.col("annotation.device_id")).alias("device_id"),
        F.col("signal.file_id").alias("signal_file_id"),
        F.col("annotation.file_id").alias("annotation_file_id"),
        F.col("signal.folder").alias("signal_folder"),
        F.col("annotation.folder").alias("annotation_folder"),
        F.greatest(F.col("signal.modified_at"), F.col("annotation.modified_at")).alias("last_modified_at"))


def upsert_recording_catalogue_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply the folder listing day by day (UTC modification date) to a catalogue table."""
    root = root or new_output_path(spark, "catalogue")
    listing = tb.read_files(spark, tables_dir).withColumn("day", utc_day(F.col("modified_at")))
    days = [r[0] for r in listing.select("day").distinct().orderBy("day").collect()]
    current = spark.createDataFrame([], CATALOGUE_SCHEMA)
    for version, day in enumerate(days):
        merged = merge_catalogue(current, listing.filter(F.col("day") == day).drop("day"))
        merged.write.mode("overwrite").parquet(f"{root}/v{version:06d}")
        current = spark.read.parquet(f"{root}/v{version:06d}")
    return catalogue_view(current)


# ---------------------------------------------------------------------------
# Resumable beat extraction.

#: Beats of a recording within ``2 ** FILE_BITS`` samples, some three hours, share a file.
FILE_BITS = 22


def extract_new_recordings(spark: SparkSession, files: DataFrame, samples: DataFrame, lines: DataFrame,
                           root: str) -> int:
    """Cut beats of ready recordings not yet done; return how many recordings were added.

    Beats are written with dynamic partition overwrite, one partition per
    recording, before the recordings are marked done: a run stopped in
    between redoes those recordings and overwrites their partitions, so no
    recording is ever partial or doubled.
    """
    ready = fl.paired_records(files)
    if path_exists(spark, f"{root}/done"):
        done = spark.read.schema("record_name string, run string").parquet(f"{root}/done")
        ready = ready.join(done.select("record_name"), "record_name", "left_anti")
    ready = cut_lineage(ready)
    n_new = ready.count()
    if n_new == 0:
        return 0
    todo_files = fl.classified_files(files).join(ready, "record_name", "left_semi").select("file_id")
    todo = files.join(todo_files, "file_id", "left_semi")
    # A recording's beats meet in one task per few million samples; else every task would write a file for every recording.
    beats = beat_table(todo, samples, lines).repartition("record_name", F.shiftright("pos", FILE_BITS))
    (beats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("record_name").parquet(f"{root}/beats"))
    run_id = uuid.uuid4().hex
    ready.write.mode("overwrite").parquet(f"{root}/done/run={run_id}")
    return n_new


def incremental_beat_extraction_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Cut beats in runs as recordings become ready, then return the accumulated beat table.

    Runs follow the listing's modification times: the first run sees files
    listed up to the middle of the listing period, the second sees all of
    them, the third finds nothing new.
    """
    root = root or new_output_path(spark, "incremental_beats")
    files = tb.read_files(spark, tables_dir)
    samples = tb.read_samples(spark, tables_dir)
    lines = tb.read_annotation_lines(spark, tables_dir)
    lo, hi = files.agg(F.min(F.unix_micros("modified_at")), F.max(F.unix_micros("modified_at"))).first()
    middle = (lo + hi) // 2
    extract_new_recordings(spark, files.filter(F.unix_micros("modified_at") <= middle), samples, lines, root)
    extract_new_recordings(spark, files, samples, lines, root)
    extract_new_recordings(spark, files, samples, lines, root)
    if not path_exists(spark, f"{root}/beats"):
        return spark.createDataFrame([], "record_name string, line_no long, pos long, label int, "
                                         "features array<double>")
    return (spark.read.schema(BEATS_SCHEMA).parquet(f"{root}/beats")
            .select("record_name", "line_no", "pos", "label", "features"))


# ---------------------------------------------------------------------------
# Streaming beat scoring.

#: Folders that arriving lines are dealt into by file, so that scoring reads only those of changed recordings.
LINE_FOLDERS = 64

_ARRIVED_LINES = ("file_id long, line_no long, sample_no long, lead_1 string, lead_2 string, line string, "
                  "received_at timestamp, batch long, kind string, folder int")
_SCORED = "record_name string, arrived array<struct<file_id:bigint,batch:bigint>>, turn long"


def _folder_of(file_id) -> F.Column:
    return F.pmod(F.xxhash64(file_id), F.lit(LINE_FOLDERS)).cast("int")


def score_changed_recordings(spark: SparkSession, files: DataFrame, model, root: str) -> int:
    """Score all recordings of which more has arrived since they were last scored; return how many.

    ``root`` holds the arrived lines.  What had arrived when a recording was
    scored is kept per file, so later signal, later annotations and files listed
    later all lead to a new scoring, which replaces the one before.
    """
    named = fl.classified_files(files).select("file_id", "record_name").filter("record_name is not null").distinct()
    last = spark.read.schema("file_id long, batch long").parquet(f"{root}/arrived").groupBy("file_id").agg(F.max("batch").alias("batch"))
    state = named.join(last, "file_id").groupBy("record_name").agg(F.sort_array(F.collect_list(F.struct("file_id", "batch"))).alias("arrived"))
    turn = 0
    if path_exists(spark, f"{root}/scored"):
        scored = spark.read.schema(_SCORED).parquet(f"{root}/scored")
        turn = scored.agg(F.max("turn")).first()[0] + 1
        known = scored.groupBy("record_name").agg(F.max_by("arrived", "turn").alias("known"))
        state = state.join(known, "record_name", "left").filter(~F.col("arrived").eqNullSafe(F.col("known"))).drop("known")
    todo = cut_lineage(state)
    n_changed = todo.count()
    if not n_changed:
        return 0
    own = cut_lineage(todo.select(F.explode("arrived.file_id").alias("file_id")))
    folders = [r["folder"] for r in own.select(_folder_of("file_id").alias("folder")).distinct().collect()]
    lines = spark.read.schema(_ARRIVED_LINES).parquet(f"{root}/lines").filter(F.col("folder").isin(folders))
    beats = beat_table(files.join(own, "file_id", "left_semi"), lines.filter("kind = 'signal'"), lines.filter("kind = 'annotation'"))
    md.score(model, beats, keep=["record_name", "line_no"]).write.mode("overwrite").parquet(f"{root}/predictions/turn={turn}")
    todo.write.mode("overwrite").parquet(f"{root}/scored/turn={turn}")
    return n_changed


def latest_scores(spark: SparkSession, root: str) -> DataFrame:
    """The predictions of each recording's last scoring."""
    if not path_exists(spark, f"{root}/scored"):
        return spark.createDataFrame([], "record_name string, line_no long, label int, prediction int")
    last = spark.read.schema(_SCORED).parquet(f"{root}/scored").groupBy("record_name").agg(F.max("turn").alias("turn"))
    scores = spark.read.schema("record_name string, line_no long, label int, prediction int, turn long").parquet(f"{root}/predictions")
    return scores.join(broadcast_if_small(last), ["record_name", "turn"]).drop("turn")


def stream_beat_scoring_job(spark: SparkSession, tables_dir: str, root: str | None = None, model_path: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Score beats with a saved network as signal and annotation lines stream in.

    Every micro-batch stages its lines and scores the recordings that it adds
    to.  Whatever the order in which lines and files arrive, the result is that of
    scoring everything at once.  Returns one row per beat.
    """
    from beatline.plans.training import saved_raw_model
    root = root or new_output_path(spark, "stream_scoring")
    model = md.load("mlp", model_path) if model_path else saved_raw_model(spark, tables_dir)
    listed = lambda: tb.read_files(spark, tables_dir)

    def take(batch: DataFrame, batch_id: int) -> None:
        path = f"{root}/lines/batch={batch_id}"
        batch.withColumn("folder", _folder_of("file_id")).write.mode("overwrite").partitionBy("kind", "folder").parquet(path)
        staged = spark.read.schema(_ARRIVED_LINES).parquet(path)
        staged.select("file_id").distinct().coalesce(1).write.mode("overwrite").parquet(f"{root}/arrived/batch={batch_id}")
        score_changed_recordings(spark, listed(), model, root)

    lines = (signal_line_stream(spark, tables_dir, max_files_per_trigger).withColumn("kind", F.lit("signal"))
             .unionByName(annotation_line_stream(spark, tables_dir, max_files_per_trigger).withColumn("kind", F.lit("annotation")), allowMissingColumns=True))
    (lines.writeStream.foreachBatch(take).option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True)
     .start().awaitTermination())
    if path_exists(spark, f"{root}/arrived"):
        score_changed_recordings(spark, listed(), model, root)  # files listed since their lines arrived
    return latest_scores(spark, root)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

MERGE_LATE_CHUNKS_SQL = STREAM_INGEST_SAMPLES_SQL

UPSERT_RECORDING_CATALOGUE_SQL = FILES_SQL + """
SELECT record_name, coalesce(signal_device_id, annotation_device_id) AS device_id, signal_file_id,
       annotation_file_id, signal_folder, annotation_folder,
       greatest(signal_modified_at, annotation_modified_at) AS last_modified_at
FROM pairs
"""
