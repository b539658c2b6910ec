"""Data quality reports over the raw signal and annotation lines.

Checks that need order along a file (out-of-order arrival) use blocks of
``block_size`` lines: a window runs inside each ``(file, block)`` and a small
per-block table carries values across block borders, so no task ever holds
a whole file.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions.joins import broadcast_if_small, small_side
from beatline.operators import beats as bt
from beatline.operators.drift import sample_drift
from beatline.plans.beats import SERIES_SQL, beat_table
from beatline.plans.landing import FILES_SQL
from beatline.session import stage
from beatline.sources import files as fl
from beatline.sources import lines as ln
from beatline.sources import tables as tb
from beatline.sources.packed import NOTHING, Unpacked, pack_lines
from beatline.sources.wide import clean_beats

DEFAULT_BLOCK_SIZE = 1 << 18


def sample_sequence_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signal file: lines, copies, largest sample number, missing and mismatched numbers."""
    files = tb.read_files(spark, tables_dir)
    sig = broadcast_if_small(fl.signal_files(files).select("file_id", "record_name"))
    rows = (tb.read_samples(spark, tables_dir, ["file_id", "line_no", "sample_no"]).filter(F.col("line_no") >= 2)
            .join(sig.select("file_id"), "file_id", "left_semi"))
    per_line = (rows.groupBy("file_id", "line_no")
                .agg(F.count(F.lit(1)).alias("rows"), F.min("sample_no").alias("sample_no")))
    summary = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum("rows") - F.count(F.lit(1))).alias("copies"),
        F.max("sample_no").alias("max_sample_no"),
        F.count_if(~F.col("sample_no").eqNullSafe(F.col("line_no") - 2)).alias("mismatched"))
    present = _first_missing(per_line.select("file_id", "sample_no").filter(F.col("sample_no") >= 0))
    return (summary.join(sig, "file_id").join(present, "file_id", "left")
            .select("record_name", "n_lines", "copies", "max_sample_no",
                    F.coalesce(F.col("max_sample_no") + 1 - F.coalesce("n_present", F.lit(0)),
                               F.lit(0)).cast("long").alias("missing"),
                    F.when(F.col("gap") <= F.col("max_sample_no"), F.col("gap")).alias("first_missing"), "mismatched"))


def _first_missing(numbers: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Per file: how many different numbers it has (``n_present``) and the smallest number from 0 that it lacks (``gap``).

    In order, numbers equal their rank until the first one is missing.  That
    holds within a block, and for the blocks of a file.
    """
    size = F.lit(block_size)
    in_block = Window.partitionBy("file_id", "block").orderBy("sample_no")
    blocks = (numbers.withColumn("block", F.floor(F.col("sample_no") / size).cast("long")).repartition("file_id", "block")
              .groupBy("file_id", "block", "sample_no").agg(F.lit(1))
              .withColumn("in_place", F.col("sample_no") == F.col("block") * size + F.row_number().over(in_block) - 1)
              .groupBy("file_id", "block").agg(F.count(F.lit(1)).alias("n"), F.count_if("in_place").alias("run")))
    rank = F.row_number().over(Window.partitionBy("file_id").orderBy("block")) - 1
    gap = F.when(F.col("block") != F.col("rank"), F.col("rank") * size).when(F.col("run") < size, F.col("block") * size + F.col("run"))
    return (blocks.withColumn("rank", rank.cast("long")).groupBy("file_id")
            .agg(F.sum("n").alias("n_present"), F.min(gap).alias("gap")))


def late_chunk_report_job(spark: SparkSession, tables_dir: str,
                          block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Per signal file: late lines, the largest lateness in seconds, and resent lines.

    A line is late when a line further along the file arrived earlier; its
    lateness is its first arrival minus the earliest first arrival among
    those later lines.
    """
    files = tb.read_files(spark, tables_dir)
    sig = broadcast_if_small(fl.signal_files(files).select("file_id", "record_name"))
    rows = (tb.read_samples(spark, tables_dir, ["file_id", "line_no", "received_at"]).filter(F.col("line_no") >= 2)
            .join(sig.select("file_id"), "file_id", "left_semi").withColumn("sample_no", F.col("line_no")))
    packed = stage(pack_lines(rows, "file_id", cells=(), block_size=block_size), "packed-arrivals")
    known = F.filter("received", lambda t: t != NOTHING)
    later = Window.partitionBy("file_id").orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    borders = small_side(packed.groupBy("file_id", "block").agg(F.min(F.array_min(known)).alias("own"))
                         .select("file_id", "block", F.min("own").over(later).alias("after")), "arrival-borders")
    blocks = (packed.join(borders, ["file_id", "block"]).groupBy("file_id", "block")
              .applyInArrow(_late_lines, "file_id long, n_lines long, late_lines long, latest long, resent_lines long"))
    return (blocks.groupBy("file_id")
            .agg(F.sum("n_lines").alias("n_lines"), F.sum("late_lines").alias("late_lines"),
                 (F.max("latest") / 1e6).alias("max_late_seconds"), F.sum("resent_lines").alias("resent_lines"))
            .join(sig, "file_id").select("record_name", "n_lines", "late_lines", "max_late_seconds", "resent_lines"))


def _late_lines(key, rows):
    """Counts of one block; ``after`` is the earliest arrival of all lines beyond it."""
    never = np.iinfo(np.int64).max
    lines, after = Unpacked(rows), rows.column("after")[0].as_py()
    arrived = np.where(lines.received == NOTHING, never, lines.received)
    order = np.lexsort((arrived, lines.line_no))
    first = np.flatnonzero(np.append(True, np.diff(lines.line_no[order]) != 0))
    arrived = arrived[order[first]]
    later = np.minimum.accumulate(np.append(arrived[1:], never if after is None else after)[::-1])[::-1]
    late = (later < arrived) & (arrived != never)
    return pa.table({"file_id": pa.array([key[0].as_py()], pa.int64()), "n_lines": [len(first)], "late_lines": [int(late.sum())],
                     "latest": [int((arrived - later)[late].max(initial=0))], "resent_lines": [int((np.diff(np.append(first, len(order))) > 1).sum())]})


def recording_quality_report_job(spark: SparkSession, tables_dir: str, w: int = bt.DEFAULT_HALF_WINDOW) -> DataFrame:
    """One quality line per signal record: length, gaps, invalid lines, flatness and annotations."""
    files = tb.read_files(spark, tables_dir)
    samples = tb.read_samples(spark, tables_dir)
    lines = ln.signal_lines(files, samples)
    lengths = stage(bt.record_lengths(files, samples), "record_lengths")
    per_record = lines.groupBy("record_name").agg(
        F.countDistinct(F.when(F.col("sample_no") >= 0, F.col("sample_no"))).alias("n_present"),
        F.count_if(~F.col("valid")).alias("invalid"))
    ann = (ln.classified_annotations(files, tb.read_annotation_lines(spark, tables_dir))
           .join(broadcast_if_small(lengths), "record_name")
           .groupBy("record_name")
           .agg(F.count(F.lit(1)).alias("classified"),
                F.count_if(bt.within_bounds(F.col("pos"), F.col("m"), w) & ~F.col("flat")).alias("usable"),
                F.count_if(F.col("pos") >= F.col("n")).alias("past_end")))
    zero = F.lit(0).cast("long")
    return (lengths.join(per_record, "record_name", "left").join(ann, "record_name", "left")
            .select("record_name", "n",
                    (F.col("n") - F.coalesce("n_present", zero)).cast("long").alias("missing"),
                    F.coalesce("invalid", zero).alias("invalid"), "flat",
                    F.coalesce("classified", zero).alias("classified"),
                    F.coalesce("usable", zero).alias("usable"),
                    F.coalesce("past_end", zero).alias("past_end")))


def _record_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(record_name, site)`` of every signal record; null for unknown devices."""
    devices = broadcast_if_small(tb.read_devices(spark, tables_dir).select("device_id", "site"))
    return (fl.signal_files(tb.read_files(spark, tables_dir)).select("record_name", "device_id")
            .join(devices, "device_id", "left").select("record_name", "site"))


def site_quality_summary_job(spark: SparkSession, tables_dir: str, w: int = bt.DEFAULT_HALF_WINDOW) -> DataFrame:
    """The recording quality report rolled up per clinic site.

    One row per site (null for recordings whose device is unknown):
    recordings, samples, missing and invalid samples, flat recordings,
    classified and usable annotations, and the usable share of the
    classified annotations.  Shows which sites deliver recordings that
    training cannot use.
    """
    report = recording_quality_report_job(spark, tables_dir, w)
    return (report.join(_record_sites(spark, tables_dir), "record_name", "left")
            .groupBy("site")
            .agg(F.count(F.lit(1)).alias("recordings"),
                 F.sum("n").alias("samples"),
                 F.sum("missing").alias("missing"),
                 F.sum("invalid").alias("invalid"),
                 F.count_if("flat").alias("flat_recordings"),
                 F.sum("classified").alias("classified"),
                 F.sum("usable").alias("usable"))
            .withColumn("usable_share",
                        F.when(F.col("classified") > 0, F.col("usable") / F.col("classified"))))


def site_drift_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At which clinic sites do beats look unlike the training beats, so that the classifier needs checking?

    One row per site and sample of the beat window, with the distance between the
    distributions of the site's values and of the wide export's.
    """
    beats = beat_table(tb.read_files(spark, tables_dir), tb.read_samples(spark, tables_dir), tb.read_annotation_lines(spark, tables_dir))
    own = stage(beats.join(broadcast_if_small(_record_sites(spark, tables_dir)), "record_name", "left").select("site", "features"), "site-beats")
    training = stage(clean_beats(tb.read_beat_sheet(spark, tables_dir)).select("features"), "training-beats")
    return sample_drift(own, training, "site")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

SAMPLE_SEQUENCE_CHECK_SQL = FILES_SQL + """
, per_line AS (
  SELECT k.record_name, x.file_id, x.line_no, count(*) AS rows, min(x.sample_no) AS sample_no
  FROM ecg_samples x JOIN kinds k ON x.file_id = k.file_id AND k.kind = 'signal'
  WHERE x.line_no >= 2 GROUP BY k.record_name, x.file_id, x.line_no
), summary AS (
  SELECT file_id, record_name, count(*) AS n_lines, sum(rows) - count(*) AS copies,
         max(sample_no) AS max_sample_no,
         count(*) FILTER (WHERE sample_no IS DISTINCT FROM line_no - 2) AS mismatched
  FROM per_line GROUP BY file_id, record_name
), present AS (
  SELECT DISTINCT file_id, sample_no FROM per_line WHERE sample_no >= 0
), expected AS (
  SELECT file_id, unnest(range(0, max_sample_no + 1)) AS v FROM summary WHERE max_sample_no IS NOT NULL
), gaps AS (
  SELECT e.file_id, count(*) AS missing, min(e.v) AS first_missing
  FROM expected e ANTI JOIN present p ON p.file_id = e.file_id AND p.sample_no = e.v
  GROUP BY e.file_id
)
SELECT s.record_name, s.n_lines, s.copies, s.max_sample_no, coalesce(g.missing, 0) AS missing,
       g.first_missing, s.mismatched
FROM summary s LEFT JOIN gaps g USING (file_id)
"""

LATE_CHUNK_REPORT_SQL = FILES_SQL + """
, per_line AS (
  SELECT k.record_name, x.file_id, x.line_no, min(x.received_at) AS first, count(*) AS rows
  FROM ecg_samples x JOIN kinds k ON x.file_id = k.file_id AND k.kind = 'signal'
  WHERE x.line_no >= 2 GROUP BY k.record_name, x.file_id, x.line_no
), later AS (
  SELECT *, min(first) OVER (PARTITION BY file_id ORDER BY line_no
                             ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_min
  FROM per_line
)
SELECT record_name, count(*) AS n_lines, count(*) FILTER (WHERE later_min < first) AS late_lines,
       coalesce(max(CASE WHEN later_min < first THEN (epoch_us(first) - epoch_us(later_min)) / 1e6 END), 0.0)
         AS max_late_seconds,
       count(*) FILTER (WHERE rows > 1) AS resent_lines
FROM later GROUP BY file_id, record_name
"""

_QUALITY_CTES = SERIES_SQL + """
, line_stats AS (
  SELECT record_name, count(DISTINCT sample_no) FILTER (WHERE sample_no >= 0) AS n_present,
         count(*) FILTER (WHERE amp IS NULL) AS invalid
  FROM sig GROUP BY record_name
), ann_stats AS (
  SELECT c.record_name, count(*) AS classified,
         count(*) FILTER (WHERE c.pos >= 140 AND c.pos < b.m - 140 AND NOT b.flat) AS usable,
         count(*) FILTER (WHERE c.pos >= b.n) AS past_end
  FROM classified c JOIN bounded b USING (record_name) GROUP BY c.record_name
)
"""

_QUALITY_SELECT = """
SELECT b.record_name, b.n, b.n - coalesce(l.n_present, 0) AS missing, coalesce(l.invalid, 0) AS invalid,
       b.flat, coalesce(a.classified, 0) AS classified, coalesce(a.usable, 0) AS usable,
       coalesce(a.past_end, 0) AS past_end
FROM bounded b LEFT JOIN line_stats l USING (record_name) LEFT JOIN ann_stats a USING (record_name)
"""

RECORDING_QUALITY_REPORT_SQL = _QUALITY_CTES + _QUALITY_SELECT

SITE_QUALITY_SUMMARY_SQL = _QUALITY_CTES + ", report AS (" + _QUALITY_SELECT + """)
, record_site AS (
  SELECT k.record_name, d.site FROM kinds k LEFT JOIN holter_devices d ON d.device_id = k.device_id
  WHERE k.kind = 'signal'
)
SELECT s.site, count(*) AS recordings, sum(r.n) AS samples, sum(r.missing) AS missing,
       sum(r.invalid) AS invalid, count(*) FILTER (WHERE r.flat) AS flat_recordings,
       sum(r.classified) AS classified, sum(r.usable) AS usable,
       CASE WHEN sum(r.classified) > 0 THEN sum(r.usable) / sum(r.classified) END AS usable_share
FROM report r LEFT JOIN record_site s USING (record_name)
GROUP BY s.site
"""
