"""Jobs that read the heart's rhythm: detected peaks, hourly reports and rhythm episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatline.operators.beats import record_lengths
from beatline.operators.peaks import detect_r_peaks
from beatline.operators.rhythm import all_beats, hourly_rhythm, rhythm_episodes, rhythm_marks, rhythm_shares
from beatline.operators.series import series_blocks
from beatline.plans.landing import FILES_SQL
from beatline.session import new_output_path, stage
from beatline.sources import lines as ln
from beatline.sources import tables as tb


def detect_r_peaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main peak of every heartbeat of every recording, found without annotations."""
    return detect_r_peaks(series_blocks(tb.read_files(spark, tables_dir), tb.read_samples(spark, tables_dir)))


def holter_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly report per recording: beats, ectopic beats, heart rate, longest pause and ventricular runs."""
    parsed = ln.parse_annotation_lines(tb.read_files(spark, tables_dir), tb.read_annotation_lines(spark, tables_dir))
    return hourly_rhythm(all_beats(parsed))


def rhythm_episodes_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """When did each recording's rhythm change, and how fast did the heart beat in between?

    Writes the ``episodes`` and, for records with a signal, each rhythm's share of
    the time they cover (``shares``) below ``out_dir``; returns the episodes.
    """
    out_dir = out_dir or new_output_path(spark, "rhythm_episodes")
    files = tb.read_files(spark, tables_dir)
    records = stage(ln.annotation_records(files, tb.read_annotation_lines(spark, tables_dir)), "annotation_records")
    lengths = stage(record_lengths(files, tb.read_samples(spark, tables_dir)), "record_lengths")
    beats = all_beats(records.filter("valid").drop("label"))
    rhythm_episodes(rhythm_marks(records), beats, lengths).write.parquet(f"{out_dir}/episodes")
    episodes = spark.read.parquet(f"{out_dir}/episodes")
    rhythm_shares(episodes, lengths).write.parquet(f"{out_dir}/shares")
    return episodes


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): each record's beats in one order.

HOLTER_REPORT_SQL = FILES_SQL + """
, beats AS (
  SELECT record_name, line_no, pos, label, pos // 1296000 AS hour, coalesce(label = 2, false) AS v
  FROM ann_labelled WHERE valid AND (label IS NOT NULL OR symbol IN ('/', 'f', 'n'))
), ordered AS (
  SELECT *, pos - lag(pos) OVER w AS gap,
    v AND NOT lag(v, 1, false) OVER w AND lead(v, 1, false) OVER w AND lead(v, 2, false) OVER w AS begins
  FROM beats WINDOW w AS (PARTITION BY record_name ORDER BY pos, line_no)
)
SELECT record_name, hour, count(*) AS beats, count(*) FILTER (WHERE label = 1) AS supraventricular,
       count(*) FILTER (WHERE v) AS ventricular,
       CASE WHEN sum(gap) > 0 THEN 21600.0 * count(gap) / sum(gap) END AS mean_bpm,
       max(gap) / 360.0 AS longest_pause_seconds, count(*) FILTER (WHERE begins) AS ventricular_runs
FROM ordered GROUP BY record_name, hour
"""

RHYTHM_EPISODES_SQL = FILES_SQL + """
, lengths AS (
  SELECT k.record_name, max(x.sample_no) + 1 AS n FROM ecg_samples x JOIN kinds k ON x.file_id = k.file_id AND k.kind = 'signal'
  WHERE x.line_no >= 2 GROUP BY k.record_name
), marks AS (
  SELECT a.record_name, a.pos, l.n, a.line_no, trim(substr(a.line, instr(a.line, chr(9)) + 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS rhythm
  FROM ann a LEFT JOIN lengths l USING (record_name)
  WHERE a.valid AND a.symbol = '+' AND contains(a.line, chr(9)) AND (l.n IS NULL OR a.pos < l.n)
), last_marks AS (
  SELECT record_name, pos, n, arg_max(rhythm, line_no) AS rhythm FROM marks WHERE starts_with(rhythm, '(') GROUP BY record_name, pos, n
), changes AS (
  SELECT *, lag(rhythm) OVER (PARTITION BY record_name ORDER BY pos) AS previous FROM last_marks
), episodes AS (
  SELECT record_name, pos AS start_pos, coalesce(lead(pos) OVER (PARTITION BY record_name ORDER BY pos), n) AS end_pos, rhythm
  FROM changes WHERE previous IS DISTINCT FROM rhythm
), beats AS (
  SELECT record_name, pos, label FROM ann_labelled WHERE valid AND (label IS NOT NULL OR symbol IN ('/', 'f', 'n'))
)
SELECT e.record_name, e.start_pos, e.end_pos, e.rhythm, count(b.pos) AS beats, count(*) FILTER (WHERE b.label = 2) AS ventricular,
       CASE WHEN max(b.pos) > min(b.pos) THEN 21600.0 * (count(b.pos) - 1) / (max(b.pos) - min(b.pos)) END AS mean_bpm
FROM episodes e LEFT JOIN beats b ON b.record_name = e.record_name AND b.pos >= e.start_pos AND (e.end_pos IS NULL OR b.pos < e.end_pos)
GROUP BY e.record_name, e.start_pos, e.end_pos, e.rhythm
"""
