"""Jobs that cut beats and count usable beats per class, recording and site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions.classes import all_labels_frame
from beatline.functions.joins import broadcast_if_small, small_side
from beatline.operators import beats as bt
from beatline.operators import wavelets as wv
from beatline.operators.peaks import detect_r_peaks
from beatline.operators.series import as_blocks, denoised_length, record_series, series_blocks, to_rows
from beatline.operators.shapes import group_shapes
from beatline.plans.landing import FILES_SQL, paired_annotation_counts
from beatline.session import new_output_path
from beatline.sources import files as fl
from beatline.sources import lines as ln
from beatline.sources import tables as tb

W = bt.DEFAULT_HALF_WINDOW


def _inputs(spark: SparkSession, tables_dir: str):
    return (tb.read_files(spark, tables_dir), tb.read_samples(spark, tables_dir),
            tb.read_annotation_lines(spark, tables_dir))


def filter_bounds_job(spark: SparkSession, tables_dir: str, w: int = W) -> DataFrame:
    """Classified annotations whose window fits in the denoised series of their record."""
    files, samples, lines = _inputs(spark, tables_dir)
    ann = ln.classified_annotations(files, lines)
    return (bt.filter_bounds(ann, bt.record_lengths(files, samples), w)
            .select("record_name", "line_no", "pos", "label"))


def usable_annotations(files: DataFrame, samples: DataFrame, lines: DataFrame, w: int = W) -> DataFrame:
    """Bounds-checked classified annotations of non-flat records: the beats training can use."""
    ann = ln.classified_annotations(files, lines)
    return (bt.filter_bounds(ann, bt.record_lengths(files, samples), w)
            .filter(~F.col("flat")).drop("flat"))


def usable_beats_per_class_job(spark: SparkSession, tables_dir: str, w: int = W) -> DataFrame:
    """Classified annotations per class before and after the window bounds filter.

    One pass over the annotations of paired records: each carries its
    record's bounds (a left join, since a record without signal lines has
    none), and one aggregation counts all of them and the usable ones.
    """
    files, samples, lines = _inputs(spark, tables_dir)
    bounds = small_side(bt.record_lengths(files, samples).select("record_name", "m", "flat"), "record_bounds")
    paired = broadcast_if_small(fl.paired_records(files))
    usable = F.coalesce(bt.within_bounds(F.col("pos"), F.col("m"), w) & ~F.col("flat"), F.lit(False))
    counts = (ln.classified_annotations(files, lines)
              .join(paired, "record_name", "left_semi")
              .join(bounds, "record_name", "left")
              .groupBy("label")
              .agg(F.count(F.lit(1)).alias("annotations"), F.count_if(usable).alias("usable")))
    zero = F.lit(0).cast("long")
    return (all_labels_frame(spark).join(counts, "label", "left")
            .select("label", F.coalesce("annotations", zero).alias("annotations"),
                    F.coalesce("usable", zero).alias("usable")))


def class_mix_by_recording_job(spark: SparkSession, tables_dir: str, w: int = W) -> DataFrame:
    """Usable beats per record and class, with the class share and the record's rank in the class."""
    files, samples, lines = _inputs(spark, tables_dir)
    counts = (usable_annotations(files, samples, lines, w)
              .groupBy("record_name", "label").agg(F.count(F.lit(1)).alias("n")))
    per_record = Window.partitionBy("record_name")
    in_class = Window.partitionBy("label").orderBy(F.col("n").desc())
    return counts.select("record_name", "label", "n",
                         (F.col("n") / F.sum("n").over(per_record)).alias("share"),
                         F.rank().over(in_class).cast("int").alias("rank"))


def class_mix_by_site_job(spark: SparkSession, tables_dir: str, w: int = W) -> DataFrame:
    """Usable beats per clinic site and class, with each class's share of the site."""
    files, samples, lines = _inputs(spark, tables_dir)
    devices = broadcast_if_small(tb.read_devices(spark, tables_dir).select("device_id", "site"))
    record_site = broadcast_if_small(fl.signal_files(files).select("record_name", "device_id")
                                     .join(devices, "device_id", "left").select("record_name", "site"))
    counts = (usable_annotations(files, samples, lines, w)
              .join(record_site, "record_name", "left")
              .groupBy("site", "label").agg(F.count(F.lit(1)).alias("n")))
    per_site = Window.partitionBy("site")
    return counts.select("site", "label", "n", (F.col("n") / F.sum("n").over(per_site)).alias("share"))


def segment_beats_job(spark: SparkSession, tables_dir: str, w: int = W) -> DataFrame:
    """Raw sample windows around every classified annotation: ``samples array<int>``."""
    files, samples, lines = _inputs(spark, tables_dir)
    series = series_blocks(files, samples)
    ann = bt.filter_bounds(ln.classified_annotations(files, lines), wv.series_lengths_of(series), w, length_col="n")
    return (bt.cut_windows(series, ann.select("record_name", "line_no", "pos", "label"), w,
                           value_col="x", out_col="samples"))


def beat_table(files: DataFrame, samples: DataFrame, lines: DataFrame, w: int = W,
               ratio: float = wv.DEFAULT_RATIO) -> DataFrame:
    """Labelled beats ``(record_name, line_no, pos, label, features)`` from raw lines.

    Windows are cut from the denoised, z-scored series; flat records give none.
    """
    series = series_blocks(files, samples)
    return clean_windows(series, annotations_within(series, files, lines, w), w, ratio)


def annotations_within(series: DataFrame, files: DataFrame, lines: DataFrame, w: int = W) -> DataFrame:
    """:func:`usable_annotations` with the lengths of series at hand, so the signal lines are not read again."""
    return (bt.filter_bounds(ln.classified_annotations(files, lines), series_bounds(series), w)
            .filter(~F.col("flat")).select("record_name", "line_no", "pos", "label"))


def series_bounds(series: DataFrame) -> DataFrame:
    """:func:`~beatline.operators.beats.record_lengths` of series in blocks."""
    return wv.series_lengths_of(series).withColumn("m", denoised_length(F.col("n")))


def clean_windows(series: DataFrame, positions: DataFrame, w: int = W, ratio: float = wv.DEFAULT_RATIO) -> DataFrame:
    """Add ``features`` to every position: its window of the denoised, z-scored series."""
    return wv.denoised_windows(series, positions, w, ratio)


def clean_series(files: DataFrame, samples: DataFrame, ratio: float = wv.DEFAULT_RATIO) -> DataFrame:
    """Denoised, z-scored series ``(record_name, sample_idx, value)`` from raw lines."""
    clean = wv.denoise_blocks(series_blocks(files, samples), ratio, columns=("z",))
    return to_rows(clean.withColumnRenamed("z", "value"), "value")


def detected_beats(series: DataFrame, w: int = W) -> DataFrame:
    """``(record_name, pos, features)`` of every heartbeat found in gap-filled series, without annotations.

    Windows are cut from the denoised, z-scored series; peaks whose window does
    not fit into it are left out.
    """
    series = as_blocks(series)
    peaks = bt.filter_bounds(detect_r_peaks(series), series_bounds(series), w).drop("flat")
    return clean_windows(series, peaks, w)


def group_beat_shapes_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which heartbeats of a recording look alike, so that a few typical ones can be reviewed for all?

    Writes the beats with their groups (``beats``) and every group's mean beat and
    size (``groups``) below ``out_dir``; returns the beats.
    """
    out_dir = out_dir or new_output_path(spark, "beat_shapes")
    series = series_blocks(tb.read_files(spark, tables_dir), tb.read_samples(spark, tables_dir))
    beats, groups = group_shapes(detected_beats(series))
    groups.write.parquet(f"{out_dir}/groups")
    beats.write.parquet(f"{out_dir}/beats")
    return spark.read.parquet(f"{out_dir}/beats")


def build_beat_dataset_job(spark: SparkSession, tables_dir: str, w: int = W,
                           out_dir: str | None = None) -> DataFrame:
    """Cut every labelled beat from raw files, write the beat table and the class counts.

    Writes ``beats`` keyed by record and annotation line, and
    ``annotation_counts`` (classified annotations per class before the bounds
    filter) below ``out_dir``; returns the beat table read back.
    """
    files, samples, lines = _inputs(spark, tables_dir)
    out_dir = out_dir or new_output_path(spark, "beat_dataset")
    paired_annotation_counts(files, lines).write.mode("overwrite").parquet(f"{out_dir}/annotation_counts")
    beat_table(files, samples, lines, w).write.mode("overwrite").parquet(f"{out_dir}/beats")
    return spark.read.parquet(f"{out_dir}/beats")


def first_beat_job(spark: SparkSession, tables_dir: str, w: int = W) -> DataFrame:
    """The first usable beat of every record, the example beat shown per recording.

    The annotation is chosen first, so only one window per record is cut.
    """
    files, samples, lines = _inputs(spark, tables_dir)
    series = series_blocks(files, samples)
    first = small_side(bt.first_annotation(annotations_within(series, files, lines, w)), "first_annotations")
    return clean_windows(series, first, w)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  SERIES_SQL extends the landing steps with record
# lengths, the denoised length ``m``, flatness and the gap-filled series.

SERIES_SQL = FILES_SQL + """
, lengths AS (
  SELECT k.record_name, max(x.sample_no) + 1 AS n,
         coalesce(min(CASE WHEN regexp_full_match(trim(x.lead_1), '[+-]?[0-9]+') THEN CAST(trim(x.lead_1) AS INTEGER) END)
                = max(CASE WHEN regexp_full_match(trim(x.lead_1), '[+-]?[0-9]+') THEN CAST(trim(x.lead_1) AS INTEGER) END),
                  true) AS flat
  FROM ecg_samples x JOIN kinds k ON x.file_id = k.file_id AND k.kind = 'signal'
  WHERE x.line_no >= 2 GROUP BY k.record_name
), bounded AS (
  SELECT *, CASE WHEN n % 2 = 1 AND n >= 14 THEN n + 1 ELSE n END AS m FROM lengths
), vals AS (
  SELECT record_name, sample_no AS i, first(amp ORDER BY line_no) AS amp
  FROM sig WHERE sample_no IS NOT NULL GROUP BY record_name, sample_no
), grid AS (
  SELECT record_name, unnest(range(n)) AS i FROM lengths
), filled AS (
  SELECT g.record_name, g.i, v.amp FROM grid g LEFT JOIN vals v ON v.record_name = g.record_name AND v.i = g.i
), series AS (
  SELECT record_name, i AS sample_idx,
    coalesce(last_value(amp IGNORE NULLS) OVER (PARTITION BY record_name ORDER BY i
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_value(amp IGNORE NULLS) OVER (PARTITION BY record_name ORDER BY i
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS x
  FROM filled
), bounds_ok AS (
  SELECT c.record_name, c.line_no, c.pos, c.label, b.flat
  FROM classified c JOIN bounded b USING (record_name)
  WHERE c.pos >= 140 AND c.pos < b.m - 140
), usable AS (
  SELECT record_name, line_no, pos, label FROM bounds_ok WHERE NOT flat
)
"""

FILTER_BOUNDS_SQL = SERIES_SQL + """
SELECT record_name, line_no, pos, label FROM bounds_ok
"""

USABLE_BEATS_PER_CLASS_SQL = SERIES_SQL + """
, usable_counts AS (SELECT label, count(*) AS n FROM usable GROUP BY label)
SELECT l.label, coalesce(a.n, 0) AS annotations, coalesce(u.n, 0) AS usable
FROM all_labels l LEFT JOIN paired_counts a ON a.label = l.label LEFT JOIN usable_counts u ON u.label = l.label
"""

CLASS_MIX_BY_RECORDING_SQL = SERIES_SQL + """
, per AS (SELECT record_name, label, count(*) AS n FROM usable GROUP BY record_name, label)
SELECT record_name, label, n, n / sum(n) OVER (PARTITION BY record_name) AS share,
       rank() OVER (PARTITION BY label ORDER BY n DESC) AS rank
FROM per
"""

CLASS_MIX_BY_SITE_SQL = SERIES_SQL + """
, record_site AS (
  SELECT k.record_name, d.site FROM kinds k LEFT JOIN holter_devices d ON d.device_id = k.device_id
  WHERE k.kind = 'signal'
), per AS (
  SELECT s.site, u.label, count(*) AS n FROM usable u LEFT JOIN record_site s USING (record_name)
  GROUP BY s.site, u.label
)
SELECT site, label, n, n / sum(n) OVER (PARTITION BY site) AS share FROM per
"""

SEGMENT_BEATS_SQL = SERIES_SQL + """
SELECT c.record_name, c.line_no, c.pos, c.label, list(s.x ORDER BY s.sample_idx) AS samples
FROM classified c JOIN lengths l USING (record_name)
JOIN series s ON s.record_name = c.record_name AND s.sample_idx >= c.pos - 140 AND s.sample_idx < c.pos + 140
WHERE c.pos >= 140 AND c.pos < l.n - 140
GROUP BY c.record_name, c.line_no, c.pos, c.label
"""
