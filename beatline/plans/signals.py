"""Jobs over the recordings' sample series: wavelets, denoising, normalisation, preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.operators import wavelets as wv
from beatline.operators.beats import record_lengths
from beatline.operators.series import BLOCK, series_blocks, to_rows, zscore
from beatline.plans.beats import SERIES_SQL, clean_series
from beatline.session import new_output_path, stage
from beatline.sources import tables as tb


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap-filled series in blocks."""
    return series_blocks(tb.read_files(spark, tables_dir), tb.read_samples(spark, tables_dir))


def wavelet_levels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decomposition depth per signal record from its length ``n``."""
    lengths = record_lengths(tb.read_files(spark, tables_dir), tb.read_samples(spark, tables_dir))
    return lengths.select("record_name", "n", wv.level_expr(F.col("n")).alias("level"))


def wavelet_decompose_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sym4 bands ``(record_name, band, coeff_idx, coeff)`` of every record's first lead."""
    return wv.decompose(_series(spark, tables_dir))


def threshold_coeffs_job(spark: SparkSession, tables_dir: str, ratio: float = wv.DEFAULT_RATIO) -> DataFrame:
    """Wavelet bands with every detail band soft-thresholded at ``ratio`` of its maximum."""
    return wv.threshold_coeffs(stage(wv.decompose_stretches(_series(spark, tables_dir)), "coeffs"), ratio)


def wavelet_reconstruct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The untouched decomposition inverted back into a series per record."""
    return wv.reconstruct(stage(wv.decompose_stretches(_series(spark, tables_dir)), "coeffs"))


def denoise_signals_job(spark: SparkSession, tables_dir: str, ratio: float = wv.DEFAULT_RATIO) -> DataFrame:
    """Wavelet-denoised first lead ``(record_name, sample_idx, value)``."""
    clean = wv.denoise_blocks(_series(spark, tables_dir), ratio, columns=("y",))
    return to_rows(clean.withColumnRenamed("y", "value"), "value")


def zscore_signals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw series z-scored per record with population sd; null for flat records."""
    return zscore(_series(spark, tables_dir), "x")


def denoise_and_normalise_job(spark: SparkSession, tables_dir: str, ratio: float = wv.DEFAULT_RATIO,
                              out_path: str | None = None) -> DataFrame:
    """Write and return the clean series table, the input of beat cutting."""
    path = out_path or new_output_path(spark, "clean_series")
    clean_series(tb.read_files(spark, tables_dir), tb.read_samples(spark, tables_dir), ratio).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def signal_preview_job(spark: SparkSession, tables_dir: str, n_preview: int = 700,
                       ratio: float = wv.DEFAULT_RATIO) -> DataFrame:
    """The first ``n_preview`` samples of every record: raw, denoised and normalised.

    Denoising runs on the whole recording; only the output is cut.
    """
    series = _series(spark, tables_dir)
    # Blocks beyond the preview are dropped before they are expanded.
    begin = lambda blocks, *values: to_rows(blocks.filter(F.col("block") * BLOCK < n_preview), *values).filter(F.col("sample_idx") < n_preview)
    den = begin(wv.denoise_blocks(series, ratio), "y", "z")
    raw = begin(series, "x")
    return (raw.join(den, ["record_name", "sample_idx"], "left")
            .select("record_name", "sample_idx", F.col("x").alias("raw"),
                    F.col("y").alias("denoised"), F.col("z").alias("normalised")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

WAVELET_LEVELS_SQL = SERIES_SQL + """
SELECT record_name, n, CASE WHEN n < 14 THEN 0 ELSE CAST(floor(log2(n / 7.0)) AS INTEGER) END AS level
FROM lengths
"""

ZSCORE_SIGNALS_SQL = SERIES_SQL + """
, stats AS (
  SELECT record_name, avg(x) AS mean, stddev_pop(x) AS sd, min(x) = max(x) AS constant
  FROM series GROUP BY record_name
)
SELECT s.record_name, s.sample_idx, CASE WHEN NOT t.constant THEN (s.x - t.mean) / t.sd END AS value
FROM series s JOIN stats t USING (record_name)
"""
