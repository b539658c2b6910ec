"""Jobs over the wide beat export: loading, class reports and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.classes import CLASS_NAMES, N_CLASSES, class_names_frame
from beatline.session import new_output_path
from beatline.sources import tables as tb
from beatline.sources import wide as wd


def load_wide_beats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row packed as ``(beat_id, label, features)``, copies kept."""
    return wd.load_wide_beats(tb.read_beat_sheet(spark, tables_dir))


def select_class_job(spark: SparkSession, tables_dir: str, label: int = 4) -> DataFrame:
    """All export rows of one class."""
    return load_wide_beats_job(spark, tables_dir).filter(F.col("label") == label)


def round_features_job(spark: SparkSession, tables_dir: str, digits: int = 5) -> DataFrame:
    """Export rows with every feature rounded to ``digits`` decimals."""
    return wd.round_features(load_wide_beats_job(spark, tables_dir), digits)


def class_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per class code, copies and NaN rows included."""
    sheet = tb.read_beat_sheet(spark, tables_dir)
    return (sheet.groupBy(F.col(wd.LABEL_COLUMN).alias("label"))
            .agg(F.count(F.lit(1)).alias("n")).orderBy("label"))


def class_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class name, count and percentage (one decimal, half away from zero) per class 0..4."""
    sheet = tb.read_beat_sheet(spark, tables_dir)
    label = F.col(wd.LABEL_COLUMN)
    known = sheet.filter(label.isin([float(c) for c in range(N_CLASSES)]))
    counts = known.groupBy(label.cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    names = class_names_frame(spark, CLASS_NAMES)
    per_class = names.join(counts, "label", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    # The total reaches every class row through a five-way explode, not a join.
    totals = (per_class.select(F.explode(F.sequence(F.lit(0), F.lit(N_CLASSES - 1))).alias("label"), "n")
              .groupBy("label").agg(F.sum("n").alias("total")))
    tenths = F.floor((F.col("n") * 2000 + F.col("total")) / (F.col("total") * 2))
    return (per_class.join(totals, "label")
            .select("label", "class_name", "n",
                    F.when(F.col("total") > 0, tenths / 10.0).alias("pct")))


def dataset_shape_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, feature width, distinct labels and rows with NaN samples."""
    sheet = tb.read_beat_sheet(spark, tables_dir)
    return sheet.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(wd.sample_columns())).alias("n_features"),
        F.count_distinct(F.col(wd.LABEL_COLUMN)).alias("n_labels"),
        F.count_if(wd.has_nan(wd.features_array())).alias("n_nan_rows"))


def _bad_label(label):
    return (label.isNull() | F.isnan(label) | (label != F.floor(label))
            | (label < 0) | (label > N_CLASSES - 1))


def beat_sheet_validation_job(spark: SparkSession, tables_dir: str,
                              quarantine_path: str | None = None) -> DataFrame:
    """Six checks of the export, one row each; failing rows go to a quarantine table.

    Checks: rows, distinct_ids, copies (rows minus distinct whole rows),
    nan_rows, bad_label, shared_values (beats whose samples equal another
    beat's under a different id).
    """
    sheet = tb.read_beat_sheet(spark, tables_dir)
    label = F.col(wd.LABEL_COLUMN)
    packed = sheet.select("beat_id", label.alias("code"), wd.features_array().alias("features"))
    distinct_rows = (packed.groupBy("beat_id", "code", "features").agg(F.count(F.lit(1)).alias("rows"))
                     .withColumn("nan", wd.has_nan(F.col("features")))
                     .withColumn("bad_label", _bad_label(F.col("code"))))
    path = quarantine_path or new_output_path(spark, "beat_sheet_quarantine")
    (distinct_rows.filter(F.col("nan") | F.col("bad_label"))
     .select("beat_id", "code", "features", "nan", "bad_label")
     .write.mode("overwrite").parquet(path))
    summary = distinct_rows.agg(
        F.sum("rows").alias("rows"),
        F.count_distinct("beat_id").alias("distinct_ids"),
        (F.sum("rows") - F.count(F.lit(1))).alias("copies"),
        F.count_if("nan").alias("nan_rows"),
        F.count_if("bad_label").alias("bad_label"))
    shared = (distinct_rows.filter(~F.col("nan"))
              .groupBy("features").agg(F.count_distinct("beat_id").alias("ids"))
              .filter(F.col("ids") > 1)
              .agg(F.coalesce(F.sum("ids"), F.lit(0)).alias("shared_values")))
    checks = ["rows", "distinct_ids", "copies", "nan_rows", "bad_label"]
    stacked = summary.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("n"))
        for c in checks])).alias("r")).select("r.*")
    return stacked.unionByName(shared.select(F.lit("shared_values").alias("check"),
                                             F.col("shared_values").cast("long").alias("n")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  The sample list is spelled out from the column rule.

SAMPLES_LIST_SQL = "[" + ", ".join(wd.sample_columns()) + "]"
# NaN test written as "neither finite nor infinite", which also holds for NaN
# values that some engines' isnan() misses.
ANY_NAN_SQL = " OR ".join(f"(NOT isfinite({c}) AND NOT isinf({c}))" for c in wd.sample_columns())

LOAD_WIDE_BEATS_SQL = f"""
SELECT beat_id, CAST(class_code AS INTEGER) AS label, {SAMPLES_LIST_SQL} AS features FROM beat_sheet
"""

SELECT_CLASS_SQL = LOAD_WIDE_BEATS_SQL + " WHERE class_code = 4"

# A product that ends in .5 is settled by its own rounding error, as the exact value would be.
_PRODUCT_SQL, _HIGH_SQL = "(x * 1e5)", "(x * 134217729e0 - (x * 134217729e0 - x))"
_ERROR_SQL = f"(({_HIGH_SQL} * 1e5 - {_PRODUCT_SQL}) + (x - {_HIGH_SQL}) * 1e5)"
NEAREST_SQL = f"""CASE WHEN abs({_PRODUCT_SQL} - round_even({_PRODUCT_SQL}, 0)) = 0.5 AND {_ERROR_SQL} <> 0
  THEN ({_PRODUCT_SQL} + 0.5 * sign({_ERROR_SQL})) / 1e5 ELSE round_even(x, 5) END"""

ROUND_FEATURES_SQL = f"""
SELECT beat_id, CAST(class_code AS INTEGER) AS label,
       list_transform({SAMPLES_LIST_SQL}, lambda x: {NEAREST_SQL}) AS features
FROM beat_sheet
"""

CLASS_COUNTS_SQL = "SELECT class_code AS label, count(*) AS n FROM beat_sheet GROUP BY class_code"

CLASS_DISTRIBUTION_SQL = """
WITH names(label, class_name) AS (VALUES
  (0, 'Normal beat (N)'), (1, 'SuperaVentricular ectopic beat (SVEB)'), (2, 'Ventricular Ectopic beat (VEB)'),
  (3, 'Fusion of ventricular and normal beat (F)'), (4, 'Unknown Beat (Q)')
), counts AS (
  SELECT CAST(class_code AS INTEGER) AS label, count(*) AS n FROM beat_sheet
  WHERE class_code IN (0, 1, 2, 3, 4) GROUP BY class_code
), total AS (SELECT sum(n) AS total FROM counts)
SELECT names.label, class_name, coalesce(n, 0) AS n,
       ((2000 * coalesce(n, 0) + total) // (2 * total)) / 10.0 AS pct
FROM names LEFT JOIN counts USING (label), total
"""

DATASET_SHAPE_SQL = f"""
SELECT count(*) AS n_rows, 280 AS n_features, count(DISTINCT class_code) AS n_labels,
       count(*) FILTER (WHERE {ANY_NAN_SQL}) AS n_nan_rows
FROM beat_sheet
"""

BEAT_SHEET_VALIDATION_SQL = f"""
WITH packed AS (
  SELECT beat_id, class_code AS code, {SAMPLES_LIST_SQL} AS features, ({ANY_NAN_SQL}) AS nan FROM beat_sheet
), rows_once AS (
  SELECT beat_id, code, features, bool_or(nan) AS nan, count(*) AS n FROM packed GROUP BY beat_id, code, features
), shared AS (
  SELECT features, count(DISTINCT beat_id) AS ids FROM rows_once WHERE NOT nan GROUP BY features
)
SELECT 'rows' AS "check", sum(n) AS n FROM rows_once
UNION ALL SELECT 'distinct_ids', count(DISTINCT beat_id) FROM rows_once
UNION ALL SELECT 'copies', sum(n) - count(*) FROM rows_once
UNION ALL SELECT 'nan_rows', count(*) FILTER (WHERE nan) FROM rows_once
UNION ALL SELECT 'bad_label', count(*) FILTER (WHERE code IS NULL OR (NOT isfinite(code) AND NOT isinf(code)) OR code <> floor(code)
                                               OR code < 0 OR code > 4) FROM rows_once
UNION ALL SELECT 'shared_values', coalesce(sum(ids) FILTER (WHERE ids > 1), 0) FROM shared
"""
