"""Training, scoring and model comparison jobs.

The wide export is split once per seed (hash of ``beat_id``); resampling and
oversampling touch only the training part, so no test beat leaks into
training.  Models are saved below the session's work folder and loaded back
from storage wherever a job scores with a saved model.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.evaluation import metrics as mt
from beatline.functions.classes import N_CLASSES
from beatline.functions.joins import small_side
from beatline.operators import beats as bt
from beatline.operators import models as md
from beatline.operators import sampling as sp
from beatline.operators.series import series_blocks
from beatline.plans.beats import beat_table, detected_beats
from beatline.plans.resampling import rebalance
from beatline.session import cut_lineage, new_output_path, stage, work_dir
from beatline.sources import tables as tb
from beatline.sources.wide import N_SAMPLES, clean_beats, has_nan, load_wide_beats

SPLIT_SEED = 7
SPLIT_WEIGHTS = (0.8, 0.2)
FOLDS = 5
#: Folds that are trained at the same time.  Training is a chain of short jobs that leave cores idle in between.
FOLDS_AT_ONCE = 3

#: A beat's id holds its record's number above its annotation line, which stays below 2 ** 32.
LINE_BITS = 32


def model_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Stable storage path of one named model trained on one input folder."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/models/{key}/{name}"


def sheet_parts(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Clean export beats with their train/test part."""
    return sp.split_parts(clean_beats(tb.read_beat_sheet(spark, tables_dir)), SPLIT_WEIGHTS, seed)


def _train_test(spark: SparkSession, tables_dir: str):
    parts = cut_lineage(sheet_parts(spark, tables_dir))
    return parts.filter(F.col("part") == "train"), parts.filter(F.col("part") == "test")


def _fit_and_score(spark: SparkSession, tables_dir: str, kind: str, save_as: str | None = None):
    train, test = _train_test(spark, tables_dir)
    model = md.fit(kind, train)
    md.save(model, save_as or model_dir(spark, kind, tables_dir))
    return model, md.score(model, test, keep=["beat_id"])


def train_beat_on_sheet_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Fit the 280-140-5 network on the training part, save it, and score the test part."""
    _, predictions = _fit_and_score(spark, tables_dir, "mlp")
    path = out_path or new_output_path(spark, "sheet_test_predictions")
    predictions.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def train_logistic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit multinomial logistic regression on the training part and score the test part."""
    return _fit_and_score(spark, tables_dir, "logistic")[1]


def train_tree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a depth-5 decision tree on the training part and score the test part."""
    return _fit_and_score(spark, tables_dir, "tree")[1]


def train_forest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a default random forest on the training part and score the test part."""
    return _fit_and_score(spark, tables_dir, "forest")[1]


def saved_sheet_model(spark: SparkSession, tables_dir: str):
    """The network saved by :func:`train_beat_on_sheet_job`, trained first if absent."""
    path = model_dir(spark, "mlp", tables_dir)
    if not md.is_saved(spark, path):
        _fit_and_score(spark, tables_dir, "mlp", save_as=path)
    return md.load("mlp", path)


def predict_beats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities and predicted class for every export row without NaN samples."""
    model = saved_sheet_model(spark, tables_dir)
    beats = load_wide_beats(tb.read_beat_sheet(spark, tables_dir)).filter(~has_nan(F.col("features")))
    return md.score(model, beats.drop("label"), keep=["beat_id"], probabilities=True)


def model_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every clean beat before saving and after loading the model in a new session."""
    train, _ = _train_test(spark, tables_dir)
    model = md.fit("mlp", train)
    beats = clean_beats(tb.read_beat_sheet(spark, tables_dir))
    before = md.score(model, beats, keep=["beat_id"]).select("beat_id", F.col("prediction").alias("before"))
    path = new_output_path(spark, "round_trip_model")
    md.save(model, path)
    fresh = spark.newSession()
    loaded = md.load("mlp", path, session=fresh)
    if list(loaded.getLayers()) != list(model.getLayers()) or loaded.weights != model.weights:
        raise RuntimeError("loaded model differs from the saved one")
    fresh_beats = clean_beats(tb.read_beat_sheet(fresh, tables_dir))
    after = md.score(loaded, fresh_beats, keep=["beat_id"]).select("beat_id", F.col("prediction").alias("after"))
    after_path = new_output_path(spark, "round_trip_after")
    after.write.parquet(after_path)
    return before.join(spark.read.parquet(after_path), "beat_id")


def evaluate_saved_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class support, precision, recall and F1 plus weighted F1 of the saved network on test beats."""
    model = saved_sheet_model(spark, tables_dir)
    if md.input_width(model) != N_SAMPLES:
        raise ValueError(f"model expects {md.input_width(model)} inputs, beats have {N_SAMPLES}")
    _, test = _train_test(spark, tables_dir)
    return mt.evaluation_table(mt.confusion_counts(md.score(model, test)))


def compare_classifiers_job(spark: SparkSession, tables_dir: str,
                            kinds: tuple[str, ...] = ("mlp", "logistic", "tree", "forest")) -> DataFrame:
    """Weighted F1 of four model kinds fitted on one split and scored on the same test beats."""
    train, test = _train_test(spark, tables_dir)
    n_test = test.count()
    rows = []
    for kind in kinds:
        model = md.fit(kind, train)
        md.save(model, model_dir(spark, f"compare_{kind}", tables_dir))
        wf1 = mt.weighted_f1(mt.confusion_counts(md.score(model, test))).first()[0]
        rows.append((kind, n_test, float(wf1)))
    return spark.createDataFrame(rows, "model string, n_test long, weighted_f1 double")


def compare_oversampling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class support, precision, recall and weighted F1 with and without oversampling."""
    train, test = _train_test(spark, tables_dir)
    variants = {"plain": train.select("beat_id", "label", "features"),
                "smote": rebalance(train.select("beat_id", "label", "features"), lower_to_available=True)}
    out = None
    for name, data in variants.items():
        model = md.fit("mlp", data)
        md.save(model, model_dir(spark, f"oversampling_{name}", tables_dir))
        table = (mt.evaluation_table(mt.confusion_counts(md.score(model, test)))
                 .select(F.lit(name).alias("variant"), "label", "support", "precision", "recall", "weighted_f1"))
        out = table if out is None else out.unionByName(table)
    return out


def continue_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warm-start the saved network on more labelled beats and compare test F1 before and after.

    The training part is halved by a seeded hash: the first half fits the
    initial model, the second continues from its weights.
    """
    train, test = _train_test(spark, tables_dir)
    halves = sp.split_parts(train.drop("part"), (0.5, 0.5), seed=11)
    first = halves.filter(F.col("part") == "train")
    second = halves.filter(F.col("part") == "test")
    initial = md.fit("mlp", first)
    path = model_dir(spark, "warm_start_initial", tables_dir)
    md.save(initial, path)
    continued = md.continue_training(md.load("mlp", path), second)
    md.save(continued, model_dir(spark, "warm_start_continued", tables_dir))
    rows = []
    for step, model, data in (("initial", initial, first), ("continued", continued, second)):
        wf1 = mt.weighted_f1(mt.confusion_counts(md.score(model, test))).first()[0]
        rows.append((step, data.count(), float(wf1)))
    return spark.createDataFrame(rows, "stage string, n_train long, weighted_f1 double")


def raw_beat_parts(beats: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Train/test parts of raw beats; beats at one position of one record share a part."""
    return sp.split_parts(beats, SPLIT_WEIGHTS, seed, key_cols=("record_name", "pos"))


def rebalance_raw(train: DataFrame) -> DataFrame:
    """The rebalanced training part of raw beats, with the keys that every row comes from.

    Columns: ``record_name`` and ``line_no`` of a kept beat, or those of both
    parents (``source_`` and ``neighbour_``) of a synthetic one; then ``label``
    and ``features``.  Records are numbered in hash order, so equal beats give
    equal rows however they are partitioned.
    """
    names = sp.hash_rank(train.select("record_name").distinct(), SPLIT_SEED, ["record_name"])
    names = small_side(names.select("record_name", F.col("_rank").alias("_number")), "record_numbers")
    beat_id = F.shiftleft("_number", LINE_BITS) + F.col("line_no")
    keyed = train.join(names, "record_name").select(beat_id.alias("beat_id"), "label", "features")
    out = rebalance(keyed, lower_to_available=True)
    keys = []
    for id_col, prefix in (("beat_id", ""), ("source_id", "source_"), ("neighbour_id", "neighbour_")):
        named = names.select(F.col("_number").alias(f"_{id_col}"), F.col("record_name").alias(f"{prefix}record_name"))
        out = (out.withColumn(f"_{id_col}", F.shiftright(id_col, LINE_BITS)).join(named, f"_{id_col}", "left")
               .withColumn(f"{prefix}line_no", F.col(id_col).bitwiseAND(F.lit((1 << LINE_BITS) - 1))))
        keys += [f"{prefix}record_name", f"{prefix}line_no"]
    return out.select(*keys, "label", "features")


def _raw_beats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return beat_table(tb.read_files(spark, tables_dir), tb.read_samples(spark, tables_dir), tb.read_annotation_lines(spark, tables_dir))


def rebalance_training_part_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that :func:`train_beat_classifier_job` trains on, to check where its synthetic beats come from."""
    beats = stage(_raw_beats(spark, tables_dir), "beats")
    return stage(rebalance_raw(raw_beat_parts(beats).filter("part = 'train'").drop("part")), "rebalanced")


def train_beat_classifier_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw files to a fitted, saved network: beats, split, rebalanced training, test predictions.

    Writes the beat table, the train/test assignment, the model and the test
    metrics below ``out_dir``; returns the test predictions.
    """
    out_dir = out_dir or new_output_path(spark, "beat_classifier")
    files = tb.read_files(spark, tables_dir)
    beat_table(files, tb.read_samples(spark, tables_dir), tb.read_annotation_lines(spark, tables_dir)) \
        .write.mode("overwrite").parquet(f"{out_dir}/beats")
    beats = spark.read.parquet(f"{out_dir}/beats")
    # A beat's part follows from its own key, so the written assignment need not be joined back.
    parts = raw_beat_parts(beats)
    parts.select("record_name", "line_no", "part").write.mode("overwrite").parquet(f"{out_dir}/parts")
    train = parts.filter(F.col("part") == "train")
    test = parts.filter(F.col("part") == "test")
    model = md.fit("mlp", rebalance_raw(train))
    md.save(model, model_dir(spark, "raw_mlp", tables_dir))
    predictions = md.score(model, test, keep=["record_name", "line_no"])
    predictions.write.mode("overwrite").parquet(f"{out_dir}/test_predictions")
    predictions = spark.read.parquet(f"{out_dir}/test_predictions")
    mt.evaluation_table(mt.confusion_counts(predictions)).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return predictions.select("record_name", "line_no", "label", "prediction")


def saved_raw_model(spark: SparkSession, tables_dir: str):
    """The network saved by :func:`train_beat_classifier_job`, trained first if absent."""
    path = model_dir(spark, "raw_mlp", tables_dir)
    if not md.is_saved(spark, path):
        train_beat_classifier_job(spark, tables_dir)
    return md.load("mlp", path)


def record_folds(beats: DataFrame, folds: int = FOLDS, seed: int = SPLIT_SEED) -> DataFrame:
    """``(record_name, fold)``: whole records dealt at random; the record counts of two folds differ by at most one."""
    ranked = sp.hash_rank(beats.select("record_name").distinct(), seed, ["record_name"])
    return ranked.select("record_name", (F.col("_rank") % folds).cast("int").alias("fold"))


def cross_validate(beats: DataFrame, out_dir: str, folds: int = FOLDS, seed: int = SPLIT_SEED) -> DataFrame:
    """Score every beat with a network that has seen nothing of its recording.

    ``beats`` holds ``(record_name, line_no, label, features)``.  Each fold's
    network is trained on the rebalanced beats of all other folds, so neither a
    beat nor a synthetic relative of one reaches the network that scores it.
    Predictions and the metrics of every fold and of all folds (``fold`` null)
    are written below ``out_dir``.  One recording alone cannot be tested.
    """
    spark = beats.sparkSession
    dealt = stage(beats.join(small_side(record_folds(beats, folds, seed), "folds"), "record_name"), "fold-beats")
    held = sorted(r["fold"] for r in dealt.select("fold").distinct().collect())
    if len(held) == 1:
        raise ValueError("cross-validation needs beats of at least two recordings")

    def train(fold: int):
        model = md.fit("mlp", md.dealt_evenly(rebalance_raw(dealt.filter(F.col("fold") != fold))))
        md.save(model, f"{out_dir}/models/{fold}")
        return model

    with ThreadPoolExecutor(FOLDS_AT_ONCE) as pool:
        models = list(pool.map(inheritable_thread_target(spark)(train), held))
    for fold, model in zip(held, models):
        (md.score(model, dealt.filter(F.col("fold") == fold), keep=["record_name", "line_no", "fold"])
         .write.mode("append").parquet(f"{out_dir}/predictions"))
    if not held:
        return dealt.select("record_name", "line_no", "fold", "label", F.lit(None).cast("int").alias("prediction"))
    scored = spark.read.parquet(f"{out_dir}/predictions")
    metrics = mt.evaluation_table(mt.confusion_counts(scored)).withColumn("fold", F.lit(None).cast("int"))
    for fold in held:
        own = mt.confusion_counts(scored.filter(F.col("fold") == fold))
        metrics = metrics.unionByName(mt.evaluation_table(own).withColumn("fold", F.lit(fold)))
    metrics.coalesce(1).write.parquet(f"{out_dir}/metrics")
    return scored.select("record_name", "line_no", "fold", "label", "prediction")


def cross_validate_by_recording_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well does the beat classifier do on recordings it has never seen?"""
    return cross_validate(_raw_beats(spark, tables_dir).drop("pos"), out_dir or new_output_path(spark, "cross_validation"))


def annotate(series: DataFrame, model, w: int = bt.DEFAULT_HALF_WINDOW) -> DataFrame:
    """``(record_name, pos, label, probability)`` of every heartbeat in gap-filled series, from the signal alone.

    ``model`` scores the denoised, z-scored window of each detected peak; peaks
    whose window does not fit into the series are left out.
    """
    scored = md.score(model, detected_beats(series, w), keep=["record_name", "pos"], probabilities=True)
    return scored.select("record_name", "pos", F.col("prediction").alias("label"), F.get("probability", "prediction").alias("probability"))


def annotate_recordings_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Find and classify every heartbeat with the saved network, and write the annotation table.

    Recordings without an annotation file are annotated too; annotation files
    only serve to train the network, if none is saved yet.
    """
    model = saved_raw_model(spark, tables_dir)
    series = series_blocks(tb.read_files(spark, tables_dir), tb.read_samples(spark, tables_dir))
    path = out_path or new_output_path(spark, "annotations")
    annotate(series, model).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def review_labels(beats: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``(beat_id, label, suggested, label_probability)``: a second opinion on every beat's label.

    Beats are dealt into folds by their features, so the forest that judges a beat
    has seen neither it nor a copy under another id.  ``suggested`` is the
    class that the forest finds most probable.  A label outside the classes trains
    nothing and has probability 0.  Beats of a single shape cannot be judged.
    """
    # Adding zero turns -0.0 into 0.0, so that equal features share a fold.
    values = F.transform("features", lambda x: x + F.lit(0.0))
    dealt = stage(beats.select("beat_id", "label", "features", F.pmod(F.xxhash64(values), F.lit(folds)).cast("int").alias("fold")), "review-beats")
    known = dealt.filter(F.col("label").between(0, N_CLASSES - 1))
    held = sorted(r["fold"] for r in dealt.select("fold").distinct().collect())
    reviewed = dealt.limit(0).select("beat_id", "label", F.col("label").alias("suggested"), F.lit(0.0).alias("label_probability"))
    for fold in held:
        training = known.filter(F.col("fold") != fold)
        if not training.head(1):
            raise ValueError("labels can only be reviewed against beats of other shapes")
        forest = md.fit("review", training)
        scored = md.score(forest, dealt.filter(F.col("fold") == fold), keep=["beat_id"], probabilities=True)
        own = F.when(F.col("label") >= 0, F.get("probability", "label"))
        reviewed = reviewed.unionByName(scored.select("beat_id", "label", F.col("prediction").alias("suggested"),
                                                      F.coalesce(own, F.lit(0.0)).alias("label_probability")))
    return reviewed


def find_label_errors_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which archived beats probably carry a wrong label?

    Writes all reviewed beats (``beats``) and, for a cardiologist, those whose
    label and suggestion differ, least probable label first (``suspects``), below
    ``out_dir``; returns all beats.
    """
    out_dir = out_dir or new_output_path(spark, "label_review")
    review_labels(clean_beats(tb.read_beat_archive(spark, tables_dir))).write.parquet(f"{out_dir}/beats")
    reviewed = spark.read.parquet(f"{out_dir}/beats")
    (reviewed.filter(~F.col("suggested").eqNullSafe(F.col("label"))).orderBy("label_probability", "beat_id")
     .write.parquet(f"{out_dir}/suspects"))
    return reviewed


def score_recordings_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Predicted classes per recording for every usable beat, scored with the saved network."""
    model = saved_raw_model(spark, tables_dir)
    files = tb.read_files(spark, tables_dir)
    beats = beat_table(files, tb.read_samples(spark, tables_dir), tb.read_annotation_lines(spark, tables_dir))
    path = out_path or new_output_path(spark, "beat_predictions")
    md.score(model, beats, keep=["record_name", "line_no"]).write.mode("overwrite").parquet(path)
    scored = spark.read.parquet(path)
    return (scored.groupBy("record_name", "prediction")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("label") == F.col("prediction")).alias("agree")))


def recording_test_scores_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well does the end-to-end network do on each recording's held-out beats?

    Runs :func:`train_beat_classifier_job` and scores its test predictions per
    recording: beats, correct predictions, accuracy and recall over the rare
    (non-normal) classes, to find recordings the model handles badly.
    """
    return mt.per_group_scores(train_beat_classifier_job(spark, tables_dir, out_dir))


__all__ = [name for name in dir() if name.endswith("_job")] + ["N_CLASSES"]
