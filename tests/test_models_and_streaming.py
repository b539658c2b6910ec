import datetime
import os
import random
import shutil
import tempfile

import numpy as np
from pyspark.sql import functions as F

from beatline.evaluation import metrics as mt
from beatline.operators import models as md
from beatline.plans import training
from beatline.sources import tables as tb
from beatline.streaming import ingest, merges


def _separable(spark, n=240, dim=12, seed=2):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        label = i % 3
        centre = np.zeros(dim)
        centre[label * 4:(label + 1) * 4] = 3.0
        rows.append((i, label, [float(v) for v in centre + rng.normal(0, 0.5, dim)]))
    return spark.createDataFrame(rows, "beat_id long, label int, features array<double>")


def test_models_beat_majority_baseline_and_round_trip(spark):
    beats = _separable(spark)
    train = beats.filter("beat_id % 5 <> 0")
    test = beats.filter("beat_id % 5 = 0")
    baseline = mt.weighted_f1(mt.confusion_counts(test.select("label", F.lit(0).alias("prediction")))).first()[0]
    folder = tempfile.mkdtemp(prefix="beatline-models-")
    for kind in ("mlp", "logistic", "tree", "forest"):
        layers = [12, 6, 3] if kind == "mlp" else None
        model = md.fit(kind, train, layers)
        scored = md.score(model, test, keep=["beat_id"])
        wf1 = mt.weighted_f1(mt.confusion_counts(scored)).first()[0]
        assert wf1 > baseline, kind
        path = os.path.join(folder, kind)
        md.save(model, path)
        again = md.score(md.load(kind, path), test, keep=["beat_id"])
        before = {r.beat_id: r.prediction for r in scored.collect()}
        after = {r.beat_id: r.prediction for r in again.collect()}
        assert before == after, kind
    shutil.rmtree(folder)


def test_warm_start_continues_from_weights(spark):
    beats = _separable(spark)
    model = md.fit("mlp", beats.filter("beat_id < 120"), [12, 6, 3])
    continued = md.continue_training(model, beats.filter("beat_id >= 120"))
    assert list(continued.getLayers()) == [12, 6, 3]
    assert len(continued.weights) == len(model.weights)
    # Without further steps, the network keeps the weights that it started from.
    unmoved = md.mlp_estimator([12, 6, 3], initial_weights=model.weights).setMaxIter(1).setSolver("gd").setStepSize(1e-12)
    assert np.allclose(unmoved.fit(md.to_vector(beats.select("label", "features"))).weights.toArray(), model.weights.toArray(), atol=1e-9)


def test_sheet_split_has_no_leak(spark, sf_small):
    parts = training.sheet_parts(spark, sf_small)
    ids = parts.groupBy("beat_id").agg(F.countDistinct("part").alias("n")).filter("n > 1").count()
    assert ids == 0
    assert parts.count() == parts.select("beat_id").distinct().count()


def _landing_copy(src: str, split_day: bool) -> str:
    """A landing folder whose annotation lines arrive as two files, by arrival time."""
    import pyarrow.parquet as pq
    folder = tempfile.mkdtemp(prefix="beatline-landing-")
    for name in ("ecg_files", "holter_devices"):
        shutil.copyfile(os.path.join(src, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    table = pq.read_table(os.path.join(src, "annotation_lines.parquet")).to_pandas()
    os.makedirs(os.path.join(folder, "annotation_lines.parquet"))
    cut = table["received_at"].sort_values().iloc[len(table) // 2]
    first, second = table[table.received_at < cut], table[table.received_at >= cut]
    first.to_parquet(os.path.join(folder, "annotation_lines.parquet", "part-0.parquet"))
    if split_day:
        return folder, second
    second.to_parquet(os.path.join(folder, "annotation_lines.parquet", "part-1.parquet"))
    return folder, None


def test_annotation_stream_restarts_without_loss_or_doubles(spark, sf_tiny):
    folder, late = _landing_copy(sf_tiny, split_day=True)
    root = tempfile.mkdtemp(prefix="beatline-stream-")
    ingest.stream_ingest_annotations_job(spark, folder, root=root)
    counts_root = tempfile.mkdtemp(prefix="beatline-counts-")
    ingest.stream_class_counts_job(spark, folder, root=counts_root)
    # the second half lands later; both streams resume from their checkpoints
    late.to_parquet(os.path.join(folder, "annotation_lines.parquet", "part-1.parquet"))
    resumed = ingest.stream_ingest_annotations_job(spark, folder, root=root).collect()
    counts = {(r.record_name, r.label): r.n for r in ingest.stream_class_counts_job(spark, folder, root=counts_root).collect()}
    once = ingest.stream_ingest_annotations_job(spark, sf_tiny).collect()
    once_counts = {(r.record_name, r.label): r.n for r in ingest.stream_class_counts_job(spark, sf_tiny).collect()}
    key = lambda r: (r.record_name, r.line_no)
    assert sorted(map(tuple, resumed), key=str) == sorted(map(tuple, once), key=str)
    assert len({key(r) for r in resumed}) == len(resumed)
    assert counts == once_counts


def test_lines_of_files_listed_late_are_kept(spark, sf_tiny):
    import pyarrow.parquet as pq
    folder, _ = _landing_copy(sf_tiny, split_day=False)
    shutil.copyfile(os.path.join(sf_tiny, "ecg_samples.parquet"), os.path.join(folder, "ecg_samples.parquet"))
    listing = pq.read_table(os.path.join(sf_tiny, "ecg_files.parquet"))
    pq.write_table(listing.slice(0, listing.num_rows // 2), os.path.join(folder, "ecg_files.parquet"))
    jobs = (ingest.stream_ingest_annotations_job, ingest.stream_ingest_samples_job, ingest.stream_class_counts_job)
    roots = [tempfile.mkdtemp(prefix="beatline-late-") for _ in jobs]
    early = [job(spark, folder, root=root).count() for job, root in zip(jobs, roots)]
    pq.write_table(listing, os.path.join(folder, "ecg_files.parquet"))
    spark.catalog.refreshByPath(os.path.join(folder, "ecg_files.parquet"))
    for job, root, before in zip(jobs, roots, early):
        resumed, fresh = job(spark, folder, root=root), job(spark, sf_tiny)
        assert before < fresh.count()
        assert sorted(map(tuple, resumed.select(fresh.columns).collect()), key=str) == sorted(map(tuple, fresh.collect()), key=str)


def test_catalogue_merge_is_order_free_and_idempotent(spark, sf_tiny):
    listing = tb.read_files(spark, sf_tiny)
    empty = spark.createDataFrame([], merges.CATALOGUE_SCHEMA)
    halves = listing.randomSplit([0.5, 0.5], seed=3)
    forward = merges.merge_catalogue(merges.merge_catalogue(empty, halves[0]), halves[1])
    backward = merges.merge_catalogue(merges.merge_catalogue(empty, halves[1]), halves[0])
    twice = merges.merge_catalogue(forward, listing)
    view = lambda df: sorted(map(tuple, merges.catalogue_view(df).collect()), key=str)
    assert view(forward) == view(backward) == view(twice)


def test_signal_merge_repeat_is_noop(spark, sf_tiny):
    staged = os.path.join(tempfile.mkdtemp(prefix="beatline-merge-"), "staged")
    lines = (tb.read_samples(spark, sf_tiny).filter("line_no >= 2")
             .join(tb.read_files(spark, sf_tiny).filter(F.col("file_name").endswith(".csv"))
                   .select("file_id", F.expr("substring(file_name, 1, length(file_name) - 4)").alias("record_name")),
                   "file_id"))
    view = lambda: sorted(map(tuple, merges.merged_signal_lines(spark, staged).collect()), key=str)
    merges.merge_signal_batch(lines, staged)
    first = view()
    merges.merge_signal_batch(lines, staged)
    assert first == view() and len({r[:2] for r in first}) == len(first)


def test_a_late_line_leaves_large_pieces_alone(spark):
    # Thirty small batches; some repeat a line with an earlier or later arrival.
    staged = os.path.join(tempfile.mkdtemp(prefix="beatline-pieces-"), "staged")
    pick, want = random.Random(2), {}
    when = lambda minute: datetime.datetime(2026, 3, 2, 0, minute, tzinfo=datetime.timezone.utc)
    for k in range(30):
        rows = [("r", pick.randrange(2, 60), 0, str(k), "0", when(pick.randrange(60))) for _ in range(4)]
        for r in rows:
            want[r[1]] = min(want.get(r[1], (when(59), "x")), (r[5], r[3]))
        before = {p for level, own in merges._pieces(spark, staged).items() if level for p in own}
        merges.merge_signal_batch(spark.createDataFrame(rows, merges.STAGED_SIGNAL_SCHEMA), staged)
        assert before <= {p for own in merges._pieces(spark, staged).values() for p in own}
    assert {level: len(own) for level, own in merges._pieces(spark, staged).items()} == {0: 6, 1: 3}
    got = {r.line_no: (r.received_at.astimezone(datetime.timezone.utc), r.lead_1) for r in merges.merged_signal_lines(spark, staged).collect()}
    assert got == want


def test_signal_that_arrives_late_is_scored_as_in_one_run(spark, sf_tiny):
    import pyarrow.parquet as pq
    folder = tempfile.mkdtemp(prefix="beatline-landing-")
    for name in ("ecg_files", "holter_devices"):
        shutil.copyfile(os.path.join(sf_tiny, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    parts = {}
    for name in ("ecg_samples", "annotation_lines"):
        os.makedirs(os.path.join(folder, f"{name}.parquet"))
        table = pq.read_table(os.path.join(sf_tiny, f"{name}.parquet"))
        # Every recording comes in three parts, and the first of them is the middle of its file.
        third = table.column("line_no").to_numpy() // (700 if name == "ecg_samples" else 3) % 3
        parts[name] = [table.filter(third == k) for k in (1, 0, 2)]
    root = tempfile.mkdtemp(prefix="beatline-scoring-")
    training.saved_raw_model(spark, sf_tiny)
    model_path = training.model_dir(spark, "raw_mlp", sf_tiny)
    rows = []
    for name, k in (("ecg_samples", 0), ("annotation_lines", 0), ("annotation_lines", 1), ("ecg_samples", 1), ("annotation_lines", 2), ("ecg_samples", 2)):
        pq.write_table(parts[name][k], os.path.join(folder, f"{name}.parquet", f"part-{k}.parquet"))
        if k:
            rows = sorted(map(tuple, merges.stream_beat_scoring_job(spark, folder, root=root, model_path=model_path).collect()))
    at_once = sorted(map(tuple, merges.stream_beat_scoring_job(spark, sf_tiny, model_path=model_path).collect()))
    beats = training.beat_table(tb.read_files(spark, sf_tiny), tb.read_samples(spark, sf_tiny), tb.read_annotation_lines(spark, sf_tiny))
    assert rows == at_once and [r[:3] for r in rows] == sorted((r.record_name, r.line_no, r.label) for r in beats.collect()) and rows


def test_recording_scores_add_up_to_test_predictions(spark, sf_tiny):
    out_dir = os.path.join(tempfile.mkdtemp(prefix="beatline-scores-"), "run")
    scores = training.recording_test_scores_job(spark, sf_tiny, out_dir=out_dir).collect()
    predictions = spark.read.parquet(f"{out_dir}/test_predictions")
    per_record = {r.record_name: (r.n, r.hits) for r in predictions.groupBy("record_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == F.col("prediction")).alias("hits")).collect()}
    assert {r.record_name: (r.beats, r.correct) for r in scores} == per_record
    assert all(0.0 <= r.accuracy <= 1.0 for r in scores)


def test_folds_train_on_equal_shares(spark, monkeypatch, tmp_path):
    fit, seen = md.fit, []

    def recorded(kind, beats):
        seen.append([len(part) for part in beats.rdd.glom().collect()])
        return fit(kind, beats, layers=[4, 3, 5])

    monkeypatch.setattr(md, "fit", recorded)
    monkeypatch.setattr(training, "rebalance_raw", lambda beats: beats.repartition(1).union(beats.limit(3)))
    beats = spark.range(400).selectExpr("concat('r', id % 2) AS record_name", "id AS line_no", "cast(id % 5 as int) AS label", "array(double(id % 5), 1.0, 2.0, 3.0) AS features")
    assert training.cross_validate(beats, str(tmp_path / "out")).count() == 400
    assert [sum(shares) for shares in seen] == [203, 203]
    for shares in seen:
        assert len(shares) == spark.sparkContext.defaultParallelism and max(shares) - min(shares) <= 2
