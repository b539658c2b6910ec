"""Laws of the jobs that train on raw recordings: where synthetic beats come from, unseen recordings, annotation from the signal."""

import os
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatline.evaluation import metrics as mt
from beatline.operators.series import record_series
from beatline.plans import beats as jobs
from beatline.plans import training
from beatline.plans.rhythm import detect_r_peaks_job
from beatline.sources import lines as ln
from beatline.sources import tables as tb


@pytest.fixture(scope="module")
def beats(spark, sf_small):
    return {(r.record_name, r.line_no): r for r in jobs.build_beat_dataset_job(spark, sf_small).collect()}


def f1(spark, pairs):
    return mt.weighted_f1(mt.confusion_counts(spark.createDataFrame(pairs, "label int, prediction int"))).first()[0]


def test_synthetic_beats_come_from_two_training_beats(spark, sf_small, beats):
    rows = training.rebalance_training_part_job(spark, sf_small).collect()
    scored = {(r.record_name, r.line_no) for r in training.train_beat_classifier_job(spark, sf_small).collect()}
    train = {k: r for k, r in beats.items() if k not in scored}
    kept = [(r.record_name, r.line_no) for r in rows if r.source_line_no is None]
    assert len(kept) == len(set(kept)) and set(kept) == set(train) and 0 < len(scored) < len(train)

    made, points = defaultdict(list), {c: {k: np.array(r.features) for k, r in train.items() if r.label == c} for c in (3, 4)}
    for r in rows:
        if r.source_line_no is None:
            assert np.allclose(r.features, train[r.record_name, r.line_no].features, atol=6e-6)
        else:
            assert r.record_name is None and r.line_no is None
            made[r.label, (r.source_record_name, r.source_line_no)].append(r)
    for label, batches, k in ((4, 12, 10), (3, 2, 4)):
        own = points[label]
        for key, a in own.items():
            distances = sorted(d for other, b in own.items() if other != key and (d := np.linalg.norm(a - b)) > 0)
            synthetic = made.pop((label, key), [])
            assert len(synthetic) == (batches if distances else 0)
            for r in synthetic:
                b = own[r.neighbour_record_name, r.neighbour_line_no]
                assert np.linalg.norm(a - b) <= distances[:k][-1] + 1e-9
                move = a - b
                u = (np.array(r.features) - a) @ move / (move @ move)
                assert -1e-4 <= u <= 1 + 1e-4 and np.abs(a + u * move - r.features).max() < 2e-5
    assert not made


def test_cross_validation_scores_unseen_recordings(spark, sf_small, beats):
    out = os.path.join(tempfile.mkdtemp(prefix="beatline-folds-"), "out")
    rows = training.cross_validate_by_recording_job(spark, sf_small, out_dir=out).collect()
    assert Counter((r.record_name, r.line_no, r.label) for r in rows) == Counter((*k, r.label) for k, r in beats.items())
    fold_of = {(r.record_name, r.fold) for r in rows}
    counts = Counter(fold for _, fold in fold_of)
    assert len(fold_of) == len({name for name, _ in beats}) and max(counts.values()) - min(counts.values()) <= 1 and len(counts) == 5
    assert f1(spark, [(r.label, r.prediction) for r in rows]) > f1(spark, [(r.label, 0) for r in rows])
    assert spark.read.parquet(f"{out}/metrics").select("fold").distinct().count() == 6


def test_folds_do_not_depend_on_partitioning(spark):
    rows = spark.range(5000).selectExpr("concat('r', id % 23) AS record_name", "id AS line_no")
    a, b = ({(r.record_name, r.fold) for r in training.record_folds(rows.repartition(n)).collect()} for n in (1, 7))
    assert a == b and sorted(Counter(f for _, f in a).values()) == [4, 4, 5, 5, 5]


def test_recordings_are_annotated_from_the_signal(spark, sf_small):
    path = os.path.join(tempfile.mkdtemp(prefix="beatline-annotated-"), "annotations")
    rows = {(r.record_name, r.pos): r for r in training.annotate_recordings_job(spark, sf_small, out_path=path).collect()}
    files = tb.read_files(spark, sf_small)
    bounds = {r.record_name: r.m for r in jobs.bt.record_lengths(files, tb.read_samples(spark, sf_small)).collect()}
    peaks = {(r.record_name, r.pos) for r in detect_r_peaks_job(spark, sf_small).collect()}
    assert set(rows) == {(name, p) for name, p in peaks if 140 <= p < bounds[name] - 140} and spark.read.parquet(path).count() == len(rows)
    assert all(0.2 <= r.probability <= 1 and 0 <= r.label <= 4 for r in rows.values())

    true = defaultdict(list)
    for r in ln.classified_annotations(files, tb.read_annotation_lines(spark, sf_small)).collect():
        true[r.record_name].append((r.pos, r.label))
    pairs = []
    for (name, pos), r in rows.items():
        gap, label = min(((abs(pos - p), c) for p, c in true.get(name, ())), default=(99, None))
        if gap <= 54:
            pairs.append((label, r.label))
    assert len(pairs) > 500
    assert f1(spark, pairs) > f1(spark, [(label, 0) for label, _ in pairs])

    # The same signal under a name that no annotation file has gives the same rows.
    name = max(rows)[0]
    series = record_series(files, tb.read_samples(spark, sf_small)).filter(F.col("record_name") == name).withColumn("record_name", F.lit("unknown"))
    again = {r.pos: r.label for r in training.annotate(series, training.saved_raw_model(spark, sf_small)).collect()}
    assert again == {pos: r.label for (own, pos), r in rows.items() if own == name}
