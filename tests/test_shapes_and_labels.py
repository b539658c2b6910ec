"""Beats grouped by shape, and second opinions on labels."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatline.operators import shapes
from beatline.plans import beats as jobs
from beatline.plans import training
from beatline.sources import lines as ln
from beatline.sources import tables as tb
from beatline.sources.wide import clean_beats


def test_made_up_shapes_are_told_apart(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(0, 3, (3, 12))
    rows = [(name, k, (centre[k % n] + rng.normal(0, 0.1, 12)).tolist()) for name, n in (("three", 3), ("two", 2)) for k in range(90)]
    rows += [("alone", 1, [1.0] * 12), ("equal", 1, [2.0] * 12), ("equal", 2, [2.0] * 12)]
    frame = spark.createDataFrame(rows, "record_name string, pos long, features array<double>")
    beats, groups = shapes.group_shapes(frame)
    got = {(r.record_name, r.pos): r for r in beats.collect()}
    assert len(got) == len(rows)
    own = defaultdict(list)
    for name, pos, features in rows:
        own[name, got[name, pos].shape].append((pos, features))
    for (name, _), members in own.items():
        if name in ("three", "two"):
            assert len({pos % (3 if name == "three" else 2) for pos, _ in members}) == 1
        mean = np.mean([f for _, f in members], axis=0)
        for pos, features in members:
            assert got[name, pos].distance == pytest.approx(np.linalg.norm(np.array(features) - mean), abs=1e-9)
    assert {(r.record_name, r["shape"]): r.beats for r in groups.collect()} == {key: len(members) for key, members in own.items()}
    assert shapes.group_shapes(frame.limit(0))[0].count() == 0


def test_shapes_of_recordings(spark, sf_small, tmp_path):
    files = tb.read_files(spark, sf_small)
    rows = jobs.group_beat_shapes_job(spark, sf_small, str(tmp_path / "out")).collect()
    means = {(r.record_name, r["shape"]): np.array(r["mean"]) for r in spark.read.parquet(str(tmp_path / "out/groups")).collect()}
    series = jobs.record_series(files, tb.read_samples(spark, sf_small))
    beats = {(r.record_name, r.pos): np.array(r.features) for r in jobs.detected_beats(series.cache()).collect()}
    assert len(rows) == len(beats) and {(r.record_name, r.pos) for r in rows} == set(beats)
    totals = defaultdict(list)
    for (name, _), x in beats.items():
        totals[name].append(x)
    one_group = sum(((np.array(x) - np.mean(x, axis=0)) ** 2).sum() for x in totals.values())
    assert sum(r.distance ** 2 for r in rows) <= 0.4 * one_group
    closest = [r.distance <= min(np.linalg.norm(beats[r.record_name, r.pos] - m) for (name, _), m in means.items() if name == r.record_name) + 1e-9 for r in rows]
    assert np.mean(closest) >= 0.99 and {r.shape for r in rows} <= set(range(5))

    # Groups agree with the annotated classes better than calling every beat normal.
    true = defaultdict(list)
    for r in ln.classified_annotations(files, tb.read_annotation_lines(spark, sf_small)).collect():
        true[r.record_name].append((r.pos, r.label))
    classes = defaultdict(Counter)
    for r in rows:
        near = sorted((abs(pos - r.pos), label) for pos, label in true[r.record_name])[:1]
        if near and near[0][0] <= 54:
            classes[r.record_name, r.shape][near[0][1]] += 1
    assert sum(max(c.values()) for c in classes.values()) > sum(c[0] for c in classes.values())


@pytest.mark.parametrize("true, wrong", [(2, 0), (0, 2)])
def test_wrong_labels_are_found(spark, sf_tiny, true, wrong):
    beats = clean_beats(tb.read_beat_archive(spark, sf_tiny))
    # Every tenth beat of a class is given a wrong label for the test.
    changed = (F.col("label") == true) & (F.pmod(F.xxhash64("beat_id"), F.lit(10)) == 0)
    rows = training.review_labels(beats.withColumn("label", F.when(changed, wrong).otherwise(F.col("label")))).collect()
    was = {r.beat_id: r.label for r in beats.select("beat_id", "label").collect()}
    assert len(rows) == len(was) == len({r.beat_id for r in rows})
    assert all(0 <= r.label_probability <= 1 and (r.label_probability <= 0.5 or r.suggested == r.label) for r in rows)
    relabelled = [r.suggested == true for r in rows if r.label != was[r.beat_id]]
    assert len(relabelled) > 20 and np.mean(relabelled) >= 0.9
    assert np.mean([r.suggested != r.label for r in rows if r.label == was[r.beat_id]]) <= 0.06


def test_windows_are_written_once(spark, monkeypatch):
    written, write = [], shapes.stage
    monkeypatch.setattr(shapes, "stage", lambda rows, name: (written.append(rows.columns), write(rows, name))[1])
    shapes.group_shapes(spark.range(40).selectExpr("'a' AS record_name", "id AS pos", "array(double(id % 4), 1.0) AS features"))
    assert sum("features" in columns for columns in written) == 1
