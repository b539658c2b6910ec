"""Jobs from raw lines to beats, against the same steps in NumPy on every recording."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatline.operators import wavelets as wv
from beatline.operators.series import record_series
from beatline.plans import beats, signals, training
from beatline.sources import tables as tb
from beatline.streaming import merges
from compare import duck


@pytest.fixture(scope="module")
def recordings(spark, sf_tiny):
    """Per recording: the gap-filled, the denoised and the normalised series (null if flat)."""
    out = {}
    series = record_series(tb.read_files(spark, sf_tiny), tb.read_samples(spark, sf_tiny)).toPandas()
    for name, rows in series.sort_values("sample_idx").groupby("record_name"):
        raw = rows["x"].to_numpy(float)
        clean = wv.denoise_array(raw)
        out[name] = raw, clean, None if raw.min() == raw.max() else (clean - clean.mean()) / clean.std()
    return out


@pytest.fixture(scope="module")
def usable(sf_tiny):
    rows = duck(sf_tiny).execute(beats.SERIES_SQL + "SELECT record_name, line_no, pos, label FROM usable").fetchall()
    assert rows
    return {(name, line): (pos, label) for name, line, pos, label in rows}


@pytest.fixture(scope="module")
def dataset(spark, sf_tiny):
    return {(r.record_name, r.line_no): r for r in beats.build_beat_dataset_job(spark, sf_tiny).collect()}


def test_beats_are_slices_of_the_clean_series(dataset, recordings, usable):
    assert {k: (r.pos, r.label) for k, r in dataset.items()} == usable
    for (name, _), r in dataset.items():
        assert np.allclose(r.features, recordings[name][2][r.pos - 140:r.pos + 140], atol=1e-8)


def test_lengths_come_from_the_series_and_not_from_a_second_pass_over_the_lines(spark, sf_tiny, monkeypatch):
    def second_pass(*_):
        raise AssertionError("the signal lines are read again")

    monkeypatch.setattr(beats.bt, "record_lengths", second_pass)
    assert beats.first_beat_job(spark, sf_tiny).count() > 0
    assert beats.segment_beats_job(spark, sf_tiny).count() > 0


def test_first_beat_is_the_earliest(spark, sf_tiny, dataset):
    want = {}
    for (name, line), r in dataset.items():
        want[name] = min(want.get(name, (r.pos, line)), (r.pos, line))
    got = beats.first_beat_job(spark, sf_tiny).collect()
    assert {r.record_name: (r.pos, r.line_no) for r in got} == want and len(got) == len(want)
    assert all(np.allclose(r.features, dataset[r.record_name, r.line_no].features, atol=1e-12) for r in got)


def test_clean_series_and_preview(spark, sf_tiny, recordings):
    clean = signals.denoise_and_normalise_job(spark, sf_tiny).toPandas().sort_values("sample_idx")
    assert set(clean.record_name) == set(recordings)
    for name, rows in clean.groupby("record_name"):
        want = recordings[name][2]
        assert rows["value"].isna().all() if want is None else np.allclose(rows["value"], want, atol=1e-8)
    preview = signals.signal_preview_job(spark, sf_tiny, n_preview=50).toPandas().sort_values("sample_idx")
    assert set(preview.record_name) == set(recordings)
    for name, rows in preview.groupby("record_name"):
        raw, denoised, normalised = recordings[name]
        assert list(rows["sample_idx"]) == list(range(min(50, len(raw))))
        assert np.array_equal(rows["raw"], raw[:50]) and np.allclose(rows["denoised"], denoised[:len(rows)], atol=1e-8)
        assert rows["normalised"].isna().all() if normalised is None else np.allclose(rows["normalised"], normalised[:len(rows)], atol=1e-8)


def test_incremental_extraction_equals_the_full_one(spark, sf_tiny, dataset):
    got = {(r.record_name, r.line_no): r for r in merges.incremental_beat_extraction_job(spark, sf_tiny).collect()}
    assert got.keys() <= dataset.keys() and len(got) > 0
    paired = {r.record_name for r in beats.fl.paired_records(tb.read_files(spark, sf_tiny)).collect()}
    assert got.keys() == {k for k in dataset if k[0] in paired}
    assert all(np.allclose(r.features, dataset[k].features, atol=1e-12) for k, r in got.items())


def test_saved_network_scores_every_beat(spark, sf_tiny, dataset):
    path = os.path.join(tempfile.mkdtemp(prefix="beatline-scored-"), "predictions")
    counts = training.score_recordings_job(spark, sf_tiny, out_path=path)
    total = counts.agg(F.sum("n"), F.sum("agree")).first()
    scored = spark.read.parquet(path)
    assert total[0] == scored.count() == len(dataset)
    assert total[1] == scored.filter("label = prediction").count()
