"""Drift of beats from reference beats, against a plain computation on made-up beats."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from beatline.operators.drift import _pack, sample_drift
from beatline.plans import quality


def largest_gap(own, other):
    """The largest difference of the shares up to v, over every value v that occurs."""
    at = np.union1d(own, other)
    share = lambda values: np.searchsorted(np.sort(values), at, "right") / len(values)
    return np.abs(share(own) - share(other)).max()


def frame(spark, rows):
    return spark.createDataFrame(rows, "site string, features array<double>")


def test_drift_equals_a_plain_computation(spark):
    pick = random.Random(3)
    value = lambda: pick.choice([pick.gauss(0, 1), pick.choice([0.0, -0.0, 0.5, 0.501]), pick.uniform(-40, 40)])
    beats = [(pick.choice(["a", "a", "a", "b", None]), [value(), value() + 1]) for _ in range(300)] + [("one", [99.0, -99.0])]
    reference = [(None, [value(), value()]) for _ in range(200)]
    got = sample_drift(frame(spark, beats), frame(spark, reference).select("features"), "site").collect()
    assert len(got) == 8 and {r.site for r in got} == {"a", "b", "one", None}
    for r in got:
        own = np.array([f[r.sample] for site, f in beats if site == r.site])
        assert r.n == len(own)
        assert r.drift == pytest.approx(largest_gap(own, np.array([f[r.sample] for _, f in reference])))


def test_equal_beats_do_not_drift_and_missing_ones_give_nothing(spark):
    beats = frame(spark, [("a", [float(k % 7), 1.0]) for k in range(50)])
    assert {r.drift for r in sample_drift(beats, beats.select("features"), "site").collect()} == {0.0}
    assert {r.drift for r in sample_drift(beats, beats.select("features").limit(0), "site").collect()} == {None}
    assert sample_drift(beats.limit(0), beats.select("features"), "site").count() == 0


def test_drift_of_sites(spark, sf_tiny):
    rows = quality.site_drift_report_job(spark, sf_tiny).groupBy("site").agg(
        F.count("*").alias("samples"), F.count_distinct("n").alias("sizes"), F.min("drift").alias("low"), F.max("drift").alias("high")).collect()
    assert rows and all(r.samples == 280 and r.sizes == 1 and 0 <= r.low <= r.high <= 1 for r in rows)


def test_values_travel_in_few_rows():
    beats = pa.RecordBatch.from_pydict({"group": ["a", None] * 500, "size": [500] * 1000, "features": [[k % 10 / 100, 3.0] for k in range(1000)]})
    rows = [r for batch in _pack([beats, beats]) for r in batch.to_pylist()]
    assert len(rows) == 4 and sum(sum(r["n"]) for r in rows) == 4000
    assert sorted(len(r["value"]) for r in rows) == [1, 1, 5, 5]
