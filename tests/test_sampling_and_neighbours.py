import math
import os
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatline.evaluation import metrics as mt
from beatline.operators import neighbours as nb
from beatline.operators import sampling as sp
from beatline.plans import resampling
from beatline.sources import tables as tb
from beatline.sources.wide import clean_beats, round_features


def _beats(spark, n_per_class, dim=6, seed=0):
    rng = np.random.default_rng(seed)
    rows, bid = [], 1
    for label, n in n_per_class.items():
        for _ in range(n):
            rows.append((bid, label, [float(v) for v in rng.normal(label, 1.0, dim)]))
            bid += 1
    return spark.createDataFrame(rows, "beat_id long, label int, features array<double>")


def test_downsample_exact_and_partition_independent(spark):
    beats = _beats(spark, {0: 300, 1: 20})
    a = resampling.sp.downsample(beats, 0, 123, 126)
    b = resampling.sp.downsample(beats.repartition(7), 0, 123, 126)
    ids_a = sorted(r.beat_id for r in a.filter("label = 0").collect())
    ids_b = sorted(r.beat_id for r in b.filter("label = 0").collect())
    assert len(ids_a) == 123 == len(set(ids_a))
    assert ids_a == ids_b
    assert a.filter("label = 1").count() == 20
    with pytest.raises(ValueError):
        sp.downsample(beats, 0, 301, 126)


def test_upsample_exact_counts(spark):
    beats = _beats(spark, {0: 30, 1: 3, 2: 1})
    out = sp.upsample(beats, {1: (50, 122), 2: (7, 123)})
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts == {0: 30, 1: 50, 2: 7}
    originals = {r.beat_id: r.features for r in beats.collect()}
    for r in out.collect():
        assert originals[r.beat_id] == r.features
    with pytest.raises(ValueError):
        sp.upsample(beats, {3: (5, 1)})


def test_split_is_repeatable_and_disjoint(spark):
    beats = _beats(spark, {0: 400})
    a = {r.beat_id: r.part for r in sp.split_parts(beats, (0.8, 0.2), 7).collect()}
    b = {r.beat_id: r.part for r in sp.split_parts(beats.repartition(5).orderBy(F.rand()), (0.8, 0.2), 7).collect()}
    assert a == b
    n_test = sum(1 for p in a.values() if p == "test")
    assert abs(n_test - 0.2 * 400) <= 4 * math.sqrt(0.16 * 400) + 1


def _brute_knn(points, k):
    ids = sorted(points)
    out = {}
    for a in ids:
        cand = []
        for b in ids:
            d = float(np.sqrt(((np.array(points[a]) - np.array(points[b])) ** 2).sum()))
            if a != b and d > 0:
                cand.append((d, b))
        out[a] = [b for _, b in sorted(cand)[:k]]
    return out


def test_nearest_k_matches_brute_force_across_blocks(spark):
    beats = _beats(spark, {4: 40}, dim=5, seed=3)
    # a duplicate vector under another id is never a neighbour of its twin
    dup = beats.filter("beat_id = 1").withColumn("beat_id", F.lit(999).cast("long"))
    beats = beats.unionByName(dup)
    points = nb.class_points(beats, 4)
    expected = _brute_knn({r.beat_id: r.features for r in points.collect()}, 4)
    for block_size in (7, 512):
        got = nb.nearest_k(points, 4, block_size).collect()
        by_id = {}
        for r in sorted(got, key=lambda r: (r.beat_id, r.rank)):
            by_id.setdefault(r.beat_id, []).append(r.neighbour_id)
        assert by_id == expected
    pairs = nb.pair_distances(points, block_size=9).collect()
    as_set = {(r.beat_id, r.neighbour_id): r.distance for r in pairs}
    assert all((b, a) in as_set and as_set[(b, a)] == d for (a, b), d in as_set.items())
    assert (1, 999) not in as_set and (999, 1) not in as_set
    assert len(as_set) == 41 * 40 - 2


def test_far_blocks_are_skipped_and_the_answer_stays_exact(spark):
    rng = np.random.default_rng(4)
    rows = [(i, 4, [float(v) for v in rng.normal(20 * (i % 10), 1.0, 6)]) for i in range(400)]
    rows += [(1000 + i, 4, [7.0] * 6) for i in range(90)]  # copies fill more than one block
    points = nb.class_points(spark.createDataFrame(rows, "beat_id long, label int, features array<double>"), 4)
    got = {}
    for r in sorted(nb.nearest_k(points, 5, 40).collect(), key=lambda r: (r.beat_id, r.rank)):
        got.setdefault(r.beat_id, []).append(r.neighbour_id)
    assert got == _brute_knn({r[0]: r[2] for r in rows}, 5)

    blocks = nb.ProjectedBlocks(points, 40)
    n_blocks = int(blocks.first[-1])
    visited = blocks.visits(F.lit(8.0)).select("block", "other").distinct().count()
    assert n_blocks >= 10 and visited < n_blocks ** 2 / 3


def test_threshold_skips_blocks_and_finds_every_pair(spark):
    # Thirty tight groups in three dimensions; a projection alone cannot tell all of them apart.
    rng = np.random.default_rng(9)
    x = np.repeat(rng.uniform(-100, 100, (30, 3)), 20, axis=0) + rng.normal(0, 0.3, (600, 3))
    points = spark.createDataFrame([(k, [float(v) for v in row]) for k, row in enumerate(x)], "beat_id long, features array<double>")
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    want = {(a, b) for a, b in zip(*np.nonzero((distance > 0) & (distance <= 3)))}
    got = nb.pair_distances(points, 3.0, block_size=20).collect()
    assert len(got) == len(want) and {(r.beat_id, r.neighbour_id) for r in got} == want
    blocks = nb.ProjectedBlocks(points, 20)
    n_blocks = blocks.points.select("block").distinct().count()
    assert blocks.visits(F.lit(3.0)).select("block", "other").distinct().count() < n_blocks ** 2 / 4


def test_driver_holds_a_fixed_number_of_borders(spark, monkeypatch):
    monkeypatch.setattr(nb, "MAX_RANGES", 5)
    for n in (200, 2000):
        points = spark.range(n).select(F.col("id").alias("beat_id"), F.array(F.sqrt("id"), F.sin("id")).alias("features"))
        blocks = nb.ProjectedBlocks(points, 20)
        assert len(blocks.borders) == 4 and len(blocks.first) == 6
        assert blocks.points.groupBy("block").count().agg(F.max("count")).first()[0] <= 80


def test_points_are_copied_a_few_times_however_many_blocks_they_visit(spark):
    points = nb.class_points(_beats(spark, {4: 600}, dim=4, seed=5), 4)
    blocks = nb.ProjectedBlocks(points, 10)
    assert blocks.first[-1] > 5 * nb.MEETINGS
    queries, refs = blocks.meetings(F.lit(math.inf))
    # Finding a point's block takes no Python worker.
    assert "EvalPython" not in blocks.points._jdf.queryExecution().toString()
    assert 600 <= queries.count() <= 600 * nb.MEETINGS and 600 <= refs.count() <= 600 * nb.MEETINGS


def test_neighbours_of_few_or_no_points(spark):
    none = spark.createDataFrame([], "beat_id long, features array<double>")
    one = spark.createDataFrame([(1, [0.0, 1.0])], "beat_id long, features array<double>")
    assert nb.nearest_k(none, 3).count() == 0 and nb.nearest_k(one, 3).count() == 0


def test_lsh_candidates_are_true_pairs_with_good_recall(spark):
    beats = _beats(spark, {4: 60}, dim=8, seed=5)
    points = nb.class_points(beats, 4)
    exact = {(r.beat_id, r.neighbour_id) for r in nb.nearest_k(points, 10).collect()}
    approx = nb.lsh_neighbours(points, 10, 80.0, 1, 1).collect()
    feats = {r.beat_id: np.array(r.features) for r in points.collect()}
    for r in approx:
        assert math.isclose(r.distance, float(np.linalg.norm(feats[r.beat_id] - feats[r.neighbour_id])), rel_tol=1e-9)
    found = {(r.beat_id, r.neighbour_id) for r in approx}
    assert len(found & exact) >= 0.8 * len(exact)


def test_crowded_bucket_is_split_and_stays_exact(spark):
    # One bucket holds every point; with blocks of 7 it spreads over many
    # block pairs, and the candidates (all points) give the exact answer.
    beats = _beats(spark, {4: 50}, dim=5, seed=9)
    points = nb.class_points(beats, 4)
    exact = sorted(map(tuple, nb.nearest_k(points, 6).collect()))
    crowded = sorted(map(tuple, nb.lsh_neighbours(points, 6, 1e9, 1, 1, block_size=7).collect()))
    assert [r[:3] for r in crowded] == [r[:3] for r in exact]
    assert all(math.isclose(a[3], b[3], rel_tol=1e-12) for a, b in zip(crowded, exact))
    two_tables = sorted(map(tuple, nb.lsh_neighbours(points, 6, 1e9, 2, 1, block_size=7).collect()))
    assert [r[:3] for r in two_tables] == [r[:3] for r in exact]


def test_pick_neighbour_is_uniform_over_seeds(spark):
    knn = spark.createDataFrame([(1, k, 100 + k, float(k)) for k in range(1, 5)],
                                "beat_id long, rank int, neighbour_id long, distance double")
    counts = {}
    for seed in range(400):
        r = nb.pick_neighbour(knn, seed).collect()[0]
        counts[r.neighbour_id] = counts.get(r.neighbour_id, 0) + 1
    assert set(counts) == {101, 102, 103, 104}
    assert min(counts.values()) > 60


def test_rebalance_counts_on_export(spark, sf_small):
    beats = clean_beats(tb.read_beat_sheet(spark, sf_small))
    n0 = beats.filter("label = 0").count()
    out = resampling.rebalance(beats, majority_target=n0 - 5)
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    knn4 = nb.nearest_k(nb.class_points(beats, 4), 10).select("beat_id").distinct().count()
    knn3 = nb.nearest_k(nb.class_points(beats, 3), 4).select("beat_id").distinct().count()
    base = {r.label: r["count"] for r in beats.groupBy("label").count().collect()}
    assert counts[0] == n0 - 5
    assert counts[4] == base[4] + 12 * knn4
    assert counts[3] == base[3] + 2 * knn3
    with pytest.raises(ValueError):
        resampling.rebalance(beats, majority_target=n0 + 1)


def test_rounding_takes_the_nearer_multiple(spark):
    rng = np.random.default_rng(2)
    halves = (rng.integers(-300_000, 300_000, 3000) + 0.5) / 1e5
    values = [0.556815, -0.556815, 0.5, 0.0, *halves.tolist(), *np.nextafter(halves, 9).tolist()]
    got = round_features(spark.createDataFrame([(values,)], "features array<double>")).head()["features"]
    assert got == [round(Fraction(v) * 10 ** 5) / 1e5 for v in values]  # exact fractions, ties to even


def test_metrics_example(spark):
    scored = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1)], "label int, prediction int")
    conf = mt.confusion_counts(scored)
    prec = {r.label: r.precision for r in mt.class_precision(conf, 2).collect()}
    rec = {r.label: r.recall for r in mt.class_recall(conf, 2).collect()}
    assert prec == {0: 1.0, 1: pytest.approx(2 / 3)}
    assert rec == {0: 0.5, 1: 1.0}
    assert mt.weighted_f1(conf, 2).first()[0] == pytest.approx(11 / 15)
    report = {r.label: r for r in mt.classification_report(conf, ["x", "y"]).collect()}
    assert report[0].fpr == 0.0 and report[1].fpr == 0.5
    assert report[0].weighted_f1 == pytest.approx(11 / 15)


def test_metrics_with_absent_classes(spark):
    scored = spark.createDataFrame([(0, 0), (0, 2), (0, 0)], "label int, prediction int")
    conf = mt.confusion_counts(scored)
    fpr = {r.label: r.fpr for r in mt.class_fpr(conf, 3).collect()}
    assert fpr[0] is None and fpr[1] == 0.0 and fpr[2] == pytest.approx(1 / 3)
    fb = {(r.label, r.beta): r.fbeta for r in mt.class_fbeta(conf, n_classes=3).collect()}
    assert fb[(2, 1.0)] == 0.0 and fb[(1, 0.5)] == 0.0
    assert {r.label for r in mt.class_recall(conf, 3).collect()} == {0}


def test_data_root_present(data_root):
    assert os.path.isdir(data_root)


def test_per_recording_scores_match_brute_force(spark):
    rows = [("r1", 0, 0), ("r1", 0, 1), ("r1", 2, 2), ("r1", 4, 0),
            ("r2", 0, 0), ("r2", 0, 0),
            ("r3", 3, 3), ("r3", 3, 1), ("r3", 1, 1)]
    scored = spark.createDataFrame(rows, "record_name string, label int, prediction int")
    got = {r.record_name: r for r in mt.per_group_scores(scored).collect()}
    for rec in ("r1", "r2", "r3"):
        mine = [(l, p) for name, l, p in rows if name == rec]
        correct = sum(l == p for l, p in mine)
        rare = [(l, p) for l, p in mine if l != 0]
        row = got[rec]
        assert (row.beats, row.correct, row.rare_beats) == (len(mine), correct, len(rare))
        assert row.accuracy == pytest.approx(correct / len(mine))
        if rare:
            assert row.rare_recall == pytest.approx(sum(l == p for l, p in rare) / len(rare))
        else:
            assert row.rare_recall is None


def test_class_filter_reaches_the_scan(spark, sf_tiny):
    plan = resampling._class(spark, sf_tiny, 4)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(class_code,4.0)" in plan


def test_wide_round_trip(spark, sf_tiny):
    from beatline.sources import tables, wide
    sheet = tables.read_beat_sheet(spark, sf_tiny)
    back = wide.to_wide(wide.load_wide_beats(sheet)).select(sheet.columns)
    assert sorted(map(str, back.collect())) == sorted(map(str, sheet.collect()))


def test_rows_that_cannot_be_drawn_are_not_shuffled(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        drawn = sp.hash_rank(spark.range(5000).withColumnRenamed("id", "beat_id"), 3, ["beat_id"], below=10)
        plan = drawn._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(r["_rank"] for r in drawn.collect())[:10] == list(range(10))
    finally:
        spark.conf.set(setting, before)
