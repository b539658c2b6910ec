"""Detected heartbeats and hourly reports, on made-up signals and beats and on whole recordings."""

import bisect
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatline.operators import peaks, rhythm
from beatline.operators.series import record_series
from beatline.plans import rhythm as jobs
from beatline.sources import lines as ln
from beatline.sources import tables as tb


def heartbeats(n, at, seed=1, height=250):
    """A noisy baseline with one spike per beat; every third beat is wide and points down."""
    rng = np.random.default_rng(seed)
    x = 1000 + 30 * np.sin(np.arange(n) / 700) + rng.normal(0, 4, n)
    for k, p in enumerate(at):
        width, sign = (14, -1) if k % 3 == 2 else (5, 1)
        i = np.arange(max(0, p - 80), min(n, p + 80))
        x[i] += sign * height * np.exp(-((i - p) / width) ** 2)
    return np.round(x).astype(np.int64)


def test_peaks_of_a_made_up_signal():
    rng = np.random.default_rng(2)
    at = np.cumsum(rng.integers(170, 420, 120))
    x = heartbeats(int(at[-1]) + 300, at)
    found = peaks.find_peaks(x)
    assert len(found) == len(at) and np.abs(found - at).max() <= 5
    # One artefact, far larger than any beat, hides nothing but itself.
    x[int(at[60]) + 90] += 100_000
    assert sum(np.abs(found - p).min() <= 5 for p in peaks.find_peaks(x)) >= len(at) - 1


def test_series_without_beats():
    assert len(peaks.find_peaks(np.full(5000, 1024))) == len(peaks.find_peaks(np.empty(0, np.int64))) == len(peaks.find_peaks(np.array([7]))) == 0


@pytest.mark.parametrize("seed", range(4))
def test_peaks_keep_their_distance_and_do_not_depend_on_blocks(seed):
    # Plain noise has many equal and crowded bursts.
    x = np.random.default_rng(seed).integers(0, 4 + seed, 20_000)
    whole = peaks.find_peaks(x)
    assert len(whole) > 50 and np.diff(whole).min() >= peaks.DEAD_TIME
    for size in (2500, 7001):
        parts = []
        for begin in range(0, len(x), size):
            low = max(0, begin - peaks.HALO)
            pos = peaks.find_peaks(x[low:begin + size + peaks.HALO]) + low
            parts.extend(pos[(pos >= begin) & (pos < begin + size)])
        assert parts == list(whole)


def test_detected_peaks_match_annotated_beats(spark, sf_small):
    files, samples = tb.read_files(spark, sf_small), tb.read_samples(spark, sf_small)
    series = record_series(files, samples).cache()
    found = defaultdict(list)
    for r in jobs.detect_r_peaks_job(spark, sf_small).orderBy("pos").collect():
        found[r.record_name].append(r.pos)
    again = {(r.record_name, r.pos) for r in peaks.detect_r_peaks(series, block_size=5000).collect()}
    assert again == {(name, p) for name, own in found.items() for p in own}

    spans = {r.record_name: (r.n, r.low < r.high) for r in series.groupBy("record_name").agg(
        (F.max("sample_idx") + 1).alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).collect()}
    series.unpersist()
    true = defaultdict(list)
    for r in rhythm.all_beats(ln.parse_annotation_lines(files, tb.read_annotation_lines(spark, sf_small))).orderBy("pos").collect():
        true[r.record_name].append(r.pos)

    def near(p, others):
        k = bisect.bisect(others, p)
        return any(abs(p - q) <= 54 for q in others[max(0, k - 1):k + 1])
    hits = {"beats": [], "rows": []}
    for name, (n, varies) in spans.items():
        assert varies or name not in found
        if varies and name in true:
            hits["beats"] += [near(p, found[name]) for p in true[name] if 54 <= p < n - 54]
            hits["rows"] += [near(p, true[name]) for p in found[name] if 54 <= p < n - 54]
    assert all(len(h) > 500 and np.mean(h) >= 0.95 for h in hits.values())


def plain_report(beats):
    """The hourly report by one loop over each recording's beats in order."""
    out, by_record = {}, defaultdict(list)
    for name, line, pos, label in beats:
        by_record[name].append((pos, line, label))
    for name, own in by_record.items():
        own.sort(key=lambda b: b[:2])
        run = []
        for k, (pos, _, label) in enumerate(own):
            row = out.setdefault((name, pos // rhythm.HOUR), {"beats": 0, 1: 0, 2: 0, "gaps": [], "runs": 0})
            row["beats"] += 1
            if label in (1, 2):
                row[label] += 1
            if k:
                row["gaps"].append(pos - own[k - 1][0])
            run = [*run, pos // rhythm.HOUR] if label == 2 else []
            if len(run) == 3:
                out[name, run[0]]["runs"] += 1
    return {key: (r["beats"], r[1], r[2], 21600 * len(r["gaps"]) / sum(r["gaps"]) if sum(r["gaps"]) else None,
                  max(r["gaps"]) / 360 if r["gaps"] else None, r["runs"]) for key, r in out.items()}


def test_hourly_rhythm_equals_a_plain_loop(spark):
    # Few beats an hour, so that most runs and intervals cross borders; some positions repeat.
    pick = random.Random(4)
    beats = [(f"r{pick.randrange(6)}", k, pick.randrange(40) * rhythm.HOUR // 4 + pick.choice([0, 0, 5]), pick.choice([2, 2, 2, 0, 1, None])) for k in range(400)]
    beats += [("alone", 0, 3, 2), ("same place", 0, 9, 2), ("same place", 1, 9, 2), ("same place", 2, 9, 2)]
    got = rhythm.hourly_rhythm(spark.createDataFrame(beats, "record_name string, line_no long, pos long, label int")).collect()
    want = plain_report(beats)
    assert len(got) == len(want) and sum(r.ventricular_runs for r in got) > 20
    for r in got:
        assert tuple(r)[2:] == pytest.approx(want[r.record_name, r.hour], nan_ok=True)
    assert rhythm.hourly_rhythm(spark.createDataFrame([], "record_name string, line_no long, pos long, label int")).count() == 0


def plain_episodes(marks, beats, lengths):
    """Rhythm episodes by one loop over each recording's marks in order."""
    out = {}
    for name in {m[0] for m in marks}:
        n = lengths.get(name)
        at = {pos: rhythm_name for _, _, pos, rhythm_name in sorted((m for m in marks if m[0] == name), key=lambda m: m[1]) if n is None or pos < n}
        starts = []
        for pos in sorted(at):
            if not starts or at[pos] != at[starts[-1]]:
                starts.append(pos)
        for start, end in zip(starts, [*starts[1:], n]):
            own = [(pos, label) for record, _, pos, label in beats if record == name and pos >= start and (end is None or pos < end)]
            span = max(own)[0] - min(own)[0] if own else 0
            out[name, start] = (end, at[start], len(own), sum(label == 2 for _, label in own), 21600 * (len(own) - 1) / span if span else None)
    return out


def test_rhythm_episodes_equal_a_plain_loop(spark):
    # Few marks an hour, so that most episodes cross borders; some marks and beats share a position.
    pick = random.Random(7)
    place = lambda: pick.randrange(60) * rhythm.HOUR // 5
    marks = [(f"r{pick.randrange(5)}", k, place(), pick.choice(["(N", "(N", "(AFIB", "(VT"])) for k in range(150)]
    beats = [(f"r{pick.randrange(6)}", k, place() + pick.choice([0, 0, 9]), pick.choice([0, 2, None])) for k in range(500)]
    lengths = {"r0": 9 * rhythm.HOUR, "r1": 99 * rhythm.HOUR, "r2": 1, "r5": 10}
    frames = (spark.createDataFrame(marks, "record_name string, line_no long, pos long, rhythm string"),
              spark.createDataFrame(beats, "record_name string, line_no long, pos long, label int"),
              spark.createDataFrame(list(lengths.items()), "record_name string, n long"))
    got = rhythm.rhythm_episodes(*frames).collect()
    want = plain_episodes(marks, [(a, b, c, -1 if d is None else d) for a, b, c, d in beats], lengths)
    assert len(got) == len(want) > 50
    for r in got:
        assert tuple(r)[2:] == pytest.approx(want[r.record_name, r.start_pos])
    shares = rhythm.rhythm_shares(spark.createDataFrame(got, rhythm.rhythm_episodes(*frames).schema), frames[2]).collect()
    assert {r.record_name for r in shares} <= {"r0", "r1", "r2"}
    for name in {r.record_name for r in shares}:
        assert sum(r.share for r in shares if r.record_name == name) == pytest.approx(1)
    empty = [f.limit(0) for f in frames]
    assert rhythm.rhythm_episodes(*empty).count() == 0


def test_rhythm_marks_are_told_from_notes(spark):
    # Made-up annotation lines.
    lines = ["0 1 + 0\t(AFIB\r", "0 2 + 0\t paced ", "0 3 + 0", "0 4 N 0\t(N", "0 5 + 0\t (N\tx "]
    rows = spark.createDataFrame([("r", k, k, line, line.split()[2], True) for k, line in enumerate(lines)],
                                 "record_name string, line_no long, pos long, line string, symbol string, valid boolean")
    assert [(r.pos, r.rhythm) for r in rhythm.rhythm_marks(rows).orderBy("pos").collect()] == [(0, "(AFIB"), (4, "(N\tx")]
