"""Series packed into blocks.  All recordings here are made up for the tests."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from beatline.operators import series as sr
from beatline.streaming.merges import extract_new_recordings

START = datetime(2026, 1, 1)
FILES = "file_id long, folder string, file_name string, device_id long, size_bytes long, modified_at timestamp"
SAMPLES = "file_id long, line_no long, sample_no long, lead_1 string, lead_2 string, received_at timestamp"


def _files(spark, *names):
    return spark.createDataFrame([(i, "in/", name, 1, 1, START) for i, name in enumerate(names)], FILES)


@pytest.mark.parametrize("at_once", [7, 1 << 18])
def test_lines_in_any_order_give_one_series_in_few_rows(spark, monkeypatch, at_once):
    monkeypatch.setattr(sr, "_LINES_AT_ONCE", at_once)
    lines = [(0, i + 2, i, f" {i % 700}", "0", START + timedelta(seconds=i // 100)) for i in range(70_000) if i not in (0, 500, 65_536)]
    # A later copy, a copy at the same instant with a larger text, a second line for one number, and a cell that is no number.
    lines += [(0, 12, 10, "1", "0", START + timedelta(days=1)), (0, 22, 20, " 3", "0", START), (0, 90_000, 30, "1", "0", START)]
    lines = [line[:3] + ("4.5",) + line[4:] if line[2] == 40 else line for line in lines]
    random.Random(1).shuffle(lines)
    blocks = sr.series_blocks(_files(spark, "a.csv"), spark.createDataFrame(lines, SAMPLES).repartition(3))
    assert blocks.count() == 2
    got = [r.x for r in sr.to_rows(blocks, "x").orderBy("sample_idx").collect()]
    expected = [i % 700 for i in range(70_000)]
    expected[0], expected[500], expected[65_536], expected[40] = 1, 499, 65_535 % 700, 39
    assert got == expected


def test_a_recording_is_written_to_one_file(spark, tmp_path):
    names = ["a", "b"]
    files = _files(spark, *(f"{n}.csv" for n in names), *(f"{n}annotations.txt" for n in names))
    samples = spark.createDataFrame([(f, i + 2, i, str(i * i % 97), "0", START) for f in range(2) for i in range(6000)], SAMPLES)
    notes = spark.createDataFrame([(f, k + 2, f"0:00 {200 + 50 * k} N 0 0 0", START) for f in (2, 3) for k in range(100)],
                                  "file_id long, line_no long, line string, received_at timestamp")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        assert extract_new_recordings(spark, files, samples, notes, str(tmp_path)) == 2
    finally:
        spark.conf.set(setting, before)
    assert [len(list(Path(tmp_path, "beats", f"record_name={n}").glob("*.parquet"))) for n in names] == [1, 1]
    assert spark.read.parquet(f"{tmp_path}/beats").agg(F.count("*")).first()[0] == 200
