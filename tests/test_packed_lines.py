"""Repeated deliveries of signal lines, collapsed in packed blocks."""

import datetime

from beatline.plans.quality import late_chunk_report_job
from beatline.sources.packed import BLOCK, earliest_lines, pack_lines

SCHEMA = "file_id long, line_no long, sample_no long, lead_1 string, lead_2 string, received_at timestamp"


def at(second):
    return datetime.datetime(2026, 3, 1, 12, 0, second, tzinfo=datetime.timezone.utc)


def test_earliest_delivery_wins_and_null_comes_first(spark):
    rows = [(1, 2, 0, "7", "8", at(5)), (1, 2, 0, "é", "", at(3)), (1, 3, 1, None, "8", at(3)), (1, 3, 1, "", "8", at(3)),
            (1, BLOCK + 1, None, "1", None, at(1)), (1, BLOCK + 1, 4, "1", None, at(1)), (2, 2, 0, "7", "8", None), (2, 2, 0, "6", "8", at(1))]
    lines = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {(r.file_id, r.line_no): (r.sample_no, r.lead_1, r.lead_2, r.received_at and r.received_at.astimezone(datetime.timezone.utc), r.copies)
           for r in earliest_lines(pack_lines(lines, "file_id"), "file_id").collect()}
    assert got == {(1, 2): (0, "é", "", at(3), 2), (1, 3): (1, None, "8", at(3), 2), (1, BLOCK + 1): (None, "1", None, at(1), 2), (2, 2): (0, "7", "8", None, 2)}


def test_lines_in_a_row_take_one_packed_row(spark):
    # A shuffled row per line would take over a hundred bytes before compression.
    lines = spark.range(2, BLOCK).selectExpr("1L AS file_id", "id AS line_no", "id - 2 AS sample_no", "'995' AS lead_1", "'1011' AS lead_2",
                                             "timestamp '2026-03-01 12:00:00' AS received_at").coalesce(1)
    row, = pack_lines(lines, "file_id").collect()
    assert list(row.counts) == [BLOCK - 2] and len(row.lead_1_text) == 3 * (BLOCK - 2)


def test_late_lines_across_blocks(spark, tmp_path):
    files = [(1, 1, "a/", "r1.csv", 9, at(0))]
    spark.createDataFrame(files, "file_id long, device_id long, folder string, file_name string, size_bytes long, modified_at timestamp") \
        .write.parquet(f"{tmp_path}/ecg_files.parquet")
    # Line 2 came 7 s after line 3, which lies in the same or the next block; line 3 came twice; line 4 has no time.
    times = [(2, at(10)), (3, at(3)), (3, at(9)), (4, None), (5, at(4)), (6, at(8))]
    spark.createDataFrame([(1, n, n - 2, "1", "1", t) for n, t in times], SCHEMA).write.parquet(f"{tmp_path}/ecg_samples.parquet")
    for size in (2, 1 << 18):
        assert [tuple(r) for r in late_chunk_report_job(spark, str(tmp_path), size).collect()] == [("r1", 5, 1, 7.0, 1)]
