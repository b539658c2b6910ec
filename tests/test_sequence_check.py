from beatline.plans.quality import _first_missing


def test_first_missing_number_in_small_blocks(spark):
    numbers = {1: [0, 1, 2, 3, 4, 5, 5], 2: [0, 1, 2, 3, 5, 9], 3: [4, 5], 4: [0, 1, 2, 3, 8], 5: [0, 2, 12]}
    rows = [(f, n) for f, own in numbers.items() for n in own]
    found = _first_missing(spark.createDataFrame(rows, "file_id long, sample_no long"), block_size=4)
    assert {r.file_id: (r.n_present, r.gap) for r in found.collect()} == {1: (6, 6), 2: (6, 4), 3: (2, 0), 4: (5, 4), 5: (3, 1)}
