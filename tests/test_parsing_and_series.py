import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from beatline.functions.classes import beat_class
from beatline.functions.parsing import annotation_parts, integer_text_value
from beatline.operators import beats as bt
from beatline.operators.series import fill_series, zscore


def test_integer_cells(spark):
    # Made-up cells, including malformed ones of the kinds recorders produce.
    cells = ["1024", " 1016", "+1003", "-5", "1024.0", "1,020", "nan", "", "ERR", None, "12 3", "\t7"]
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    got = [r[0] for r in df.select(integer_text_value(F.col("cell"))).collect()]
    assert got == [1024, 1016, 1003, -5, None, None, None, None, None, None, None, None]


def test_annotation_line_parts(spark):
    # Made-up annotation lines: normal, carriage return, tab aux text, truncated and broken ones.
    lines = ["    0:00.411       148     N    0    0    0",
             "    0:01.142       411     V    0    0    0\r",
             "    0:02.000       500     +    0    0    0\t(AFIB",
             "    0:03.000       612",
             "",
             "    0:04.000       7x2     N    0    0    0",
             "  1:02:03.500  123456     j"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    parts = annotation_parts(F.col("line"))
    rows = df.select(parts["pos"], parts["symbol"], parts["valid"], parts["reason"],
                     beat_class(parts["symbol"])).collect()
    assert [tuple(r) for r in rows] == [
        (148, "N", True, None, 0),
        (411, "V", True, None, 2),
        (500, "+", True, None, None),
        (None, None, False, "short", None),
        (None, None, False, "short", None),
        (None, None, False, "position", None),
        (123456, "j", True, None, 0),
    ]


def test_symbol_case_matters(spark):
    df = spark.createDataFrame([(s,) for s in ["j", "J", "n", "N", "NN", "/", "f", "Q"]], "s string")
    assert [r[0] for r in df.select(beat_class(F.col("s"))).collect()] == [0, 1, None, 0, None, None, None, 4]


def _expected_fill(values: dict[int, int | None], n: int) -> list[int | None]:
    out, last = [], None
    first_valid = next((values[i] for i in sorted(values) if values[i] is not None), None)
    for i in range(n):
        v = values.get(i)
        if v is not None:
            last = v
        out.append(last if last is not None else first_valid)
    return out


def test_fill_series_matches_brute_force_with_tiny_blocks(spark):
    rng = np.random.default_rng(4)
    rows, expected = [], {}
    for rec, n in [("a", 57), ("b", 23), ("c", 9)]:
        vals = {}
        for i in range(n):
            if rng.random() < 0.2:
                continue  # missing line
            vals[i] = None if rng.random() < 0.15 else int(rng.integers(0, 2048))
        vals[n - 1] = vals.get(n - 1, 5)
        rows += [(rec, i, v) for i, v in vals.items()]
        expected[rec] = _expected_fill(vals, n)
    values = spark.createDataFrame(rows, "record_name string, sample_idx long, amplitude int")
    for block in (4, 7, 1 << 18):
        got = fill_series(values, block_size=block).toPandas()
        for rec, exp in expected.items():
            series = got[got.record_name == rec].sort_values("sample_idx")
            assert series["sample_idx"].tolist() == list(range(len(exp)))
            assert [None if pd.isna(x) else int(x) for x in series["x"]] == exp


def test_fill_series_long_gaps_across_blocks(spark):
    # Gaps far longer than a block, a record starting late, and a record
    # whose first line holds no valid amplitude.
    cases = {"d": ({30: 7, 31: None, 95: 9}, 96),
             "e": ({0: None, 50: 3}, 51),
             "f": ({2: 4, 3: 5, 17: None, 40: 6}, 41)}
    rows = [(rec, i, v) for rec, (vals, _) in cases.items() for i, v in vals.items()]
    values = spark.createDataFrame(rows, "record_name string, sample_idx long, amplitude int")
    for block in (3, 4, 16, 1 << 18):
        got = fill_series(values, block_size=block).toPandas()
        for rec, (vals, n) in cases.items():
            exp = _expected_fill(vals, n)
            series = got[got.record_name == rec].sort_values("sample_idx")
            assert series["sample_idx"].tolist() == list(range(n)), (rec, block)
            assert [None if pd.isna(x) else int(x) for x in series["x"]] == exp, (rec, block)


def test_zscore_flat_is_null_and_scale_free(spark):
    rows = [("flat", i, 1024) for i in range(10)] + [("r", i, v) for i, v in enumerate([1, 5, 3, 9, 7])]
    rows += [("r2", i, 10 * v + 3) for i, v in enumerate([1, 5, 3, 9, 7])]
    series = spark.createDataFrame(rows, "record_name string, sample_idx long, x int")
    got = zscore(series).toPandas()
    assert got[got.record_name == "flat"]["value"].isna().all()
    r = got[got.record_name == "r"].sort_values("sample_idx")["value"].to_numpy()
    r2 = got[got.record_name == "r2"].sort_values("sample_idx")["value"].to_numpy()
    assert np.allclose(r, r2)
    assert abs(r.mean()) < 1e-12 and abs(r.std() - 1) < 1e-12


def test_window_bounds_edge_cases(spark):
    # n = 1000, w = 140: positions 140 and 859 fit; 139 and 860 do not.
    series = spark.createDataFrame([("r", i, float(i)) for i in range(1000)],
                                   "record_name string, sample_idx long, value double")
    ann = spark.createDataFrame([("r", k, p, 0) for k, p in enumerate([139, 140, 859, 860])],
                                "record_name string, line_no long, pos long, label int")
    lengths = spark.createDataFrame([("r", 1000, 1000, False)], "record_name string, n long, m long, flat boolean")
    kept = bt.filter_bounds(ann, lengths, 140)
    assert sorted(r.pos for r in kept.collect()) == [140, 859]
    cut = bt.cut_windows(series, kept.drop("flat"), 140).collect()
    for row in cut:
        assert row.features == [float(i) for i in range(row.pos - 140, row.pos + 140)]


def test_cut_windows_matches_slicing(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=2000)
    series = spark.createDataFrame([("r", i, float(v)) for i, v in enumerate(x)],
                                   "record_name string, sample_idx long, value double")
    positions = sorted(set(int(p) for p in rng.integers(10, 1990, 60))) + [10, 1989]
    ann = spark.createDataFrame([("r", k, p, 1) for k, p in enumerate(positions)],
                                "record_name string, line_no long, pos long, label int")
    got = bt.cut_windows(series, ann, 10).collect()
    assert len(got) == len(positions)
    for row in got:
        assert np.allclose(row.features, x[row.pos - 10:row.pos + 10])
