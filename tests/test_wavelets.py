import numpy as np
import pandas as pd
import pytest

from beatline.operators import wavelets as wv


@pytest.mark.parametrize("n", [13, 14, 15, 49, 1000, 1001])
def test_round_trip_and_lengths(n):
    rng = np.random.default_rng(n)
    x = rng.normal(size=n) * 50 + 1000
    level = wv.max_level(n)
    coeffs = wv.wavedec(x, level)
    size = n
    for detail in reversed(coeffs[1:]):  # each level halves the length, plus the filter's overlap
        size = (size + 7) // 2
        assert len(detail) == size
    assert len(coeffs[0]) == size
    y = wv.waverec(coeffs)
    expected_len = n + 1 if (n % 2 == 1 and n >= 14) else n
    assert len(y) == expected_len
    assert np.max(np.abs(y[:n] - x)) < 1e-9 * np.max(np.abs(x))


def test_levels_examples():
    assert wv.max_level(13) == 0
    assert wv.max_level(14) == 1
    assert wv.max_level(1000) == 7
    assert wv.max_level(1001) == 7
    assert wv.max_level(7 * 2 ** 5) == 5


def test_band_length_rule():
    x = np.arange(1000, dtype=float)
    a, d = wv.dwt_step(x)
    assert len(a) == len(d) == (1000 + 7) // 2


def test_constant_signal_stays_constant():
    x = np.full(500, 1024.0)
    y = wv.denoise_array(x)
    assert np.allclose(y, 1024.0, atol=1e-8)


def test_ratio_zero_returns_input():
    rng = np.random.default_rng(3)
    x = rng.integers(900, 1100, size=777).astype(float)
    y = wv.denoise_array(x, 0.0)
    assert np.allclose(y[:777], x, atol=1e-8)


def test_soft_threshold_uses_signed_max():
    d = np.array([-10.0, -2.0, -1.0, 0.0])
    # the signed maximum is 0, so nothing shrinks
    assert np.allclose(wv.soft_threshold(d, 0.5), d)
    d = np.array([-4.0, -2.0])
    # t = 0.5 * -2 = -1: magnitudes grow by 1
    assert np.allclose(wv.soft_threshold(d, 0.5), [-5.0, -3.0])


def _series_frame(spark, records):
    rows = []
    for name, x in records.items():
        rows += [(name, i, int(v)) for i, v in enumerate(x)]
    return spark.createDataFrame(pd.DataFrame(rows, columns=["record_name", "sample_idx", "x"]))


def test_distributed_path_matches_grouped_path(spark):
    rng = np.random.default_rng(11)
    records = {"r1": rng.integers(900, 1100, 301), "r2": rng.integers(0, 2047, 64),
               "r3": rng.integers(500, 600, 13), "r4": np.full(40, 1024)}
    series = _series_frame(spark, records)
    grouped = wv.denoise(series, max_group_samples=10 ** 9).toPandas()
    spread = wv.denoise(series, max_group_samples=0).toPandas()
    merged = grouped.merge(spread, on=["record_name", "sample_idx"], suffixes=("_g", "_s"))
    assert len(merged) == len(grouped) == len(spread)
    assert np.allclose(merged["y_g"], merged["y_s"], atol=1e-8)
    both_null = merged["z_g"].isna() & merged["z_s"].isna()
    assert np.allclose(merged.loc[~both_null, "z_g"], merged.loc[~both_null, "z_s"], atol=1e-8)
    assert merged.loc[merged.record_name == "r4", "z_g"].isna().all()
    for name, x in records.items():
        expected = wv.denoise_array(x.astype(float))
        got = grouped[grouped.record_name == name].sort_values("sample_idx")["y"].to_numpy()
        assert np.allclose(got, expected, atol=1e-8)


def test_distributed_decompose_matches_numpy(spark):
    rng = np.random.default_rng(5)
    records = {"a": rng.integers(900, 1100, 150), "b": rng.integers(900, 1100, 29)}
    series = _series_frame(spark, records)
    bands = wv.decompose(series, max_group_samples=0).toPandas()
    for name, x in records.items():
        coeffs = wv.wavedec(x.astype(float), wv.max_level(len(x)))
        level = len(coeffs) - 1
        order = [0] + list(range(level, 0, -1))
        for band, c in zip(order, coeffs):
            got = (bands[(bands.record_name == name) & (bands.band == band)]
                   .sort_values("coeff_idx")["coeff"].to_numpy())
            assert np.allclose(got, c, atol=1e-8)
    rebuilt = wv.reconstruct(wv.decompose(series), max_group_samples=0).toPandas()
    for name, x in records.items():
        got = rebuilt[rebuilt.record_name == name].sort_values("sample_idx")["value"].to_numpy()
        assert np.allclose(got[:len(x)], x, atol=1e-8)


@pytest.mark.parametrize("lengths", [(256, 255, 257, 2048, 13), (300, 1001, 512, 14, 2047)])
def test_blocks_give_the_bands_of_the_whole_array(spark, monkeypatch, lengths):
    # Blocks of 256 samples and three levels a pass: every length below takes several of both.
    monkeypatch.setattr(wv, "BLOCK_SAMPLES", 256)
    monkeypatch.setattr(wv, "PASS_LEVELS", 3)
    rng = np.random.default_rng(sum(lengths))
    records = {f"r{n}": rng.integers(900, 1100, n) for n in lengths}
    series = _series_frame(spark, records)
    bands = wv.decompose(series, max_group_samples=0).cache()
    rebuilt = wv.reconstruct(bands, max_group_samples=0).toPandas()
    found = bands.toPandas().sort_values("coeff_idx")
    for name, x in records.items():
        coeffs = wv.wavedec(x.astype(float), wv.max_level(len(x)))
        assert len(found[found.record_name == name]) == sum(map(len, coeffs))
        for band, c in zip([0, *range(len(coeffs) - 1, 0, -1)], coeffs):
            assert np.allclose(found[(found.record_name == name) & (found.band == band)]["coeff"], c, atol=1e-8)
        got = rebuilt[rebuilt.record_name == name].sort_values("sample_idx")
        assert list(got["sample_idx"]) == list(range(len(got))) and np.allclose(got["value"], wv.waverec(coeffs), atol=1e-8)


def test_long_recordings_stay_in_blocks(spark, monkeypatch):
    # One recording of three blocks and one that ends right behind the first block.
    rng = np.random.default_rng(8)
    records = {f"r{n}": rng.integers(900, 1100, n) for n in (150_001, wv.BLOCK + 1)}
    blocks = spark.createDataFrame([(name, i // wv.BLOCK, x[i:i + wv.BLOCK].tolist()) for name, x in records.items() for i in range(0, len(x), wv.BLOCK)],
                                   "record_name string, block long, x array<int>")
    written, write = [], wv.cut_lineage

    def counted(rows, *name):
        out = write(rows, *name)
        written.append(out.count())
        return out

    monkeypatch.setattr(wv, "cut_lineage", counted)
    found = wv.denoise_blocks(blocks, max_group_samples=0, columns=("y", "z"), reach=279).collect()
    assert sorted((r.record_name, r.block) for r in found) == [("r150001", 0), ("r150001", 1), ("r150001", 2), ("r65537", 0), ("r65537", 1)]
    for r in found:
        y = wv.denoise_array(records[r.record_name].astype(float))
        own = slice(r.block * wv.BLOCK, (r.block + 1) * wv.BLOCK + 279)
        assert np.allclose(r.y, y[own], atol=1e-8) and np.allclose(r.z, ((y - y.mean()) / y.std())[own], atol=1e-8)
    rebuilt = wv.reconstruct(wv.decompose_stretches(blocks, max_group_samples=0), max_group_samples=0).toPandas()
    for name, x in records.items():
        assert np.allclose(rebuilt[rebuilt.record_name == name].sort_values("sample_idx")["value"][:len(x)], x, atol=1e-8)
    assert max(written) <= 10


def test_windows_are_the_same_for_short_and_long_recordings(spark):
    from beatline.operators import beats as bt
    series = spark.range(3000).selectExpr("concat('r', id % 2) AS record_name", "id div 2 AS sample_idx", "cast(900 + (id * id) % 97 AS int) AS x")
    positions = spark.createDataFrame([("r0", 20, 2), ("r0", 20, 3), ("r1", 1480, 2), ("unknown", 50, 2)], "record_name string, pos long, line_no long")
    z = wv.denoise(series).select("record_name", "sample_idx", "z")
    order = ["record_name", "line_no"]
    want = bt.cut_windows(z, positions, 20, "z").orderBy(order).collect()
    short, long = (wv.denoised_windows(series, positions, 20, max_group_samples=n).orderBy(order) for n in (4000, 100))
    assert len(want) == 3
    for found in (short, long):
        got = found.collect()
        assert [r[:3] for r in got] == [r[:3] for r in want]
        np.testing.assert_allclose([r.features for r in got], [r.features for r in want], atol=1e-9)
    # Series and positions are shuffled once each; the denoised values are not.
    assert short.select("features")._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(record_name") == 2
