"""Whitened vectors against NumPy, on made-up vectors."""
import numpy as np

from sensorium.llm import whitening

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, component INT"


def test_components_equal_numpy(spark):
    rng = np.random.default_rng(22)
    vectors = (rng.standard_normal((400, 20)) @ rng.standard_normal((20, 20)) / 9).astype(np.float32)
    vectors[100:220] = vectors[3]  # copies do not weigh more
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(5, vectors[6].tolist(), 0)]
    odd = [(900, None), (901, [None] * 20), (902, [float("nan")] * 20), (903, [float("-inf")] * 20), (904, [1.0]), (905, []), (906, [3e38] * 20)]
    table = spark.createDataFrame(rows + [(i, v, 0) for i, v in odd], SCHEMA)
    out = whitening.whiten(whitening.grid_vectors(table)).collect()

    grid = {i: np.floor(64 * np.array(v)).astype(np.int64) + 1_000_000 for i, v, _ in rows[:-1]}
    fit = np.unique(np.stack(list(grid.values())), axis=0)
    n, sums = len(fit), fit.sum(0)
    variances, directions = np.linalg.eigh(np.cov((n * fit - sums) / n, rowvar=False, bias=True))
    variances, directions = variances[::-1], directions[:, ::-1]
    assert len(out) == 401 * 16 and {r["n"] for r in out} == {n} and {r["identity_error"] < 1e-9 for r in out} == {True}
    signs = {}
    for r in out:
        if r["vec_id"] == 5:  # an id with two vectors
            continue
        apart, k = n * grid[r["vec_id"]] - sums, r["component"] - 1
        expected = apart / n @ directions[:, k] / np.sqrt(variances[k])
        sign = signs.setdefault(k, 1 if expected * r["whitened"] > 0 else -1)
        assert abs(expected * sign - r["whitened"]) < 1e-9
        assert abs(r["explained"] / (variances[k] / variances.sum()) - 1) < 1e-9
        assert r["deviation"] == sum(int(a) ** 2 for a in apart)


def test_vectors_without_variance_and_empty_tables(spark):
    rows = [(i, [float(i % 2), 1.0, 2.0], 0) for i in range(10)]
    out = whitening.whiten(whitening.grid_vectors(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(out) == 30
    assert {round(abs(r["whitened"]), 9) for r in out if r["component"] == 1} == {1.0}
    assert {(r["whitened"], r["explained"]) for r in out if r["component"] > 1} == {(None, 0.0)}
    one = whitening.whiten(whitening.grid_vectors(spark.createDataFrame(rows[:1], SCHEMA))).collect()
    assert [(r["whitened"], r["deviation"]) for r in one] == [(None, 0)] * 3
    assert whitening.whiten(whitening.grid_vectors(spark.createDataFrame([], SCHEMA))).count() == 0


def test_many_blocks_give_the_same_components(spark, monkeypatch):
    rng = np.random.default_rng(23)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(rng.standard_normal((300, 6)))], SCHEMA)
    read = lambda: {(r["vec_id"], r["component"]): abs(r["whitened"]) for r in whitening.whiten(whitening.grid_vectors(table)).collect()}
    whole = read()
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", 7)
    dealt = read()
    assert whole.keys() == dealt.keys() and max(abs(whole[k] - dealt[k]) for k in whole) < 1e-9
