import numpy as np
import pytest

from barworks.llm import whitening


def plain_whitening(vectors: list[list[float]], by_rows: bool):
    """Deviations and absolute whitened values of all rows, from the covariance written out in full."""
    x = np.floor(np.array(vectors) * 64).astype(int) + 1_000_000
    fit = x if by_rows else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)
    projected = (x - sums / n) @ axes[:, order] / np.sqrt(values[order])
    return n, ((n * x - sums) ** 2).sum(axis=1), np.abs(projected), values[order] / values.sum()


@pytest.mark.parametrize("by_rows", [False, True])
def test_equals_plain_whitening(spark, tmp_path, by_rows):
    chance = np.random.default_rng(7)
    vectors = (chance.normal(0, 1, (90, 5)) @ chance.normal(0, 1, (5, 5))).tolist()
    vectors += [vectors[0]] * 40 + [[v + 1e-9 for v in vectors[1]]]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    df = spark.createDataFrame([(i, v, "old") for i, v in enumerate([*vectors, *odd])] + [(None, vectors[2], "old")],
                               "vec_id long, embedding array<double>, n string")
    rows = whitening.whiten(df, str(tmp_path), components=3, by_rows=by_rows).collect()
    n, deviations, projected, shares = plain_whitening([*vectors, vectors[2]] if by_rows else vectors, by_rows)
    assert len(rows) == 3 * (len(vectors) + 1) and {r.n for r in rows} == {n}
    for r in rows:
        i = 2 if r.vec_id is None else r.vec_id
        assert r.deviation == deviations[i] and r.identity_error < 1e-9
        assert abs(r.whitened) == pytest.approx(projected[i, r.component - 1], abs=1e-8)
        assert r.explained == pytest.approx(shares[r.component - 1])
    first = {r.component: r.whitened for r in rows if r.vec_id == 0}
    assert all(r.whitened == first[r.component] for r in rows if r.vec_id in range(90, 130))


def test_without_variance_or_rows(spark, tmp_path):
    schema = "vec_id long, embedding array<float>"
    one = whitening.whiten(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema), f"{tmp_path}/a").collect()
    assert {(r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained) for r in one} == {
        (i, c, 1, 0, None, None) for i in (1, 2) for c in (1, 2)}
    line = whitening.whiten(spark.createDataFrame([(i, [float(i), 0.0]) for i in range(4)], schema), f"{tmp_path}/b").collect()
    assert all((r.whitened is None) == (r.component == 2) and r.identity_error < 1e-9 for r in line)
    for rows in ([], [(1, None), (2, [None])]):
        empty = whitening.whiten(spark.createDataFrame(rows, schema), f"{tmp_path}/c{len(rows)}")
        assert empty.count() == 0 and empty.columns[:2] == ["vec_id", "component"]


def test_deviations_beyond_64_bits_are_null():
    centre = whitening.Centre(np.array([0, 0]), 2 ** 20)
    assert centre.deviations(np.array([[2 ** 12, 1], [2 ** 10, 1]])).to_pylist() == [None, 2 ** 60 + 2 ** 40]
