import numpy as np
import pytest

from oddslake.llm import whitening


def table(spark, vectors, kind="float"):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, vector string").repartition(3)


def test_whitened_vectors_equal_an_eigendecomposition(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((400, 60)) * np.linspace(3, 1, 60) + 1e6
    result, basis = whitening.whiten(table(spark, x, "double"), components=20)
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ axes[:, ::-1][:, :20] / np.sqrt(values[::-1][:20])
    got = np.array([r["whitened"] for r in result.orderBy("id").collect()])
    assert np.allclose(basis.values, values[::-1][:20], rtol=1e-9) and basis.trace == pytest.approx(values.sum())
    assert np.allclose(got * np.sign((got * want).sum(0)), want, atol=1e-6)
    assert np.abs(got.T @ got / len(x) - np.eye(20)).max() < 1e-9


@pytest.mark.parametrize("spectrum", [np.ones(150), 0.9 ** np.arange(200), 1 / np.arange(1.0, 300), np.r_[5.0, 3.0, 1.0, np.zeros(90)], np.r_[1e6, 1e3, np.linspace(1.1, 1, 200)]])
def test_axes_of_difficult_spectra(spectrum):
    """Equal, fast and slowly falling, mostly zero, and widely spread eigenvalues."""
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((len(spectrum),) * 2))[0]
    matrix = (turn * spectrum) @ turn.T
    axes, values = whitening.leading_axes(lambda block: matrix @ block, len(spectrum), spectrum.sum(), 32)
    want = np.sort(spectrum)[::-1][:32]
    want = want[want > 0]
    assert np.allclose(values, want, atol=1e-10 * want[0]) and len(values) == len(want)
    assert np.abs(matrix @ axes - axes * values).max() < 1e-9 * want[0]


def test_odd_vectors(spark):
    good = [[1, 2, 3], [2, 0, 1], [0, 5, 5], [4, 4, 1]]
    odd = [None, [], [1, None, 2], [1, float("nan"), 2], [float("inf"), 1, 1], [1, 2]]
    result, basis = whitening.whiten(table(spark, odd + good))
    assert basis.n == 4 and len(basis.values) == 3 and sorted(r["id"] for r in result.collect()) == [6, 7, 8, 9]
    twice, same = whitening.whiten(table(spark, good).union(table(spark, good)))
    assert twice.count() == 8 and np.allclose(same.values, basis.values)
    nothing, none = whitening.whiten(table(spark, odd[:5]))
    assert none is None and nothing.count() == 0
    equal, flat = whitening.whiten(table(spark, [[1, 2]] * 3))
    assert len(flat.values) == 0 and [r["whitened"] for r in equal.collect()] == [[]] * 3
    assert whitening.identity_error(equal.withColumnRenamed("whitened", "vector"), flat) == 0
