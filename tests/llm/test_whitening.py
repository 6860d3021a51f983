"""Whitened vectors against a direct eigenvalue decomposition."""

import numpy as np
import pytest

from tierwise.llm import jobs, whitening


def direct(rows):
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    return values[::-1], vectors[:, ::-1]


def test_components_match_a_direct_decomposition(spark):
    rng = np.random.default_rng(1)
    rows = (rng.normal(size=(300, 6)) * [1000, 100, 10, 1, 1, 0]) @ np.linalg.qr(rng.normal(size=(6, 6)))[0] + 1e6
    table = [(i, r.tolist(), i) for i, r in enumerate(rows)] + [(None, None, 1), (1, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (2, [float("nan")] * 6, 1), (3, [float("inf")] * 6, 1), (4, [], 1)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, v long").repartition(5)
    model = whitening.fit(df)
    values, vectors = direct(rows)
    assert model.count == 300 and len(model.variances) == 5  # one direction holds nothing
    assert np.allclose(model.variances, values[:5], rtol=1e-6)
    assert np.allclose(np.abs((model.directions * vectors[:, :5]).sum(0)), 1, atol=1e-8)
    assert whitening.identity_error(df, model) < 1e-8
    got = df.select("vec_id", whitening.whiten("embedding", model, 2).alias("w")).collect()
    assert sum(r.w is None for r in got) == 5
    one = next(r.w for r in got if r.vec_id == 7)
    assert np.allclose(np.abs(one), np.abs((rows[7] - rows.mean(0)) @ vectors[:, :2] / np.sqrt(values[:2])), rtol=1e-6)


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (1, [1.0, 2.0])], [(1, None)]])
def test_without_variation_there_are_no_components(spark, scratch, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    model = whitening.fit(df)
    assert len(model.variances) == 0 and whitening.identity_error(df, model) == 0
    df.write.parquet(f"{scratch}/embeddings.parquet")
    assert jobs.whitened_vectors(spark, scratch).count() == 0


def test_vectors_of_different_length_are_refused(spark):
    with pytest.raises(ValueError, match="different lengths"):
        whitening.fit(spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "embedding array<double>"))


def test_rows_of_the_job(spark, scratch):
    rng = np.random.default_rng(2)
    table = [(i, [float(x) for x in r], None) for i, r in enumerate(rng.normal(size=(80, 40)))] + [(5000, None, "x")]
    spark.createDataFrame(table, "vec_id long, embedding array<float>, n string").write.parquet(f"{scratch}/embeddings.parquet")
    got = jobs.whitened_vectors(spark, scratch).toPandas()
    x = np.floor(np.array([r[1] for r in table[:80]], np.float32).astype(float) * 64).astype(int) + 1_000_000
    values, vectors = direct(x.astype(float))
    assert len(got) == 80 * 32 and set(got.n) == {80} and got.identity_error.max() < 1e-4
    want = {i: int(sum((80 * int(a) - int(s)) ** 2 for a, s in zip(r, x.sum(0)))) for i, r in enumerate(x)}
    assert dict(zip(got.vec_id, got.deviation)) == want
    first = got[got.component == 1].set_index("vec_id")
    assert np.allclose(first.explained, values[0] / values.sum(), rtol=1e-6)
    assert np.allclose(np.abs(first.whitened.loc[3]), np.abs((x[3] - x.mean(0)) @ vectors[:, 0] / np.sqrt(values[0])), rtol=1e-6)
