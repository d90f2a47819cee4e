"""Whitening and vector codes against plain versions that hold all vectors at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import vector_codes, whitening
from ledgerspark.llm.common import finite_vectors


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").selectExpr("*", "1 error", "2 whitened").repartition(5)


def test_only_complete_vectors_are_kept(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [1.0, -inf]), (6, []), (7, [1.0]), (8, [0.0, 0.0])]
    kept = finite_vectors(spark.createDataFrame(rows, "vec_id long, v array<float>"), "v")
    assert sorted(r.vec_id for r in kept.collect()) == [1, 8]
    assert finite_vectors(kept.limit(0), "v").count() == 0


def test_steps_go_down(spark):
    row = spark.createDataFrame([([-0.001, 0.001, 1.0],)], "v array<float>").select(
        whitening.steps(F.col("v")), vector_codes.steps(F.col("v"))).first()
    assert list(row[0]) == [999_999, 1_000_000, 1_000_064] and list(row[1]) == [-2, 1, 1024]


@pytest.mark.parametrize("count, size, rank", [(300, 20, 20), (40, 6, 3), (1, 4, 0)])
def test_whitening_equals_an_eigenvalue_solver(spark, count, size, rank):
    lot = np.random.default_rng(count)
    points = 1_000_000 + lot.integers(-9, 9, (count, max(1, rank))) @ lot.integers(-5, 5, (max(1, rank), size))
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(0, points[0].tolist())] * 30
    vectors = table(spark, rows)
    model = whitening.fit(vectors, most=16)
    distinct = np.unique(points, axis=0)
    centred = distinct - distinct.mean(axis=0)
    covariance = centred.T @ centred / len(distinct)
    values = np.linalg.eigvalsh(covariance)[::-1][:min(16, rank)]
    assert model.n == len(distinct) and np.allclose(model.eigenvalues, values, rtol=1e-9)
    assert np.allclose(covariance @ model.components.T, model.components.T * model.eigenvalues, atol=1e-8 * max(1, np.abs(covariance).max()))
    assert model.identity_error < 1e-9

    got = whitening.whiten(vectors, model).toPandas()
    assert len(got) == len(rows)
    sums = [int(s) for s in distinct.sum(axis=0)]
    for k, deviation, white in zip(got["vec_id"], got["deviation"], got["whitened"]):
        assert int(deviation) == sum((len(distinct) * int(x) - s) ** 2 for x, s in zip(points[k], sums))
        assert np.allclose(white, (points[k] - distinct.mean(axis=0)) @ model.components.T / np.sqrt(model.eigenvalues), atol=1e-6)


def test_deviations_beyond_64_bits(spark):
    vectors = table(spark, [(1, [0, 0]), (2, [2**33, 1])])
    got = whitening.whiten(vectors, whitening.fit(vectors)).toPandas()
    assert [int(d) for d in got["deviation"]] == [2**66 + 1] * 2


def plain_codes(points, parts, entries, rounds):
    """Codes, errors and codebooks with every distance worked out."""
    split = np.split(points, parts, axis=1)
    books = [p[:entries].copy() for p in split]
    for again in range(rounds + 1):
        distance = [((p[:, None] - b) ** 2).sum(axis=2) for p, b in zip(split, books)]
        codes = [d.argmin(axis=1) for d in distance]
        if again < rounds:
            for p, b, own in zip(split, books, codes):
                for k in set(own.tolist()):
                    b[k] = p[own == k].sum(axis=0) // (own == k).sum()
    return np.stack(codes, axis=1), sum(d.min(axis=1) for d in distance), np.stack(books)


@pytest.mark.parametrize("cell", [1, 7, 1000])
def test_codes_equal_plain_search(spark, monkeypatch, cell):
    monkeypatch.setattr(vector_codes, "KEPT_CELLS", 200)
    lot = np.random.default_rng(cell)
    points = np.r_[lot.integers(-40, 40, (500, 8)), lot.integers(-2, 2, (300, 8))]  # close ones have many ties
    vectors = table(spark, [(k, p.tolist()) for k, p in enumerate(points)])
    books = vector_codes.fit(vectors, parts=4, entries=50, rounds=3, cell=cell)
    codes, errors, want = plain_codes(points, 4, 50, 3)
    assert (books == want).all()
    got = vector_codes.compress(vectors, books, cell).toPandas().sort_values("vec_id")
    assert got["code"].map(list).tolist() == codes.tolist() and got["error"].tolist() == errors.tolist()
    assert (((vector_codes.restore(codes, books) - points) ** 2).sum(axis=1) == errors).all()


def test_few_and_no_vectors(spark):
    few = table(spark, [(2, [5, 5]), (1, [0, 0]), (1, [0, 0]), (None, [9, 9])])
    books = vector_codes.fit(few, parts=2)
    assert books.shape == (2, 4, 1)
    assert vector_codes.compress(few, books).agg(F.sum("error"), F.count("*")).first()[:] == (0, 4)
    none = few.limit(0)
    assert vector_codes.compress(none, vector_codes.fit(none)).count() == 0
    assert whitening.whiten(none, whitening.fit(none)).count() == 0
    with pytest.raises(ValueError):
        vector_codes.fit(few, parts=3)
