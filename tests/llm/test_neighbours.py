"""Neighbour search against a comparison with all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerspark.llm import neighbours


def brute(points, query, k=10):
    found = sorted((float(np.sqrt(((points[query] - v) ** 2).sum())), i) for i, v in points.items() if i != query)
    return [i for _, i in found[:k]]


def test_recall_and_exact_scores(spark):
    lot = np.random.default_rng(2)
    centres = lot.standard_normal((8, 16))
    points = {i: (centres[i % 8] + 0.4 * lot.standard_normal(16)).astype(np.float32).astype(float) for i in range(3000)}
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in points.items()], "vec_id long, embedding array<float>")
    got = neighbours.search(rows, rows.where("vec_id % 50 = 0")).toPandas()
    hits = 0
    for query, own in got.groupby("query_id"):
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and own["score"].is_monotonic_increasing
        assert own["score"].tolist() == pytest.approx([np.sqrt(((points[query] - points[i]) ** 2).sum()) for i in own["vec_id"]], abs=1e-12)
        hits += len(set(own["vec_id"]) & set(brute(points, query)))
    assert got["query_id"].nunique() == 60 and hits >= 0.9 * 600


def test_odd_vectors_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 7)
    nan, inf = float("nan"), float("inf")
    rows = [(k, [1.0, 2.0]) for k in range(40)] + [(100, None), (101, [0.0, 0.0]), (102, [nan, 1.0]), (103, [inf, 1.0]),
                                                  (104, [None, 1.0]), (105, [1.0]), (106, []), (None, [1.0, 2.0]), (107, [1.0, 2.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 id", "2 t", "3 bucket")
    got = neighbours.search(table, table.where("vec_id in (0, 39, 100, 105, 107)")).toPandas()
    found = {q: own.sort_values("rank")["vec_id"].tolist() for q, own in got.groupby("query_id")}
    assert found == {0: list(range(1, 11)), 39: list(range(10)), 107: list(range(10))}


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(k, [float(k + 1), 1.0]) for k in range(4)], "vec_id long, embedding array<double>")
    got = neighbours.search(few, few.where("vec_id = 0")).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [1, 2, 3]
    far = spark.createDataFrame([(k, [1e3 * (-1) ** k * (k + 1), 1.0]) for k in range(30)], "vec_id long, embedding array<double>")
    got = neighbours.search(far, far.where("vec_id = 29"), tables=1, visits=1, width=0.01).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [27, 25, 23, 21, 19, 17, 15, 13, 11, 9]
    assert neighbours.search(few.limit(0), few.limit(0)).count() == 0
