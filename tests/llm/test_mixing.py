"""Mixtures take each source near its target and no document too often."""

from __future__ import annotations

import heapq

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from ledgerspark.llm import mixing


def by_highest_quotient(weights, seats, limits):
    given = [0] * len(weights)
    heap = [(-w, k) for k, w in enumerate(weights) if w > 0 and limits[k] > 0]
    heapq.heapify(heap)
    while sum(given) < seats and heap:
        _, k = heapq.heappop(heap)
        given[k] += 1
        if given[k] < limits[k]:
            heapq.heappush(heap, (-weights[k] / (2 * given[k] + 1), k))
    return given


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(0, 30)), min_size=1, max_size=8), st.integers(0, 120))
def test_apportionment_is_by_highest_quotient(parties, seats):
    weights, limits = (np.array(x) for x in zip(*parties))
    assert mixing.apportion(weights, seats, limits).tolist() == by_highest_quotient(weights, seats, limits)


def test_targets_reshare_what_is_above_the_limit():
    got = mixing.targets(np.array([10, 100, 1000]), np.array([3, 1, 2]), 600, 2)
    assert got == pytest.approx([20, 580 / 3, 2 * 580 / 3])


@pytest.fixture(scope="module")
def mixed(spark):
    lot = np.random.default_rng(1)
    rows = [(k, [None, "b", "a", "É"][k % 4], " ".join(f"w{k}_{i}" for i in range(lot.integers(0, 400)))) for k in range(400)]
    rows += [(400, "a", None), (401, "a", ""), (402, "long", "x " * 50000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 taken", "'y' _shards_x")
    return mixing.mix(docs, lambda names: [(3, 1, 2)[k % 3] for k in range(len(names))]).cache()


def test_sources_come_near_their_targets(mixed):
    rows = mixed.toPandas()
    assert len(rows) == 403 and (rows["taken"] <= 2 * rows["size"]).all()
    for _, own in rows.groupby("source", dropna=False):
        assert own["source_size"].iloc[0] == own["size"].sum()
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 3 * mixing.BLOCK_WORDS
    assert rows.groupby("source", dropna=False)["target"].first().sum() == pytest.approx(1.5 * rows["size"].sum())


def test_texts_hold_the_words_taken(mixed):
    taken = mixed.agg({"taken": "sum"}).first()[0]
    texts = mixing.taken_texts(mixed)
    assert texts.select(mixing.word_count(texts["text"]).alias("n")).agg({"n": "sum"}).first()[0] == taken


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mix(none, lambda names: [1] * len(names)).count() == 0
