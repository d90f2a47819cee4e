"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest
import xxhash

from ledgerspark.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(prints: dict[int, int], distance: int) -> dict[int, int]:
    root = {k: k for k in prints}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in itertools.combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= distance:
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {k: top(k) for k in prints}


@pytest.fixture(scope="module")
def texts():
    lot = np.random.default_rng(3)
    words = [f"w{k}" for k in range(300)]
    out = [None, "", " \t\n", "One", "one", "two words", "É é", "a b c"]
    for _ in range(40):
        base = list(lot.choice(words, 150))
        out.append(" ".join(base))
        for _ in range(lot.integers(0, 5)):
            changed = list(base)
            changed[lot.integers(150)] = "changed"
            out.append("  ".join(changed))
    return out


def test_classes_match_all_pairs(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.selectExpr("*", "'x' fingerprint", "1 component_id", "2 value", "3 id")
    got = simhash.near_duplicates(docs).toPandas().set_index("doc_id").sort_index()
    prints = {k: plain_fingerprint(t) for k, t in enumerate(texts)}
    assert got["fingerprint"].to_dict() == {k: f"{v:016x}" for k, v in prints.items()}
    assert got["component_id"].to_dict() == plain_classes(prints, 2)
    assert got["component_id"].nunique() < len(texts) - 20


@pytest.mark.parametrize("crowd", [1 << 16, 3])
def test_links_connect_what_is_close(spark, monkeypatch, crowd):
    """A chain, a dense group and unrelated values; with a low limit, shared keys are split further."""
    monkeypatch.setattr(simhash, "GROUP_ROWS", crowd)
    lot = np.random.default_rng(5)
    values = {int(v) for v in lot.integers(0, 2**63, 200)}
    start = 0x8123456789ABCDEF
    values |= {start ^ ((1 << k) - 1) for k in range(0, 40)}
    values |= {0xF0F0F0F0F0F0F0F0 ^ k for k in range(64)}
    prints = dict(enumerate(sorted(values)))
    rows = pd.DataFrame({"node": list(prints), "value": np.array(list(prints.values()), np.uint64).view(np.int64)})
    found = simhash.components(simhash.links(spark.createDataFrame(rows), 2)).toPandas()
    got = {k: k for k in prints} | dict(zip(found["node"], found["root"]))
    assert got == plain_classes(prints, 2)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (9, "a b c d")], "doc_id long, text string")
    got = sorted(simhash.near_duplicates(docs).select("doc_id", "component_id").collect(), key=str)
    assert got == sorted([(None, None), (5, 5), (5, 5), (9, 5)], key=str)
