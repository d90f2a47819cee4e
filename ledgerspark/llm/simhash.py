"""Near-duplicate documents by SimHash fingerprints, linked with a binary trie self-join.

Fingerprints within ``distance`` bits of each other agree on at least two of
``distance + 2`` equal blocks of bits, so they meet under the blocks that they
share. There they form a binary trie, which is joined with itself: pairs of
nodes go down together, add up the bits in which they differ, and are dropped
once those exceed the distance.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from ledgerspark.llm.common import SLICE_BYTES, slices, stored
from ledgerspark.llm.components import components

BITS = 64
#: Fingerprints under one key that a task joins at once; keys with more are dealt out by further shared blocks.
GROUP_ROWS = 1 << 16
#: Pairs of trie nodes that a task holds at once.
FRONTIER = 1 << 20


def fingerprint(text: str | None, words_each: int) -> int:
    """The text's SimHash over shingles of ``words_each`` words; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # lower-cases A-Z only
    if not words:
        return 0
    n = max(1, len(words) - words_each + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_each)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, itertools.repeat(42)), ">u8", n)
    ones = sum(np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
               for i in range(0, n, 1 << 16))
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words_each: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint`` (a signed long) of every row; a null text has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            found = np.array([fingerprint(t, words_each) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], names=["id", "f"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, f long").toDF(id_col, "fingerprint"))


def close_pairs(group: np.ndarray, values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows of one group whose values differ in at most ``distance`` bits.

    Rows are sorted by group and value and distinct, so a node of a group's
    trie is a range of rows, and the zeros of its next bit come first.
    """
    edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
    low, high = edges[:-1], edges[1:]
    many = high - low > 1
    root = np.stack([low[many], high[many]] * 2 + [np.zeros(many.sum(), np.int64)])
    todo = [(BITS - 1, root)]
    while todo:
        bit, nodes = todo.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            todo += [(bit, nodes[:, :half]), (bit, nodes[:, half:])]
            continue
        a, a_end, b, b_end, differ = nodes
        leaves = (a_end - a == 1) & (b_end - b == 1)
        i, j = a[leaves], b[leaves]
        near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= distance)
        if near.any():
            yield i[near], j[near]
        nodes = nodes[:, ~leaves]
        if bit < 0 or not nodes.shape[1]:
            continue
        a, a_end, b, b_end, differ = nodes
        zeros = np.r_[0, np.cumsum(values >> np.uint64(bit) & np.uint64(1) == 0)]
        a_mid, b_mid = a + zeros[a_end] - zeros[a], b + zeros[b_end] - zeros[b]
        own = a == b  # both sides are the same node: its two mixed pairs are one
        children = [(a, a_mid, b, b_mid, differ), (a_mid, a_end, b_mid, b_end, differ),
                    (a, a_mid, b_mid, b_end, differ + 1)]
        children = np.concatenate([np.stack(children, axis=1).reshape(5, -1),
                                   np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, ~own]], axis=1)
        a, a_end, b, b_end, differ = children
        todo.append((bit - 1, children[:, (a_end > a) & (b_end > b) & (differ <= distance)]))


def _forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` rows the smallest row that ``pairs`` connect it with."""
    label = np.arange(n)
    for i, j in pairs:
        while (label[i] != label[j]).any():
            least = np.minimum(label[i], label[j])
            np.minimum.at(label, label[i], least)
            np.minimum.at(label, label[j], least)
            while (label[label] != label).any():
                label = label[label]
    return label


def _keys(distance: int, at: list[int]) -> list[int]:
    """Bit masks, each of all but ``distance`` of the ``distance + 2`` blocks into which the bits ``at`` fall."""
    blocks = [sum(1 << int(b) for b in part) for part in np.array_split(at, distance + 2)]
    return [sum(c) for c in itertools.combinations(blocks, 2)]


def links(prints: DataFrame, distance: int) -> DataFrame:
    """``a, b``: nodes whose values are within ``distance`` bits, as a spanning forest of each shared key.

    ``prints`` has distinct ``value`` (long) and its ``node``. A key held by more than
    ``GROUP_ROWS`` values is split by blocks of the remaining bits.
    """
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    masks = _keys(distance, list(range(BITS)))
    inner = {m: _keys(distance, [b for b in range(BITS) if not m >> b & 1]) for m in masks}

    keyed = prints.select("node", "value", F.explode(F.array(*(
        F.struct(F.lit(k).alias("mask"), F.col("value").bitwiseAND(F.lit(signed(m))).alias("key"))
        for k, m in enumerate(masks)))).alias("g")).select("node", "value", "g.*")
    crowded = keyed.groupBy("mask", "key").count().where(F.col("count") > GROUP_ROWS).drop("count")
    crowded = stored(crowded, "crowded-keys")
    if crowded.isEmpty():
        dealt = keyed.withColumn("part", F.lit(0))
    else:
        further = F.lit(None)
        for k, m in enumerate(masks):
            further = F.when(F.col("mask") == k, F.array(*(
                F.struct((F.lit(k * 64 + 64 + x)).alias("mask"), F.col("value").bitwiseAND(F.lit(signed(m | own)))
                         .alias("key")) for x, own in enumerate(inner[m])))).otherwise(further)
        split = keyed.join(crowded, ["mask", "key"]).select("node", "value", F.explode(further).alias("g"))
        dealt = (keyed.join(crowded, ["mask", "key"], "left_anti").select("node", "value", "mask", "key")
                 .unionByName(split.select("node", "value", "g.*")))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(rows: pd.DataFrame) -> pd.DataFrame:
            group = (rows["mask"].ne(rows["mask"].shift()) | rows["key"].ne(rows["key"].shift())).cumsum().to_numpy()
            values = rows["value"].to_numpy(np.int64).view(np.uint64)
            order = np.lexsort([values, group])
            label = _forest(len(rows), close_pairs(group[order], values[order], distance))
            tied = np.flatnonzero(label != np.arange(len(rows)))
            node = rows["node"].to_numpy()[order]
            return pd.DataFrame({"a": node[tied], "b": node[label[tied]]})

        held = []  # rows of the key that the last batch ended in, and of smaller ones not yet joined
        for batch in batches:
            last = batch.iloc[-1:] if len(batch) else batch
            held.append(batch)
            if sum(map(len, held)) >= GROUP_ROWS and len(batch):
                rows = pd.concat(held, ignore_index=True)
                open_ = (rows["mask"] == last["mask"].iloc[0]) & (rows["key"] == last["key"].iloc[0])
                held = [rows[open_]]
                if not open_.all():
                    yield found(rows[~open_])
        if held and sum(map(len, held)):
            yield found(pd.concat(held, ignore_index=True))

    kind = prints.schema["node"].dataType.simpleString()
    return (dealt.select("node", "value", "mask", "key").repartition("mask", "key").sortWithinPartitions("mask", "key")
            .mapInPandas(join, f"a {kind}, b {kind}"))


def near_duplicates(docs: DataFrame, words_each: int = 3, distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint`` (16 hex digits) ``, component_id`` of every row.

    Rows are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id that links reach, the row's own
    included. Texts without words share fingerprint zero. A row without an id
    takes part in no link and gets no component.
    """
    prints = stored(fingerprints(docs, words_each, id_col, text_col).toDF("id", "value"), "fingerprints")
    firsts = stored(prints.where("id is not null").groupBy("value").agg(F.min("id").alias("node")), "distinct-fingerprints")
    roots = components(links(firsts, distance))
    classes = firsts.join(roots, "node", "left").select("value", F.coalesce("root", "node").alias("component_id"))
    known = prints.join(classes, "value", "left")
    return known.select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
