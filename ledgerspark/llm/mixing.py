"""Mixing of sources to target weights by Sainte-Laguë apportionment.

The words of each source are dealt into shards and cut into blocks of equal
size. Sources get blocks by highest quotient ``target / (2 * blocks + 1)``,
each source's blocks go to its shards in the same way, and every shard takes
that many blocks, all of them as often as the quota allows and the rest by a
seeded draw.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from ledgerspark.llm.common import word_count

BLOCK_WORDS = 128
SPANS = ArrayType(StructType().add("first", IntegerType()).add("last", IntegerType()).add("times", IntegerType()))
#: A shard is one task's work: about so many words and so many rows.
SHARD_WORDS, SHARD_ROWS = 2_000_000, 50_000


def apportion(weights: np.ndarray, seats: int, limits: np.ndarray) -> np.ndarray:
    """Seats by highest quotients ``weight / (2 * seats + 1)``, none above its limit; ties go to the first.

    A common divisor found by bisection gives all but the last few seats.
    """
    weights, limits = np.asarray(weights, float), np.where(np.asarray(weights) > 0, limits, 0).astype(np.int64)
    if not weights.size or seats >= limits.sum():
        return limits
    dealt = lambda divisor: np.minimum(limits, np.floor(weights / divisor + 0.5)).astype(np.int64)
    low, high = weights.max() / (2.0 * seats + 2 * limits.max() + 2), 4 * weights.max() + 1
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if dealt(middle).sum() > seats else (low, middle)
    given = dealt(high)
    while given.sum() < seats:
        given[np.argmax(np.where(given < limits, weights / (2 * given + 1), -1))] += 1
    return given


def targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """``total`` shared by weight; shares above ``most`` times the size stop there, the excess shared anew."""
    limits, out, free = most * sizes.astype(float), np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while free.any():
        share = np.where(free, weights, 0.0)
        share = share / share.sum() * max(0.0, total - out[~free].sum())
        over = free & (share > limits)
        out = np.where(free, share, out)
        if not over.any():
            break
        out, free = np.where(over, limits, out), free & ~over
    return out


def _draw(rows: pd.DataFrame, seed: int, most: int) -> pd.DataFrame:
    """What one shard takes: columns ``taken`` and ``spans``, word ranges with how often each is taken."""
    rows = rows.sort_values(["_order", "_id"], kind="stable", ignore_index=True)
    size = rows["size"].to_numpy(np.int64)
    ends = np.cumsum(size)
    blocks, quota = -(-int(ends[-1]) // BLOCK_WORDS), int(rows["_quota"].iloc[0])
    times = np.zeros(blocks + 1, np.int64)
    if blocks:
        times[:blocks] = min(most, quota // blocks)
        rest = quota - blocks * (quota // blocks) if quota < most * blocks else 0
        lot = np.random.default_rng([seed, int(rows["_source"].iloc[0]), int(rows["_shard"].iloc[0])])
        times[lot.permutation(blocks)[:rest]] += 1
    before = np.r_[0, np.cumsum(times[:-1])] * BLOCK_WORDS
    upto = lambda x: before[x // BLOCK_WORDS] + times[x // BLOCK_WORDS] * (x % BLOCK_WORDS)
    rows["taken"] = upto(ends) - upto(ends - size)
    spans = []
    for start, end in zip((ends - size).tolist(), ends.tolist()):
        own = []
        for b in range(start // BLOCK_WORDS, -(-end // BLOCK_WORDS)) if end > start else ():
            first, last, n = max(start, b * BLOCK_WORDS) - start, min(end, (b + 1) * BLOCK_WORDS) - start, int(times[b])
            if own and own[-1]["times"] == n:
                own[-1]["last"] = last
            elif n:
                own.append({"first": first, "last": last, "times": n})
            else:
                own.append({"first": first, "last": last, "times": 0})
        spans.append([s for s in own if s["times"]])
    rows["spans"] = spans
    return rows


def mix(docs: DataFrame, weight_of, share: float = 1.5, most: int = 2, seed: int = 0, id_col: str = "doc_id",
        source_col: str = "source", text_col: str = "text", size_col: str | None = None) -> DataFrame:
    """``docs`` with ``size, source_size, target, taken`` and ``spans`` added.

    ``weight_of(sources)`` gives the weight of each source, from the list of
    sources in code-point order with null last. The mixture takes ``share``
    times all words, and no document more than ``most`` times. ``taken`` counts
    the words that the mixture takes of a document, repeats included; ``spans``
    says which. Sizes come from ``size_col`` if given, else from the text (null:
    0 words). Sources are configured by hand, so the driver holds a row for
    each. Equal ids keep their rows; an empty table gives no rows.
    """
    spark = docs.sparkSession
    size = F.col(size_col).cast("long") if size_col else word_count(F.col(text_col))
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken", "spans")]
    rows = docs.select(*(F.col(f"`{c}`") for c in own), size.alias("size"))
    found = rows.groupBy(F.col(source_col).alias("s")).agg(F.sum("size").alias("n"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r["s"] is None, r["s"] or ""))
    sizes = np.array([r["n"] for r in found], np.int64)
    target = targets(sizes, np.array(weight_of([r["s"] for r in found]), float), share * sizes.sum(), most)
    limits = most * -(-sizes // BLOCK_WORDS)
    seats = apportion(target, round(target.sum() / BLOCK_WORDS), limits)
    shards = [max(1, -(-r["n"] // SHARD_WORDS), -(-r["rows"] // SHARD_ROWS)) for r in found]
    # As an Arrow table it needs no Python workers of its own, which would stay beside those of the operators.
    plan = spark.createDataFrame(pa.table({
        "_name": pa.array([r["s"] for r in found], pa.string()), "_source": pa.array(range(len(found)), pa.int32()),
        "_shards": pa.array(shards, pa.int32()), "_seats": pa.array(seats, pa.int64()),
        "source_size": pa.array(sizes, pa.int64()), "target": pa.array(target, pa.float64())}))

    dealt = (rows.join(F.broadcast(plan), F.col(source_col).eqNullSafe(F.col("_name")))
             .withColumn("_order", F.xxhash64(F.col(id_col), F.lit(seed)))
             .withColumn("_shard", F.pmod("_order", "_shards").cast("int"))
             .withColumn("_order", F.xxhash64("_order")).withColumn("_id", F.col(id_col)))

    def quotas(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("_shard")
        words = shards["words"].to_numpy(np.int64)
        shards["_quota"] = apportion(words, int(shards["_seats"].iloc[0]), most * -(-words // BLOCK_WORDS))
        return shards[["_source", "_shard", "_quota"]]

    quota = (dealt.groupBy("_source", "_shard").agg(F.sum("size").alias("words"), F.first("_seats").alias("_seats"))
             .groupBy("_source").applyInPandas(quotas, "_source int, _shard int, _quota long"))
    drawn = dealt.drop("_name", "_shards", "_seats").join(quota, ["_source", "_shard"])
    out = StructType([*drawn.schema]).add("taken", LongType()).add("spans", SPANS)
    return (drawn.groupBy("_source", "_shard").applyInPandas(lambda part: _draw(part, seed, most), out)
            .select(*own, "size", "source_size", "target", "taken", "spans"))


def taken_texts(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The mixture's texts: a row for each pass over a document, with the words that this pass takes.

    Words of one pass are joined as they stand in the text, white space after them included.
    """
    words = F.regexp_extract_all(F.col(text_col), F.lit(r"(?s)([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    passes = mixed.where("taken > 0").withColumn("_pass", F.explode(F.sequence(F.lit(1), F.array_max("spans.times"))))
    chosen = F.transform(F.filter("spans", lambda s: s["times"] >= F.col("_pass")),
                         lambda s: F.array_join(F.slice(F.col("_words"), s["first"] + 1, s["last"] - s["first"]), ""))
    return (passes.withColumn("_words", words).withColumn(text_col, F.ltrim(F.array_join(chosen, "")))
            .drop("_words", "_pass"))
