"""Nearest neighbours of vectors by multiprobe p-stable hashing.

A hash table projects a vector on random Gaussian directions and cuts each
projection into cells. A query visits the bucket of its own cells and those of
perturbed cells, in the order of the squared distances to the borders crossed:
the smaller their sum, the likelier a neighbour lies there. Vectors and queries
that meet in a bucket are compared exactly.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from ledgerspark.llm.common import stored

#: Vectors and queries of one bucket that meet in one task; larger buckets are dealt into a grid of such blocks.
BLOCK_ROWS = 8192


def usable(vector: Column) -> Column:
    """True for vectors that aren't null or zero and have only finite components."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))  # NaN is larger than infinity in Spark
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


class Tables:
    """Hash functions of all tables; ``width`` is a cell's width."""

    def __init__(self, dimensions: int, tables: int, projections: int, width: float, seed: int):
        lot = np.random.default_rng(seed)
        self.directions = lot.standard_normal((tables, dimensions, projections)) / width
        self.shifts = lot.random((tables, projections))
        self.factors = lot.integers(1, 2**62, projections, dtype=np.int64) | 1
        self.steps = np.array(list(itertools.product((0, -1, 1), repeat=projections)), np.int64)

    def cells(self, vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """Cell numbers, and where in its cell each projection falls."""
        places = vectors @ self.directions[table] + self.shifts[table]
        cells = np.floor(places)
        return cells.astype(np.int64), places - cells

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return (self.cells(vectors, table)[0] * self.factors).sum(axis=1)

    def probes(self, vectors: np.ndarray, table: int, visits: int) -> np.ndarray:
        """For each vector the ``visits`` buckets likeliest to hold its neighbours, own bucket first."""
        cells, places = self.cells(vectors, table)
        costs = np.stack([np.zeros_like(places), (1 - places) ** 2, places ** 2])  # by step: 0, 1, -1
        total = sum(costs[self.steps[:, k]][:, :, k] for k in range(places.shape[1]))
        best = np.argsort(total, axis=0, kind="stable")[:visits].T
        return ((cells[:, None, :] + self.steps[best]) * self.factors).sum(axis=2)


def _compare(key, queries: pd.DataFrame, others: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """The ``nearest`` rows of ``others`` to each query, ties to smaller ids, never the query itself."""
    out = []
    if len(queries) and len(others):
        others = others.sort_values("id", ignore_index=True)
        ids, base = others["id"].to_numpy(), np.stack(others["v"]).astype(np.float64)
        norms = (base ** 2).sum(axis=1)
        asked = np.stack(queries["v"]).astype(np.float64)
        for start in range(0, len(queries), 256):
            block = asked[start:start + 256]
            own = queries["id"].to_numpy()[start:start + 256]
            rough = norms - 2 * block @ base.T
            rough[ids == own[:, None]] = np.inf
            keep = min(nearest, len(ids))
            # Rounding may swap near ties, so all rows up to a little beyond the last place are measured exactly.
            limit = np.partition(rough, keep - 1, axis=1)[:, keep - 1] + 1e-9 * (1 + norms.max())
            for k, query in enumerate(own):
                near = np.flatnonzero((rough[k] <= limit[k]) & (ids != query))
                exact = np.sqrt(((base[near] - block[k]) ** 2).sum(axis=1))
                best = np.argsort(exact, kind="stable")[:nearest]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[best]], "score": exact[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _meet(queries: DataFrame, others: DataFrame, nearest: int, id_type: str) -> DataFrame:
    """Compare queries and vectors with equal ``t, bucket``, in blocks of bounded size."""
    count = lambda df, name: df.groupBy("t", "bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))
    # Only buckets beyond a block's size are listed: at most a row for every BLOCK_ROWS hashed vectors.
    grid = (count(others, "parts").join(count(queries, "shares"), ["t", "bucket"]).where("parts > 1 or shares > 1"))

    def placed(df: DataFrame, own: str, across: str, own_part: str, other_part: str) -> DataFrame:
        dealt = df.join(F.broadcast(grid), ["t", "bucket"], "left")
        return (dealt.withColumn(own_part, F.pmod(F.xxhash64("id"), F.coalesce(own, F.lit(1))))
                .withColumn(other_part, F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(across, F.lit(1)) - 1)))
                .select("t", "bucket", "p", "s", "id", "v"))

    key = ["t", "bucket", "p", "s"]
    found = (placed(queries, "shares", "parts", "s", "p").groupBy(*key)
             .cogroup(placed(others, "parts", "shares", "p", "s").groupBy(*key))
             .applyInPandas(lambda k, q, o: _compare(k, q, o, nearest),
                            f"query_id {id_type}, vec_id {id_type}, score double"))
    return found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))


def search(vectors: DataFrame, queries: DataFrame, nearest: int = 10, tables: int = 4, projections: int = 4,
           visits: int = 24, width: float = 1.5, seed: int = 0, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``nearest`` vectors found for each query by Euclidean distance.

    ``width`` is a cell's width for vectors whose mean length is 1 and scales with
    it. Null, zero and non-finite vectors take no part, nor do those whose number
    of components isn't the usual one. Ties go to the smaller id. Queries for
    which the visited buckets hold too few vectors are compared with all.
    """
    own = lambda df: df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where(
        usable(F.col("v")) & F.col("id").isNotNull())
    base = own(vectors)
    shape = (base.groupBy(F.size("v").alias("n")).agg(
        F.count("*").alias("rows"), F.avg(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).alias("length"))
        .orderBy(F.desc("rows"), "n").first())
    id_type = vectors.schema[id_col].dataType.simpleString()
    if shape is None:
        return base.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"),
                           F.lit(0.0).alias("score")).limit(0)
    base, asked = base.where(F.size("v") == shape["n"]), own(queries).where(F.size("v") == shape["n"])
    hashing = Tables(shape["n"], tables, projections, width * shape["length"], seed)

    def hashed(probing: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                if len(rows):
                    points = np.stack(rows["v"]).astype(np.float64)
                    for t in range(tables):
                        keys = hashing.probes(points, t, visits).T if probing else [hashing.buckets(points, t)]
                        for bucket in keys:
                            yield rows.assign(t=t, bucket=bucket)
        return run

    kind = base.schema["v"].dataType.simpleString()
    schema = f"id {id_type}, v {kind}, t int, bucket long"
    def ranked(found: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        kept = found.withColumn("rank", place).where(F.col("rank") <= nearest)
        return kept.select("query_id", "rank", "vec_id", "score")

    first = stored(ranked(_meet(asked.mapInPandas(hashed(True), schema), base.mapInPandas(hashed(False), schema),
                                nearest, id_type)), "neighbours")
    full = first.where(F.col("rank") == min(nearest, shape["rows"] - 1))
    short = stored(asked.join(full, F.col("id") == F.col("query_id"), "left_anti"), "short-queries")
    if short.isEmpty() or shape["rows"] < 2:
        return first
    alone = lambda df: df.withColumns({"t": F.lit(-1), "bucket": F.lit(0).cast("long")})
    return (first.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti")
            .unionByName(ranked(_meet(alone(short), alone(base), nearest, id_type))))
