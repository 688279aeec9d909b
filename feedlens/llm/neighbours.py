"""Approximate nearest neighbours by cross-polytope hashing.

A few rounds of random sign flips and Hadamard transforms turn a unit vector
pseudo-randomly; its cell is the signed axis that then lies nearest.  Each of
several tables turns vectors in its own way.  A query looks into the cells of
its nearest axes in every table, and all vectors found are compared exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlens.llm.storage import stored

TABLES, PROBES = 6, 24
#: Vectors and queries that meet in one task at most, about.
BLOCK_ROWS = 20_000


def turned(vectors: np.ndarray, table: int) -> np.ndarray:
    """The vectors after the pseudo-random rotation of a table, zero-padded to a
    power of two of dimensions."""
    n = 1 << max(0, vectors.shape[1] - 1).bit_length()
    x = np.zeros((len(vectors), n))
    x[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([table, n]).choice([-1.0, 1.0], (3, n))
    for flip in signs:
        x *= flip
        half = 1
        while half < n:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
            half *= 2
        x /= np.sqrt(n)
    return x


def cells(vectors: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """For each vector and table, the cells of its ``probes`` nearest signed axes."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = []
    for table in range(tables):
        x = turned(unit, table)
        near = np.argsort(-np.concatenate([x, -x], axis=1), axis=1, kind="stable")[:, :probes]
        out.append(near + table * 2 * x.shape[1])
    return np.concatenate(out, axis=1)


def _with_cells(rows: DataFrame, tables: int, probes: int) -> DataFrame:
    def compute(vectors: pa.Array) -> pa.Array:
        rows = vectors.to_pylist()
        found: list[list[int]] = [[] for _ in rows]
        for length in {len(v) for v in rows}:
            at = [i for i, v in enumerate(rows) if len(v) == length]
            for i, near in zip(at, cells(np.array([rows[i] for i in at]), tables, probes).tolist()):
                found[i] = near
        return pa.array(found, pa.list_(pa.int32()))

    return rows.withColumn("cell", F.explode(F.arrow_udf(compute, "array<int>")("embedding")))


def best(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its ``k`` largest inner products, ties to
    smaller ids, without the query's own id.  The final scores are summed in the
    same order for every pair, so equal vectors tie exactly."""
    out = []
    for at in range(0, len(queries), 256):
        scores = queries[at : at + 256] @ vectors.T
        for q, me, row in zip(queries[at : at + 256], own[at : at + 256], scores):
            row[ids == me] = -np.inf
            least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            some = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) & (ids != me)) if np.isfinite(least) else np.flatnonzero(ids != me)
            exact = (vectors[some] * q).sum(axis=1)
            order = np.lexsort((ids[some], -exact))[:k]
            out.append((ids[some][order], exact[order]))
    return out


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id whose embedding is neither null nor zero and has only finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )


def _compared(index: DataFrame, asked: DataFrame, k: int, block_rows: int) -> DataFrame:
    """The ``k`` best rows of ``index`` for each of ``asked``, within equal ``dims`` and
    ``cell``.  Full cells are cut into blocks; every block meets every block of
    the cell's queries, so a query is found by several cells and blocks."""

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("dims", "cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))

    cuts = blocks(index, "parts").join(blocks(asked, "turns"), ["dims", "cell"])
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    one = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    keys = ["dims", "cell", "part", "turn"]
    # One row per cell and length: at most tables * 2 * dimensions.
    left = index.join(F.broadcast(cuts), ["dims", "cell"]).withColumn("part", one("parts")).withColumn("turn", every("turns"))
    right = asked.join(F.broadcast(cuts), ["dims", "cell"]).withColumn("turn", one("turns")).withColumn("part", every("parts"))

    def compare(found: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray]] = []
        own = asked["vec_id"].to_numpy()
        if len(found) and len(asked):
            matrix = lambda t: t["embedding"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
            out = best(matrix(asked), found["vec_id"].to_numpy(), matrix(found), own, k)
        ids, scores = ([np.concatenate(x) for x in zip(*out)] if out else (np.zeros(0, np.int64), np.zeros(0)))
        return pa.table({"query_id": np.repeat(own[: len(out)], [len(x) for x, _ in out]).astype(np.int64), "vec_id": ids, "score": scores})

    pairs = left.select(*keys, "vec_id", "embedding").groupBy(*keys).cogroup(right.select(*keys, "vec_id", "embedding").groupBy(*keys)).applyInArrow(
        compare, "query_id long, vec_id long, score double"
    )
    found = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = TABLES, probes: int = PROBES, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the largest inner
    product found: ``query_id``, ``rank``, ``vec_id`` and ``score``.  Both have
    vec_id and embedding; a row is no neighbour of the row with its own id.

    Unusable vectors take no part, and only vectors of equal length are compared.
    Of equal vectors only the ``k`` + 1 with the smallest ids can be among the
    results, so the index leaves out the others.  Queries whose cells hold fewer
    than ``k`` vectors are compared with all vectors, so a table with fewer
    gives all of them."""
    same = Window.partitionBy("embedding").orderBy("vec_id")
    size = F.size("embedding").alias("dims")
    rows = usable(vectors).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    index = stored(_with_cells(rows, tables, 1).select("*", size), "vector-index")
    asked = stored(_with_cells(usable(queries), tables, probes).select("*", size), "vector-queries")
    found = stored(_compared(index, asked, k, block_rows), "neighbours")
    full = found.where(F.col("rank") == k).select("query_id")
    short = usable(queries).join(full, F.col("vec_id") == F.col("query_id"), "left_anti")
    if short.isEmpty():
        return found
    whole = lambda rows: rows.select("vec_id", "embedding", size, F.lit(0).alias("cell"))
    return found.join(full, "query_id", "left_semi").unionByName(_compared(whole(rows), whole(short), k, block_rows)).select(found.columns)
