"""Hard negatives: rows of another label that score almost as high as a positive.

Blocks of anchors meet blocks of rows, first to find each anchor's positives,
then to keep the few rows that each positive may need.  What is kept is sorted
by anchor and falling score while it is shuffled, and read as a stream: a
positive opens a window of scores, and rows of other labels that fall into it
are given out until it has enough."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlens.llm.storage import stored

#: Rows and anchors that meet in one task at most, about.
BLOCK_ROWS, BLOCK_ANCHORS = 20_000, 5_000
#: Scores worked on at once.
_CHUNK = 2_000_000
_NONE = np.iinfo(np.int64).min


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows with id, label and a vector of finite numbers; each component times
    ``scale``, rounded down.  Components of 2**20 or more would give scores that
    no long holds, so such rows are left out too."""
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0**20))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fits).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("embedding")
    )


def _scores(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Exact inner products of some anchors at a time with all rows."""
    matrix = lambda t: t["embedding"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
    a, b = matrix(anchors), matrix(rows)
    large = max(int(np.abs(x.astype(np.int64)).max(initial=0)) for x in (a, b))
    kind = np.float64 if large * large * a.shape[1] < 1 << 53 else np.int64
    b = b.astype(kind).T
    for at in range(0, len(a), step := max(1, _CHUNK // len(rows))):
        yield slice(at, at + step), (a[at : at + step].astype(kind) @ b).astype(np.int64)


def _top(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (anchor, row) of the ``k`` largest scores of each anchor, the earlier
    row first among equals; scores of ``_NONE`` don't count.  Overwrites ``scores``."""
    every = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        best = scores.argmax(axis=1)
        some = scores[every, best] != _NONE
        if not some.any():
            return
        yield every[some], best[some]
        scores[every, best] = _NONE


def window_of(positive: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and largest score that is ``low`` to ``high`` percent of a positive's."""
    return -((-low * positive) // 100), high * positive // 100


def _compare(rows: DataFrame, anchors: DataFrame, cuts: tuple[int, int], work, schema: str) -> DataFrame:
    """Let every block of anchors meet every block of rows of the same length, once."""
    parts, turns = cuts
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    one = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    keys = ["dims", "part", "turn"]
    size = F.size("embedding").alias("dims")
    left = anchors.select("*", size, one(turns).alias("turn")).withColumn("part", every(parts))
    right = rows.select("*", size, one(parts).alias("part")).withColumn("turn", every(turns))

    def run(a: pa.Table, b: pa.Table) -> pa.Table:
        out = work(a, b.sort_by("vec_id")) if len(a) and len(b) else []
        found = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * len(names)
        return pa.table(dict(zip(names, found)))

    names = [f.split()[0] for f in schema.split(", ")]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def _positives(k: int):
    """The ``k`` best rows of the same label for each anchor, within a block."""

    def work(anchors: pa.Table, rows: pa.Table) -> list[tuple[np.ndarray, ...]]:
        out = []
        (own, mine), (ids, labels) = ([t[c].to_numpy() for c in ("vec_id", "label")] for t in (anchors, rows))
        for some, scores in _scores(anchors, rows):
            masked = np.where((mine[some, None] == labels) & (own[some, None] != ids), scores, _NONE)
            out += [(own[some][a], ids[r], scores[a, r]) for a, r in _top(masked, k)]
        return out

    return work


def _in_windows(k: int, low: int, high: int):
    """For each positive of an anchor the ``k`` best rows in its window, within a block."""

    def work(anchors: pa.Table, rows: pa.Table) -> list[tuple[np.ndarray, ...]]:
        out = []
        (own, mine), (ids, labels) = ([t[c].to_numpy() for c in ("vec_id", "label")] for t in (anchors, rows))
        positives = anchors["positives"].to_pylist()
        for some, scores in _scores(anchors, rows):
            other = mine[some, None] != labels
            kept = np.zeros(scores.shape, dtype=bool)
            for turn in range(max(map(len, positives[some]))):
                has = np.array([len(p) > turn for p in positives[some]])
                least, most = window_of(np.array([p[turn] if len(p) > turn else 0 for p in positives[some]]), low, high)
                fits = other & has[:, None] & (scores >= least[:, None]) & (scores <= most[:, None])
                for a, r in _top(np.where(fits, scores, _NONE), k):
                    kept[a, r] = True
            a, r = np.nonzero(kept)
            out.append((own[some][a], ids[r], scores[a, r]))
        return out

    return work


def windows(rows: Iterator[tuple[int, int, bool, int]], k: int, low: int, high: int) -> Iterator[tuple[int, ...]]:
    """Give out negatives from a stream of (anchor, falling score, whether it is a
    negative, id): anchor, positive, rank, negative and both scores.  Only the open
    windows of one anchor are held."""
    anchor, open_windows = None, []
    for own, score, negative, vec_id in rows:
        if own != anchor:
            anchor, open_windows = own, []
        if not negative:
            least, most = window_of(score, low, high)
            open_windows.append([vec_id, score, least, most, 0])
            continue
        open_windows = [w for w in open_windows if w[4] < k and score >= w[2]]
        for w in open_windows:
            if score <= w[3]:
                w[4] += 1
                yield anchor, w[0], w[4], vec_id, w[1], score


def mine(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
    blocks: tuple[int, int] = (BLOCK_ROWS, BLOCK_ANCHORS),
) -> DataFrame:
    """Hard negatives for each row of ``anchors`` among ``vectors`` (both vec_id,
    label and embedding).

    A row's score is its inner product with the anchor, in whole numbers: each
    component times ``scale``, rounded down.  An anchor's positives are the
    ``positives`` other rows of its label with the highest scores.  For each of
    them the first ``negatives`` rows of another label follow whose score is
    ``low`` to ``high`` percent of the positive's; ties go to smaller ids.
    Columns: anchor_id, positive_id, ``rank`` from 1, negative_id,
    positive_score, negative_score.

    Rows without id, label or usable vector take no part, and only vectors of
    equal length are compared.  Rows that repeat an id are rows of their own,
    but none is its own positive.  Of an anchor given twice the row with the
    smaller label, then vector, counts.  A positive without such rows and an
    empty table give nothing."""
    rows = stored(usable(vectors, scale), "scored-vectors")
    first = F.min(F.struct("label", "embedding")).alias("row")
    asked = stored(usable(anchors, scale).groupBy("vec_id").agg(first).select("vec_id", "row.*"), "anchors")
    cuts = tuple(max(1, -(-t.count() // n)) for t, n in zip((rows, asked), blocks))
    score = "anchor_id long, vec_id long, score long"
    same = _compare(rows, asked, cuts, _positives(positives), score)
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    best = stored(same.withColumn("rank", rank).where(F.col("rank") <= positives).drop("rank"), "positives")
    given = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("positives"))
    near = _compare(rows, asked.join(given, "vec_id"), cuts, _in_windows(negatives, low, high), score)
    keyed = best.withColumn("negative", F.lit(False)).unionByName(near.withColumn("negative", F.lit(True)))
    # Positives come before negatives of the same score: they open the window.
    order = [F.col("anchor_id"), F.desc("score"), F.col("negative"), F.col("vec_id")]
    streams = keyed.repartition("anchor_id").sortWithinPartitions(*order).select("anchor_id", "score", "negative", "vec_id")
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]

    def give_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = windows(stream, negatives, low, high)
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int32() if n == "rank" else pa.int64()) for n, x in zip(names, zip(*some))], names)

    return streams.mapInArrow(give_out, ", ".join(f"{n} {'int' if n == 'rank' else 'long'}" for n in names))
