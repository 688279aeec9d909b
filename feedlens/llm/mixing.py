"""Mixing corpora to target weights.

The mix is dealt out in blocks of equally many words.  Sainte-Lague
apportionment gives each source a whole number of blocks, and each shard of a
source its part of them.  A shard lays its documents end to end in a seeded
order and takes its blocks from the front; a shard that owes more words than
it has starts again from the front."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlens.llm.storage import stored

BLOCK_WORDS = 64
SHARD_WORDS = 2_000_000
MOST_SHARDS = 4096
REPEATS = 2


def words(text: Column) -> Column:
    """How many words the text has; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(n: int) -> list[float]:
    """Weights 5, 2, 1, 5, 2, 1, ... for the sources in order."""
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(n)]


def targets(sizes: Sequence[int], weights: Sequence[float], share: float = 1.5, repeats: int = REPEATS) -> list[float]:
    """Words wanted of each source: ``share`` of all words by weight, with at most
    ``repeats`` times a source's size; what a source can't give goes to the
    others by weight."""
    out, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = min(share, repeats) * sum(sizes)
    while open_:
        whole = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / whole >= repeats * sizes[i]}
        if not full:
            for i in open_:
                out[i] = left * weights[i] / whole
            break
        for i in full:
            out[i] = float(repeats * sizes[i])
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def apportion(seats: int, votes: Sequence[float]) -> list[int]:
    """Sainte-Lague: each seat goes to the highest quotient votes / (2 * held + 1),
    ties to the earlier party.  Most seats are given at once by a divisor that
    is a little too large, the rest one by one."""
    total, held = sum(votes), [0] * len(votes)
    if total <= 0:
        return held
    if (sure := seats - len(votes)) > 0:
        held = [int(v * sure / total + 0.5) for v in votes]
    queue = [(-v / (2 * h + 1), i) for i, (v, h) in enumerate(zip(votes, held)) if v > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(held)):
        i = queue[0][1]
        held[i] += 1
        heapq.heapreplace(queue, (-votes[i] / (2 * held[i] + 1), i))
    return held


def _place(seed: int) -> Column:
    return F.xxhash64("doc_id", F.lit(seed))


class Mix:
    """How many words of each document to take.  :meth:`apply` adds the columns
    ``source_size``, ``target`` and ``taken`` to rows with doc_id, source and
    ``size``.  ``shards`` has the number of shards of each source."""

    def __init__(self, cuts: DataFrame, shards: DataFrame, seed: int) -> None:
        self.cuts, self.shards, self.seed = cuts, shards, seed

    def apply(self, docs: DataFrame) -> DataFrame:
        """Null sources form a source of their own.  Rows that repeat a doc_id
        have the same place in the order and are cut alike."""
        place, cut = _place(self.seed), self.cuts.alias("cut")
        of = F.broadcast(self.shards.alias("of"))
        docs = docs.alias("doc").join(of, F.col("doc.source").eqNullSafe(F.col("of.source")))
        part = F.when(place < F.col("cut.place"), F.col("doc.size"))
        part = part.when(place == F.col("cut.place"), F.least("doc.size", "cut.words")).otherwise(0)
        same = F.col("doc.source").eqNullSafe(F.col("cut.source")) & (F.pmod(place, F.col("of.shards")) == F.col("cut.shard"))
        return docs.join(F.broadcast(cut), same).select(
            "doc.*",
            "cut.source_size",
            "cut.target",
            (F.col("cut.epochs") * F.col("doc.size") + part).cast("long").alias("taken"),
        )


def plan_mix(
    sizes: DataFrame,
    weigh: Callable[[int], list[float]] = cycling_weights,
    share: float = 1.5,
    seed: int = 7,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> Mix:
    """Plan a mix over ``sizes`` (doc_id, source, size in words).

    Sources are weighed in code-point order, null last.  A source has a shard
    for every ``shard_words`` of its own words, so that a small one stays whole
    beside large ones and its shards are not smaller than a block.  The driver holds one
    figure per source and shard, at most ``MOST_SHARDS`` shards a source; so
    does each task that applies the mix.  An empty table gives an empty plan."""
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    shards = spark.createDataFrame(
        [(r.source, min(MOST_SHARDS, 1 + (r["size"] or 0) // shard_words)) for r in totals], "source string, shards long"
    )
    place = _place(seed)
    placed = sizes.alias("s").join(F.broadcast(shards.alias("of")), F.expr("s.source <=> of.source"))
    placed = placed.select("s.source", F.pmod(place, F.col("of.shards")).alias("shard"), place.alias("place"), "size")
    held = placed.groupBy("source", "shard").agg(F.sum("size").alias("size")).collect()
    by: dict[str | None, dict[int, int]] = {}
    for r in sorted(held, key=lambda r: (r.source is None, r.source or "", r.shard)):
        by.setdefault(r.source, {})[r.shard] = r["size"]
    sums = [sum(x.values()) for x in by.values()]
    wanted = targets(sums, weigh(len(by)), share)
    quotas = []
    blocks = apportion(round(sum(wanted) / block_words), wanted)
    for (source, parts), size, target, n in zip(by.items(), sums, wanted, blocks):
        for (shard, has), q in zip(parts.items(), apportion(n, list(parts.values()))):
            take = min(q * block_words, REPEATS * has)
            epochs, rest = divmod(take, has) if has else (0, 0)
            quotas.append((source, shard, size, target, epochs, rest))
    quota = spark.createDataFrame(
        quotas, "source string, shard long, source_size long, target double, epochs long, rest long"
    )
    # The document in which a shard's last block ends, and how many of its words belong to it.
    order = Window.partitionBy("source", "shard").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    ends = placed.withColumn("end", F.sum("size").over(order)).alias("p").join(
        F.broadcast(quota.where("rest > 0").alias("q")),
        F.expr("p.source <=> q.source AND p.shard = q.shard AND p.end - p.size < q.rest AND p.end >= q.rest"),
    )
    last = ends.groupBy("q.source", "q.shard").agg(
        F.min_by(F.struct("p.place", F.expr("q.rest - p.end + p.size").alias("words")), "p.place").alias("last")
    )
    cuts = quota.alias("q").join(last.alias("l"), F.expr("q.source <=> l.source AND q.shard = l.shard"), "left")
    cuts = cuts.select("q.*", "l.last.place", "l.last.words").drop("rest")
    return Mix(stored(cuts, "mix"), shards, seed)


def excerpt(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    runs = F.regexp_extract_all(text, F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    return F.array_join(F.slice(runs, F.lit(1), n.cast("int")), "")


def mixed(docs: DataFrame, **plan: object) -> DataFrame:
    """The mix itself, with the columns of ``docs`` (doc_id, text, source, ...):
    each document as often as it is taken whole, and the start of it if a last
    part is taken.  Documents without words are in no block and go."""
    columns = docs.columns
    sized = docs.withColumn("size", words(F.col("text")))
    applied = plan_mix(stored(sized.select("doc_id", "source", "size"), "word-counts"), **plan).apply(
        docs.select(F.struct(*columns).alias("row"), "doc_id", "source", words(F.col("text")).alias("size"))
    )
    copies = F.expr("explode(sequence(1, int(ceil(taken / size))))")
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    rows = applied.where("taken > 0").select("row", "taken", "size", copies.alias("copy"))
    text = F.when(left >= F.col("size"), F.col("row.text")).otherwise(excerpt(F.col("row.text"), left))
    return rows.select(*((text if c == "text" else F.col("row")[c]).alias(c) for c in columns))
