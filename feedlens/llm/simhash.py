"""Near-duplicate documents by SimHash fingerprints at most two bits apart.

A fingerprint is cut into two halves.  If two fingerprints differ in at most
two bits, either their low halves differ in at most one bit or their high
halves are equal.  The index therefore holds every low half once with each of
its bits deleted, and every high half whole; fingerprints that share an entry
are compared in full."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.components import components
from feedlens.llm.groups import per_share, share_of, shuffled, with_least
from feedlens.llm.storage import stored

#: Index entries with more fingerprints than this are linked by shared masks.
CROWDED = 1000


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text over its shingles of ``shingle`` words,
    repeats included, with A-Z lower-cased; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        parts = [b" ".join(words)]
    else:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.array([xxhash.xxh64_intdigest(p, 42) for p in parts], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        block = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and the fingerprint as a signed long ``fp``, per document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch["text"]]
            fp = np.array(found, dtype=np.uint64).view(np.int64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fp": pa.array(fp)})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fp long")


def _index(fps: DataFrame) -> DataFrame:
    """33 entries per fingerprint: the low half without bit 0 to 31, the high half."""
    return fps.select(
        "fp",
        F.expr(
            """explode(transform(sequence(0, 32), i -> shiftleft(bigint(i), 32) | if(i = 32,
                 shiftrightunsigned(fp, 32), fp & 4294967295L & ~shiftleft(1L, i))))"""
        ).alias("entry"),
    )


def _pairs(members: DataFrame) -> DataFrame:
    """Compare the fingerprints of each entry; every link comes from one entry."""
    a = members.select("entry", F.col("fp").alias("u"))
    b = members.select("entry", F.col("fp").alias("v"))
    near = F.expr(
        """u > v AND bit_count(u ^ v) <= 2 AND CASE
             WHEN entry >= shiftleft(32L, 32) THEN bit_count((u ^ v) & 4294967295L) = 2
             ELSE ((u ^ v) & 4294967295L) != 0 OR entry < shiftleft(1L, 32) END"""
    )
    return shuffled(a).join(b, "entry").where(near).select("u", "v")


def _masked(fps: DataFrame) -> DataFrame:
    """Links among fingerprints of crowded entries, without comparing pairs.

    Two fingerprints are at most two bits apart exactly if deleting some two
    bits makes them equal, so each goes into 2,016 groups whose members are all
    linked, and a link to the group's smallest member is enough."""
    masks = F.array(*(F.lit((1 << a | 1 << b) - (1 << 64 if b == 63 else 0)) for a, b in combinations(range(64), 2)))
    keys = fps.select("fp", F.posexplode(masks).alias("mask", "bits")).selectExpr("fp", "mask", "fp & ~bits AS rest")
    hubs = keys.groupBy("mask", "rest").agg(F.min("fp").alias("v"), F.count("*").alias("n")).where("n > 1")
    return shuffled(keys).join(hubs, ["mask", "rest"]).where("fp != v").select(F.col("fp").alias("u"), "v").distinct()


def links(fps: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links ``u``-``v`` that connect all distinct ``fp`` at most two bits apart."""
    index = _index(fps)
    shared = index.groupBy("entry").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(shuffled(index).join(shared, "entry"), "fingerprint-index")
    hot = members.where(F.col("n") > crowded).select("fp").distinct()
    return _pairs(members.where(F.col("n") <= crowded)).unionByName(_masked(hot))


def near_duplicates(docs: DataFrame, shingle: int = 3, crowded: int = CROWDED) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id``, ``fp`` and
    ``component_id``, the smallest doc_id reachable over linked fingerprints.

    Documents with equal fingerprints are grouped before any comparison, so a
    large group of copies costs one index row; its rows are dealt into shares
    wherever they are combined or joined.  Null and empty texts have
    fingerprint 0 and are linked like others; a null doc_id gets a component
    but never names one, unless no member has an id."""
    rows = stored(fingerprints(docs, shingle).withColumn("share", share_of(F.col("doc_id"))), "fingerprints")
    parts = rows.groupBy("fp", "share").agg(F.min("doc_id").alias("first_id"))
    distinct = parts.groupBy("fp").agg(F.min("first_id").alias("first_id"), F.expr("bit_or(shiftleft(1L, share))").alias("shares"))
    linked = components(links(distinct.select("fp"), crowded)).withColumnRenamed("node", "fp")
    own: Column = F.coalesce("component", "fp")
    grouped = shuffled(distinct).join(linked, "fp", "left").withColumn("component", own)
    named = with_least(grouped, "component", "first_id", "fp", "component_id")
    groups = named.select("fp", per_share(F.col("shares")).alias("share"), "component_id")
    return shuffled(rows).join(groups, ["fp", "share"]).select("doc_id", "fp", "component_id")
