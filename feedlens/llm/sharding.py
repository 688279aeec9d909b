"""Sharding over fixed virtual slots.

A record's slot depends on its id alone and never changes.  A small versioned
map says which shard holds each slot; rebalancing moves slots between shards
and stores the edited map as the next version, so only the records of moved
slots have to move."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlens.llm.storage import stored
from feedlens.plans.workspace import run_folder

SLOTS = 4096


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def first_map(shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Slots dealt to the shards in turn, before any size is known."""
    return {slot: slot % shards for slot in range(slots)}


def rebalance(slot_map: Mapping[int, int], sizes: Mapping[int, int], shards: int) -> dict[int, int]:
    """Move slots from the fullest shard to the emptiest while that evens them
    out, each time the slot that comes closest to halving their difference.
    ``shards`` may be more than the map uses; new shards are filled this way.

    Every move lowers the sum of squares, so it ends; slots without bytes stay."""
    new = dict(slot_map)
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, shard in new.items():
        if sizes.get(slot):
            held[shard][slot] = sizes[slot]
    total = [sum(x.values()) for x in held]
    while True:
        full, empty = total.index(max(total)), total.index(min(total))
        gap = total[full] - total[empty]
        movable = [(abs(gap - 2 * size), slot) for slot, size in held[full].items() if size < gap]
        if not movable:
            return new
        slot = min(movable)[1]
        size = held[full].pop(slot)
        held[empty][slot] = size
        total[full] -= size
        total[empty] += size
        new[slot] = empty


def store_map(spark: SparkSession, folder: str, version: int, slot_map: Mapping[int, int]) -> None:
    """Store a version of the map as a folder of its own; versions are never changed."""
    rows = spark.createDataFrame(sorted(slot_map.items()), "virtual_slot int, shard int").coalesce(1)
    rows.write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """``virtual_slot`` and ``shard`` of a version, by default the latest."""
    versions = spark.read.schema("virtual_slot int, shard int, version int").parquet(folder)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version).select("virtual_slot", "shard")


def shard_records(records: DataFrame, shards: int, folder: str | None = None, slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``slot`` to ``records`` (doc_id, size in
    bytes, other columns), with near equal bytes per shard.

    ``slot`` numbers a shard's records from 0 without gaps, by virtual slot and
    doc_id.  Maps go to ``folder``, by default a new shared folder: version 0
    before and version 1 after balancing.  The driver and each task hold one
    row per virtual slot.  Records without an id share one slot.  Columns of
    ``records`` with the names of the added ones are replaced."""
    spark = records.sparkSession
    folder = folder or run_folder(spark, "slot-map")
    placed = stored(records.drop("shard", "slot").withColumn("virtual_slot", virtual_slot(F.col("doc_id"), slots)), "records")
    sums = placed.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    before = first_map(shards, slots)
    store_map(spark, folder, 0, before)
    store_map(spark, folder, 1, rebalance(before, {r.virtual_slot: r.bytes for r in sums}, shards))

    counts = spark.createDataFrame([(r.virtual_slot, r.n) for r in sums], "virtual_slot int, n long")
    within = Window.partitionBy("shard").orderBy("virtual_slot")
    starts = load_map(spark, folder).join(F.broadcast(counts), "virtual_slot").select(
        "virtual_slot", "shard", (F.sum("n").over(within) - F.col("n")).alias("_before")
    )
    number = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id")) - 1
    numbered = placed.withColumn("_number", number).join(F.broadcast(starts), "virtual_slot")
    return numbered.withColumn("slot", F.col("_before") + F.col("_number")).drop("_before", "_number")
