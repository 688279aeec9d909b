"""Combining equal rows when one group may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shares of a group; at most 64, one bit each in a long.
SALTS = 64


def share_of(row_id: Column) -> Column:
    """The share of its group that a row belongs to."""
    return F.pmod(F.xxhash64(row_id), F.lit(SALTS)).cast("int")


def combine(rows: DataFrame, keys: list[str], row_id: str) -> DataFrame:
    """One row per distinct ``keys``: the largest id as ``keep_id``, the number of
    rows as ``group_size`` and ``shares``, a bit for each share that occurs.

    Spark combines rows within each task, then each share of a group on its
    own, then the shares.  All keys are compared at every stage."""
    parts = rows.groupBy(*keys, share_of(F.col(row_id)).alias("share")).agg(
        F.max(row_id).alias("keep_id"), F.count("*").alias("n")
    )
    return parts.groupBy(*keys).agg(
        F.max("keep_id").alias("keep_id"),
        F.sum("n").alias("group_size"),
        F.expr("bit_or(shiftleft(1L, share))").alias("shares"),
    )


def per_share(shares: Column) -> Column:
    """The shares that occur, one row each; joining on a group's key and the share
    spreads a large group over as many tasks."""
    return F.explode(F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda s: F.getbit(shares, s) == 1))


def shuffled(rows: DataFrame) -> DataFrame:
    """``rows``, to be joined by shuffling both sides.

    Spark estimates exploded rows by the rows before, and stored ones by their
    compressed files.  It would therefore take large tables for small ones and
    gather them on the driver to broadcast them."""
    return rows.hint("merge")


def with_least(rows: DataFrame, key: str, value: str, row_id: str, name: str) -> DataFrame:
    """Add ``name``, the smallest ``value`` among all rows with the same ``key``.

    Both the search for it and the join back deal a key's rows into shares by
    ``row_id``, so a key with many rows is spread over as many tasks."""
    dealt = rows.withColumn("_share", share_of(F.col(row_id)))
    parts = dealt.groupBy(key, "_share").agg(F.min(value).alias(name))
    least = parts.groupBy(key).agg(F.min(name).alias(name), F.expr("bit_or(shiftleft(1L, _share))").alias("_shares"))
    return shuffled(dealt).join(least.select(key, per_share(F.col("_shares")).alias("_share"), name), [key, "_share"]).drop("_share")
