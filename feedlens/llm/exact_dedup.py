"""Exact deduplication that no large group of copies can slow down.

Copies are combined three times: within each task, within each salted share of
a digest group, and over the shares.  Each stage groups by the text itself, so
texts that merely share a digest are never merged."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.groups import combine, per_share, share_of


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and other letters kept; null becomes empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id``, ``keep_id`` (the
    largest doc_id among equal texts), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.

    Null and empty texts are equal.  Rows that repeat both id and text count
    towards the group's size and are kept or dropped together.  Rows without an
    id are kept only where no equal text has one."""
    text = normalised(F.col("text"))
    rows = docs.select("doc_id", text.alias("body"), F.sha2(text, 256).alias("text_sha256"), F.xxhash64(text).alias("check"))
    groups = combine(rows, ["text_sha256", "check", "body"], "doc_id")
    winners = groups.select("text_sha256", "check", per_share(F.col("shares")).alias("share"), "keep_id", "group_size")
    members = rows.select("doc_id", "text_sha256", "check", share_of(F.col("doc_id")).alias("share"))
    return members.join(winners, ["text_sha256", "check", "share"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
