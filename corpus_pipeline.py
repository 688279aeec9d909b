"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the stage before kept, as written to
storage, and returns those that it keeps with the same columns; the last
returns where each piece of text lies in the training sequences.  The order is
from cheap to dear: toxic texts and exact copies go before near-duplicates are
searched, and sources are weighed by what is left of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import exact_dedup, jobs, mixing, simhash, toxicity
from feedlens.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with a toxicity score under 0.5."""
    model = toxicity.train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.where(model.score(F.col("text")) < 0.5)


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without the ids of ``rows`` (doc_id, goes) whose rows all go.

    An id that several rows share stays if any of them does, so no text is lost
    for a namesake; rows without an id stay."""
    gone = rows.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.bool_and("goes").alias("goes")).where("goes")
    return docs.join(gone.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of equal texts, the document with the largest doc_id.  Rows that repeat id
    and text stay together."""
    return _without(docs, exact_dedup.exact_duplicates(docs).select("doc_id", (~F.col("kept")).alias("goes")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each near-duplicate group, the document with the smallest doc_id."""
    return _without(docs, simhash.near_duplicates(docs).select("doc_id", (F.col("doc_id") != F.col("component_id")).alias("goes")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated, kept, shortened or dropped to meet the sources' targets."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 2,048 tokens."""
    return jobs.packed(docs)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop exact copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources to target weights", mix_sources),
    ("pack into sequences", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the stages to the documents table under ``tables``."""
    docs = jobs.documents(spark, tables)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
