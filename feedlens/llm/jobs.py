"""The operators applied to the tables under a folder.

Each function takes the session and the folder, reads whole tables and returns
one digest row per document, vector, page or piece."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import archive, exact_dedup, mixing, neighbours, packing, personal_data, sharding, simhash, token_counts, toxicity
from feedlens.llm.storage import stored
from feedlens.plans.workspace import run_folder

TOKENIZER, PIECE_MODEL = "word_bpe_49k.json", "piece_bpe_32k.model"
SHARDS = 24


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(documents(spark, tables))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The pages as read back from a web archive written for them."""
    folder = run_folder(spark, "archive")
    archive.write_archive(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    return archive.read_pages(spark, folder)


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document with the copy that stays and the size of its group."""
    return exact_dedup.exact_duplicates(documents(spark, tables))


def document_shards(spark: SparkSession, tables: str, shards: int = SHARDS) -> DataFrame:
    """Each document's place in ``shards`` shards of near equal bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    records = documents(spark, tables).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = sharding.shard_records(records, shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """The personal data found in each document."""
    docs = documents(spark, tables)
    found = personal_data.find(F.col("text"), personal_data.train(docs))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix takes."""
    sizes = documents(spark, tables).select("doc_id", "source", mixing.words(F.col("text")).alias("size"))
    sizes = stored(sizes, "word-counts")
    return mixing.plan_mix(sizes).apply(sizes).select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's toxicity score and whether it was kept out of training."""
    docs = documents(spark, tables)
    model = toxicity.train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    return packed(documents(spark, tables))


def packed(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, tokenizer_path())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return packing.pack(stored(digests, "pieces"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How many tokens each document has, and whether that is over the limit."""
    return token_counts.count_tokens(documents(spark, tables), tokenizer_path(name=PIECE_MODEL))
