"""A content-addressed web archive.

Payloads are stored once each under their SHA-256 digest, and the exact WARC
headers of every record in a table of their own.  Reading joins the two and
gives back the original records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.groups import combine, per_share, share_of
from feedlens.llm.storage import stored

#: Copies of payloads of at least this many bytes become revisit records.
REVISIT_BYTES = 1000


def _header(date: str) -> Column:
    """The WARC header block of a row with page_id, url, sha1, size and refers_to."""

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    revisit = F.col("refers_to").isNotNull()
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", urn(F.col("page_id"))),
        field("WARC-Date", F.lit(date)),
        F.coalesce(field("WARC-Target-URI", url), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, F.concat(
            field("WARC-Refers-To", urn(F.col("refers_to"))),
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            field("X-Payload-Length", F.col("size").cast("string")),
        )).otherwise(""),
        field("Content-Type", F.lit("text/html; charset=utf-8")),
        field("Content-Length", F.when(revisit, "0").otherwise(F.col("size").cast("string"))),
        F.lit("\r\n"),
    )


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to the new
    tables ``payloads`` and ``headers`` under ``folder``.

    Of equal payloads of at least 1,000 bytes, the page with the largest id is
    the response and the others revisit it; smaller ones are all responses.
    Null html is an empty payload.  ``date`` is the capture date of all rows."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    row = F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("row")
    rows = pages.select("page_id", "url", row, payload.alias("payload"), F.sha2(payload, 256).alias("sha256"))
    groups = stored(combine(rows.select("sha256", "page_id"), ["sha256"], "page_id"), "payload-groups")
    # The payload is taken from one page of its group; copies of that row are one.
    owner = groups.select(F.coalesce(F.col("keep_id").cast("string"), F.lit("")).alias("row"), "sha256", "keep_id", "shares")
    contents = rows.select("row", "sha256", "payload").join(owner, ["row", "sha256"]).distinct()
    contents.drop("row").write.option("compression", "zstd").parquet(f"{folder}/payloads")
    first = groups.select("sha256", per_share(F.col("shares")).alias("share"), "keep_id")
    records = rows.select(
        "page_id",
        "url",
        "sha256",
        F.sha1("payload").alias("sha1"),
        F.octet_length("payload").alias("size"),
        share_of(F.col("page_id")).alias("share"),
    ).join(first, ["sha256", "share"])
    copy = (F.col("size") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("keep_id"))
    records = records.withColumn("refers_to", F.when(copy, F.col("keep_id")))
    records.select(
        _header(date).alias("header"), F.when(F.col("refers_to").isNull(), F.col("sha256")).alias("sha256"), "share"
    ).write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: ``header`` and ``payload``, null for revisits.

    A payload that no longer has the digest it is stored under is an error."""
    payloads = spark.read.parquet(f"{folder}/payloads").withColumn("size", F.octet_length("payload"))
    # A large payload has one response; a small one is wanted by every share of its pages.
    small = payloads.where(F.col("size") < REVISIT_BYTES).select("sha256", "payload", per_share(F.col("shares")).alias("share"))
    large = payloads.where(F.col("size") >= REVISIT_BYTES).select("sha256", "payload", share_of(F.col("keep_id")).alias("share"))
    sound = F.sha2("payload", 256) == F.col("sha256")
    checked = F.when(sound, F.col("payload")).otherwise(F.raise_error(F.lit("a stored payload does not match its digest")))
    contents = small.unionByName(large).select("sha256", "share", checked.alias("payload"))
    return spark.read.parquet(f"{folder}/headers").join(contents, ["sha256", "share"], "left").select("header", "payload")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the records of an archive say: ``page_id``, ``payload_bytes`` and
    ``payload_digest`` (SHA-1) of the full payload, ``record_type`` and
    ``refers_to``.  The payload itself is measured where the record has it."""
    value = lambda name, pattern: F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)
    page = lambda name: F.nullif(value(name, "<urn:page:(-?[0-9]*)>"), F.lit("")).cast("long")
    return read_archive(spark, folder).select(
        page("WARC-Record-ID").alias("page_id"),
        F.coalesce(F.octet_length("payload"), value("X-Payload-Length", "([0-9]+)").try_cast("int")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), value("WARC-Payload-Digest", "sha1:([0-9a-f]+)")).alias("payload_digest"),
        value("WARC-Type", "([a-z]+)").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )
