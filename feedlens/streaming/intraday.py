"""Streaming versions of the intraday and ingestion jobs.

Sources are Parquet folders read with the declared schema (no inference).
Windowed metrics use a watermark on event time and a file sink in append
mode: a window is written once, after the watermark passes its end, and the
sink's commit log makes a restart from the checkpoint neither lose nor repeat
rows.  Distinct users per window come from two chained aggregations (per
user and window, then per window), since streams cannot count distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.columns import as_instant, event_day, is_like, is_view, ratio
from feedlens.operators import ingest


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table: a folder of files, or a single file (watched
    through its parent folder with a name filter)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def _wall_clock(instant):
    """A TIMESTAMP instant back to the wall-clock timestamp it was read from."""
    return F.timestamp_add(
        "SECOND", F.unix_seconds(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def windowed(events: DataFrame, width: str, watermark: str, per_user: list, per_window: list) -> DataFrame:
    """Two chained aggregations over tumbling windows of event time."""
    ts = events.withColumn("_ts", as_instant("time")).withWatermark("_ts", watermark)
    users = ts.groupBy(F.window("_ts", width).alias("w"), "user_id").agg(*per_user)
    return users.groupBy("w").agg(*per_window).select(
        _wall_clock(F.col("w.start")).alias("window_start"), _wall_clock(F.col("w.end")).alias("window_end"), "*"
    ).drop("w")


def feed_windows_stream(feed: DataFrame, width: str = "15 minutes", watermark: str = "1 hour") -> DataFrame:
    """Active users, views, likes and ctr per closed window of a feed stream."""
    agg = windowed(
        feed, width, watermark,
        [F.count_if(is_view()).alias("v"), F.count_if(is_like()).alias("l")],
        [F.count(F.lit(1)).alias("dau"), F.sum("v").alias("views"), F.sum("l").alias("likes")],
    )
    return agg.select("window_start", "window_end", "dau", "views", "likes", ratio("likes", "views").alias("ctr"))


def messenger_windows_stream(messages: DataFrame, width: str = "15 minutes", watermark: str = "1 hour") -> DataFrame:
    """Senders, messages and messages per sender per closed window."""
    agg = windowed(
        messages, width, watermark,
        [F.count(F.lit(1)).alias("n")],
        [F.count(F.lit(1)).alias("senders"), F.sum("n").alias("messages")],
    )
    return agg.select("window_start", "window_end", "senders", "messages", ratio("messages", "senders").alias("messages_per_sender"))


def _file_sink(stream: DataFrame, output: str, checkpoint: str, partition_by: list | None = None):
    w = stream.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint).outputMode("append")
    return w.partitionBy(*partition_by) if partition_by else w


def run_to_files(stream: DataFrame, output: str, checkpoint: str, partition_by: list | None = None, until_stopped_after: int | None = None):
    """Run a stream into a Parquet file sink until the available input is
    consumed (or, for restart drills, until ``until_stopped_after`` batches)."""
    w = _file_sink(stream, output, checkpoint, partition_by)
    if until_stopped_after is None:
        q = w.trigger(availableNow=True).start()
        q.awaitTermination()
    else:
        q = w.trigger(processingTime="0 seconds").start()
        while q.isActive and (q.lastProgress is None or q.lastProgress.get("batchId", -1) + 1 < until_stopped_after):
            q.awaitTermination(0.2)
        q.stop()
    return q


def live_day_totals(
    spark: SparkSession, feed: DataFrame, folder: str, max_batches: int | None = None
) -> DataFrame:
    """Running per-day feed totals, updated after every micro-batch.

    Each batch's per-user-day counts are stored by day and batch id (a rerun of
    the batch overwrites the same files), then the totals of the days the batch
    touched are recomputed from the counts of those days alone and their
    partitions replaced.  Late rows simply touch an older day; rows without a
    time belong to none.  Returns the totals table."""
    deltas, totals, checkpoint = f"{folder}/user_day_counts", f"{folder}/day_totals", f"{folder}/checkpoint"
    counted = "user_id bigint, views bigint, likes bigint, day date, batch_id bigint"

    def replace(df: DataFrame, path: str, *parts: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("time").isNotNull()).withColumn("day", event_day("time"))
        days = [r.day for r in rows.select("day").distinct().collect()]
        if not days:
            return
        counts = rows.groupBy("day", "user_id").agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
        replace(counts.withColumn("batch_id", F.lit(batch_id)), deltas, "day", "batch_id")
        touched = spark.read.schema(counted).option("basePath", deltas).parquet(*(f"{deltas}/day={d}" for d in days))
        per_user = touched.groupBy("day", "user_id").agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"))
        day_tot = per_user.groupBy("day").agg(
            F.count(F.lit(1)).alias("dau"), F.sum("views").alias("views"), F.sum("likes").alias("likes")
        ).withColumn("ctr", ratio("likes", "views"))
        replace(day_tot, totals, "day")

    w = feed.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    if max_batches is None:
        w.trigger(availableNow=True).start().awaitTermination()
    else:
        q = w.trigger(processingTime="0 seconds").start()
        while q.isActive and (q.lastProgress is None or q.lastProgress.get("batchId", -1) + 1 < max_batches):
            q.awaitTermination(0.2)
        q.stop()
    schema = "dau bigint, views bigint, likes bigint, ctr double, day date"
    return spark.read.schema(schema).parquet(totals).select("day", "dau", "views", "likes", "ctr")


def ingest_stream(
    feed: DataFrame, valid_path: str, quarantine_path: str, checkpoint: str, until_stopped_after: int | None = None
) -> None:
    """Validate a feed stream: valid rows appended to a table partitioned by
    event_date (repeats kept, late rows included), invalid rows with their
    reason to the quarantine.  Two file-sink queries, each exactly once."""
    tagged = ingest.with_reason(feed, ingest.feed_checks())
    valid = tagged.where(F.col("reason").isNull()).drop("reason").withColumn("event_date", event_day("time"))
    bad = tagged.where(F.col("reason").isNotNull())
    if until_stopped_after is None:
        # Both sinks consume the available input side by side.
        queries = [
            _file_sink(valid, valid_path, f"{checkpoint}/valid", ["event_date"]).trigger(availableNow=True).start(),
            _file_sink(bad, quarantine_path, f"{checkpoint}/quarantine").trigger(availableNow=True).start(),
        ]
        for q in queries:
            q.awaitTermination()
        return
    run_to_files(valid, valid_path, f"{checkpoint}/valid", ["event_date"], until_stopped_after)
    run_to_files(bad, quarantine_path, f"{checkpoint}/quarantine", None, until_stopped_after)
