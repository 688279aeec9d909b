"""The daily activity ETL: per-user measures of a day, summed into the slice
table by os, gender and age.

One lazy plan covers the scans, the per-user aggregates, the profile lookup
and the dimension stacking; the only materialisation is the partitioned write.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.functions.columns import event_day, is_like, is_view
from feedlens.operators.activity import edge_degrees, latest_value, message_edges
from feedlens.operators.metrics import in_days

PROFILE_DIMENSIONS = ("os", "gender", "age")
UNKNOWN = "unknown"


def _as_date(d: date | str) -> date:
    return d if isinstance(d, date) else date.fromisoformat(str(d))


def user_feed_stats(feed: DataFrame) -> DataFrame:
    """Per user and day with any feed row: views and likes (exact spellings)."""
    return feed.groupBy(event_day("time").alias("event_date"), "user_id").agg(
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")
    )


def user_message_stats(messages: DataFrame) -> DataFrame:
    """Per user and day: messages sent and received and the distinct people on
    the other end.  NULL receivers are ignored; receive-only users are kept."""
    edges = message_edges(messages.withColumn("event_date", event_day("time")), by=["event_date"])
    deg = edge_degrees(edges, by=["event_date"])
    return deg.select(
        "event_date",
        "user_id",
        "messages_sent",
        F.col("out_degree").alias("users_sent"),
        "messages_received",
        F.col("in_degree").alias("users_received"),
    )


def profile_structs(rows: DataFrame, keys: Sequence[str], dimensions: Sequence[str] = PROFILE_DIMENSIONS) -> DataFrame:
    """Per ``keys``: for each dimension the (time, value) struct of its latest
    non-NULL value, the largest value on time ties."""
    seen = rows.groupBy(*keys, *dimensions).agg(F.max("time").alias("time"))
    return seen.groupBy(*keys).agg(*[latest_value(d).alias(d) for d in dimensions])


def profile_snapshot(
    feed: DataFrame,
    messages: DataFrame,
    through: date | str,
    prior: DataFrame | None = None,
    since: date | str | None = None,
    dimensions: Sequence[str] = PROFILE_DIMENSIONS,
) -> DataFrame:
    """Per user, the latest-value structs of each dimension over rows through
    ``through``.  Given the snapshot ``prior`` of the day before ``since``,
    only rows from ``since`` on are read and merged into it, so a daily job
    reads one day instead of the whole history."""
    messages = messages.where(F.col("receiver_id").isNotNull())
    lo = _as_date(since) if prior is not None and since is not None else None
    cols = ["user_id", "time", *dimensions]
    rows = in_days(feed, lo, through).select(*cols).unionByName(in_days(messages, lo, through).select(*cols))
    fresh = profile_structs(rows, ["user_id"], dimensions)
    if prior is None:
        return fresh
    merged = prior.select("user_id", *dimensions).unionByName(fresh)
    return merged.groupBy("user_id").agg(*[F.max(d).alias(d) for d in dimensions])


def user_daily_measures(
    feed: DataFrame,
    messages: DataFrame,
    start: date | str | None = None,
    end: date | str | None = None,
    dimensions: Sequence[str] = PROFILE_DIMENSIONS,
    prior: DataFrame | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Per user and day in [start, end], or on ``days``: the six measures, a ``feed_rows`` count
    and each dimension's latest non-NULL value over the user's rows in both
    logs through that day ('unknown' when there is none).

    Message rows without a receiver are ignored everywhere.  Profiles come
    from a running max per user over day-level structs; rows of days that are
    not wanted only feed the profiles and are collapsed to one struct per user
    and gap between wanted days first.  ``prior``, a ``profile_snapshot``
    through the day before ``start``, replaces the scan of the history."""
    if days is not None:
        days = sorted(days)
        start, end = days[0], days[-1]
    messages = messages.where(F.col("receiver_id").isNotNull())
    lo = start if prior is not None else None
    feed_r = in_days(feed, lo, end).withColumn("event_date", event_day("time"))
    msg_r = in_days(messages, lo, end).withColumn("event_date", event_day("time"))
    dims = list(dimensions)
    start_d = _as_date(start) if start is not None else None

    def in_range(df: DataFrame) -> DataFrame:
        if days is not None:
            return df.where(F.col("event_date").isin(*days))
        return df if start_d is None else df.where(F.col("event_date") >= F.lit(start_d))

    # The day before the next wanted one, which is no wanted day itself.
    gap_end = F.lit(None).cast("date")
    for d in reversed(days or [start_d] if start_d is not None else []):
        gap_end = F.when(F.col("event_date") < F.lit(d), F.lit(d - timedelta(days=1))).otherwise(gap_end)

    zero = F.lit(0).cast("bigint")
    # Counts per attribute set first, by hashing, so that only those few rows are
    # sorted for the latest values.
    feed_sets = in_range(feed_r).groupBy("event_date", "user_id", *dims).agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count_if(is_view()).alias("views"),
        F.count_if(is_like()).alias("likes"),
        F.max("time").alias("time"),
    )
    feed_part = feed_sets.groupBy("event_date", "user_id").agg(
        *[F.sum(m).alias(m) for m in ("feed_rows", "views", "likes")],
        *[latest_value(d).alias(d) for d in dims],
    )
    feed_part = feed_part.select(
        "event_date", "user_id", "feed_rows", "views", "likes",
        zero.alias("messages_received"), zero.alias("messages_sent"),
        zero.alias("users_received"), zero.alias("users_sent"), *dims,
    )
    # Messages are read once: the edges carry the sender's latest profile
    # structs, and each edge is emitted for both of its ends.
    struct_type = feed_part.schema
    edge_sets = in_range(msg_r).groupBy("event_date", "user_id", "receiver_id", *dims).agg(
        F.count(F.lit(1)).alias("n"), F.max("time").alias("time")
    )
    edges = edge_sets.groupBy("event_date", "user_id", "receiver_id").agg(
        F.sum("n").alias("n"), *[latest_value(d).alias(d) for d in dims]
    )
    one = F.lit(1).cast("bigint")
    ends = F.array(
        F.struct(
            F.col("user_id").alias("u"), zero.alias("mr"), F.col("n").alias("ms"), zero.alias("ur"), one.alias("us"),
            *[F.col(d).alias(d) for d in dims],
        ),
        F.struct(
            F.col("receiver_id").alias("u"), F.col("n").alias("mr"), zero.alias("ms"), one.alias("ur"), zero.alias("us"),
            *[F.lit(None).cast(struct_type[d].dataType).alias(d) for d in dims],
        ),
    )
    deg = edges.select("event_date", F.inline(ends)).select(
        "event_date", F.col("u").alias("user_id"), *[zero.alias(c) for c in ("feed_rows", "views", "likes")],
        F.col("mr").alias("messages_received"), F.col("ms").alias("messages_sent"),
        F.col("ur").alias("users_received"), F.col("us").alias("users_sent"), *dims,
    )
    parts = [feed_part, deg]
    if start_d is not None:
        if prior is None:
            other = feed_r.select("event_date", "user_id", "time", *dims).unionByName(msg_r.select("event_date", "user_id", "time", *dims))
            other = other.where(~F.col("event_date").isin(*days) if days is not None else F.col("event_date") < F.lit(start_d))
            prior = profile_structs(other.withColumn("event_date", gap_end), ["event_date", "user_id"], dims)
        else:
            prior = prior.withColumn("event_date", F.lit(start_d - timedelta(days=1)))
        prior = prior.select(
            "event_date", "user_id",
            *[zero.alias(c) for c in ("feed_rows", "views", "likes")],
            *[zero.alias(c) for c in ("messages_received", "messages_sent", "users_received", "users_sent")], *dims,
        )
        parts.append(prior)
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    measures = ["feed_rows", "views", "likes", *schemas.SLICE_MEASURES[2:]]
    per_day = stacked.groupBy("event_date", "user_id").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in measures], *[F.max(d).alias(d) for d in dims]
    )
    w = Window.partitionBy("user_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_day.select(
        "event_date", "user_id", *measures,
        *[F.coalesce(F.max(d).over(w)["v"].cast("string"), F.lit(UNKNOWN)).alias(d) for d in dims],
    )
    active = (F.col("feed_rows") > 0) | (F.col("messages_sent") > 0) | (F.col("messages_received") > 0)
    out = running.where(active)
    if start_d is not None:
        out = out.where(F.col("event_date") >= F.lit(start_d))
    return out.select("event_date", "user_id", *dims, "feed_rows", *schemas.SLICE_MEASURES)


def dimension_slices(
    measures: DataFrame, dimensions: Sequence[str] = PROFILE_DIMENSIONS, how: str = "inner"
) -> DataFrame:
    """Sum the six measures per date, dimension and value, stacked long.

    ``how='inner'`` keeps users with a feed row and a message sent or received
    that day; ``how='full'`` keeps every user of either service.  users_sent
    and users_received are sums of per-user distinct counts."""
    if how == "inner":
        measures = measures.where(
            (F.col("feed_rows") > 0) & ((F.col("messages_sent") + F.col("messages_received")) > 0)
        )
    elif how != "full":
        raise ValueError(f"how must be 'inner' or 'full', not {how!r}")
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in dimensions])
    long = measures.select("event_date", F.inline(pairs), *schemas.SLICE_MEASURES)
    return long.groupBy("event_date", "dimension", "dimension_value").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in schemas.SLICE_MEASURES]
    )


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_slice_table(spark: SparkSession, target: str) -> DataFrame:
    """The slice table at ``target`` with its declared schema, without the
    marker rows of days that were loaded and had no qualifying users."""
    return _stored_slices(spark, target).where(F.col("dimension").isNotNull())


def _stored_slices(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(schemas.ACTIVITY_SLICES).parquet(target).select(*schemas.ACTIVITY_SLICES.fieldNames())


def create_slice_table(spark: SparkSession, target: str, initial: DataFrame | None = None) -> None:
    """Create the slice table, partitioned by event_date, unless it exists.

    ``initial`` rows (for instance the loads made by an earlier system) seed it."""
    if _path_exists(spark, target):
        return
    rows = initial if initial is not None else spark.createDataFrame([], schemas.ACTIVITY_SLICES)
    rows.select(*schemas.ACTIVITY_SLICES.fieldNames()).write.mode("errorifexists").partitionBy("event_date").parquet(target)


def write_slices(spark: SparkSession, slices: DataFrame, target: str, days: Sequence[date], tsv_path: str | None = None) -> None:
    """Load the slice rows of ``days``: create the table if needed, then replace
    exactly these days' partitions, so a rerun leaves the table unchanged.

    A day without rows gets one row without a dimension in place of what it
    held, which readers leave out.  Spark moves the new partitions into place
    when all are written, so a failed run leaves the table as it was.
    Optionally the rows are also exported as tab-separated text with a header,
    to the new folder ``tsv_path``."""
    create_slice_table(spark, target)
    names = schemas.ACTIVITY_SLICES.fieldNames()
    rows = slices.where(F.col("event_date").isin(*days)).select(*names)
    loaded = spark.createDataFrame([(d,) for d in days], "event_date date")
    measures = F.struct(*[n for n in names if n != "event_date"])
    # One row per day on the left; a day has a handful of slices.
    found = rows.groupBy("event_date").agg(F.collect_list(measures).alias("_rows"))
    out = loaded.join(found, "event_date", "left").select("event_date", F.inline_outer("_rows")).select(*names)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(target)
    )
    if tsv_path is not None:
        stored = read_slice_table(spark, target).where(F.col("event_date").isin(*days))
        stored.orderBy("event_date", "dimension", "dimension_value").write.csv(tsv_path, sep="\t", header=True)


def run_daily_etl(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    as_of: date | str,
    target: str,
    days: int = 1,
    tsv_path: str | None = None,
    profiles_path: str | None = None,
) -> DataFrame:
    """Load the ``days`` days before ``as_of`` into the slice table at ``target``
    and return the loaded days' rows as stored.  More days make it a backfill.

    With ``profiles_path``, the job keeps one profile snapshot per loaded day
    (``through=<date>``); when the snapshot of the day before exists, only the
    loaded days are read from the logs."""
    end = _as_date(as_of) - timedelta(days=1)
    start = end - timedelta(days=days - 1)
    prior = None
    if profiles_path is not None:
        previous = f"{profiles_path}/through={start - timedelta(days=1)}"
        if _path_exists(spark, f"{previous}/_SUCCESS"):  # a stopped run leaves none
            prior = spark.read.parquet(previous)
    measures = user_daily_measures(feed, messages, start, end, prior=prior)
    loaded = [start + timedelta(days=i) for i in range(days)]
    write_slices(spark, dimension_slices(measures), target, loaded, tsv_path)
    if profiles_path is not None:
        snap = profile_snapshot(feed, messages, end, prior=prior, since=start)
        snap.write.mode("overwrite").parquet(f"{profiles_path}/through={end}")
    return read_slice_table(spark, target).where(F.col("event_date").between(F.lit(start), F.lit(end)))


def loaded_days(slice_table: DataFrame) -> set[date]:
    return {r[0] for r in slice_table.select("event_date").distinct().collect()}


def missing_days(slice_table: DataFrame, as_of: date | str) -> list[date]:
    """Dates from the table's first loaded day to the day before ``as_of`` that
    have no row.  Only the distinct dates (one per loaded day) reach the driver."""
    loaded = loaded_days(slice_table)
    if not loaded:
        return []
    last = _as_date(as_of) - timedelta(days=1)
    d, out = min(loaded), []
    while d <= last:
        if d not in loaded:
            out.append(d)
        d += timedelta(days=1)
    return out


def load_days(spark: SparkSession, feed: DataFrame, messages: DataFrame, target: str, days: Sequence[date]) -> None:
    """Compute ``days`` from the logs and put them into the slice table."""
    if days:
        write_slices(spark, dimension_slices(user_daily_measures(feed, messages, days=days)), target, days)


def backfill_missing_days(
    spark: SparkSession, feed: DataFrame, messages: DataFrame, as_of: date | str, target: str
) -> DataFrame:
    """Load every day the slice table lacks, from its first loaded day to the
    day before ``as_of``, and return the rows added.  Loaded days are neither
    computed nor touched, so a second run adds nothing."""
    days = missing_days(_stored_slices(spark, target), as_of)
    load_days(spark, feed, messages, target, days)
    table = read_slice_table(spark, target)
    return table.where(F.col("event_date").isin(*days)) if days else table.limit(0)


def upsert_days(
    spark: SparkSession, feed: DataFrame, messages: DataFrame, target: str, start: date | str, end: date | str
) -> DataFrame:
    """Recompute [start, end] from the logs in the slice table at ``target`` and
    return the whole table.

    Only the partitions of the range are rewritten: rows outside it stay as
    stored, repeats included, and a day without qualifying users ends up
    without rows.  Merging the same range again changes nothing."""
    s, e = _as_date(start), _as_date(end)
    load_days(spark, feed, messages, target, [s + timedelta(days=i) for i in range((e - s).days + 1)])
    return read_slice_table(spark, target)


def days_to_maintain(slice_table: DataFrame, as_of: date | str, late_days: int = 3) -> dict[date, str]:
    """The days to load again and why: ``late`` for the ``late_days`` days before
    ``as_of``, whose log rows may have arrived since; ``missing`` from the table;
    ``repeated`` if a slice of the day is stored more than once."""
    yesterday = _as_date(as_of) - timedelta(days=1)
    twice = slice_table.groupBy("event_date", "dimension", "dimension_value").count().where("count > 1")
    reasons = {r[0]: "repeated" for r in twice.select("event_date").distinct().collect()}
    reasons |= {d: "missing" for d in missing_days(slice_table, as_of)}
    return reasons | {yesterday - timedelta(days=i): "late" for i in range(late_days)}


def maintain_slices(
    spark: SparkSession, feed: DataFrame, messages: DataFrame, as_of: date | str, target: str, log_path: str
) -> DataFrame:
    """Load the days that need it into the slice table at ``target``, in place,
    and return the whole table.  The days and reasons go to ``log_path``."""
    reasons = days_to_maintain(_stored_slices(spark, target), as_of)
    load_days(spark, feed, messages, target, sorted(reasons))
    spark.createDataFrame(sorted(reasons.items()), "event_date date, reason string").write.parquet(log_path)
    return read_slice_table(spark, target)
