"""What the users lost in a DAU drop have in common.

Only combinations of attributes with enough users before the drop can hold a
given share of it, and a combination never has more users than any of its
parts.  So single values are counted first, and combinations are built from
those values that are frequent enough."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import event_day
from feedlens.functions.joins import join_on_keys
from feedlens.operators.metrics import in_days
from feedlens.plans.workspace import materialize


def _profiles(rows: DataFrame, day: date, attributes: Sequence[str]) -> DataFrame:
    """Users on the day (``today``) and user-days before it (``before``) per set of values.

    A user with several sets of values on a date has to count once for what
    these share.  ``earlier`` therefore holds, for each of the user's sets
    before this one, which attributes are equal in both, as bits."""
    user_days = rows.select("day", "user_id", F.struct(*attributes).alias("own")).distinct()
    sets = user_days.groupBy("day", "user_id").agg(F.sort_array(F.collect_list("own")).alias("sets"))
    each = sets.select("day", "sets", F.posexplode("sets").alias("place", "own"))
    same = lambda other: sum((F.when(other[a].eqNullSafe(F.col("own")[a]), 1 << i).otherwise(0) for i, a in enumerate(attributes)), F.lit(0))
    earlier = F.array_sort(F.array_distinct(F.transform(F.slice("sets", F.lit(1), F.col("place")), same)))
    return each.select("day", "own.*", earlier.alias("earlier")).groupBy(*attributes, "earlier").agg(
        F.count_if(F.col("day") == F.lit(day)).alias("today"), F.count_if(F.col("day") != F.lit(day)).alias("before")
    )


def _combined(profiles: DataFrame, masks: Column, attributes: Sequence[str], days: int) -> DataFrame:
    """Users per combination; bit i of a mask tells whether attribute i is fixed."""
    fresh = F.filter(masks, lambda m: ~F.exists("earlier", lambda e: m.bitwiseAND(e) == m))
    rows = profiles.withColumn("mask", F.explode(fresh))
    fixed = [F.when(F.col("mask").bitwiseAND(F.lit(1 << i)) != 0, F.col(a)).alias(a) for i, a in enumerate(attributes)]
    users = rows.select("mask", *fixed, "today", "before").groupBy("mask", *attributes)
    return users.agg(F.sum("today").alias("dau_day"), (F.sum("before") / F.lit(float(days))).alias("baseline_dau")).withColumn(
        "lost", F.col("baseline_dau") - F.col("dau_day")
    )


def drop_causes(
    feed: DataFrame, day: date, baseline_start: date, baseline_end: date, attributes: Sequence[str], least_share: float = 0.1
) -> DataFrame:
    """Combinations of attribute values behind at least ``least_share`` of a DAU drop.

    Per combination: the names of the fixed ``attributes`` joined by '+', their
    values (the other columns are NULL), users on ``day``, mean daily users over
    the baseline, the users lost, their share of the whole loss, a score and its
    rank.  The score, 2 * lost / (baseline + whole loss), is 1 for a combination
    that lost all its users and nobody else did; more general combinations win
    ties.  Without a loss there are no rows.  NULL is a value like others."""
    days = (baseline_end - baseline_start).days + 1
    dated = in_days(feed, min(day, baseline_start), max(day, baseline_end)).select("user_id", event_day("time").alias("day"), *attributes)
    wanted = (F.col("day") == F.lit(day)) | F.col("day").between(F.lit(baseline_start), F.lit(baseline_end))
    profiles = materialize(_profiles(dated.where(wanted), day, attributes))
    bits = [1 << i for i in range(len(attributes))]
    single = materialize(_combined(profiles, F.array(*map(F.lit, [0, *bits])), attributes, days))
    whole = single.where("mask = 0").first()
    total = float(whole.lost) if whole else 0.0
    frequent = single.where(F.col("baseline_dau") >= least_share * total * (1 - 1e-6))
    usable = F.lit(0)
    for a, bit in zip(attributes, bits):
        values = frequent.where(F.col("mask") == bit).select(a, F.lit(bit).alias(f"bit_{bit}"))
        profiles = join_on_keys(profiles, values, [a], "left")
        usable = usable + F.coalesce(f"bit_{bit}", F.lit(0))
    profiles = profiles.withColumn("usable", usable)
    masks = F.filter(F.sequence(F.lit(1), F.lit(2 ** len(attributes) - 1)), lambda m: m.bitwiseAND(F.col("usable")) == m)
    share, score = F.col("lost") / F.lit(total or 1.0), 2 * F.col("lost") / (F.col("baseline_dau") + F.lit(total))
    found = _combined(profiles, masks, attributes, days).where(F.lit(total > 0) & (F.round(share, 9) >= least_share))
    names = F.concat_ws("+", *[F.when(F.col("mask").bitwiseAND(F.lit(b)) != 0, F.lit(a)) for a, b in zip(attributes, bits)])
    # The result is short: no more than DAU / (least_share * loss) rows for each set of names.
    rank = F.rank().over(Window.orderBy(F.round(score, 9).desc(), F.bit_count("mask")))
    return found.select(
        names.alias("attributes"), *attributes, F.col("dau_day").cast("bigint").alias("dau_day"), "baseline_dau", "lost",
        share.alias("share_of_drop"), score.alias("score"), rank.cast("int").alias("cause_rank"),
    )
