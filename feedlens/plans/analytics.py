"""Jobs over the feed and message logs: daily metrics, audience, retention,
profiles and the activity overlap of the two services."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import activity, audience, churn, cohort_activity, ctr_drivers, drop_causes, metrics, retention, usage
from feedlens.sources import feed_actions, message_actions

AS_OF = date(2025, 5, 4)


def feed_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day over the whole feed log: DAU, views, likes and CTR."""
    return metrics.feed_daily(feed_actions(spark, tables_dir))


def messenger_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day over the whole message log: senders, messages and messages per sender."""
    return metrics.messenger_daily(message_actions(spark, tables_dir))


def events_per_user_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: mean feed events per active user."""
    return metrics.events_per_user(feed_actions(spark, tables_dir))


def metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five daily feed series in long form."""
    return metrics.metric_series(feed_actions(spark, tables_dir))


def segment_metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five daily feed series per (country, os) segment, in long form."""
    return metrics.metric_series(feed_actions(spark, tables_dir), by=["country", "os"])


def daily_segment_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and (country, os, source): feed and messenger KPIs."""
    return metrics.daily_segment_kpis(feed_actions(spark, tables_dir), message_actions(spark, tables_dir))


def post_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post: views, likes, CTR, reach, likers and first_seen."""
    return metrics.post_engagement(feed_actions(spark, tables_dir))


def top_posts_by_likes(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most liked posts with views, CTR and reach."""
    return metrics.top_posts(metrics.post_engagement(feed_actions(spark, tables_dir)), k)


def intraday_feed_windows(spark: SparkSession, tables_dir: str, width_minutes: int = 15) -> DataFrame:
    """Feed metrics per 15-minute window over the stored log."""
    return metrics.intraday_windows(feed_actions(spark, tables_dir), width_minutes)


def user_latest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per acting user with their latest attributes."""
    return activity.user_latest_profiles(feed_actions(spark, tables_dir), message_actions(spark, tables_dir))


def user_day_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, day and stored attributes: feed actions and messages sent."""
    return activity.user_day_activity(feed_actions(spark, tables_dir), message_actions(spark, tables_dir))


def single_service_users(
    spark: SparkSession,
    tables_dir: str,
    start: date = date(2025, 3, 3),
    end: date = AS_OF,
    day: date = AS_OF,
) -> DataFrame:
    """Feed-only and messenger-only users in the any_day, lifetime and day scopes."""
    return activity.single_service_users(
        feed_actions(spark, tables_dir), message_actions(spark, tables_dir), start, end, day
    )


def cross_service_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: users of both services and their activity."""
    return activity.cross_service_daily(feed_actions(spark, tables_dir), message_actions(spark, tables_dir))


def message_graph_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: out- and in-degree of the message graph and message counts."""
    return activity.message_graph_degrees(message_actions(spark, tables_dir))


def weekly_audience_flow(spark: SparkSession, tables_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Per Monday week: retained, new and (negative) gone users."""
    return audience.weekly_audience(feed_actions(spark, tables_dir), as_of)


def weekly_audience_wide(spark: SparkSession, tables_dir: str, as_of: date = AS_OF) -> DataFrame:
    """The weekly audience flow, one row per week."""
    return audience.weekly_audience_wide(audience.weekly_audience(feed_actions(spark, tables_dir), as_of))


def weekly_audience_approx(spark: SparkSession, tables_dir: str, as_of: date = AS_OF) -> DataFrame:
    """The weekly audience flow with estimated distinct counts."""
    return audience.weekly_audience_approx(feed_actions(spark, tables_dir), as_of)


def weekly_lifecycle(spark: SparkSession, tables_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Per week: new, retained, resurrected and gone users."""
    return audience.weekly_lifecycle(feed_actions(spark, tables_dir), as_of)


def active_users_by_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly users of the feed, the messenger and either."""
    return audience.active_users_by_grain(feed_actions(spark, tables_dir), message_actions(spark, tables_dir))


def active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated daily, weekly and monthly active users."""
    return audience.active_users_approx(feed_actions(spark, tables_dir), message_actions(spark, tables_dir))


def audience_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and share per value of each latest profile attribute."""
    profiles = activity.user_latest_profiles(feed_actions(spark, tables_dir), message_actions(spark, tables_dir))
    return audience.audience_breakdown(profiles)


def cohort_retention(spark: SparkSession, tables_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Daily cohort retention by traffic source."""
    return retention.cohort_retention(feed_actions(spark, tables_dir), as_of)


def campaign_retention(
    spark: SparkSession,
    tables_dir: str,
    campaign_day: date = date(2025, 3, 17),
    as_of: date = AS_OF,
    source: str = "ads",
) -> DataFrame:
    """Retention of the ads campaign cohort beside the pooled other cohorts."""
    return retention.campaign_retention(feed_actions(spark, tables_dir), campaign_day, as_of, source)


def new_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and source: new and active users."""
    return retention.new_users_daily(feed_actions(spark, tables_dir))


def dau_drop_segments(
    spark: SparkSession,
    tables_dir: str,
    day: date = date(2025, 4, 21),
    baseline_start: date = date(2025, 4, 14),
    baseline_end: date = date(2025, 4, 20),
) -> DataFrame:
    """Segments behind a DAU drop against a seven-day baseline."""
    return retention.dau_drop_segments(feed_actions(spark, tables_dir), day, baseline_start, baseline_end)


def dau_drop_causes(
    spark: SparkSession,
    tables_dir: str,
    day: date = date(2025, 4, 21),
    baseline_start: date = date(2025, 4, 14),
    baseline_end: date = date(2025, 4, 20),
) -> DataFrame:
    """Combinations of attributes that the users lost in a DAU drop have in common."""
    attributes = ["gender", "age", "country", "city", "os", "source", "exp_group"]
    return drop_causes.drop_causes(feed_actions(spark, tables_dir), day, baseline_start, baseline_end, attributes)


def ctr_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's CTR change against a week earlier, split by segment into mix and rate."""
    return ctr_drivers.ctr_change_drivers(feed_actions(spark, tables_dir))


def churn_risk_scores(
    spark: SparkSession, tables_dir: str, weeks: tuple[date, ...] = (date(2025, 4, 21), date(2025, 4, 28)), last_day: date = AS_OF
) -> DataFrame:
    """Per user of the last two weeks: the probability of no activity in the next one."""
    return churn.churn_risk(feed_actions(spark, tables_dir), message_actions(spark, tables_dir), weeks, last_day)


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: DAU, trailing 7-day and 30-day active users, DAU / MAU."""
    return audience.rolling_active_users(feed_actions(spark, tables_dir))


def source_retention_comparison(spark: SparkSession, tables_dir: str, as_of: date = AS_OF, cohort_days: int = 20) -> DataFrame:
    """Ads against organic retention over the cohorts of the last 20 days."""
    return retention.source_retention_comparison(feed_actions(spark, tables_dir), as_of, cohort_days)


def audience_by_acquisition_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: how much of its views and likes came from users who joined in each earlier week."""
    return cohort_activity.activity_by_first_week(feed_actions(spark, tables_dir))


def app_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sessions over both services, split at pauses over 30 minutes."""
    return usage.app_sessions(feed_actions(spark, tables_dir), message_actions(spark, tables_dir))


def messenger_adoption(spark: SparkSession, tables_dir: str, last_week: date = date(2025, 4, 28)) -> DataFrame:
    """Per week of first feed activity: the share who have sent a message by each later week."""
    return usage.messenger_adoption(feed_actions(spark, tables_dir), message_actions(spark, tables_dir), last_week)


def intraday_alerts(spark: SparkSession, tables_dir: str, start: date = date(2025, 3, 10), end: date = date(2025, 5, 4)) -> DataFrame:
    """Quarter-hours with metrics far outside their range over the week before."""
    return usage.intraday_alerts(feed_actions(spark, tables_dir), message_actions(spark, tables_dir), start, end)
