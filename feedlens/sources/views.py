"""SQL access to the logs: schema-checked temp views and parameterised queries.

Analysts who prefer SQL register the tables once and pass table names and
dates as named parameters (``IDENTIFIER(:table)``, ``:start``), never by
formatting text; Catalyst plans these exactly like the DataFrame operators.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.tables import activity_slices, feed_actions, message_actions


def register_views(spark: SparkSession, tables_dir: str, prefix: str = "") -> list[str]:
    """Create temp views ``<prefix>feed_actions``, ``<prefix>message_actions``
    and ``<prefix>activity_slices`` over the checked tables; returns their names."""
    names = []
    for name, reader in (("feed_actions", feed_actions), ("message_actions", message_actions), ("activity_slices", activity_slices)):
        view = f"{prefix}{name}"
        reader(spark, tables_dir).createOrReplaceTempView(view)
        names.append(view)
    return names


EXPERIMENT_UNITS_SQL = """
SELECT exp_group, user_id,
       count_if(action = 'like') AS likes,
       count_if(action = 'view') AS views,
       try_divide(CAST(count_if(action = 'like') AS DOUBLE), count_if(action = 'view')) AS ctr
FROM IDENTIFIER(:feed_table)
WHERE time >= CAST(:start AS TIMESTAMP_NTZ)
  AND time < CAST(date_add(:end, 1) AS TIMESTAMP_NTZ)
  AND array_contains(:arms, exp_group)
GROUP BY exp_group, user_id
"""


def experiment_units_sql(
    spark: SparkSession, feed_table: str, start: date | str, end: date | str, arms: list[int]
) -> DataFrame:
    """Per arm and user: likes, views and CTR over [start, end], from a named
    feed table through a parameterised statement."""
    return spark.sql(
        EXPERIMENT_UNITS_SQL,
        args={
            "feed_table": feed_table,
            "start": start if isinstance(start, date) else date.fromisoformat(str(start)),
            "end": end if isinstance(end, date) else date.fromisoformat(str(end)),
            "arms": F.array(*[F.lit(int(a)) for a in arms]),
        },
    )


SPLIT_UNITS_SQL = """
SELECT exp_group, user_id, max(gender) AS gender, max(os) AS os, max(source) AS source, max(country) AS country
FROM (SELECT DISTINCT exp_group, user_id, gender, os, source, country
      FROM IDENTIFIER(:database || '.feed_actions')
      WHERE time >= CAST(:start AS TIMESTAMP_NTZ)
        AND time < CAST(date_add(:end, 1) AS TIMESTAMP_NTZ)
        AND array_contains(:arms, exp_group))
GROUP BY exp_group, user_id
"""


def split_units_sql(spark: SparkSession, database: str, start: date, end: date, arms: list[int]) -> DataFrame:
    """Per arm and user over [start, end]: each attribute's largest value, from
    the feed table of a database."""
    arm_list = F.array(*[F.lit(a) for a in arms])
    return spark.sql(SPLIT_UNITS_SQL, args={"database": database, "start": start, "end": end, "arms": arm_list})
