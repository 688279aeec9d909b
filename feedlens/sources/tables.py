"""Table scans with a declared-schema check.

Tables live as Parquet under a folder, one ``<name>.parquet`` per table.  A scan
compares the file schema with the declared one by name and type (nullability
is ignored, as Parquet writers differ on it) and fails before any job runs on
a table that does not match.  The check reads only the footer; the scan stays
lazy, so Catalyst still prunes columns and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import schemas


class SchemaMismatchError(ValueError):
    """A table's columns or types differ from its declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(
    actual: T.StructType, declared: T.StructType, name: str, widen_ints: bool = False
) -> None:
    """Raise SchemaMismatchError unless ``actual`` has the declared columns and types."""
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if [n for n, _ in got] != [n for n, _ in want]:
        raise SchemaMismatchError(
            f"{name}: columns {[n for n, _ in got]} differ from declared {[n for n, _ in want]}"
        )
    for (col, g), (_, w) in zip(got, want):
        ok = g == w or (
            widen_ints and {type(g), type(w)} <= {T.IntegerType, T.LongType}
        )
        if not ok:
            raise SchemaMismatchError(
                f"{name}.{col}: type {g.simpleString()} differs from declared {w.simpleString()}"
            )


def read_checked(
    spark: SparkSession, path: str, declared: T.StructType, name: str, widen_ints: bool = False
) -> DataFrame:
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, name, widen_ints)
    return df


def feed_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed log: one row per view or like."""
    return read_checked(
        spark, table_path(tables_dir, "feed_actions"), schemas.FEED_ACTIONS, "feed_actions"
    )


def message_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log: one row per message, with the sender's attributes."""
    return read_checked(
        spark,
        table_path(tables_dir, "message_actions"),
        schemas.MESSAGE_ACTIONS,
        "message_actions",
    )


def activity_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slice table as loaded so far, counts widened to bigint."""
    df = read_checked(
        spark,
        table_path(tables_dir, "activity_slices"),
        schemas.ACTIVITY_SLICES,
        "activity_slices",
        widen_ints=True,
    )
    return df.select(
        "event_date",
        "dimension",
        "dimension_value",
        *[F.col(m).cast("bigint").alias(m) for m in schemas.SLICE_MEASURES],
    )
