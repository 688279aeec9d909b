"""Tables kept in parts, where each load of a part is a folder of its own.

A load counts once its folder is complete, and the newest complete load of a
part is its content.  Readers therefore see a load whole or not at all, a
stopped run changes nothing, and loading a part again replaces it.  One job at
a time may write to a table; folders of earlier loads stay where they are."""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _complete(spark: SparkSession, path: str) -> dict[str, str]:
    """The newest complete load of each part; a load's folder gets _SUCCESS last.

    Folders are numbered; the rest of the name keeps a load apart from one with
    the same number that was stopped."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    found: dict[str, str] = {}
    for f in files or []:
        part, load = f.getPath().toString().split("/")[-3:-1]
        found[part] = max(found.get(part, ""), load)
    return found


def parts(spark: SparkSession, path: str) -> list[str]:
    """The names of the table's parts, in order."""
    return sorted(_complete(spark, path))


def write_part(rows: DataFrame, path: str, part: str) -> None:
    """Make ``rows`` the content of ``part``.  They may be computed from its present content."""
    number = int(_complete(rows.sparkSession, path).get(part, "0").split("-")[0]) + 1
    rows.write.parquet(f"{path}/{part}/{number:08d}-{uuid4().hex[:8]}")


def read_parts(spark: SparkSession, path: str, schema: StructType | str, only: Iterable[str] | None = None) -> DataFrame:
    """All rows of the table, or of the parts named in ``only``; parts that don't exist are empty."""
    loads = _complete(spark, path)
    wanted = [f"{path}/{p}/{loads[p]}" for p in (sorted(loads) if only is None else only) if p in loads]
    return spark.read.schema(schema).parquet(*wanted) if wanted else spark.createDataFrame([], schema)
