"""Each exact job against its SQL statement of the same result, run by
DuckDB over the same Parquet tables: on the 0.01 tables and on the odd copy
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from feedlens.plans import analytics, etl, experiments, forecasts, reports, streams
from tests.compare import assert_same_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "feedlens" / "plans" / "sql"
JOBS = {p.stem: p for p in sorted(SQL_DIR.glob("*.sql"))}
MODULES = (analytics, etl, experiments, forecasts, reports, streams)
TABLES = ("feed_actions", "message_actions", "activity_slices")


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def expected(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, data_dir, name, folder):
    tables_dir = f"{data_dir}/{folder}"
    got = job(name)(spark, tables_dir).toPandas()
    want = expected(tables_dir, JOBS[name].read_text())
    assert_same_rows(got, want)
