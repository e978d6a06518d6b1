"""Every query that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from panelbrew.plans import audit, features, ingest, model, profile, stats, streams
from panelbrew.sources.schemas import STAGING_TABLES
from tests.frames import assert_same_rows, spark_rows

SQL_DIR = Path(__file__).resolve().parent.parent / "panelbrew" / "sql"
MODULES = (features, audit, stats, profile, ingest, streams, model)


def query_function(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def duckdb_result(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in STAGING_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base_dir}/{table}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


@pytest.mark.parametrize("sql_file", sorted(SQL_DIR.glob("*.sql")), ids=lambda p: p.stem)
def test_query_matches_reference_sql(spark, sf001, sql_file):
    columns, actual = spark_rows(query_function(sql_file.stem)(spark, sf001))
    expected_columns, expected = duckdb_result(sf001, sql_file.read_text())
    assert_same_rows(columns, actual, expected_columns, expected)


@pytest.mark.parametrize("sql_file", sorted(SQL_DIR.glob("*.sql")), ids=lambda p: p.stem)
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, sql_file):
    columns, actual = spark_rows(query_function(sql_file.stem)(spark, odd_dir))
    expected_columns, expected = duckdb_result(odd_dir, sql_file.read_text())
    assert_same_rows(columns, actual, expected_columns, expected)
