"""Queries with an expected-result SQL statement, compared row for row with DuckDB over the same files."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from flowwarden.plans import alerts


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW alerts AS SELECT * FROM read_parquet('{data_dir}/alerts.parquet/**/*.parquet')"
                if os.path.isdir(f"{data_dir}/alerts.parquet")
                else f"CREATE VIEW alerts AS SELECT * FROM read_parquet('{data_dir}/alerts.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _compare(spark_rows, duck_rows, duck_cols):
    got = sorted((tuple(_norm(r[c]) for c in duck_cols) for r in spark_rows), key=repr)
    want = sorted((tuple(_norm(v) for v in row) for row in duck_rows), key=repr)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [("current_alerts", alerts.CURRENT_ALERTS_SQL),
                                      ("alert_volume", alerts.ALERT_VOLUME_SQL),
                                      ("alert_storms", alerts.ALERT_STORMS_SQL),
                                      ("storm_summary", alerts.STORM_SUMMARY_SQL)])
def test_query_matches_expected_sql(spark, tables_root, folder, name, sql):
    data_dir = os.path.join(tables_root, folder)
    if not os.path.exists(os.path.join(data_dir, "alerts.parquet")):
        pytest.skip(f"no alerts table in {folder}")
    duck_rows, cols = _duck(data_dir, sql)
    spark_rows = getattr(alerts, name)(spark, data_dir).collect()
    _compare(spark_rows, duck_rows, cols)
