"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("app_log", "visit_log", "db_changes", "fact_changes", "order_info", "order_detail", "payment_info", "table_process",
          "dim_user_info", "dim_base_province", "dim_sku_info", "dim_base_category3", "dim_base_trademark")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 4)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, norm_text(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def norm_text(value):
    """Map values are text; numbers compare numerically."""
    if value is None:
        return None
    try:
        return round(float(value), 4) if not value.isdigit() else int(value)
    except (ValueError, AttributeError):
        return value


def spark_rows(df):
    return [tuple(norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same(df, sql: str, base_dir: str, con=None):
    con = con or duck(base_dir)
    expected = collections.Counter(duck_rows(con, sql))
    got = collections.Counter(spark_rows(df))
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}; unexpected e.g. {list(extra)[:3]}")
    return sum(got.values())
