"""Compare Spark results with DuckDB's over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from rosterlens.model import ROSTER_TABLES, Roster, table_path

DATA_ROOT = os.environ["TEST_DATA_DIR"]
ALL_TABLES = ROSTER_TABLES + ("staff_updates", "shift_corrections")


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ALL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    return con


_DUCKS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    if root not in _DUCKS:
        _DUCKS[root] = duck_for(root)
    return _DUCKS[root]


def roster(spark, root: str) -> Roster:
    return Roster.load(spark, root)


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, places)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def sorted_rows(rows):
    """Rows in a fixed order that tolerates NULLs."""
    return sorted(rows, key=_sort_key)


def spark_rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(root: str, sql: str):
    return [tuple(norm(v) for v in r) for r in duck(root).execute(sql).fetchall()]


def assert_same_rows(df, root: str, sql: str, ordered: bool = False):
    """The Spark result equals the DuckDB result as a multiset (or a list)."""
    got = spark_rows(df)
    want = duck_rows(root, sql)
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
