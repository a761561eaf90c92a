"""Compare Spark results with DuckDB SQL over the same tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("sensor_messages", "reading_submissions", "sensor_catalog")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (1, v) for v in row)


def rows_of(rows, cols) -> list:
    return sorted((tuple(norm(r[c]) for c in cols) for r in rows), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got: list, expected: list) -> bool:
    return len(got) == len(expected) and all(
        len(g) == len(e) and all(_close(x, y) for x, y in zip(g, e)) for g, e in zip(got, expected)
    )


def spark_rows(df) -> list:
    return rows_of([r.asDict() for r in df.collect()], df.columns)


def sql_rows(con, sql: str, cols) -> list:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return rows_of([dict(zip(names, r)) for r in res.fetchall()], cols)


def assert_same(df, con, sql: str) -> None:
    """The DataFrame and the SQL result hold the same rows, floats equal to 1e-9 relative."""
    got = spark_rows(df)
    expected = sql_rows(con, sql, df.columns)
    if same_rows(got, expected):
        return
    g, e = Counter(got), Counter(expected)
    raise AssertionError(
        f"{len(got)} vs {len(expected)} rows; only in Spark: {list((g - e).items())[:5]}; "
        f"only in SQL: {list((e - g).items())[:5]}"
    )


def assert_same_frames(left, right) -> None:
    """Two DataFrames hold the same rows (by the left one's columns), floats equal to 1e-9 relative."""
    cols = left.columns
    got = rows_of([r.asDict() for r in left.collect()], cols)
    expected = rows_of([r.asDict() for r in right.select(*cols).collect()], cols)
    assert same_rows(got, expected), f"{len(got)} vs {len(expected)} rows differ"
