"""Run reference SQL in DuckDB and compare it with a Spark result as a multiset."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, Decimal):
        return ("n", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", "nan")
        return ("n", str(Decimal(repr(round(v, 6))).normalize()) if v != 0 else "0")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, norm(x)) for k, x in v.items())))
    return ("s", v)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(norm(x) for x in r) for r in res.fetchall()]


def assert_same(df, con, sql: str, columns: list[str] | None = None) -> None:
    cols, expected = rows_of_duck(con, sql)
    got = rows_of_spark(df)
    assert df.columns == cols, (df.columns, cols)
    if columns:
        assert df.columns == columns
    exp_sorted = sorted(expected, key=repr)
    got_sorted = sorted(got, key=repr)
    if exp_sorted != got_sorted:
        missing = [r for r in exp_sorted if r not in got_sorted][:5]
        extra = [r for r in got_sorted if r not in exp_sorted][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(expected)}\nmissing={missing}\nextra={extra}"
        )
