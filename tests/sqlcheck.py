"""Comparison helpers: DuckDB views of the test tables and row-set equality.

The folder holding the sf0.001, sf0.01 and sf0.1 tables is read from the
TEST_DATA_DIR environment variable."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(scale: str = "sf0.01"):
    import duckdb

    con = duckdb.connect()
    folder = data_dir(scale) if not os.path.isabs(scale) else scale
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(values) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def assert_same_rows(spark_df, sql: str, scale: str = "sf0.01", float_tol: float = 1e-9):
    got = rows_of(tuple(r) for r in spark_df.collect())
    con = duck(scale)
    want = rows_of(con.execute(sql).fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=float_tol, abs_tol=float_tol), (g, w)
            else:
                assert a == b, (g, w)
