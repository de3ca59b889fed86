"""Comparing a Spark result with a DuckDB statement of the same report."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest
from pyspark.sql import DataFrame

TABLES = ["tuning", "person_viewing", "hierarchy", "series", "networks", "platform_audience", "platform_map",
          "tuning_restatements", "dayparts"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    return ("v", v)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v))) for v in row)


def _close(a, b, rel=1e-7) -> bool:
    """Equal, up to double rounding noise.

    Sums of doubles depend on the order of addition, which differs between
    engines; a value on a rounding boundary can then round either way. Floats
    compare with a relative tolerance, decimals within one unit of the last
    place plus that tolerance.
    """
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        da, db = decimal.Decimal(str(a)), decimal.Decimal(str(b))
        ulp = decimal.Decimal(1).scaleb(min(da.as_tuple().exponent, db.as_tuple().exponent))
        return abs(da - db) <= ulp + decimal.Decimal(rel) * abs(db)
    return a == b


def rows_equal(got: list[tuple], want: list[tuple], ordered: bool = False) -> tuple[bool, str]:
    if len(got) != len(want):
        return False, f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w)):
            return False, f"row {i}: got {g}, expected {w}"
    return True, ""


def assert_matches(df: DataFrame, data_dir: str, sql: str, ordered: bool = False) -> None:
    got = [tuple(r) for r in df.collect()]
    want = duck(data_dir, sql)
    ok, why = rows_equal(got, want, ordered)
    assert ok, why
