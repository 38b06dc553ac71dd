"""Comparison of a Spark result with a DuckDB checking query over the same tables."""

from __future__ import annotations

import math
import os
from datetime import datetime
from decimal import Decimal

import duckdb

TABLES = (
    "recon_positions", "recon_corrections", "quote_requests", "rfq_events", "ledger_mutations", "reward_flows",
    "price_ticks", "asset_limits", "usdt_movements", "diff_history",
)


def data_root(scale: str) -> str:
    """The folder of one data set, below the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    # Floats sort by their first ten significant digits, so last-bit differences
    # between engines do not change the order.
    return tuple((x is None, float(f"{x:.10g}") if isinstance(x, float) else x) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def mismatches(df, con, sql: str, rel: float = 1e-9) -> list[str]:
    """Differences between the Spark frame and the checking query, as a bag of rows.

    Columns are matched by name, so the checking query may list them in any order;
    floats are compared with a relative tolerance.
    """
    cols, expected = duck_rows(con, sql)
    problems = []
    if set(cols) != set(df.columns):
        return [f"columns differ: spark {df.columns} vs expected {cols}"]
    got = spark_rows(df.select(*cols))
    if len(got) != len(expected):
        problems.append(f"row count: spark {len(got)} vs expected {len(expected)}")
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        if not all(_close(a, b, rel) for a, b in zip(g, e)):
            problems.append(f"spark {g} vs expected {e}")
            if len(problems) > 5:
                break
    return problems
