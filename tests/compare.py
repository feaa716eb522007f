"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ["invoice_lines", "export_files", "stock_codes"]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of a folder registered as views."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return f
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return float(a) == float(b)
    return a == b


def rows_equal(spark_rows, duck_rows, columns) -> tuple[bool, str]:
    """True when both sides hold the same rows (any order), doubles within 1e-9."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b):
            return False, f"column counts differ: {len(a)} vs {len(b)}"
        for name, x, y in zip(columns, a, b):
            if not _close(x, y):
                return False, f"row {i} column {name}: spark {x!r} duckdb {y!r}\n  spark {a}\n  duckdb {b}"
    return True, ""


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """Run both sides and compare; column names must match too."""
    spark_rows = [tuple(r) for r in spark_df.collect()]
    cur = con.execute(sql)
    duck_cols = [d[0] for d in cur.description]
    duck_rows = cur.fetchall()
    if [c for c in spark_df.columns] != duck_cols:
        return False, f"columns differ: spark {spark_df.columns} duckdb {duck_cols}"
    return rows_equal(spark_rows, duck_rows, duck_cols)
