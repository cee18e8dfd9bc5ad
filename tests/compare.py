"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` registered as a view under its name."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def normalised_rows(rows, digits: int = 8):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def compare(spark_df, con, sql: str, rel: float = 1e-7) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame against DuckDB SQL, ignoring row order.

    Rows are sorted on values rounded to five significant digits, then matched
    pairwise with a relative tolerance, so sums taken in a different order agree.
    """
    cols, drows = duck_rows(con, sql)
    if list(cols) != list(spark_df.columns):
        return False, f"columns differ: spark={spark_df.columns} duckdb={list(cols)}"
    a = [tuple(_norm(v, 17) for v in r) for r in spark_rows(spark_df)]
    b = [tuple(_norm(v, 17) for v in r) for r in drows]
    key = lambda r: repr(tuple(_norm(v, 5) if isinstance(v, float) else v for v in r))
    a.sort(key=key)
    b.sort(key=key)
    if len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)):
        return True, f"{len(a)} rows equal"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    return False, (f"spark={len(a)} duckdb={len(b)} mismatched={len(bad)}\n"
                   f"  e.g. spark {bad[0][0] if bad else a[len(b):][:2]}\n"
                   f"       duck  {bad[0][1] if bad else b[len(a):][:2]}")
