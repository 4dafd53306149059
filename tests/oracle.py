"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["ad_stats", "campaigns", "budgets", "campaign_map", "keyword_stats", "keyword_map",
          "conversion_actions", "audience_stats", "device_stats", "report_lines",
          "api_payloads", "case_notes", "regression_samples", "embeddings", "pages"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, 0, ""))
        elif isinstance(x, bool):
            out.append((1, int(x), ""))
        elif isinstance(x, int):
            out.append((1, x, ""))
        elif isinstance(x, float):
            out.append((1, float(f"{x:.9g}"), ""))
        else:
            out.append((2, 0, repr(x)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    pdf = df.toPandas()
    return list(pdf.columns), [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)]


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df, sql: str, root: str, ordered: bool = False, rel: float = 1e-9):
    """Same columns, same number of rows and the same rows (order too if asked)."""
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_duck(duck(root), sql)
    assert scols == list(dcols), (scols, dcols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    if not ordered:
        srows = sorted(srows, key=_key)
        drows = sorted(drows, key=_key)
    for i, (a, b) in enumerate(zip(srows, drows)):
        assert _close(a, b, rel=rel), f"row {i}: spark={a} duckdb={b}"
    return len(srows)
