"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("product_reviews", "product_catalog", "concern_lexicon", "concern_prototypes", "text_embeddings",
          "ranker_nodes", "recommend_requests")


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(df: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, con, sql: str, digits: int = 6) -> tuple[bool, str]:
    expected = con.sql(sql).df()
    actual = spark_df.toPandas()
    if list(actual.columns) != list(expected.columns):
        return False, f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    if len(actual) != len(expected):
        return False, f"row counts differ: spark {len(actual)} vs duckdb {len(expected)}"
    a = rows_of(actual, list(actual.columns), digits)
    e = rows_of(expected, list(expected.columns), digits)
    exact_a = _sorted_exact(actual, digits)
    exact_e = _sorted_exact(expected, digits)
    for i, (x, y) in enumerate(zip(exact_a, exact_e)):
        if not all(_close(xv, yv) for xv, yv in zip(x, y)):
            diffs = [(c, xv, yv) for c, xv, yv in zip(actual.columns, x, y) if not _close(xv, yv)]
            return False, f"first differing row {i}: {diffs[:6]}"
    return True, f"{len(a)} rows equal"


def _sorted_exact(df: pd.DataFrame, digits: int) -> list[tuple]:
    """Rows with exact values, ordered by their rounded form."""
    rows = [tuple(_norm(v, 15) for v in rec) for rec in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(_norm(x, digits - 2) if isinstance(x, float) else x))
                                            for x in r))


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-12)
    return x == y
