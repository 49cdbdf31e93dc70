"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["minute_readings", "interval_readings", "anomaly_labels", "room_requests", "power_probes", "text_dumps"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return value.item()
        except (ValueError, AttributeError):
            return value
    return value


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, keys: list[str] | None = None, rel: float = 1e-6, abs_tol: float = 1e-9):
    """Rows of ``spark_df`` equal the rows of ``sql`` (same columns, order-insensitive)."""
    got = spark_df.toPandas()
    want = duckdb_frame(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    sort_cols = keys or cols

    def rows(frame):
        recs = [tuple(_norm(v) for v in rec) for rec in frame[cols].itertuples(index=False, name=None)]
        idx = [cols.index(c) for c in sort_cols]
        return sorted(recs, key=lambda r: tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in (r[i] for i in idx)))

    for g, w in zip(rows(got), rows(want)):
        for name, a, b in zip(cols, g, w):
            assert _close(a, b, rel, abs_tol), (name, g, w)
