"""Small series built inside tests."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F


def series_frame(spark, values, meter="M1", start=datetime(2024, 1, 1), step=timedelta(hours=1)):
    """A cleaned series ``meter_id, ts, power_kw, idx`` from a list of values."""
    rows = [(meter, start + i * step, float(v), i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "meter_id string, ts timestamp_ntz, power_kw double, idx long")


def multi_series(spark, series: dict):
    out = None
    for meter, values in series.items():
        df = series_frame(spark, values, meter)
        out = df if out is None else out.unionByName(df)
    return out


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def col_list(df, col, order="idx"):
    return [r[col] for r in df.orderBy(order).select(col).collect()]


__all__ = ["series_frame", "multi_series", "one", "col_list", "F"]
