"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

import datetime
import decimal
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["order_line_items", "product_categories", "stock_metrics", "product_pages", "level_pages",
          "stock_log_lines", "forecast_vintages"]


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime.combine(v, datetime.time())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def diff(spark_df, sql: str, data_dir: str):
    """Rows only in Spark and rows only in SQL (as multisets); both empty when equal."""
    cols = spark_df.columns
    left = Counter(tuple(_norm(x) for x in r) for r in spark_df.collect())
    q = run_sql(sql, data_dir)
    right = Counter(
        tuple(_norm(None if (not isinstance(x, (list, str)) and pd.isna(x)) else x) for x in rec)
        for rec in q[cols].itertuples(index=False)
    )
    return list((left - right).elements()), list((right - left).elements())
