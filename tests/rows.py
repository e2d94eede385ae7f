"""Row comparison helpers: DuckDB views over a snapshot and an order-free comparison of result rows."""

from __future__ import annotations

import math
from decimal import Decimal


def duck(sf_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in ("website_sessions", "website_pageviews", "web_orders", "products", "order_items", "order_item_refunds"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, cols):
    rel = con.execute(f"SELECT {', '.join(cols)} FROM ({sql}) q")
    return [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, con, sql):
    cols, got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql, cols)
    got_sorted, want_sorted = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got_sorted) == len(want_sorted), f"{len(got_sorted)} rows, reference has {len(want_sorted)}"
    for g, w in zip(got_sorted, want_sorted):
        assert g == w, f"row differs: {g} != {w} (columns {cols})"
