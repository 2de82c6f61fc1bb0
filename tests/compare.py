"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("coupon_log", "web_actions", "coupon_offers", "discount_codes")


def connect(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, t + ".parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(data_dir: str, sql: str):
    con = connect(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def normalised(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=_key)


def assert_same(spark_df, data_dir: str, sql: str):
    cols = spark_df.columns
    got = normalised(tuple(r) for r in spark_df.collect())
    want_cols, want_rows = duck(data_dir, sql)
    assert list(cols) == list(want_cols), (list(cols), list(want_cols))
    want = normalised(want_rows)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
