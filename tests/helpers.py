"""Shared test helpers: DuckDB comparison and small-table builders."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

from feedwatch import schemas

FEED_TABLES = ["distributor_roster", "feed_deliveries", "sla_exemptions", "landing_csv_lines",
               "outbox_payloads", "dispatch_log"]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def assert_same(df, folder: str, sql: str):
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols
    got = rows(df)
    assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])


def roster_rows(spark, records):
    """Roster rows from dicts; unspecified columns are null."""
    names = [f.name for f in schemas.ROSTER.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schemas.ROSTER)


def delivery_rows(spark, records):
    names = schemas.DELIVERY_COLUMNS
    filled = []
    for r in records:
        r = dict(r)
        if "loaded_at" not in r and r.get("file_date"):
            r["loaded_at"] = dt.datetime.combine(r["file_date"], dt.time(8, 0))
        filled.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(filled, schemas.DELIVERIES)


def exemption_rows(spark, ids):
    return spark.createDataFrame([(i, None, None, None) for i in ids], schemas.EXEMPTIONS)
