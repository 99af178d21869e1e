"""Row-multiset comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
from collections import Counter

import duckdb

LANDED = ["catalog_entries", "search_responses", "property_responses", "payload_responses",
          "ledger_lines", "harvest_runs", "chem_elements", "rerun_payload_responses"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("md5", hashlib.md5(bytes(v)).hexdigest())
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    cols = rel.columns
    order = [cols.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in order) for r in rel.fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    extra = list((spark_rows - duck_rows).elements())[:limit]
    missing = list((duck_rows - spark_rows).elements())[:limit]
    return f"only in spark {extra}; only in reference {missing}"
