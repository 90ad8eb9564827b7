"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import math

import duckdb

TABLES = ["text_lines", "traffic_log", "order_feed", "product_feed", "lookup_feed", "order_entries", "file_store",
          "file_store_later"]


def _norm(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "isoformat"):
        value = value.replace(tzinfo=None) if getattr(value, "tzinfo", None) else value
        return value.isoformat()
    return value


def rows_of(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def duckdb_rows(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall())


def spark_rows(df):
    return df.columns, rows_of(tuple(r) for r in df.collect())
