"""Compare a Spark DataFrame with DuckDB SQL over the same stored tables."""

from datetime import datetime, timezone

import duckdb

TABLES = ("ad_impressions", "ad_clicks", "hit_records", "text_lines")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def value(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.astimezone(timezone.utc)
        return (v - EPOCH).days * 86_400_000_000 + (v - EPOCH).seconds * 1_000_000 + (v - EPOCH).microseconds
    if isinstance(v, dict):
        return tuple(value(v[k]) for k in sorted(v))
    if hasattr(v, "asDict"):
        return value(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(value(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows(records):
    return sorted((tuple(value(x) for x in r) for r in records), key=repr)


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return rows(con.sql(sql).fetchall())


def spark_rows(df):
    return rows(df.collect())
