"""Rows of DuckDB statements and of DataFrames in one comparable form."""

from __future__ import annotations

import os


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    import glob

    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def normalise(rows) -> list[tuple]:
    import datetime as dt

    def norm(v):
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
