"""Test data folders, DuckDB views over the same tables, and comparison of rows."""

from __future__ import annotations

import os

import duckdb

TABLES = ("export_lines", "export_files", "sender_aliases", "message_feed")


def data_dir(name: str) -> str:
    """Folder of one data set (sf0.001, sf0.01, sf0.1 or odd) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    return value


def same_rows(spark_rows, duck_rows) -> bool:
    a = sorted((tuple(norm(v) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(norm(v) for v in r) for r in duck_rows), key=repr)
    return a == b


def assert_same(spark_df, con, sql: str):
    got = rows_of(spark_df)
    want = con.execute(sql).fetchall()
    a = sorted((tuple(norm(v) for v in r) for r in got), key=repr)
    b = sorted((tuple(norm(v) for v in r) for r in want), key=repr)
    if a != b:
        extra = [r for r in a if r not in set(b)][:5]
        missing = [r for r in b if r not in set(a)][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; extra {extra!r}; missing {missing!r}"
        )
