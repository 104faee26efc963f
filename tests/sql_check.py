"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("injections", "injection_lines", "list_files", "doses", "product_lots")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [_plain(r) for r in cur.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [_plain(tuple(r)) for r in df.collect()]


def _plain(row) -> tuple:
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def assert_same_rows(df: DataFrame, folder: str, sql: str) -> None:
    """Same column names and the same multiset of rows, in any order."""
    names, got = spark_rows(df)
    want_names, want = duckdb_rows(folder, sql)
    assert names == want_names
    diff_missing = Counter(want) - Counter(got)
    diff_extra = Counter(got) - Counter(want)
    assert not diff_missing and not diff_extra, (
        f"missing {list(diff_missing.items())[:5]} extra {list(diff_extra.items())[:5]}"
    )
