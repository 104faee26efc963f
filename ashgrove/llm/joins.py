"""Joining texts with what is known about some of them, and keeping columns apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashgrove.workspace import RunTables, run_dir, store

# Rows up to which the smaller side is broadcast, so that texts are not shuffled.
MAX_BROADCAST_ROWS = 1_000_000


def join_few(
    docs: DataFrame, few: DataFrame, how: str, on: str | list[str] = "doc_id", tables: RunTables | None = None, name: str = "few"
) -> DataFrame:
    """``docs`` joined with ``few``, which is computed and counted first: it is
    broadcast only up to ``MAX_BROADCAST_ROWS`` rows, beyond that Spark shuffles.
    It is kept among ``tables`` as ``name``, if they are given."""
    few = store(few, tables.path(name) if tables else run_dir(docs.sparkSession, "few"))
    return docs.join(F.broadcast(few) if few.count() <= MAX_BROADCAST_ROWS else few.hint("merge"), on, how)


# Holds the columns that an operator doesn't know, so that no name can clash with its own.
_OTHERS = "__others"


def set_aside(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with the columns ``names``, and all others in one."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    return docs.select(*names, F.struct(*others).alias(_OTHERS)) if others else docs.select(*names)


def put_back(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``rows``; those set aside before come from there."""
    others = rows.schema[_OTHERS].dataType.names if _OTHERS in rows.columns else []
    return rows.select(*[F.col(f"{_OTHERS}.`{c}`" if c in others else f"`{c}`") for c in columns])
