"""Ordered text reports of result rows.

A report is the rows' text lines in position order, each ending in a line
feed, with no header and no quoting. Two forms are offered:

- :func:`text_report`, the whole report as one string in a one-row
  DataFrame, for results small enough to read as a single text;
- :func:`write_text_report`, a folder of UTF-8 text files written by many
  tasks at once, whose files in name order, lines in order, are the report.
  This is the form for results of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ashgrove.functions.text import format_line


def report_lines(df: DataFrame, *columns: str, pos: str = "pos") -> DataFrame:
    """``line`` (the columns joined by commas, unquoted) and ``pos``."""
    return df.select(format_line(*columns).alias("line"), F.col(pos).cast("bigint").alias("pos"))


def text_report(df: DataFrame, line: Column | str, *order: str) -> DataFrame:
    """One row, ``report``: every line in ``order``, each followed by a line
    feed. No rows give the empty string."""
    line_col = F.col(line) if isinstance(line, str) else line
    ordered = ", ".join(f"`{c}`" for c in order)
    with_nl = df.select(F.concat(line_col, F.lit("\n")).alias("_line"), *order)
    folded = F.expr(f"listagg(_line, '') WITHIN GROUP (ORDER BY {ordered})")
    return with_nl.agg(F.coalesce(folded, F.lit("")).alias("report"))


def write_text_report(lines: DataFrame, path: str, pos: str = "pos") -> None:
    """Write ``line`` in ``pos`` order as UTF-8 text files under ``path``.

    The range sort gives each task a contiguous run of positions, and Spark
    names part files by task index, so file-name order is position order.
    """
    lines.orderBy(pos).select("line").write.mode("errorifexists").text(path)

