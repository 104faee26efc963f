"""Read delivered CSV files from storage.

:func:`delivered_lines` turns files into the same shape as the
``injection_lines`` table, one row per physical line with its file and
line number, so freshly delivered files go through the same parser and
checks as pending ones. Large files are split across tasks as usual. The lines
are stored once, each with the split it was read from and its place there, and
shifted by the number of lines in the earlier splits of the same file. No file is
ever read by one task alone, and no second read has to split the files alike.

A file is known by its path below the folder it is read from, so files of the
same name in different folders stay apart.

:func:`read_csv` is the plain Spark CSV reader set to the city's dialect,
for a single file or files that share one header layout.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashgrove.operators.per_file import join_bounded
from ashgrove.workspace import run_dir

_PLACE = r"\A[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"  # scheme and host of an address


def common_folder(*paths: str) -> str:
    """The deepest folder that holds all ``paths``; a single path is returned as
    it is, up to the first folder that is a pattern."""
    plain = [re.sub(_PLACE, "", p).rstrip("/") for p in paths]
    plain = [os.path.abspath(p) if p == q else p for p, q in zip(plain, (p.rstrip("/") for p in paths))]
    steps = [re.split(r"/[^/]*[*?\[{]", p)[0] for p in plain]
    return os.path.commonpath(steps) if len(set(steps)) > 1 else steps[0]


def raw_lines(text: DataFrame, root: str) -> DataFrame:
    """The rows of a text read (batch or stream, split on line feeds) with
    what numbering needs: ``source_file`` (path below the folder ``root``),
    ``_block`` (start of the file split the line was read from) and ``line``."""
    # Paths come with blanks and other signs spelled as %20; a plus stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(path, _PLACE, "")
    folder = F.lit(root.rstrip("/") + "/")
    below = F.when(F.startswith(path, folder), F.substring(path, F.length(folder) + 1, F.length(path)))
    name = F.element_at(F.split(path, "/"), -1)
    return text.select(
        F.coalesce(below, name).alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """``source_file``, ``line_no`` and ``line`` from :func:`raw_lines` rows. They
    are stored in the shared folder as they are read, so every later use sees the
    same numbers."""
    spark = raw.sparkSession
    stored = run_dir(spark, "delivered_lines")
    raw.withColumn("_row", F.monotonically_increasing_id()).write.parquet(stored)
    rows = spark.read.parquet(stored)
    blocks = rows.groupBy("source_file", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first_row")
    )
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "source_file", "_block", "_first_row", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset")
    )
    numbered = join_bounded(rows, offsets, ["source_file", "_block"], "inner")
    line_no = F.col("_offset") + (F.col("_row") - F.col("_first_row")) + 1
    return numbered.select("source_file", line_no.cast("bigint").alias("line_no"), "line")


def in_encoding(line: Column, encoding: Column | str) -> Column:
    """A line read as UTF-8 but delivered in ``encoding``, as text. The line reader
    keeps the delivered bytes, whatever they are."""
    encoding = F.lit(encoding) if isinstance(encoding, str) else encoding
    return F.when(F.upper(encoding) == "ISO-8859-1", F.decode(line.cast("binary"), "ISO-8859-1")).when(
        F.upper(encoding) == "UTF-8", F.make_valid_utf8(line)
    ).otherwise(F.raise_error(F.concat(F.lit("files must be in UTF-8 or ISO-8859-1, not "), encoding)).cast("string"))


def delivered_lines(
    spark: SparkSession, *paths: str, encoding: str = "UTF-8", files: DataFrame | None = None, root: str | None = None
) -> DataFrame:
    """``source_file``, ``line_no`` (from 1) and ``line`` for every physical line of
    the files at ``paths``.

    A file is named by its path below ``root``, by default the deepest folder that
    holds all ``paths``. ``files`` may give an ``encoding`` of their own to some
    (``file_name``); the others are in ``encoding``, UTF-8 or ISO-8859-1. Lines are
    split on line feeds only, so a carriage return stays at the end of its line, as
    delivered. The line reader drops a byte-order mark at the very start of a file,
    which the record parser would drop anyway."""
    text = spark.read.option("lineSep", "\n").text(list(paths))
    lines = number_lines(raw_lines(text, root or common_folder(*paths)))
    own = F.lit(encoding)
    if files is not None and "encoding" in files.columns:
        given = files.select(F.col("file_name").alias("source_file"), F.col("encoding").alias("_encoding"))
        lines = join_bounded(lines, given.where("_encoding is not null"), ["source_file"], "left")
        own = F.coalesce("_encoding", own)
    return lines.select("source_file", "line_no", in_encoding(F.col("line"), own).alias("line"))


def read_csv(spark: SparkSession, path: str, multi_line: bool = True, encoding: str = "UTF-8") -> DataFrame:
    """A CSV file with a header, every column as text, in the city's dialect:
    double quotes, a doubled quote for a quote inside, backslash ordinary,
    quoted line breaks allowed, empty fields null. Files with a header that
    differs from the first file's are refused rather than mixed up."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("encoding", encoding)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
