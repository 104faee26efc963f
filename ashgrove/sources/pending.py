"""Parse the physical lines of delivered CSV files into treatment records.

Each file's lines, in line-number order, form one CSV file in the city's
dialect (see :mod:`ashgrove.functions.csv_dialect`). Line 1 is the header,
which may carry a byte-order mark and name the fields in any order, so fields
are matched by name, never by position. Records are assembled across line
breaks inside quotes by :mod:`ashgrove.operators.line_records`; blank lines
between records give nothing, and a later copy of the header is an ordinary
record. Values are kept as delivered text: an empty field, quoted or not,
becomes null, and ``tree_id`` becomes a bigint when it is plain digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashgrove.functions.csv_dialect import clean_line, csv_fields, field_tokens, unquote
from ashgrove.operators.line_records import DEFAULT_CHUNKS_PER_GROUP, records_from_lines
from ashgrove.operators.per_file import DEFAULT_LINES_PER_CHUNK
from ashgrove.sources.tables import FIELD_NAMES

# Columns of a parsed record, in order.
RECORD_COLUMNS = ("source_file", "line_no", "list_year", *FIELD_NAMES)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``source_file`` and ``header``, the clean form of its line 1."""
    return lines.where(F.col("line_no") == 1).select(
        "source_file", clean_line(F.col("line")).alias("header")
    )


def header_layout(lines: DataFrame, list_files: DataFrame) -> DataFrame:
    """One row per file: its list year (null when the file is not listed),
    the number of header names, and the 1-based position of every known field
    name in the header (0 when absent)."""
    names = file_headers(lines).withColumn("_names", csv_fields(F.col("header")))
    years = list_files.select(F.col("file_name").alias("source_file"), "list_year")
    return names.join(years, "source_file", "left").select(
        "source_file",
        "list_year",
        F.size("_names").alias("n_header"),
        *[F.array_position("_names", F.lit(name)).cast("int").alias(f"_at_{name}") for name in FIELD_NAMES],
    )


def parsed_records(
    lines: DataFrame,
    list_files: DataFrame,
    lines_per_chunk: int = DEFAULT_LINES_PER_CHUNK,
    chunks_per_group: int = DEFAULT_CHUNKS_PER_GROUP,
) -> DataFrame:
    """Every record of every file in ``lines``: the record columns plus
    ``n_fields``, ``n_header`` and ``record`` (the record's clean lines joined
    by a line feed). Only line 1 can lose a byte-order mark: on a later line it
    belongs to the first value, and only ``record`` leaves it out."""
    layout = header_layout(lines, list_files)
    records = records_from_lines(lines, layout, lines_per_chunk, chunks_per_group)
    records = records.withColumn("_tokens", field_tokens(F.col("text")))

    def field(name: str) -> F.Column:
        at = F.col(f"_at_{name}")
        value = unquote(F.get(F.col("_tokens"), at - 1))
        return F.nullif(F.when(at > 0, value), F.lit(""))

    tree_id = field("tree_id")
    values = [field(name).alias(name) for name in FIELD_NAMES if name != "tree_id"]
    return records.select(
        "source_file",
        "line_no",
        F.col("list_year").cast("int").alias("list_year"),
        *values,
        F.when(tree_id.rlike(r"\A[0-9]+\z"), tree_id.try_cast("bigint")).alias("tree_id"),
        F.size("_tokens").alias("n_fields"),
        "n_header",
        F.regexp_replace("text", r"(\A|\n)\x{FEFF}", "$1").alias("record"),
    )
