"""Checks and loading of delivered CSV files that are not loaded yet.

The pending files sit line by line in ``injection_lines``. These queries look
at the raw lines (splitting, header copies, a per-file line summary), load the
files into yearly treatment records, and split the records into well-formed
ones and malformed ones, whose field count differs from their header's.

A line's *clean form* drops a leading byte-order mark and one trailing
carriage return. Work on a file's lines never gathers a whole file in one
task: per-file values are joined through line chunks (see
:mod:`ashgrove.operators.per_file`) and records are assembled with a chunked
scan (see :mod:`ashgrove.operators.line_records`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ashgrove.functions.csv_dialect import clean_line, csv_fields, without_mark
from ashgrove.operators.line_records import DEFAULT_CHUNKS_PER_GROUP, mark_records
from ashgrove.operators.per_file import DEFAULT_LINES_PER_CHUNK, attach_per_file, join_bounded
from ashgrove.sources.delivered import delivered_lines
from ashgrove.sources.pending import RECORD_COLUMNS, file_headers, parsed_records
from ashgrove.sources.published import read_if_there
from ashgrove.sources.tables import FIELD_NAMES, STANDARD_HEADER, injection_lines, list_files
from ashgrove.workspace import location_key, stable_dir

# Schema of the yearly records table the loader writes.
RECORD_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("list_year", IntegerType()),
        *[StructField(name, LongType() if name == "tree_id" else StringType()) for name in FIELD_NAMES],
    ]
)


# --- raw lines ---------------------------------------------------------------

def csv_line_fields_of(lines: DataFrame) -> DataFrame:
    """Every line but each file's line 1 and blank lines, split on its own as
    one CSV record: ``source_file``, ``line_no``, ``fields``, ``n_fields``."""
    clean = clean_line(F.col("line"))
    split = lines.where((F.col("line_no") > 1) & (clean != F.lit(""))).select(
        "source_file", "line_no", csv_fields(clean).alias("fields")
    )
    return split.withColumn("n_fields", F.size("fields"))


def csv_line_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV fields of each physical line of the pending files."""
    return csv_line_fields_of(injection_lines(spark, folder))


def drop_header_lines_of(lines: DataFrame, lines_per_chunk: int = DEFAULT_LINES_PER_CHUNK) -> DataFrame:
    """The lines whose clean form differs from their file's clean line 1:
    line 1 and every later copy of it go; blank and malformed lines stay."""
    with_header = attach_per_file(lines, file_headers(lines), lines_per_chunk=lines_per_chunk, how="inner")
    differs = clean_line(F.col("line")) != F.col("header")
    return with_header.where((F.col("line_no") > 1) & differs).select("source_file", "line_no", "line")


def drop_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lines of the pending files without their header lines."""
    return drop_header_lines_of(injection_lines(spark, folder))


DROP_HEADER_LINES_SQL = """
WITH clean AS (
  SELECT source_file, line_no, line,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS c
  FROM injection_lines),
head AS (SELECT source_file, c AS h FROM clean WHERE line_no = 1)
SELECT l.source_file, l.line_no, l.line
FROM clean l JOIN head USING (source_file)
WHERE l.line_no > 1 AND l.c <> head.h
"""


def header_mismatch_files_of(lines: DataFrame) -> DataFrame:
    """Files whose clean header is not the standard one: ``source_file``,
    ``header`` and ``park_position``, the 0-based position of the name
    ``park`` among the comma-separated names (null when absent)."""
    headers = file_headers(lines).where(F.col("header") != F.lit(STANDARD_HEADER))
    at = F.array_position(F.split(F.col("header"), ",", -1), F.lit("park"))
    return headers.select(
        "source_file", "header", F.when(at > 0, at - 1).cast("int").alias("park_position")
    )


def header_mismatch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Pending files whose header differs from the standard field order."""
    return header_mismatch_files_of(injection_lines(spark, folder))


HEADER_MISMATCH_FILES_SQL = f"""
WITH head AS (
  SELECT source_file,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS header
  FROM injection_lines WHERE line_no = 1)
SELECT source_file, header,
       CAST(nullif(list_position(string_split(header, ','), 'park'), 0) - 1 AS INTEGER) AS park_position
FROM head WHERE header <> '{STANDARD_HEADER}'
"""


def file_line_summary_of(
    lines: DataFrame,
    lines_per_chunk: int = DEFAULT_LINES_PER_CHUNK,
    chunks_per_group: int = DEFAULT_CHUNKS_PER_GROUP,
) -> DataFrame:
    """Per file: ``physical_lines``, ``lines_less_header``, ``blank_lines``,
    ``header_lines`` (line 1 and its later copies) and ``records``, the
    number of CSV records once quoted line breaks join lines."""
    headers = file_headers(lines)
    marked = mark_records(lines, headers, lines_per_chunk, chunks_per_group)
    body = marked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(without_mark(F.col("clean")) == F.lit("")).alias("_blank"),
        F.count_if(without_mark(F.col("clean")) == F.col("header")).alias("_copies"),
        F.count_if(F.col("starts_record")).alias("_records"),
    )
    zero = F.lit(0).cast("bigint")
    physical = (F.coalesce(F.col("_lines"), zero) + 1).cast("bigint")
    return headers.join(body, "source_file", "left").select(
        "source_file",
        physical.alias("physical_lines"),
        (physical - 1).alias("lines_less_header"),
        (F.coalesce(F.col("_blank"), zero) + (F.col("header") == F.lit("")).cast("bigint")).alias("blank_lines"),
        (F.coalesce(F.col("_copies"), zero) + 1).cast("bigint").alias("header_lines"),
        F.coalesce(F.col("_records"), zero).alias("records"),
    )


def file_line_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Line-based and record-based counts of every pending file side by side."""
    return file_line_summary_of(injection_lines(spark, folder))


# --- records -----------------------------------------------------------------

def yearly_records_of(
    lines: DataFrame,
    files: DataFrame,
    lines_per_chunk: int = DEFAULT_LINES_PER_CHUNK,
    chunks_per_group: int = DEFAULT_CHUNKS_PER_GROUP,
) -> DataFrame:
    """Every CSV record of the pending files as a treatment record, fields
    matched by header name."""
    return parsed_records(lines, files, lines_per_chunk, chunks_per_group).select(*RECORD_COLUMNS)


def well_formed_records_of(
    lines: DataFrame,
    files: DataFrame,
    lines_per_chunk: int = DEFAULT_LINES_PER_CHUNK,
    chunks_per_group: int = DEFAULT_CHUNKS_PER_GROUP,
) -> DataFrame:
    """The records whose field count equals their header's. The count is a
    column of its own, so the result is the same whichever columns a reader
    keeps."""
    parsed = parsed_records(lines, files, lines_per_chunk, chunks_per_group)
    return parsed.where(F.col("n_fields") == F.col("n_header")).select(*RECORD_COLUMNS)


def well_formed_records(spark: SparkSession, folder: str) -> DataFrame:
    """The pending files' records without the malformed ones."""
    return well_formed_records_of(injection_lines(spark, folder), list_files(spark, folder))


def malformed_records_of(
    lines: DataFrame,
    files: DataFrame,
    lines_per_chunk: int = DEFAULT_LINES_PER_CHUNK,
    chunks_per_group: int = DEFAULT_CHUNKS_PER_GROUP,
) -> DataFrame:
    """The records whose field count differs from their header's, for review:
    ``source_file``, ``line_no``, ``n_fields``, ``n_header`` and ``record``."""
    parsed = parsed_records(lines, files, lines_per_chunk, chunks_per_group)
    return parsed.where(F.col("n_fields") != F.col("n_header")).select(
        "source_file", "line_no", "n_fields", "n_header", "record"
    )


def malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """The pending files' malformed records."""
    return malformed_records_of(injection_lines(spark, folder), list_files(spark, folder))


def load_pending(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    table: str,
    lines_per_chunk: int = DEFAULT_LINES_PER_CHUNK,
    chunks_per_group: int = DEFAULT_CHUNKS_PER_GROUP,
) -> DataFrame:
    """Append the records of every file in ``lines`` that ``table`` does not
    hold yet, partitioned by list year, and return the table.

    Each load writes a folder of its own. Its files enter the table's ledger
    last, in one small file; only loads in the ledger are read, so a run stopped
    part way adds nothing and the next run loads those files again. A file
    holding only its header adds no rows.
    """
    pending = lines
    ledger = read_if_there(spark, f"{table}/ledger", LEDGER_SCHEMA)
    if ledger is not None:
        pending = join_bounded(lines, ledger.select("source_file").distinct(), ["source_file"], "left_anti")
    load_id = f"load-{uuid.uuid4().hex}"
    records = yearly_records_of(pending, files, lines_per_chunk, chunks_per_group)
    records.write.partitionBy("list_year").parquet(f"{table}/records/load_id={load_id}")
    taken = pending.select("source_file").distinct().withColumn("load_id", F.lit(load_id))
    taken.coalesce(1).write.mode("append").parquet(f"{table}/ledger")
    return yearly_table(spark, table)


# The files each finished load has read.
LEDGER_SCHEMA = "source_file string, load_id string"


def yearly_table(spark: SparkSession, table: str) -> DataFrame:
    """The yearly records table, columns in record order; a filter on
    ``list_year`` reads only that year's partitions."""
    finished = read_if_there(spark, f"{table}/ledger", LEDGER_SCHEMA)
    if finished is None:
        return spark.createDataFrame([], RECORD_SCHEMA).select(*RECORD_COLUMNS)
    schema = StructType([*RECORD_SCHEMA.fields, StructField("load_id", StringType())])
    records = spark.read.schema(schema).parquet(f"{table}/records")
    return records.join(finished.select("load_id").distinct(), "load_id", "left_semi").select(*RECORD_COLUMNS)


# Schema of a file listing: the list year of every delivered file.
LISTING_SCHEMA = "file_name string, list_year int, received_at timestamp_ntz"


def records_from_files(
    spark: SparkSession,
    *paths: str,
    files: DataFrame | None = None,
    encoding: str = "UTF-8",
    well_formed_only: bool = False,
    lines_per_chunk: int = DEFAULT_LINES_PER_CHUNK,
    chunks_per_group: int = DEFAULT_CHUNKS_PER_GROUP,
) -> DataFrame:
    """Treatment records straight from delivered CSV files in storage, fields
    matched by header name. ``files`` lists the files' list years (as in
    ``list_files``) by their paths below the folder read; without it ``list_year``
    is null. Files are in ``encoding``, unless ``files`` gives them one. With
    ``well_formed_only`` records whose field count differs from their
    header's are left out."""
    lines = delivered_lines(spark, *paths, encoding=encoding, files=files)
    listing = files if files is not None else spark.createDataFrame([], LISTING_SCHEMA)
    parse = well_formed_records_of if well_formed_only else yearly_records_of
    return parse(lines, listing, lines_per_chunk, chunks_per_group)


def yearly_list_ingest(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load the pending files of a dataset folder into the yearly records
    table and return its rows. Without ``table``, the table lives in the
    session's shared folder, at a place fixed by the dataset folder, so a
    rerun finds what an earlier run loaded."""
    target = table or stable_dir(spark, "yearly_records", location_key(folder))
    return load_pending(spark, injection_lines(spark, folder), list_files(spark, folder), target)
