"""Readers for the tables the city's lists are kept in.

A dataset folder holds one Parquet table per name, ``<folder>/<name>.parquet``:

- ``injections``: one row per loaded record of a yearly list of treated trees;
- ``injection_lines``: the physical lines of delivered CSV files not yet loaded;
- ``list_files``: one row per delivered file, with the list year it belongs to.

Reads are lazy, so the filters and column choices of each query reach the
Parquet scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INJECTIONS = "injections"
INJECTION_LINES = "injection_lines"
LIST_FILES = "list_files"

# Fields of a treatment record, in the order of the standard CSV header.
FIELD_NAMES = (
    "borough",
    "site_type",
    "civic_no",
    "street",
    "street_from",
    "street_to",
    "park",
    "species",
    "treated_on",
    "dbh_cm",
    "longitude",
    "latitude",
    "tree_id",
)

# The header line of a file whose fields come in the standard order.
STANDARD_HEADER = ",".join(FIELD_NAMES)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a dataset folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def injections(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded treatment records: source_file, line_no, list_year, the thirteen
    delivered fields as text (``tree_id`` as bigint) and loaded_at."""
    return read_table(spark, folder, INJECTIONS)


def injection_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of the pending files: source_file, line_no, line."""
    return read_table(spark, folder, INJECTION_LINES)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files: file_name, list_year, received_at."""
    return read_table(spark, folder, LIST_FILES)
