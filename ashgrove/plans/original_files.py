"""Answers straight from list files kept as delivered, and files unfit to load.

These files come in their own encodings, field names and field orders. Each is
decoded as its listing says, its park field is found by header name, and files
that cannot be read right are set aside with a reason instead of being counted.

A quoted field that never closes would swallow the rest of its file. Such files
are found from the lines that hold a quote; all others leave the state as it is
and are never moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashgrove.functions.csv_dialect import csv_fields, field_tokens, unquote, without_mark
from ashgrove.operators.line_records import DEFAULT_CHUNKS_PER_GROUP, quote_states, records_from_lines
from ashgrove.operators.per_file import DEFAULT_LINES_PER_CHUNK, join_bounded
from ashgrove.sources.tables import injection_lines, read_table
from ashgrove.workspace import run_dir


def unclosed_quotes_of(
    lines: DataFrame,
    lines_per_chunk: int = DEFAULT_LINES_PER_CHUNK,
    chunks_per_group: int = DEFAULT_CHUNKS_PER_GROUP,
) -> DataFrame:
    """Files that end inside a quoted field: ``source_file``, ``line_no``, where
    that field starts, and ``n_lines``, the lines from there to the file's end."""
    text = F.when(F.col("line_no") == 1, without_mark(F.col("line"))).otherwise(F.col("line"))
    states = quote_states(lines.select("source_file", "line_no", text.alias("line")), lines_per_chunk, chunks_per_group)
    opened = F.when(F.col("ends_in_quotes") & ~(F.col("in_quotes") & F.col("stays_in_field")), F.col("line_no"))
    last = states.groupBy("source_file").agg(
        F.max_by("ends_in_quotes", "line_no").alias("is_open"), F.max(opened).alias("line_no")
    )
    places = lines.select("source_file", F.col("line_no").alias("at"))
    rest = join_bounded(places, last.where("is_open").drop("is_open"), ["source_file"]).where("at >= line_no")
    return rest.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("n_lines"))


def _ascii_compatible(lines: DataFrame) -> DataFrame:
    """Delivered bytes as text in which commas and quotes are right in any of the
    encodings, and a UTF-8 byte-order mark on line 1 is dropped."""
    marked = (F.col("line_no") == 1) & F.startswith(F.hex("line"), F.lit("EFBBBF"))
    data = F.when(marked, F.substring("line", 4, 2**31 - 1)).otherwise(F.col("line"))
    return lines.select("source_file", "line_no", F.decode(data, "ISO-8859-1").alias("line"))


def unclosed_quote_files(spark: SparkSession, folder: str) -> DataFrame:
    """Pending and original files with a quote that never closes."""
    original = _ascii_compatible(read_table(spark, folder, "original_lines"))
    found = [
        unclosed_quotes_of(lines).select(F.lit(table).alias("source_table"), "source_file", "line_no", "n_lines")
        for table, lines in (("injection_lines", injection_lines(spark, folder)), ("original_lines", original))
    ]
    return found[0].unionByName(found[1])


def decoded_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``lines`` as text in the encoding that ``files`` gives (UTF-8 or
    ISO-8859-1), with ``list_year`` and ``park_field``. A line that is not valid
    in its encoding, or whose file is not listed, is null."""
    listed = files.select(F.col("file_name").alias("source_file"), "list_year", "park_field", F.upper("encoding").alias("encoding"))
    text = F.when(F.col("encoding") == "UTF-8", F.try_validate_utf8(F.col("line").cast("string"))).when(
        F.col("encoding") == "ISO-8859-1", F.decode("line", "ISO-8859-1")
    )
    return join_bounded(lines, listed, ["source_file"], "left").withColumn("line", text)


def file_checks(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file of ``lines``: ``source_file``, ``list_year``, ``park_at``
    (place of the park field, from 1) and ``reason``, null when it can be read."""
    decoded = decoded_lines(lines, files)
    names = csv_fields(without_mark(F.regexp_replace("line", r"\r\z", "")))
    park_at = F.when(F.col("line_no") == 1, F.array_position(names, F.col("park_field"))).cast("int")
    checked = decoded.groupBy("source_file").agg(
        F.max("list_year").alias("list_year"),
        F.max("encoding").alias("encoding"),
        F.max(park_at).alias("park_at"),
        F.bool_or(F.col("line").isNull()).alias("unreadable"),
    )
    unclosed = unclosed_quotes_of(_ascii_compatible(lines)).select("source_file", F.lit(True).alias("unclosed"))
    reason = (
        F.when(F.col("encoding").isNull(), "not listed")
        .when(F.col("unreadable"), "not valid in its encoding")
        .when(F.coalesce("park_at", F.lit(0)) == 0, "no park field")
        .when(F.col("unclosed"), "unclosed quote")
    )
    return checked.join(unclosed, "source_file", "left").select("source_file", "list_year", "park_at", reason.alias("reason"))


def quarantined_list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Original files that cannot be read right: ``source_file``, ``reason``."""
    checks = file_checks(read_table(spark, folder, "original_lines"), read_table(spark, folder, "original_files"))
    return checks.where("reason is not null").select("source_file", "reason")


def list_answers_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """For every list year and park: ``n`` records, ``pos`` by most records,
    whether the year before has the park too, and the year's records with a park
    and in all. ``lines`` holds bytes; ``files`` has ``file_name``,
    ``list_year``, ``encoding`` and ``park_field``."""
    spark = lines.sparkSession
    home = run_dir(spark, "list_answers")
    file_checks(lines, files).where("reason is null").drop("reason").write.parquet(f"{home}/files")
    readable = spark.read.parquet(f"{home}/files")
    text = decoded_lines(join_bounded(lines, readable.select("source_file"), ["source_file"], "left_semi"), files)
    records = records_from_lines(text.select("source_file", "line_no", "line"), readable)
    park = F.nullif(unquote(F.get(field_tokens(F.col("text")), F.col("park_at") - 1)), F.lit(""))
    counts = records.groupBy("list_year", park.alias("park")).agg(F.count(F.lit(1)).alias("n"))
    counts.write.parquet(f"{home}/counts")
    counts = spark.read.parquet(f"{home}/counts")

    parks = counts.where("park is not null")
    years = counts.groupBy("list_year").agg(
        F.sum(F.when(F.col("park").isNotNull(), F.col("n"))).alias("park_records"), F.sum("n").alias("year_records")
    )
    before = parks.select((F.col("list_year") + 1).alias("list_year"), "park", F.lit(True).alias("before"))
    by_size = Window.partitionBy("list_year").orderBy(F.desc("n"), "park")
    ranked = parks.withColumn("pos", F.row_number().over(by_size).cast("bigint"))
    return (
        ranked.join(before, ["list_year", "park"], "left")
        .join(years, "list_year")
        .select(
            "list_year", "park", "n", "pos", F.coalesce("before", F.lit(False)).alias("in_previous_year"), "park_records", "year_records"
        )
    )


def original_list_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The questions asked of the lists, answered from the files as delivered."""
    return list_answers_of(read_table(spark, folder, "original_lines"), read_table(spark, folder, "original_files"))
