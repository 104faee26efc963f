"""The values in the lists: profiles, misspelt streets, and a clean, typed table."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashgrove.functions.markers import NULL_MARKERS
from ashgrove.operators.aggregate import group_count
from ashgrove.operators.copies import without_copies
from ashgrove.operators.keyed import is_present
from ashgrove.operators.per_file import join_bounded
from ashgrove.plans.programme import park_name_variants_of, treatment_date
from ashgrove.sources.tables import FIELD_NAMES, injections
from ashgrove.workspace import run_dir

YEAR = "list_year"

# --- profile -------------------------------------------------------------------


def field_profile_of(records: DataFrame) -> DataFrame:
    """For every list year and delivered field: ``n`` rows, ``n_filled``, ``n_values``
    different ones, ``n_new`` of them in no earlier year, and the most frequent value
    with its rows. Every value is first counted by year, so all else is work on counts."""
    fields = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in FIELD_NAMES]))
    counts = group_count(records.select(YEAR, fields.alias("f")).select(YEAR, "f.*"), YEAR, "field", "value")
    filled = F.coalesce(F.col("value") != "", F.lit(False))
    first_year = F.min(YEAR).over(Window.partitionBy("field", "value"))
    counts = counts.withColumn("is_new", first_year == F.col(YEAR))
    top = F.min(F.when(filled, F.struct((-F.col("n")).alias("n"), "value")))
    zero = F.lit(0).cast("bigint")
    return (
        counts.groupBy(YEAR, "field")
        .agg(
            F.sum("n").alias("n"),
            F.coalesce(F.sum(F.when(filled, F.col("n"))), zero).alias("n_filled"),
            F.count_if(filled).alias("n_values"),
            F.count_if(filled & F.col("is_new")).alias("n_new"),
            top.alias("top"),
        )
        .select(YEAR, "field", "n", "n_filled", "n_values", "n_new", F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.n"), zero).alias("top_n"))
    )


def list_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """What each field of each yearly list holds, to check a new list before it is used."""
    return field_profile_of(injections(spark, folder))


LIST_FIELD_PROFILE_SQL = f"""
WITH v AS ({" UNION ALL ".join(f"SELECT list_year, '{f}' AS field, CAST({f} AS varchar) AS value FROM injections" for f in FIELD_NAMES)}),
c AS (SELECT list_year, field, value, count(*) AS n, coalesce(value <> '', false) AS filled,
             min(list_year) OVER (PARTITION BY field, value) = list_year AS is_new FROM v GROUP BY list_year, field, value)
SELECT list_year, field, CAST(sum(n) AS bigint) AS n, CAST(coalesce(sum(n) FILTER (filled), 0) AS bigint) AS n_filled,
       count(*) FILTER (filled) AS n_values, count(*) FILTER (filled AND is_new) AS n_new,
       first(value ORDER BY n DESC, value) FILTER (filled) AS top_value, coalesce(max(n) FILTER (filled), 0) AS top_n
FROM c GROUP BY list_year, field
"""

# --- street names ----------------------------------------------------------------


def likely_names(names: DataFrame) -> DataFrame:
    """For ``names`` (``name``, ``n``) with a more used neighbour: ``likely_name`` and
    ``likely_n``, the most used one.

    Neighbours are one character apart, and digits don't count as slips. Every name is
    indexed under what is left of it without one of its characters. Names that differ in a
    character meet where it is left out, and only the most used of them is kept. A name
    that lacks a character is itself what is left of the other. So no two names are
    compared that aren't neighbours.
    """
    at = F.explode(F.sequence(F.lit(1), F.char_length("name")))
    cut = names.select("name", "n", at.alias("at")).select(
        "name", "n", "at", F.substring("name", F.col("at"), F.lit(1)).alias("character"),
        F.concat(F.substring("name", F.lit(1), F.col("at") - 1), F.substring("name", F.col("at") + 1, F.char_length("name"))).alias("rest"),
    ).where(~F.col("character").rlike("[0-9]"))

    def better(n: str, name: str) -> Column:
        return F.struct((-F.col(n)).alias("n"), F.col(name).alias("name"))

    most_used = F.min(better("n", "name")).over(Window.partitionBy("at", "rest"))
    replaced = cut.select("name", "n", most_used.alias("likely"))
    shorter = names.select(F.col("name").alias("rest"), F.col("n").alias("rest_n"))
    pairs = cut.select("name", "n", "rest").join(shorter, "rest")
    added = pairs.select("name", "n", better("rest_n", "rest").alias("likely"))
    removed = pairs.select(F.col("rest").alias("name"), F.col("rest_n").alias("n"), better("n", "name").alias("likely"))
    likely = replaced.unionByName(added).unionByName(removed).where(-F.col("likely.n") > F.col("n"))
    return likely.groupBy("name", "n").agg(F.min("likely").alias("likely")).select(
        "name", "n", F.col("likely.name").alias("likely_name"), (-F.col("likely.n")).alias("likely_n")
    )


def street_name_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Street names that are probably misspelt, each with the name that was likely meant."""

    @F.pandas_udf("string")
    def folded(values: pd.Series) -> pd.Series:
        return values.map(lambda x: re.sub(" +", " ", unicodedata.normalize("NFC", x.lower())).strip(" "))

    values = injections(spark, folder).select(F.explode(F.array("street", "street_from", "street_to")).alias("value"))
    counts = group_count(values.where("value is not null"), "value")
    names = counts.groupBy(folded("value").alias("name")).agg(F.sum("n").alias("n")).where("name != ''")
    stored = run_dir(spark, "street_names")
    names.write.parquet(stored)
    return likely_names(spark.read.parquet(stored))


# --- clean lists -------------------------------------------------------------------

# A record is a line of a file that was loaded at some time; only copies agree in these.
_LOADED_LINE = ("source_file", "line_no", "loaded_at")
_NUMBERS = ("dbh_cm", "longitude", "latitude")
_CLEANED = ("source_file", "line_no", YEAR, *[f if f != "treated_on" else "treated_date" for f in FIELD_NAMES], "loaded_at")


def cleaned_records(records: DataFrame) -> DataFrame:
    """Each different record once, typed: park names merged into their most used
    spelling, ``treated_date`` and numbers read where they can be, and ``problems``, the
    fields whose text can't. Those texts stay in ``given``."""
    main = park_name_variants_of(records).select("park", "main_park")
    rows = join_bounded(without_copies(records, *_LOADED_LINE), main, ["park"], "left")
    park = F.coalesce("main_park", "park")
    known = is_present("park", NULL_MARKERS) & (F.col("main_park").isNull() | is_present("main_park", NULL_MARKERS))
    read = {"treated_on": treatment_date(F.col("treated_on"))}
    read |= {c: F.when(F.col(c).rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z"), F.col(c).cast("double")) for c in _NUMBERS}
    rows = rows.withColumns({f"read_{c}": value for c, value in read.items()})  # read once, for the values and the problems
    unread = [F.when((F.col(c) != "") & F.col(f"read_{c}").isNull(), F.struct(F.lit(c).alias("field"), F.col(c).alias("value"))) for c in read]
    typed = rows.withColumns(
        {"given": F.array_compact(F.array(*unread)), "park": F.when(known, park), "treated_date": F.col("read_treated_on"), **{c: F.col(f"read_{c}") for c in _NUMBERS}}
    )
    return typed.select(*_CLEANED, F.col("given.field").alias("problems"), "given")


def publish_clean_lists(records: DataFrame, home: str) -> DataFrame:
    """Write the clean table under ``home`` as ``records``, and every value that can't be
    read as ``review`` (``source_file``, ``line_no``, ``field``, ``value``); return the table."""
    spark = records.sparkSession
    cleaned = cleaned_records(records)
    cleaned.drop("given").write.parquet(f"{home}/records")
    cleaned.select("source_file", "line_no", F.explode("given").alias("g")).select("source_file", "line_no", "g.*").write.parquet(f"{home}/review")
    return spark.read.parquet(f"{home}/records")


def clean_yearly_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded lists as one clean, typed table, in a new place in the shared folder."""
    return publish_clean_lists(injections(spark, folder), run_dir(spark, "clean_yearly_lists"))
