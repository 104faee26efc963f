"""Checks a data team runs on the loaded lists.

- :func:`late_files`: deliveries that arrived well after their list year;
- :func:`repeated_records`: rows loaded more than once, identical in every column;
- :func:`tree_treatment_history`: the list years each tree was treated in;
- :func:`species_counts_by_year`: treated trees per species code and year;
- :func:`retreatment_intervals`: years between consecutive treatments of a tree;
- :func:`borough_park_coverage`: the share of each borough's trees standing in a park.

All are aggregations with a partial step before the shuffle, so a file, a
tree or a group of copies holding a large share of the rows collapses to one
row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashgrove.operators.aggregate import distinct_values, group_count
from ashgrove.operators.copies import split_copies
from ashgrove.operators.keyed import is_keyed
from ashgrove.sources.tables import injections, list_files

YEAR = "list_year"


def late_files_of(files: DataFrame, records: DataFrame) -> DataFrame:
    """Files received in or after the second calendar year following their
    list year (a list is normally delivered the year after): ``file_name``,
    ``list_year``, ``received_at``, ``years_after`` (calendar year of receipt
    minus list year) and ``records``, the rows loaded from the file."""
    loaded = records.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("records"))
    years_after = (F.year("received_at") - F.col(YEAR)).cast("int")
    late = files.where(years_after >= 2).select("file_name", YEAR, "received_at", years_after.alias("years_after"))
    return late.join(loaded, "file_name", "left").select(
        "file_name", YEAR, "received_at", "years_after", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries received two or more calendar years after their list year."""
    return late_files_of(list_files(spark, folder), injections(spark, folder))


LATE_FILES_SQL = """
SELECT f.file_name, f.list_year, f.received_at,
       CAST(year(f.received_at) - f.list_year AS INTEGER) AS years_after,
       coalesce(r.records, 0) AS records
FROM list_files f
LEFT JOIN (SELECT source_file, count(*) AS records FROM injections GROUP BY source_file) r
  ON r.source_file = f.file_name
WHERE year(f.received_at) - f.list_year >= 2
"""


def repeated_records_of(records: DataFrame) -> DataFrame:
    """Every distinct row that occurs more than once, identical in every
    column, with ``copies``, the number of times it occurs. Only rows that may have
    copies are compared in full (:mod:`ashgrove.operators.copies`)."""
    _, candidates = split_copies(records)
    return group_count(candidates, *records.columns, name="copies").where(F.col("copies") > 1)


def repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded rows that appear more than once."""
    return repeated_records_of(injections(spark, folder))


REPEATED_RECORDS_SQL = """
SELECT *, count(*) AS copies FROM injections GROUP BY ALL HAVING count(*) > 1
"""


def tree_treatment_history_of(records: DataFrame) -> DataFrame:
    """Per ``tree_id`` (null ids left out): ``records``, ``n_years``,
    ``first_year``, ``last_year`` and ``years``, its distinct list years in
    ascending order."""
    trees = records.where(F.col("tree_id").isNotNull())
    # The set of years is small (one entry per list year), so one partial
    # aggregate gives it; its size and ends give the other columns.
    history = trees.groupBy("tree_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set(YEAR)).alias("years"),
    )
    return history.select(
        "tree_id",
        "records",
        F.size("years").cast("bigint").alias("n_years"),
        F.element_at("years", 1).alias("first_year"),
        F.element_at("years", -1).alias("last_year"),
        "years",
    )


def tree_treatment_history(spark: SparkSession, folder: str) -> DataFrame:
    """The list years each tree was treated in."""
    return tree_treatment_history_of(injections(spark, folder))


TREE_TREATMENT_HISTORY_SQL = """
SELECT tree_id, count(*) AS records, count(DISTINCT list_year) AS n_years,
       min(list_year) AS first_year, max(list_year) AS last_year,
       list_sort(list_distinct(list(list_year))) AS years
FROM injections WHERE tree_id IS NOT NULL GROUP BY tree_id
"""


def species_counts_by_year_of(records: DataFrame) -> DataFrame:
    """``list_year``, ``species`` and ``n`` for every species value of every
    year; species codes are kept as delivered, nulls form their own group."""
    return group_count(records, YEAR, "species")


def species_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Treated trees per species code and list year."""
    return species_counts_by_year_of(injections(spark, folder))


SPECIES_COUNTS_BY_YEAR_SQL = """
SELECT list_year, species, count(*) AS n FROM injections GROUP BY list_year, species
"""


def retreatment_intervals_of(records: DataFrame) -> DataFrame:
    """For every tree (non-null ``tree_id``) and every list year after its
    first: ``tree_id``, ``list_year``, ``previous_year`` (the tree's latest
    earlier list year) and ``years_between``.

    Records are first reduced to distinct (tree, year) pairs, so the window
    over one tree holds at most one row per list year, however many records
    the tree has.
    """
    pairs = distinct_values(records.where(F.col("tree_id").isNotNull()), "tree_id", YEAR)
    previous = F.lag(YEAR).over(Window.partitionBy("tree_id").orderBy(YEAR))
    history = pairs.withColumn("previous_year", previous)
    return history.where(F.col("previous_year").isNotNull()).select(
        "tree_id", YEAR, "previous_year", (F.col(YEAR) - F.col("previous_year")).alias("years_between")
    )


def retreatment_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Years between consecutive treatments of every tree treated more than once."""
    return retreatment_intervals_of(injections(spark, folder))


RETREATMENT_INTERVALS_SQL = """
SELECT tree_id, list_year, previous_year, list_year - previous_year AS years_between FROM (
  SELECT tree_id, list_year, lag(list_year) OVER (PARTITION BY tree_id ORDER BY list_year) AS previous_year
  FROM (SELECT DISTINCT tree_id, list_year FROM injections WHERE tree_id IS NOT NULL))
WHERE previous_year IS NOT NULL
"""


def borough_park_coverage_of(records: DataFrame) -> DataFrame:
    """Per list year and borough (as delivered, null included): ``n``
    records, ``n_in_park`` records whose park is keyed, and ``park_share``,
    their ratio."""
    counts = records.groupBy(YEAR, "borough").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_keyed("park")).alias("n_in_park")
    )
    return counts.withColumn("park_share", F.col("n_in_park") / F.col("n"))


def borough_park_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each borough's treated trees that stand in a park, per year."""
    return borough_park_coverage_of(injections(spark, folder))


BOROUGH_PARK_COVERAGE_SQL = """
SELECT list_year, borough, count(*) AS n,
       count(CASE WHEN park <> '' THEN 1 END) AS n_in_park,
       count(CASE WHEN park <> '' THEN 1 END) / count(*) AS park_share
FROM injections GROUP BY list_year, borough
"""
