"""How the treatment programme develops: parks, seasons, trees and costs.

Parks are keyed and compared as in :mod:`ashgrove.plans.parks`. Every query
reduces the records with partial aggregates before anything is shuffled.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashgrove.operators.aggregate import group_count
from ashgrove.operators.keyed import keyed
from ashgrove.plans.parks import PARK
from ashgrove.sources.published import latest, publish
from ashgrove.sources.tables import INJECTIONS, injections, read_table, table_path
from ashgrove.sources.taken_in import TakenIn
from ashgrove.workspace import location_key, stable_dir

YEAR = "list_year"


def park_count_changes(spark: SparkSession, folder: str, year: int = 2016, previous: int = 2015) -> DataFrame:
    """Treated trees per park in two list years, and the change between them."""
    records = keyed(injections(spark, folder), PARK).where(F.col(YEAR).isin(year, previous))
    counts = records.groupBy(PARK).agg(
        F.count(F.when(F.col(YEAR) == year, 1)).alias("n"), F.count(F.when(F.col(YEAR) == previous, 1)).alias("n_prev")
    )
    return counts.withColumn("change", F.col("n") - F.col("n_prev"))


PARK_COUNT_CHANGES_SQL = """
SELECT park, count(*) FILTER (list_year = 2016) AS n, count(*) FILTER (list_year = 2015) AS n_prev,
       count(*) FILTER (list_year = 2016) - count(*) FILTER (list_year = 2015) AS change
FROM injections WHERE park <> '' AND list_year IN (2015, 2016) GROUP BY park
"""


def park_first_treatment_year(spark: SparkSession, folder: str) -> DataFrame:
    """The first list year of every park, and its treated trees that year."""
    counts = group_count(keyed(injections(spark, folder), PARK), YEAR, PARK)
    first = counts.groupBy(PARK).agg(F.min(F.struct(YEAR, "n")).alias("first"))
    return first.select(PARK, F.col(f"first.{YEAR}").alias("first_year"), "first.n")


PARK_FIRST_TREATMENT_YEAR_SQL = """
SELECT park, list_year AS first_year, count(*) AS n FROM injections
WHERE park <> '' GROUP BY park, list_year
QUALIFY row_number() OVER (PARTITION BY park ORDER BY list_year) = 1
"""


def park_name_variants_of(records: DataFrame) -> DataFrame:
    """Park names that differ only in case, spaces or the encoding of accents,
    each with its records and the most used spelling of the name."""

    @F.pandas_udf("string")
    def folded(names: pd.Series) -> pd.Series:
        return names.map(lambda x: re.sub(" +", " ", unicodedata.normalize("NFD", x).lower()).strip(" "))

    counts = group_count(keyed(records, PARK), PARK).withColumn("name", folded(PARK))
    # The most records first, then the smallest spelling.
    spellings = Window.partitionBy("name")
    best = F.min(F.struct(-F.col("n"), PARK)).over(spellings)
    counts = counts.select(PARK, "n", best[PARK].alias("main_park"), F.count(F.lit(1)).over(spellings).alias("spellings"))
    return counts.where("spellings > 1").drop("spellings")


def park_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The variants among all park names of the lists."""
    return park_name_variants_of(injections(spark, folder))


def treatment_date(given: Column) -> Column:
    """The date that a list gives as ``YYYY-MM-DD`` or ``DD/MM/YYYY``; null for all else."""
    iso = F.when(given.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), given).when(
        given.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
        F.concat_ws("-", F.substring(given, 7, 4), F.substring(given, 4, 2), F.substring(given, 1, 2)),
    )
    return F.when(~iso.startswith("0000"), iso.try_cast("date"))


def season_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Treated trees of every list year by treatment date, with running totals."""
    dated = injections(spark, folder).select(YEAR, treatment_date(F.col("treated_on")).alias("treated_date"))
    days = group_count(dated.where("treated_date is not null"), YEAR, "treated_date")
    so_far = Window.partitionBy(YEAR).orderBy("treated_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.withColumn("total", F.sum("n").over(so_far))
    return totals.withColumn("share", F.col("total") / F.sum("n").over(Window.partitionBy(YEAR)))


SEASON_PROGRESS_SQL = r"""
WITH dated AS (
  SELECT list_year, try_cast(CASE
    WHEN regexp_full_match(treated_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN treated_on
    WHEN regexp_full_match(treated_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      THEN treated_on[7:10] || '-' || treated_on[4:5] || '-' || treated_on[1:2] END AS date) AS treated_date
  FROM injections),
days AS (SELECT list_year, treated_date, count(*) AS n FROM dated WHERE treated_date IS NOT NULL GROUP BY ALL)
SELECT *, CAST(sum(n) OVER (PARTITION BY list_year ORDER BY treated_date) AS bigint) AS total,
       sum(n) OVER (PARTITION BY list_year ORDER BY treated_date) / sum(n) OVER (PARTITION BY list_year) AS share
FROM days
"""


def tree_product_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Doses, millilitres and cost of every tree and product. Copies of a dose
    count once; doses of unlisted lots have no product and no price."""
    doses = read_table(spark, folder, "doses").select("dose_id", "tree_id", "lot_id", "dose_ml")
    doses = doses.where("tree_id is not null").distinct()
    lots = read_table(spark, folder, "product_lots").select("lot_id", "product", "price_per_ml")
    price = F.col("dose_ml") * F.col("price_per_ml")
    return (
        doses.join(lots, "lot_id", "left")
        .groupBy("tree_id", "product")
        .agg(
            F.count(F.lit(1)).alias("n_doses"),
            F.coalesce(F.sum("dose_ml"), F.lit(0.0)).alias("total_ml"),
            F.coalesce(F.sum(price), F.lit(0.0)).alias("cost"),
            F.count(F.when(price.isNull(), 1)).alias("n_unpriced"),
        )
    )


TREE_PRODUCT_COSTS_SQL = """
SELECT tree_id, product, count(*) AS n_doses, coalesce(sum(dose_ml), 0) AS total_ml,
       coalesce(sum(dose_ml * price_per_ml), 0) AS cost, count(*) FILTER (dose_ml * price_per_ml IS NULL) AS n_unpriced
FROM (SELECT DISTINCT dose_id, tree_id, lot_id, dose_ml FROM doses WHERE tree_id IS NOT NULL)
LEFT JOIN product_lots USING (lot_id) GROUP BY tree_id, product
"""

# What a tree's latest record is decided by, in this order, and what the register keeps of it.
_LATEST_BY = (YEAR, "loaded_at", "source_file", "line_no", "borough", "park", "species", "dbh_cm")
_REGISTER = (YEAR, "borough", "park", "species", "dbh_cm", "source_file", "line_no", "loaded_at")


def latest_records(records: DataFrame) -> DataFrame:
    """One row per tree, from its latest record."""
    newest = records.where("tree_id is not null").groupBy("tree_id").agg(F.max(F.struct(*_LATEST_BY)).alias("r"))
    return newest.select("tree_id", *[f"r.{c}" for c in _REGISTER])


def update_register(records: DataFrame, home: str) -> DataFrame:
    """Bring the register kept under ``home`` up to date with ``records`` and
    return it. Records may come in any order and more than once."""
    spark = records.sparkSession
    register, version = latest(spark, home)
    columns = ["tree_id", *_REGISTER]
    rows = records.select(columns) if register is None else records.select(columns).unionByName(register)
    publish(latest_records(rows), home, version + 1)
    return latest(spark, home)[0]


def tree_register(spark: SparkSession, folder: str) -> DataFrame:
    """The register of treated trees over the loaded records, kept in the shared
    folder at a place fixed by the source. Each call reads only files it hasn't taken in
    yet; if one of the others has changed, the register is built anew."""
    source = table_path(folder, INJECTIONS)
    taken = TakenIn(spark, source, stable_dir(spark, "tree_register", location_key(source)))
    if taken.has_new:
        update_register(taken.new_rows(), taken.state)
        taken.finish()
    register = latest(spark, taken.state)[0]
    return latest_records(injections(spark, folder)) if register is None else register


TREE_REGISTER_SQL = """
SELECT tree_id, list_year, borough, park, species, dbh_cm, source_file, line_no, loaded_at
FROM injections WHERE tree_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tree_id ORDER BY list_year DESC, loaded_at DESC, source_file DESC,
  line_no DESC, borough DESC NULLS LAST, park DESC NULLS LAST, species DESC NULLS LAST, dbh_cm DESC NULLS LAST) = 1
"""
