"""Questions about every yearly list at once.

These queries read the whole ``injections`` table in one pass and answer per
list year, instead of running a one-year query once per year. Records loaded
years late still count toward their own ``list_year``. Parks are keyed and
compared as in :mod:`ashgrove.plans.parks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrove.operators.aggregate import distinct_values, group_count
from ashgrove.operators.keyed import is_keyed, keyed
from ashgrove.operators.ranking import top_k_per_group, with_position
from ashgrove.plans.parks import DEFAULT_TOP, PARK
from ashgrove.sources.tables import injections

YEAR = "list_year"


def tree_totals_by_year_of(records: DataFrame) -> DataFrame:
    """Per list year: ``n`` records, ``n_keyed`` records in a park and
    ``n_parks`` distinct keyed parks.

    Spark plans the distinct count in two steps, first per (year, park) and
    then per year, each with a partial aggregate before its shuffle, so a
    park holding a large share of a year's rows never lands whole in a task.
    """
    keyed_park = F.when(is_keyed(PARK), F.col(PARK))
    return records.groupBy(YEAR).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(keyed_park).alias("n_keyed"),
        F.count_distinct(keyed_park).alias("n_parks"),
    )


def tree_totals_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Records, records in a park and distinct parks of every list year."""
    return tree_totals_by_year_of(injections(spark, folder))


TREE_TOTALS_BY_YEAR_SQL = """
SELECT list_year, count(*) AS n,
       count(CASE WHEN park <> '' THEN park END) AS n_keyed,
       count(DISTINCT CASE WHEN park <> '' THEN park END) AS n_parks
FROM injections GROUP BY list_year
"""


def park_counts_by_year_of(records: DataFrame) -> DataFrame:
    """``list_year``, ``park`` and ``n`` for every keyed (year, park) pair."""
    return group_count(keyed(records, PARK), YEAR, PARK)


def park_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Treated trees per park and list year over every list."""
    return park_counts_by_year_of(injections(spark, folder))


PARK_COUNTS_BY_YEAR_SQL = """
SELECT list_year, park, count(*) AS n FROM injections
WHERE park IS NOT NULL AND park <> '' GROUP BY list_year, park
"""


def top_parks_by_year_of(records: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """For every list year, its ``k`` parks with most records, ties going to
    the smaller name: ``list_year``, ``park``, ``n``, ``pos``.

    The ``row_number`` filter lets Spark keep at most ``k`` rows per year in
    each task before the shuffle by year.
    """
    return top_k_per_group(park_counts_by_year_of(records), [YEAR], k, F.desc("n"), F.asc(PARK))


def top_parks_by_year(spark: SparkSession, folder: str, k: int = DEFAULT_TOP) -> DataFrame:
    """The ten parks with most treated trees in every list year."""
    return top_parks_by_year_of(injections(spark, folder), k)


TOP_PARKS_BY_YEAR_SQL = """
SELECT list_year, park, n, pos FROM (
  SELECT list_year, park, n,
         row_number() OVER (PARTITION BY list_year ORDER BY n DESC, park) AS pos
  FROM (SELECT list_year, park, count(*) AS n FROM injections
        WHERE park IS NOT NULL AND park <> '' GROUP BY list_year, park))
WHERE pos <= 10
"""


def _year_parks(records: DataFrame) -> DataFrame:
    return distinct_values(keyed(records, PARK), YEAR, PARK)


def common_parks_consecutive_years_of(records: DataFrame) -> DataFrame:
    """``list_year`` and ``park`` for every park keyed both in that year and
    in the year before. Both sides are distinct (year, park) pairs, so the
    join matches each pair at most once."""
    pairs = _year_parks(records)
    following = pairs.select((F.col(YEAR) + 1).alias(YEAR), PARK)
    return pairs.join(following, [YEAR, PARK], "inner")


def common_parks_consecutive_years(spark: SparkSession, folder: str) -> DataFrame:
    """For every list year, the parks also treated in the year before."""
    return common_parks_consecutive_years_of(injections(spark, folder))


COMMON_PARKS_CONSECUTIVE_YEARS_SQL = """
SELECT DISTINCT a.list_year, a.park
FROM injections a JOIN injections b ON a.park = b.park AND a.list_year = b.list_year + 1
WHERE a.park <> '' AND b.park <> ''
"""


def parks_in_all_years_of(records: DataFrame) -> DataFrame:
    """``park`` and ``pos``: parks keyed in every list year present in the
    table, in order. The year count is a scalar subquery over all records."""
    years = records.select(F.count_distinct(YEAR))
    per_park = _year_parks(records).groupBy(PARK).agg(F.count(F.lit(1)).alias("_years"))
    everywhere = per_park.where(F.col("_years") == years.scalar()).select(PARK)
    return with_position(everywhere, PARK)


def parks_in_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """The parks where trees were treated in every list year."""
    return parks_in_all_years_of(injections(spark, folder))


PARKS_IN_ALL_YEARS_SQL = """
SELECT park, row_number() OVER (ORDER BY park) AS pos FROM (
  SELECT park FROM injections WHERE park IS NOT NULL AND park <> ''
  GROUP BY park
  HAVING count(DISTINCT list_year) = (SELECT count(DISTINCT list_year) FROM injections))
"""
