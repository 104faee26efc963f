"""Trees injected on more than one day of a year, found while doses arrive.

Doses arrive as new Parquet files, in any order, and a copy of a dose may come at any
time. A Structured Streaming query drops copies by their number and keeps, for
every tree and year, its days, doses and millilitres in Spark's state store. Nothing is
dropped for lateness. A tree enters the findings with its second day. They are kept
as :mod:`ashgrove.streaming.changing_results` describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrove.sources.tables import table_path
from ashgrove.sources.taken_in import TakenIn
from ashgrove.streaming import changing_results
from ashgrove.workspace import location_key, stable_dir

KEYS = ["tree_id", "year"]
SCHEMA = "tree_id bigint, year int, days array<date>, n_doses bigint, total_ml double"


def tree_years(doses: DataFrame) -> DataFrame:
    """``tree_id``, ``year``, its ``days`` with a dose, ``n_doses`` and ``total_ml``, over a
    stream or a table of doses; a year has 366 days at most, so a row stays small."""
    once = doses.select("dose_id", "tree_id", "dose_ml", "injected_at").where("tree_id is not null").dropDuplicates(["dose_id"])
    return once.groupBy("tree_id", F.year("injected_at").alias("year")).agg(
        F.collect_set(F.to_date("injected_at")).alias("days"),
        F.count(F.lit(1)).alias("n_doses"),
        F.coalesce(F.sum("dose_ml"), F.lit(0.0)).alias("total_ml"),
    )


def repeated(years: DataFrame) -> DataFrame:
    """Those of :func:`tree_years` with two days or more: ``tree_id``, ``year``,
    ``first_date``, ``second_date``, ``n_days``, ``n_doses``, ``total_ml``."""
    days = F.sort_array("days")
    return years.where(F.size("days") > 1).select(
        *KEYS, F.get(days, F.lit(0)).alias("first_date"), F.get(days, F.lit(1)).alias("second_date"), F.size("days").cast("bigint").alias("n_days"), "n_doses", "total_ml"
    )


def repeat_injections(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the findings over the ``doses`` of a dataset folder up to date and return
    them; each call resumes where the previous one stopped."""
    source = table_path(folder, "doses")
    taken = TakenIn(spark, source, stable_dir(spark, "repeat_injections", location_key(source)))
    table = f"{taken.state}/tree_years"
    if taken.has_new:
        arriving = changing_results.arriving_rows(spark, source)
        changing_results.start(tree_years(arriving), table, f"{taken.state}/checkpoint").awaitTermination()
        changing_results.compact(spark, table, KEYS)
        taken.finish()
    return repeated(changing_results.current(spark, table, KEYS, SCHEMA))


REPEAT_INJECTIONS_SQL = """
SELECT tree_id, CAST(year(injected_at) AS integer) AS year, min(CAST(injected_at AS date)) AS first_date,
       list_sort(list_distinct(list(CAST(injected_at AS date))))[2] AS second_date,
       count(DISTINCT CAST(injected_at AS date)) AS n_days, count(*) AS n_doses, coalesce(sum(dose_ml), 0) AS total_ml
FROM (SELECT DISTINCT dose_id, tree_id, dose_ml, injected_at FROM doses WHERE tree_id IS NOT NULL)
GROUP BY 1, 2 HAVING count(DISTINCT CAST(injected_at AS date)) > 1
"""
