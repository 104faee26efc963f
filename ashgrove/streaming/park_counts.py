"""Per-year, per-park treated-tree counts kept current as records arrive.

Loaded records arrive as new Parquet files, in any order and possibly years
after their list year. A Structured Streaming query counts keyed records per
(list_year, park) in Spark's state store, so nothing is dropped for lateness
and no watermark is needed: the key space is (year, park), not time. The counts are
kept as :mod:`ashgrove.streaming.changing_results` describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ashgrove.operators.keyed import keyed
from ashgrove.plans.parks import PARK
from ashgrove.sources.tables import INJECTIONS, table_path
from ashgrove.sources.taken_in import TakenIn
from ashgrove.streaming import changing_results
from ashgrove.workspace import location_key, stable_dir

YEAR = "list_year"
KEYS = [YEAR, PARK]
COUNTS_SCHEMA = f"{YEAR} int, {PARK} string, n bigint"

arriving_records = changing_results.arriving_rows


def running_park_counts(records: DataFrame) -> DataFrame:
    """``list_year``, ``park`` and ``n`` over the keyed records of a stream."""
    return keyed(records, PARK).groupBy(YEAR, PARK).agg(F.count(F.lit(1)).alias("n"))


def start_park_counts(
    records: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start keeping the counts of ``records`` (a stream) in ``table``."""
    return changing_results.start(running_park_counts(records), table, checkpoint, available_now, processing_time)


def current_park_counts(spark: SparkSession, table: str) -> DataFrame:
    """The latest count of every (list_year, park) in ``table``."""
    return changing_results.current(spark, table, KEYS, COUNTS_SCHEMA)


def compact_park_counts(spark: SparkSession, table: str) -> None:
    """Fold the batches of ``table`` into a snapshot."""
    changing_results.compact(spark, table, KEYS)


def park_counts_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the running counts over the ``injections`` of a dataset folder up
    to date and return them. The checkpoint and table live in the session's
    shared folder at a place fixed by the source, so each call resumes where
    the previous one stopped; if a counted file has changed since, all are
    counted again."""
    source = table_path(folder, INJECTIONS)
    taken = TakenIn(spark, source, stable_dir(spark, "park_counts_incremental", location_key(source)))
    if taken.has_new:
        start_park_counts(arriving_records(spark, source), f"{taken.state}/counts", f"{taken.state}/checkpoint").awaitTermination()
        compact_park_counts(spark, f"{taken.state}/counts")
        taken.finish()
    return current_park_counts(spark, f"{taken.state}/counts")
