"""Load delivered CSV files continuously as they land.

A Structured Streaming query watches a landing folder for new CSV files. The
file source hands every new file, whole, to one micro-batch, and each batch
goes through the same path as a batch load: lines numbered in place, records
assembled across quoted line breaks, fields matched by header name, and one
committed append to the yearly records table, partitioned by list year.

The checkpoint records which files each batch read. A batch that is run again
after a stop finds the files it already committed in the table and skips
them, so every file is loaded once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ashgrove.operators.per_file import DEFAULT_LINES_PER_CHUNK
from ashgrove.plans.pending_files import load_pending
from ashgrove.sources.delivered import common_folder, number_lines, raw_lines
from ashgrove.streaming.changing_results import ANY_AGE


# Names of the files to load, in any case, compressed or not.
DELIVERED_FILES = "*.[cC][sS][vV]{,.gz}"


def arriving_lines(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, pattern: str = DELIVERED_FILES
) -> DataFrame:
    """A stream of the lines of the files landing in ``landing`` whose names match
    ``pattern``, with the file details that numbering needs. Files count however
    old they are."""
    reader = spark.readStream.option("lineSep", "\n").option("pathGlobFilter", pattern).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return raw_lines(reader.text(landing), common_folder(landing))


def start_loading(
    spark: SparkSession,
    landing: str,
    files: Callable[[], DataFrame] | DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    lines_per_chunk: int = DEFAULT_LINES_PER_CHUNK,
    pattern: str = DELIVERED_FILES,
) -> StreamingQuery:
    """Start loading the files that land in ``landing`` into ``table``.

    ``files`` lists the delivered files' list years (as ``list_files``), or
    is a function returning that listing, called for every batch so that
    files registered after the query started are found.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        listing = files() if callable(files) else files
        load_pending(spark, number_lines(batch), listing, table, lines_per_chunk)

    writer = (
        arriving_lines(spark, landing, max_files_per_trigger, pattern)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(load_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
