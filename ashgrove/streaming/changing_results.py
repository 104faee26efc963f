"""A result table kept current by a streaming aggregate.

Each micro-batch emits the keys whose values changed ("update" mode) and appends them
to the table under ``batches/batch_id=<id>``; a batch run again after a stop emits
the same rows, so a second copy changes nothing. Nothing is ever overwritten or
removed. The checkpoint records which files each batch read and the state so far, so
a restart resumes at the first unfinished batch without losing or counting a row
twice. A key's current values are those written by the latest batch that touched it.
:func:`compact` folds all batches so far into a snapshot under ``snapshots``, valid
once it is whole; later reads take that snapshot and only the batches after it.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ashgrove.sources.published import latest, publish, read_if_there

# By default Spark skips files a week older than the newest; deliveries may be older.
ANY_AGE = "36500d"


def arriving_rows(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows in the Parquet files at ``source``.

    ``source`` is a folder that new files land in, or a single file, which is
    then read as the only file of its folder that has its name.
    """
    files = spark.read.parquet(source)
    reader = spark.readStream.schema(files.schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    listed = [f.rstrip("/") for f in files.inputFiles()]
    if len(listed) == 1 and listed[0].endswith("/" + os.path.basename(source.rstrip("/"))):
        folder, name = os.path.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def start(
    changing: DataFrame, table: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start keeping ``changing``, a streaming aggregate, in ``table``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it runs until stopped, triggering every ``processing_time``.
    """

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("append").parquet(f"{table}/batches/batch_id={batch_id}")

    writer = changing.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _since_snapshot(spark: SparkSession, table: str) -> tuple[DataFrame | None, int, int]:
    """The newest snapshot with the batches after it, the snapshot's last batch and the
    last one of all."""
    snapshot, upto = latest(spark, f"{table}/snapshots")
    parts = [] if snapshot is None else [snapshot.withColumn("batch_id", F.lit(upto).cast("bigint"))]
    batches = read_if_there(spark, f"{table}/batches")
    last = upto
    if batches is not None:
        batches = batches.withColumn("batch_id", F.col("batch_id").cast("bigint"))
        newest = batches.agg(F.max("batch_id")).first()[0]
        last = max(upto, -1 if newest is None else newest)
        parts.append(batches.where((F.col("batch_id") > upto) & (F.col("batch_id") <= last)))
    return (reduce(DataFrame.unionByName, parts) if parts else None), upto, last


def _folded(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = F.struct(*[c for c in rows.columns if c not in (*keys, "batch_id")])
    return rows.groupBy(*keys).agg(F.max_by(values, "batch_id").alias("_values")).select(*keys, "_values.*")


def current(spark: SparkSession, table: str, keys: list[str], schema: str) -> DataFrame:
    """The latest values of every key in ``table``; no rows before the first batch
    has been written."""
    rows, _, _ = _since_snapshot(spark, table)
    return spark.createDataFrame([], schema) if rows is None else _folded(rows, keys)


def compact(spark: SparkSession, table: str, keys: list[str]) -> None:
    """Publish the current values as a snapshot up to the last batch written, so
    later reads skip the batches before it. A snapshot whose writing was stopped
    is never read; batches a running stream adds meanwhile carry later ids and
    stay visible."""
    rows, upto, last = _since_snapshot(spark, table)
    if last > upto:
        publish(_folded(rows, keys), f"{table}/snapshots", last)
