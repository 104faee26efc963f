"""Which files of a source a kept table has taken in.

A table that is kept up to date from a growing source only needs the new files. If a
file it has taken in was rewritten or removed since, what it knows of that file can't
be taken back, so it starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrove.sources.published import latest, publish
from ashgrove.workspace import run_dir

# New files up to which only they are read; beyond, a source is read as a whole.
MAX_LISTED = 10_000


class TakenIn:
    """The files at ``source`` against those taken in by the table kept under ``home``.

    ``state`` is the folder for that table, a new one after a file has changed;
    ``has_new`` tells whether there is anything to take in.
    """

    def __init__(self, spark: SparkSession, source: str, home: str):
        self._spark, self._source, self._ledger = spark, source, f"{home}/taken_in"
        # Listed once: a file that lands from now on is left for the next call.
        listed = run_dir(spark, "source_files")
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
        files.select("path", F.col("modificationTime").alias("modified"), "length").write.parquet(listed)
        self._files = self._new = spark.read.parquet(listed)
        known, self._version = latest(spark, self._ledger)
        self._round = 0
        if known is not None:
            self._round = known.agg(F.max("round")).first()[0] or 0
            same = ["path", "modified", "length"]
            if known.join(self._files, same, "left_anti").isEmpty():
                self._new = self._files.join(known, same, "left_anti")
            else:
                self._round += 1
        self.has_new = not self._new.isEmpty()
        self.state = f"{home}/state-{self._round}"

    def new_rows(self) -> DataFrame:
        """The source's rows in files not taken in yet; all its rows if there are many such files."""
        paths = [r.path for r in self._new.select("path").limit(MAX_LISTED + 1).collect()]
        return self._spark.read.parquet(*(paths if 0 < len(paths) <= MAX_LISTED else [self._source]))

    def finish(self) -> None:
        """Note that all files are taken in; to be called once the table holds them."""
        publish(self._files.withColumn("round", F.lit(self._round)), self._ledger, self._version + 1)
