"""Where jobs keep checkpoints and the tables they write.

Everything goes under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach and which outlives a lost executor. The
setting is read from the session. Only a local session with no such setting
gets a fresh private folder, so tests and laptops work without configuration;
a cluster without the setting is refused rather than sent to a machine-local
path that other nodes cannot see.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Session setting that remembers the private folder of a local session without
# a shared one; Spark does not let a running session change its checkpoint dir.
LOCAL_DIR_CONF = "ashgrove.local.dir"


def _is_local(spark: SparkSession) -> bool:
    return (spark.conf.get("spark.master", "") or "").startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from the session's settings."""
    base = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.conf.get(LOCAL_DIR_CONF, None)
    if not base:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_CONF} is not set; name a folder that every node of the cluster can reach"
            )
        base = tempfile.mkdtemp(prefix="ashgrove-")
        spark.conf.set(LOCAL_DIR_CONF, base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; nothing else writes there."""
    return f"{shared_dir(spark)}/ashgrove/{job}/run-{uuid.uuid4().hex}"


_SPARING = {
    # Shuffled files go as soon as a query ends, not when the driver happens to collect its garbage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers keep the memory that their largest batch took, also for later queries.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def sparing(spark: SparkSession) -> Iterator[None]:
    """Queries run meanwhile free what they shuffled, and hand rows to Python in small batches."""
    before = {setting: spark.conf.get(setting) for setting in _SPARING}
    try:
        for setting, value in _SPARING.items():
            spark.conf.set(setting, value)
        yield
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)


def store(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to the new folder ``path`` and read from there. The table
    stands for all that led to it, so what was shuffled for it is freed."""
    with sparing(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


class RunTables:
    """The tables that one run of ``job`` keeps for its later steps, in a new folder."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._home = spark, run_dir(spark, job)
        self._names: list[str] = []

    def path(self, name: str) -> str:
        """A new place in the folder, for one table or several."""
        if name in self._names:
            raise ValueError(f"{name} is already kept")
        self._names.append(name)
        return f"{self._home}/{name}"

    def keep(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows``, written once and read from there."""
        return store(rows, self.path(name))

    def drop_all_but(self, *names: str) -> None:
        """Deletes the run's tables that no later step reads."""
        for name in [n for n in self._names if n not in names]:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._home}/{name}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
            self._names.remove(name)


# Version of the layout of stateful outputs (checkpoints, loaded tables).
# Raise it whenever the code that writes them changes what they hold, so that
# a rerun starts afresh instead of resuming from state written by older code.
STATE_VERSION = "4"


def location_key(path: str) -> str:
    """A path as a key for :func:`stable_dir`: URIs as given, local paths
    made absolute so the working directory does not change the key."""
    return path if "://" in path else os.path.abspath(path)


def stable_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """The same folder every time ``job`` runs on the same inputs with the
    same state version, so that a rerun finds the checkpoint or table an
    earlier, stopped run left."""
    digest = hashlib.sha1("\x1f".join((STATE_VERSION, *keys)).encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/ashgrove/{job}/{digest}"
