"""Tables that exist only once they are whole.

Spark moves a write's files into place one by one, so a run stopped part way
leaves some of them. A table published here is written to a folder of its own
first; then one small file, written last, names it. Readers follow those names
and never see the remains of a stopped run.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_if_there(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def publish(rows: DataFrame, home: str, version: int) -> None:
    """Write ``rows`` under ``home`` as ``version`` of its table."""
    name = f"version-{uuid.uuid4().hex}"
    rows.write.parquet(f"{home}/{name}")
    marker = rows.sparkSession.createDataFrame([(version, name)], "version bigint, name string")
    marker.coalesce(1).write.mode("append").parquet(f"{home}/published")


def latest(spark: SparkSession, home: str) -> tuple[DataFrame | None, int]:
    """The highest version published under ``home`` and its number; None and -1
    if there is none."""
    markers = read_if_there(spark, f"{home}/published", "version bigint, name string")
    newest = markers.orderBy(F.desc("version"), "name").first() if markers is not None else None
    return (spark.read.parquet(f"{home}/{newest.name}"), newest.version) if newest else (None, -1)
