"""Give every line of a file a value that exists once per file.

A plain join on the file name sends all lines of one file to one task, and a
single delivered file may hold a large share of all lines. Lines are instead
grouped into chunks of at most ``lines_per_chunk`` consecutive line numbers.
Few files are broadcast, which moves no line. The values of more files are first
joined to the chunk list, which is small, and then to the lines on (file, chunk),
a key that no chunk can skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ashgrove.workspace import run_dir

# Lines per chunk: enough to keep the chunk list small, few enough that one
# chunk is a modest share of one task.
DEFAULT_LINES_PER_CHUNK = 1 << 16

# Most rows of a per-chunk or per-file table that may be broadcast; a row of
# such a table is a file name and a few numbers, so this stays near 20 MB.
MAX_BROADCAST_ROWS = 100_000


def chunk_of(line_no: Column | str, lines_per_chunk: int) -> Column:
    """The chunk number of a line: consecutive line numbers share a chunk."""
    col = F.col(line_no) if isinstance(line_no, str) else line_no
    return F.floor(col / F.lit(lines_per_chunk)).cast("bigint")


def _stored(small: DataFrame) -> tuple[DataFrame, bool]:
    """``small`` computed once, in the shared folder, and whether it may be broadcast."""
    path = run_dir(small.sparkSession, "per_file")
    small.write.parquet(path)
    small = small.sparkSession.read.parquet(path)
    return small, small.count() <= MAX_BROADCAST_ROWS


def bounded(small: DataFrame) -> DataFrame:
    """``small``, computed once, for any number of joins: broadcast if it was found
    within :data:`MAX_BROADCAST_ROWS`, by shuffle otherwise. Broadcasting keeps the
    other side's partitioning, so its parallelism survives the join."""
    small, is_small = _stored(small)
    return F.broadcast(small) if is_small else small


def join_bounded(big: DataFrame, small: DataFrame, on: list[str] | list[Column], how: str = "inner") -> DataFrame:
    """Join ``small`` to ``big`` as :func:`bounded` allows."""
    return big.join(bounded(small), on, how)


def attach_per_file(
    lines: DataFrame,
    per_file: DataFrame,
    file_col: str = "source_file",
    line_col: str = "line_no",
    lines_per_chunk: int = DEFAULT_LINES_PER_CHUNK,
    how: str = "left",
) -> DataFrame:
    """``lines`` with the columns of ``per_file`` (one row per ``file_col``)."""
    per_file, is_small = _stored(per_file)
    if is_small:
        return lines.join(F.broadcast(per_file), file_col, how)
    with_chunk = lines.withColumn("_chunk", chunk_of(line_col, lines_per_chunk))
    chunks = with_chunk.select(file_col, "_chunk").distinct()
    chunk_values = chunks.join(per_file, file_col)
    return join_bounded(with_chunk, chunk_values, [file_col, "_chunk"], how).drop("_chunk")
