"""Join the physical lines of CSV files into records.

A quoted field may hold a line break, so a record can span several physical
lines, and whether a line starts a new record depends on every line before
it in its file. The state carried from line to line is a single bit: are we
inside an open quoted field? A line without a quote leaves the bit as it is, so
only lines with one are looked at, and of these only flags are moved, never text.
Each maps the bit to the bit after it: it keeps it, flips it, or sets it to
"inside" or "outside" whatever it was. Composing such functions is associative,
which allows a parallel scan in place of one sequential pass per file:

1. The flags are grouped into chunks of consecutive line numbers. Within each
   chunk an ordered window computes, for both possible states at the chunk
   start, the state before every line and the last line so far that opened a
   record which goes on.
2. Each chunk is summarised as one function plus that last opening under
   both hypotheses. Chunks are scanned the same way within groups of
   consecutive chunks, and the groups within each file, a table smaller
   again, which fixes the true state at every chunk start and the record
   still open from earlier chunks.
3. Where the state changes, a record that spans lines begins or ends. These
   line ranges, usually few, are brought to the text; every line outside them
   is a record of its own and stays where it was read.

No window ever holds more than one chunk of lines, one group of chunks or
one file's groups, however large the file. Only lines of records that span
several lines are grouped to build their text. If there are too many ranges to
send them to every task, lines meet them on (file, range of line numbers), a key
that no file can skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ashgrove.functions.csv_dialect import (
    ends_inside_quotes,
    ends_inside_quotes_when_continued,
    stays_in_field,
    without_return,
)
from ashgrove.operators.per_file import DEFAULT_LINES_PER_CHUNK, attach_per_file, chunk_of, join_bounded
from ashgrove.workspace import run_dir

FILE = "source_file"
LINE = "line_no"

# Chunks per group in the scan over chunk summaries; with 65,536 lines per
# chunk, one group covers about four billion lines of a file.
DEFAULT_CHUNKS_PER_GROUP = 1 << 16

# Lines that share a key when they are matched with the ranges of records spanning lines.
_LINES_PER_KEY = 1024


def _odd(count: Column) -> Column:
    return (count % 2) == 1


def _xor(a: Column, b: Column) -> Column:
    return a != b


def _as_function(summary: DataFrame) -> DataFrame:
    """Read a summary of consecutive steps (``_flips``: flipping steps;
    ``_last``: the key of the last constant step, or null) as one step:
    ``_neg`` when it only flips, ``_const`` and ``_value`` when it sets the
    state."""
    odd = _odd(F.col("_flips"))
    return summary.withColumns(
        {
            "_neg": (F.col("_last").isNull() & odd).cast("int"),
            "_const": F.col("_last").isNotNull(),
            "_value": _xor(F.col("_last"), odd),
        }
    )


def _scan(steps: DataFrame, part: list[str], order: str) -> DataFrame:
    """For steps in ``order`` within each ``part``, the state before each
    step when the part starts outside (``_in0``) or inside (``_in1``) quotes,
    and the last opening in the earlier steps (``_carried0``,
    ``_carried1``). Each step carries ``_neg``, ``_const``, ``_value``,
    ``_ls0`` and ``_ls1`` (its last opening when it starts outside or
    inside quotes). Adds ``_key``, the step's value keyed by the flip parity
    before it, for summaries one level up."""
    earlier = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("_before", F.coalesce(F.sum("_neg").over(earlier), F.lit(0)))
    steps = steps.withColumn("_key", F.when(F.col("_const"), _xor(F.col("_value"), _odd(F.col("_before")))))
    steps = steps.withColumn("_last_key", F.last("_key", ignorenulls=True).over(earlier))
    steps = steps.withColumns(
        {
            f"_in{s}": _xor(F.coalesce(F.col("_last_key"), F.lit(bool(s))), _odd(F.col("_before")))
            for s in (0, 1)
        }
    )
    return steps.withColumns(
        {
            f"_carried{s}": F.max(F.when(F.col(f"_in{s}"), F.col("_ls1")).otherwise(F.col("_ls0"))).over(earlier)
            for s in (0, 1)
        }
    )


def quote_states(
    lines: DataFrame,
    lines_per_chunk: int = DEFAULT_LINES_PER_CHUNK,
    chunks_per_group: int = DEFAULT_CHUNKS_PER_GROUP,
) -> DataFrame:
    """For every line that holds a quote, the state it is read in.

    ``lines`` has ``source_file``, ``line_no`` and ``line``. The result has
    ``source_file``, ``line_no``, ``in_quotes`` (the line starts inside a quoted
    field opened earlier), ``ends_in_quotes`` (its record goes on after it),
    ``stays_in_field`` (it lies in one quoted field as a whole, if it starts in
    one) and, for lines that start or end in quotes, ``record_line_no``, the first
    line of the record.
    """
    spark = lines.sparkSession
    clean = without_return(F.col("line"))
    body = lines.where(F.contains("line", F.lit('"'))).select(
        FILE,
        LINE,
        chunk_of(LINE, lines_per_chunk).alias("_chunk"),
        ends_inside_quotes(clean).alias("_f0"),
        ends_inside_quotes_when_continued(clean).alias("_f1"),
        stays_in_field(clean).alias("stays_in_field"),
    )
    body = body.repartition(FILE, "_chunk").withColumns(
        {"_neg": (F.col("_f0") & ~F.col("_f1")).cast("int"), "_const": F.col("_f0") == F.col("_f1")}
    )

    # Level 1: within each chunk, in line order.
    in_chunk = Window.partitionBy(FILE, "_chunk").orderBy(LINE)
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    # After the last constant line j, the state is its value flipped once per
    # flipping line since; keying j by its value xor the flip parity at j lets
    # the state before line i be read as key xor the flip parity at i.
    body = body.withColumn("_flips", F.coalesce(F.sum("_neg").over(before), F.lit(0)))
    body = body.withColumn("_key", F.when(F.col("_const"), _xor(F.col("_f0"), _odd(F.col("_flips")))))
    body = body.withColumn("_last_key", F.last("_key", ignorenulls=True).over(before))
    state0 = _xor(F.coalesce(F.col("_last_key"), F.lit(False)), _odd(F.col("_flips")))
    state1 = _xor(F.coalesce(F.col("_last_key"), F.lit(True)), _odd(F.col("_flips")))
    body = body.withColumns({"_st0": state0, "_st1": state1})
    body = body.withColumns(
        {f"_ls{s}": F.max(F.when(~F.col(f"_st{s}") & F.col("_f0"), F.col(LINE))).over(upto) for s in (0, 1)}
    )
    # The chunk summaries and the final states both read these rows. Writing them
    # to the shared folder runs the windows once and cuts the lineage.
    states = run_dir(spark, "quote_states")
    body.write.parquet(states)
    body = spark.read.parquet(states)

    # Level 2: one row per chunk, as a function on the quote state plus its
    # last opening under both starting states.
    chunks = body.groupBy(FILE, "_chunk").agg(
        F.sum("_neg").alias("_flips"),
        F.max_by("_key", F.when(F.col("_key").isNotNull(), F.col(LINE))).alias("_last"),
        F.max("_ls0").alias("_ls0"),
        F.max("_ls1").alias("_ls1"),
    )
    chunks = _as_function(chunks).withColumn("_group", F.floor(F.col("_chunk") / F.lit(chunks_per_group)))
    # Within groups of consecutive chunks, under both states at the group start.
    chunks = _scan(chunks, [FILE, "_group"], "_chunk")
    # Level 3: one row per group, scanned in order within each file, from
    # outside quotes. A file has one group per chunks_per_group chunks.
    groups = chunks.groupBy(FILE, "_group").agg(
        F.sum("_neg").alias("_flips"),
        F.max_by("_key", F.when(F.col("_key").isNotNull(), F.col("_chunk"))).alias("_last"),
        F.max(F.when(F.col("_in0"), F.col("_ls1")).otherwise(F.col("_ls0"))).alias("_ls0"),
        F.max(F.when(F.col("_in1"), F.col("_ls1")).otherwise(F.col("_ls0"))).alias("_ls1"),
    )
    groups = _scan(_as_function(groups), [FILE], "_group").select(
        FILE, "_group", F.col("_in0").alias("_group_state"), F.col("_carried0").alias("_group_carried")
    )
    chunks = chunks.join(groups, [FILE, "_group"], "inner")
    g = F.col("_group_state")
    chunks = chunks.select(
        FILE,
        "_chunk",
        F.when(g, F.col("_in1")).otherwise(F.col("_in0")).alias("_chunk_state"),
        F.greatest(
            F.when(g, F.col("_carried1")).otherwise(F.col("_carried0")), F.col("_group_carried")
        ).alias("_carried"),
    )
    # Only chunks that start inside an open quoted field need anything from
    # this scan: every other chunk starts outside quotes, so its lines keep
    # their "starting outside" values. Those chunks are usually few.
    open_chunks = chunks.where(F.col("_chunk_state")).select(FILE, "_chunk", F.col("_carried"), F.lit(True).alias("_open"))
    joined = join_bounded(body, open_chunks, [FILE, "_chunk"], "left")
    s = F.coalesce(F.col("_open"), F.lit(False))
    in_quotes = F.when(s, F.col("_st1")).otherwise(F.col("_st0"))
    ends = F.when(in_quotes, F.col("_f1")).otherwise(F.col("_f0"))
    opening = F.coalesce(F.when(s, F.col("_ls1")).otherwise(F.col("_ls0")), F.col("_carried"))
    return joined.select(
        FILE,
        LINE,
        in_quotes.alias("in_quotes"),
        ends.alias("ends_in_quotes"),
        "stays_in_field",
        F.when(in_quotes | ends, opening).alias("record_line_no"),
    )


def mark_records(
    lines: DataFrame,
    per_file: DataFrame | None = None,
    lines_per_chunk: int = DEFAULT_LINES_PER_CHUNK,
    chunks_per_group: int = DEFAULT_CHUNKS_PER_GROUP,
) -> DataFrame:
    """Every physical line after each file's line 1: ``source_file``, ``line_no``,
    ``clean`` (without one trailing carriage return), ``record_line_no`` (the first
    line of its record if that spans lines, else null), ``starts_record`` and the
    columns of ``per_file`` (one row per file)."""
    spark = lines.sparkSession
    body = lines.where(F.col(LINE) > 1)
    changes = quote_states(body, lines_per_chunk, chunks_per_group).where(F.col("in_quotes") != F.col("ends_in_quotes"))
    stored = run_dir(spark, "spanning_records")
    changes.groupBy(FILE, F.col("record_line_no").alias("_from")).agg(
        F.max(F.when(~F.col("ends_in_quotes"), F.col(LINE))).alias("_to")
    ).write.parquet(stored)
    spans = spark.read.parquet(stored)

    # A record whose quote never closes runs to the end of its file, so a file has one at most.
    endless = spans.where("_to is null").select(FILE, F.col("_from").alias("_endless"))
    values = endless if per_file is None else per_file.join(endless, FILE, "left")
    body = attach_per_file(body, values, lines_per_chunk=lines_per_chunk, how="left")

    keys = F.sequence(chunk_of("_from", _LINES_PER_KEY), chunk_of("_to", _LINES_PER_KEY))
    closed = spans.where("_to is not null").select(F.col(FILE).alias("_file"), "_from", "_to", F.explode(keys).alias("_key"))
    within = [
        F.col(FILE) == F.col("_file"),
        chunk_of(LINE, _LINES_PER_KEY) == F.col("_key"),
        F.col(LINE).between(F.col("_from"), F.col("_to")),
    ]
    marked = join_bounded(body, closed, within, "left")
    first = F.coalesce("_from", F.when(F.col(LINE) >= F.col("_endless"), F.col("_endless")))
    extra = [c for c in (per_file.columns if per_file is not None else []) if c != FILE]
    marked = marked.select(FILE, LINE, without_return(F.col("line")).alias("clean"), first.alias("record_line_no"), *extra)
    starts = F.when(F.col("record_line_no").isNull(), F.col("clean") != "").otherwise(F.col("record_line_no") == F.col(LINE))
    return marked.withColumn("starts_record", starts)


def records_from_lines(
    lines: DataFrame,
    per_file: DataFrame | None = None,
    lines_per_chunk: int = DEFAULT_LINES_PER_CHUNK,
    chunks_per_group: int = DEFAULT_CHUNKS_PER_GROUP,
) -> DataFrame:
    """One row per CSV record: ``source_file``, ``line_no`` (its first physical
    line), ``text`` (its clean lines joined by a line feed) and the columns of
    ``per_file``. Line 1 of a file is its header, not a record."""
    marked = mark_records(lines, per_file, lines_per_chunk, chunks_per_group)
    extra = [c for c in (per_file.columns if per_file is not None else []) if c != FILE]
    alone = F.col("record_line_no").isNull()
    single = marked.where(alone & F.col("starts_record")).select(FILE, LINE, F.col("clean").alias("text"), *extra)
    pieces = F.array_sort(F.collect_list(F.struct(F.col(LINE), F.col("clean"))))
    spanning = marked.where(~alone).groupBy(FILE, F.col("record_line_no").alias(LINE), *extra).agg(
        F.array_join(F.transform(pieces, lambda p: p["clean"]), "\n").alias("text")
    )
    return single.unionByName(spanning)
