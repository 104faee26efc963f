"""Questions about one year's list of treated trees.

Each query reads ``injections`` from a dataset folder and restricts it to one
list year (``list_year`` reaches the Parquet scan as a pushed filter). A tree
stands in a park when its ``park`` is *keyed*: neither null nor the empty
string. Park names are compared exactly as delivered: case, spaces and
Unicode form all make different parks. "In order" means Unicode code-point
order, Spark's default string order.

Every query comes in two forms: ``<name>_of(records, ...)`` over any DataFrame
shaped like ``injections``, and ``<name>(spark, folder, ...)`` over a dataset
folder. Constants ending in ``_SQL`` state the same result for the default
parameters in plain SQL over tables named like the dataset's, for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrove.functions.markers import NULL_MARKERS
from ashgrove.functions.text import format_line
from ashgrove.operators.aggregate import distinct_values, global_count, group_count, group_non_null_counts
from ashgrove.operators.factorised import DEFAULT_ROWS_PER_BLOCK, expand_pairs, factorised_join
from ashgrove.operators.keyed import empty_as_null, is_present, keyed
from ashgrove.operators.ranking import top_k, with_position
from ashgrove.operators.skew import DEFAULT_ROWS_PER_TASK, grid_join
from ashgrove.plans.reports import report_lines, text_report, write_text_report
from ashgrove.sources.tables import FIELD_NAMES, injections
from ashgrove.workspace import run_dir

DEFAULT_YEAR = 2016
DEFAULT_PREVIOUS_YEAR = 2015
DEFAULT_TOP = 10
DEFAULT_SKIP = 1
PARK = "park"


def of_year(records: DataFrame, year: int) -> DataFrame:
    """The records of one list year."""
    return records.where(F.col("list_year") == F.lit(year))


# --- counts -----------------------------------------------------------------

def tree_count_of(records: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row, ``n``: every record of the year, repeated rows included."""
    return global_count(of_year(records, year))


def tree_count(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Number of treated trees in the list of ``year``."""
    return tree_count_of(injections(spark, folder), year)


TREE_COUNT_SQL = "SELECT count(*) AS n FROM injections WHERE list_year = 2016"


def park_tree_count_of(records: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row, ``n``: the year's records whose park is keyed."""
    return global_count(keyed(of_year(records, year), PARK))


def park_tree_count(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Number of the year's treated trees that stand in a park."""
    return park_tree_count_of(injections(spark, folder), year)


PARK_TREE_COUNT_SQL = """
SELECT count(*) AS n FROM injections
WHERE list_year = 2016 AND park IS NOT NULL AND park <> ''
"""


def null_token_park_count_of(records: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row, ``n``: the year's records whose park is neither null nor one
    of the common missing-value markers (exact match)."""
    return global_count(of_year(records, year).where(is_present(PARK, NULL_MARKERS)))


def null_token_park_count(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Trees in a park when markers such as ``NA`` also mean no park."""
    return null_token_park_count_of(injections(spark, folder), year)


NULL_TOKEN_PARK_COUNT_SQL = """
SELECT count(*) AS n FROM injections
WHERE list_year = 2016 AND park IS NOT NULL
  AND park NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                   '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None',
                   'n/a', 'nan', 'null')
"""


# --- row selections ---------------------------------------------------------

def park_values_of(records: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``park`` of every record of the year, the empty string as null."""
    return of_year(records, year).select(empty_as_null(PARK))


def park_values(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The park column of one year's records, empty names as null."""
    return park_values_of(injections(spark, folder), year)


PARK_VALUES_SQL = "SELECT nullif(park, '') AS park FROM injections WHERE list_year = 2016"


def keyed_records_of(records: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The year's records whose park is keyed, all columns unchanged."""
    return keyed(of_year(records, year), PARK)


def keyed_records(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One year's records of trees standing in a park."""
    return keyed_records_of(injections(spark, folder), year)


KEYED_RECORDS_SQL = """
SELECT * FROM injections WHERE list_year = 2016 AND park IS NOT NULL AND park <> ''
"""


def missing_park_dropped_of(records: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The year's records whose park is not null; empty and blank names stay."""
    return of_year(records, year).where(F.col(PARK).isNotNull())


def missing_park_dropped(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One year's records without those whose park is null."""
    return missing_park_dropped_of(injections(spark, folder), year)


MISSING_PARK_DROPPED_SQL = "SELECT * FROM injections WHERE list_year = 2016 AND park IS NOT NULL"


def record_lines_of(records: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``line``: borough and park of every record, comma-joined, unquoted,
    nulls written as ``None``."""
    return of_year(records, year).select(format_line("borough", PARK).alias("line"))


def record_lines(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each record of one year as a 'borough,park' text line."""
    return record_lines_of(injections(spark, folder), year)


RECORD_LINES_SQL = """
SELECT coalesce(borough, 'None') || ',' || coalesce(park, 'None') AS line
FROM injections WHERE list_year = 2016
"""


# --- distinct parks and per-park counts --------------------------------------

def _keyed_parks(records: DataFrame, year: int) -> DataFrame:
    return distinct_values(keyed(of_year(records, year), PARK), PARK)


def park_list_of(records: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``park`` and ``pos``: the year's distinct keyed parks, numbered in order."""
    return with_position(_keyed_parks(records, year), PARK)


def park_list(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The distinct parks where trees were treated in one year, in order."""
    return park_list_of(injections(spark, folder), year)


PARK_LIST_SQL = """
SELECT park, row_number() OVER (ORDER BY park) AS pos
FROM (SELECT DISTINCT park FROM injections
      WHERE list_year = 2016 AND park IS NOT NULL AND park <> '')
"""


def park_list_text_of(records: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row, ``report``: the year's parks in order, one per line."""
    return text_report(_keyed_parks(records, year), PARK, PARK)


def park_list_text(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One year's sorted park list as a single text."""
    return park_list_text_of(injections(spark, folder), year)


PARK_LIST_TEXT_SQL = """
SELECT coalesce(string_agg(park || chr(10), '' ORDER BY park), '') AS report
FROM (SELECT DISTINCT park FROM injections
      WHERE list_year = 2016 AND park IS NOT NULL AND park <> '')
"""


def _park_counts(records: DataFrame, year: int) -> DataFrame:
    return group_count(keyed(of_year(records, year), PARK), PARK)


def park_counts_of(records: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``park``, ``n`` and ``pos``: records per keyed park, numbered in park order."""
    return with_position(_park_counts(records, year), PARK)


def park_counts(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Treated trees per park for one year, in park order."""
    return park_counts_of(injections(spark, folder), year)


PARK_COUNTS_SQL = """
SELECT park, count(*) AS n, row_number() OVER (ORDER BY park) AS pos
FROM injections
WHERE list_year = 2016 AND park IS NOT NULL AND park <> ''
GROUP BY park
"""


def park_counts_report(counts: DataFrame) -> DataFrame:
    """One row, ``report``: 'park,n' lines of :func:`park_counts` in pos order."""
    return text_report(report_lines(counts, PARK, "n"), "line", "pos")


def park_counts_skip_first_of(records: DataFrame, year: int = DEFAULT_YEAR, skip: int = DEFAULT_SKIP) -> DataFrame:
    """The rows of :func:`park_counts_of` whose ``pos`` is above ``skip``."""
    return park_counts_of(records, year).where(F.col("pos") > F.lit(skip))


def park_counts_skip_first(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, skip: int = DEFAULT_SKIP
) -> DataFrame:
    """One year's per-park counts in park order, without the first rows."""
    return park_counts_skip_first_of(injections(spark, folder), year, skip)


PARK_COUNTS_SKIP_FIRST_SQL = f"""
SELECT * FROM ({PARK_COUNTS_SQL}) WHERE pos > 1
"""


def park_counts_text_folder(
    spark: SparkSession, folder: str, out_dir: str | None = None, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Write one year's 'park,n' report as a folder of text files and return
    its ``line`` and ``pos``. Without ``out_dir`` a new folder is taken in the
    session's shared folder."""
    target = out_dir or run_dir(spark, "park_counts_report")
    lines = report_lines(park_counts(spark, folder, year), PARK, "n")
    write_text_report(lines, target)
    return lines


PARK_COUNTS_TEXT_FOLDER_SQL = f"""
SELECT park || ',' || CAST(n AS VARCHAR) AS line, pos FROM ({PARK_COUNTS_SQL})
"""


def park_counts_with_missing_of(records: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``park`` and ``n`` for every park value of the year; null parks form
    one group and the empty string another."""
    return group_count(of_year(records, year), PARK)


def park_counts_with_missing(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows per park value of one year, missing values kept as groups."""
    return park_counts_with_missing_of(injections(spark, folder), year)


PARK_COUNTS_WITH_MISSING_SQL = """
SELECT park, count(*) AS n FROM injections WHERE list_year = 2016 GROUP BY park
"""


def borough_counts_of(records: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``borough``, ``n`` and ``pos``: records per keyed borough, in order."""
    counts = group_count(keyed(of_year(records, year), "borough"), "borough")
    return with_position(counts, "borough")


def borough_counts(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Treated trees per borough for one year, in borough order."""
    return borough_counts_of(injections(spark, folder), year)


BOROUGH_COUNTS_SQL = """
SELECT borough, count(*) AS n, row_number() OVER (ORDER BY borough) AS pos
FROM injections
WHERE list_year = 2016 AND borough IS NOT NULL AND borough <> ''
GROUP BY borough
"""


def borough_counts_report(counts: DataFrame) -> DataFrame:
    """One row, ``report``: 'borough,n' lines in pos order."""
    return text_report(report_lines(counts, "borough", "n"), "line", "pos")


def park_column_fill_counts_of(records: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """For each keyed park, how many of its rows have a value (not null) in
    each other delivered field."""
    others = [c for c in FIELD_NAMES if c != PARK]
    return group_non_null_counts(keyed(of_year(records, year), PARK), PARK, others)


def park_column_fill_counts(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per park of one year, the filled rows of every other field."""
    return park_column_fill_counts_of(injections(spark, folder), year)


PARK_COLUMN_FILL_COUNTS_SQL = """
SELECT park, count(borough) AS borough, count(site_type) AS site_type,
       count(civic_no) AS civic_no, count(street) AS street,
       count(street_from) AS street_from, count(street_to) AS street_to,
       count(species) AS species, count(treated_on) AS treated_on,
       count(dbh_cm) AS dbh_cm, count(longitude) AS longitude,
       count(latitude) AS latitude, count(tree_id) AS tree_id
FROM injections
WHERE list_year = 2016 AND park IS NOT NULL AND park <> ''
GROUP BY park
"""


# --- top parks ---------------------------------------------------------------

def top_parks_of(records: DataFrame, year: int = DEFAULT_YEAR, k: int = DEFAULT_TOP) -> DataFrame:
    """``park``, ``n`` and ``pos``: the ``k`` keyed parks with most records,
    ties going to the smaller name, at the cut too."""
    return top_k(_park_counts(records, year), k, F.desc("n"), F.asc(PARK))


def top_parks(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, k: int = DEFAULT_TOP) -> DataFrame:
    """The ten parks with the most treated trees in one year."""
    return top_parks_of(injections(spark, folder), year, k)


TOP_PARKS_SQL = """
SELECT park, n, row_number() OVER (ORDER BY n DESC, park) AS pos
FROM (SELECT park, count(*) AS n FROM injections
      WHERE list_year = 2016 AND park IS NOT NULL AND park <> ''
      GROUP BY park)
ORDER BY n DESC, park
LIMIT 10
"""


def top_parks_report(top: DataFrame) -> DataFrame:
    """One row, ``report``: 'park,n' lines of :func:`top_parks` in pos order."""
    return text_report(report_lines(top, PARK, "n"), "line", "pos")


# --- two years ---------------------------------------------------------------

def common_parks_of(records: DataFrame, year: int = DEFAULT_YEAR, other: int = DEFAULT_PREVIOUS_YEAR) -> DataFrame:
    """``park`` and ``pos``: parks keyed in both years, in order.

    Each side is reduced to its distinct parks before the join, so a park
    with many records moves as one row per task, and the join matches each
    park once.
    """
    common = _keyed_parks(records, year).join(_keyed_parks(records, other), PARK, "inner")
    return with_position(common, PARK)


def common_parks(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, other: int = DEFAULT_PREVIOUS_YEAR
) -> DataFrame:
    """The parks where trees were treated in both of two years."""
    return common_parks_of(injections(spark, folder), year, other)


COMMON_PARKS_SQL = """
SELECT park, row_number() OVER (ORDER BY park) AS pos FROM (
  SELECT park FROM injections WHERE list_year = 2016 AND park IS NOT NULL AND park <> ''
  INTERSECT
  SELECT park FROM injections WHERE list_year = 2015 AND park IS NOT NULL AND park <> '')
"""


def park_list_report(parks: DataFrame) -> DataFrame:
    """One row, ``report``: the parks of a park list in pos order, one per line."""
    return text_report(parks, PARK, "pos")


def park_record_join_of(
    records: DataFrame,
    year: int = DEFAULT_YEAR,
    other: int = DEFAULT_PREVIOUS_YEAR,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Every pair of a keyed record of ``year`` and one of ``other`` in the
    same park: ``park``, ``cur_file``, ``cur_line_no``, ``prev_file``,
    ``prev_line_no``. A park with a records in one year and b in the other
    gives a times b pairs. A park with many records in either year is
    spread over a grid of tasks (see :func:`ashgrove.operators.skew.grid_join`),
    so no task produces a hot park's pairs alone."""
    cur = keyed(of_year(records, year), PARK).select(
        PARK, F.col("source_file").alias("cur_file"), F.col("line_no").alias("cur_line_no")
    )
    prev = keyed(of_year(records, other), PARK).select(
        PARK, F.col("source_file").alias("prev_file"), F.col("line_no").alias("prev_line_no")
    )
    return grid_join(cur, prev, PARK, rows_per_task)


def park_record_join(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, other: int = DEFAULT_PREVIOUS_YEAR
) -> DataFrame:
    """Records of two years paired by park."""
    return park_record_join_of(injections(spark, folder), year, other)


PARK_RECORD_JOIN_SQL = """
SELECT c.park, c.source_file AS cur_file, c.line_no AS cur_line_no,
       p.source_file AS prev_file, p.line_no AS prev_line_no
FROM injections c JOIN injections p ON c.park = p.park
WHERE c.list_year = 2016 AND p.list_year = 2015 AND c.park <> ''
"""


def park_record_groups_of(
    records: DataFrame,
    year: int = DEFAULT_YEAR,
    other: int = DEFAULT_PREVIOUS_YEAR,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """The records of :func:`park_record_join_of` by park, not yet paired: ``park``,
    ``n_pairs``, ``side`` (``cur`` or ``prev``), ``block`` and ``members`` (file and
    line of each record). It is as large as the two years, not as their product."""
    sides = {
        side: keyed(of_year(records, y), PARK).select(PARK, F.col("source_file").alias("file"), "line_no")
        for side, y in (("cur", year), ("prev", other))
    }
    return factorised_join(sides, PARK, rows_per_block)


def park_record_groups(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, other: int = DEFAULT_PREVIOUS_YEAR
) -> DataFrame:
    """Records of two years side by side in every park that both have."""
    return park_record_groups_of(injections(spark, folder), year, other)


def paired_records(groups: DataFrame) -> DataFrame:
    """The pairs that :func:`park_record_groups` stands for, as
    :func:`park_record_join` gives them; filter the groups first to pair some parks only."""
    pairs = expand_pairs(groups, PARK, "cur", "prev")
    names = [F.col(f"{side}.{field}").alias(f"{side}_{field}") for side in ("cur", "prev") for field in ("file", "line_no")]
    return pairs.select(PARK, *names)
