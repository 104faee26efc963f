"""Trees across lists and doses: which numbers name one tree, what trees received.

Rows with the same ``dose_id`` are copies of one dose, which counts once. A tree with very
many records or doses never gathers in one task: partial aggregates first reduce it to a
few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashgrove.operators.components import connected_components
from ashgrove.operators.skew import frequent_keys
from ashgrove.sources.published import latest, publish
from ashgrove.sources.tables import injections, read_table
from ashgrove.workspace import run_dir

YEAR = "list_year"

# --- numbers that name one tree ----------------------------------------------

# Degrees within which two numbers stand in the same spot, two to three metres here.
SAME_SPOT = 0.00003
_PER_DEGREE = 10**9  # coordinates have nine decimals at most


def _billionths(text: Column) -> Column:
    """A coordinate in whole billionths of a degree; null if it isn't plain."""
    plain = text.rlike(r"\A-?[0-9]{1,3}(?:\.[0-9]{1,9})?\z")
    return F.when(plain, (text.cast("decimal(12,9)") * _PER_DEGREE).cast("bigint"))


def tree_spots(records: DataFrame) -> DataFrame:
    """``tree_id``, ``x``, ``y``: where a tree's latest record with usable coordinates
    puts it, in billionths of a degree."""
    placed = records.select(
        "tree_id", YEAR, "loaded_at", "source_file", "line_no", _billionths(F.col("longitude")).alias("x"), _billionths(F.col("latitude")).alias("y")
    ).where("tree_id is not null and x is not null and y is not null")
    newest = placed.groupBy("tree_id").agg(F.max(F.struct(YEAR, "loaded_at", "source_file", "line_no", "x", "y")).alias("r"))
    return newest.select("tree_id", "r.x", "r.y")


def same_spot_groups(spots: DataFrame, within: float = SAME_SPOT) -> DataFrame:
    """``tree_id``, ``main_tree_id`` and ``n_trees`` for trees that stand ``within`` so
    many degrees of another, in both directions, or are linked by a chain of such trees.

    The map is cut into squares of that side. Trees of one square are always close to
    each other, so a square is a single node, however many trees it holds. Whether two
    neighbouring squares touch is told by the trees at their edges: for squares
    side by side the outermost ones, for squares that meet at a corner a sweep
    along their columns of trees, of which a square has a bounded number.
    """
    spark = spots.sparkSession
    home = run_dir(spark, "same_spot_trees")
    side = round(within * _PER_DEGREE)
    square = [F.floor(F.col(c) / F.lit(side)).alias(f"s{c}") for c in ("x", "y")]
    spots = spots.select("tree_id", "x", "y", *square)
    spots.write.parquet(f"{home}/spots")
    spots = spark.read.parquet(f"{home}/spots")
    squares = spots.groupBy("sx", "sy").agg(
        F.min("tree_id").alias("main"), F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("x", "y")]
    )
    squares.write.parquet(f"{home}/squares")
    squares = spark.read.parquet(f"{home}/squares")

    links = []
    for c, step in (("x", (1, 0)), ("y", (0, 1))):
        before = squares.select((F.col("sx") + step[0]).alias("sx"), (F.col("sy") + step[1]).alias("sy"), F.col("main").alias("a"), F.col(f"max_{c}").alias("edge"))
        links.append(squares.join(before, ["sx", "sy"]).where(F.col(f"min_{c}") - F.col("edge") <= side).select("a", F.col("main").alias("b")))

    columns = spots.groupBy("sx", "sy", "x").agg(F.min("y").alias("low"), F.max("y").alias("high"))
    for up in (1, -1):
        # Right square: its trees, lowest first. Left square: a tree reaches all trees up to its x plus the side.
        near, far = ("high", "low") if up == 1 else ("low", "high")
        left = columns.select((F.col("sx") + 1).alias("sx"), (F.col("sy") + up).alias("sy"), (F.col("x") + side).alias("at"), F.lit(1).alias("asks"), (F.col(near) * up).alias("y"))
        right = columns.select("sx", "sy", F.col("x").alias("at"), F.lit(0).alias("asks"), (F.col(far) * up).alias("y"))
        so_far = Window.partitionBy("sx", "sy").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
        swept = left.unionByName(right).withColumn("nearest", F.min(F.when(F.col("asks") == 0, F.col("y"))).over(so_far))
        met = swept.where((F.col("asks") == 1) & (F.col("nearest") - F.col("y") <= side)).select("sx", "sy").distinct()
        other = squares.select((F.col("sx") + 1).alias("sx"), (F.col("sy") + up).alias("sy"), F.col("main").alias("a"))
        links.append(met.join(other, ["sx", "sy"]).join(squares.select("sx", "sy", F.col("main").alias("b")), ["sx", "sy"]).select("a", "b"))

    edges = links[0].unionByName(links[1]).unionByName(links[2]).unionByName(links[3])
    groups = connected_components(edges, f"{home}/groups")
    named = squares.join(groups.withColumnRenamed("node", "main"), "main", "left").select("sx", "sy", "n", F.coalesce("component", "main").alias("main_tree_id"))
    sizes = named.groupBy("main_tree_id").agg(F.sum("n").alias("n_trees")).where("n_trees > 1")
    return spots.join(named.drop("n").join(sizes, "main_tree_id"), ["sx", "sy"]).select("tree_id", "main_tree_id", "n_trees")


def same_spot_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory numbers that probably name one tree, since they stand in one spot."""
    return same_spot_groups(tree_spots(injections(spark, folder)))


# --- doses ---------------------------------------------------------------------

def distinct_doses(doses: DataFrame) -> DataFrame:
    """Each dose of a known tree once."""
    return doses.where("tree_id is not null").select("dose_id", "tree_id", "dose_ml", "injected_at").distinct()


def dose_rates_of(doses: DataFrame, records: DataFrame) -> DataFrame:
    """For every tree and day with a dose: ``n_doses``, ``total_ml`` (null if an amount
    is missing), ``list_year`` and ``dbh_cm`` of the tree's record in force that day,
    and ``ml_per_cm``.

    That record is the tree's greatest by list year, then load, among those loaded
    before the day. Records and days of doses are laid in one order of time, and each
    day takes the greatest record so far; no day is compared with every record.
    """
    diameter = F.col("dbh_cm").try_cast("double")
    usable = F.col("dbh_cm").rlike(r"\A[0-9]+(?:\.[0-9]+)?\z") & (diameter > 0)
    measured = records.where(F.col("tree_id").isNotNull() & usable)
    measured = measured.select("tree_id", YEAR, "loaded_at", "source_file", "line_no", diameter.alias("dbh_cm"))
    # Records loaded on one day are in force from the next on, whatever their hour.
    record = F.struct(YEAR, "loaded_at", "source_file", "line_no", "dbh_cm")
    loads = measured.select("tree_id", F.to_date("loaded_at").alias("day"), record.alias("record"))
    # Most trees have few records a day. To reduce these first would only shuffle them twice.
    if often := frequent_keys(records, "tree_id"):
        listed_often = F.col("tree_id").isin(often)
        loads = loads.where(~listed_often).unionByName(loads.where(listed_often).groupBy("tree_id", "day").agg(F.max("record").alias("record")))
    days = distinct_doses(doses).groupBy("tree_id", F.to_date("injected_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_doses"), F.when(F.count("dose_ml") == F.count(F.lit(1)), F.sum("dose_ml")).alias("total_ml")
    )
    in_time = Window.partitionBy("tree_id").orderBy("day", F.asc_nulls_last("n_doses")).rowsBetween(Window.unboundedPreceding, 0)
    joined = days.unionByName(loads, allowMissingColumns=True).withColumn("record", F.max("record").over(in_time))
    return joined.where("n_doses is not null").select(
        "tree_id",
        F.col("day").alias("treated_date"),
        "n_doses",
        "total_ml",
        f"record.{YEAR}",
        "record.dbh_cm",
        (F.col("total_ml") / F.col("record.dbh_cm")).alias("ml_per_cm"),
    )


def dose_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Millilitres for each centimetre of trunk, by tree and day, to find trees dosed
    too weakly or strongly."""
    return dose_rates_of(read_table(spark, folder, "doses"), injections(spark, folder))


DOSE_RATES_SQL = r"""
WITH d AS (
  SELECT tree_id, CAST(injected_at AS date) AS treated_date, count(*) AS n_doses,
         CASE WHEN count(dose_ml) = count(*) THEN sum(dose_ml) END AS total_ml
  FROM (SELECT DISTINCT dose_id, tree_id, dose_ml, injected_at FROM doses WHERE tree_id IS NOT NULL) GROUP BY ALL),
r AS (
  SELECT tree_id, list_year, loaded_at, source_file, line_no, CAST(dbh_cm AS double) AS dbh_cm FROM injections
  WHERE regexp_full_match(dbh_cm, '[0-9]+(\.[0-9]+)?') AND CAST(dbh_cm AS double) > 0)
SELECT d.*, r.list_year, r.dbh_cm, d.total_ml / r.dbh_cm AS ml_per_cm
FROM d LEFT JOIN r ON r.tree_id = d.tree_id AND r.loaded_at < d.treated_date
QUALIFY row_number() OVER (PARTITION BY d.tree_id, d.treated_date
  ORDER BY r.list_year DESC NULLS LAST, r.loaded_at DESC, r.source_file DESC, r.line_no DESC, r.dbh_cm DESC) = 1
"""


def unmatched_treatments_of(records: DataFrame, doses: DataFrame) -> DataFrame:
    """Trees listed in a year without a dose in it, and trees dosed but not listed:
    ``list_year``, ``tree_id``, ``n_records``, ``n_doses``, ``total_ml``. Only years that
    have both lists and doses are compared, a year without either among all its trees too."""
    listed = records.groupBy(YEAR, "tree_id").agg(F.count(F.lit(1)).alias("n_records"))
    once = doses.select("dose_id", "tree_id", "dose_ml", F.year("injected_at").alias(YEAR)).distinct()
    dosed = once.groupBy(YEAR, "tree_id").agg(F.count(F.lit(1)).alias("n_doses"), F.sum("dose_ml").alias("total_ml"))
    both = listed.select(YEAR).distinct().join(dosed.select(YEAR).distinct(), YEAR)
    side = [rows.where("tree_id is not null") for rows in (listed, dosed)]
    joined = side[0].join(side[1], [YEAR, "tree_id"], "full").where("n_records is null or n_doses is null")
    zero = F.lit(0).cast("bigint")
    return joined.join(F.broadcast(both), YEAR, "left_semi").select(
        YEAR, "tree_id", F.coalesce("n_records", zero).alias("n_records"), F.coalesce("n_doses", zero).alias("n_doses"), F.coalesce("total_ml", F.lit(0.0)).alias("total_ml")
    )


def unmatched_treatments(spark: SparkSession, folder: str) -> DataFrame:
    """Trees that the lists and the doses disagree on."""
    return unmatched_treatments_of(injections(spark, folder), read_table(spark, folder, "doses"))


UNMATCHED_TREATMENTS_SQL = """
WITH d AS (SELECT DISTINCT dose_id, tree_id, dose_ml, CAST(year(injected_at) AS integer) AS list_year FROM doses),
years AS (SELECT list_year FROM injections INTERSECT SELECT list_year FROM d),
a AS (SELECT list_year, tree_id, count(*) AS n FROM injections WHERE tree_id IS NOT NULL GROUP BY ALL),
b AS (SELECT list_year, tree_id, count(*) AS n, sum(dose_ml) AS ml FROM d WHERE tree_id IS NOT NULL GROUP BY ALL)
SELECT list_year, tree_id, coalesce(a.n, 0) AS n_records, coalesce(b.n, 0) AS n_doses, coalesce(b.ml, 0) AS total_ml
FROM a FULL JOIN b USING (list_year, tree_id)
WHERE (a.n IS NULL OR b.n IS NULL) AND list_year IN (SELECT list_year FROM years)
"""

# --- how many trees --------------------------------------------------------------

# 2**14 registers put an estimate within 1 % of the exact number two times in three.
_SKETCH_BITS = 14


def update_tree_summaries(records: DataFrame, home: str) -> DataFrame:
    """Bring the summaries kept under ``home`` up to date with ``records`` and return
    them: ``list_year``, ``borough`` and ``trees``, a sketch of the different trees. Records may
    come in any order and more than once."""
    spark = records.sparkSession
    new = records.groupBy(YEAR, "borough").agg(F.hll_sketch_agg("tree_id", F.lit(_SKETCH_BITS)).alias("trees"))
    known, version = latest(spark, home)
    if known is not None:
        new = known.unionByName(new).groupBy(YEAR, "borough").agg(F.hll_union_agg("trees").alias("trees"))
    publish(new, home, version + 1)
    return latest(spark, home)[0]


def trees_between(summaries: DataFrame, first: int, last: int, boroughs: list[str] | None = None) -> DataFrame:
    """``n_trees``: about how many different trees were treated in these years and
    boroughs (all if none are named), from the summaries alone."""
    chosen = summaries.where(F.col(YEAR).between(first, last))
    if boroughs is not None:
        chosen = chosen.where(F.col("borough").isin(boroughs))
    count = F.hll_sketch_estimate(F.hll_union_agg("trees")).cast("double")
    return chosen.agg(F.coalesce(count, F.lit(0.0)).alias("n_trees"))


def trees_in_every_span(summaries: DataFrame) -> DataFrame:
    """``first_year``, ``last_year``, ``borough``, ``n_trees`` for every span of years that
    begins and ends with one of the lists; a null borough stands for all."""
    years = F.array(*[F.lit(r[0]) for r in summaries.select(YEAR).distinct().orderBy(YEAR).collect()]).cast("array<int>")

    def spans(rows: DataFrame) -> DataFrame:
        begins = rows.withColumn("first_year", F.explode(F.filter(years, lambda y: y <= F.col(YEAR))))
        return begins.withColumn("last_year", F.explode(F.filter(years, lambda y: y >= F.col(YEAR))))

    n_trees = F.hll_sketch_estimate(F.hll_union_agg("trees")).cast("double").alias("n_trees")
    of_borough = spans(summaries.where("borough != ''")).groupBy("first_year", "last_year", "borough").agg(n_trees).where("n_trees > 0")
    of_year = summaries.groupBy(YEAR).agg(F.hll_union_agg("trees").alias("trees"))
    of_all = spans(of_year).groupBy("first_year", "last_year").agg(n_trees)
    return of_borough.unionByName(of_all.withColumn("borough", F.lit(None).cast("string")))


def distinct_tree_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """About how many different trees were treated in every span of years, in all and
    by borough."""
    return trees_in_every_span(update_tree_summaries(injections(spark, folder), run_dir(spark, "tree_summaries")))
