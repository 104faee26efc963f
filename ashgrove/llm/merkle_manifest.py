"""A Merkle manifest of a corpus, and proofs that its documents are unchanged.

Every document is a leaf, named by the SHA-256 digest of its fields. Within a
language, leaves stand in the order of their ids; every eight neighbours become
one node, the digest of theirs, until one node is left. The languages' last
nodes are joined in the same way into the root. Whoever knows the root can check
one document from the digests beside its path, without any other document.

The levels are stored from the bottom up, a row for each node with the digests of
its children and a link to its parent. A recursive query then climbs from every
leaf at once: each step puts the digest carried along in its place among the
children, takes the others as siblings, and moves on to the parent.

Nodes near the root lie on the paths of very many leaves. They are stored once for
every 4,096 leaves below them, so no row meets more than that in a join, however
large a language is. Leaves are numbered by a sort over many tasks.

A null field has a digest of its own, unlike that of an empty one. Documents
without a language form one group, the first. Rows that share an id are leaves of
their own, in the order of their digests. An empty corpus has no root and no
proofs. Columns not named as fields play no part.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrove.llm.joins import join_few
from ashgrove.operators.ranking import with_position
from ashgrove.sources.tables import read_table
from ashgrove.workspace import RunTables, store

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
CHILDREN = 8
_LEAVES_PER_COPY = 4096
_DIGEST_BYTES = 32

_CLIMB = f"""
WITH RECURSIVE climb (leaf, step, digest, siblings, tree, level, place) AS (
  SELECT leaf, 0, found, CAST(NULL AS BINARY), up_tree, up_level, up_place FROM {{leaves}}
  UNION ALL
  SELECT c.leaf, c.step + 1,
         unhex(sha2(lower(hex(overlay(n.children PLACING c.digest FROM own(c.place) FOR {_DIGEST_BYTES}))), 256)),
         overlay(n.children PLACING X'' FROM own(c.place) FOR {_DIGEST_BYTES}),
         n.up_tree, n.up_level, n.up_place
  FROM climb c JOIN {{nodes}} n
    ON n.tree = c.tree AND n.level = c.level AND n.place = c.place DIV {CHILDREN} AND n.copy = c.leaf DIV {_LEAVES_PER_COPY}
)
SELECT leaf, step, siblings, CASE WHEN tree IS NULL THEN digest END AS top FROM climb
""".replace("own(c.place)", f"CAST(c.place % {CHILDREN} * {_DIGEST_BYTES} + 1 AS INT)")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _as_text(digest: Column | str) -> Column:
    return F.lower(F.hex(digest))


def record_digest(*fields: Column) -> Column:
    """Digest of a record: each field as its length in bytes, a colon and its
    value, or a dash if it is null."""
    texts = [f.cast("string") for f in fields]
    return _digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _build(nodes: DataFrame, home: str) -> DataFrame:
    """All nodes above ``nodes`` (``tree``, ``place`` from 0, ``n`` nodes in the
    tree, ``digest``, ``first`` and ``last`` leaf), with their ``level``, ``children``."""
    spark, level = nodes.sparkSession, 0
    parent = F.floor(F.col("place") / CHILDREN).alias("place")
    while level == 0 or not nodes.where("n > 1").isEmpty():
        level += 1
        runs = nodes.where("n > 1").groupBy("tree", parent, F.ceil(F.col("n") / CHILDREN).alias("n")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("run"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        children = F.aggregate("run", F.lit(b""), lambda all, child: F.concat(all, child["digest"]))
        runs = runs.withColumn("children", children).withColumn("digest", _digest(_as_text("children"))).drop("run")
        nodes = store(runs.withColumn("level", F.lit(level)), f"{home}/{level}")
    return spark.read.parquet(*[f"{home}/{k}" for k in range(1, level + 1)])


@contextmanager
def _recursion_of_any_size(spark: SparkSession) -> Iterator[None]:
    """Spark stops recursive queries at a number of rows; a corpus has more."""
    setting = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def prove(records: DataFrame, group: str = "lang", order: str = "doc_id") -> DataFrame:
    """Proofs for ``records``, which have ``leaf``, the digest that enters the
    manifest, and ``found``, that of the record as it is now (both binary).

    Returns ``order`` with ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest
    of all siblings from the leaf to the root), ``folded_root`` (the root that
    ``found`` leads to) and ``verified``, whether it is the true one.
    """
    spark = records.sparkSession
    tables = RunTables(spark, "merkle_manifest")

    # Null first, then by value.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("name")
    leaves = records.select(F.col(order).alias("id"), name, "leaf", "found")
    leaves = with_position(leaves, "name", "id", "leaf", "found", name="at", home=tables.path("ordered"))
    trees = leaves.groupBy("name").agg(F.min("at").alias("tree"), F.count(F.lit(1)).alias("n"))
    leaves = join_few(leaves, trees, "inner", on="name", tables=tables, name="trees").select(
        "id", "tree", F.lit(0).alias("level"), (F.col("at") - F.col("tree")).alias("place"), "n", "leaf", "found", "at"
    )
    leaves = tables.keep(leaves, "leaves")
    tables.drop_all_but("leaves")
    bottom = leaves.select("tree", "level", "place", "n", F.col("leaf").alias("digest"), F.col("at").alias("first"), F.col("at").alias("last"))
    nodes = _build(bottom, tables.path("languages"))

    # The trees' last nodes are the leaves of one more tree, number 0.
    tops = nodes.select(bottom.columns).unionByName(bottom).where("n = 1").drop("level", "n", "place")
    tops = tables.keep(with_position(tops, "tree", name="nth"), "tops")
    n_tops = tops.count()
    upper = tops.select(F.lit(0).cast("bigint").alias("tree"), (F.col("nth") - 1).alias("place"), F.lit(n_tops).cast("bigint").alias("n"), "digest", "first", "last")
    above = _build(upper, tables.path("root"))
    root = (above if n_tops > 1 else upper).where("n = 1").select(_as_text("digest")).first()
    root = F.lit(root[0] if root else None).cast("string")

    links = tops.select("tree", (F.col("nth") - 1).alias("top"), _as_text("digest").alias("subroot"))

    def linked(rows: DataFrame) -> DataFrame:
        """``rows`` with the tree and level of their parent, and their place beside
        its other children's; nulls for the root."""
        is_top, has_root = F.col("n") == 1, (F.col("tree") > 0) & F.lit(n_tops > 1)
        return rows.withColumns(
            {
                "up_tree": F.when(~is_top, F.col("tree")).when(has_root, F.lit(0)),
                "up_level": F.when(~is_top, F.col("level") + 1).when(has_root, F.lit(1)),
                "up_place": F.when(~is_top, F.col("place")).when(has_root, F.col("top")),
            }
        )

    nodes = linked(join_few(nodes.unionByName(above), links, "left", on="tree"))
    copies = F.explode(F.sequence(F.floor(F.col("first") / _LEAVES_PER_COPY), F.floor(F.col("last") / _LEAVES_PER_COPY)))
    nodes = tables.keep(nodes.select("tree", "level", "place", "children", "up_tree", "up_level", "up_place", copies.alias("copy")), "nodes")
    tables.drop_all_but("leaves", "tops", "nodes")
    leaves = join_few(leaves, links, "left", on="tree")
    with _recursion_of_any_size(spark):
        start = linked(leaves).select(F.col("at").alias("leaf"), "found", "up_tree", "up_level", "up_place")
        climbed = tables.keep(spark.sql(_CLIMB, leaves=start, nodes=nodes), "climbed")
    tables.drop_all_but("leaves", "tops", "climbed")

    steps = climbed.groupBy(F.col("leaf").alias("at")).agg(
        F.array_sort(F.collect_list(F.when(F.col("step") > 0, F.struct("step", "siblings")))).alias("steps"),
        F.max("top").alias("folded"),
    )
    proof = F.sha2(F.array_join(F.transform("steps", lambda s: _as_text(s["siblings"])), ""), 256)
    return leaves.join(steps, "at").select(
        F.col("id").alias(order),
        _as_text("leaf").alias("leaf"),
        "subroot",
        root.alias("root"),
        proof.alias("proof_sha256"),
        _as_text("folded").alias("folded_root"),
        (_as_text("folded") == root).alias("verified"),
    )


def with_digests(docs: DataFrame, found_text: Column, fields: Sequence[str] = FIELDS) -> DataFrame:
    """``docs`` with ``leaf`` and ``found``, their digests with their own text and
    with ``found_text``; other columns are left out."""
    now = [found_text if f == "text" else F.col(f) for f in fields]
    return docs.select("doc_id", "lang", record_digest(*map(F.col, fields)).alias("leaf"), record_digest(*now).alias("found"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs for every document, a third of which are checked after their
    capital letters A to Z were turned into small ones."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(tampered, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    return prove(with_digests(read_table(spark, folder, "documents"), text))
