"""A corpus from raw documents to training tokens, in five stages.

Each stage takes (spark, docs, dataset folder) and returns the documents it
keeps; ``run`` writes every stage's result as Parquet in the shared folder and
reads it again, so a lost executor never costs more than one stage.

All stages but the last return the columns they were given, with ``n_chars``
that of the text as it then is. Columns beyond those of ``documents`` are set aside
while a stage works, so their names can't clash with its own. Null and empty texts
end at the first stage; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrove.llm import mixture, ngram_join, quality_rules, repeated_passages, sentencepiece_codec
from ashgrove.llm.joins import join_few, put_back, set_aside
from ashgrove.sources.tables import read_table
from ashgrove.workspace import run_dir, store


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _over_documents(stage: Stage) -> Stage:
    """``stage`` for documents with any columns; it sees those of ``documents`` only."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        kept = stage(spark, set_aside(docs, *DOCUMENT_COLUMNS), sf_dir)
        return put_back(kept.withColumn("n_chars", F.char_length("text").cast("bigint")), docs.columns)

    return run


@_over_documents
def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject, and boilerplate lines
    from the others."""
    verdicts = quality_rules.judge(docs).where("kept").select("doc_id", "text_hash", "boilerplate")
    kept = join_few(docs.withColumn("text_hash", F.xxhash64("text")), verdicts.dropDuplicates(["doc_id", "text_hash"]), "inner", on=["doc_id", "text_hash"])
    has_lines = F.col("boilerplate").isNotNull()
    # Other texts stay out of Python.
    cleaned = quality_rules.without_lines(F.when(has_lines, F.col("text")), "boilerplate")
    return kept.withColumn("text", F.when(has_lines, cleaned).otherwise(F.col("text")))


@_over_documents
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group of near
    duplicates."""
    copies = ngram_join.near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return join_few(docs, copies, "left_anti")


@_over_documents
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that occur earlier in the corpus, and drops documents of
    which nothing is left."""
    kept = repeated_passages.without_repeats(docs)
    is_cut = F.col("repeated_spans").isNotNull()
    left = kept.where(~is_cut | repeated_passages.has_left("text", "repeated_spans"))
    # Whole texts stay out of Python. One call inside the other shares a Python worker.
    cut = repeated_passages.as_text(repeated_passages.kept_bytes(F.when(is_cut, F.col("text")), "repeated_spans"))
    return left.withColumn("text", F.when(is_cut, cut).otherwise(F.col("text")))


@_over_documents
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples the documents to the standard weights, as many tokens as there
    are; a document may come twice."""
    return mixture.mix(mixture.with_groups(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each document's packed ``token_ids``, their number ``n_tokens``, and
    whether they give back its text, ``decodes``; earlier columns of these names are
    replaced."""
    coded = docs.withColumn("__coded", sentencepiece_codec.round_trip("text", sentencepiece_codec.read_model()))
    return coded.withColumns(
        {
            "token_ids": F.col("__coded.token_ids"),
            "n_tokens": (F.octet_length("__coded.token_ids") / 4).cast("bigint"),
            "decodes": F.col("__coded.decoded") == F.col("text"),
        }
    ).drop("__coded")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", drop_repeated_passages),
    ("mixing sources", mix_sources),
    ("SentencePiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a dataset folder."""
    home = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, sf_dir), f"{home}/{i}")
    return docs
