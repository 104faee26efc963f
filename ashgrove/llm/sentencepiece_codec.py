"""SentencePiece encoding and decoding of text columns.

Gives the ids of the sentencepiece library's own encoder for BPE models (with
begin and end ids, no sampling) and the text of its decoder. Ids travel as
packed little-endian unsigned 32-bit integers, the layout training loaders map
into memory.

Null and empty texts give the begin and end id alone; null ids decode to the
empty text. Repeated and very long texts need nothing special: each row stands
alone, words are merged in slices of bounded size, and no row is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrove.llm.piece_bpe import PieceModel
from ashgrove.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"

# Characters of text taken from a batch at once; with one slice's ids and texts sent on
# before the next is read, this bounds a task's memory.
SLICE_CHARS = 250_000


def read_model(path: str | None = None) -> bytes:
    """The model file's content; by default the BPE model in ``TOKENIZER_DIR``.
    Only the Spark driver reads the file; tasks get its content."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def encoded(text: Column | str, model: bytes) -> Column:
    """Packed token ids of a text column."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = PieceModel(model)
        for texts in batches:
            for part in _slices(texts):
                yield pa.array(pieces.encode(part), pa.binary())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "binary")(text)


def decoded(ids: Column | str, model: bytes) -> Column:
    """Text of a column of packed token ids."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = PieceModel(model)
        for packed in batches:
            yield pa.array([pieces.decode(x) if x else "" for x in packed.to_pylist()], pa.string())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string")(ids)


def round_trip(text: Column | str, model: bytes) -> Column:
    """A struct of a text's packed ``token_ids`` and ``decoded``, the text they give.
    One model in memory serves both ways."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = PieceModel(model)
        for texts in batches:
            for part in _slices(texts):
                ids = pieces.encode(part)
                columns = [pa.array(ids, pa.binary()), pa.array(map(pieces.decode, ids), pa.string())]
                yield pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "token_ids binary, decoded string")(text)


def encode_documents(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (packed) and ``n_tokens``; an earlier column
    of these names is replaced."""
    return docs.withColumn("token_ids", encoded(F.col(f"`{text}`"), model)).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("bigint")
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its number of tokens, the SHA-256 of its packed ids
    and the SHA-256 of the text decoded from them. Two tokenizer versions agree
    on a corpus when their digests do."""
    docs = read_table(spark, folder, "documents").select("doc_id", round_trip("text", read_model()).alias("coded"))
    return docs.select(
        "doc_id",
        (F.octet_length("coded.token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("coded.token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
