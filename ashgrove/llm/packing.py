"""Token ids packed into rows of equal length, ready for training.

Documents are encoded with a byte-level vocabulary, closed with an end-of-text
id, and cut into pieces no longer than a row. The pieces of a block of
documents are placed longest first, each into the row with the least room that
still holds it; a segment tree over room sizes finds that row in logarithmic
time. Rows that are nearly full at the end of a block are written, the others
take pieces of the next block, so little is padded.

A packed row says which documents its segments come from and where each piece
starts in its document, so every document can be put together again exactly.
Null and empty texts give a segment with the end-of-text id alone. Each task
packs the documents it reads: nothing is shuffled, and a task holds one block.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ashgrove.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's training text was split into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ROW_TOKENS = 2048
# Tokens a task gathers before it packs them.
BLOCK_TOKENS = 4_000_000

PACKED_SCHEMA = (
    "token_ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>,"
    " doc_ids array<bigint>, doc_offsets array<bigint>"
)


class RoomTree:
    """Open rows by the room left in them; finds the tightest fit."""

    def __init__(self, most: int):
        self._leaves = 1 << most.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, room: int, by: int) -> None:
        at = room + self._leaves
        while at:
            self._count[at] += by
            at >>= 1

    def put(self, row: int, room: int) -> None:
        self._rows[room].append(row)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes a row with the least room of at least ``need`` and returns
        it with its room."""
        at = need + self._leaves
        while not self._count[at]:
            while at & 1:  # a right child: nothing larger below this parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self._leaves:
            at *= 2
            if not self._count[at]:
                at += 1
        room = at - self._leaves
        self._add(room, -1)
        return self._rows[room].pop(), room


def best_fit_decreasing(lengths: list[int], row_tokens: int, open_room: list[int] = ()) -> list[int]:
    """The row of each piece. Rows 0, 1, ... are the open ones, with the room
    given; new rows follow. No piece may be longer than a row."""
    tree = RoomTree(row_tokens)
    for row, room in enumerate(open_room):
        tree.put(row, room)
    rows, n_rows = [0] * len(lengths), len(open_room)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = tree.take(lengths[i])
        if found is None:
            found, n_rows = (n_rows, row_tokens), n_rows + 1
        rows[i] = found[0]
        tree.put(found[0], found[1] - lengths[i])
    return rows


def _packed_row(pieces: list[tuple[int, int, np.ndarray]], row_tokens: int, pad: int) -> tuple:
    ids = np.full(row_tokens, pad, dtype="<u2")
    ends = np.cumsum([len(p) for _, _, p in pieces]).tolist()
    ids[: ends[-1]] = np.concatenate([p for _, _, p in pieces])
    starts = [0, *ends[:-1]]
    return ids.tobytes(), ends[-1], [0, *ends], starts, [d for d, _, _ in pieces], [o for _, o, _ in pieces]


def pack_documents(docs: DataFrame, vocabulary: bytes, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """The texts of ``docs`` (``doc_id``, ``text``) as packed rows:

    - ``token_ids``: ``row_tokens`` little-endian unsigned 16-bit ids, padded
      with the end-of-text id; ``n_tokens`` of them are not padding;
    - ``cu_seqlens``: 0 and the end of each segment, as attention kernels take it;
    - ``position_resets``: where position ids start again from 0;
    - ``doc_ids``, ``doc_offsets``: each segment's document and its place there.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, vocabulary.splitlines())}
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        end = np.array([len(ranks)], dtype="<u2")
        rows: list[list[tuple[int, int, np.ndarray]]] = []
        pieces: list[tuple[int, int, np.ndarray]] = []
        held = 0

        def pack(last: bool) -> Iterator[pd.DataFrame]:
            nonlocal rows, pieces, held
            room = [row_tokens - sum(len(p) for _, _, p in row) for row in rows]
            for piece, row in zip(pieces, best_fit_decreasing([len(p) for _, _, p in pieces], row_tokens, room)):
                while row >= len(rows):
                    rows.append([])
                rows[row].append(piece)
            full = [last or sum(len(p) for _, _, p in row) > 0.98 * row_tokens for row in rows]
            done = [_packed_row(row, row_tokens, int(end[0])) for row, is_full in zip(rows, full) if is_full]
            rows, pieces, held = [row for row, is_full in zip(rows, full) if not is_full], [], 0
            names = [field.split()[0] for field in PACKED_SCHEMA.split(", ")]
            for i in range(0, len(done), 1000):
                yield pd.DataFrame(done[i : i + 1000], columns=names)

        for docs in batches:
            for doc_id, text in zip(docs["doc_id"].tolist(), docs["text"]):
                ids = np.append(np.array(encoding.encode_ordinary(text or ""), dtype="<u2"), end)
                pieces += [(doc_id, at, ids[at : at + row_tokens]) for at in range(0, len(ids), row_tokens)]
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield from pack(last=False)
        yield from pack(last=True)

    return docs.select("doc_id", "text").mapInPandas(run, PACKED_SCHEMA)


def read_vocabulary(path: str | None = None) -> bytes:
    """A vocabulary file of ranks; by default the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as f:
        return f.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus in packed rows of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), read_vocabulary())
