"""Byte-pair merges of a SentencePiece BPE model, run on many words at once.

The words of a batch lie end to end in one flat array of symbols. Each round
finds every word's best-ranked pair of neighbouring symbols with one segmented
minimum, merges those pairs in all words together, leftmost first, and closes
the gaps. A word leaves the arrays once none of its pairs is a piece.

The model's own rule is one merge at a time: best score first, leftmost among
equals. Several equal pairs of a word are merged in the same round only where
that gives the same result. A merged piece is *eager* when it can merge on at
an equal or better score; then pairs closer together than the longest piece
could affect each other, and only the first of such a cluster is merged.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np

SPACE = "▁"  # stands for a blank inside pieces
_SLOT_BITS = 19


class PieceModel:
    """Vocabulary of a BPE model with byte fallback, no text normalisation and
    a blank added before each text. ``model`` is the model file's content."""

    def __init__(self, model: bytes, cached_characters: int = 1_000_000):
        import sentencepiece

        vocab = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = vocab.get_piece_size()
        self.bos, self.eos, self.unk = vocab.bos_id(), vocab.eos_id(), vocab.unk_id()
        self.bytes_from = vocab.piece_to_id("<0x00>")
        pieces = [vocab.id_to_piece(i) for i in range(n)]
        merged = {p: i for i, p in enumerate(pieces) if not (vocab.is_byte(i) or vocab.is_control(i) or i == self.unk)}
        # Symbols are piece ids, then ids of characters that only occur inside pieces.
        symbols = dict(merged)
        for piece in merged:
            for c in piece:
                symbols.setdefault(c, n + len(symbols) - len(merged))
        self._other = n + len(symbols)  # every character that no piece holds
        self._of_character = np.full(0x110000, self._other, dtype=np.int64)
        for s, i in symbols.items():
            if len(s) == 1:
                self._of_character[ord(s)] = i
        self._n_pieces = n
        scores = np.array([vocab.get_score(i) for i in range(n)])
        rank = np.unique(-scores, return_inverse=True)[1]
        pairs = [
            (symbols[p[:k]] * (self._other + 1) + symbols[p[k:]], i)
            for p, i in merged.items()
            for k in range(1, len(p))
            if p[:k] in symbols and p[k:] in symbols
        ]
        keys, piece_of = np.array(pairs, dtype=np.int64).T
        self._worst = int(rank.max()) + 1
        self._eager = np.zeros(n, dtype=bool)
        for side in (keys // (self._other + 1), keys % (self._other + 1)):
            known = side < n
            part = side[known]
            self._eager[part[rank[part] >= rank[piece_of[known]]]] = True
        self._break_alone = self._of_character[ord("\n")] == self._other
        self._index_pairs(keys, piece_of, np.append(rank, self._worst))
        self._reach = max(map(len, merged))
        run = max((len(p) for p in merged if set(p) == {SPACE}), default=1)
        # No piece has a blank after another character, so merges never cross a
        # split before a blank. A long run of blanks sheds its longest piece
        # from the left, so it can be cut there too.
        self._segments = re.compile(f"{SPACE}{{{run}}}(?={SPACE}{{{2 * run}}})|{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self._cache: dict[str, bytes] = {}
        self._cached_characters, self._in_cache = cached_characters, 0
        surface = [p.replace(SPACE, " ").encode() for p in pieces]
        for i in range(n):
            if vocab.is_control(i):
                surface[i] = b""
            elif i == self.unk:
                surface[i] = " ⁇ ".encode()
            elif vocab.is_byte(i):
                surface[i] = bytes([i - self.bytes_from])
        self._surface = surface

    def _index_pairs(self, keys: np.ndarray, piece_of: np.ndarray, rank: np.ndarray) -> None:
        """A hash table from pairs to pieces, in levels: pairs that find their
        slot taken go to the next level. An empty slot holds no pair's key."""
        self._levels = []
        while len(keys):
            slot = self._slot(keys, len(self._levels))
            first = np.unique(slot, return_index=True)[1]
            table_keys = np.full(1 << _SLOT_BITS, -1, dtype=np.int64)
            table_piece = np.full(1 << _SLOT_BITS, len(rank) - 1, dtype=np.int32)
            table_keys[slot[first]], table_piece[slot[first]] = keys[first], piece_of[first]
            more = np.zeros(1 << _SLOT_BITS, dtype=bool)
            more[np.delete(slot, first)] = True
            self._levels.append((table_keys, table_piece, more))
            keys, piece_of = np.delete(keys, first), np.delete(piece_of, first)
        self._rank = rank

    @staticmethod
    def _slot(keys: np.ndarray, level: int) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
        return (mixed >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def _piece_of_pair(self, keys: np.ndarray) -> np.ndarray:
        """The piece each pair merges to; one past the last piece for none."""
        out = np.full(len(keys), len(self._rank) - 1, dtype=np.int64)
        ask = np.arange(len(keys))
        for level, (table_keys, table_piece, more) in enumerate(self._levels):
            slot = self._slot(keys, level)
            hit = table_keys[slot] == keys
            out[ask[hit]] = table_piece[slot[hit]]
            left = ~hit & more[slot]
            ask, keys = ask[left], keys[left]
        return out

    def _words(self, text: str) -> list[str]:
        """Parts of a text that merges never cross."""
        if not text:
            return []
        if "  " in text or text[0] == " " or SPACE in text:
            return self._segments(SPACE + text.replace(" ", SPACE))
        text = SPACE + text.replace(" ", " " + SPACE)
        if self._break_alone:  # a blank after each part marks where to split; it leaves empty parts, which have no ids
            text = text.replace("\n", " \n ")
        return text.split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids with begin and end id, as packed little-endian
        unsigned 32-bit integers."""
        begin, end = (np.array([i], dtype="<u4").tobytes() for i in (self.bos, self.eos))
        split = [self._words(t) for t in texts]
        if self._in_cache > self._cached_characters:
            self._cache.clear()
            self._in_cache = 0
        cache = self._cache
        new = list(set().union(*split).difference(cache))
        if new:
            cache.update(zip(new, self._encode_words(new)))
            self._in_cache += sum(map(len, new))
        return [b"".join([begin, *map(cache.__getitem__, words), end]) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, without the blank added before it."""
        listed = np.frombuffer(ids, dtype="<u4").tolist()
        out = b"".join(map(self._surface.__getitem__, listed))
        first = next((i for i in listed if self._surface[i]), self.unk)
        if out[:1] == b" " and first != self.unk and not self.bytes_from <= first < self.bytes_from + 256:
            out = out[1:]
        try:
            return out.decode()
        except UnicodeDecodeError:  # byte ids that form no character: one mark for each byte
            return re.sub("[\udc80-\udcff]", "�", out.decode(errors="surrogateescape"))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        place, symbol = self._merge(self._of_character[points], np.repeat(np.arange(len(words)), lengths))
        final = np.full(len(points), -1, dtype=np.int64)
        final[place] = symbol
        kept = np.append(0, np.cumsum(final >= 0))
        bounds = kept[np.append(0, np.cumsum(lengths))]
        ids = final[final >= 0]
        packed = ids.astype("<u4").tobytes()
        out = [packed[a:b] for a, b in pairwise((4 * bounds).tolist())]
        # Characters without a piece are spelled as the pieces of their bytes.
        characters = points[final >= 0]
        for w in np.unique(np.searchsorted(bounds, np.flatnonzero(ids >= self._n_pieces), side="right") - 1).tolist():
            spelled: list[int] = []
            for i in range(bounds[w], bounds[w + 1]):
                if ids[i] < self._n_pieces:
                    spelled.append(ids[i])
                else:
                    spelled += [self.bytes_from + x for x in chr(characters[i]).encode("utf-8", "surrogatepass")]
            out[w] = np.array(spelled, dtype="<u4").tobytes()
        return out

    def _merge(self, symbol: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rounds until no pair remains; returns each final symbol's
        place and id, not in order."""
        done_place, done_symbol = [], []
        place = np.arange(len(symbol))
        wary = np.zeros(int(word[-1]) + 1 if len(word) else 0, dtype=bool)
        while len(symbol):
            merged = self._piece_of_pair(symbol[:-1] * (self._other + 1) + symbol[1:])
            rank = np.append(np.where(word[:-1] == word[1:], self._rank[merged], self._worst), self._worst)
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(heads, len(word)))
            best = np.minimum.reduceat(rank, heads)
            active = np.repeat(best < self._worst, sizes)
            pick = np.flatnonzero(active & (rank == np.repeat(best, sizes)))
            if len(pick):
                piece, owner = merged[pick], word[pick]
                gap = np.append(len(symbol), np.diff(pick))
                gap[1:][owner[1:] != owner[:-1]] = len(symbol)
                # Of pairs that overlap in a row, every other one from the left.
                nth = np.arange(len(pick))
                apart = (nth - np.maximum.accumulate(np.where(gap > 1, nth, 0))) % 2 == 0
                eager = owner[self._eager[piece]]
                wary[eager] = True
                take = apart & (~wary[owner] | (gap > 2 * self._reach) | (gap == len(symbol)))
                wary[eager] = False
                pick = pick[take]
                symbol[pick] = piece[take]
            keep = active.copy()
            keep[pick + 1] = False
            if not active.all():
                done_place.append(place[~active])
                done_symbol.append(symbol[~active])
            symbol, word, place = symbol[keep], word[keep], place[keep]
        return np.concatenate(done_place or [place]), np.concatenate(done_symbol or [symbol])
