"""Byte-pair encoding and decoding of texts, in batches.

A text is split into pieces by the vocabulary's pattern. The words of a batch
that were not met before are merged together: short pieces are rows of a matrix,
and in each round every row joins its pair of lowest rank, found by binary
search over the sorted pairs. Long pieces lie in one flat array instead.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import functions as F

from keysync.llm.words import span_codes, utf8_column

#: How byte-level vocabularies split a text before merging.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Places for words remembered between batches, a power of two, in 16 bytes each. A new word takes the place of an older one.
REMEMBERED = 1 << 21
#: Ids remembered with them; beyond that number, all words are forgotten.
POOL = 1 << 23
#: Pieces of up to so many bytes are merged in a matrix of that width.
WIDTHS = (8, 16, 32)
#: Texts encoded together.
TEXTS = 1_000
#: Bytes of text encoded at once, about.
CHUNK_BYTES = 1 << 21
#: A piece ends between a letter and one of these.
_AFTER_LETTER = np.array([b != 32 and b < 128 and not chr(b).isalnum() for b in range(256)])
_LETTER = np.isin(np.arange(256), list(b",.;:!?\n"))
_LETTER = np.isin(np.arange(256) | 32, np.arange(97, 123)) & (np.arange(256) < 128)
#: Whether two bytes end in a letter, of one byte or of two.
_ENDS_IN_LETTER = np.tile(_LETTER, (256, 1))
for _lead in range(0xC2, 0xE0):
    _ENDS_IN_LETTER[_lead, 0x80:0xC0] = [bool(regex.match(r"\p{L}", chr((_lead & 31) << 6 | low))) for low in range(64)]
#: Bytes that can follow a space where a text is cut: none that may begin more white space.
_AFTER_SPACE = np.ones(256, dtype=bool)
_AFTER_SPACE[:33] = False
_AFTER_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable Latin-1 for itself, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """A byte-level vocabulary with its merges, from the text of its JSON file."""

    def __init__(self, text: str) -> None:
        file = json.loads(text)
        letters = _byte_letters()
        ids: dict[str, int] = file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.content = [b""] * size
        for token, number in ids.items():
            self.content[number] = bytes(letters[c] for c in token)
        for token, number in self.special.items():
            self.content[number] = token.encode()
        self.of_byte = np.zeros(256, dtype=np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = ids[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs, self.rank = pairs[order], order
        self.joined = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # A special token must not be cut.
        self.whole = any(" " in token or "\n" in token for token in self.special)
        self.after_letter = _AFTER_LETTER.copy()
        self.after_letter[list("".join(self.special).encode())] = False
        self.lettered = any(token.isalpha() for token in self.special)
        self.first_rank = self._ranks(*(x.reshape(-1) for x in np.meshgrid(self.of_byte, self.of_byte, indexing="ij")))
        self.token_bytes = np.frombuffer(b"".join(self.content), dtype=np.uint8)
        self.token_ends = np.concatenate([[0], np.cumsum([len(c) for c in self.content])])
        self._forget()

    def _forget(self, room: int = 0) -> None:
        """Start with no words known, and a pool for at least `room` ids.

        A word has two places, by the low and by the high bits of its hash. An empty place holds a hash that belongs elsewhere.
        """
        self.known = ~np.arange(REMEMBERED, dtype=np.uint64)
        self.place = np.zeros((REMEMBERED, 2), dtype=np.int32)
        self.pool = np.empty(max(POOL, room), dtype=np.uint32)
        self.used = 0

    def _ranks(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or the number of merges if they don't join."""
        key = (one.astype(np.int64) << 32) | two
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.rank[at], len(self.pairs))

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces, given as bytes one after the other and the size of each, and how many each has."""
        begin = np.cumsum(sizes) - sizes
        counts = np.zeros(len(sizes), dtype=np.int64)
        owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        low = 0
        for width in WIDTHS:
            own = np.flatnonzero((sizes > low) & (sizes <= width))
            for piece, ids in self._merge_rows(data, begin[own], sizes[own], width):
                counts[own[piece]] = ids.shape[1] - (ids < 0).sum(axis=1)
                owners.append(np.repeat(own[piece], counts[own[piece]]))
                found.append(ids[ids >= 0])
            low = width
        own = np.flatnonzero(sizes > low)
        if len(own):
            at = np.repeat(begin[own] - np.cumsum(sizes[own]) + sizes[own], sizes[own]) + np.arange(sizes[own].sum())
            ids, counts[own] = self._merge_long(data[at], sizes[own])
            owners.append(np.repeat(own, counts[own]))
            found.append(ids)
        owner = np.concatenate(owners)
        return np.concatenate(found)[np.argsort(owner, kind="stable")].astype(np.uint32), counts

    def _merge_rows(
        self, data: np.ndarray, begin: np.ndarray, sizes: np.ndarray, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge pieces of at most `width` bytes: (their numbers, a row of ids for each with -1 behind the last)."""
        none = len(self.joined)
        inside = np.arange(width) < sizes[:, None]
        raw = data[np.where(inside, begin[:, None] + np.arange(width), 0)].astype(np.int64)
        symbols = np.where(inside, self.of_byte[raw], -1).astype(np.int32)
        # rank[:, k]: that of the pair of symbols k and k + 1; a last column without pairs spares a look at the edge.
        rank = np.full(raw.shape, none, dtype=np.int32)
        rank[:, :-1] = np.where(inside[:, 1:], self.first_rank[raw[:, :-1] * 256 + raw[:, 1:]], none)
        piece = np.arange(len(sizes))
        while len(piece):
            at = rank.argmin(axis=1)
            lowest = rank[np.arange(len(piece)), at]
            over = lowest == none
            if over.any():
                yield piece[over], symbols[over]
                if over.all():
                    return
                stay = ~over
                piece, symbols, rank, at, lowest = piece[stay], symbols[stay], rank[stay], at[stay], lowest[stay]
            # Every row left loses one symbol, so that they stay equally long.
            row = np.arange(len(piece))
            symbols[row, at] = self.joined[lowest]
            keep = np.ones(symbols.shape, dtype=bool)
            keep[row, at + 1] = False
            symbols, rank = (x[keep].reshape(len(piece), x.shape[1] - 1) for x in (symbols, rank))
            for left, has in ((at - 1, at > 0), (at, at < symbols.shape[1] - 1)):
                one = row[has], left[has]
                rank[one] = self._ranks(symbols[one], symbols[one[0], one[1] + 1])
            rank[:, -1] = none

    def _merge_long(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As `merge`, for pieces of any size."""
        symbols = self.of_byte[data]
        piece = np.repeat(np.arange(len(sizes)), sizes)
        none = len(self.joined)
        # rank[k]: that of the pair of symbols k and k + 1.
        rank = np.full(len(symbols), none)
        rank[:-1] = self.first_rank[data[:-1].astype(np.int64) * 256 + data[1:]]
        rank[np.cumsum(sizes) - 1] = none
        # Pieces that are done move out, so a round only costs what it can still join.
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            begin = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
            goal = np.repeat(np.minimum.reduceat(rank, begin), np.diff(np.append(begin, len(piece))))
            places = np.flatnonzero((rank == goal) & (goal < none))
            if len(places):
                # Of overlapping pairs, as in "aaa", the first is joined: every other one in a run.
                new = np.concatenate([[True], np.diff(places) != 1])
                first = np.flatnonzero(new)[np.cumsum(new) - 1]
                places = places[(np.arange(len(places)) - first) % 2 == 0]
            symbols[places] = self.joined[goal[places]]
            over = goal == none
            if over.any():
                done.append((piece[over], symbols[over]))
            stay = ~over
            stay[places + 1] = False
            fresh = np.zeros(len(symbols), dtype=bool)
            fresh[places] = True
            symbols, piece, rank, fresh = symbols[stay], piece[stay], rank[stay], fresh[stay]
            # Only pairs with a new symbol have a new rank.
            fresh[:-1] |= fresh[1:]
            at = np.flatnonzero(fresh)
            inner = at[(at < len(piece) - 1)]
            inner = inner[piece[inner] == piece[inner + 1]]
            rank[at] = none
            rank[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        owner = np.concatenate([np.zeros(0, np.int64), *(p for p, _ in done)])
        ids = np.concatenate([np.zeros(0, np.int64), *(s for _, s in done)])
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))

    def _pieces(self, word: str) -> list[str]:
        """The pieces of a word; special tokens stay whole."""
        if (word[1:] if word[0] == " " else word).isalpha():
            return [word]
        if self.cut and self.cut.search(word):
            parts = self.cut.split(word)
            return [piece for part in parts for piece in ([part] if part in self.special else PATTERN.findall(part))]
        return PATTERN.findall(word)

    def _plain(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Which words, given as bytes one after the other, are one piece for certain: letters, maybe after a space."""
        if self.lettered:
            return np.zeros(len(sizes), dtype=bool)
        letter = _LETTER[data]
        lead = np.flatnonzero((data >= 0xC2) & (data < 0xE0))
        letter[lead] = letter[lead + 1] = _ENDS_IN_LETTER[data[lead], data[lead + 1]]
        begin = np.cumsum(sizes) - sizes
        letter[begin] |= data[begin] == 32
        return np.logical_and.reduceat(letter, begin)

    def _learn(self, codes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Encode words, given as spans of bytes, and remember them under their hashes: where the ids of each lie in the pool, and how many."""
        sizes = end - start
        ends = np.cumsum(sizes)
        own = data[np.repeat(start - ends + sizes, sizes) + np.arange(ends[-1])]
        plain = self._plain(own, sizes)
        place = np.zeros((len(codes), 2), dtype=np.int32)
        ids, counts = self.merge(own[np.repeat(plain, sizes)], sizes[plain])
        place[plain] = self._pooled(ids, counts)
        raw = data.tobytes()
        split = [self._pieces(raw[a:b].decode()) for a, b in zip(start[~plain].tolist(), end[~plain].tolist())]
        pieces = [piece for pieces in split for piece in pieces]
        # A special token is merged as if it were a single byte, and then gets its own id.
        parts = [b"\0" if piece in self.special else piece.encode() for piece in pieces]
        ids, counts = self.merge(np.frombuffer(b"".join(parts), dtype=np.uint8), np.array([len(p) for p in parts], dtype=np.int64))
        last = np.cumsum(counts)
        for k in [k for k, piece in enumerate(pieces) if piece in self.special]:
            ids[last[k] - 1] = self.special[pieces[k]]
        ends = np.concatenate([[0], last])[np.cumsum([0, *map(len, split)])]
        place[~plain] = self._pooled(ids, np.diff(ends))
        at = codes & np.uint64(REMEMBERED - 1)
        taken = self.known[at] != ~at
        at[taken] = codes[taken] >> np.uint64(64 - REMEMBERED.bit_length() + 1)
        self.known[at], self.place[at] = codes, place
        return place

    def _pooled(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Add the ids of words to the pool: where those of each begin, and how many."""
        low, self.used = self.used, self.used + len(ids)
        self.pool[low : self.used] = ids
        return np.stack([low + np.cumsum(counts) - counts, counts], axis=1)

    def _placed(self, data: np.ndarray, start: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For the words that begin at `start`, some at a time: where the ids of each lie in the pool by then, and how many."""
        edge = np.append(start, len(data))
        low = 0
        while low < len(start):
            high = max(low + 1, int(np.searchsorted(edge, edge[low] + CHUNK_BYTES, side="right")) - 1)
            part = data[edge[low] : edge[high]]
            here = edge[low : high + 1] - edge[low]
            # A text has no more ids than bytes.
            if self.used + len(part) > len(self.pool):
                self._forget(len(part))
            codes = span_codes(part, here[:-1], here[1:])
            at = codes & np.uint64(REMEMBERED - 1)
            other = np.flatnonzero(self.known[at] != codes)
            at[other] = codes[other] >> np.uint64(64 - REMEMBERED.bit_length() + 1)
            place = self.place[at]
            new = other[self.known[at[other]] != codes[other]]
            if len(new):
                fresh, first, which = np.unique(codes[new], return_index=True, return_inverse=True)
                first = new[first]
                place[new] = self._learn(fresh, part, here[first], here[first + 1])[which]
            yield place[:, 0].astype(np.int64), place[:, 1].astype(np.int64)
            low = high

    def _cut(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of texts, where each word begins, and the number of each text's first word, with that of all at the end.

        Texts are cut where two pieces always meet: before most spaces and punctuation, and after a single line break.
        """
        data, bounds = utf8_column(column)
        begins = np.zeros(len(data) + 1, dtype=bool)
        if len(data) > 1 and not self.whole:
            begins[: len(data) - 1] = (data[:-1] == 32) & _AFTER_SPACE[data[1:]]
            begins[bounds[1:] - 1] = False
            at = np.flatnonzero(self.after_letter[data])
            begins[at[_ENDS_IN_LETTER[data[at - 2], data[at - 1]]]] = True
            # With more white space before it, a line break may be part of a longer piece.
            at = at[(data[at] == 10) & (data[at - 1] > 32) & (data[at - 1] < 127) & (at + 1 < len(data))]
            begins[at[_AFTER_SPACE[data[at + 1]]] + 1] = True
        begins[bounds] = True
        start = np.flatnonzero(begins[:-1])
        return data, start, np.searchsorted(start, bounds)

    def encode(self, column: pa.Array) -> pa.Array:
        """The ids of each text as little-endian 32-bit integers, in one binary value; a null is an empty text.

        Each distinct word is encoded once.
        """
        data, start, first = self._cut(column)
        ids, sizes = [np.zeros(0, dtype=np.uint32)], [np.zeros(0, dtype=np.int64)]
        for begin, size in self._placed(data, start):
            ends = np.cumsum(size)
            ids.append(self.pool[np.repeat(begin - ends + size, size) + np.arange(ends[-1])])
            sizes.append(size)
        offsets = 4 * np.concatenate([[0], np.cumsum(np.concatenate(sizes))])[first]
        found = pa.py_buffer(np.concatenate(ids).astype("<u4"))
        return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(offsets), found]).cast(pa.binary())

    def count(self, column: pa.Array) -> pa.Array:
        """How many ids `encode` gives each text."""
        data, start, first = self._cut(column)
        sizes = [size for _, size in self._placed(data, start)]
        total = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, dtype=np.int64), *sizes]))])
        return pa.array(np.diff(total[first]), pa.int64())

    def decode(self, column: pa.Array) -> list[str]:
        """The texts of ids, as `encode` gives them; bytes that are no characters become U+FFFD."""
        out = []
        for raw in column.to_pylist():
            ids = np.frombuffer(raw or b"", dtype="<u4")
            begin, size = self.token_ends[ids], self.token_ends[ids + 1] - self.token_ends[ids]
            ends = np.cumsum(size)
            at = np.repeat(begin - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
            out.append(self.token_bytes[at].tobytes().decode("utf-8", "replace"))
        return out


@lru_cache(maxsize=1)
def _loaded(text: str) -> Vocabulary:
    """The vocabulary of a Python worker, kept between tasks."""
    return Vocabulary(text)


def encoder(path: str):
    """A function from a text column to its ids: little-endian 32-bit integers in one binary value.

    path: the vocabulary's JSON file, read here and sent along. A null is an empty text.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()

    @F.arrow_udf("binary")
    def encode(column: pa.Array) -> pa.Array:
        known = _loaded(vocabulary)
        return pa.concat_arrays([known.encode(column.slice(k, TEXTS)) for k in range(0, max(1, len(column)), TEXTS)])

    return encode


def token_counter(path: str):
    """A function from a text column to the number of its ids: as `encoder`, without building and sending them."""
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        known = _loaded(vocabulary)
        return pa.concat_arrays([known.count(column.slice(k, TEXTS)) for k in range(0, max(1, len(column)), TEXTS)])

    return count


def decoder(path: str):
    """A function from ids, as `encoder` gives them, to their text. A null is an empty text."""
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array(_loaded(vocabulary).decode(column), pa.string())

    return decode
