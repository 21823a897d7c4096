"""Words of many texts at once, as flat arrays.

A word is a maximal run of characters other than ASCII white space (space and
the characters from tab to carriage return). Texts stay as UTF-8 bytes: all
words of a batch are cut and hashed together, with no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once, so that the arrays below stay small.
CHUNK_BYTES = 1 << 22

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_PRIME), -1, 1 << 64))
#: Each byte with A to Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[9:14] = False
_WORD_BYTE[32] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value; one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1, modulo 2 ** 64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def span_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[data] * powers(_PRIME, len(data)), out=total[1:])
    return mix((total[end] - total[start]) * powers(_INVERSE, len(data) + 1)[start])


class Words:
    """The words of consecutive texts: byte spans, hashes and where each text begins.

    data: the texts' bytes; bounds: where each text begins in them; start, end: the span of each word; code: a 64-bit
    hash of its bytes; first: for each text, the number of its first word, with
    the number of all words at the end.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool) -> None:
        self.data, self.bounds = data, bounds
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = _WORD_BYTE[data]
        change = inside[1:] != inside[:-1]
        # Two texts can meet without white space between them: cut there too.
        edges = np.flatnonzero(change)
        cuts = bounds[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        if len(cuts):
            edges = np.sort(np.concatenate([edges, cuts, cuts]))
        self.start, self.end = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.start, bounds)
        self.code = span_codes(LOWER[data] if lower else data, self.start, self.end)

    def texts(self) -> int:
        return len(self.first) - 1


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; a null is an empty text."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(
    column: pa.Array, lower: bool = False, chunk: int = CHUNK_BYTES
) -> Iterator[tuple[int, int, Words]]:
    """Cut a string column into runs of whole texts of about `chunk` bytes each:
    (first text, one past the last, their words)."""
    data, bounds = utf8_column(column)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(bounds, bounds[low] + chunk, side="right")) - 1
        high = min(max(high, low + 1), len(column))
        yield low, high, Words(data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low], lower)
        low = high


def runs_of(code: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` consecutive words within one text, and where each text's runs begin."""
    lengths = np.diff(first)
    counts = np.maximum(lengths - size + 1, 0)
    begin = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], counts)
    total = np.zeros(len(at), dtype=np.uint64)
    for step in range(size):
        total = mix(total * _PRIME + code[at + step] + np.uint64(step))
    return total, begin
