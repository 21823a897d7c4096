"""Word passages that documents share, found with compressed full-text indexes.

A window of `size` words is removed from a document when the same words also
start in a document with a smaller doc_id. Equal windows contain the same
rarest anchor (a run of a few words with the lowest hash), so stretches of text
are dealt out by anchor, and only those whose anchor occurs in several
documents. Each task indexes the distinct stretches it gets and streams them
through a backward search, which tells for each window the first document that
has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keysync.llm.store import whole_groups
from keysync.llm.words import mix, runs_of, split_words

#: Words in an anchor.
ANCHOR_WORDS = 5
#: Distinct words of text in one index, about.
INDEX_WORDS = 400_000
#: Words of stretches passed on at once, about.
SENT_WORDS = 1 << 20
#: An anchor in more documents than this has its windows dealt out singly.
CROWD = 20_000


class FullTextIndex:
    """A compressed index of a text of small integers, for patterns up to `depth` long.

    The text is kept as its Burrows-Wheeler transform in a wavelet matrix: one
    bit per symbol and level, with a running count per 64 bits. The text ends
    with a 0, and patterns have none.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        n = len(text)
        self.symbols = int(text.max(initial=0)) + 1
        # Sort all positions by the `depth` symbols from there on, doubling the length sorted by.
        rank, length = text.astype(np.int64), 1
        while True:
            after = np.zeros(n, dtype=np.int64)
            after[: max(0, n - length)] = rank[length:] + 1
            key = rank * (int(rank.max(initial=0)) + 2) + after
            self.order = np.argsort(key, kind="stable")
            length *= 2
            ranked = key[self.order]
            rank = np.empty(n, dtype=np.int64)
            rank[self.order] = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]]))[:n]
            if length >= depth:
                break
        before = text[self.order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.symbols))])
        self.bits: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.zeros: list[int] = []
        for level in range(max(1, (self.symbols - 1).bit_length()) - 1, -1, -1):
            one = ((before >> level) & 1).astype(bool)
            packed = np.packbits(np.append(one, np.zeros(64 + -n % 64, dtype=bool)), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.counts.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int32)])[:-1])
            self.zeros.append(n - int(one.sum()))
            before = np.concatenate([before[~one], before[one]])
        # Where each symbol's occurrences begin on the last level.
        self.begin = self._descend(np.arange(self.symbols), np.zeros(self.symbols, dtype=np.int64))

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        rest = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.counts[level][block] + np.bitwise_count(self.bits[level][block] & rest)

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        levels = len(self.bits)
        for level in range(levels):
            ones = self._ones(level, at)
            one = (symbol >> (levels - 1 - level)) & 1 == 1
            at = np.where(one, self.zeros[level] + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Prepend a symbol to patterns found at [low, high) of the sorted positions."""
        start = self.smaller[symbol] - self.begin[symbol]
        return start + self._descend(symbol, low), start + self._descend(symbol, high)


def _anchors(code: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of texts whose windows share an anchor.

    Returns (anchor, first word, number of windows, text) of each stretch; its
    windows start at consecutive words.
    """
    width = min(ANCHOR_WORDS, size)
    lowest, _ = runs_of(code, np.array([0, len(code)]), width)
    lowest = np.append(lowest, np.zeros(width - 1 if len(code) >= width else len(code), dtype=np.uint64))
    # The lowest anchor of a window, from overlapping spans of doubling length.
    reach, wanted = 1, size - width + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        lowest[: len(lowest) - step] = np.minimum(lowest[: len(lowest) - step], lowest[step:])
        reach += step
    counts = np.maximum(np.diff(first) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(text)) + np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    anchor = lowest[start]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])[: len(text)])
    return anchor[new], start[new], np.diff(np.append(new, len(text))), text[new]


def _list_anchors(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for low, high, words in split_words(batch.column(1)):
                anchor, _, _, text = _anchors(words.code, words.first, size)
                order = np.lexsort((anchor, text))
                anchor, text = anchor[order], text[order]
                new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])[: len(text)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[new].view(np.int64)), ids.slice(low, high - low).take(pa.array(text[new]))],
                    ["anchor", "doc_id"],
                )

    return run


def _cut_stretches(size: int):
    """Cut out the stretches around shared anchors, as 64-bit word hashes, with the key they meet under."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch.column("doc_id").to_numpy(), batch.column("version").to_numpy()
            listed = batch.column("anchors")
            for low, high, words in split_words(batch.column("text")):
                own = listed.slice(low, high - low)
                fields = own.flatten()
                of = np.repeat(np.arange(high - low, dtype=np.uint64), pc.list_value_length(own).to_numpy())
                known = mix(fields.field("anchor").to_numpy().view(np.uint64) ^ mix(of))
                order = np.argsort(known)
                known, spread = known[order], fields.field("spread").to_numpy()[order]
                anchor, start, windows, text = _anchors(words.code, words.first, size)
                wanted = mix(anchor ^ mix(text.astype(np.uint64)))
                at = np.minimum(np.searchsorted(known, wanted), max(0, len(known) - 1))
                shared = np.flatnonzero(known[at] == wanted) if len(known) else np.zeros(0, dtype=np.int64)
                anchor, start, windows, text, spread = (
                    anchor[shared], start[shared], windows[shared], text[shared], spread[at[shared]] if len(known) else at,
                )
                if (spread > 1).any():
                    # A crowded anchor: every window goes its own way, by its words.
                    times = np.where(spread > 1, windows, 1)
                    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    anchor, start, windows, text, spread = (np.repeat(x, times) for x in (anchor, start, windows, text, spread))
                    start = start + step
                    windows = np.where(spread > 1, 1, windows)
                    single = np.flatnonzero(spread > 1)
                    content = np.zeros(len(single), dtype=np.uint64)
                    for k in range(size):
                        content = mix(content + words.code[start[single] + k])
                    anchor[single] = mix(anchor[single] + content % spread[single].astype(np.uint64))
                length = windows + size - 1
                pieces = (np.cumsum(length) - length) // SENT_WORDS
                cuts = np.flatnonzero(pieces[1:] != pieces[:-1]) + 1
                for part in map(slice, [0, *cuts], [*cuts, len(length)]):
                    ends = np.concatenate([[0], np.cumsum(length[part])])
                    at = np.arange(ends[-1]) + np.repeat(start[part] - ends[:-1], length[part])
                    stretch = pa.Array.from_buffers(
                        pa.binary(), len(ends) - 1, [None, pa.py_buffer((8 * ends).astype(np.int32)), pa.py_buffer(words.code[at])]
                    )
                    of = text[part]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(anchor[part].view(np.int64)),
                            stretch,
                            pa.array(ids[low:high][of]),
                            pa.array(versions[low:high][of]),
                            pa.array((start[part] - words.first[of]).astype(np.int32)),
                        ],
                        ["meeting", "stretch", "doc_id", "version", "start"],
                    )

    return run


def first_holders(stretches: list[np.ndarray] | np.ndarray, ends: np.ndarray, docs: np.ndarray, size: int) -> np.ndarray:
    """For every window of some stretches of words, the smallest doc_id of a stretch that contains its words.

    stretches: their words one after the other; ends: where each begins, and the number of words.
    """
    length = np.diff(ends)
    symbols = np.unique(stretches, return_inverse=True)[1] + 1
    # A zero after every stretch keeps patterns from matching across.
    text = np.zeros(len(symbols) + len(length), dtype=np.int64)
    text[np.arange(len(symbols)) + np.repeat(np.arange(len(length)), length)] = symbols
    index = FullTextIndex(text, size)
    windows = length - size + 1
    begin = ends[:-1] + np.arange(len(length))
    start = np.arange(windows.sum()) + np.repeat(begin - np.concatenate([[0], np.cumsum(windows)[:-1]]), windows)
    last = text[start + size - 1]
    low, high = index.smaller[last], index.smaller[last + 1]
    first = np.repeat(docs, windows)
    at = np.arange(len(start))
    for step in range(size - 2, -1, -1):
        # What is found in one place only has no other holder.
        more = high - low > 1
        at, start, low, high = at[more], start[more], low[more], high[more]
        low, high = index.extend(text[start + step], low, high)
    if len(at):
        holder = np.append(np.repeat(docs, length + 1)[index.order], np.iinfo(np.int64).max)
        found, which = np.unique(low, return_index=True)
        lowest = np.minimum.reduceat(holder, np.stack([found, high[which]], axis=1).reshape(-1))[::2]
        first[at] = lowest[np.searchsorted(found, low)]
    return first


def _judge(size: int):
    """Tell which windows start in an earlier document: rows arrive sorted by meeting, stretch and doc_id."""
    names = ["doc_id", "version", "start", "windows"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats: list[pa.RecordBatch] = []

        def firsts() -> Iterator[pa.RecordBatch]:
            """Pass on the first document of each distinct stretch. Later ones have it all from the first."""
            last: tuple | None = None
            for batch in batches:
                if not batch.num_rows:
                    continue
                meeting, doc = batch.column("meeting").to_numpy(), batch.column("doc_id").to_numpy()
                stretch = batch.column("stretch")
                new = np.ones(len(doc), dtype=bool)
                new[1:] = (meeting[1:] != meeting[:-1]) | pc.not_equal(
                    stretch.slice(1), stretch.slice(0, len(doc) - 1)
                ).to_numpy(zero_copy_only=False)
                first = doc[np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))]
                if last and last[:2] == (meeting[0], stretch[0].as_py()):
                    same = np.cumsum(new) == 1
                    new[0], first[same] = False, last[2]
                last = (meeting[-1], stretch[-1].as_py(), first[-1])
                later = doc > first
                if later.any():
                    rest = batch.filter(pa.array(later))
                    windows = pc.binary_length(rest.column("stretch")).to_numpy() // 8 - size + 1
                    repeats.append(pa.RecordBatch.from_arrays(
                        [*(rest.column(c) for c in names[:3]), pa.array(windows.astype(np.int32))], names
                    ))
                yield batch.filter(pa.array(~later))

        for table, _ in whole_groups(firsts(), INDEX_WORDS // (size + ANCHOR_WORDS)):
            yield from repeats
            repeats.clear()
            table = table.combine_chunks()
            stretch = table.column("stretch").chunk(0)
            ends = np.concatenate([[0], np.cumsum(pc.binary_length(stretch).to_numpy() // 8, dtype=np.int64)])
            codes = np.frombuffer(b"".join(stretch.to_pylist()), dtype=np.uint64)
            doc = table.column("doc_id").to_numpy()
            windows = np.diff(ends) - size + 1
            owner = np.repeat(np.arange(len(doc)), windows)
            covered = first_holders(codes, ends, doc, size) < doc[owner]
            edge = np.concatenate([[True], (covered[1:] != covered[:-1]) | (owner[1:] != owner[:-1])])
            at = np.flatnonzero(edge)
            count = np.diff(np.append(at, len(covered)))
            at, count = at[covered[at]], count[covered[at]]
            offset = at - (np.cumsum(windows) - windows)[owner[at]]
            row = owner[at]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc[row]),
                    pa.array(table.column("version").to_numpy()[row]),
                    pa.array((table.column("start").to_numpy()[row] + offset).astype(np.int32)),
                    pa.array(count.astype(np.int32)),
                ],
                names,
            )
        yield from repeats

    return run


def _trimmer(size: int):
    """Cut the words of covered windows out of texts; other words keep the white space around them."""
    kind = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    def trim(texts: pa.Array, covered: pa.Array) -> pa.Array:
        out: list[pa.Array] = []
        for low, high, words in split_words(texts):
            own = covered.slice(low, high - low)
            fields = own.flatten()
            times = pc.fill_null(pc.list_value_length(own), 0).to_numpy()
            begin = np.repeat(words.first[:-1], times) + fields.field("start").to_numpy()
            depth = np.zeros(len(words.code) + 1, dtype=np.int64)
            np.add.at(depth, begin, 1)
            np.add.at(depth, begin + fields.field("windows").to_numpy() + size - 1, -1)
            gone = np.cumsum(depth[:-1]) > 0
            total = np.concatenate([[0], np.cumsum(gone)])
            removed = total[words.first[1:]] - total[words.first[:-1]]
            # A word goes with the white space after it.
            until = np.append(words.start[1:], len(words.data))
            until = np.minimum(until, words.bounds[np.searchsorted(words.bounds, words.start, side="right")])
            change = np.zeros(len(words.data) + 1, dtype=np.int8)
            np.add.at(change, words.start[gone], 1)
            np.add.at(change, until[gone], -1)
            keep = np.cumsum(change[:-1], dtype=np.int8) == 0
            place = np.concatenate([[0], np.cumsum(keep)])[words.bounds]
            text = pa.Array.from_buffers(
                pa.string(), high - low, [None, pa.py_buffer(place.astype(np.int32)), pa.py_buffer(words.data[keep])]
            )
            out.append(pa.StructArray.from_arrays([text, pa.array(np.diff(words.first)), pa.array(removed)], fields=list(kind)))
        return pa.concat_arrays(out) if out else pa.array([], kind)

    return trim


def remove_repeated_passages(docs: DataFrame, size: int = 40) -> DataFrame:
    """Remove from each document the passages that an earlier one has.

    docs: doc_id, text and any other columns. A word goes when a window of
    `size` words around it also starts in a document with a smaller doc_id;
    windows are judged on the texts as given. Returns the rows with their text
    trimmed, and n_words (before) and n_removed, in place of columns of these names.

    A null text has no words and becomes an empty one. Rows without a doc_id
    keep all words and take none from others. Rows with the same doc_id take
    nothing from each other.
    """
    kept = [c for c in docs.columns if c.lower() not in ("doc_id", "text", "n_words", "n_removed")]
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *(F.col(f"`{c}`").alias(f"other_{k}") for k, c in enumerate(kept)),
    )
    # Both of these are shuffled once and read twice below: the readers ask for the same rows and columns.
    plain = [c for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    # Rows without a doc_id are spread by their text. The key is never null: a filter for that would part the two readers.
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    alone = F.concat(F.lit("text "), F.xxhash64("text"))
    by_id = docs.withColumn("key", F.when(F.col("doc_id").isNull(), alone).otherwise(key)).repartition("key")
    version = F.hash(*plain)
    anchors = (
        docs.select("doc_id", "text")
        .where("doc_id is not null")
        .mapInArrow(_list_anchors(size), "anchor long, doc_id long")
        .where("anchor is not null and doc_id is not null")
        .repartition("anchor")
    )
    shared = (
        anchors.groupBy("anchor")
        .agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("*").alias("n"))
        .where("least < most")
        .select("anchor", (F.floor(F.col("n") / CROWD) + 1).cast("int").alias("spread"))
    )
    per_doc = (
        anchors.join(shared, "anchor")
        .groupBy(key.alias("key"))
        .agg(F.collect_list(F.struct("anchor", "spread")).alias("anchors"))
    )
    covered = (
        by_id.join(per_doc, "key")
        .select("doc_id", version.alias("version"), "anchors", "text")
        .mapInArrow(_cut_stretches(size), "meeting long, stretch binary, doc_id long, version int, start int")
        .repartition("meeting")
        .sortWithinPartitions("meeting", "stretch", "doc_id")
        .mapInArrow(_judge(size), "doc_id long, version int, start int, windows int")
        .groupBy(key.alias("key"))
        .agg(F.collect_list(F.struct("version", "start", "windows")).alias("covered"))
    )
    trim = F.arrow_udf(_trimmer(size), "text string, n_words long, n_removed long")
    mine = F.filter("covered", lambda c: c["version"] == version)
    return by_id.join(covered, "key", "left").select(
        "doc_id", trim(F.col("text"), mine).alias("trimmed"), *(f"other_{k}" for k in range(len(kept)))
    ).select(
        "doc_id",
        "trimmed.text",
        *(F.col(f"other_{k}").alias(c) for k, c in enumerate(kept)),
        "trimmed.n_words",
        "trimmed.n_removed",
    )
