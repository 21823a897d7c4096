"""Words that differ by one letter, and the more common word that each is probably a variant of.

A word becomes the vector of its letter counts. One inserted, deleted or
replaced letter moves that vector by at most two, so a k-d tree over the
vectors of one length finds all words near another: whole boxes too far away
are passed over, and the order of the letters decides about what is left.

Counts are held in unary, two bits a letter, so a vector is one 64-bit number,
a box is the bits that all of its vectors have and those that any has, and a
distance is a count of bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keysync.llm.store import each_meeting, stored
from keysync.llm.words import CHUNK_BYTES, LOWER, span_codes, utf8_column

#: Words of one length in a shard and in a leaf of its tree, about.
SHARD, LEAF = 32_768, 32
#: Words that the splits into regions are chosen from, and the most regions they make.
SPLIT_SAMPLE, REGIONS = 20_000, 4_096
#: Words that search a tree together.
TOGETHER = 2_048

_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[ord("A") : ord("Z") + 1] = _ASCII_LETTER[ord("a") : ord("z") + 1] = True
# Each of the 26 letters has its own count; the letters beyond ASCII share six.
_COUNT_OF = np.full(256, 26, dtype=np.int64)
_COUNT_OF[ord("a") : ord("z") + 1] = np.arange(26)
_COUNT_OF[0xC0:] = 26 + np.arange(0x40) % 6


def letter_runs(column: pa.Array, chunk: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Find the runs of letters in texts, about `chunk` bytes of whole texts at a time.

    Yields the texts' bytes, where each text begins in them, and where each run begins and ends.
    """
    data, bounds = utf8_column(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + chunk, side="right")) - 1)
        own, first = data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low]
        # Latin-1's letters are C3 and the byte after it.
        lead = own == 0xC3
        inside = _ASCII_LETTER[own] | lead
        inside[1:] |= lead[:-1]
        joined = inside[1:] & inside[:-1]
        # Two texts can meet without anything between their letters.
        cuts = first[(first > 0) & (first < len(own))]
        joined[cuts - 1] = False
        start, end = inside.copy(), inside
        start[1:] &= ~joined
        end[:-1] &= ~joined
        yield own, first, np.flatnonzero(start), np.flatnonzero(end) + 1
        low = high


def spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Spans of UTF-8 bytes as strings."""
    size = end - start
    offsets = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
    return pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at]))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: word, n. Only A to Z are lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, _, start, end in letter_runs(batch.column(0)):
                data = LOWER[data]
                _, one, times = np.unique(span_codes(data, start, end), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([spans(data, start[one], end[one]), pa.array(times)], ["word", "n"])

    texts = docs.select(F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters_of(words: pa.Array) -> np.ndarray:
    """Equally long words as rows of Latin-1 codes."""
    text = "".join(words.to_pylist())
    return np.frombuffer(text.encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)


def letter_counts(words: list[str]) -> np.ndarray:
    """Each word's letter counts, up to two of each: one bit for the first of a letter, one for more."""
    letters = _COUNT_OF[np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    key, times = np.unique(owner * 32 + letters, return_counts=True)
    code = np.zeros(len(words), dtype=np.uint64)
    bits = np.where(times > 1, 3, 1).astype(np.uint64) << (2 * (key % 32)).astype(np.uint64)
    np.bitwise_or.at(code, key // 32, bits)
    return code


def _halved(codes: np.ndarray) -> int | None:
    """The bit that comes closest to halving the codes, if any splits them."""
    bits = np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    share = bits.sum(axis=0) / max(1, len(codes))
    best = int(np.abs(share - 0.5).argmin())
    return best if 0 < share[best] < 1 else None


class CountTree:
    """A k-d tree over letter counts. Nodes are numbered from the root on; a node's vectors lie side by side."""

    def __init__(self, codes: np.ndarray, leaf: int) -> None:
        self.order = np.arange(len(codes))
        self.start, self.end, self.left = [0], [len(codes)], [-1]
        at = 0
        while at < len(self.start):
            low, high = self.start[at], self.end[at]
            rows = self.order[low:high]
            bit = _halved(codes[rows]) if high - low > leaf else None
            if bit is not None:
                has = (codes[rows] & np.uint64(1 << bit)) > 0
                self.order[low:high] = np.concatenate([rows[~has], rows[has]])
                middle = high - int(has.sum())
                self.left[at] = len(self.start)
                self.start += [low, middle]
                self.end += [middle, high]
                self.left += [-1, -1]
            at += 1
        self.start, self.end, self.left = (np.array(x) for x in (self.start, self.end, self.left))
        self.codes = codes[self.order]
        self.all = np.array([np.bitwise_and.reduce(self.codes[a:b]) for a, b in zip(self.start, self.end)], dtype=np.uint64)
        self.any = np.array([np.bitwise_or.reduce(self.codes[a:b]) for a, b in zip(self.start, self.end)], dtype=np.uint64)

    def leaves_near(self, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a leaf whose box is within the distance."""
        query, node = np.arange(len(codes)), np.zeros(len(codes), dtype=np.int64)
        found = []
        while len(query):
            own = codes[query]
            far = np.bitwise_count(self.all[node] & ~own) + np.bitwise_count(own & ~self.any[node])
            near = far <= distance
            query, node = query[near], node[near]
            inner = self.left[node] >= 0
            found.append((query[~inner], node[~inner]))
            query, node = np.repeat(query[inner], 2), (self.left[node[inner]][:, None] + np.arange(2)).reshape(-1)
        return tuple(np.concatenate(part) for part in zip(*found))

    def near(self, codes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query and a vector within the distance, some queries at a time."""
        for low in range(0, len(codes), TOGETHER):
            query, leaf = self.leaves_near(codes[low : low + TOGETHER], distance)
            size = self.end[leaf] - self.start[leaf]
            ends = np.cumsum(size)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[leaf] - ends + size, size)
            query = np.repeat(query + low, size)
            close = np.bitwise_count(self.codes[at] ^ codes[query]) <= distance
            yield query[close], self.order[at[close]]


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words differ by exactly one letter, row by row; those of b may be one letter longer."""
    width = a.shape[1]
    same = a == b[:, :width]
    if b.shape[1] == width:
        return same.sum(axis=1) == width - 1
    # The longer word without one letter: equal up to it, and equal but for one step from there on.
    later = (a == b[:, 1:])[:, ::-1]
    return np.cumprod(same, axis=1).sum(axis=1) + np.cumprod(later, axis=1).sum(axis=1) >= width


class Shard:
    """Words of one length, found by their letter counts."""

    def __init__(self, rows: pa.Table) -> None:
        # In this order, the first of equally common words is the smallest.
        self.rows = rows.sort_by([("n", "descending"), ("word", "ascending")])
        self.letters = letters_of(self.rows.column("word").combine_chunks())
        self.tree = CountTree(self.rows.column("letters").to_numpy().view(np.uint64), LEAF)

    def near(self, asks: pa.RecordBatch) -> pa.RecordBatch:
        """For each of some equally long words that has near ones here: their number, and the most common of them."""
        own = letters_of(asks.column("word"))
        count, best = np.zeros(len(own), dtype=np.int64), np.full(len(own), len(self.letters))
        same = own.shape[1] == self.letters.shape[1]
        for query, at in self.tree.near(asks.column("letters").to_numpy().view(np.uint64), 2 if same else 1):
            a, b = own[query], self.letters[at]
            near = one_edit(a, b) if a.shape[1] <= b.shape[1] else one_edit(b, a)
            np.add.at(count, query[near], 1)
            np.minimum.at(best, query[near], at[near])
        found = np.flatnonzero(count)
        form = self.rows.take(pa.array(best[found]))
        return pa.RecordBatch.from_arrays(
            [
                asks.column("word").take(pa.array(found)),
                pa.array(count[found]),
                form.column("word").combine_chunks(),
                form.column("n").combine_chunks(),
            ],
            ["word", "n_near", "form", "form_n"],
        )


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, asks in each_meeting(batches, Shard):
        yield shard.near(asks)


def _region_splits(words: DataFrame, regions: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
    """Boxes that divide all letter counts, chosen on a sample: (bits that all have, bits that any has, splits).

    A split is (region, bit, region of those that have it), in the order in which they are made.
    """
    sample = words.orderBy(F.xxhash64("word"), "word").limit(SPLIT_SAMPLE).select("letters").toArrow().column("letters")
    codes = np.array(sample.to_pylist(), dtype=np.int64).view(np.uint64)
    sets, splits = [codes], []
    all_, any_ = [0], [(1 << 64) - 1]
    while len(sets) < regions:
        largest = max(range(len(sets)), key=lambda k: len(sets[k]))
        bit = _halved(sets[largest])
        if bit is None:
            break
        has = (sets[largest] & np.uint64(1 << bit)) > 0
        splits.append((largest, bit, len(sets)))
        sets.append(sets[largest][has])
        sets[largest] = sets[largest][~has]
        all_.append(all_[largest] | 1 << bit)
        any_.append(any_[largest])
        any_[largest] &= ~(1 << bit)
    return np.array(all_, dtype=np.uint64), np.array(any_, dtype=np.uint64), splits


def near_words(words: DataFrame) -> DataFrame:
    """For each word, how many others differ from it by one letter, and the most common of those.

    words: word (distinct, letters of Latin-1 only) and n. Returns word, n, n_near,
    form and form_n; ties go to the smaller word, and a word without near ones has 0 and nulls.
    """

    @F.arrow_udf("long")
    def counts(column: pa.Array) -> pa.Array:
        return pa.array(letter_counts(column.to_pylist()).view(np.int64))

    words = stored(words.where("word != ''").select("word", "n", F.length("word").alias("size"), counts("word").alias("letters")))
    sizes = words.groupBy("size").count().agg(F.coalesce(F.max("count"), F.lit(0)).alias("most"), F.count("*").alias("sizes")).first()
    regions = min(REGIONS, 1 << (sizes["most"] // SHARD).bit_length())
    # More words than the regions can take are dealt to several parts, which are all searched.
    parts = -(-sizes["most"] // (2 * regions * SHARD)) or 1
    all_, any_, splits = _region_splits(words, regions)

    @F.arrow_udf("long")
    def home(column: pa.Array) -> pa.Array:
        codes = column.to_numpy().view(np.uint64)
        region = np.zeros(len(codes), dtype=np.int64)
        for low, bit, high in splits:
            region[(region == low) & ((codes & np.uint64(1 << bit)) > 0)] = high
        return pa.array(region)

    def in_reach(distance: int) -> Column:
        @F.arrow_udf("array<long>")
        def reached(column: pa.Array) -> pa.Array:
            codes = column.to_numpy().view(np.uint64)[:, None]
            far = np.bitwise_count(all_ & ~codes) + np.bitwise_count(codes & ~any_)
            owner, region = np.nonzero(far <= distance)
            ends = np.searchsorted(owner, np.arange(len(codes) + 1))
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(region, pa.int64()))

        return F.explode(reached("letters"))

    def shard(size: Column, part: Column) -> Column:
        return ((size * regions + F.col("region")) * parts + part).alias("shard")

    size = F.col("size").cast("long")
    met = words.select("*", home("letters").alias("region")).select(
        shard(size, F.pmod(F.xxhash64("word"), F.lit(parts))), F.lit(0).alias("asking"), "word", "n", "letters"
    )
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    for step in (-1, 0, 1):
        asks = words.select("*", in_reach(1 if step else 2).alias("region")).select("*", every_part.alias("part"))
        met = met.union(asks.select(shard(size + step, F.col("part")), F.col("size").alias("asking"), "word", "n", "letters"))
    # The number of tasks is given, since a few MB of words can mean minutes of work.
    tasks = min(max(1, sizes["sizes"] * regions * parts), 20_000)
    near = (
        met.repartition(tasks, "shard")
        .sortWithinPartitions("shard", "asking")
        .mapInArrow(_search, "word string, n_near long, form string, form_n long")
    )
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    return (
        near.withColumn("n", F.lit(None).cast("long"))
        .unionByName(words.select("word", "n", F.lit(0).cast("long").alias("n_near")), allowMissingColumns=True)
        .groupBy("word")
        .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow forms to the last: (word, root) for words that have a form. A form must be more common than its word.

    Each turn doubles the steps taken, so a chain of a thousand forms needs ten turns.
    """
    chains = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("going")))
    while not chains.where("going").isEmpty():
        after = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chains = stored(
            chains.join(after, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("going")
            )
        )
    return chains.select("word", "root")


def spelling_variants(docs: DataFrame, letters: int = 5, times: int = 3, share: float = 2.0) -> DataFrame:
    """Group the words of all texts by spelling.

    docs: text; other columns are ignored, and a null text has no words. Words
    are the runs of letters of ASCII and Latin-1, with A to Z lower-cased, that
    have at least `letters` letters and occur at least `times` times. Two are
    near if they differ by one inserted, deleted or replaced letter. A word's
    form is its most common near word (the smaller of two), if that occurs at
    least `share` times as often.

    Returns word, form, root (where the forms lead to in the end; the word
    itself if it has none), n (occurrences), n_near (near words) and form_n.
    """
    words = word_counts(docs).where((F.length("word") >= letters) & (F.col("n") >= times))
    near = stored(near_words(words))
    is_form = F.coalesce(F.col("form_n") >= share * F.col("n"), F.lit(False))
    near = near.select(
        "word", "n", "n_near", F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")
    )
    roots = last_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
