"""The language of a text, by character language models.

Every language has an interpolated Kneser-Ney model of letters: the chance of a
letter after the letters before it, where rarely seen runs lean on shorter
ones, and shorter ones count by how many different letters they follow. All
models share sorted arrays of run codes, one row of chances a run, so one
search serves all languages. A text gets the language in which it takes the
fewest bits a letter; how sure that is, and whether the text reads like any of
the languages at all, is measured on texts that the models haven't seen.

Where the runs are too many for memory, the models stay in tables, and only the
chances of the most frequent runs are held. The other runs of a text are joined
with the tables, so every run counts whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keysync.llm.store import stored
from keysync.llm.words import utf8_column

#: Letters in the longest runs, and bits of a letter's code.
ORDER, BITS = 5, 12
#: Bytes of text handled at once; each letter takes some hundred bytes meanwhile.
CHUNK_BYTES = 1 << 19
#: Longest runs of a language held in memory, at most: the most frequent. The others are looked up in tables.
RUNS = 1 << 20
#: The share of texts (one in so many) that the scores are calibrated on.
SET_ASIDE = 20
#: How much of its letters' evidence a text may count for.
SHARPNESS = np.logspace(-4, 0, 81)
#: Share of a language's own texts that count as foreign to it.
REJECTED = 0.001

UNKNOWN = "und"
FOUND = "struct<lang: string, score: double, foreign: boolean>"


@cache
def _letter_codes() -> np.ndarray:
    """A code for every character: 0 if it isn't a letter, else that of its lower case. Letters beyond U+0FFF share codes."""
    codes = np.zeros(0x110000, dtype=np.uint16)
    for number in range(len(codes)):
        if (letter := chr(number)).isalpha():
            codes[number] = ord(letter.lower()[0]) % ((1 << BITS) - 1) + 1
    return codes


def letter_runs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The codes of the runs of ORDER letters that end at each letter of each text, and where each text's begin.

    Anything between two words is one character, 0, as are all those before a text.
    """
    data, bounds = utf8_column(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + CHUNK_BYTES, side="right")) - 1)
        own, first = data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low]
        place = np.concatenate([[0], np.cumsum(own & 0xC0 != 0x80)])[first]
        letters = _letter_codes()[np.frombuffer(own.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)]
        # A text ends as a word does.
        letters = np.insert(letters, place[1:], 0)
        place = place + np.arange(len(place))
        kept = letters > 0
        kept[1:] |= letters[:-1] > 0
        place = np.concatenate([[0], np.cumsum(kept)])[place]
        letters = letters[kept].astype(np.int64)
        runs, inside = letters.copy(), np.arange(len(letters)) - np.repeat(place[:-1], np.diff(place))
        for step in range(1, ORDER):
            runs[step:] |= np.where(inside[step:] >= step, letters[:-step], 0) << (BITS * step)
        yield runs, place
        low = high


@dataclass(frozen=True)
class RunTables:
    """Models of several languages as tables, with columns for each language.

    levels: for each length, the counts of runs (n0, n1, ...), the sums and numbers of last letters of what precedes a
    letter (total0, letters0, ...), and the discounts. unseen: the chance of a letter never seen.
    """

    levels: list[tuple[DataFrame, DataFrame, list[float]]]
    unseen: float

    def chances(self, runs: DataFrame) -> DataFrame:
        """The log chance (chance0, chance1, ...) of the last letter of each run, seen or not."""
        numbers = range(len(self.levels[0][2]))
        rows = runs.select("run", *(F.lit(self.unseen).alias(f"chance{k}") for k in numbers))
        for length, (seen, before, discounts) in enumerate(self.levels, 1):
            rows = (
                rows.withColumn("end", _last(length))
                .withColumn("before", F.shiftright("end", BITS))
                .join(seen.withColumnRenamed("run", "end"), "end", "left")
                .join(before, "before", "left")
                .select("run", *(_longer(k, discounts[k]).alias(f"chance{k}") for k in numbers))
            )
        return rows.select("run", *(F.log(f"chance{k}").alias(f"chance{k}") for k in numbers))


def _last(length: int) -> Column:
    return F.col("run").bitwiseAND(F.lit((1 << BITS * length) - 1))


def _longer(k: int, discount: float) -> Column:
    """The chance of a letter in a language after one letter more, from that after fewer."""
    own, total, letters, shorter = (F.col(f"{name}{k}") for name in ("n", "total", "letters", "chance"))
    return F.when(total.isNull(), shorter).otherwise((F.coalesce(own - discount, F.lit(0.0)) + discount * letters * shorter) / total)


@dataclass(frozen=True)
class Languages:
    """Models of several languages.

    runs: for each length, the sorted codes of runs seen in any language; chances: the log chance of each run's last
    letter by language; before, leans: for each length, the sorted codes of what precedes a letter, and the log share
    left to the shorter run. unseen: the log chance of a letter never seen. tables: the whole models, if they are too
    large for memory; then only the most frequent of the longest runs are here. The rest calibrates the scores.
    """

    names: list[str]
    runs: list[np.ndarray]
    chances: list[np.ndarray]
    before: list[np.ndarray]
    leans: list[np.ndarray]
    unseen: float
    sharpness: float = 1.0
    usual: np.ndarray | None = None
    spread: np.ndarray | None = None
    limit: float = np.inf
    tables: RunTables | None = None

    def bits(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the mean negative log chance of a letter in each language, and the number of letters."""
        out, sizes = [np.zeros((0, len(self.names)))], [np.zeros(0, dtype=np.int64)]
        for runs, place in letter_runs(column):
            total = np.concatenate([np.zeros((1, len(self.names))), np.cumsum(self._chances(runs), axis=0, dtype=np.float64)])
            size = np.diff(place)
            out.append((total[place[:-1]] - total[place[1:]]) / np.maximum(1, size)[:, None])
            sizes.append(size)
        return np.concatenate(out), np.concatenate(sizes)

    def _chances(self, runs: np.ndarray) -> np.ndarray:
        out = np.zeros((len(runs), len(self.names)), dtype=np.float32)
        open_ = np.arange(len(runs))
        for length in range(ORDER, 0, -1):
            at, found = _find(self.runs[length - 1], runs)
            out[open_[found]] += self.chances[length - 1][at[found]]
            open_, runs = open_[~found], runs[~found]
            if not len(runs):
                break
            at, known = _find(self.before[length - 1], runs >> BITS)
            out[open_[known]] += self.leans[length - 1][at[known]]
            runs = runs & ((1 << BITS * (length - 1)) - 1)
        out[open_] += self.unseen
        return out

    def held(self, column: pa.Array) -> pa.StructArray:
        """For each text, the sum of the log chances held here by language, its number of letters, and its other runs."""
        sums, sizes, others, counts = [np.zeros((0, len(self.names)))], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [[0]]
        for runs, place in letter_runs(column):
            at, found = _find(self.runs[-1], runs)
            total = np.zeros((len(runs) + 1, len(self.names)))
            total[1:][found] = self.chances[-1][at[found]]
            total = np.cumsum(total, axis=0)
            sums.append(total[place[1:]] - total[place[:-1]])
            sizes.append(np.diff(place))
            others.append(runs[~found])
            counts.append(np.diff(np.concatenate([[0], np.cumsum(~found)])[place]))
        return pa.StructArray.from_arrays(
            [
                _lists(np.concatenate(sums)),
                pa.array(np.concatenate(sizes)),
                pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(others))),
            ],
            ["sums", "letters", "others"],
        )

    def judge(self, bits: np.ndarray, size: np.ndarray) -> pa.StructArray:
        """For each text, its language, the chance that this is right, and whether it reads like another."""
        if not self.names:
            best, score, foreign = (np.zeros(len(size), dtype=t) for t in (int, float, bool))
        else:
            best, score, foreign = self._judge(bits, size)
        found = pa.array([*self.names, UNKNOWN]).take(pa.array(np.where(size > 0, best, len(self.names))))
        return pa.StructArray.from_arrays(
            [found, pa.array(np.where(size > 0, score, 0.0)), pa.array(foreign & (size > 0))], ["lang", "score", "foreign"]
        )

    def _judge(self, bits: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        best = bits.argmin(axis=1)
        least = bits[np.arange(len(bits)), best]
        score = 1 / np.exp(-self.sharpness * size[:, None] * (bits - least[:, None])).sum(axis=1)
        foreign = np.zeros(len(bits), dtype=bool)
        if self.usual is not None:
            foreign = (least - self.usual[best]) * np.sqrt(size) > self.limit * self.spread[best]
        return best, score, foreign


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.reshape(-1)))


def _rows(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)


def _find(codes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each code is in a sorted array, and whether it is there."""
    at = np.minimum(np.searchsorted(codes, wanted), max(0, len(codes) - 1))
    return at, codes[at] == wanted if len(codes) else np.zeros(len(wanted), dtype=bool)


def _follow(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Sum counts by what precedes the last letter: (what precedes, its sum, its number of last letters, discount)."""
    before, begin, letters = np.unique(codes >> BITS, return_index=True, return_counts=True)
    discount = _discount((counts == 1).sum(), (counts == 2).sum())
    return before, np.add.reduceat(counts, begin) if len(begin) else counts, letters, discount


def _discount(once: int, twice: int) -> float:
    return float(once / (once + 2 * twice)) if once and twice else 0.5


def fit(seen: dict[str, tuple[np.ndarray, np.ndarray]]) -> Languages:
    """Models from the longest runs of each language and how often they occur; codes are sorted."""
    names = sorted(seen)
    counted = {}
    for name in names:
        codes, counts = seen[name]
        levels = [(codes, counts.astype(np.float64))]
        for length in range(ORDER - 1, 0, -1):
            # A shorter run counts once for each letter that it follows.
            codes, counts = np.unique(codes & ((1 << BITS * length) - 1), return_counts=True)
            levels.insert(0, (codes, counts.astype(np.float64)))
        counted[name] = levels
    empty = np.zeros(0, dtype=np.int64)
    runs = [np.unique(np.concatenate([empty, *(counted[n][k][0] for n in names)])) for k in range(ORDER)]
    unseen = 1 / (len(runs[0]) + 1)
    chances, before, leans = [], [], []
    for k in range(ORDER):
        preceding = np.unique(runs[k] >> BITS)
        chance = np.empty((len(runs[k]), len(names)))
        lean = np.ones((len(preceding), len(names)))
        for column, name in enumerate(names):
            codes, counts = counted[name][k]
            own, total, letters, discount = _follow(codes, counts)
            lean[np.searchsorted(preceding, own), column] = discount * letters / total
            at = np.searchsorted(runs[k], codes)
            shorter = unseen
            if k:
                shorter = chances[k - 1][np.searchsorted(runs[k - 1], runs[k] & ((1 << BITS * k) - 1)), column]
            chance[:, column] = lean[np.searchsorted(preceding, runs[k] >> BITS), column] * shorter
            chance[at, column] += (counts - discount) / total[np.searchsorted(own, codes >> BITS)]
        chances.append(chance)
        before.append(preceding)
        leans.append(lean)
    logs = lambda tables: [np.log(table).astype(np.float32) for table in tables]
    return Languages(names, runs, logs(chances), before, logs(leans), float(np.log(unseen)))


def fit_tables(counts: DataFrame, names: list[str], frequent: Column) -> Languages:
    """The same models as `fit` makes, kept in tables; the chances of frequent runs are held in memory too.

    counts: lang, run and n; frequent: whether a row's run is to be held.
    """
    numbers = range(len(names))
    runs = stored(
        counts.groupBy("run").agg(
            *(F.sum(F.when(F.col("lang") == name, F.col("n"))).alias(f"n{k}") for k, name in enumerate(names)),
            F.max(frequent).alias("frequent"),
        )
    )
    wanted = runs.where("frequent").select("run")
    runs, levels = runs.drop("frequent"), []
    for length in range(ORDER, 0, -1):
        if length < ORDER:
            # A shorter run counts once for each letter that it follows.
            follows = (F.nullif(F.count(f"n{k}"), F.lit(0)).alias(f"n{k}") for k in numbers)
            runs = stored(runs.groupBy(_last(length).alias("run")).agg(*follows))
        few = runs.agg(*(F.count_if(F.col(f"n{k}") == times) for k in numbers for times in (1, 2))).first()
        sums = (column for k in numbers for column in (F.sum(f"n{k}").alias(f"total{k}"), F.count(f"n{k}").alias(f"letters{k}")))
        before = stored(runs.groupBy(F.shiftright("run", BITS).alias("before")).agg(*sums))
        levels.insert(0, (runs, before, [_discount(few[2 * k], few[2 * k + 1]) for k in numbers]))
    tables = RunTables(levels, 1 / (runs.count() + 1))
    held = tables.chances(wanted).select("run", *(F.col(f"chance{k}").cast("float") for k in numbers)).orderBy("run").toArrow()
    chances = np.stack([held.column(k + 1).to_numpy() for k in numbers], axis=1)
    return Languages(names, [held.column("run").to_numpy()], [chances], [], [], float(np.log(tables.unseen)), tables=tables)


def letter_bits(docs: DataFrame, models: Languages) -> DataFrame:
    """What a letter of each text takes in each language.

    docs: text and any other columns. Returns the others with bits (the mean negative log chance of a letter, by
    language) and letters (their number).
    """
    width, names = len(models.names), [name for name in docs.columns if name != "text"]
    others = [F.col(f"`{name}`") for name in names]
    tables, models = models.tables, replace(models, tables=None)
    if tables is None:

        @F.arrow_udf("struct<bits: array<double>, letters: long>")
        def taken(column: pa.Array) -> pa.Array:
            bits, size = models.bits(column)
            return pa.StructArray.from_arrays([_lists(bits), pa.array(size)], ["bits", "letters"])

        return docs.select(*others, taken("text").alias("taken")).select(*others, "taken.bits", "taken.letters")

    @F.arrow_udf("struct<sums: array<double>, letters: long, others: array<long>>")
    def held(column: pa.Array) -> pa.Array:
        return models.held(column)

    numbered = (column.alias(f"other{k}") for k, column in enumerate(others))
    rows = stored(docs.select(*numbered, held("text").alias("held"), F.monotonically_increasing_id().alias("id")))
    asked = rows.select("id", F.explode("held.others").alias("run"))
    sums = (F.sum(f"chance{k}") for k in range(width))
    rest = asked.join(tables.chances(asked.select("run").distinct()), "run").groupBy("id").agg(F.array(*sums).alias("rest"))
    bits = F.zip_with("held.sums", F.coalesce("rest", F.array_repeat(F.lit(0.0), width)), lambda a, b: -(a + b))
    letters = F.greatest(F.lit(1), "held.letters")
    named = (F.col(f"other{k}").alias(name) for k, name in enumerate(names))
    return rows.join(rest, "id", "left").select(*named, F.transform(bits, lambda x: x / letters).alias("bits"), "held.letters")


def calibrated(models: Languages, texts: DataFrame) -> Languages:
    """Fit how sure a score is, and what texts of a language usually cost, on texts of known languages."""
    if not models.names:
        return models
    width = len(models.names)
    own = F.array_position(F.array(*map(F.lit, models.names)), F.col("lang")).cast("int")
    known = letter_bits(texts.select("text", own.alias("own")).where("own > 0"), models).where("letters > 0")
    known = stored(known.withColumn("right", F.element_at("bits", F.col("own"))))

    def surprises(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(SHARPNESS))
        for batch in batches:
            size, right = batch.column("letters").to_numpy(), batch.column("right").to_numpy()
            worse = size[:, None] * (_rows(batch.column("bits"), width) - right[:, None])
            total += [np.logaddexp.reduce(-sharpness * worse, axis=1).sum() for sharpness in SHARPNESS]
        yield pa.RecordBatch.from_arrays([pa.array(SHARPNESS), pa.array(total)], ["sharpness", "surprise"])

    def by_language(values: np.ndarray) -> Column:
        return F.element_at(F.array(*(F.lit(float(value)) for value in values)), F.col("own"))

    usual, spread, count = np.zeros(width), np.full(width, np.inf), 0
    for row in known.groupBy("own").agg((F.sum(F.col("right") * F.col("letters")) / F.sum("letters")).alias("usual")).collect():
        usual[row["own"] - 1] = row["usual"]
    beyond = (F.col("right") - by_language(usual)) * F.sqrt("letters")
    for row in known.groupBy("own").agg(F.sqrt(F.avg(beyond * beyond)).alias("spread"), F.count("*").alias("texts")).collect():
        spread[row["own"] - 1] = row["spread"] + 1e-9
        count += row["texts"]
    if not count:
        return models
    # Letters depend on each other, so a text says less than its letters one by one.
    total = known.mapInArrow(surprises, "sharpness double, surprise double").groupBy("sharpness").agg(F.sum("surprise").alias("surprise"))
    sharpness = total.orderBy("surprise", "sharpness").first()["sharpness"]
    farther = count - 1 - int(np.ceil((count - 1) * (1 - REJECTED)))
    limit = known.select((beyond / by_language(spread)).alias("far")).orderBy(F.desc("far")).offset(farther).first()["far"]
    # The text at the limit isn't beyond it, in whatever order chances are added up.
    return replace(models, sharpness=sharpness, usual=usual, spread=spread, limit=limit + 1e-6)


def train_languages(docs: DataFrame) -> Languages:
    """Learn the languages of labelled texts.

    docs: text and lang; rows without either are left out. One text in
    SET_ASIDE is kept from the models, and the scores are calibrated on all of
    those; the runs of all others are counted. Copies of a text fall on the same
    side. What comes back is bounded by RUNS for each language: if one has more
    different runs, those below a count (a power of two) stay in tables, and
    `find_languages` looks them up there. Languages are taken to be few.
    """
    texts = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    texts = texts.where("lang is not null and text is not null")
    aside = F.pmod(F.xxhash64("text"), F.lit(SET_ASIDE)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column("lang").dictionary_encode()
            own, low = lang.indices.to_numpy(), 0
            for runs, place in letter_runs(batch.column("text")):
                owner = np.repeat(own[low : low + len(place) - 1], np.diff(place))
                for k in np.unique(owner).tolist():
                    codes, times = np.unique(runs[owner == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.dictionary[k].as_py()] * len(codes), pa.string()), pa.array(codes), pa.array(times)],
                        ["lang", "run", "n"],
                    )
                low += len(place) - 1

    counts = stored(
        texts.where(~aside).mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    )
    size = F.floor(F.log2("n")).cast("int")
    held: dict[str, dict[int, int]] = {}
    for row in counts.groupBy("lang", size.alias("size")).count().collect():
        held.setdefault(row["lang"], {})[row["size"]] = row["count"]
    least = {
        lang: next(k for k in range(65) if sum(n for size, n in sizes.items() if size >= k) <= RUNS) for lang, sizes in held.items()
    }
    frequent = F.lit(False)
    for lang, power in least.items():
        frequent |= (F.col("lang") == lang) & (F.col("n") >= 2**power)
    names = sorted(least)
    if any(least.values()):
        return calibrated(fit_tables(counts, names, frequent), texts.where(aside))
    table = counts.orderBy("lang", "run").toArrow()
    lang, runs, n = (table.column(name).combine_chunks() for name in ("lang", "run", "n"))
    seen = {}
    for name in names:
        own = pc.equal(lang, name)
        seen[name] = (runs.filter(own).to_numpy(), n.filter(own).to_numpy())
    return calibrated(fit(seen), texts.where(aside))


def language(text: Column, models: Languages) -> Column:
    """The language of a text: struct of lang, score and foreign.

    score: the chance that lang is right, given that it is one of those learnt.
    foreign: the text is unlike the texts that its language was learnt from, and
    may be in another. A text that is null or has no letters is `und`, with
    score 0; so is every text if no language was learnt. Models too large for
    memory need `find_languages`.
    """
    if models.tables:
        raise ValueError("these models are partly in tables, which a column can't be joined with: use find_languages")

    @F.arrow_udf(FOUND)
    def judged(column: pa.Array) -> pa.Array:
        return models.judge(*models.bits(column))

    return judged(text)


def find_languages(docs: DataFrame, models: Languages) -> DataFrame:
    """The language of every text, by models of any size.

    docs: text and any other columns. Returns the others with lang, score and foreign, as `language` gives them.
    """
    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    if models.tables is None:
        found = docs.select(*others, language(F.col("text"), models).alias("found"))
    else:
        judges = replace(models, tables=None, runs=[], chances=[])

        @F.arrow_udf(FOUND)
        def judged(bits: pa.Array, letters: pa.Array) -> pa.Array:
            return judges.judge(_rows(bits, len(judges.names)), letters.to_numpy())

        found = letter_bits(docs, models).select(*others, judged("bits", "letters").alias("found"))
    return found.select(*others, "found.*")
