"""Text quality by logistic regression on hashed word n-grams.

The features of a text are its words, its pairs of neighbouring words, and the
same for the words' shapes (`Word!!` has the shape `Aa!`), each hashed to one
of a fixed number of weights. Training follows the regularised leader: each
weight has its own learning rate, and weights with little evidence stay zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keysync.llm.words import Words, mix, powers, split_words

#: Weights of a model; a power of two.
WEIGHTS = 1 << 18
#: Labelled texts that a model is fitted on, at most.
TRAINING_TEXTS = 10_000
#: The values of a text's features add up to this.
SCALE = 16.0

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("a") : ord("z") + 1] = ord("a")
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")
_SHAPE[128:] = ord("a")  # bytes of letters beyond ASCII
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Follower:
    """How weights follow the gradients: learning rate, its offset, and both penalties."""

    rate: float = 1.0
    offset: float = 1.0
    l1: float = 0.02
    l2: float = 0.02
    rounds: int = 3


def _shapes(words: Words) -> np.ndarray:
    """A hash of each word's shape: its classes of characters, repeats taken once."""
    kind = _SHAPE[words.data]
    new = np.ones(len(kind), dtype=bool)
    new[1:] = kind[1:] != kind[:-1]
    new[words.start] = True
    place = np.cumsum(new)
    total = np.zeros(len(kind) + 1, dtype=np.uint64)
    np.cumsum(np.where(new, mix(kind.astype(np.uint64) + np.uint64(1)) * powers(_STEP, len(kind) + 1)[place - 1], 0), out=total[1:])
    back = powers(np.uint64(pow(int(_STEP), -1, 1 << 64)), len(kind) + 1)
    return mix((total[words.end] - total[words.start]) * back[place[words.start] - 1])


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features of texts: (numbers of weights, where each text's begin).

    Every word gives four: itself, its shape, and both together with the word before.
    """
    for _, _, words in split_words(column):
        found = np.empty((len(words.code), 4), dtype=np.uint64)
        for k, code in enumerate((words.code, _shapes(words))):
            before = np.zeros_like(code)
            before[1:] = code[:-1]
            before[words.first[:-1][np.diff(words.first) > 0]] = 0
            # A word that repeats the one before is a feature of its own, whatever the word.
            found[:, 2 * k] = mix(code + np.uint64(k))
            found[:, 2 * k + 1] = mix(np.where(before == code, np.uint64(7), before * _STEP + code) + np.uint64(k + 2))
        yield (found.reshape(-1) & np.uint64(WEIGHTS - 1)).astype(np.int32), 4 * words.first


def _shares(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weights that a text uses and its value for each."""
    at, times = np.unique(text, return_counts=True)
    return at, (SCALE * times / max(1, len(text))).astype(np.float32)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, how: Follower = Follower()) -> np.ndarray:
    """Weights for labelled texts, given as (weights used, values); the last weight is the constant."""
    lead, seen = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)
    order = np.random.default_rng(7)

    def weights(at: np.ndarray) -> np.ndarray:
        free = np.sign(lead[at]) * np.maximum(np.abs(lead[at]) - how.l1, 0)
        return -free / ((how.offset + np.sqrt(seen[at])) / how.rate + how.l2)

    for _ in range(how.rounds):
        for k in order.permutation(len(texts)):
            at, value = np.append(texts[k][0], WEIGHTS), np.append(texts[k][1], np.float32(1))
            now = weights(at)
            slope = (_chance(now @ value) - labels[k]) * value
            grown = seen[at] + slope * slope
            lead[at] += slope - (np.sqrt(grown) - np.sqrt(seen[at])) / how.rate * now
            seen[at] = grown
    return weights(np.arange(WEIGHTS + 1)).astype(np.float32)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def score(column: pa.Array, model: np.ndarray) -> np.ndarray:
    """The chance that each text is of good quality; a text without words gets that of the constant."""
    out = []
    for found, begin in features(column):
        total = np.concatenate([[0], np.cumsum(model[found], dtype=np.float64)])
        out.append((total[begin[1:]] - total[begin[:-1]]) / np.maximum(1, np.diff(begin)))
    return _chance(SCALE * np.concatenate([np.zeros(0), *out]) + model[-1])


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = TRAINING_TEXTS) -> np.ndarray:
    """Fit a model on the texts of labelled documents.

    labels: doc_id and a 0/1 column. Rows without either are left out; a
    document labelled both ways counts as what most of its labels say, 1 on a
    tie. At most `limit` labelled documents are used, chosen by a hash of the
    doc_id, so one task can fit them whatever the size of the corpus. Of several
    texts with one doc_id, one is learnt from. The features are counted where the
    texts are; only the weights come back.
    """
    marked = (
        labels.where(F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg((F.avg(label) >= 0.5).cast("int").alias("good"))
        .where("good is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_shares(found[a:b]) for found, begin in features(batch.column(2)) for a, b in zip(begin, begin[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([at.astype(np.int32).tobytes() for at, _ in rows], pa.binary()),
                    pa.array([value.tobytes() for _, value in rows], pa.binary()),
                ],
                ["doc_id", "good", "at", "value"],
            )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        texts = [(np.frombuffer(at, np.int32), np.frombuffer(value, np.float32)) for _, _, at, value in rows]
        model = fit(texts, np.array([good for _, good, _, _ in rows]))
        yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()], pa.binary())], ["model"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = (
        texts.join(F.broadcast(marked), "doc_id")
        .select("doc_id", "good", "text")
        .mapInArrow(count, "doc_id long, good int, at binary, value binary")
        .groupBy("doc_id")
        .agg(F.min(F.struct("good", "at", "value")).alias("text"))
        .select("doc_id", "text.*")
        .repartition(1)
        .mapInArrow(train, "model binary")
        .first()
    )
    return np.frombuffer(found["model"], np.float32) if found else fit([], np.zeros(0))


def quality_score(text: Column, model: np.ndarray) -> Column:
    """Score a text column between 0 and 1, higher for better texts; a null is an empty text."""

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        return pa.array(score(column, model), pa.float64())

    return scored(text)
