"""Languages of made-up texts that the models haven't seen."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keysync.llm import languages
from keysync.llm.languages import ORDER, calibrated, find_languages, fit, language, letter_bits, letter_runs, train_languages

SYLLABLES = {"one": "ka lo mi nu re so ta vi".split(), "two": "ab el ir os un eg ith orn".split(), "three": "ка ло ми ну ре со та ви".split()}


def made_up(draw: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


def test_held_out_texts(spark):
    draw = random.Random(1)
    rows = [(lang, made_up(draw, lang, draw.randint(1, 200)), 0.5) for lang in SYLLABLES for _ in range(200)]
    rows += [(None, "ka lo", 0.5), ("one", None, 0.5), ("two", "", 0.5), rows[0]]
    models = train_languages(spark.createDataFrame(rows, "lang string, text string, score double"))
    texts = [(lang, made_up(draw, lang, 20)) for lang in SYLLABLES for _ in range(50)]
    texts += [("foreign", "".join(draw.choices("qwxzjpfh ", k=200))), ("und", "12, 3."), ("und", ""), ("und", None)]
    found = spark.createDataFrame(texts, "lang string, text string").select("lang", language(F.col("text"), models).alias("found"))
    rejected = [row["lang"] for row in found.where("found.foreign").collect()]
    # Some thirty texts say only roughly what is usual in a language.
    assert "foreign" in rejected and "und" not in rejected and len(rejected) <= 10
    for lang, (guess, score, _) in found.collect():
        assert lang in ("foreign", guess)
        assert score == 0 if lang == "und" else 0 < score <= 1


def test_no_language_learnt(spark):
    docs = spark.createDataFrame([(None, "a text")], "lang string, text string")
    assert docs.select(language(F.col("text"), train_languages(docs))["lang"]).first()[0] == "und"


def test_chances_add_up():
    texts = {"a": ["abab abba", "baab a"], "b": ["aabb", "cab"]}
    seen = {}
    for name, own in texts.items():
        runs = np.concatenate([runs for runs, _ in letter_runs(pa.array(own))])
        seen[name] = np.unique(runs, return_counts=True)
    models = fit(seen)
    # After anything, the chances of all letters and of one never seen add up to one.
    letters = np.append(models.runs[0], 4000)
    for before in [0, *models.runs[ORDER - 1][:5].tolist()]:
        runs = ((before << 12) & ((1 << 12 * ORDER) - 1)) + letters
        assert np.allclose(np.exp(models._chances(runs)).sum(axis=0), 1, atol=1e-5)


def test_texts_stay_apart():
    runs = [(runs.tolist(), place.tolist()) for runs, place in letter_runs(pa.array(["Ab", None, "  b-- ", "Ab", "7"]))]
    a, b = (runs[0][0][0], runs[0][0][1] - (runs[0][0][0] << 12))
    assert runs == [([a, a << 12 | b, a << 24 | b << 12] + [b, b << 12] + [a, a << 12 | b, a << 24 | b << 12], [0, 3, 3, 5, 8, 8])]


def test_rare_runs_count_beyond_memory(spark, monkeypatch):
    draw = random.Random(2)
    rows = [(lang, made_up(draw, lang, draw.randint(1, 60))) for lang in SYLLABLES for _ in range(150)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    mixed = [" ".join(made_up(draw, lang, draw.randint(0, 2)) for lang in SYLLABLES) for _ in range(60)]
    texts = spark.createDataFrame([*enumerate([*mixed, "qwxz", "12, 3.", "", None])], "id long, text string").repartition(3)
    whole = train_languages(docs)
    expected = {row["id"]: row for row in find_languages(texts, whole).collect()}
    monkeypatch.setattr(languages, "RUNS", 100)
    models = train_languages(docs)
    assert sum(map(len, models.runs)) <= 300 < len(whole.runs[-1])
    found = find_languages(texts, models).collect()
    assert len(found) == len(expected) == 64
    for row in found:
        same = expected[row["id"]]
        assert (row["lang"], row["foreign"]) == (same["lang"], same["foreign"])
        assert np.isclose(row["score"], same["score"], rtol=1e-4)
    bits = [{row["id"]: row["bits"] for row in letter_bits(texts, m).collect()} for m in (whole, models)]
    assert all(np.allclose(bits[0][k], bits[1][k], atol=1e-5) for k in expected)
    with pytest.raises(ValueError, match="find_languages"):
        language(F.col("text"), models)


def test_calibrated_on_all_texts_set_aside(spark):
    draw = random.Random(3)
    rows = [(lang, made_up(draw, lang, 30)) for lang in SYLLABLES for _ in range(20)]
    models = train_languages(spark.createDataFrame(rows, "lang string, text string"))
    texts = [(lang, made_up(draw, lang, 3)) for lang in SYLLABLES for _ in range(2_000)]
    found = calibrated(models, spark.createDataFrame(texts, "lang string, text string"))
    bits, size = models.bits(pa.array([text for _, text in texts]))
    own = np.array([models.names.index(lang) for lang, _ in texts])
    right = bits[np.arange(len(own)), own]
    usual = np.array([np.average(right[own == k], weights=size[own == k]) for k in range(3)])
    spread = np.array([np.sqrt(np.mean((right - usual[own])[own == k] ** 2 * size[own == k])) for k in range(3)])
    far = (right - usual[own]) * np.sqrt(size) / spread[own]
    assert np.allclose(found.usual, usual) and np.allclose(found.spread, spread)
    limit = np.quantile(far, 0.999, method="higher")
    assert np.isclose(found.limit, limit)
    # The text at the limit isn't foreign, also among other texts than before.
    again = found.judge(*found.bits(pa.array([text for _, text in reversed(texts)])))
    assert sum(again.field("foreign").to_pylist()) == (far > limit + 1e-6).sum()
