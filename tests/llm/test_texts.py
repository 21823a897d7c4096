"""Operations on single texts: passages, personal data, quality, tokens."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keysync.llm import personal_data as personal
from keysync.llm import repeated_passages as passages
from keysync.llm import tokens
from keysync.llm.quality import quality_score, train_quality
from keysync.llm.tokens import Vocabulary, decoder, encoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")


def trimmed(rows: list[tuple], size: int) -> list[tuple]:
    """What stays of each text, by looking at every window."""
    first: dict[tuple, int] = {}
    for doc, text in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - size + 1 if doc is not None else 0):
            window = tuple(words[k : k + size])
            first[window] = min(doc, first.get(window, doc))
    out = []
    for doc, text in rows:
        words = WORD.findall(text or "")
        gone: set[int] = set()
        for k in range(len(words) - size + 1 if doc is not None else 0):
            if first[tuple(words[k : k + size])] < doc:
                gone |= set(range(k, k + size))
        out.append((doc, len(words), len(gone), [w for k, w in enumerate(words) if k not in gone]))
    return sorted(out, key=str)


@pytest.mark.parametrize("crowd", [20_000, 2])
def test_repeated_passages(spark, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    monkeypatch.setattr(passages, "SENT_WORDS", 50 * crowd)
    draw = random.Random(2)
    words = lambda n: [draw.choice("the of and to in is it was for on".split()) + str(draw.randint(0, 3)) for _ in range(n)]
    shared = [words(20) for _ in range(4)]
    rows: list[tuple] = []
    for k in range(60):
        parts = [words(draw.randint(0, 15)), draw.choice(shared), words(draw.randint(0, 15))]
        rows.append((k * 13 % 61, draw.choice([" ", "\n"]).join(w for part in parts for w in part)))
    rows += [(70, None), (71, ""), (72, "x " * 5000), (73, "x " * 4000), (None, rows[0][1]), rows[4], (rows[5][0], " ".join(shared[0]))]
    docs = spark.createDataFrame([(*r, 5, {"a": 1}) for r in rows], "doc_id long, text string, n_words int, extra map<string,int>")
    found = passages.remove_repeated_passages(docs, 13)
    assert found.columns == ["doc_id", "text", "extra", "n_words", "n_removed"]
    got = [(r["doc_id"], r["n_words"], r["n_removed"], WORD.findall(r["text"])) for r in found.collect()]
    assert sorted(got, key=str) == trimmed(rows, 13)


def test_passages_of_no_documents(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_index_finds_patterns():
    text = np.random.default_rng(1).integers(1, 5, 300)
    text[-1] = 0
    index = passages.FullTextIndex(text, 5)
    for start in range(0, 290, 7):
        pattern = text[start : start + 5]
        low, high = index.smaller[pattern[-1:]], index.smaller[pattern[-1:] + 1]
        for symbol in pattern[-2::-1]:
            low, high = index.extend(np.array([symbol]), low, high)
        places = [k for k in range(len(text) - 4) if (text[k : k + 5] == pattern).all()]
        assert sorted(index.order[low[0] : high[0]]) == places


# Addresses, numbers and keys below are made up for the test.
PLAIN = [
    ("write to a.b@mail.example.org now", [("email", "a.b@mail.example.org")]),
    ("from 10.0.0.255 not 10.0.0.256", [("ip", "10.0.0.255")]),
    ("1.2.3.4.5.6.7.8", [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]),
    ("card 4111 1111 1111 1111.", [("card", "4111 1111 1111 1111")]),
    ("call +1 (555) 010-0199 now", [("phone", "+1 (555) 010-0199")]),
    ("a@b.c_d@e.f", [("email", "a@b.c"), ("email", "_d@e.f")]),
    ("nothing here, version 2.0", []),
    ("", []),
]


@pytest.mark.parametrize(("text", "spans"), PLAIN)
def test_plain_formats(text, spans):
    found = [(personal.KINDS[kind], text[start:end]) for start, kind, end in personal.plain_spans(text)]
    assert found == spans


def test_trees_add_secrets_and_spare_harmless_text(spark):
    trees = personal.train_detector()
    rows, labels = personal._examples(3000, 9)
    passed = trees.total(rows) > trees.threshold
    assert passed[labels == 1].mean() > 0.9
    assert passed[labels == 0].mean() < 0.02
    texts = ['the token = "0123456789abcdef0123456789abcdef01234567" is é secret', "since 2019-05-04 all is well", None, "9" * 50_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    spans, covered = zip(*docs.select(personal.personal_data(F.col("text"), trees), personal.redacted(F.col("text"), trees)).collect())
    assert [(s["kind"], texts[0][s["start"] : s["end"]]) for s in spans[0]] == [("secret", texts[0][13:53])]
    assert spans[1] == [] and spans[2] == []
    assert covered[:3] == ('the token = "[SECRET]" is é secret', texts[1], None)


def test_quality_model_holds_on_new_texts(spark):
    draw = random.Random(8)
    words = lambda: "".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(2, 7)))
    good = lambda: " ".join(words() for _ in range(60)).capitalize() + "."
    bad = lambda: draw.choice([" ".join(words() + "%%" for _ in range(60)), " ".join([words()] * 40)])
    rows = [(k, good() if k % 3 else bad(), int(k % 3 > 0)) for k in range(600)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + [(None, "x"), (9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame(
        [(k, q, 0) for k, _, q in rows if k < 300] + [(None, 1, 0), (5, None, 0), (9000, 1, 1)], "doc_id long, quality int, toxic int"
    )
    model = train_quality(docs, labels)
    scored = {r[0]: r[1] for r in docs.select("doc_id", quality_score(F.col("text"), model)).collect()}
    assert all(0 <= s <= 1 for s in scored.values()) and len(scored) == 603
    right = [(scored[k] >= 0.5) == bool(q) for k, _, q in rows if k >= 300]
    assert sum(right) / len(right) > 0.95


def test_quality_model_learns_a_repeated_document_once(spark):
    rows = [(k, f"good words {k}" if k % 2 else f"bad!! bad!! {k}") for k in range(20)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(20)], "doc_id long, quality int")
    once = spark.createDataFrame(rows, "doc_id long, text string")
    often = spark.createDataFrame(rows + rows[:1] * 300, "doc_id long, text string")
    assert (train_quality(once, labels) == train_quality(often, labels)).all()


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(quality_score(F.col("text"), model)).first()[0] == 0.5


@needs_vocabulary
def test_tokens_match_the_library():
    draw = random.Random(6)
    texts = ["", None, "aaaa aaaaaaa", "x<|endoftext|>y <|endoftext|>", "a" * 9000, "b " * 9000, "don't  we'll\n\n 42x"]
    texts += ["".join(draw.choice(" \n\t\x1c\x85\xa0 　ab1.,'sé中😀") for _ in range(40)) for _ in range(3000)]
    with open(VOCABULARY, encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    library = Tokenizer.from_file(VOCABULARY)
    whole = library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids.to_pylist()] == [w.ids for w in whole]
    assert vocabulary.decode(ids) == [t or "" for t in texts]


@needs_vocabulary
def test_words_of_letters_are_encoded_without_the_pattern(monkeypatch):
    # Made-up words; line breaks and punctuation between them are the only other pieces.
    draw = random.Random(7)
    words = ["".join(draw.choice("abcdeéßжñ") for _ in range(draw.randint(1, 40))) for _ in range(3000)]
    text = "".join(word + draw.choice([" ", ", ", ".\n", "%%% "]) for word in words)
    with open(VOCABULARY, encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    cut, seen = vocabulary._pieces, []
    monkeypatch.setattr(vocabulary, "_pieces", lambda word: seen.append(word) or cut(word))
    ids = np.frombuffer(vocabulary.encode(pa.array([text]))[0].as_py(), "<u4").tolist()
    assert ids == Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids
    assert len(seen) < 10


@needs_vocabulary
def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 64)
    monkeypatch.setattr(tokens, "POOL", 1000)
    texts = pa.array([" ".join(f"word{k * j % 97}x" for k in range(90)) for j in range(40)])
    with open(VOCABULARY, encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    library = Tokenizer.from_file(VOCABULARY)
    for k in range(0, 40, 4):
        ids = vocabulary.encode(texts[k : k + 4]).to_pylist()
        assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [library.encode(t.as_py()).ids for t in texts[k : k + 4]]


@needs_vocabulary
def test_token_columns_round_trip(spark):
    texts = ["one two", None, "", "three\nfour " * 500]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    ids = encoder(VOCABULARY)("text").alias("ids")
    assert [r[0] for r in docs.select(ids).select(decoder(VOCABULARY)("ids")).collect()] == [t or "" for t in texts]
    assert docs.limit(0).select(ids).collect() == []
