"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from keysync.llm import spelling_variants as spelling


def edits(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def grouped(texts: list[str | None]) -> list[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if edits(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if n[v] >= 2 * n[w]}
    root = lambda w: root(form[w]) if w in form else w
    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


@pytest.mark.parametrize("shard", [spelling.SHARD, 8])
def test_equals_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(spelling, "SHARD", shard)
    monkeypatch.setattr(spelling, "REGIONS", 4)
    draw = random.Random(5)
    # Made-up words with slips, so that many are near each other.
    stems = ["".join(draw.choice("abeéÉÀstß") for _ in range(draw.randint(4, 9))) for _ in range(40)]

    def slipped(word: str) -> str:
        at = draw.randrange(len(word))
        return word[:at] + draw.choice(["", word[at], word[at] * 2, draw.choice("abeé")]) + word[at + 1 :]

    texts: list[str | None] = [
        draw.choice([" ", "-", "1", "µ", "Ω", "\n"]).join(slipped(draw.choice(stems)) for _ in range(draw.randint(1, 60))) for _ in range(150)
    ]
    # Copies, empty texts, texts that meet letter to letter, and a very long word.
    texts += [texts[0]] * 5 + [None, "", "Straße Straße", "straße", *["x" * 3000, "x" * 2999 + "y"] * 3]
    docs = spark.createDataFrame([(t, 7, "w") for t in texts], "text string, n int, word string")
    assert sorted((tuple(r) for r in spelling.spelling_variants(docs).collect()), key=lambda r: r[0]) == grouped(texts)


def test_nothing_to_group(spark):
    docs = spark.createDataFrame([(None,), ("one two 3",)], "text string")
    assert spelling.spelling_variants(docs).collect() == []
    assert spelling.spelling_variants(docs.limit(0)).columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_follows_long_chains(spark):
    forms = spark.createDataFrame([(f"{k:03}", f"{k + 1:03}") for k in range(100)], "word string, form string")
    assert {r["root"] for r in spelling.last_forms(forms).collect()} == {"100"}
