"""The stages of the corpus pipeline, one after the other, on invented documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words int, row_key string, score double"

pytestmark = pytest.mark.skipif(
    not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")), reason="no vocabulary file"
)


def test_stages(spark, tmp_path):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(2, 7)))
    words = lambda n: " ".join(word() for _ in range(n))
    texts = {k: words(80) for k in range(60)}
    texts |= {k: " ".join(word() + "%%" for _ in range(80)) for k in range(100, 140)}
    shared = words(60)
    texts |= {200: texts[5], 201: texts[6] + " more", 202: words(70) + " " + shared, 203: shared + " " + words(70)}
    # The address is made up for the test.
    texts |= {204: words(40) + " jo.doe@mail.example.org " + words(40)}
    rows = [(k, t, "en", f"s{k % 3}", len(t), k, "own", 0.5) for k, t in texts.items()]
    rows += [rows[7], (300, None, None, None, None, None, None, None), (None, words(50), "en", None, 1, 2, "own", 0.1)]
    labels = [(k, int(k < 100), 0) for k in texts if k < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {}
    for name, stage in pipeline.STAGES:
        docs = pipeline.stored(stage(spark, docs, str(tmp_path)))
        if name != "packing":
            assert docs.dtypes == spark.createDataFrame([], SCHEMA).dtypes
            kept[name] = {r["doc_id"]: r for r in docs.collect()}
            assert docs.count() == len(kept[name]) or name == "quality"
    assert not any(k in kept["quality"] for k in range(100, 140))
    assert set(range(60)) <= set(kept["near duplicates"]) and None in kept["near duplicates"]
    assert not {200, 201} & set(kept["near duplicates"])
    cut = kept["repeated passages"]
    assert cut[202]["text"] == texts[202] and shared not in cut[203]["text"] and cut[203]["n_words"] == 203
    assert cut[203]["n_chars"] == len(cut[203]["text"])
    assert "[EMAIL]" in kept["personal data"][204]["text"] and kept["personal data"][3]["text"] == texts[3]
    assert {r["doc_id"] for r in docs.collect()} == set(kept["personal data"])


def test_one_of_each_group_stays(spark):
    draw = random.Random(2)
    words = lambda: " ".join("".join(draw.choice("aeioulmnrst") for _ in range(6)) for _ in range(80))
    unnamed, same, named = words(), words(), words()
    rows = [(None, unnamed), (None, unnamed + " more"), (None, unnamed + " again"), (7, same), (7, same + " more"), (8, same)]
    rows += [(None, named), (9, named + " more"), (10, " "), (11, " "), (12, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert sorted(k or 0 for k, _ in kept) == [0, 0, 7, 9, 10, 11, 12]
    assert sum(bool(text) and text.startswith(unnamed) for _, text in kept) == 1


def test_stages_without_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        docs = pipeline.stored(stage(spark, docs, str(tmp_path)))
        assert docs.count() == 0
