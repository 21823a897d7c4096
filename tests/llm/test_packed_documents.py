"""Packing a folder's documents by tokens."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keysync.llm import jobs
from keysync.llm.tokens import encoder, token_counter

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")

pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")


def test_sequences_are_filled_by_tokens(spark, tmp_path):
    rows = [(k, f"The {k} quick brown foxes jump over it. " * (1 + 40 * k), f"s{k}") for k in range(20)] + [(20, None, "s20"), (21, "", "s21")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    tokens = {r[0]: r[1] for r in docs.select("doc_id", F.octet_length(encoder(VOCABULARY)("text")) / 4).collect()}
    found, filled = Counter(), defaultdict(int)
    for row in jobs.packed_documents(spark, str(tmp_path)).collect():
        found[row["doc_id"]] += row["length"]
        filled[row["sequence_id"]] += row["length"]
    assert found == {k: n + 1 if n else 0 for k, n in tokens.items()}
    assert max(filled.values()) <= 8_192


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    draw = random.Random(4)
    words = ["".join(draw.choice("aeioulmnrst") for _ in range(6)) for _ in range(200)]
    texts = [" ".join([*words[:-1], f"end{k}"]) for k in range(6)] + [" ".join(words).upper(), "other words"]
    rows = [(None if k == 2 else k, text, f"s{k}") for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    place = {row["doc_id"]: row["sequence_id"] for row in jobs.packed_documents(spark, str(tmp_path)).collect()}
    assert len(place) == 8 and len({place[k] for k in place if k != 7}) == 7


def test_counts_are_those_of_the_ids(spark):
    # Made-up texts with odd white space, scripts and a special token.
    texts = [None, "", " ", "a", "  two  spaces\n\nand lines ", "naïve café — 東京 12,345!", "end<|endoftext|>start", "word " * 5_000, "x" * 9_000]
    docs = spark.createDataFrame([(t,) for t in texts * 3], "text string")
    rows = docs.select(token_counter(VOCABULARY)("text"), F.octet_length(encoder(VOCABULARY)("text")) / 4).collect()
    assert len(rows) == 27 and all(n == ids for n, ids in rows)
