"""Preparing a corpus of documents for training, stage by stage.

Low-quality documents go, one of each group of near-duplicates stays, passages
that earlier documents have are cut, personal data is covered, and the rest is
packed into training sequences. A stage takes (spark, docs, folder of tables)
and works on all that the one before kept; all but the last return the columns
of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keysync.llm.near_duplicates import duplicate_groups
from keysync.llm.packing import pack_documents
from keysync.llm.personal_data import redacted, train_detector
from keysync.llm.quality import quality_score, train_quality
from keysync.llm.repeated_passages import remove_repeated_passages
from keysync.llm.store import stored
from keysync.llm.tokens import token_counter

#: Tokens in a training sequence.
SEQUENCE_TOKENS = 2048


def _like(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of the documents, with n_chars, if there, counted anew."""
    return changed.select(
        *(F.length("text").cast(kind).alias(c) if c == "n_chars" else F.col(f"`{c}`") for c, kind in docs.dtypes)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are more likely good than bad, by a model of the labelled ones.

    Null and empty texts have no words to judge: all get the score of the model's constant, so they stay or go together.
    """
    model = train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles: the one with the smallest doc_id.

    Of several texts with that doc_id, or in a group without any, the one with the smallest hash stays. Repeated
    rows count as copies. Texts without words are in no group, and all stay.
    """
    key = F.xxhash64("doc_id", "text_key")
    groups = duplicate_groups(docs, shingle_words=5, percent=80)
    alone = F.when(F.col("group").isNull(), key)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", key.alias("row_key")))
    kept = groups.groupBy("group", alone.alias("alone")).agg(first.alias("first")).select("first.row_key")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row_key"))
    # The join leaves equal rows in one partition already.
    copies = Window.partitionBy("row_key", "row.doc_id").orderBy("row_key")
    return (
        rows.join(kept, "row_key", "left_semi")
        .withColumn("copy", F.row_number().over(copies))
        .where("copy = 1")
        .select("row.*")
    )


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 40 words and more that a document with a smaller doc_id has."""
    # The other columns travel as one, so that none can clash with what the operator adds.
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    cut = remove_repeated_passages(docs.select("doc_id", "text", row), size=40)
    return _like(cut.select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns)), docs)


def cover_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by what they are, as in [EMAIL]. Null and empty texts stay as they are."""
    return _like(docs.withColumn("text", redacted(F.col("text"), train_detector())), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens, each with a separator, into training sequences.

    The vocabulary is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    tokens = token_counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))("text")
    return pack_documents(docs, F.when(tokens > 0, tokens + 1), SEQUENCE_TOKENS, F.col("source"), F.col("text"))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", cover_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and read back before the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
