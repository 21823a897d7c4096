"""Ready jobs on a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keysync.llm.languages import find_languages, train_languages
from keysync.llm.near_duplicates import duplicate_groups, near_duplicates
from keysync.llm.near_vectors import near_vectors
from keysync.llm.packing import pack_documents
from keysync.llm.personal_data import KINDS, personal_data, train_detector
from keysync.llm.placement import place
from keysync.llm.quality import quality_score, train_quality
from keysync.llm.repeated_passages import remove_repeated_passages
from keysync.llm.store import stored
from keysync.llm.tokens import decoder, encoder, token_counter
from keysync.llm.top_k import top_k


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by 85 % shared three-word shingles; the smallest doc_id of a group is kept."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, with a third of all documents held out from training.

    Returns doc_id, held_out, score and predicted. A document without a doc_id
    is not held out, but never has a label either.
    """
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")

    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_quality(docs, labels.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 13-word passages that an earlier one has.

    Returns doc_id, n_words, n_removed and a digest of the words kept, joined by single spaces.
    """
    trimmed = remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"), size=13)
    words = F.trim(F.regexp_replace("text", r"[ \t-\r]+", " "))
    return trimmed.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts of the fixed formats, and all spans as kind:start:end."""

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return (
        _table(spark, folder, "documents")
        .select("doc_id", personal_data(F.col("text"), train_detector()).alias("found"))
        .select(
            "doc_id",
            *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
            F.sha2(listed(of_kinds(*KINDS)), 256).alias("base_sha256"),
            listed(F.col("found")).alias("spans"),
        )
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids and back: the number of tokens, and digests of the ids and of the decoded text.

    The vocabulary is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = _table(spark, folder, "documents").select("doc_id", encoder(path)("text").alias("ids"))
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoder(path)("ids"), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vec_id, searched among all rows."""
    return top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 8,192 tokens, each document with a separator.

    Documents of one group of near-duplicates, which share 80 % of their five-word shingles whatever their case and
    white space, never share a sequence.
    The vocabulary is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    tokens = token_counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))("text")
    docs = _table(spark, folder, "documents")
    row_key = F.xxhash64(F.col("doc_id").cast("long"), "text_key")
    text = F.lower("text")
    groups = duplicate_groups(docs.select("doc_id", text.alias("text"))).select(row_key.alias("row_key"), "group").distinct()
    sized = docs.select(
        "doc_id", "source", F.when(tokens > 0, tokens + 1).alias("n_tokens"), F.xxhash64(text).alias("text_key")
    ).withColumn("row_key", row_key)
    grouped = stored(stored(sized).join(groups, "row_key", "left"))
    return pack_documents(grouped, F.col("n_tokens"), 8_192, F.col("source"), F.col("group"))


def placed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the one of 64 shards that each belongs to, by its doc_id."""
    return place(_table(spark, folder, "documents"), F.col("doc_id"), [f"shard-{k:02d}" for k in range(64)])


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors grouped by a cosine of 0.95 or more, whatever their labels; the smallest vec_id of a group is kept."""
    return near_vectors(_table(spark, folder, "embeddings"), cosine=0.95)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones; a fifth of all documents is held out from training.

    Returns doc_id, held_out, lang_pred, score and foreign (the text is unlike those that its language was learnt
    from). A document without a doc_id is not held out, but not learnt from either.
    """
    docs = _table(spark, folder, "documents")
    mark = F.crc32(F.col("doc_id").cast("string")) % 5
    texts = docs.select("doc_id", F.coalesce(mark == 0, F.lit(False)).alias("held_out"), F.col("text").cast("string").alias("text"))
    return find_languages(texts, train_languages(docs.where(mark != 0))).withColumnRenamed("lang", "lang_pred")
