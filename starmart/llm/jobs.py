"""The operators applied to a folder of tables.

Each job takes a Spark session and a folder holding ``<table>.parquet`` and
returns the operator's result in short form: ids, counts and digests.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.bpe_codec import encode_decode
from starmart.llm.exact_dedup import exact_duplicates
from starmart.llm.jaccard_join import near_duplicate_groups
from starmart.llm.language_id import identify_language, learn_profiles
from starmart.llm.line_dedup import drop_common_lines
from starmart.llm.lm_scoring import score_texts
from starmart.llm.neighbours import nearest_neighbours
from starmart.llm.phrase_index import find_passages
from starmart.llm.quality import AttentionModel, score_quality, train_quality
from starmart.llm.surrogates import replace_personal_data
from starmart.llm.token_counts import token_counts
from starmart.llm.tokenizer_file import tokenizer_path
from starmart.sources.tables import source_path

CONTEXT_TOKENS = 512
GOOD_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(folder, name))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds a context of 512 tokens."""
    counts = token_counts(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document and digests of its ids and of the decoded text."""
    coded = encode_decode(_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped common lines per document, with a digest of the kept text."""
    kept = drop_common_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat a ten-word passage of a benchmark item."""
    found = find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def _share(parts: int) -> Column:
    """A fixed part of the documents, 0 to ``parts`` - 1, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language per document, learned from two thirds of the documents."""
    docs = _table(spark, folder, "documents")
    profiles = learn_profiles(docs.where(_share(3) != 1))
    held_out = F.coalesce(_share(3) == 1, F.lit(True)).alias("held_out")
    return (identify_language(docs, *profiles)
            .select("doc_id", held_out, "lang_pred", "score"))


def _quality_model(docs: DataFrame, folder: str) -> AttentionModel:
    labels = _table(docs.sparkSession, folder, "labels").where(_share(5) != 0)
    return train_quality(docs, labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score per document, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    scores = score_quality(docs, _quality_model(docs, folder), keep=["doc_id"]).withColumnRenamed(
        "quality_score", "score")
    return scores.select("doc_id", F.coalesce(_share(5) == 0, F.lit(True)).alias("held_out"),
                         "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90 in 100 of their three-word runs."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with surrogates for personal data and credentials.

    ``SURROGATE_KEY`` keeps surrogates the same from run to run. Without it every run
    draws a key of its own, so that nobody can compute the surrogate of a guessed value.
    """
    return replace_personal_data(_table(spark, folder, "documents"),
                                 os.environ.get("SURROGATE_KEY") or secrets.token_hex(16))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from four fifths of them."""
    return score_texts(_table(spark, folder, "documents"), _share(5) == 1,
                       tokenizer_path("word_bpe_49k.json"))


def of_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model does not reject.

    The model learns from all labels; documents with a NULL id are scored too.
    """
    model = train_quality(docs, _table(spark, folder, "labels"))
    return score_quality(docs, model, keep=docs.columns).where(
        F.col("quality_score") >= GOOD_SCORE).select(*docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them share.

    A NULL text becomes empty; repeated rows are treated alike and stay.
    """
    return drop_common_lines(docs).select(*docs.columns)


def _by_content(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of id and text as their id, for ids that are NULL or not unique."""
    return docs.withColumn("doc_id", F.xxhash64("doc_id", "text"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Near duplicates share 80 in 100 of their five-word runs. Of repeated rows one
    stays; a document with a NULL id stays only if no other of its group has an id.
    """
    groups = near_duplicate_groups(_by_content(docs), width=5, percent=80).select(
        F.col("doc_id").alias("key"), "component_id").distinct()
    # The row travels in one column, so that its own names can't meet those used here.
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id",
                        F.xxhash64("doc_id", "text").alias("key"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key"))["key"]
    kept = (keyed.select("key", "doc_id").join(groups, "key").groupBy("component_id")
            .agg(first.alias("key")).select("key"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no ten-word passage of a benchmark item.

    A shorter item is no passage; it counts only as the whole text of a document.
    """
    # Items are named by their number of words, which tells short ones in the result.
    n_words = F.size(F.regexp_extract_all("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"), F.lit(0)))
    items = _table(spark, folder, "benchmark").where("item_id is not null").select(n_words.alias("item_id"), "text")
    found = find_passages(_by_content(docs), items).where(F.exists(
        "items", lambda n: (n.cast("int") >= 10) | (n.cast("int") == F.col("n_words"))))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.xxhash64("doc_id", "text").alias("key"))
    return keyed.join(found.select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed for training shards.

    A NULL or empty text has no ids; repeated rows are encoded each.
    """
    coded = encode_decode(docs, tokenizer_path("word_bpe_49k.json"))
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        "token_ids")


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its equal texts."""
    return exact_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
