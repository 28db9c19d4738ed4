"""Text jobs over a folder of tables, each a function of ``(spark, data_dir)`` that returns its whole result.

``data_dir`` holds ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text),
``labels`` (doc_id, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding, label) as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm import (
    byte_pairs,
    collocations,
    credentials,
    decontamination,
    html_text,
    language_model,
    near_duplicates,
    packing,
    sharding,
    token_files,
    toxicity,
    vector_duplicates,
    whitening,
)
from scriptorium.session import scratch_folder

SHARD_BYTES = 64 << 20
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A stable fold number from the key's decimal digits."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shard of at most 64 MiB of text, and that shard's rows and bytes."""
    docs = sharding.shard(_table(spark, data_dir, "documents"), SHARD_BYTES)
    return docs.withColumns({"shard_rows": F.col("shard.rows"), "shard_bytes": F.col("shard.bytes"),
                             "shard": F.col("shard.name")})


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item, and whether that makes it contaminated."""
    hits = decontamination.find_benchmark_passages(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    counts = decontamination.contamination()
    return hits.select(
        "doc_id", counts["n_words"].alias("n_words"), counts["n_hit"].alias("n_hit"),
        F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hits.items"), ","), 256).alias("items_sha256"),
        counts["contaminated"].alias("contaminated"))


def with_lengths(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_length``, the number of words and signs and one end, and ``_cluster``, equal for equal texts."""
    # With every word cut to one letter and no space left, each character is a word or a sign.
    pieces = F.regexp_replace(F.regexp_replace("text", r"\s*+[\p{L}\p{N}]++\s*+", "a"), r"\s++", "")
    return docs.withColumns({"_length": F.coalesce(F.length(pieces), F.lit(0)) + 1,
                             "_cluster": F.when(F.length("text") > 0, F.xxhash64(F.lower(F.trim("text"))))})


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2,048 tokens (words, signs and ends).

    A sequence holds at most one document of a source and one of a group of copies and near copies.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    groups = near_duplicates.group_texts(docs).withColumnRenamed("node", "_node")
    grouped = with_lengths(docs).withColumn("_node", near_duplicates.text_node(F.col("text"))).join(groups, "_node", "left")
    placed = packing.pack(grouped.withColumn("_cluster", F.coalesce("component", "_cluster")), SEQUENCE_TOKENS,
                          length="_length", cluster="_cluster", rows=docs.count())
    return placed.withColumnRenamed("key", "doc_id")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the known patterns, their digest, and all spans."""
    found = credentials.find_secrets(_table(spark, data_dir, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(credentials.listed(known), 256).alias("base_sha256"), credentials.listed(F.col("secrets")).alias("spans"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its group of copies and near copies, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents")).select(
        F.col("key").alias("doc_id"), F.col("group").alias("group_id"), "group_size", "kept")


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, data_dir, "pages")
    text = html_text.extract_text(F.col("html"), html_text.learn_scores(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model trained on six sevenths of them."""
    held_out = _fold("doc_id", 7) == 2
    return language_model.score_documents(_table(spark, data_dir, "documents"), ~F.coalesce(held_out, F.lit(False))).select(
        F.col("key").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-identical embeddings: links at a cosine of 0.93 or more, and the group that they form."""
    return vector_duplicates.near_duplicate_vectors(_table(spark, data_dir, "embeddings")).select(
        F.col("key").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of them."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    model = toxicity.train(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def encode_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the token ids of all documents as files and returns each document's place and checksum from them."""
    path = scratch_folder(spark, "token-files")
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, vocabulary, END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path, with_ids=False).withColumnRenamed("key", "doc_id")


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def encode_byte_pairs(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = byte_pairs.encode(_table(spark, data_dir, "documents"), vocabulary, decode=True)
    return ids.select(
        F.col("key").alias("doc_id"), F.expr("octet_length(ids) div 4").cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight strongest independent components, each scaled to unit variance."""
    return whitening.whiten(_table(spark, data_dir, "embeddings")).withColumnRenamed("key", "vec_id")
