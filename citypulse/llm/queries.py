"""The operators applied to a folder of tables: each function is (spark, tables_dir) -> DataFrame.

Where a model learns from labelled rows, those whose crc32 of the id leaves a given remainder are
held out, and the result says which.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm import byte_bpe, language_id, toxicity
from citypulse.llm.collocations import collocations
from citypulse.llm.common import id_remainder, stored, table
from citypulse.llm.decontamination import find_contamination
from citypulse.llm.near_duplicates import near_duplicates
from citypulse.llm.page_archive import archived_pages
from citypulse.llm.sharding import extendible_shards
from citypulse.llm.simhash import simhash_duplicates

SHARD_BYTES = 128 << 20


def read_ranks(name: str, tokenizer_dir: str | None = None) -> bytes:
    return byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def document_shards(spark: SparkSession, tables_dir: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The shard of every document, so that no shard has more than `shard_bytes` of text."""
    docs = table(spark, tables_dir, "documents")
    return extendible_shards(docs, "doc_id", F.octet_length("text"), shard_bytes)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives, and what reads back from them."""
    return archived_pages(table(spark, tables_dir, "pages"))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with hashes of its token ids and of the text they decode to."""
    ranks = read_ranks("byte_bpe_50k.tiktoken", tokenizer_dir)
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode(docs, ranks).drop("text")
    encoded = encoded.withColumn("ids_sha256", F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256))
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % alike."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle_words=2)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    found = find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def _labelled(docs: DataFrame, labels: DataFrame, texts: int) -> DataFrame:
    """The texts of about `texts` labelled documents that are not held out, with their labels."""
    learn = labels.where((id_remainder("doc_id", 4) != 2) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = texts / max(1, learn.count())
    learn = stored(learn.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < 1_000_003 * share), "learned-labels")
    return docs.select("doc_id", "text").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < 1_000_003 * share).join(learn, "doc_id")


def toxicity_model(docs: DataFrame, labels: DataFrame, texts: int = 20_000) -> toxicity.ToxicityModel:
    return toxicity.train(_labelled(docs, labels, texts), texts=texts)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, learnt from the labelled documents not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(docs, table(spark, tables_dir, "labels")))
    return scored.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_model(docs: DataFrame, tokenizer_dir: str | None = None) -> language_id.LanguageModel:
    pieces = language_id.piece_keys(read_ranks("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    return language_id.train(docs.where(id_remainder("doc_id", 4) != 2), pieces)


def document_languages(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Language of each document, learnt from the documents not held out."""
    docs = table(spark, tables_dir, "documents")
    found = language_id.predict(docs.select("doc_id", "text"), language_model(docs, tokenizer_dir))
    return found.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most typical phrases of each language of the documents."""
    return collocations(table(spark, tables_dir, "documents"))


def document_simhashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of the documents and groups of those that differ in at most two bits."""
    return simhash_duplicates(table(spark, tables_dir, "documents"))
