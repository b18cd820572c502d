"""Cleans a document table for language-model training, stage by stage, and tokenizes it.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps; the last one adds
their tokens. `run` stores the result of every stage in the session's shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm import byte_bpe, language_id, queries, toxicity
from citypulse.llm.common import stored, table
from citypulse.llm.decontamination import drop_contaminated
from citypulse.llm.near_duplicates import drop_near_duplicates


def _free_name(docs: DataFrame, name: str) -> str:
    while name in docs.columns:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are written in one of the languages of the corpus: those without any letters,
    and those that no language explains better than the others, go."""
    lang, score = _free_name(docs, "language"), _free_name(docs, "language_score")
    found = language_id.predict(docs, queries.language_model(docs), lang_column=lang, score_column=score)
    return found.where((F.col(lang) != language_id.UNKNOWN) & (F.col(score) >= 0.5)).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose probability to be toxic is under 0.3."""
    score = _free_name(docs, "toxicity")
    model = queries.toxicity_model(docs, table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model, score_column=score).where(F.col(score) < 0.3).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose sets of five-word shingles are at least 80 % alike."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than 5 % of the words lie in 13-word passages of benchmark items."""
    return drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their token ids, and whether these decode to the same text.

    The ids are stored before they are decoded: in one job, each core would need two Python workers.
    """
    ids, decoded = _free_name(docs, "token_ids"), _free_name(docs, "decoded")
    ranks = queries.read_ranks("byte_bpe_50k.tiktoken")
    encoded = stored(byte_bpe.encode(docs, ranks, ids_column=ids), "token-ids")
    back = byte_bpe.decode(encoded, ranks, ids, decoded)
    same = F.col(decoded) == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return back.select(*docs.columns, ids, same.alias(_free_name(docs, "decodes")))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of `tables_dir`."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
