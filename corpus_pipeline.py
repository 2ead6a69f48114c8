"""From raw documents to a tokenised training mix.

Each stage takes the session, the documents that its predecessor kept and the folder of
tables, and returns documents with the same columns; the last returns tokens and each
document's position in training order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from coffer.llm import bpe, exact_dedup, mixing, queries, simhash, toxicity
from coffer.llm.text import word_count
from coffer.operators.stage import stage, with_position
from coffer.sources.tables import read_table

# Executors that have run the earlier stages have less memory left for encoded words.
KEPT_WORDS = 150_000


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones scores below one half."""
    model = queries.train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.with_score(docs, model).where("score < 0.5").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each distinct text, white space aside."""
    return exact_dedup.deduplicated(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_per_group(docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, each as often as the curriculum reads it."""
    schedules = mixing.cyclic_schedules(docs, queries.CURRICULUM)
    return mixing.mixed(mixing.place_documents(docs, schedules, word_count("text")))


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """position, doc_id, source and token ids of each document of the mix; sorted by position, they are in training order."""
    tokenizer = bpe.load_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    return with_position(docs).select("position", "doc_id", "source", bpe.encode("text", tokenizer, KEPT_WORDS).alias("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name)
    return docs
