"""The training-data operators over a folder of tables, each with its production parameters.

Every function takes the session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``pages.parquet`` and ``embeddings.parquet``, reads whole tables and
returns one result row per document, page or answer.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coffer.llm import bpe, exact_dedup, html_text, jaccard_join, language_model, lexical_search, merkle, mixing, neighbours, simhash, toxicity, url_filter, warc
from coffer.llm.text import fold, word_count
from coffer.operators.stage import stage
from coffer.session import fresh_dir
from coffer.sources.tables import read_table

# Weight schedules the sources take in turn: one that fades over the run, one that grows
# and one that stays. Their areas, the sources' weights in the whole mix, are 3, 1 and 2.
CURRICULUM = [[(0, 4), (1, 2)], [(0, 0.5), (1, 1.5)], [(0, 2), (1, 2)]]
SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3
TOKENIZER_FILE = "word_bpe_49k.json"
NEIGHBOURS = 20
FOUND_DOCUMENTS = 20
URL_RULES = [
    url_filter.Rule("allow", "org/"),
    url_filter.Rule("block", "example.org/es/"),
    url_filter.Rule("block", "example.org/en/1"),
    url_filter.Rule("allow", "com/fr/"),
    url_filter.Rule("block", "com/de/"),
]


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the curriculum reads each document: its size and words taken, its source's size and target.

    The mix has half as many words again as the documents, and reads none over twice. In
    training order; documents that are never read come last.
    """
    docs = read_table(spark, tables_dir, "documents")
    sizes = stage(docs.select("doc_id", "source", word_count("text").alias("n_words")), "document-sizes")
    placed = mixing.place_documents(sizes, mixing.cyclic_schedules(sizes, CURRICULUM), F.col("n_words"))
    first = F.get("moments", F.lit(0))
    return placed.select(
        "row.doc_id", "size", "source_size", "target", (F.size("moments") * F.col("size")).alias("taken"), first.alias("first_read")
    ).orderBy(F.col("first_read").asc_nulls_last(), "doc_id")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = bpe.load_tokenizer(spark, os.path.join(folder, TOKENIZER_FILE))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", bpe.encode("text", tokenizer).alias("ids"))
    coded = docs.select("doc_id", "ids", bpe.decode("ids", tokenizer).alias("decoded"))
    listed = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the one that stays of its equal texts, how many they are, and the text's digest."""
    return exact_dedup.duplicate_groups(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document it is linked to."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def train_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A toxicity model from the labelled documents, without the fifth of them that is held out."""
    marked = labels.where(fold("doc_id", 5) != 0).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.train(docs, marked)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score and verdict; held-out documents took no part in the training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.with_score(docs, train_toxicity(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "row.doc_id", (fold("row.doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every page to a WARC archive in the shared folder, equal payloads once, and lists the records read back."""
    path = fresh_dir(spark, "archive")
    warc.write_archive(warc.archive_records(read_table(spark, tables_dir, "pages"), "page_id", "url", "html"), path)
    columns = "record_id string, record_type string, payload_digest string, refers_to string, payload_bytes bigint"
    return warc.read_archive(spark, path, columns).select(
        warc.page_key("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_key("refers_to").cast("bigint").alias("refers_to"),
    )


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, with the host, the path and the rule that decided, if one did."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", url_filter.judge("url", URL_RULES).alias("found")).select(
        "page_id", "found.host", "found.path", "found.rule", "found.verdict", "found.strict_terms", "found.soft_terms"
    )


def render_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's title and visible text, laid out as on screen."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", html_text.visible_text("html").alias("found")).select("page_id", "found.title", "found.text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest other vectors of every twentieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.search(vectors, vectors.where(F.col("vec_id") % 20 == 0), NEIGHBOURS)


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under a language model trained on nine tenths of the documents."""
    return language_model.score_documents(read_table(spark, tables_dir, "documents"), fold("doc_id", 10) == 0)


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof in the Merkle manifest of the documents, and whether its present text passes it.

    To show that changes are found, a third of the documents is checked with its text in lower case.
    """
    docs = read_table(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaf = merkle.row_digest(*fields, "text")
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(fold("doc_id", 3) == 0, merkle.row_digest(*fields, lowered)).otherwise(leaf).alias("found"))
    manifest = merkle.build_manifest(rows, "leaf", "lang", "doc_id")
    return merkle.verify(manifest, "found").select(
        "row.doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"),
        F.sha2(F.col("siblings").cast("binary"), 256).alias("proof_sha256"), "folded_root", "verified",
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of distinct five-word n-grams and the smallest document it is linked to by sharing most of them."""
    return jaccard_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, to show where its text may come from."""
    index = lexical_search.build_index(read_table(spark, tables_dir, "documents"))
    return lexical_search.search(index, read_table(spark, tables_dir, "benchmark"), FOUND_DOCUMENTS)
