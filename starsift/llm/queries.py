"""Predefined queries over the tables in a corpus directory, with DuckDB equivalents where SQL can express them."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.archive_reader import read_index, read_records, resolve_revisits
from starsift.llm.archive_writer import write_packages
from starsift.llm.bpe import BytePairCodec, bpe_round_trip, load_tokenizer_json
from starsift.llm.cross_entropy import cross_entropy_difference, train_ngram_models
from starsift.llm.decontamination import find_contamination
from starsift.llm.html_extraction import general_extractor, main_text
from starsift.llm.language_id import identify_languages, train_language_model
from starsift.llm.licenses import scan_licenses
from starsift.llm.neighbours import build_index, nearest_neighbours
from starsift.llm.simhash import near_duplicate_groups
from starsift.llm.tables import in_fold, load_corpus_table
from starsift.llm.toxicity import (
    TOXICITY_THRESHOLD,
    toxicity_score,
    train_toxicity_model,
)
from starsift.sources.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
           unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS words
    FROM split WHERE kind = 'item' AND len(words) > 0
), passages AS (
    SELECT id, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM split, (SELECT DISTINCT size FROM windows) WHERE kind = 'document'
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT id, item_id, unnest(range(first, first + size)) AS word FROM passages JOIN windows USING (words))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE kind = 'document'
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest,
           payload_bytes >= 1000 AND page_id != latest AS is_revisit
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, IF(is_revisit, 'revisit', 'response') AS record_type,
       IF(is_revisit, latest, NULL) AS refers_to
FROM payloads
"""


def default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the 50,000-token byte-level BPE tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return load_tokenizer_json(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that are covered by a benchmark 10-gram, and summarise the matching items."""
    docs, benchmark = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, deduplicating large payloads, then read the packages back and return each page's metadata."""
    packages = write_packages(
        load_corpus_table(spark, data_dir, "pages"), new_scratch_path(spark, "packages")
    )
    records = read_records(read_index(packages)).selectExpr(
        "bigint(page_id) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "record_id",
        "refers_to_record",
    )
    return resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        *(
            f"coalesce(original.{name}, {name}) AS {name}"
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        "original.page_id AS refers_to",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(load_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    vectors = load_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared or quoted in each document, with their line ranges."""
    return scan_licenses(
        load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def benchmark_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its cross-entropy under a benchmark trigram model minus that under a full-corpus one."""
    docs, benchmark = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return cross_entropy_difference(
        docs, train_ngram_models(target=benchmark, background=docs)
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    text = main_text("html", general_extractor()).alias("text")
    pages = load_corpus_table(spark, data_dir, "pages").select("page_id", "url", text)
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and language spans. The ``held_out`` third is excluded from training."""
    docs = load_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(1, 3)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels for the ``held_out`` quarter are excluded from training."""
    docs, labels = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(2, 4)
    model = train_toxicity_model(docs, labels.filter(~held_out))
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        toxicity_score("text", model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    round_trip = bpe_round_trip("text", default_codec(), packed=True).alias("trip")
    return (
        load_corpus_table(spark, data_dir, "documents")
        .select("doc_id", round_trip)
        .selectExpr(
            "doc_id",
            "length(trip.ids) DIV 4 AS n_tokens",
            "sha2(trip.ids, 256) AS ids_sha256",
            "sha2(trip.decoded, 256) AS decoded_sha256",
        )
    )
