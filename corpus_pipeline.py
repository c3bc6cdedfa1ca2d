"""Corpus pipeline: language filtering, toxicity filtering, near-deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output, and the corpus directory. Filter stages return rows
unmodified. Their models are trained on the source tables in that directory, so a document's classification does not
depend on which other documents passed the earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.llm.bpe import bpe_round_trip
from starsift.llm.decontamination import drop_contaminated
from starsift.llm.language_id import keep_languages, train_language_model
from starsift.llm.queries import default_codec
from starsift.llm.simhash import drop_near_duplicates
from starsift.llm.tables import load_corpus_table
from starsift.llm.toxicity import drop_toxic, train_toxicity_model
from starsift.sources.scratch import materialize, release_materialized, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not predominantly in one of the corpus languages."""
    return keep_languages(
        docs, train_language_model(load_corpus_table(spark, sf_dir, "documents"))
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is treated as empty; without labels, all rows are kept."""
    corpus, labels = (
        load_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_toxicity_model(corpus, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word n-gram with a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, token_ids, n_tokens`` and a decode round-trip flag per row. Null text is treated as empty."""
    return docs.select(
        "doc_id", "text", bpe_round_trip("text", default_codec()).alias("trip")
    ).selectExpr(
        "doc_id",
        "trip.ids AS token_ids",
        "bigint(size(trip.ids)) AS n_tokens",
        "trip.decoded = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared checkpoint directory."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as scope:
            stage_output = scope.keep(materialize(stage(spark, docs, sf_dir)))
        release_materialized(docs)
        docs = stage_output
    return docs
