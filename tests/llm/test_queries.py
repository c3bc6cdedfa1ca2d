"""Tests for the built-in queries and corpus pipeline on sample data, empty tables and conflicting column names."""

import hashlib
import html
import os
import re
import struct
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starsift.llm import queries
from tests.builders import table
from tests.compare import assert_same_table, sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    CORPUS_SCHEMAS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    read_corpus_rows,
)
from tests.llm.test_simhash import fingerprint_of

QUERIES = [
    queries.benchmark_overlap,
    queries.archived_pages,
    queries.simhash_groups,
    queries.nearest_embeddings,
    queries.document_licenses,
    queries.page_main_texts,
    queries.benchmark_likeness,
    queries.document_languages,
    queries.token_round_trip,
    queries.document_toxicity,
    corpus_pipeline.run,
]
CONFLICTING_COLUMNS = "row score spans n_hit item_ids fingerprint leader held_out ids token_ids license dice window a.b".split()


@pytest.fixture(scope="module")
def corpus(tmp_path_factory, sample_data):
    """Return a copy of the sample corpus with edge-case rows and extra columns that collide with result columns."""
    data_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = {
        "documents": [
            {"doc_id": -n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS, 1)
        ],
        "benchmark": [
            {"item_id": -1, "text": "two words"},
            {"item_id": -2},
            {"text": "one"},
        ],
        "pages": [
            {"page_id": -n, "html": page}
            for n, page in enumerate([None, "", *["<i></i>" * 200] * 3], 1)
        ],
        "labels": [{"doc_id": -1}],
        "embeddings": [{"vec_id": -50}],
    }
    for name, rows in edge_case_rows.items():
        source_table = pq.read_table(f"{sample_data}/{name}.parquet")
        rows = pa.concat_tables(
            [source_table, pa.Table.from_pylist(rows, source_table.schema)]
        )
        for column in CONFLICTING_COLUMNS:
            rows = rows.append_column(column, pa.repeat("extra", len(rows)))
        pq.write_table(rows, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["benchmark_overlap", "archived_pages"],
)
def test_query_matches_reference_sql(spark, like_a_cluster, corpus, query, sql):
    conn = duckdb.connect()
    for name in CORPUS_SCHEMAS:
        conn.sql(f"CREATE VIEW {name} AS FROM '{corpus}/{name}.parquet'")
    assert_same_table(query(spark, corpus).toArrow(), conn.sql(sql).to_arrow_table())


def test_fingerprints_are_hexadecimal_and_duplicates_share_a_component(spark, corpus):
    rows = collect_sorted_by_id(queries.simhash_groups(spark, corpus))
    docs = read_corpus_rows(corpus, "documents")
    assert [row["fingerprint"] for row in rows[:60]] == [
        f"{fingerprint_of(doc['text']):016x}" for doc in docs[:60]
    ]
    text_component_pairs = {
        (doc["text"], row["component_id"]) for doc, row in zip(docs, rows, strict=True)
    }
    assert len(text_component_pairs) == len({doc["text"] for doc in docs})


def test_nearest_embeddings_meets_recall_target(spark, corpus):
    vectors = np.array(
        [row["embedding"] for row in read_corpus_rows(corpus, "embeddings")[1:]]
    )
    expected = {
        (q, vec_id)
        for q in range(0, len(vectors), 50)
        for vec_id in np.argsort(-vectors @ vectors[q])[1:6]
    }
    actual = collect_sorted_rows(
        queries.nearest_embeddings(spark, corpus), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_detects_licenses_in_exactly_the_documents_with_a_notice(spark, corpus):
    has_notice = [
        bool(re.search("(?i)licens|rights", doc["text"] or ""))
        for doc in read_corpus_rows(corpus, "documents")
    ]
    assert [
        bool(row["licenses"])
        for row in collect_sorted_by_id(queries.document_licenses(spark, corpus))
    ] == has_notice


def test_main_text_matches_article_content_of_sample_pages(spark, corpus):
    for row, page in zip(
        collect_sorted_by_id(queries.page_main_texts(spark, corpus), "page_id"),
        read_corpus_rows(corpus, "pages"),
    ):
        article = "".join(re.findall("(?s)<article>(.*)</article>", page["html"] or ""))
        blocks = (
            html.unescape(re.sub("<.*?>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        assert row == {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }


def test_contaminated_documents_have_lower_cross_entropy_difference(spark, corpus):
    scored_df = queries.benchmark_likeness(spark, corpus).join(
        queries.benchmark_overlap(spark, corpus), "doc_id"
    )
    (_, clean_avg), (_, contaminated_avg) = collect_sorted_rows(
        scored_df.groupBy(F.expr("n_hit > 0.1 * n_words AND n_hit > 9")).avg("score")
    )
    assert contaminated_avg < clean_avg


def test_language_id_accuracy_on_held_out_documents(spark, corpus):
    pairs = list(
        zip(
            collect_sorted_by_id(queries.document_languages(spark, corpus)),
            read_corpus_rows(corpus, "documents"),
            strict=True,
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row, _ in pairs
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == doc["lang"]
                for row, doc in pairs
                if row["held_out"] and doc["lang"]
            ]
        )
        > 0.98
    )


def test_toxicity_predictions_have_no_held_out_label_leakage(spark, corpus, tmp_path):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(queries.document_toxicity(spark, corpus))
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in rows_by_id.items()
    )
    labels = read_corpus_rows(corpus, "labels")
    held_out = [label for label in labels if rows_by_id[label["doc_id"]]["held_out"]]
    predictions_by_class = [
        [
            rows_by_id[label["doc_id"]]["predicted"]
            for label in held_out
            if label["toxic"] == true_class
        ]
        for true_class in (0, 1)
    ]
    assert (
        np.mean(predictions_by_class[0]) < 0.03
        and np.mean(predictions_by_class[1]) > 0.6
    )

    for label in held_out:
        label["toxic"] = 1
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus}/documents.parquet")
    assert collect_sorted_by_id(
        queries.document_toxicity(spark, str(tmp_path))
    ) == list(rows_by_id.values())


def test_token_digests_match_tokenizers_library(spark, corpus):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    for row, doc in zip(
        collect_sorted_by_id(queries.token_round_trip(spark, corpus)),
        read_corpus_rows(corpus, "documents"),
        strict=True,
    ):
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        packed, decoded = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        digests = [hashlib.sha256(data).hexdigest() for data in (packed, decoded)]
        assert list(row.values()) == [doc["doc_id"], len(ids), *digests]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(table(spark, schema, []).toArrow(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, corpus):
    clean_ids = {
        label["doc_id"]
        for label in read_corpus_rows(corpus, "labels")
        if label["toxic"] == 0 and label["quality"]
    }
    texts = [
        doc["text"]
        for doc in read_corpus_rows(corpus, "documents")
        if doc["doc_id"] in clean_ids and doc["lang"] == "en"
    ]
    benchmark_text = read_corpus_rows(corpus, "benchmark")[5]["text"]
    dropped_by_stage = {
        "language_id": [(1, None), (2, ""), (3, "12 34")],
        "toxicity": [(4, f"{texts[0]} you worthless idiot, pathetic clown")],
        "simhash_near_dedup": [(8, texts[1].upper()), (None, texts[1]), (6, texts[1])],
        "decontamination": [(5, f"{texts[2]}\n{benchmark_text}")],
        "bpe": [],
    }
    remaining_rows = [
        (6, texts[1]),
        (7, f"{texts[3]} " * 100),
        *(row for rows in dropped_by_stage.values() for row in rows),
    ]
    docs = table(spark, CORPUS_SCHEMAS["documents"], remaining_rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_output = stage(spark, docs, corpus).toArrow()
        for row in dropped_by_stage[name]:
            remaining_rows.remove(row)
        assert stage_output.column_names == docs.columns
        docs = spark.createDataFrame(stage_output)
        assert collect_sorted_rows(docs) == sort_rows(
            (*row, None, None, None, *["extra"] * len(CONFLICTING_COLUMNS))
            for row in remaining_rows
        )
    assert collect_sorted_rows(
        corpus_pipeline.tokenize(spark, docs, corpus), "doc_id", "round_trips"
    ) == [(6, True), (7, True)]


def test_pipeline_keeps_most_documents_and_drops_duplicates_and_contamination(
    spark, corpus
):
    output_rows = collect_sorted_by_id(corpus_pipeline.run(spark, corpus))
    input_docs = read_corpus_rows(corpus, "documents")
    output_ids = {row["doc_id"] for row in output_rows}
    assert (
        0.7 * len(input_docs)
        < len(output_rows)
        == len({doc["text"] for doc in input_docs if doc["doc_id"] in output_ids})
    )
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in output_rows
    )
    contaminated_rows = collect_sorted_rows(
        queries.benchmark_overlap(spark, corpus).filter("contaminated"), "doc_id"
    )
    assert contaminated_rows and output_ids.isdisjoint(
        doc_id for (doc_id,) in contaminated_rows
    )
