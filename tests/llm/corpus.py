"""Helpers for building small test corpora. All texts, including toxic and malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import table

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 34 !?",
    "One",
    "Two WORDS",
    "nul\x00inside and\xa0no-break\u2003spaces\x85here\x1cnow",
    "İSTANBUL ǅ ÉCOLE e\u0301cole straße ΟΔΟΣ",
    "emoji 👍🏽 and 𝔪ath, 漢字とかな, Привет мир",
    "x" * 5_000,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential ``doc_id`` values starting at zero."""
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def prose(
    seed: int, n_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    """Generate ``n_words`` random words, each made of one to three of the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    """Collect the rows as dicts, sorted by ``id_column``."""
    return df.toArrow().sort_by(id_column).to_pylist()


def read_corpus_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from a corpus directory as dicts, sorted by its first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as ``explain`` prints it."""
    return df._jdf.queryExecution().executedPlan().toString()
