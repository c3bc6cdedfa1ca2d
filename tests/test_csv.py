"""Tests for reading and writing CSV. All file contents, including malformed records, are synthetic."""

import pandas as pd
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from starsift.sources.csv_files import read_reviews_csv
from starsift.sources.exports import export_csv
from starsift.sources.layout import RawFiles
from tests.builders import read_csv_rows, table, write_file
from tests.compare import assert_same_rows, collect_sorted_rows

EDGE_CASE_CSV_TEXTS = [
    'Rod 1/4", steel',
    " padded ",
    "a\\",
    '\\"',
    '"',
    '""',
    "#1",
    "null",
    "\t",
    "👍",
    "x" * 40_000,
]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_file(
        tmp_path / "c" / "a.csv",
        "\ufeffproduct_id,rating,review_time\r\n007,5,12.0\r\n\r\n008\r\n",
    )
    write_file(
        tmp_path / "c" / "b.csv",
        '"x,y",review_time,"product_id",rating\n1,soon,P,five,surplus\n',
    )
    df = read_reviews_csv(spark, RawFiles(str(tmp_path)))
    assert collect_sorted_rows(
        df, "file_name", "product_id", "rating", "review_time", "title"
    ) == [
        ("a.csv", "007", 5.0, 12, None),
        ("a.csv", "008", None, None, None),
        ("b.csv", "P", None, None, None),
    ]


def test_files_written_by_pandas_are_read_unchanged(spark, tmp_path):
    pd.DataFrame({"title": EDGE_CASE_CSV_TEXTS, "rating": 4.5}).to_csv(
        tmp_path / "reviews.csv", index=False
    )
    df = read_reviews_csv(spark, RawFiles(str(tmp_path / "reviews.csv"), category="c"))
    assert_same_rows(
        collect_sorted_rows(df, "title", "rating"),
        [(text, 4.5) for text in EDGE_CASE_CSV_TEXTS],
    )


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@example(
    texts=[
        *EDGE_CASE_CSV_TEXTS,
        "",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\n",
        "\r",
        "\ufeffa",
        "\x00",
        "\x00a",
        "a\x00",
    ]
)
@given(
    texts=st.lists(
        st.text(st.sampled_from("\",\\ \n\r'#") | st.characters(codec="utf-8")),
        min_size=50,
    )
)
def test_export_round_trips_arbitrary_text(spark, tmp_path, texts):
    rows = [("c", text, n, text) for n, text in enumerate(texts)]
    exported_df = export_csv(
        table(spark, "category string, a string, n int, z string", rows),
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(exported_df, "n", "a", "z") == [
        (n, text or None, text or None) for n, text in enumerate(texts)
    ]
    python_csv_rows = sorted(
        (int(row["n"]), row["a"], row["z"])
        for row in read_csv_rows(tmp_path / "out" / "category=c")
    )
    assert python_csv_rows == [(n, text, text) for n, text in enumerate(texts)]


def test_export_replaces_all_partitions_despite_dynamic_overwrite_mode(
    spark, configure, tmp_path
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for row in [("old", 1), ("new", 2)]:
        assert collect_sorted_rows(
            export_csv(
                table(spark, "category string, n int", [row]), str(tmp_path / "out")
            )
        ) == [row]


def test_export_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    write_file(tmp_path / "notes.txt", "mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            export_csv(table(spark, "category string, n int", [("c", 1)]), str(path))
    assert (tmp_path / "notes.txt").read_text() == "mine"
