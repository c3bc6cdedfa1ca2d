"""Builders for small test inputs. All names and text here, including malformed values, are synthetic."""

from __future__ import annotations

import csv
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.operators.cleaning import clean_reviews
from starsift.sources.tables import SCHEMAS

NAN = float("nan")
NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)

# Category names that need special handling in partition directories, URIs and glob patterns.
EDGE_CASE_CATEGORIES = ["", "007", "a/b=c%41+ [x]*", "Électro"]


def table(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Build a DataFrame from tuples, or from dicts that may omit columns. ``schema`` is DDL or an input table name."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_review(
    user_id: str | None,
    product_id: str | None,
    rating: float | None = 5.0,
    **columns: object,
) -> dict:
    """Build a raw review record. The category defaults to ``c``."""
    return {
        "category": "c",
        "user_id": user_id,
        "product_id": product_id,
        "rating": rating,
        **columns,
    }


def make_delivery(delivery_id: int, *values: object, **columns: object) -> dict:
    """Build a review feed record."""
    return {
        "delivery_id": delivery_id,
        "sent_at": NEW_YEAR,
        **make_review(*values, **columns),
    }


def make_reviews_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of clean reviews from raw review records."""
    return clean_reviews(table(spark, "reviews", rows))


def write_file(path: Path, text: str) -> None:
    """Write UTF-8 text without translating line endings."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    """Read all CSV files in a directory with Python's ``csv`` module, in file name order."""
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def write_edge_case_data(source_dir: str, target_dir: Path) -> None:
    """Copy a data directory, adding rows with empty, extreme, duplicate and unusually formatted values."""
    for name, rows in _generate_edge_case_rows(random.Random(7)).items():
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, source_table.schema)
        pq.write_table(
            pa.concat_tables([source_table, edge_cases]),
            target_dir / f"{name}.parquet",
            row_group_size=400,
        )


# The last two ids sort in opposite order by code point and by UTF-16 code unit.
_IDS = [
    "",
    "unknown",
    "a",
    "A",
    " a",
    "007",
    "7",
    "x,y",
    'q"',
    "null",
    "é",
    "b",
    "c",
    "\uff5e",
    "\U0001f600",
]
_TEXTS = [
    None,
    "",
    " padded ",
    'Rod 1/4", steel',
    "a\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\n",
    "#",
    "Bolt (M6)",
    "ÉLV 👍",
]
_RATINGS = [1.0, 2.0, 3.0, 4.0, 5.0, 5.0, 5.0, 4.25, 3.7, 0.0, -1.0, 10.0, NAN, None]
_TIMES = [
    None,
    0,
    -1,
    1,
    1325203200,
    1600000000,
    1600000000,
    1735689599,
    1735689600,
    1767312000,
    1600000000000,
]
_EXTREME_TIMES = [
    -62135596801,
    -62135596800,
    253402300799,
    253402300800,
    -(2**63),
    2**63 - 1,
]
_VOTES = [
    None,
    "",
    "0/0",
    "2/3",
    "2/3",
    "2/2",
    "02/2",
    "3/2",
    "2/3\n",
    "٢/٣",
    "1/9999999999",
    "999999999/999999999",
]

_DUMP = """\ufeffproduct/productId: 0001
\u3000product/title:\xa0Rod 1/4", steel\u2003
review/userId:U1\r
review/profileName: " the welder "
review/score: five
review/score: 4.5e0
review/time: +12
review/text: before review/text: after
 \t
\ufeffproduct/productId: hidden
Review/Score: 1

review/profileName: ""

product/productId: P2
product/price: .5
review/userId:
review/score: NaN
review/time: 1600000000.0"""

_WELL_FORMED_DUMP = "\nreview/time: 99999999999999999999\nproduct/price: -Infinity\nreview/score: 5.\n\n"

_CSV = """rating,extra,"user_id",product_id,user_id,review_time,title,price\r
5,x,007,0001,second,1600000000.0," a, ""b"" \\",1e3\r
4.5,,null,-012,,9007199254740993,N/A,Infinity

 5,x,u,02
NaN,x,u,03,,1e400,"",$1
3,x,u,04,,-1.9,t,5d,surplus,fields
1e0,x, u ,05,,1.5e3
2"""


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[dict]]:
    def make_edge_case_review() -> dict:
        return {
            "category": rng.choice(EDGE_CASE_CATEGORIES),
            "user_id": rng.choice([*_IDS, None]),
            "product_id": rng.choice([*_IDS, None, *["a"] * 20]),
            "title": rng.choice([*_TEXTS, *[None, ""] * 8]),
            "rating": rng.choice(_RATINGS),
            "review_time": rng.choice(_TIMES * 3 + _EXTREME_TIMES),
            "helpfulness": rng.choice(_VOTES),
            "price": rng.choice([None, 0.1, 1e21, NAN, float("inf")]),
            **{
                name: rng.choice(_TEXTS)
                for name in ("user_name", "review_summary", "review_text")
            },
        }

    def make_line_rows(file_name: str, text: str) -> list[dict]:
        return [
            {
                "category": category,
                "file_name": file_name,
                "line_no": line_no,
                "line": line,
            }
            for category in EDGE_CASE_CATEGORIES
            for line_no, line in enumerate(text.split("\n"), 1)
        ]

    reviews = [make_edge_case_review() for _ in range(500)] + [
        make_review("u", "only", category="Solo")
    ]
    feed = [
        {
            "delivery_id": -i,
            "sent_at": NEW_YEAR + timedelta(hours=rng.randrange(-2, 50)),
            **make_edge_case_review(),
        }
        for i in range(1, 120)
    ]
    labels = [
        None,
        "",
        "(a)",
        " (a)",
        "x ()",
        "x (y) (a)",
        "x (a) ",
        "x(a)",
        "x (a",
        "two\nlines (A)",
        "x (only)",
    ]
    requested_categories = [*EDGE_CASE_CATEGORIES, "Solo", None]
    views = [
        (category, page, label)
        for category in requested_categories
        for page in ("user", "product")
        for label in labels
    ]
    requests = [
        (category, user) for category in requested_categories for user in [*_IDS, None]
    ]
    terms = [
        (target, term)
        for target in ("user", "product")
        for term in ("\\", "a\\\\", "élv 👍", "'", "\\(\\)$")
    ]
    return {
        "reviews": reviews + reviews[:20],
        "review_feed": feed + feed[:30],
        "dump_lines": make_line_rows("_odd +%20.txt", _DUMP)
        + make_line_rows("b", _WELL_FORMED_DUMP)
        + make_line_rows("1", ""),
        "csv_lines": make_line_rows(".odd.csv", _CSV)
        + make_line_rows("1", "x,y\n1,2")
        + make_line_rows("2", "user_id\n07\n \t"),
        "page_views": [
            {
                "view_id": -i,
                "viewed_at": NEW_YEAR,
                "category": category,
                "page": page,
                "label": label,
            }
            for i, (category, page, label) in enumerate(views, 1)
        ],
        "recommend_requests": [
            {
                "request_id": -i,
                "requested_at": NEW_YEAR,
                "category": category,
                "user_id": user,
            }
            for i, (category, user) in enumerate(requests, 1)
        ],
        "saved_factors": [
            {
                "category": category,
                "side": side,
                "entity_id": entity_id,
                "factors": rng.choices([0, 0.5, 1], k=2) * 5,
            }
            for side, categories in (
                ("user", EDGE_CASE_CATEGORIES[:3]),
                ("product", EDGE_CASE_CATEGORIES[1:]),
            )
            for category in categories
            for entity_id in rng.sample([*_IDS, "ghost"], 13)
        ],
        "search_terms": [
            {"term_id": -i, "target": target, "term": term}
            for i, (target, term) in enumerate(terms, 1)
        ],
        "categories": [{"category": category} for category in EDGE_CASE_CATEGORIES[:3]],
    }
