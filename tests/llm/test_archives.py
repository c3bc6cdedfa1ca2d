"""Tests for reading and writing WACZ packages. All pages and archives, including corrupt ones, are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from starsift.llm.archive_reader import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from starsift.llm.archive_writer import write_packages
from starsift.llm.zip_directory import data_offset, read_directory
from tests.builders import table
from tests.compare import sort_rows, collect_sorted_rows

LARGE, ALMOST_LARGE = "é" * 500, "a" * 999
PAGES = [
    (1, "https://www.example.org/a", LARGE),
    (7, "https://example.org/b c\r\nWARC-Type: forged", LARGE),
    (7, "!odd", LARGE),
    (None, None, LARGE),
    (2, "", ALMOST_LARGE),
    (3, "https://example.org/d", ALMOST_LARGE),
    (4, "https://example.org/e", None),
    (5, "https://example.org/f", "\r\n\r\nWARC/1.1\r\n\r\nPK\x05\x06"),
    (6, "https://example.org/g", "long " * 500_000),
]


def pages(spark, rows):
    return table(spark, "page_id bigint, url string, html string", rows).selectExpr(
        "*", "1 AS digest", "2 AS payload"
    )


def write_third_party_package(
    path,
    index_name,
    compress,
    index_method=zipfile.ZIP_STORED,
    warc_method=zipfile.ZIP_STORED,
):
    """Write a package of 40 non-gzipped records in two WARC files, as a third-party tool might."""
    index_lines = ['!meta 0 {"format": "cdxj"}']
    with zipfile.ZipFile(path, "w") as package:
        for warc_name in ("a.warc", "b.warc"):
            data = b""
            for i in range(20):
                url, header = (
                    f"http://example.org/{warc_name}/{i}",
                    "WARC/1.0\r\nwarc-type:\r\n resource\r\n",
                )
                record = f"{header}WARC-Target-URI: {url}\r\nContent-Length: {len(url)}\r\n\r\n{url}\r\n\r\n".encode()
                index_entry = {
                    "url": url,
                    "filename": warc_name,
                    "offset": str(len(data)),
                    "length": str(len(record)),
                }
                index_lines.append(f"key 2026 {json.dumps(index_entry)}")
                data += record
            package.writestr(f"archive/{warc_name}", data, warc_method)
        package.writestr(
            index_name, compress("\n".join(index_lines).encode()), index_method
        )


def in_gzip_blocks(data):
    return b"".join(
        gzip.compress(data[start : start + 500]) for start in range(0, len(data), 500)
    )


@pytest.mark.parametrize("zip64_from", [0, 60, 1 << 31])
def test_read_directory_locates_members_written_by_zipfile(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {
        "first": b"1" * 50,
        "répertoire/second": b"PK\x05\x06" * 30,
        "empty": b"",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06 only looks like an end record"
        for name, data in members.items():
            package.writestr(name, data)
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_from < 100)
    file = pa.BufferReader(buffer.getvalue())
    assert {
        m.name: file.read_at(m.stored_bytes, data_offset(file, m))
        for m in read_directory(file)
    } == members
    for length in (0, 10, buffer.tell() - 1):
        with pytest.raises(ValueError, match="end record"):
            list(read_directory(pa.BufferReader(buffer.getvalue()[:length])))


def test_pages_round_trip_with_large_payloads_deduplicated(spark, tmp_path):
    output_dir = tmp_path / "a b%20c"
    write_packages(pages(spark, PAGES).coalesce(2), str(output_dir), package_records=3)
    (output_dir / "part-of-a-lost-task.wacz").write_bytes(b"PK")
    records = resolve_revisits(
        read_records(read_index(list_packages(spark, str(output_dir)))),
        "page_id",
        "payload",
    )
    actual_df = records.selectExpr(
        "bigint(page_id)",
        "record_type",
        "original.page_id",
        "nvl(original.payload, payload)",
    )
    revisit = ("revisit", "7")
    response = ("response", None)
    expected = [
        (n, *(revisit if n in (1, None) else response), (html or "").encode())
        for n, _, html in PAGES
    ]
    assert collect_sorted_rows(actual_df) == sort_rows(expected)
    assert (
        collect_sorted_rows(records.filter("record_type = 'revisit'"), "payload")
        == [(b"",)] * 2
    )
    assert {"about:blank", "https://example.org/b%20c%0D%0AWARC-Type:%20forged"} < {
        r.url for r in records.collect()
    }


def test_package_is_valid_zip_with_matching_manifest(spark, tmp_path):
    write_packages(pages(spark, PAGES[:1]), str(tmp_path))
    with zipfile.ZipFile(*tmp_path.glob("*.wacz")) as package:
        assert package.testzip() is None
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
            )
        assert package.read("indexes/index.cdxj").startswith(b"org,example)/a ")
        assert gzip.decompress(package.read("archive/data.warc.gz")).endswith(
            f"\r\n\r\n{LARGE}\r\n\r\n".encode()
        )
    with pytest.raises(Exception, match="already exists"):
        write_packages(pages(spark, PAGES[:1]), str(tmp_path))


def test_reads_each_record_once_for_all_index_formats(spark, tmp_path):
    write_third_party_package(tmp_path / "plain.wacz", "indexes/index.cdxj", bytes)
    write_third_party_package(
        tmp_path / "with space.zip", "indexes/index.cdx", bytes, zipfile.ZIP_DEFLATED
    )
    write_third_party_package(
        tmp_path / "blocks.wacz", "indexes/index.cdx.gz", in_gzip_blocks
    )
    packages = list_packages(spark, str(tmp_path))
    packages = packages.union(packages).union(table(spark, "package string", [(None,)]))
    records = read_records(
        read_index(packages, split_bytes=7), split_bytes=500
    ).collect()
    assert len(records) == len({(row.package, row.url) for row in records}) == 120
    assert all(
        row.record_type == "resource" and row.payload == row.url.encode()
        for row in records
    )


def test_reads_only_requested_records(spark, tmp_path):
    path = tmp_path / "damaged.wacz"
    write_third_party_package(path, "index.cdxj", bytes)
    path.write_bytes(path.read_bytes().replace(b"WARC/1.0", b"XXXXXXXX", 20))
    index = read_index(list_packages(spark, str(tmp_path)))
    assert read_records(index.filter("url LIKE '%b.warc%'")).count() == 20
    with pytest.raises(Exception, match="damaged.wacz.*not a whole WARC record"):
        read_records(index).count()


@pytest.mark.parametrize(
    ("index_name", "method", "problem"),
    [("notes", 0, "no index"), ("i.cdx", 8, "not stored")],
)
def test_rejects_package_without_usable_offsets(
    spark, tmp_path, index_name, method, problem
):
    write_third_party_package(
        tmp_path / "p.wacz", index_name, bytes, warc_method=method
    )
    with pytest.raises(Exception, match=problem):
        read_index(list_packages(spark, str(tmp_path))).count()
