"""Write web pages as WARC records to indexed ZIP packages that follow the WACZ layout."""

from __future__ import annotations

import hashlib
import json
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.archive_reader import MANIFEST_NAME, list_packages
from starsift.llm.batches import iter_task_slices
from starsift.llm.warc_records import (
    RESPONSE,
    REVISIT,
    format_index_line,
    format_record,
    resolve_filesystem,
)
from starsift.operators.joins import join_lookup
from starsift.sources.files import resolve_hadoop_path
from starsift.sources.scratch import materialize, release_materialized

MIN_REVISIT_BYTES = 1000

# Each task buffers the index of its current package, so this limit bounds task memory.
RECORDS_PER_PACKAGE = 100_000

_PLACEHOLDER_URL = "about:blank"
_WARC_NAME = "data.warc.gz"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_records: int = RECORDS_PER_PACKAGE,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row to new packages and return their ``package`` paths.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as the
    response record, and the others as revisit records that reference it. Null html is an empty payload. Whitespace
    and non-ASCII characters in URLs are percent-encoded, and a null or empty URL becomes ``about:blank``. Null ids
    sort lowest, duplicate rows are all written, and other columns are ignored.

    Each task attempt writes its own files, and only packages from successful tasks are committed to the manifest,
    so executor loss neither drops nor duplicates records. The write fails if the folder already has a manifest.
    """
    spark = pages.sparkSession
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    payloads = payloads.selectExpr(
        "*", "sha1(payload) AS digest", "length(payload) AS size"
    )
    by_digest = payloads.filter(F.col("size") >= min_revisit_bytes).groupBy(
        "digest", "size"
    )
    originals = materialize(
        by_digest.agg(
            F.max("page_id").alias("original"), F.count("*").alias("n")
        ).filter("n > 1")
    )
    records = join_lookup(payloads, originals.drop("n"), ["digest", "size"], "left")

    folder_uri = resolve_hadoop_path(spark, folder)[1].toString()
    captured_at = datetime.now(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in iter_task_slices(batches) for row in batch.to_pylist())
        for first_row in rows:
            name = f"part-{uuid.uuid4().hex}.wacz"
            _write_package(
                folder_uri,
                name,
                chain([first_row], islice(rows, package_records - 1)),
                captured_at,
            )
            yield pa.record_batch({"name": [name]})

    records.mapInArrow(write_partition, "name string").write.parquet(
        f"{folder}/{MANIFEST_NAME}"
    )
    release_materialized(originals)
    return list_packages(spark, folder)


def _write_package(
    folder: str, name: str, rows: Iterable[dict], captured_at: datetime
) -> None:
    index_lines: list[str] = []
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for row in rows:
            # Escape a leading "!", which would mark the URL's index line as metadata.
            url = quote(row["url"] or _PLACEHOLDER_URL, string.punctuation)
            url = f"%21{url[1:]}" if url.startswith("!") else url
            is_revisit = row["original"] not in (None, row["page_id"])
            record = _format_page_record(row, url, date, is_revisit)
            location = {"filename": _WARC_NAME, "offset": offset, "length": len(record)}
            mime = "warc/revisit" if is_revisit else "text/html"
            index_lines.append(
                format_index_line(
                    url,
                    timestamp,
                    mime=mime,
                    status=200,
                    digest=row["digest"],
                    **location,
                )
            )
            offset += len(record)
            yield record

    file_system, path = resolve_filesystem(folder)
    file_system.create_dir(path)
    with file_system.open_output_stream(
        f"{path}/{name}", None, 1 << 20
    ) as file, zipfile.ZipFile(file, "w") as package:
        resources = [
            _write_member(package, f"archive/{_WARC_NAME}", iter_records()),
            _write_member(
                package, "indexes/index.cdxj", map(str.encode, sorted(index_lines))
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "created": date,
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))


def _write_member(package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    """Write an uncompressed ZIP member of any size and return its resource descriptor."""
    digest = hashlib.sha256()
    with package.open(name, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            member.write(chunk)
    size = package.getinfo(name).file_size
    return {
        "name": name.rpartition("/")[2],
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _format_page_record(row: dict, url: str, date: str, is_revisit: bool) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {row["digest"]}').urn}>"

    headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": make_record_id(row["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(row["original"]),
        }
    return format_record(
        headers,
        _HTTP_HEADER_TEMPLATE % row["size"] + (b"" if is_revisit else row["payload"]),
    )
