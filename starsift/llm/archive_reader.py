"""Read WARC records from ZIP packages, such as WACZ files, using byte-range reads instead of extraction."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.llm.warc_records import (
    GZIP_WBITS,
    REVISIT,
    resolve_filesystem,
    parse_index_line,
    parse_record,
)
from starsift.llm.zip_directory import DEFLATED, STORED, data_offset, read_directory
from starsift.operators.joins import join_lookup
from starsift.sources.files import exists, resolve_hadoop_path
from starsift.sources.scratch import materialize

MANIFEST_NAME = "manifest"

# Input split sizes for reading indexes and records.
INDEX_SPLIT_BYTES = 8 << 20
RECORD_SPLIT_BYTES = 4 << 20

INDEX_ENTRY_SCHEMA = "package string, offset bigint, length bigint, url string, timestamp string, mime string, digest string"
RECORD_SCHEMA = (
    "package string, offset bigint, record_type string, record_id string, refers_to_record string, url string,"
    " date string, page_id string, payload binary"
)
_INDEX_SPLIT_SCHEMA = (
    "package string, archives map<string, bigint>, name string, method int, offset bigint, size bigint,"
    " start bigint, stop bigint"
)

_RECORD_HEADERS = (
    "warc-type",
    "warc-record-id",
    "warc-refers-to",
    "warc-target-uri",
    "warc-date",
    "warc-page-id",
)
_ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_READ_BYTES = 1 << 20
_MAX_GAP_BYTES = 64 << 10
_BATCH_BYTES = 8 << 20


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``package`` paths in a folder's manifest, or all ``.wacz`` and ``.zip`` files if it has none."""
    if exists(spark, f"{folder}/{MANIFEST_NAME}"):
        manifest = spark.read.schema("name string").parquet(f"{folder}/{MANIFEST_NAME}")
        return manifest.select(
            F.concat(
                F.lit(f"{resolve_hadoop_path(spark, folder)[1].toString()}/"), "name"
            ).alias("package")
        )
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return files.selectExpr("path AS package")


def read_index(packages: DataFrame, split_bytes: int = INDEX_SPLIT_BYTES) -> DataFrame:
    """Return one ``INDEX_ENTRY_SCHEMA`` row per CDXJ index line, with the record's offset within its package.

    Only ZIP directories and indexes are read. Uncompressed indexes are split across tasks; compressed ones are
    streamed. Null paths are dropped and the rest deduplicated. To avoid silent data loss, a package that is corrupt,
    has no index or applies ZIP compression to its WARC files raises an error that includes its path.
    """
    paths = _repartition_for_io(
        packages.select("package").dropna(), "package"
    ).distinct()
    splits = _flat_map_rows(
        paths, lambda rows: _plan_index_splits(rows, split_bytes), _INDEX_SPLIT_SCHEMA
    )
    return _flat_map_rows(
        _repartition_for_io(splits, "package", "offset", "start"),
        _read_index_entries,
        INDEX_ENTRY_SCHEMA,
    )


def read_records(index: DataFrame, split_bytes: int = RECORD_SPLIT_BYTES) -> DataFrame:
    """Return one ``RECORD_SCHEMA`` row per ``read_index`` row. Filter the index first to read only those byte ranges.

    Only index rows are shuffled, never payloads. Large packages are split across tasks, and nearby records are
    fetched in a single request. Missing headers are null, and revisit records have an empty payload.
    """
    byte_ranges = index.select("package", "offset", "length").dropna()
    byte_ranges = byte_ranges.withColumn("split", F.expr(f"offset DIV {split_bytes}"))
    return _flat_map_rows(
        _repartition_for_io(byte_ranges, "package", "split").sortWithinPartitions(
            "package", "offset"
        ),
        _fetch_records,
        RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of the given columns from the record that each revisit refers to.

    It is null for non-revisit records and when the original is not in ``records``. The input is materialized once,
    so drop any unneeded payloads first.
    """
    records = materialize(records.drop("original"))
    originals = records.where(F.col("record_type") != REVISIT).groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    originals = originals.agg(F.first(F.struct(*columns)).alias("original"))
    revisits = join_lookup(
        records.where("refers_to_record IS NOT NULL"),
        originals,
        ["refers_to_record"],
        "left",
    )
    return records.where("refers_to_record IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )


def _repartition_for_io(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so AQE cannot coalesce partitions: rows are small but trigger heavy I/O."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _flat_map_rows(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, emitting the results in size-bounded Arrow batches."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            n_bytes += sum(
                len(value) for value in result if isinstance(value, (str, bytes))
            )
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(map_partition, schema)


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    file_system, path = resolve_filesystem(package)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, KeyError, zlib.error) as error:
            raise ValueError(f"cannot read {package}: {error!r}") from error


def _plan_index_splits(rows: Iterable[dict], split_bytes: int) -> Iterator[tuple]:
    for package in map(itemgetter("package"), rows):
        archive_offsets, indexes = {}, []
        with _open_package(package) as file:
            for member in read_directory(file):
                if member.name.endswith(_ARCHIVE_SUFFIXES):
                    if member.method != STORED:
                        raise ValueError(
                            f"{member.name} is not stored, so its records have no offsets"
                        )
                    archive_offsets[member.name] = archive_offsets[
                        member.name.rpartition("/")[2]
                    ] = data_offset(file, member)
                elif member.name.endswith(_INDEX_SUFFIXES):
                    if member.method not in (STORED, DEFLATED):
                        raise ValueError(
                            f"{member.name} is compressed by the unknown method {member.method}"
                        )
                    indexes.append((member, data_offset(file, member)))
            if archive_offsets and not indexes:
                raise ValueError("it has no index")
        for (name, method, _, size), offset in indexes:
            step = (
                split_bytes if method == STORED and not name.endswith(".gz") else None
            )
            for start in range(0, size, step or size + 1):
                yield package, archive_offsets, name, method, offset, size, start, step and start + step


def _read_index_entries(splits: Iterable[dict]) -> Iterator[tuple]:
    for split in splits:
        archive_offsets = dict(split["archives"])
        with _open_package(split["package"]) as file:
            for entry in filter(
                None, map(parse_index_line, _read_index_lines(file, split))
            ):
                byte_range = archive_offsets[entry["filename"]] + int(
                    entry["offset"]
                ), int(entry["length"])
                yield split["package"], *byte_range, *map(
                    entry.get, ("url", "timestamp", "mime", "digest")
                )


def _read_index_lines(file: pa.NativeFile, split: dict) -> Iterator[bytes]:
    """Yield the lines that start within a split. Reading begins one byte early to detect a line on the boundary."""
    position = max(split["start"] - 1, 0)
    end = split["offset"] + split["size"]
    chunk_starts = range(split["offset"] + position, end, _READ_BYTES)
    chunks = (
        file.read_at(min(_READ_BYTES, end - start), start) for start in chunk_starts
    )
    if split["method"] == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    if split["name"].endswith(".gz"):
        chunks = _decompress_chunks(chunks, GZIP_WBITS)
    for line in _split_lines(chunks):
        if split["stop"] is not None and position >= split["stop"]:
            return
        if position >= split["start"]:
            yield line
        position += len(line) + 1


def _split_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise ValueError("its index is cut short")


def _fetch_records(places: Iterable[dict]) -> Iterator[tuple]:
    for package, package_ranges in groupby(places, itemgetter("package")):
        with _open_package(package) as file:
            for range_group in _coalesce_byte_ranges(package_ranges):
                base_offset = range_group[0]["offset"]
                data = file.read_at(
                    max(
                        byte_range["offset"] + byte_range["length"]
                        for byte_range in range_group
                    )
                    - base_offset,
                    base_offset,
                )
                for byte_range in range_group:
                    start = byte_range["offset"] - base_offset
                    headers, payload = parse_record(
                        data[start : start + byte_range["length"]]
                    )
                    yield package, byte_range["offset"], *map(
                        headers.get, _RECORD_HEADERS
                    ), payload


def _coalesce_byte_ranges(places: Iterable[dict]) -> Iterator[list[dict]]:
    """Group nearby byte ranges within each split so one request can fetch them. Input must be sorted by offset."""
    for _, split_ranges in groupby(places, itemgetter("split")):
        range_group: list[dict] = []
        for byte_range in split_ranges:
            if (
                range_group
                and byte_range["offset"]
                > range_group[-1]["offset"] + range_group[-1]["length"] + _MAX_GAP_BYTES
            ):
                yield range_group
                range_group = []
            range_group.append(byte_range)
        yield range_group
