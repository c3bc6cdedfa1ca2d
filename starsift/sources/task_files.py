"""Write large numbers of small CSV files, and read them back, directly in executor tasks.

With Spark's built-in writer, the driver moves each output file sequentially and must list them all to read them
back. Like ``kernels``, this module imports nothing from the package and is pickled by value with the tasks.
"""

from __future__ import annotations

import csv
import hashlib
import io
import re
import sys
import uuid
from collections.abc import Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_SCHEMA = "category binary, owner binary, file string, header string, n_rows bigint, value_sum double"

_FILE_TYPES = (
    pa.binary(),
    pa.binary(),
    pa.string(),
    pa.string(),
    pa.int64(),
    pa.float64(),
)
_FILES_PER_BATCH = 1_000

# Files are sharded into directories by a hash prefix of this length, so that no directory is too large to list.
_SHARD_DIGITS = 3


def write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    header: str,
    summed: str,
    single_precision: bool,
) -> Iterator[pa.RecordBatch]:
    """Write one file per run of ``category, owner, line`` rows with the same owner, and yield its read-back stats.

    Each file is written to a temporary path and renamed once complete, so task retries are safe.
    """
    file_system, root = _resolve_arrow_path(folder)
    attempt_id = uuid.uuid4().hex

    def write_owner_files() -> Iterator[tuple]:
        for key, chunks in groupby(_iter_owner_chunks(batches), itemgetter(0)):
            key_hash = hashlib.sha256(b"%d:%b%b" % (len(key[0]), *key)).hexdigest()
            shard_dir = f"shelf={key_hash[:_SHARD_DIGITS]}"
            temp_path = f"{root}/{shard_dir}/.draft-{attempt_id}"
            relative_path = f"{shard_dir}/{key_hash}.csv"
            file_system.create_dir(f"{root}/{shard_dir}")
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(f"{header}\n".encode() + next(chunks)[1])
                for _, text in chunks:
                    stream.write(text)
            file_system.move(temp_path, f"{root}/{relative_path}")
            yield *key, relative_path, *_read_file_stats(
                file_system, f"{root}/{relative_path}", summed, single_precision
            )

    column_names = [field.split()[0] for field in FILE_SCHEMA.split(",")]
    for file_stats in batched(write_owner_files(), _FILES_PER_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*file_stats), _FILE_TYPES)), column_names
        )


def _resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path, which is not percent-encoded."""
    root, path = re.fullmatch(r"([\w+.-]+:(?://[^/]*)?)(.*)", uri, re.DOTALL).groups()
    if root.startswith("file:"):
        return fs.LocalFileSystem(), path
    file_system, base = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root))
    return file_system, base.rstrip("/") + path


def _iter_owner_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[bytes, bytes], bytes]]:
    """Yield each owner's key and newline-joined lines, in chunks of at most one record batch."""
    for batch in filter(len, batches):
        *key_columns, lines = batch.columns
        key_changes = [
            np.asarray(pc.not_equal(column[1:], column[:-1])) for column in key_columns
        ]
        starts = [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1).tolist()]
        lines = lines.to_pylist()
        for start, end in pairwise([*starts, len(lines)]):
            yield tuple(column[start].as_py() for column in key_columns), b"\n".join(
                lines[start:end]
            ) + b"\n"


def _read_file_stats(
    file_system: fs.FileSystem, path: str, summed: str, single_precision: bool
) -> tuple[str, int, float | None]:
    """Return a CSV file's header, its data row count and the sum of the column named by ``summed``."""
    csv.field_size_limit(2**31 - 1)
    with io.TextIOWrapper(
        file_system.open_input_stream(path), "utf-8", newline=""
    ) as stream:
        header = stream.readline().removesuffix("\n")
        n_rows, total = 0, None
        for value in map(
            itemgetter(header.split(",").index(summed)), csv.reader(stream)
        ):
            n_rows += 1
            if value:
                total = (total or 0.0) + float(
                    np.float32(value) if single_precision else value
                )
    return header, n_rows, total
