"""Helpers for applying vectorized functions to a column in size-bounded Arrow slices."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SLICE_BYTES = 2 << 20

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def slice_batch(batch: Batch, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[Batch]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized row is yielded whole, as its own slice."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from slice_batch(batch[: len(batch) // 2], max_bytes)
        yield from slice_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def iter_task_slices(
    batches: Iterable[Batch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[Batch]:
    """Apply ``slice_batch`` to each of a task's batches and yield the slices.

    Python workers are reused across tasks, so unused memory pool allocations are released after each batch.
    """
    for batch in batches:
        yield from slice_batch(batch, max_bytes)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def map_column_slices(
    column: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = MAX_SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a column in an Arrow UDF. Other columns stay in the JVM, and nothing is shuffled."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, iter_task_slices(batches, max_bytes))

    # Mark the UDF nondeterministic so that pushing down a filter on its result cannot evaluate it twice.
    return F.arrow_udf(apply, result_type).asNondeterministic()(column)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any existing column with the same name."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {name: F.col(temp_name)[name] for name in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"work_{uuid.uuid4().hex}"


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_string_list(texts: pa.Array) -> list[str]:
    """Convert each text to a string, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [data.decode(errors="replace") for data in to_bytes_list(texts)]


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
