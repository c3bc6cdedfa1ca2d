"""Detect benchmark contamination by matching question and answer passages in documents with Aho-Corasick."""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Sequence
from itertools import product, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import to_bytes_list, map_column_slices, with_struct_fields
from starsift.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

WINDOW_WORDS = 10

# An automaton uses about 1.5 kB of memory per window in every Python worker.
MAX_WINDOWS_PER_AUTOMATON = 200_000

CONTAMINATION_SCHEMA = "n_words bigint, n_hit bigint, item_ids array<string>, spans array<struct<start: bigint, end: bigint>>"
_CONTAMINATION_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(code for code in range(128) if not _WORD.match(chr(code)))
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

# Each word is encoded as three symbols from three disjoint alphabets. This keeps trie fan-out low, aligns matches
# to word boundaries, and makes a symbol position divided by three the word index.
_CODE_LENGTH = 3
_UNKNOWN_WORD_CODE = " " * _CODE_LENGTH
_FIRST_SYMBOL = 0x100


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_windows: int = MAX_WINDOWS_PER_AUTOMATON,
) -> DataFrame:
    """Match benchmark windows in each document's ``text`` and add or replace the ``CONTAMINATION_SCHEMA`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words from one of a benchmark item's ``fields``, such as its question or answer,
    or the whole field if it is shorter. ``n_hit`` counts the words covered by any matching window, ``spans`` gives
    the contiguous runs of those words as code-point offsets into the original text, and ``item_ids`` lists the
    matched items, sorted as strings.

    Null and empty texts have no words. Items with a null ``item_id`` still match but are not listed, and duplicate
    items count once. Each input row produces one output row, so duplicate documents are kept.

    Documents are read once and never shuffled. A benchmark with more than ``automaton_windows`` windows is
    hash-partitioned across several automata, which take one pass each and produce the same result.
    """
    windows, (n_windows,) = materialize_with_metrics(
        _benchmark_windows(benchmark, fields, window_words), F.count("*")
    )
    n_passes = max(1, math.ceil(n_windows / automaton_windows))
    scanned = pass_input = with_struct_fields(
        docs, F.lit(None).cast(f"struct<{CONTAMINATION_SCHEMA}>")
    )
    for pass_idx in range(n_passes):
        pass_windows = windows.filter(
            F.pmod(F.xxhash64("window", "item_id"), F.lit(n_passes)) == pass_idx
        ).toArrow()
        scanned = _scan_documents(
            pass_input,
            docs.sparkSession.sparkContext.broadcast(_build_matcher(pass_windows)),
        )
        if pass_idx < n_passes - 1:
            prev_input = pass_input
            pass_input = materialize(scanned)
            release_materialized(prev_input)
    release_materialized(windows)
    return scanned


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no matches, with their columns unchanged."""
    scanned = find_contamination(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, fields, window_words
    )
    return scanned.filter("n_hit = 0").select("row.*")


def _tokenize(data: bytes) -> list[bytes]:
    return data.translate(_NORMALIZATION_TABLE).split()


def _benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str], size: int
) -> DataFrame:
    """Return the distinct pairs of ``item_id`` and normalized ``window``."""

    def build_windows(words: list[bytes]) -> list[bytes]:
        return (
            [
                b" ".join(words[i : i + size])
                for i in range(max(len(words) - size + 1, 1))
            ]
            if words
            else []
        )

    def extract_windows(texts: pa.Array) -> pa.Array:
        return pa.array(
            [build_windows(_tokenize(data)) for data in to_bytes_list(texts)],
            pa.list_(pa.binary()),
        )

    passage = F.explode(
        F.array(*(F.col(name).cast("string") for name in fields))
    ).alias("passage")
    passages = benchmark.select(F.col("item_id").cast("string"), passage)
    return passages.select(
        "item_id",
        F.explode(map_column_slices("passage", extract_windows, "array<binary>")).alias(
            "window"
        ),
    ).distinct()


def _build_matcher(windows: pa.Table) -> tuple[ahocorasick.Automaton, dict[bytes, str]]:
    """Return an automaton mapping each window to its word count and item ids, and the word-to-code lookup it uses."""
    items_by_window = defaultdict(list)
    for window, item_id in zip(
        windows["window"].to_pylist(), windows["item_id"].to_pylist()
    ):
        items_by_window[window].extend([] if item_id is None else [item_id])
    vocabulary = sorted({word for window in items_by_window for word in window.split()})
    base = int(len(vocabulary) ** (1 / _CODE_LENGTH)) + 1
    alphabets = [
        [chr(_FIRST_SYMBOL + position * base + digit) for digit in range(base)]
        for position in range(_CODE_LENGTH)
    ]
    word_codes = dict(zip(vocabulary, map("".join, product(*alphabets))))

    automaton = ahocorasick.Automaton()
    for window, item_ids in items_by_window.items():
        words = window.split()
        automaton.add_word("".join(map(word_codes.get, words)), (len(words), item_ids))
    automaton.make_automaton()
    return automaton, word_codes


def _scan_documents(docs: DataFrame, matcher: Broadcast) -> DataFrame:
    """Scan ``docs`` with one automaton and merge its matches into the results of earlier passes."""

    def scan_batch(batch: pa.StructArray) -> pa.Array:
        texts, item_ids, spans = batch.flatten()
        rows = zip(to_bytes_list(texts), item_ids.to_pylist(), spans.to_pylist())
        results = [
            _scan_text(*matcher.value, data, prev_ids or [], prev_spans or [])
            for data, prev_ids, prev_spans in rows
        ]
        return pa.array(results, _CONTAMINATION_ARROW_TYPE)

    return with_struct_fields(
        docs,
        map_column_slices(
            F.struct("text", "item_ids", "spans"), scan_batch, CONTAMINATION_SCHEMA
        ),
    )


def _scan_text(
    automaton: ahocorasick.Automaton,
    word_codes: dict[bytes, str],
    data: bytes,
    prev_ids: list[str],
    prev_spans: list[dict],
) -> tuple:
    words = _tokenize(data)
    symbols = "".join(map(word_codes.get, words, repeat(_UNKNOWN_WORD_CODE)))
    matches = list(automaton.iter(symbols)) if word_codes else []
    if not matches and not prev_spans:
        return len(words), 0, [], []

    starts, ends = np.array(
        [word.span() for word in _WORD.finditer(data.decode(errors="replace"))]
    ).T
    hit_mask = np.zeros(len(words), bool)
    matched_ids = set(prev_ids)
    for end_pos, (length, item_ids) in matches:
        last_word_idx = end_pos // _CODE_LENGTH
        hit_mask[last_word_idx + 1 - length : last_word_idx + 1] = True
        matched_ids.update(item_ids)
    for span in prev_spans:
        hit_mask[slice(*starts.searchsorted([span["start"], span["end"]]))] = True
    boundaries = np.flatnonzero(np.diff(hit_mask, prepend=False, append=False))
    return (
        len(words),
        int(hit_mask.sum()),
        sorted(matched_ids),
        list(zip(starts[boundaries[::2]], ends[boundaries[1::2] - 1])),
    )
