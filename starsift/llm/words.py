"""Tokenise batches of texts into lowercase words, with their scripts, offsets and character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.llm.batches import (
    to_string_list,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

# Inclusive Unicode code point ranges for the letters of each script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Character classes. Digits and marks are neutral: they continue any word. Scripts are numbered next, in the order above.
SEPARATOR, NEUTRAL, OTHER_SCRIPT = range(3)
SCRIPT_NUMBERS = {
    name: number for number, name in enumerate(SCRIPT_RANGES, OTHER_SCRIPT + 1)
}
N_CLASSES = OTHER_SCRIPT + 1 + len(SCRIPT_RANGES)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of a batch of texts, in order. ``start`` and ``end`` are code point offsets within each text."""

    n_texts: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    spelling: np.ndarray
    spellings: pa.LargeBinaryArray

    def only(self, mask: np.ndarray) -> Words:
        """Return the words for which ``mask`` is true."""
        word_arrays = (self.text, self.start, self.end, self.script, self.spelling)
        return Words(
            self.n_texts, *(values[mask] for values in word_arrays), self.spellings
        )

    def per_text(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.bincount(self.text, minlength=self.n_texts)


def split_words(texts: pa.Array) -> Words:
    """Tokenise texts into runs of digits, marks and letters of one script. Each Han character is a separate word.

    The result is dictionary-encoded: ``spellings`` is the vocabulary of distinct lowercase words in UTF-32, and
    ``spelling`` is each word's index into it.
    """
    strings = to_string_list(texts)
    code_points = np.frombuffer(
        "\n".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    char_counts = np.bincount(code_points)
    class_lookup = np.zeros(len(char_counts), np.uint8)
    lowercase_lookup = np.zeros(len(char_counts), np.uint32)
    for code_point in np.flatnonzero(char_counts).tolist():
        class_lookup[code_point], lowercase_lookup[code_point] = _classify_code_point(
            code_point
        ), ord(chr(code_point).lower()[0])

    char_classes = class_lookup.take(code_points)
    in_word = char_classes != SEPARATOR
    prev_class = char_classes[:-1]
    next_class = char_classes[1:]
    is_script_change = (
        (prev_class != next_class) & (prev_class != NEUTRAL) & (next_class != NEUTRAL)
    )
    is_han = char_classes == SCRIPT_NUMBERS["Han"]
    is_boundary = (
        is_script_change | (in_word[:-1] != in_word[1:]) | is_han[:-1] | is_han[1:]
    )
    start = np.flatnonzero(is_boundary & in_word[1:]) + 1
    end = np.flatnonzero(is_boundary & in_word[:-1]) + 1

    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(end - start)),
        pa.py_buffer(lowercase_lookup.take(code_points[in_word])),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(start), buffers
    ).dictionary_encode()
    text_starts = lengths_to_offsets([len(string) + 1 for string in strings]) + 1
    text_ids = lengths_to_segment_ids(np.diff(np.searchsorted(start, text_starts)))
    script = np.maximum.reduceat(char_classes, start)
    text_offset = text_starts[text_ids]
    return Words(
        len(strings),
        text_ids,
        start - text_offset,
        end - text_offset,
        script,
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def _classify_code_point(code_point: int) -> int:
    category = unicodedata.category(chr(code_point))[0]
    if category != "L":
        return NEUTRAL if category in "MN" else SEPARATOR
    for name, blocks in SCRIPT_RANGES.items():
        if any(first <= code_point <= last for first, last in blocks):
            return SCRIPT_NUMBERS[name]
    return OTHER_SCRIPT


def hash_character_ngrams(
    vocabulary: pa.LargeBinaryArray, sizes: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the vocabulary indices and 64-bit hashes of all n-grams of the space-padded words."""
    code_points, lengths = _padded_code_points(vocabulary)
    vocab_ids = lengths_to_segment_ids(lengths)
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for size in range(1, sizes.stop):
        hashes = _mix_hash(hashes[:-1] ^ code_points[size - 1 :])
        if size in sizes:
            end_vocab_ids = vocab_ids[size - 1 :]
            within_word = vocab_ids[: len(end_vocab_ids)] == end_vocab_ids
            yield end_vocab_ids[within_word], hashes[within_word]


def hash_stems(
    vocabulary: pa.LargeBinaryArray, sizes: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return vocabulary indices and 64-bit hashes, in order, for each word's prefixes of ``sizes`` and the whole word."""
    code_points, lengths = _padded_code_points(vocabulary)
    vocab_ids = lengths_to_segment_ids(lengths)
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    hash_cumsum = np.cumsum(
        _mix_hash(_mix_hash(positions.astype(np.uint64) << 21 | code_points))
    )
    stem_ends = np.flatnonzero(
        (positions >= sizes.start) & (positions < sizes.stop)
        | (positions == lengths[vocab_ids] - 1)
    )
    return vocab_ids[stem_ends], (
        hash_cumsum[stem_ends] - hash_cumsum[stem_ends - positions[stem_ends]]
    ).view(np.int64)


def _padded_code_points(
    vocabulary: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides, and return the concatenated code points and the padded lengths."""
    if not len(vocabulary):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    _, offsets, data = vocabulary.buffers()
    word_offsets = np.frombuffer(offsets, np.int64, len(vocabulary) + 1) // 4
    code_points = np.frombuffer(data, np.uint32, word_offsets[-1])
    return (
        np.insert(code_points, np.repeat(word_offsets, 2)[1:-1], ord(" ")),
        np.diff(word_offsets) + 2,
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> 32)) * _HASH_MULTIPLIER
