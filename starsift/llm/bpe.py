"""Byte-level BPE encoding and decoding, vectorized over contiguous arrays of merge ranks."""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from starsift.kernels import to_list_array
from starsift.llm.batches import (
    to_bytes_list,
    to_struct_array,
    to_string_list,
    lengths_to_offsets,
    map_column_slices,
    concat_ranges,
)

# Pre-tokenization pattern used by byte-level tokenizers. Merges never cross word boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Scanning is quadratic in word length, so words longer than this are merged using a heap.
SHORT_WORD_BYTES = 96

_NO_MERGE_RANK = np.iinfo(np.int32).max


class BytePairCodec:
    """A byte-level BPE encoder and decoder. ``merges`` maps each token pair to its rank; lower ranks merge first."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Mapping[tuple[bytes, bytes], int],
        special_tokens: Mapping[str, int] | None = None,
        word_pattern: str = WORD_PATTERN,
    ) -> None:
        self.special_tokens = dict(special_tokens or {})
        id_to_token = {token_id: token for token, token_id in ids.items()}
        id_to_token |= {
            token_id: token.encode() for token, token_id in self.special_tokens.items()
        }
        self.n_ids = max(id_to_token) + 1
        self.token_bytes = pa.array(
            [id_to_token.get(token_id, b"") for token_id in range(self.n_ids + 1)],
            pa.binary(),
        )
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)

        self.pairs = pd.Index(
            [ids[left] * self.n_ids + ids[right] for left, right in merges], np.int64
        )
        self.pair_ranks = np.array([*merges.values(), _NO_MERGE_RANK], np.int32)
        self.merged_ids = np.zeros(max(merges.values(), default=0) + 1, np.int32)
        self.merged_ids[self.pair_ranks[:-1]] = [
            ids[left + right] for left, right in merges
        ]

        self.word = regex.compile(word_pattern)
        longest_first = sorted(self.special_tokens, key=len, reverse=True)
        self.special = (
            regex.compile(f"({'|'.join(map(regex.escape, longest_first))})")
            if longest_first
            else None
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Each distinct word is encoded only once per batch."""
        words_per_text = [self._split(text) for text in to_string_list(texts)]
        words = pa.array(
            list(chain.from_iterable(words_per_text)), pa.large_string()
        ).dictionary_encode()
        ids, starts, lengths = self._encode_words(to_bytes_list(words.dictionary))
        for token, token_id in self.special_tokens.items():
            if (word_idx := words.dictionary.index(token).as_py()) >= 0:
                ids[starts[word_idx]], lengths[word_idx] = token_id, 1
        word_indices = words.indices.to_numpy()
        text_offsets = lengths_to_offsets(lengths[word_indices])[
            lengths_to_offsets([len(text_words) for text_words in words_per_text])
        ]
        return to_list_array(
            pa.array(ids[concat_ranges(starts[word_indices], lengths[word_indices])]),
            np.diff(text_offsets),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        tokens = self.token_bytes.take(
            np.where((ids >= 0) & (ids < self.n_ids), ids, self.n_ids)
        )
        joined = pc.binary_join(
            to_list_array(
                tokens, pc.list_value_length(id_lists).fill_null(0).to_numpy()
            ),
            b"",
        )
        return pa.array(to_string_list(joined), pa.string())

    def _split(self, text: str) -> list[str]:
        parts = self.special.split(text) if self.special else [text]
        words = self.word.findall(parts[0])
        for special_token, following_text in zip(parts[1::2], parts[2::2]):
            words += [special_token, *self.word.findall(following_text)]
        return words

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.n_ids + right
        return self.pair_ranks[self.pairs.get_indexer(keys.ravel())].reshape(keys.shape)

    def _encode_words(
        self, words: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each word's start offset and token count in that array.

        Words with the same token count are processed as rows of one matrix, with a second matrix holding the ranks
        of adjacent pairs. After each merge they are batched with the words that started out one token shorter.
        """
        sizes = np.array([len(word) for word in words], np.int64)
        starts = lengths_to_offsets(sizes)[:-1]
        lengths = sizes.copy()
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        for word_idx in np.flatnonzero(sizes > SHORT_WORD_BYTES):
            merged = self._merge_long_word(
                ids[starts[word_idx] : starts[word_idx] + sizes[word_idx]]
            )
            (
                ids[starts[word_idx] : starts[word_idx] + len(merged)],
                lengths[word_idx],
            ) = merged, len(merged)

        max_width = sizes[sizes <= SHORT_WORD_BYTES].max(initial=1)
        rows = np.empty(0, np.intp)
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(sizes == width)
            new_tokens = ids[starts[new_rows, None] + np.arange(width)]
            rows = np.concatenate([rows, new_rows])
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            done = ranks.min(axis=1, initial=_NO_MERGE_RANK) == _NO_MERGE_RANK
            ids[starts[rows[done], None] + np.arange(width)], lengths[rows[done]] = (
                tokens[done],
                width,
            )
            if width > 1:
                rows, (tokens, ranks) = rows[~done], self._merge_lowest(
                    tokens[~done], ranks[~done]
                )
        return ids, starts, lengths

    def _merge_lowest(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the leftmost lowest-ranked pair in each row and recompute the ranks of the adjacent pairs."""
        rows = np.arange(len(tokens))
        merge_pos = ranks.argmin(axis=1)
        merged = self.merged_ids[ranks[rows, merge_pos]]
        before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
        tokens = np.where(before_merge, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        tokens[rows, merge_pos] = merged

        rows = np.tile(rows, 2)
        pair_pos = np.concatenate([merge_pos - 1, merge_pos])
        in_bounds = (pair_pos >= 0) & (pair_pos < ranks.shape[1])
        rows = rows[in_bounds]
        pair_pos = pair_pos[in_bounds]
        ranks[rows, pair_pos] = self._ranks(
            tokens[rows, pair_pos], tokens[rows, pair_pos + 1]
        )
        return tokens, ranks

    def _merge_long_word(self, byte_ids: np.ndarray) -> list[int]:
        """Merge one long word using a heap and a linked list, in the same order as the vectorized path."""
        tokens, size = byte_ids.tolist(), len(byte_ids)
        ranks = [*self._ranks(byte_ids[:-1], byte_ids[1:]).tolist(), _NO_MERGE_RANK]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE_RANK
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right] = int(self.merged_ids[rank]), None
            ranks[pos] = ranks[right] = _NO_MERGE_RANK
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    key = tokens[left] * self.n_ids + tokens[next_pos[left]]
                    ranks[left] = (
                        int(self.pair_ranks[self.pairs.get_loc(key)])
                        if key in self.pairs
                        else _NO_MERGE_RANK
                    )
                    if ranks[left] != _NO_MERGE_RANK:
                        heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]


def load_tokenizer_json(path: str | Path) -> BytePairCodec:
    """Load a byte-level BPE tokenizer saved by the ``tokenizers`` library, ignoring truncation and padding settings.

    Raises ``ValueError`` if the tokenizer modifies text before pre-tokenization or is not plain byte-level BPE.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += (
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The format stores visible Latin-1 bytes as is and maps all other bytes, in order, to code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    to_latin1 = dict(enumerate(remapped_bytes, 256))
    token_bytes = {
        token: token.translate(to_latin1).encode("latin-1") for token in model["vocab"]
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return BytePairCodec(
        {token_bytes[token]: token_id for token, token_id in model["vocab"].items()},
        {
            (token_bytes[left], token_bytes[right]): rank
            for rank, (left, right) in enumerate(pairs)
        },
        {token["content"]: token["id"] for token in added_tokens},
    )


def load_rank_file(path: str | Path, word_pattern: str = WORD_PATTERN) -> BytePairCodec:
    """Load a ``.tiktoken`` file, where each line holds a Base64-encoded token and its rank, which is also its id."""
    ids = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
    }
    splits = ((token[:i], token[i:]) for token in ids for i in range(1, len(token)))
    merges = {
        (left, right): ids[left + right]
        for left, right in splits
        if left in ids and right in ids
    }
    return BytePairCodec(ids, merges, word_pattern=word_pattern)


def bpe_encode(text: Column | str, codec: BytePairCodec) -> Column:
    """Encode a text column as token ids, without truncation. Null or empty text gives an empty array.

    Special tokens that appear in the text are mapped to their ids, and none are added. When ranks tie, the leftmost
    pair merges first.
    """
    return map_column_slices(text, codec.encode, "array<int>")


def bpe_decode(ids: Column | str, codec: BytePairCodec) -> Column:
    """Decode a column of token ids to text, including special tokens. A null array gives an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    return map_column_slices(ids, codec.decode, "string")


def bpe_round_trip(
    text: Column | str, codec: BytePairCodec, packed: bool = False
) -> Column:
    """Return a struct of the ``bpe_encode`` ``ids`` and their ``decoded`` text, using one Python worker instead of two.

    If ``packed``, the ids are a single binary value of little-endian 32-bit integers, as stored in training shards.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        id_lists = codec.encode(texts)
        ids = (
            pa.array(
                [
                    id_list.values.to_numpy().astype("<u4").tobytes()
                    for id_list in id_lists
                ]
            )
            if packed
            else id_lists
        )
        return to_struct_array(ids=ids, decoded=codec.decode(id_lists))

    return map_column_slices(
        text,
        encode_and_decode,
        f"ids {'binary' if packed else 'array<int>'}, decoded string",
    )
