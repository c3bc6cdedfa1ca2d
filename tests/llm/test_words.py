import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm.batches import slice_batch
from starsift.llm.tables import bounded_sample
from starsift.llm.words import hash_character_ngrams, split_words, hash_stems
from tests.compare import collect_sorted_rows


def decode_words(words):
    return [words.spellings[i].as_py().decode("utf-32-le") for i in words.spelling]


@given(
    st.lists(st.none() | st.text("abÉ1 ,_\n👍", max_size=12), min_size=1, max_size=5)
)
def test_words_and_offsets_match_regex_tokenization(texts):
    words = split_words(pa.array(texts, pa.string()))
    expected = [
        (i, *m.span(), m[0].lower())
        for i, text in enumerate(texts)
        for m in re.finditer(r"[^\W_]+", text or "")
    ]
    assert (
        list(zip(words.text, words.start, words.end, decode_words(words))) == expected
    )


def test_splits_on_script_change_but_not_on_combining_mark():
    words = split_words(pa.array(["e\u0301aМир漢字かな"]))
    assert decode_words(words) == ["e\u0301a", "мир", "漢", "字", "かな"]


def test_equal_ngrams_and_stems_have_equal_hashes():
    vocabulary = split_words(pa.array(["abcde abcdx cd"])).spellings
    ((vocab_indices, hashes),) = hash_character_ngrams(vocabulary, range(2, 3))
    ngrams = [
        f" {word} "[i : i + 2]
        for word in ("abcde", "abcdx", "cd")
        for i in range(len(word) + 1)
    ]
    assert np.bincount(vocab_indices).tolist() == [6, 6, 3]
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))

    vocab_indices, hashes = hash_stems(vocabulary, range(4, 5))
    assert (
        vocab_indices.tolist() == [0, 0, 1, 1, 2]
        and hashes[0] == hashes[2]
        and len(set(hashes)) == 4
    )


def test_batch_slices_respect_byte_limit_without_splitting_rows():
    texts = pa.array(["a" * 10] * 50 + ["b" * 1_000] + ["c" * 10] * 50)
    slices = list(slice_batch(texts, 100))
    assert pa.concat_arrays(slices) == texts
    assert all(
        batch_slice.nbytes <= 100 or len(batch_slice) == 1 for batch_slice in slices
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(bounded_sample(spark.range(5_000, numPartitions=n), 200))
        for n in (1, 7)
    )
    assert (
        single_partition_rows == multi_partition_rows
        and 150 < len(single_partition_rows) <= 200
    )
    assert bounded_sample(spark.range(200), 200).count() == 200
