import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm.bpe import (
    SHORT_WORD_BYTES,
    WORD_PATTERN,
    bpe_decode,
    bpe_encode,
    load_rank_file,
    load_tokenizer_json,
)
from tests.builders import table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, prose

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's  they'LL\n\n  say<|endoftext|><|endoftext|> <|endoftext |> ",
    *(
        "ab"[: 1 + size % 2] * size
        for size in range(SHORT_WORD_BYTES - 3, SHORT_WORD_BYTES + 4)
    ),
    "".join(random.Random(1).choices("etaoinsé", k=30_000)),
    prose(1, 100_000),
]


def get_vocabulary_path(filename):
    return Path(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def codec():
    return load_tokenizer_json(get_vocabulary_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_vocabulary_path("byte_bpe_50k.json")))


def test_encoding_matches_tokenizers_library_and_round_trips(spark, codec, library):
    encoded_df = documents(spark, TEXTS).withColumn("ids", bpe_encode("text", codec))
    for row in collect_sorted_by_id(
        encoded_df.withColumn("decoded", bpe_decode("ids", codec))
    ):
        assert (
            row["ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == (row["text"] or "")


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cn", "Cs"])) | st.text(" \n\tat'1."),
        min_size=1,
    )
)
def test_encoding_arbitrary_text_matches_tokenizers_library(codec, library, texts):
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_decoding_malformed_ids_matches_tokenizers_library(spark, codec, library):
    id_lists = [
        None,
        [],
        [127],
        [64, 999_999, 50_256, 172, 253, 65],
        random.Random(2).choices(range(400), k=500),
    ]
    df = table(
        spark, "doc_id int, ids array<int>", enumerate([*id_lists, [64, None, -1]])
    )
    decoded = [
        row["text"]
        for row in collect_sorted_by_id(df.withColumn("text", bpe_decode("ids", codec)))
    ]
    assert decoded == [
        *(library.decode(ids or [], skip_special_tokens=False) for ids in id_lists),
        "a",
    ]


def test_rank_file_encoding_matches_tiktoken():
    path = get_vocabulary_path("byte_bpe_multi_50k.tiktoken")
    texts = TEXTS[1:]
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, path.read_text().splitlines())
    }
    reference = tiktoken.Encoding(
        "test", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert load_rank_file(path).encode(pa.array(texts)).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_tokenizer_json(get_vocabulary_path("word_bpe_49k.json"))
