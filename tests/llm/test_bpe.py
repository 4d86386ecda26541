import base64
import hashlib
import os
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_id, make_documents_df, read
from tests.support import make_df_from_columns, collect_records, values
from txnmart.llm.bpe import BytePairCodec
from txnmart.llm.jobs import RANK_FILE, load_default_codec, token_digests
from txnmart.llm.pieces import SPLIT_PATTERN, pretokenize

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return load_default_codec()


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = (Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE).read_bytes().splitlines()
    return make_reference_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def make_reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode(codec: BytePairCodec, texts: list[str]) -> list[list[int]]:
    return codec.encode_texts(pa.array(texts, pa.string())).to_pylist()


def test_digests_match_tiktoken_and_original_text(spark, corpus, library):
    actual = collect_by_id(token_digests(spark, corpus))
    docs = read(corpus, "documents")
    assert len(actual) == len(docs)
    for doc in docs:
        ids = library.encode_ordinary(text := doc["text"] or "")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), text.encode())
        )
        assert list(actual[doc["doc_id"]].values()) == [
            doc["doc_id"],
            len(ids),
            *digests,
        ]


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text("ab's \n\t1é漢<|>\x1f\x85"), min_size=1))
def test_encoding_matches_tiktoken_for_arbitrary_text(codec, library, texts):
    assert encode(codec, texts) == [library.encode_ordinary(text) for text in texts]


def test_pretokenize_matches_split_regex():
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("'slre \n1é", repeat=size)
    ]
    pieces, offsets = pretokenize(pa.array(texts))
    pieces = pieces.cast(pa.large_string()).to_pylist()
    assert [pieces[start:end] for start, end in pairwise(offsets)] == list(
        map(regex.compile(SPLIT_PATTERN).findall, texts)
    )


def test_character_classes_match_tiktoken(codec, library):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{char}'s 1{char}'t" for char in characters[i : i + 64])
        for i in range(0, len(characters), 64)
    ]
    mismatches = [
        text[0]
        for text, ids in zip(texts, encode(codec, texts))
        if ids != library.encode_ordinary(text)
    ]
    assert [hex(ord(first_char)) for first_char in mismatches] == []


@pytest.mark.parametrize("unit", ["a", "abc", " ", "-", "漢字", "0", None])
def test_very_long_pieces_match_tiktoken(codec, library, unit):
    text = (
        unit * 5003
        if unit
        else "".join(random.Random(0).choices("etaoinshr", k=20_000))
    )
    assert encode(codec, [text, f" {text}"]) == [
        library.encode_ordinary(text),
        library.encode_ordinary(f" {text}"),
    ]


@pytest.mark.parametrize("unit", ["a", "ab", ".", "0"])
def test_merge_matrix_width_is_bounded_for_long_repetitions(codec, monkeypatch, unit):
    original_merge_rows = codec._merge_rows

    def merge_rows_with_width_check(matrix):
        assert matrix.shape[1] < 2000
        return original_merge_rows(matrix)

    monkeypatch.setattr(codec, "_merge_rows", merge_rows_with_width_check)
    text = f"x {unit * 100_000}"
    assert codec.decode_lists(codec.encode_texts(pa.array([text]))).to_pylist() == [
        text.encode()
    ]


@pytest.mark.parametrize("seed", range(5))
def test_merges_leftmost_first_for_arbitrary_rank_order(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(40)
    )
    ranks = BYTE_RANKS | {token: 256 + i for i, token in enumerate(tokens)}
    texts = ["".join(rng.choices("aab", k=size)) for size in [*range(1, 40), 700, 3000]]
    assert encode(BytePairCodec(ranks), texts) == list(
        map(make_reference_encoding(ranks).encode_ordinary, texts)
    )


def test_ranks_must_cover_all_bytes():
    with pytest.raises(ValueError, match="single bytes"):
        BytePairCodec({b"a": 0})


def test_invalid_token_lists_decode_to_null(spark):
    token_ids_df = make_df_from_columns(
        spark, ids=[[104, 105], [], None, [104, None], [256], [-1]]
    )
    decoded = collect_records(
        token_ids_df.select(BytePairCodec(BYTE_RANKS).decode("ids").alias("data"))
    )
    assert [row["data"] for row in decoded] == [b"hi", b"", None, None, None, None]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    token_count = F.size(BytePairCodec(BYTE_RANKS).encode("text"))
    assert values(
        make_documents_df(spark, ["ab", "ab", None], ids=[1, 1, None]).select(
            "doc_id", token_count
        )
    ) == [(1, 2), (1, 2), (None, 0)]
    assert values(make_documents_df(spark, []).select(token_count)) == []
