from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from rowrelay.llm.arrays import flatten_bytes
from rowrelay.llm.bpe import BytePairCodec, decode_ids, encode_texts
from rowrelay.llm.jobs import BYTE_RANKS_FILE, get_tokenizer_path
from rowrelay.llm.piece_cache import PieceCache, pack_ids
from rowrelay.llm.pretokenizer import piece_offsets
from tests.llm.brute_force import SPLIT_PATTERN, load_tiktoken_encoding
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support import make_df, rows

RANKS = get_tokenizer_path(BYTE_RANKS_FILE)
EDGE_CASE_TEXT_LISTS = st.lists(
    st.text("'''   strevmldS\n\t \u0085\x1c1²!é́日😀", max_size=25), max_size=4
)


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    with open(RANKS, "rb") as file:
        return BytePairCodec.parse(file.read())


@pytest.fixture(scope="module")
def library():
    return load_tiktoken_encoding(RANKS)


@settings(max_examples=1000)
@given(EDGE_CASE_TEXT_LISTS)
def test_pretokenizer_matches_split_regex(texts):
    offsets, data = flatten_bytes(pa.array(texts, pa.string()))
    pieces = [
        data[a:b].tobytes().decode() for a, b in pairwise(piece_offsets(offsets, data))
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


@settings(max_examples=300)
@given(
    texts=EDGE_CASE_TEXT_LISTS
    | st.lists(st.text("abe =", max_size=200) | st.text(), max_size=4)
)
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_unicode_character_classes_match_tiktoken(codec, library):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x34000)])
    text = "".join(
        f"{character}'s{character}1\n\n{character} " for character in characters
    )
    assert np.array_equal(
        codec.encode(pa.array([text])).values, library.encode_ordinary(text)
    )


def test_documents_round_trip_with_token_offsets(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 400_000, "de"),
        generate_text(1, 2000).replace(" ", ""),
    ]
    encoded_df = encode_texts(
        make_documents_df(spark, [(None, t) for t in texts]), RANKS, ["ids", "offsets"]
    )
    actual = decode_ids(encoded_df, RANKS).collect()
    assert len(actual) == len(texts) and conflicting_columns_preserved(actual)
    for row in actual:
        data = (row.text or "").encode()
        assert (row.ids, row.decoded) == (library.encode_ordinary(row.text or ""), data)
        token_bytes = [data[a:b] for a, b in pairwise([*row.offsets, len(data)])]
        assert token_bytes == library.decode_tokens_bytes(row.ids)


def test_null_array_decodes_to_empty_bytes_and_invalid_ids_raise(spark, codec):
    assert rows(decode_ids(make_df(spark, [(None,)], "ids array<int>"), RANKS)) == [
        (None, b"")
    ]
    for invalid_id in (None, -1, 10**6):
        with pytest.raises((ValueError, IndexError)):
            codec.decode(pa.array([[1, invalid_id]]))


def test_full_cache_retains_oldest_entries():
    cache_misses = []

    def encode(pieces: pa.Array) -> pa.Array:
        cache_misses.extend(pieces.to_pylist())
        return pack_ids(*flatten_bytes(pieces))

    cache = PieceCache(encode, max_bytes=100)
    for pieces in ("abab", "cde", "aeb", "", "e"):
        offsets, ids = cache.ids(pa.array(list(pieces), pa.string()))
        assert (offsets.tolist(), ids.tolist()) == (
            [*range(len(pieces) + 1)],
            [*pieces.encode()],
        )
    assert b"".join(cache_misses) == b"abcdee"
