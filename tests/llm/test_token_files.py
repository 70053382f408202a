import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowrelay.llm.dac import Codes
from rowrelay.llm.jobs import WORD_TOKENIZER_FILE, get_tokenizer_path
from rowrelay.llm.token_files import read_tokens, lookup_tokens, write_tokens
from rowrelay.llm.workers import BATCH_BYTES_SETTING
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import configured, make_df, rows


@settings(max_examples=200)
@given(count=st.integers(0, 3000), bits=st.integers(0, 32), skew=st.integers(1, 32))
def test_codes_round_trip_and_support_random_access(count, bits, skew):
    rng = np.random.default_rng(count)
    values = rng.integers(1 << bits, size=count) >> rng.integers(skew, size=count)
    codes = Codes.from_parts(
        [part.view(np.uint8) for part in Codes.encode(values).parts()]
    )
    positions = rng.permutation(count)
    assert codes.decode().tolist() == values.tolist()
    assert codes.at(positions).tolist() == values[positions].tolist()
    with pytest.raises(IndexError):
        codes.at([count])


def test_small_values_encode_compactly_despite_outliers():
    values = np.where(np.arange(80_000) % 100, 5, 40_000)
    assert (
        sum(part.nbytes for part in Codes.encode(values).parts())
        < len(values) * 4.5 / 8
    )


@pytest.mark.parametrize(
    ("name", "wordwise"), [(WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_files_match_tokenizer_output_in_doc_id_order(
    spark, tmp_path, name, wordwise
):
    rng = random.Random(0)
    output_dir = f"{tmp_path}/token files"
    texts = [
        *EDGE_CASE_TEXTS,
        "a ́b ^",
        generate_text(0, 50_000),
        *(generate_text(n, 30, "fr") for n in range(80)),
    ]
    docs = sorted(zip(rng.sample(range(-(10**17), 10**17), len(texts)), texts))
    docs += [docs[-1], (None, "comes last")]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokens_per_doc = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in docs
    ]
    with configured(spark, {BATCH_BYTES_SETTING: "1000"}):
        write_tokens(
            make_documents_df(spark, docs[::-1]),
            output_dir,
            get_tokenizer_path(name),
            2,
            wordwise,
        )
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "token files" / "tokens-000000-lost.dac").write_bytes(b"half a segment")

    starts = accumulate(map(len, tokens_per_doc), initial=0)
    expected = [
        (doc[0], start, len(tokens), tokens)
        for doc, start, tokens in zip(docs, starts, tokens_per_doc)
    ]
    assert (
        sorted(read_tokens(spark, output_dir).collect(), key=lambda row: row.start)
        == expected
    )
    stream = [token for tokens in tokens_per_doc for token in tokens]
    positions = sorted([0, len(stream) - 1, *rng.sample(range(len(stream)), 500)])
    positions_df = make_df(
        spark, zip([*positions, None, -1, len(stream)]), "position long"
    )
    assert rows(lookup_tokens(positions_df, output_dir)) == [
        (i, stream[i]) for i in positions
    ]
    with pytest.raises(FileExistsError):
        write_tokens(
            make_documents_df(spark, docs), output_dir, get_tokenizer_path(name), 2
        )
