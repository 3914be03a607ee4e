import math
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterlake.llm import queries, tokenizing
from meterlake.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from meterlake.llm.tokenizing import WORD_BPE, Encoder
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support import collect_tuples

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\x0b\x1c\x85\u00a0\u0301İΣa1.", "'s", "<|endoftext|>"]
)
TEXTS = st.lists(
    st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3)).map("".join),
    min_size=1,
    max_size=4,
)


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(WORD_BPE))


@pytest.fixture(scope="module")
def encoder():
    return Encoder.word_bpe()


def encode_texts(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_wordwise_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == encode_texts(tokenizer, texts)


def test_word_cache_eviction_preserves_token_ids(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 10)

    for texts in ([generate_text(1, 900)], [generate_text(2, 900), ""]):
        assert encoder.encode(pa.array(texts)).to_pylist() == encode_texts(
            tokenizer, texts
        )


def test_whitespace_preserving_tokenizer_only_supports_full_text_encoding():
    path = get_tokenizer_path("byte_bpe_50k.json")
    texts = ["Two  words\n", ""]
    expected = encode_texts(Tokenizer.from_file(path), texts)

    assert Encoder(path).encode(pa.array(texts)).to_pylist() == expected
    with pytest.raises(ValueError, match="keeps white space"):
        Encoder(path, wordwise=True)


def test_histogram_statistics_match_raw_lengths(
    spark, encoder, tokenizer, many_partitions
):
    rows = [
        *((n, generate_text(n % 50, n % 17)) for n in range(150)),
        *EDGE_CASE_DOCUMENTS,
    ]
    lengths = sorted(map(len, encode_texts(tokenizer, [row[1] for row in rows])))
    limits = [0, 1, 7, 20, 4096, 10**9]
    quantiles = [0.0, 0.1, 0.5, 0.99, 1.0]

    def count_retained(limit):
        return sum(min(length, limit) for length in lengths)

    histogram_df = length_histogram(documents(spark, rows), encoder)

    assert collect_tuples(
        histogram_df, "n_tokens", "documents", "truncated_tokens", "total_tokens"
    ) == [
        (n, lengths.count(n), count_retained(n), sum(lengths))
        for n in sorted(set(lengths))
    ]
    assert collect_tuples(truncated_totals(histogram_df, limits)) == [
        (
            n,
            count_retained(n),
            sum(lengths) - count_retained(n),
            sum(length > n for length in lengths),
        )
        for n in limits
    ]
    assert collect_tuples(length_quantiles(histogram_df, quantiles)) == [
        (q, lengths[max(0, math.ceil(q * len(lengths)) - 1)]) for q in quantiles
    ]


def test_empty_input_has_zero_totals_and_null_quantiles(spark, encoder):
    histogram_df = length_histogram(documents(spark, []), encoder)

    assert collect_tuples(histogram_df) == []
    assert collect_tuples(truncated_totals(histogram_df, [8])) == [(8, 0, 0, 0)]
    assert collect_tuples(length_quantiles(histogram_df, [0.5])) == [(0.5, None)]


def test_sample_table_counts_are_exact(spark, tiny_dir, tokenizer):
    ids = encode_texts(
        tokenizer, [row["text"] for row in read_table_rows(tiny_dir, "documents")]
    )

    totals = collect_tuples(
        queries.token_lengths(spark, tiny_dir), "total_documents", "total_tokens"
    )

    assert set(totals) == {(len(ids), sum(map(len, ids)))}
