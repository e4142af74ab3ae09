"""Test BPE encoding and decoding against the tokenizers library and a naive merge loop."""

import random
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumatile.llm import bpe, queries, vocabularies
from lumatile.llm.vocabularies import TextEncoder, load_tokenizer, read_vocabulary
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    documents,
    generate_words,
    to_string_array,
)
from tests.support.compare import rows_of

BYTE_VOCABULARY = queries.BYTE_VOCABULARY
ENCODERS = {
    BYTE_VOCABULARY: bpe.text_encoder,
    queries.PACKING_VOCABULARY: TextEncoder.of_tokenizer,
}


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def library():
    return load_tokenizer(read_vocabulary(BYTE_VOCABULARY))


@pytest.fixture(scope="module", params=list(ENCODERS))
def assert_like_the_library(request):
    content = read_vocabulary(request.param)
    encoder = ENCODERS[request.param](content)
    tokenizer = load_tokenizer(content)

    def assert_same_token_ids(texts: list[str]):
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert encoder(to_string_array(texts)).to_pylist() == [
            packed(e.ids) for e in expected
        ]

    return assert_same_token_ids


@pytest.mark.parametrize("seed", range(30))
def test_prefix_encoder_matches_naive_bpe(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, [2.0 ** -len(token) for token in tokens], k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    encoder = bpe.PrefixEncoder({token: i for i, token in enumerate(tokens)}, merges)

    for length in range(60):
        symbols = rng.choices("ab", [seed % 5 + 1, 1], k=length)
        actual = [tokens[token_id] for token_id in encoder.encode("".join(symbols))]
        while candidates := [
            (merges.index(p), i) for i, p in enumerate(pairwise(symbols)) if p in merges
        ]:
            _, i = min(candidates)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        assert actual == symbols


@settings(max_examples=300, deadline=None)
@given(st.lists(edge_case_text_strategy, max_size=4))
def test_cached_chunk_encoding_matches_full_text_encoding(
    assert_like_the_library, texts
):
    assert_like_the_library(texts)


def test_handles_edge_case_texts_and_cache_overflow(
    assert_like_the_library, monkeypatch
):
    monkeypatch.setattr(vocabularies, "CACHED_CHUNKS", 50)
    chars = [chr(code_point) for code_point in range(0x20, 0x600)]
    words = [
        "".join(random.Random(i).choices(chars, k=i % 4 + 1)) for i in range(20_000)
    ]
    for texts in (
        EDGE_CASE_TEXTS[1:],
        [" ".join(words)],
        [" ".join(generate_words(5000, 1))],
    ):
        assert_like_the_library(texts)


def test_dataframe_encode_decode_round_trip(spark, library):
    docs = samples.with_clashing_columns(documents(spark, EDGE_CASE_TEXTS))
    rows = (
        bpe.decode(bpe.encode(docs, BYTE_VOCABULARY), BYTE_VOCABULARY)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.ids for row in rows] == [
        packed(library.encode(t or "").ids) for t in EDGE_CASE_TEXTS
    ]
    assert [row.decoded for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]
    assert bpe.round_trip(docs, BYTE_VOCABULARY).orderBy("doc_id").collect() == rows
    samples.assert_clashing_columns_survive(rows)
    assert (
        rows_of(
            bpe.decode(
                bpe.encode(documents(spark, []), BYTE_VOCABULARY), BYTE_VOCABULARY
            )
        )
        == []
    )


def test_decoding_arbitrary_ids_matches_tokenizers(spark, library):
    id_lists = [
        [],
        [50256, 10**6],
        *np.random.default_rng(0).integers(0, 400, (50, 9)).tolist(),
    ]
    ids_df = spark.createDataFrame(
        [*enumerate(map(packed, id_lists)), (99, None)], "n int, ids binary"
    )
    decoded = [
        text for _, text in rows_of(bpe.decode(ids_df, BYTE_VOCABULARY), "n", "decoded")
    ]
    assert decoded == [*library.decode_batch(id_lists, skip_special_tokens=False), ""]


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), queries.PACKING_VOCABULARY)


def test_round_trip_query_matches_tokenizers(spark, corpus_dir, corpus_texts, library):
    encoded = zip(
        corpus_texts.items(), library.encode_batch(list(corpus_texts.values()))
    )
    expected = [
        (
            doc_id,
            len(e.ids),
            sha256(packed(e.ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), e in encoded
    ]
    assert rows_of(queries.bpe_round_trip(spark, corpus_dir)) == sorted(expected)


def test_encoding_is_independent_of_next_row(assert_like_the_library):
    suffixes = [
        "".join(chars) for n in range(4) for chars in product(" \n\t\xa0", repeat=n)
    ]
    next_texts = ["", "Next", " next", "\n", ".", "'s", "7", "é", "<|endoftext|>"]
    for suffix, next_text in product(suffixes, next_texts):
        assert_like_the_library(
            [f"Hello world.{suffix}", next_text, suffix, next_text, f"a{suffix}"]
        )
