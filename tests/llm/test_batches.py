"""Tests for word splitting, slicing and grouping of Arrow batches."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lumatile.llm import batches
from lumatile.llm.words import Words, to_code_points
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    documents,
    to_string_array,
)
from tests.support.compare import get_executed_plan, rows_of


@given(
    st.lists(edge_case_text_strategy | st.sampled_from(EDGE_CASE_TEXTS[1:]), max_size=6)
)
def test_words_match_whitespace_split(texts):
    words = Words(to_string_array(["cut off", *texts])[1:])
    expected = [text.encode().split() for text in texts]
    vocabulary, word_indices = words.vocabulary()
    actual = vocabulary.take(word_indices).to_pylist()

    assert words.counts.tolist() == list(map(len, expected))
    assert actual == sum(expected, [])
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(words.hashes()))
        == len(set(actual))
    )
    assert np.diff(to_code_points(to_string_array(texts))[1]).tolist() == list(
        map(len, texts)
    )


def test_word_hash_uses_all_bytes_and_ignores_context():
    words = ["x" * n + suffix for n in range(70) for suffix in ("a", "b", "a\0")]
    hashes = Words(to_string_array([" ".join(words)])).hashes()
    assert len(set(hashes)) == len(words)
    assert (
        Words(to_string_array(words[::-1])).hashes().tolist() == hashes.tolist()[::-1]
    )


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), max_size=5), st.integers(1, 200)
)
def test_rebatching_never_splits_a_group(key_lists, target_bytes):
    keys = iter(sorted(sum(key_lists, [])))
    inputs = [
        pa.record_batch({"k": pa.array([next(keys) for _ in ks], pa.int64())})
        for ks in key_lists
    ]
    rebatched = [
        batch["k"].to_pylist()
        for batch in batches.rebatch_by_group(inputs, ["k"], target_bytes)
    ]
    assert sum(rebatched, []) == sorted(sum(key_lists, []))
    assert sum(len(set(batch_keys)) for batch_keys in rebatched) == len(
        set(sum(key_lists, []))
    )


def test_kernel_runs_once_on_bounded_slices_of_valid_utf8(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 1)
    invalid_utf8_df = spark.sql("SELECT 9L AS doc_id, string(X'61FF') AS text")
    docs = documents(spark, ["a", None, "b", "cd", "e", "f"]).union(invalid_utf8_df)

    def kernel(texts):
        return [[len(texts)] * len(texts), texts.to_pylist()]

    result_df = batches.add_columns(
        docs, kernel, "n long, seen string", batches.text_of("text")
    )
    filtered_df = result_df.where("n = 1 AND doc_id % 2 = 1")
    assert rows_of(filtered_df, "seen") == [("",), ("a�",), ("cd",), ("f",)]
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
