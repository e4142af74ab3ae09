"""FM-index and substring deduplication, checked against brute-force implementations."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lumatile.llm import queries, queries_sql
from lumatile.llm.arrays import lengths_to_offsets
from lumatile.llm.fm_index import FMIndex, WaveletTree
from lumatile.llm.substrings import remove_repeats
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
)
from tests.support.compare import assert_same_rows, get_executed_plan, rows_of

SEQUENCES_STRATEGY = st.lists(
    st.lists(st.integers(0, 2), max_size=20), min_size=1, max_size=5
)
PERIODIC_CASES = [(1, 35), (1, 36), (2, 37), (5, 39), (5, 40), (27, 62), (3, 5000)]


def flatten_with_offsets(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(sequences, []), np.int64), lengths_to_offsets(
        list(map(len, sequences))
    )


def reference_retained_words(texts: list[str | None], window: int) -> list[list[bytes]]:
    word_lists = [(text or "").encode().split() for text in texts]
    ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in word_lists
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    retained = []
    for words, doc_ngrams in zip(word_lists, ngrams):
        duplicate_indices = {
            i + j
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        retained.append(
            [word for i, word in enumerate(words) if i not in duplicate_indices]
        )
    return retained


@given(SEQUENCES_STRATEGY, SEQUENCES_STRATEGY, st.integers(1, 3), st.integers(1, 4))
def test_matching_statistics(indexed_sequences, query_sequences, min_count, min_length):
    indexed_sequences = [*indexed_sequences, [0, 1, 2]]
    weights = np.arange(len(indexed_sequences)) % 2 + 1
    counts = Counter()
    for sequence, weight in zip(indexed_sequences, weights):
        for end in range(len(sequence) + 1):
            counts.update({tuple(sequence[start:end]): weight for start in range(end)})
    match_lengths = [
        sum(
            counts[tuple(query[i:end])] >= min_count
            for end in range(i + 1, len(query) + 1)
        )
        for query in query_sequences
        for i in range(len(query))
    ]

    index = FMIndex(*flatten_with_offsets(indexed_sequences), weights)
    actual = index.matching_statistics(
        *flatten_with_offsets(query_sequences), min_count, min_length
    )
    assert actual.tolist() == [n if n >= min_length else 0 for n in match_lengths]


def test_wavelet_tree_size_is_close_to_entropy():
    values = np.random.default_rng(0).zipf(1.5, 50_000)
    _, symbols, counts = np.unique(values, return_inverse=True, return_counts=True)
    entropy = np.sum(counts * np.log2(len(symbols) / counts)) / len(symbols)
    bits_per_symbol = 8 * WaveletTree(symbols).bits.words.nbytes / len(symbols)
    assert entropy < bits_per_symbol < entropy + 1 < np.log2(len(counts)) - 4


@pytest.mark.parametrize(("window", "crowd"), [(1, 1024), (9, 1), (35, 1024), (35, 2)])
def test_deduplication_matches_brute_force(spark, window, crowd):
    rng = random.Random(window)
    passage = generate_words(60, 1)
    long_doc = generate_words(30_000, 2)
    word_lists = [
        *(
            generate_words(rng.randint(0, 40), 10 + i)
            + passage
            + generate_words(i % 30, 90 + i)
            for i in range(60)
        ),
        *(
            [*generate_words(20, 200 + n + i), *generate_words(n, 300 + n), str(i)]
            for n in (34, 35)
            for i in (0, 9)
        ),
        *(rng.choices("ab", k=rng.randint(0, 90)) for _ in range(20)),
        generate_words(50, 3) + ["again"] + generate_words(50, 3),
        *([f"{n}-{i % period}" for i in range(n)] for period, n in PERIODIC_CASES),
        long_doc,
        apply_random_edits(long_doc[-400:], 8, 4),
        *[generate_words(80, 5)] * 40,
    ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS]
    ids = [None if i % 7 == 0 else i // 2 for i in range(len(texts))]

    deduped_df = remove_repeats(
        documents(spark, texts, ids), window, shard_bytes=3000, crowd=crowd
    )

    def make_key(doc_id, words, n_words, n_removed):
        return doc_id, tuple(words), n_words, n_removed

    word_counts = [len((text or "").encode().split()) for text in texts]
    expected = zip(ids, reference_retained_words(texts, window), word_counts)
    assert Counter(
        make_key(
            row.doc_id, (row.text or "").encode().split(), row.n_words, row.n_removed
        )
        for row in deduped_df.collect()
    ) == Counter(
        make_key(doc_id, retained, n, n - len(retained))
        for doc_id, retained, n in expected
    )


def test_preserves_non_duplicate_text_and_other_columns(spark):
    texts = [" Title\n\na b\tc\n  rest  here\n", "x a b c", "clean\r\n text ", None]
    docs_df = samples.with_clashing_columns(documents(spark, texts))
    rows = remove_repeats(docs_df, window=3).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [" Title\n\nrest  here\n", "x ", *texts[2:]]
    samples.assert_clashing_columns_survive(rows)


def test_documents_are_shuffled_once_with_extra_columns(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = documents(
        spark, [generate_words(40, 1), generate_words(41, 1)]
    ).withColumn("a.b", col("doc_id"))
    deduped_df = remove_repeats(docs_df)
    assert [row.n_removed for row in deduped_df.collect()] == [40, 40]
    assert re.search(r"ReusedExchange \[[^\]]*text#", get_executed_plan(deduped_df))


def test_handles_empty_input(spark):
    assert rows_of(remove_repeats(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, corpus_dir, corpus):
    expected = corpus.sql(queries_sql.SUBSTRING_DEDUP).to_arrow_table()
    assert_same_rows(queries.substring_dedup(spark, corpus_dir), expected)
