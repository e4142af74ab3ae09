"""Tests for the source audit and its pointer sort against pure-Python references."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lumatile.llm import divergence, queries, queries_sql
from lumatile.llm.divergence import (
    AuditConfig,
    divergence_from_counts,
    source_divergence,
    term_counts,
)
from lumatile.llm.term_sort import SMALL_SORT_THRESHOLD, sort_terms
from lumatile.operators.staging import BROADCAST_BYTES_CONF_KEY
from tests.llm.samples import EDGE_CASE_TEXTS, generate_words, with_clashing_columns
from tests.support.compare import assert_same_rows, rows_of

SCHEMA = "lang string, source string, text string"
TERM_PATTERN = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def reference_audit(rows: list[tuple], top: int) -> list[tuple]:
    counts_by_lang = defaultdict(dict)
    doc_freqs = defaultdict(Counter)
    report = []
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = TERM_PATTERN.findall(text.encode().lower())
        counts_by_lang[lang].setdefault(source.encode(), Counter()).update(terms)
        doc_freqs[lang].update(set(terms))

    for lang, counts_by_source in counts_by_lang.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= 3]

        def compute_scaled_probs(counts: Counter) -> list[int]:
            total = sum(counts[term] + 1 for term in vocabulary)
            return [1 + 10**9 * (counts[term] + 1) // total for term in vocabulary]

        baseline_probs = compute_scaled_probs(sum(counts_by_source.values(), Counter()))
        for source, counts in counts_by_source.items():
            source_probs = compute_scaled_probs(counts)
            pairs = {
                other: sum(
                    (p - q) ** 2 // q
                    for p, q in zip(
                        source_probs, compute_scaled_probs(counts_by_source[other])
                    )
                )
                for other in counts_by_source.keys() - {source}
            }
            terms = {
                t: (p - q) ** 2 // q
                for t, p, q in zip(vocabulary, source_probs, baseline_probs)
                if counts[t] and p > q
            }
            for part, scores, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(scores, key=lambda item: (-scores[item], item))[:limit]
                report += [
                    (lang, source.decode(), part, item.decode(), scores[item], rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(report)


@given(
    st.lists(st.text("aé", min_size=1, max_size=20), min_size=1, max_size=60),
    st.randoms(),
)
def test_sort_terms_is_stable_and_flags_first_occurrences(words, rng):
    words += ["a" * n for n in (7, 8, 9, 16, 17)]
    terms = random.Random(rng.random()).choices(
        [w.encode() for w in words], k=8 * SMALL_SORT_THRESHOLD
    )
    buffer = np.frombuffer(b"\0".join(terms) + bytes(8), np.uint8)
    ends = np.cumsum([len(term) + 1 for term in terms]) - 1

    order, is_first = sort_terms(buffer, ends - [len(term) for term in terms], ends)

    assert order.tolist() == sorted(range(len(terms)), key=terms.__getitem__)
    assert [terms[i] for i in order[is_first]] == sorted(set(terms))


@pytest.mark.parametrize("divided", [False, True], ids=["whole", "in small parts"])
def test_source_divergence_matches_reference_on_edge_cases(spark, settings, divided):
    # Synthetic documents, skewed towards one source.
    sources = ["hot", "hot", "hot", "é", "Z", None, "", "😀", "￿"]
    rows = [
        ("xx", sources[n % 9], " ".join(generate_words(40, n % 50)).title())
        for n in range(90)
    ]
    rows += [
        (lang, s, text) for lang in (None, "") for s in "ab" for text in EDGE_CASE_TEXTS
    ]
    rows += [
        (None, "c", "ÉtÉ x1y it's ONE one"),
        *[(None, "long", "w" * 300_000 + " ÉtÉ")] * 3,
    ]
    rows += [("xx", "mute", None), ("bare", "a", "1 2 3"), ("bare", "b", "once")]
    rows += [("lone", "a", "hi")]
    docs = with_clashing_columns(spark.createDataFrame(rows, SCHEMA).coalesce(3))
    docs = docs.withColumns(
        dict.fromkeys(("name", "term", "item", "rank", "load"), lit(0))
    )
    config = AuditConfig(top_terms=7)
    if divided:
        settings(BROADCAST_BYTES_CONF_KEY, 0)
        config = AuditConfig(
            top_terms=7, shard_bytes=3000, sums_per_task=20, steps_per_task=300
        )

    assert rows_of(source_divergence(docs, config)) == reference_audit(rows, top=7)


def test_audit_from_incremental_counts_matches_full_audit(spark, output):
    # Synthetic data. `seldom` reaches a document frequency of 3 only across all batches.
    batches = [
        [
            ("xx", "ab"[n % 2], " ".join(generate_words(30, n % 7 + day)))
            for n in range(12)
        ]
        + [
            ("xx", f"day {day}", "Seldom seldom"),
            (None, None, None),
            ("", "mute", "1 2"),
        ]
        for day in range(3)
    ]
    for rows in batches:
        docs = with_clashing_columns(spark.createDataFrame(rows, SCHEMA).coalesce(2))
        term_counts(docs).write.parquet(output, "append")
    counts_df = spark.read.parquet(output).withColumns(
        dict.fromkeys(("name", "load"), lit(0))
    )

    report = rows_of(divergence_from_counts(counts_df, AuditConfig(top_terms=5)))

    assert report == reference_audit(sum(batches, []), top=5)
    assert ("xx", "day 0", "term", "seldom") in [row[:4] for row in report]
    assert (
        rows_of(counts_df.where("term IS NULL AND source = 'a'"), "n_docs")
        == [(6,)] * 3
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert source_divergence(empty_df).isEmpty()
    assert divergence_from_counts(term_counts(empty_df)).isEmpty()


def test_scaled_probability_is_exact_for_large_counts(spark):
    counts = [0, 9_223_372_034, 9_223_372_035, 9_223_372_036, 10**15 + 7]
    total = 3 * 10**15 + 1
    counts_df = spark.createDataFrame(zip(counts), "n long")
    probs_df = counts_df.select(
        "n", divergence._scaled_probability(col("n"), lit(total))
    )
    assert rows_of(probs_df) == [(n, 1 + 10**9 * (n + 1) // total) for n in counts]


def test_query_matches_reference_sql(spark, corpus_dir, corpus):
    expected = corpus.sql(queries_sql.SOURCE_AUDIT).to_arrow_table()
    assert_same_rows(queries.source_audit(spark, corpus_dir), expected)
