"""Tests for the Jaccard similarity join against a brute-force reference."""

from fractions import Fraction
from math import prod

import numpy as np
import pytest

from lumatile.llm import queries, queries_sql
from lumatile.llm.jaccard import (
    TRIE_DEPTH,
    DIGIT_BITS,
    LshForest,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    to_string_array,
)
from tests.support.compare import assert_same_rows, rows_of


def make_mixed_texts() -> list[str | None]:
    cluster_words = generate_words(200, 1)
    chain_words = generate_words(400, 2)
    long_doc_words = generate_words(40_000, 3)
    threshold_words = generate_words(54, 4)
    word_lists = [
        *(apply_random_edits(cluster_words, i % 5, i) for i in range(90)),
        *(chain_words[10 * i : 10 * i + 150] for i in range(12)),
        *(generate_words(100, 5) + generate_words(25, 50 + i) for i in range(25)),
        *(threshold_words[:n] for n in (54, 44, 43)),
        long_doc_words,
        long_doc_words[:20_000] + generate_words(20_000, 6),
        apply_random_edits(long_doc_words, 100, 7),
        *[generate_words(3, 8)] * 3,
    ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS]
    np.random.default_rng(0).shuffle(texts)
    return texts


def reference_clusters(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    word_lists = [(text or "").encode().split() for text in texts]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)) if w}
        for w in word_lists
    ]

    def is_similar(a: int, b: int) -> bool:
        overlap = len(shingles[a] & shingles[b])
        return overlap and Fraction(
            overlap, len(shingles[a]) + len(shingles[b]) - overlap
        ) >= Fraction(4, 5)

    return samples.reference_connected_components(list(range(len(texts))), is_similar)


@pytest.mark.parametrize("block_size", [512, 8])
def test_links_and_clusters_match_brute_force(spark, block_size):
    texts = make_mixed_texts()
    docs = samples.with_clashing_columns(documents(spark, texts))
    expected = [
        (doc_id, *cluster_info)
        for doc_id, cluster_info in reference_clusters(texts).items()
    ]
    assert rows_of(jaccard_join(docs, block_size=block_size)) == expected


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    texts = make_mixed_texts()
    clusters = reference_clusters(texts)
    ids = [*clusters, 0, 0, len(texts) - 1, None, None]
    docs = documents(spark, [*texts, texts[0], texts[0], texts[-1], "one", "one"], ids)

    deduplicated_rows = drop_near_duplicates(
        samples.with_clashing_columns(docs), block_size=8
    ).collect()

    actual_ids = sorted(
        row.doc_id for row in deduplicated_rows if row.doc_id is not None
    )
    assert actual_ids == sorted({root for root, _ in clusters.values()})
    assert len(deduplicated_rows) == len(actual_ids) + 2
    samples.assert_clashing_columns_survive(deduplicated_rows)


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(LshForest, "links", fail_if_called)
    monkeypatch.setattr(LshForest, "crowd_links", fail_if_called)
    base_words = generate_words(300, 1)
    docs = documents(
        spark, [base_words, *(apply_random_edits(base_words, 1, i) for i in range(299))]
    )
    assert rows_of(jaccard_join(docs, block_size=16)) == [
        (i, 0, 299) for i in range(300)
    ]


def test_templated_pages_are_compared_only_with_their_near_duplicates(
    spark, monkeypatch
):
    def check_comparison_size(forest, left, right):
        assert left.num_rows + right.num_rows <= 4
        return original_crowd_links(forest, left, right)

    original_crowd_links = LshForest.crowd_links
    monkeypatch.setattr(LshForest, "crowd_links", check_comparison_size)
    pages = [
        generate_words(150, 0) + [f"own{n}-{i}" for i in range(30)] for n in range(300)
    ]
    docs = documents(spark, pages + [page[:-2] for page in pages[:100]])
    expected = [(n, n % 300, int(n % 300 < 100)) for n in range(400)]
    assert rows_of(jaccard_join(docs, block_size=16)) == expected


def test_finds_all_links_among_templated_pages_of_varying_length(spark):
    template = generate_words(120, 0)
    rng = np.random.default_rng(1)
    pages = [
        apply_random_edits(template[:prefix_length], n % 2, n)
        + generate_words(40, 1 + n % 25)[:suffix_length]
        for n, (prefix_length, suffix_length) in enumerate(
            rng.integers((100, 0), (121, 40), (220, 2))
        )
    ]
    texts = list(map(" ".join, pages))
    expected = [
        (doc_id, *cluster_info)
        for doc_id, cluster_info in reference_clusters(texts).items()
    ]
    assert {0, 1} < {n_links for *_, n_links in expected}
    assert rows_of(jaccard_join(documents(spark, texts), block_size=24)) == expected


def test_handles_duplicate_and_null_ids(spark):
    docs = documents(
        spark, ["a b", "a b", "a b", "a b", "c", "d"], [1, 1, 2, None, 3, 3]
    )
    assert set(map(tuple, jaccard_join(docs).collect())) == {
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 0),
        (None, None, 0),
    }


def test_empty_input_returns_no_rows(spark):
    assert rows_of(jaccard_join(documents(spark, []))) == []


def test_prefix_shortening_stops_at_target_recall():
    forest = LshForest(recall=0.9, trees=8)

    def compute_recall(steps):
        return 1 - prod(1 - 0.8**length for length in dict(steps).values())

    assert compute_recall(forest.ascent[:-1]) < 0.9 <= compute_recall(forest.ascent)

    pairs = [
        [f"{pair}-{i}" for i in range(n)] for pair in range(2000) for n in (54, 44)
    ]
    labels = (
        forest.sketch(to_string_array(list(map(" ".join, pairs))))[2]
        .flatten()
        .to_numpy()
    )
    suffix_bits = [
        DIGIT_BITS * (TRIE_DEPTH - length) for length in dict(forest.ascent).values()
    ]
    prefixes = labels.reshape(-1, 2, 8) >> np.array(suffix_bits)
    observed_recall = (prefixes[:, 0] == prefixes[:, 1]).any(axis=1).mean()
    assert observed_recall == pytest.approx(compute_recall(forest.ascent), abs=0.025)
    with pytest.raises(ValueError, match="recall"):
        LshForest(threshold=0.1, trees=2)


def test_query_matches_reference_sql(spark, corpus_dir, corpus):
    expected = corpus.sql(queries_sql.SIMILAR_DOCUMENTS).to_arrow_table()
    assert_same_rows(queries.similar_documents(spark, corpus_dir), expected)
