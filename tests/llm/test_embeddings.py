"""Tests for near-duplicate vector detection against a brute-force reference."""

from math import inf, nan

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from lumatile.llm import queries, queries_sql
from lumatile.llm.embeddings import (
    CrossPolytopeHash,
    hadamard_transform,
    near_duplicate_vectors,
)
from tests.llm.samples import with_clashing_columns
from tests.support.compare import assert_same_rows, rows_of

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def make_embeddings_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_mixed_vectors() -> pa.Table:
    rng = np.random.default_rng(0)
    centre = rng.normal(size=64)
    other_vector = rng.normal(size=64)
    high_dim_vector = rng.normal(size=100)
    rows = [
        *(
            (centre + rng.normal(0, rng.uniform(0.02, 0.3), 64), i % 9 == 0)
            for i in range(120)
        ),
        *(
            (np.cos(i / 4) * other_vector + np.sin(i / 4) * centre, 2)
            for i in range(10)
        ),
        *((rng.normal(size=64), 0) for _ in range(200)),
        *((high_dim_vector + rng.normal(0, 0.1, 100), 0) for _ in range(3)),
        *[
            (centre, 0),
            (centre * 1e30, 0),
            (centre * 1e-30, 0),
            (-centre, 0),
            (centre, None),
        ]
        * 2,
        *[([*centre, 0], 0), ([1], 0), ([2], 0)],
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        *([invalid_value, *centre[1:]] for invalid_value in (None, nan, inf)),
    ] * 2
    rows = [
        (list(map(float, v)), None if label is None else int(label))
        for v, label in rows
    ]
    rows += [(vector, 0) for vector in invalid_vectors]
    return make_embeddings_table(
        [(i - 5, *row) for i, row in zip(rng.permutation(len(rows)).tolist(), rows)]
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = [[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)]
    np.testing.assert_array_equal(hadamard_transform(np.eye(16)), matrix)


@pytest.mark.parametrize("length", [3, 64, 300])
def test_recall_is_high_at_similarity_threshold(length):
    assert CrossPolytopeHash().recall(0.93, length, trials=1000) > 0.995


def test_multi_probe_improves_recall():
    assert CrossPolytopeHash(3, 2, 1).recall(0.93) + 0.2 < CrossPolytopeHash(
        3, 2, 4
    ).recall(0.93)


@pytest.mark.parametrize("block_size", [512, 8])
def test_links_and_components_match_brute_force(spark, block_size):
    connection = duckdb.connect().register("embeddings", make_mixed_vectors())
    vectors_df = with_clashing_columns(spark.createDataFrame(make_mixed_vectors()))
    expected = connection.sql(queries_sql.EMBEDDING_DUPLICATES).to_arrow_table()
    assert max(expected["n_links"].to_pylist()) > 90
    assert_same_rows(
        near_duplicate_vectors(vectors_df, block_size=block_size), expected
    )


def test_handles_duplicate_and_null_ids(spark):
    rows = [(1, [1, 0], 0), (1, [1, 0], 0), (2, [1, 0.1], 5), (None, [1, 0], 0)]
    result_df = near_duplicate_vectors(
        spark.createDataFrame(make_embeddings_table(rows)), label=None
    )
    assert set(map(tuple, result_df.collect())) == {
        (1, 1, 1, True),
        (2, 1, 1, False),
        (None, 0, None, True),
    }


def test_id_with_multiple_vectors_uses_same_vector_for_hashing_and_comparison(spark):
    basis_vectors = np.eye(8).tolist()
    rows = [(i // 2, vector, 0) for i, vector in enumerate(basis_vectors)]
    rows += [
        (10 + i, [value + 0.01 for value in vector], 0)
        for i, vector in enumerate(basis_vectors)
    ]
    result_rows = near_duplicate_vectors(
        spark.createDataFrame(make_embeddings_table(rows))
    ).collect()
    assert [row.n_links for row in result_rows if row.vec_id < 10] == [1] * 4
    assert sorted(row.component_id for row in result_rows if not row.kept) == [
        0,
        1,
        2,
        3,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows_of(
            near_duplicate_vectors(spark.createDataFrame(make_embeddings_table([])))
        )
        == []
    )


def test_query_matches_reference_sql(spark, corpus_dir, corpus):
    expected = corpus.sql(queries_sql.EMBEDDING_DUPLICATES).to_arrow_table()
    assert_same_rows(queries.embedding_duplicates(spark, corpus_dir), expected)
