"""Hilbert curve sharding: curve indexing, shard balance and data skipping."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from lumatile.llm import queries, sharding
from lumatile.llm.sharding import (
    hilbert_shards,
    shard_bounds,
    with_curve_index,
    write_shards,
)
from tests.llm import samples
from tests.support.compare import get_executed_plan, rows_of


def assert_shards_balanced_and_contiguous(rows: list, n_shards: int):
    sizes = Counter(row.shard for row in rows)
    counts = [sizes[shard] for shard in range(n_shards)]
    assert max(counts) - min(counts) <= 1
    assignments = sorted((row.shard, row.slot) for row in rows)
    assert assignments == [
        (shard, slot) for shard, n in enumerate(counts) for slot in range(n)
    ]


@pytest.mark.parametrize(("n", "bits"), [(1, 4), (2, 5), (3, 3), (4, 3), (5, 2)])
def test_curve_visits_every_cell_in_unit_steps(spark, n, bits):
    axes = [f"c{axis}" for axis in range(n)]
    cell_exprs = [
        f"(id >> {bits * axis}) % {1 << bits} AS c{axis}" for axis in range(n)
    ]
    grid_df = spark.range(1 << n * bits).selectExpr(*cell_exprs)
    path = np.array(
        rows_of(with_curve_index(grid_df, axes, bits, "place"), "place", *axes)
    )
    assert path[:, 0].tolist() == list(range(1 << n * bits))
    assert (np.abs(np.diff(path[:, 1:], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_any_dimension_skips_most_shards(spark, output, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    input_df = spark.range(4096).selectExpr(
        "id AS doc_id",
        "exp(id % 64) AS size",
        "format_string('site%02d', id div 64) AS site",
    )
    sharded_df = hilbert_shards(input_df, ["size", "site"], 16)

    bounds_df = shard_bounds(sharded_df, ["size", "site"])
    assert bounds_df.where("exp(20) BETWEEN min_size AND max_size").count() == 4
    assert bounds_df.where("'site40' BETWEEN min_site AND max_site").count() == 4
    write_shards(sharded_df, output)
    assert rows_of(spark.read.parquet(output), *sharded_df.columns) == rows_of(
        sharded_df
    )


def test_balances_nulls_ties_and_skew_without_python_udfs(spark, settings, monkeypatch):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    plans = []
    original_checkpoint = sharding.checkpoint
    monkeypatch.setattr(
        sharding,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpoint(df),
    )
    input_df = spark.range(1003).selectExpr(
        "nullif(id div 2, 7) AS doc_id",
        "IF(id % 10 > 0, 'hot', nullif(string(id % 3), '0')) AS source",
        "IF(id % 50 = 0, double('nan'), 1) AS weight",
        "date(NULL) AS day",
    )
    sharded_df = hilbert_shards(
        samples.with_clashing_columns(input_df), ["source", "weight", "day"], 40
    )

    rows = sharded_df.orderBy("shard", "slot").collect()
    assert_shards_balanced_and_contiguous(rows, 40)
    sort_keys = [
        (row.curve_index, -1 if row.doc_id is None else row.doc_id) for row in rows
    ]
    assert len(sort_keys) == 1003 and sort_keys == sorted(sort_keys)
    assert (
        max(n for _, n in rows_of(sharded_df.groupBy(spark_partition_id()).count()))
        < 250
    )
    samples.assert_clashing_columns_survive(rows)
    assert not re.search(
        "Python|Arrow|SinglePartition", "".join(plans) + get_executed_plan(sharded_df)
    )


def reference_hilbert_index(x: int, y: int, side: int) -> int:
    """Compute the 2D Hilbert index recursively: quadrant offset plus the reoriented local index."""
    if side == 1:
        return 0
    half = side // 2
    quadrant = 3 * (x >= half) ^ (y >= half)
    x = x % half
    y = y % half
    reoriented = {0: (y, x), 3: (half - 1 - y, half - 1 - x)}.get(quadrant, (x, y))
    return quadrant * half * half + reference_hilbert_index(*reoriented, half)


def test_shards_match_reference_implementation(spark):
    rows = [(n, n * n % 37 or None, f"site{n * 7 % 11 % 8}") for n in range(200)]

    def quantize(row: tuple, axis: int) -> int:
        if row[axis] is None:
            return 0
        values = sorted(other[axis] for other in rows if other[axis] is not None)
        midrank = (bisect_left(values, row[axis]) + bisect_right(values, row[axis])) / 2
        return int(midrank / len(values) * 8)

    sorted_rows = sorted(
        rows,
        key=lambda row: (
            reference_hilbert_index(quantize(row, 1), quantize(row, 2), 8),
            row[0],
        ),
    )
    shards = [rank * 7 // len(rows) for rank in range(len(rows))]
    slots = [rank - shards.index(shard) for rank, shard in enumerate(shards)]

    input_df = spark.createDataFrame(rows, "doc_id long, size int, site string")
    sharded_df = hilbert_shards(
        input_df.withColumn("shard", lit("old")), ["size", "site"], 7, bits=3
    )
    expected = sorted(zip((row[0] for row in sorted_rows), shards, slots))
    assert rows_of(sharded_df, "doc_id", "shard", "slot") == expected


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    rows = hilbert_shards(spark.range(n_rows).toDF("doc_id"), ["doc_id"], 5).collect()
    assert len(rows) == n_rows
    assert_shards_balanced_and_contiguous(rows, 5)


def test_query_assigns_every_document_to_a_shard(spark, corpus_dir, corpus_texts):
    rows = queries.curve_shards(spark, corpus_dir).collect()
    assert_shards_balanced_and_contiguous(rows, 40)
    sizes = {doc_id: len(text.encode()) + 16 for doc_id, text in corpus_texts.items()}
    assert len(rows) == len(sizes) and {row.doc_id: row.size for row in rows} == sizes
    assert all(
        row.text_crc32 == crc32(corpus_texts[row.doc_id].encode()) for row in rows
    )
