"""Tests for mergeable aggregates and table functions, called from Python and SQL."""

from collections import Counter
from datetime import datetime
from functools import reduce

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lumatile.model import SUBJECT_KEYS, VOLUME_KEYS
from lumatile.operators import aggregates
from lumatile.operators.aggregates import (
    Aggregate,
    aggregate_groups,
    aggregate_images,
    compute_hot_key_splits,
    map_groups_with_summary,
)
from lumatile.operators.sql_functions import (
    Image,
    register_aggregate,
    register_table_function,
)
from lumatile.operators.tiles import cube_grid
from lumatile.operators.user_functions import flat_map_images
from lumatile.queries.custom import VOXEL_VARIANCE, Moments, bright_slices
from tests.support.compare import assert_same_rows, rows_of
from tests.support.phantoms import make_image_df, collect_images

RNG = np.random.default_rng(0)
# Subject 1 is a hot key, and its values have a large offset to test numerical stability.
SCANS = {1: 1e6 + RNG.normal(size=(40, 3, 4, 2)), 2: RNG.normal(size=(1, 2, 2, 2))}
VOLUMES = {
    (subject, vol): v for subject, scan in SCANS.items() for vol, v in enumerate(scan)
}

# Tracks the total row count and the maximum number of rows aggregated by one task.
PROBE_AGGREGATE = Aggregate(
    start=lambda: (0, 0),
    update=lambda state, row: (state[0] + 1, state[0] + 1),
    merge=lambda a, b: (a[0] + b[0], max(a[1], b[1])),
    finish=tuple,
    returns="n long, most_folded long",
)


@examples(deadline=None)
@given(st.permutations(range(12)), st.lists(st.integers(0, 12), max_size=5))
def test_merged_moments_are_independent_of_order_and_splits(order, split_points):
    scan = SCANS[1][:12]
    parts = np.split(scan[order], sorted(split_points))
    states = [
        VOXEL_VARIANCE.state_of(Image(None, None, None, v) for v in part)
        for part in parts
    ]
    n, mean, variance = reduce(Moments.merge, states).finish()
    assert n == 12
    np.testing.assert_allclose(mean, scan.mean(axis=0), rtol=1e-14)
    np.testing.assert_allclose(variance, (scan - 1e6).var(axis=0, ddof=1), atol=1e-9)


@pytest.mark.parametrize(("partitions", "fan_in", "side"), [(1, 512, 48), (13, 3, 2)])
def test_variance_maps_are_independent_of_partitioning(spark, partitions, fan_in, side):
    images_df = make_image_df(spark, VOLUMES).repartition(partitions)
    maps_df = aggregate_images(
        images_df, SUBJECT_KEYS, VOXEL_VARIANCE, cube_grid(side), fan_in
    )
    variances = collect_images(maps_df, "subject_id", plane="variance")
    np.testing.assert_allclose(
        variances[1,], (SCANS[1] - 1e6).var(axis=0, ddof=1), atol=1e-9
    )
    assert np.isnan(variances[2,]).all()


def test_hot_key_uses_map_side_combine_and_tree_merge(spark):
    def merge(a, b):
        return a[0] + b[0], max(a[1], b[1]), a[2] + 1, max(a[3], b[3], a[2] + 1)

    counting_aggregate = Aggregate(
        start=lambda: (0, 0, 0, 0),
        update=lambda state, row: (state[0] + 1, state[0] + 1, 0, 0),
        merge=merge,
        finish=lambda state: (state[0], state[1], state[3]),
        returns="n long, most_folded long, most_merged long",
    )
    df = spark.range(0, 64, 1, 16).withColumn("key", lit("hot"))
    assert rows_of(aggregate_groups(df, ["key"], counting_aggregate, fan_in=4)) == [
        ("hot", 64, 4, 4)
    ]


def test_partial_states_are_flushed_at_size_limit(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "COMBINE_BYTES", 5000)
    df = spark.range(0, 200, 1, 1).selectExpr("id % 20 AS key")
    assert rows_of(aggregate_groups(df, ["key"], PROBE_AGGREGATE)) == [
        (k, 10, 1) for k in range(20)
    ]


def test_grouping_keys_can_be_any_type_or_omitted(spark):
    timestamps = [datetime(2024, 1, 1, 0, 0, 0, microsecond) for microsecond in (1, 2)]
    keys = [
        (None, None, None),
        (float("nan"), [1, 2], timestamps[0]),
        (0.5, [1, 2], timestamps[0]),
    ]
    keys.append((0.5, [1, 2], timestamps[1]))
    df = spark.createDataFrame(keys * 3, "a double, b array<int>, c timestamp_ntz")
    assert [
        row.n for row in aggregate_groups(df, df.columns, PROBE_AGGREGATE).collect()
    ] == [3] * 4
    assert rows_of(aggregate_groups(df, [], PROBE_AGGREGATE, fan_in=4), "n") == [(12,)]
    assert aggregate_groups(df.limit(0), ["a"], PROBE_AGGREGATE).isEmpty()


def test_summary_is_replicated_once_per_group_split(spark):
    df = spark.range(103).selectExpr("id", "greatest(id - 100, 0) AS key")
    summaries_df = spark.sql(
        "VALUES (0L, 'hot'), (1L, 'single'), (7L, 'alone') AS t(key, name)"
    )
    splits, max_group_size = compute_hot_key_splits(
        df.groupBy("key").count(), fan_in=25
    )

    def count_rows(summary, rows):
        yield summary.name, len(list(rows))

    output_schema = "name string, n int"
    calls = rows_of(
        map_groups_with_summary(
            df, summaries_df, ["key"], count_rows, output_schema, splits, ["id"]
        )
    )
    assert max_group_size == 101 == sum(n for _, name, n in calls if name == "hot")
    assert Counter(name for _, name, _ in calls) == {"hot": 5, "single": 1, "alone": 1}


def test_sql_aggregate_runs_in_one_or_multiple_stages(spark):
    register_aggregate(spark, "spread", VOXEL_VARIANCE, "data array<double>")
    single_stage_query = (
        "SELECT subject_id, spread(data) AS result FROM {v} GROUP BY subject_id"
    )
    multi_stage_query = """
        WITH few AS (SELECT subject_id, vol div 3 AS lot, spread_state(data) AS state
                     FROM {v} GROUP BY subject_id, vol div 3
                     UNION ALL SELECT 1, 0, NULL),
             more AS (SELECT subject_id, spread_merge(state) AS state
                      FROM few GROUP BY subject_id, lot % 4)
        SELECT subject_id, spread_finish(spread_merge(state)) FROM more GROUP BY subject_id
    """
    for query in (single_stage_query, multi_stage_query):
        results = dict(spark.sql(query, v=make_image_df(spark, VOLUMES)).collect())
        expected = (SCANS[1] - 1e6).var(axis=0, ddof=1).ravel()
        np.testing.assert_allclose(results[1].variance, expected, atol=1e-9)
        assert (results[2].n_vols, results[2].variance) == (1, [None] * 8)


def test_sql_table_function_runs_per_image(spark):
    images_df = make_image_df(spark, VOLUMES)
    output_schema = "z int, slice_mean double, slice_max double"
    input_schema = "shape array<int>, data array<double>"
    register_table_function(
        spark, "bright_slices", bright_slices, input_schema, output_schema
    )
    query = "SELECT subject_id, vol, s.* FROM {v}, LATERAL bright_slices(shape, data) s"
    expected_df = flat_map_images(images_df, VOLUME_KEYS, bright_slices, output_schema)
    assert_same_rows(spark.sql(query, v=images_df), expected_df)


def test_table_function_accepts_and_returns_arrays_with_nulls(spark):
    def iter_image_rows(image):
        if image.data is not None:
            yield from ((row, row.sum()) for row in image.data.reshape(image.shape))

    input_schema = "shape array<int>, data array<float>"
    output_schema = "row array<double>, total double"
    register_table_function(
        spark, "image_rows", iter_image_rows, input_schema, output_schema
    )
    result_df = spark.sql(
        """SELECT r.* FROM VALUES (array(1F, 2F, NULL, 4F)), (NULL) AS t(data),
           LATERAL image_rows(array(2, 2), data) r"""
    )
    assert rows_of(result_df) == [(0, [1.0, 2.0], 3.0), (1, [None, 4.0], None)]
