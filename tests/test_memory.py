"""Test that Python worker memory usage does not grow with partition size."""

import sys
from collections import namedtuple

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, arrow_udf, size

from lumatile.operators import aggregates, sql_functions, tiles
from lumatile.operators.arrow import (
    ARROW_BATCH_LIMITS,
    map_rows,
    pack_and_checkpoint,
    write_batches,
)
from lumatile.operators.sky import coadd, sky_matching

SMALL_BATCH_BYTES = 3 << 20
GEOMETRY = {"extent": (2, 2), "origin": (0, 0), "shape": (2, 2)}


@pytest.fixture
def images(spark, settings):
    """Return 16 MB of images in a single partition, with the Arrow batch byte limit unset."""
    settings(conf_key := "spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    spark.conf.unset(conf_key)
    return spark.range(0, 1000, 1, 1).selectExpr(
        "array_repeat(float(id), 4096) AS data"
    )


def test_table_function_bounds_python_allocations(spark, images):
    def count_objects(image):
        yield (sys.getallocatedblocks(),)

    input_schema = "data array<float>"
    sql_functions.register_table_function(
        spark, "count_objects", count_objects, input_schema, "n long"
    )
    sql = "SELECT count(*), max(n) FROM {images}, LATERAL count_objects(data)"
    n_images, max_blocks = spark.sql(sql, images=images).first()
    assert n_images == 1000 and max_blocks < 3_000_000


@pytest.fixture
def rows_held(spark, monkeypatch):
    """Return a function that counts the rows an operator consumes before its first output.

    The input consists of 5000 single-row groups.
    """

    def count_buffered_rows(module, operator, schema: str, **values) -> int:
        kernels = []
        original_map_partitions = module.map_partitions

        def spy_map_partitions(df, kernel, output_schema):
            kernels.append(kernel)
            return original_map_partitions(df, kernel, output_schema)

        monkeypatch.setattr(module, "map_partitions", spy_map_partitions)
        operator(
            spark.createDataFrame(
                [], f"k int, extent array<int>, {tiles.BOX_SCHEMA}, {schema}"
            )
        )
        row_cls = namedtuple("Row", ["k", *GEOMETRY, *values, "state_key"])
        keys = iter(range(5000))
        monkeypatch.setattr(
            TaskContext, "get", lambda: namedtuple("Task", "partitionId")(int)
        )
        next(
            kernels[0](row_cls(k, **GEOMETRY, **values, state_key=str(k)) for k in keys)
        )
        return next(keys, 5000)

    return count_buffered_rows


def test_stack_tiles_does_not_buffer_entire_partition(rows_held):
    schema = f"weight double, scale double, {coadd.PLANE_SCHEMA}"
    tile = dict(
        weight=1.0,
        scale=1.0,
        image=np.ones(4),
        variance=np.ones(4),
        mask=np.zeros(4, int),
    )
    assert (
        rows_held(coadd, lambda df: coadd.stack_tiles(df, ["k"]), schema, **tile) < 500
    )


def test_table_operator_receives_small_batches(spark, images):
    sql_functions.register_table_operator(
        spark, "batch_bytes", lambda image: [(image.data.base.nbytes,)], "n long"
    )
    sql = "SELECT count(*), max(n) FROM batch_bytes(TABLE(SELECT data FROM {images}))"
    n_images, max_batch_bytes = spark.sql(sql, images=images).first()
    assert n_images == 1000 and max_batch_bytes < SMALL_BATCH_BYTES


def test_aggregate_groups_does_not_buffer_entire_partition(rows_held):
    agg_funcs = float, lambda acc, row: acc + row.data, np.add, lambda acc: (acc,)
    sum_aggregate = aggregates.Aggregate(*agg_funcs, "total array<double>")

    def sum_by_key(df):
        return aggregates.aggregate_groups(df, ["k"], sum_aggregate, most_rows=1)

    assert (
        rows_held(aggregates, sum_by_key, "data array<double>", data=np.ones(8192))
        < 500
    )


def test_sql_image_functions_receive_small_batches(spark, images):
    def get_batch_bytes(data: pa.Array) -> pa.Array:
        return pa.array([data.nbytes] * len(data))

    sql_functions.register_functions(spark)
    batch_sizes = images.select(arrow_udf(get_batch_bytes, "long")("data").alias("n"))
    assert batch_sizes.agg(F.max("n")).first()[0] < SMALL_BATCH_BYTES


def test_mean_tiles_does_not_buffer_entire_partition(rows_held):
    def compute_means(df):
        return tiles.mean_tiles(df, ["k"], tiles.cube_grid(2))

    assert rows_held(tiles, compute_means, "data array<double>", data=np.ones(4)) < 500


def test_kernel_reads_and_writes_small_batches(images):
    batch_sizes = map_rows(images, lambda image: [(image.data.base.nbytes,)], "n long")
    assert batch_sizes.agg(F.max("n")).first()[0] < SMALL_BATCH_BYTES
    batches = write_batches(
        [(np.ones(2048),)] * 1000, pa.schema({"data": pa.list_(pa.float64())})
    )
    assert max(batch.nbytes for batch in batches) < SMALL_BATCH_BYTES


def test_sky_matching_state_is_serialized_without_code():
    state = sky_matching._make_pixel_sum_aggregate(400).start()
    assert len(cloudpickle.dumps(state)) < sum(plane.nbytes for plane in state) + 500


def test_pack_and_checkpoint_preserves_arrow_batch_limits(spark, images):
    batch_sizes = map_rows(
        images, lambda image: [(0, image.data.base.nbytes)], "k int, n long"
    )
    original_limits = [spark.conf.get(key, None) for key in ARROW_BATCH_LIMITS]
    assert (
        pack_and_checkpoint(
            spark.range(0, 50_000, 1, 1).selectExpr("0 k", "id"), ["k"]
        ).count()
        == 1
    )
    assert [spark.conf.get(key, None) for key in ARROW_BATCH_LIMITS] == original_limits
    assert (
        pack_and_checkpoint(batch_sizes, ["k"]).agg(F.max(array_max("n"))).first()[0]
        < SMALL_BATCH_BYTES
    )


def test_direct_solver_bounds_matrix_block_size_for_deep_field(spark, monkeypatch):
    def spy_map_groups(*args):
        results.append(original_map_groups(*args))
        return results[-1]

    results = []
    original_map_groups = sky_matching.map_groups
    monkeypatch.setattr(sky_matching, "map_groups", spy_map_groups)
    # 1000 exposures of the same four pixels, each with a sky level equal to its node ID.
    nodes = spark.range(1000).selectExpr("id AS node", "0L AS root")
    equations = nodes.selectExpr("*", "4 * (node - 499.5D) AS excess", "0D AS drift")
    coverage = nodes.selectExpr(
        "*", "0 AS tile_x", "0 AS tile_y", "array(0, 4) AS runs"
    )
    offsets = sorted(sky_matching._solve_directly(equations, coverage).collect())
    np.testing.assert_allclose(offsets, [(n, n) for n in range(1000)], atol=1e-6)
    assert 8 * results[0].agg(F.max(size("block"))).first()[0] < SMALL_BATCH_BYTES
