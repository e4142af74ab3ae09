"""Scalability tests covering shuffles, broadcasts and table scans."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import array, count, lit, spark_partition_id

from lumatile.model import SMALL_PATCHES, WARP_KEYS
from lumatile.operators import staging
from lumatile.operators.groups import NUM_SALTS, WIDE_SHUFFLE_PARTITIONS, SaltedGroups
from lumatile.operators.mri import tissue
from lumatile.operators.mri.denoise import denoise
from lumatile.operators.sky import coadd, detection
from lumatile.operators.sky.exposures import get_latest_exposures, exposures_to_cells
from lumatile.operators.tiles import cube_grid, cut_tiles
from lumatile.plans import coadds, loading, sky
from lumatile.queries import (
    diffusion,
    diffusion_sql,
    exposures,
    exposures_sql,
    reshaping,
    stacking,
    stacking_sql,
)
from lumatile.session import get_shared_folder, tune_session, new_work_folder
from lumatile.sources import planes, store
from lumatile.sources.tables import read_table
from tests.support.compare import assert_same_rows, get_executed_plan, rows_of
from tests.support.phantoms import make_raw_df, make_image_df, collect_images
from tests.support.sessions import connect_duckdb


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_executed_plan(df)))


@pytest.mark.parametrize(
    "query", [reshaping.crop_center, reshaping.halo_tiles, exposures.warp_exposures]
)
def test_selecting_latest_uploads_does_not_shuffle_pixels(spark, odd_dir, query):
    assert count_shuffles(query(spark, odd_dir)) == 0


@pytest.mark.parametrize(
    "query",
    [stacking.pixel_statistics, stacking.coadd_masks, reshaping.merge_sparse_warps],
)
def test_stacking_uses_single_jvm_aggregation(spark, odd_dir, query):
    result = query(spark, odd_dir)
    assert count_shuffles(result) == 1
    assert not re.search(
        "Arrow|Python|Window|SortAggregate|collect_list", get_executed_plan(result)
    )


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is checkpointed or written to a table."""
    captured_plans = []

    def install_spy(cls: type, method_name: str, df_arg_index: int) -> None:
        original_method = getattr(cls, method_name)

        def spy(*args):
            captured_plans.append(get_executed_plan(args[df_arg_index]))
            return original_method(*args)

        monkeypatch.setattr(cls, method_name, spy)

    install_spy(type(spark.range(0)), "checkpoint", 0)
    install_spy(store.Table, "_writer", 1)
    return captured_plans


def test_weighted_coadd_scans_pixels_twice(spark, odd_dir, output, plans):
    pixels, headers = (
        read_table(spark, odd_dir, f"warp_{name}") for name in ("pixels", "headers")
    )
    coadds.build_weighted_coadd(pixels, headers, SMALL_PATCHES, output)
    scan_pattern = r"FileScan parquet \[[^\]]*variance"
    assert len(re.findall(scan_pattern, "".join(plans))) == 2
    assert (
        len(
            re.findall(
                scan_pattern, get_executed_plan(coadd.compute_visit_weights(pixels))
            )
        )
        == 1
    )


def test_sky_job_calibrates_once_and_shuffles_only_tiles(spark, odd_dir, plans):
    settings = sky.Settings()
    raw = get_latest_exposures(read_table(spark, odd_dir, "ccd_exposures"))
    calibrated = sky.build_calibrated_tiles(raw, settings).where("reason IS NULL")
    assert (
        count_shuffles(calibrated) == 0
        and get_executed_plan(calibrated).count("MapInArrow") == 1
    )

    coadd_tiles = sky.build_coadd_tiles(
        sky.build_mosaic_tiles(calibrated, settings), settings
    )
    detection.detect_footprints(coadd_tiles, settings.sky)
    (footprint_plan,) = (plan for plan in plans if "FlatMapGroupsInArrow" in plan)
    assert "Generate" not in footprint_plan
    assert re.search(r"hashpartitioning\([^)]*visit[^)]*row[^)]*col", footprint_plan)


def test_brain_only_denoising_skips_tiles_outside_mask(spark):
    values = np.random.default_rng(0).uniform(50, 99, (12, 12, 6))
    brain_mask = np.zeros(values.shape, bool)
    brain_mask[1:8, 2, 3] = True
    volumes = make_image_df(spark, {(1, vol): values for vol in range(7)})
    masks = cut_tiles(
        make_image_df(spark, {(1, 0): brain_mask}, "boolean").drop("vol"), cube_grid(6)
    )

    sparse = denoise(volumes, masks, brain_only=True)

    assert rows_of(sparse.where("vol = 6"), "origin") == [([0, 0, 0],), ([6, 0, 0],)]
    dense = collect_images(denoise(volumes, masks), "vol")[6,]
    np.testing.assert_array_equal(dense > 0, brain_mask)
    np.testing.assert_array_equal(
        dense, np.nan_to_num(collect_images(sparse, "vol")[6,])
    )


def test_loading_lines_and_planes_avoids_sorting(spark, odd_dir, output):
    line_keys = [(1, 1), (1, 8), (2, 7), (2, 1)]
    lines = [
        {"file_id": f, "line_no": n, "line": f"1,1,1,{f}{n}"} for f, n in line_keys
    ]
    samples = loading.load_stack_dumps(
        spark, make_raw_df(spark, "stack_lines", lines), output
    )
    assert "Sort" not in get_executed_plan(samples) and rows_of(samples) == [
        (1, 1, 1, 27.0)
    ]

    decoded = planes.decode_planes(read_table(spark, odd_dir, "plane_dumps"))
    strips = planes.assemble_exposure_tiles(decoded, strip_pixels=1)
    unsplit = planes.assemble_exposure_tiles(decoded, None)
    assert (
        "SortAggregate" not in get_executed_plan(strips)
        and strips.count() > unsplit.count()
    )
    assert_same_rows(
        *(
            exposures_to_cells(tiles.where("reason IS NULL"))
            for tiles in (strips, unsplit)
        )
    )
    assert_same_rows(
        *(tiles.where("reason IS NOT NULL") for tiles in (strips, unsplit))
    )


@pytest.mark.parametrize("max_named", [0, 100])
def test_batch_keys_are_pushed_down_to_scan(
    spark, odd_dir, settings, monkeypatch, max_named
):
    settings("spark.sql.maxMetadataStringLength", 2000)
    monkeypatch.setattr(store, "MAX_NAMED_PARTS", max_named)
    batch_keys = spark.createDataFrame([(3, 41, 42)], "visit long, px int, py int")
    plan = get_executed_plan(
        store.prefilter_by_keys(
            read_table(spark, odd_dir, "warp_pixels"), batch_keys, WARP_KEYS
        )
    )
    assert all(f"({key})" in plan for key in ("visit,3", "px,41", "py,42"))


def test_stitching_pushes_down_filters_and_prunes_columns(spark, odd_dir, settings):
    settings("spark.sql.maxMetadataStringLength", 2000)
    plan = get_executed_plan(reshaping.stitch_patches(spark, odd_dir))
    assert "LessThanOrEqual(px,4899)" in plan
    assert "variance" not in plan


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (diffusion.apply_brain_mask, diffusion_sql.APPLY_BRAIN_MASK),
        (stacking.deblend_sources, stacking_sql.DEBLEND_SOURCES),
        (stacking.source_light_curves, stacking_sql.SOURCE_LIGHT_CURVES),
        (stacking.converged_coadd, stacking_sql.CONVERGED_COADD),
        (exposures.reuse_patch_list, exposures_sql.REUSE_PATCH_LIST),
        (exposures.sensor_coadd_psf, exposures_sql.SENSOR_COADD_PSF),
    ],
    ids=[
        "masking",
        "deblending",
        "light curves",
        "clipping",
        "patch lists",
        "sensor blurs",
    ],
)
def test_results_match_reference_sql_with_broadcast_disabled(
    spark, odd_dir, settings, monkeypatch, query, sql
):
    monkeypatch.setattr(staging, "HOT_KEY_ROWS", 3)
    settings(staging.BROADCAST_BYTES_CONF_KEY, 0)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    result = query(spark, odd_dir)
    assert "Broadcast" not in get_executed_plan(result)
    assert_same_rows(result, connect_duckdb(odd_dir).sql(sql).to_arrow_table())


def test_only_tables_known_to_be_small_are_broadcast(spark):
    def is_broadcast(right_df):
        return "BroadcastHashJoin" in get_executed_plan(
            spark.range(9).join(right_df, "id")
        )

    scalar_df = spark.range(3)
    array_df = spark.range(3).withColumn("data", array("id"))
    assert is_broadcast(staging.stage(scalar_df).side())
    assert not is_broadcast(staging.broadcast_if_small(scalar_df, 10**9))
    assert not is_broadcast(staging.stage(array_df).side())
    assert is_broadcast(staging.broadcast_if_small(array_df, 3, max_entries=1))


def test_salted_join_distributes_hot_key_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(-800, 800).withColumn("k", lit(1))
    lookup_df = spark.createDataFrame([(1, "x")], "k int, s string")
    joined = staging.salted_join(skewed_df, lookup_df, ["k"], "id")
    partition_sizes = [
        n for _, n in rows_of(joined.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 1600 and max(partition_sizes) <= 600


def test_only_hot_keys_are_salted_when_lookup_is_too_large_to_broadcast(
    spark, settings, monkeypatch
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings(staging.BROADCAST_BYTES_CONF_KEY, 1000)
    monkeypatch.setattr(staging, "HOT_KEY_ROWS", 20)
    skewed_df = spark.range(1600).selectExpr("id", "if(id < 100, id, 0) AS k")
    staged_lookup = staging.stage(skewed_df.groupBy("k").agg(count("*").alias("load")))
    joined = staging.skew_aware_join(skewed_df, staged_lookup, ["k"], ["id"])
    partition_sizes = [
        n for _, n in rows_of(joined.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 1600 and max(partition_sizes) <= 500


def test_salted_group_partition_count_scales_with_group_size(
    spark, settings, monkeypatch
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.shuffle.partitions", WIDE_SHUFFLE_PARTITIONS + 1)
    monkeypatch.setattr(staging, "HOT_KEY_ROWS", 10)
    skewed_df = spark.range(0, 6500, 1, 2).selectExpr("id", "if(id < 100, id, 0) AS k")
    joined = SaltedGroups(skewed_df, ["k"], ["id"]).with_totals(n=count("*"))
    actual = rows_of(joined.select("id", "n", spark_partition_id()))
    assert [row[:2] for row in actual] == [
        (i, 1 if 0 < i < 100 else 6401) for i in range(6500)
    ]
    assert len({partition_id for _, n, partition_id in actual if n > 1}) > 3 * NUM_SALTS


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir", "") in get_shared_folder(spark)
    assert new_work_folder(spark, "a").startswith(get_shared_folder(spark))
    assert new_work_folder(spark, "a") != new_work_folder(spark, "a")


def test_tune_session_preserves_user_settings(spark, settings):
    settings("spark.sql.files.openCostInBytes", "9m")
    assert tune_session(spark).conf.get("spark.sql.files.openCostInBytes") == "9m"


@pytest.mark.parametrize("max_named", [0, 100])
def test_lookup_pushes_down_small_key_sets(spark, output, monkeypatch, max_named):
    monkeypatch.setattr(store, "MAX_NAMED_PARTS", max_named)
    table = store.Table(spark, output, store.bucketed_by("id"))
    assert table.save(spark.range(1000)).columns == ["id"]
    result = table.load("id bigint", near=spark.range(7, 8))
    assert ("EqualTo(id,7)" in get_executed_plan(result)) == (max_named > 0)
    assert rows_of(result) == [(7,)]


def test_tissue_clustering_never_sorts_voxels(spark, monkeypatch):
    captured_plans = []
    original_collect = type(spark.range(0)).collect

    def spy_collect(df):
        captured_plans.append(get_executed_plan(df))
        return original_collect(df)

    monkeypatch.setattr(type(spark.range(0)), "collect", spy_collect)
    voxels = spark.range(90).selectExpr(
        "id % 3 / 3 + id / 9000 AS fa", "(1 + id % 3) / 1000 AS md"
    )
    clustered = tissue.cluster_tissues(voxels)
    assert captured_plans and "Sort" not in "".join(captured_plans)
    assert rows_of(clustered.groupBy("cluster_no").count()) == [
        (0, 30),
        (1, 30),
        (2, 30),
    ]
