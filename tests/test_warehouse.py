"""Tests for named warehouse tables and the Spark SQL diffusion study that runs on them."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException

from lumatile.model import SUBJECT_KEYS
from lumatile.operators.mri.masking import brain_masks
from lumatile.operators.tiles import cube_grid, cut_tiles
from lumatile.plans import sql_study
from lumatile.sources.warehouse import Warehouse
from tests.support import phantoms
from tests.support.compare import get_executed_plan, get_file_mtimes, rows_of
from tests.support.mri_model import non_local_means


def test_bucketed_masks_and_tiles_join_without_shuffle(spark, output, settings):
    scan = phantoms.make_head_scan((8, 8, 4))
    volumes = phantoms.make_image_df(
        spark, {(s, v): scan[..., v] for s in (1, 2) for v in (0, 1, 5)}
    )
    warehouse = Warehouse(spark, output, buckets=4)
    bucket_keys = [*SUBJECT_KEYS, "origin"]
    warehouse.store(cut_tiles(volumes, cube_grid(4)), "tiles", bucket_keys)
    warehouse.store(brain_masks(volumes, radius=1, side=4), "tile_masks", bucket_keys)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)

    joined_df = spark.sql(
        "SELECT * FROM tiles JOIN tile_masks USING (subject_id, origin)"
    )

    assert joined_df.count() == 2 * 3 * 4
    assert "Join" in get_executed_plan(
        joined_df
    ) and "Exchange" not in get_executed_plan(joined_df)


def test_store_replaces_table_without_deleting_old_files(spark, tmp_path):
    location = str(tmp_path / "it's 100% odd")
    warehouse = Warehouse(spark, location, buckets=2)
    original_df = warehouse.store(spark.range(4), "numbers", ["id"])
    mtimes_before = get_file_mtimes(location)

    warehouse.store(
        spark.sql("SELECT id, -id AS `a b` FROM numbers WHERE id > 2"), "numbers"
    )

    assert rows_of(spark.sql("SELECT * FROM numbers")) == [(3, -3)]
    assert (
        original_df.count() == 4
        and mtimes_before.items() <= get_file_mtimes(location).items()
    )


def test_failed_write_preserves_previous_version_for_later_sessions(spark, output):
    warehouse = Warehouse(spark, output, buckets=2)
    warehouse.store(spark.range(3), "kept", ["id"])
    warehouse.store(spark.range(0), "nothing", ["id"])
    for name in ("kept", "never_whole"):
        with pytest.raises(PySparkException):
            warehouse.store(spark.range(3).selectExpr("1 div (id - 1) AS id"), name)
    for name in ("kept", "nothing"):
        spark.sql(f"DROP TABLE {name}")

    assert Warehouse(spark, output).attach() == ["kept", "nothing"]
    assert rows_of(spark.sql("FROM kept UNION ALL FROM nothing")) == [(0,), (1,), (2,)]
    with pytest.raises(KeyError):
        warehouse.load("never_whole")


def test_store_rejects_invalid_names_and_unowned_tables_or_directories(spark, output):
    warehouse = Warehouse(spark, output)
    df = spark.range(1)
    df.write.saveAsTable("someone_elses")
    Path(output, "taken").mkdir(parents=True)
    Path(output, "taken", "notes.txt").write_text("precious")
    for name in ("someone_elses", "../outside", "Mixed Case"):
        with pytest.raises(ValueError):
            warehouse.store(df, name)
    with pytest.raises(FileExistsError):
        warehouse.store(df, "taken")
    assert spark.table("someone_elses").count() == 1


def test_long_scan_joins_mask_across_multiple_buckets(spark, output):
    scan = phantoms.make_head_scan((6, 6, 6))
    repeats = 12
    uploads = [
        phantoms.make_volume_upload(v, 7, v, scan[..., v % 9])
        for v in range(9 * repeats)
    ]
    file_contents = phantoms.format_gradient_files(
        [*phantoms.BVALS] * repeats, [*phantoms.BVECS] * repeats
    )
    files = phantoms.make_raw_df(
        spark, "gradient_files", phantoms.gradient_files(7, file_contents)
    )
    uploads = phantoms.make_raw_df(
        spark, "dwi_volumes", [*uploads, uploads[0] | {"subject_id": 8}]
    )

    sql_study.store_study(Warehouse(spark, output), uploads, files)

    joined_df = spark.sql("""SELECT /*+ MERGE(study_masks) */ spark_partition_id()
           FROM study_volumes JOIN study_masks USING (subject_id, lot)""")
    partition_ids = rows_of(joined_df)
    assert len(partition_ids) == 9 * repeats and len(set(partition_ids)) > 1
    assert "Exchange" not in get_executed_plan(joined_df)
    assert rows_of(spark.table("study_rejected_subjects")) == [(8, "no_gradient_files")]


@pytest.mark.parametrize(("depth", "n_pieces"), [(9, 8), (10**5, 4 * 3 * 3)])
def test_sql_query_splits_volume_into_numbered_denoised_blocks(spark, depth, n_pieces):
    volume = phantoms.make_head_scan((8, 5, 4))[..., 0].astype(float)
    sql_study.register_study_functions(spark)
    query = """SELECT subject_id, extent, piece.*
              FROM (SELECT *, transform(data, v -> v > 700) AS inside FROM {volumes}),
                   LATERAL denoised_blocks(shape, data, inside, 2, :depth) AS piece"""
    volumes = phantoms.make_image_df(spark, {(1, 0): volume}, "float")

    result_df = spark.sql(query, {"depth": depth}, volumes=volumes)

    expected = np.where(volume > 700, non_local_means(volume, volume > 700), np.nan)
    (reassembled,) = phantoms.collect_images(
        result_df.where("data IS NOT NULL")
    ).values()
    np.testing.assert_allclose(reassembled, expected)
    piece_numbers, origins, block_ids = zip(
        *rows_of(result_df, "piece_no", "origin", "block_id")
    )
    assert piece_numbers == tuple(range(n_pieces))
    assert block_ids == tuple((np.array(origins) >= (4, 2, 2)) @ (4, 2, 1))
