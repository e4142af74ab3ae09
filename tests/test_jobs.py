"""End-to-end tests of job results, outputs and restarts on synthetic data with known ground truth."""

import gzip
from collections import ChainMap
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from lumatile.cli import JOBS, main
from lumatile.model import NO_DATA, SMALL_PATCHES
from lumatile.operators.mri import tensors, tissue
from lumatile.operators.mri.denoise import NonLocalMeans
from lumatile.operators.mri.gradients import b0_volumes, build_gradient_table
from lumatile.operators.mri.masking import brain_masks
from lumatile.operators.mri.volumes import load_valid_volumes
from lumatile.plans import sky
from lumatile.plans.diffusion_files import build_maps_from_files
from lumatile.plans.tissue import extract_tissue_features, train_tissue_classifier
from lumatile.queries.inputs import read_gradients, read_volumes
from lumatile.sources.tables import read_table
from tests.support.compare import assert_same_rows, rows_of
from tests.support.file_formats import (
    AFFINE,
    decode_fits,
    decode_nifti,
    exposure_file,
    encode_nifti,
    write_files,
)
from tests.support.mri_model import Scan
from tests.support.phantoms import (
    BVALS,
    BVECS,
    make_exposure_upload,
    make_raw_df,
    gradient_files,
    format_gradient_files,
    make_head_scan,
    collect_images,
    make_star_field,
    make_volume_upload,
    make_wcs,
)

# Grid positions of the injected stars. The second lies on a patch corner and in a sensor overlap.
STARS = [(49009.3, 49010.6), (49020.0, 49020.0), (49033.7, 49029.2)]


def make_scan_inputs(spark, scan: np.ndarray):
    uploads = [
        make_volume_upload(vol, 1, vol, scan[..., vol]) for vol in range(scan.shape[-1])
    ]
    files_df = make_raw_df(
        spark, "gradient_files", gradient_files(1, format_gradient_files())
    )
    return load_valid_volumes(
        make_raw_df(spark, "dwi_volumes", uploads)
    ), build_gradient_table(files_df)


def make_star_uploads() -> list[dict]:
    uploads = []
    for visit, ccd in [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)]:
        left, top = 48985 + 14 * ccd + 0.3 * visit, 48999 + 0.4 * visit
        image = make_star_field(
            (40, 30), [((x - left) / 0.97, (y - top) / 0.97, 400) for x, y in STARS]
        )
        wcs = make_wcs(left, top)
        uploads.append(
            make_exposure_upload(10 * visit + ccd, visit, ccd, image, wcs=wcs)
        )
    return [*uploads, make_exposure_upload(1, 1, 3, np.zeros((2, 2)), flux_mag0=0.0)]


def test_tensor_fit_recovers_ground_truth(spark):
    scans = tensors.attach_design_rows(
        *make_scan_inputs(spark, make_head_scan((4, 2, 2), noise=0))
    )
    eigen_df = tensors.decompose_tensors(tensors.fit_tensors(scans), vectors=3)
    for voxel in tensors.with_diffusion_metrics(
        tensors.voxels(eigen_df, eigen_df.columns[-12:])
    ).collect():
        expected = (0.799022, 0.766667e-3) if voxel.x < 2 else (0, 0.8e-3)
        assert (voxel.fa, 1000 * voxel.md) == pytest.approx(
            (expected[0], 1000 * expected[1]), abs=1e-5
        )
        vectors = np.reshape(
            [voxel[name] for name in tensors.EIGENVECTOR_COLUMNS], (3, 3)
        )
        np.testing.assert_allclose(vectors @ vectors.T, np.eye(3), atol=1e-12)
        assert voxel.x >= 2 or vectors[0] == pytest.approx([1, 0, 0], abs=1e-5)


def test_tensor_fit_matches_reference_with_small_blocks_and_extreme_weights(
    spark, monkeypatch
):
    monkeypatch.setattr("lumatile.operators.tiles.GROUP_VALUES", 9 * 27)
    values = (10 ** np.random.default_rng(0).uniform(-1, 5.5, (7, 4, 2, 9))).astype(
        "f4"
    )
    volumes, gradients_df = make_scan_inputs(spark, values)
    tensors_df = tensors.fit_tensors(tensors.attach_design_rows(volumes, gradients_df))

    scan = Scan(values.astype(float), BVALS, np.array(rows_of(gradients_df))[:, 3:6])
    expected = [
        (1, *voxel, True, *scan.fit(scan.values[voxel]))
        for voxel in np.ndindex(7, 4, 2)
    ]
    assert_same_rows(tensors.voxels(tensors_df, tensors.COEFFICIENT_COLUMNS), expected)


def test_brain_mask_is_independent_of_tile_size(spark):
    scan = make_head_scan((16, 13, 11))
    mask = collect_images(
        brain_masks(b0_volumes(*make_scan_inputs(spark, scan)).load(), side=5)
    )[()]
    assert 0 < mask.mean() < 1
    np.testing.assert_array_equal(mask, Scan(scan.astype(float), BVALS, BVECS).mask)


def test_maps_are_written_and_restart_reuses_only_intact_files(spark, tmp_path, output):
    files = {}
    for subject in (1, 2, 3):
        scan = make_head_scan((12, 11, 2), seed=subject)
        scan[0, 0, 0, 0] = np.nan
        files[f"dmri/{subject}/data.nii.gz"] = gzip.compress(encode_nifti(scan))
        files |= {
            f"dmri/{subject}/{name}": text
            for name, text in format_gradient_files().items()
        }
    input_dir = write_files(tmp_path / "in", files | {"dmri/0/bvals": "0"})

    first_result = build_maps_from_files(
        spark, input_dir, output, n_subjects=3
    ).toArrow()

    assert set(first_result["subject_id"].to_pylist()) == {1, 2}
    assert rows_of(spark.read.parquet(f"{output}/rejected_subjects")) == [
        (0, "no_scan")
    ]
    rows = first_result.to_pandas().query("subject_id == 2")
    for name, column in {"mask": "inside", "fa": "fa", "md": "md"}.items():
        header, values = decode_nifti(
            ".nii.gz", Path(output, f"dmri/2/{name}.nii.gz").read_bytes()
        )
        assert (header["rank"], header["affine"]) == (3, AFFINE)
        np.testing.assert_array_equal(values[rows.x, rows.y, rows.z, 0], rows[column])

    intact_paths = [
        Path(output, "dmri", name) for name in ("1/mask.nii.gz", "2/denoised.nii.gz")
    ]
    truncated_paths = [
        Path(output, "dmri", name) for name in ("2/mask.nii.gz", "1/denoised.nii.gz")
    ]
    mtimes = [p.stat().st_mtime_ns for p in intact_paths]
    contents = [p.read_bytes() for p in truncated_paths]
    for path in truncated_paths:
        path.write_bytes(path.read_bytes()[:-20])

    assert_same_rows(
        build_maps_from_files(spark, input_dir, output, n_subjects=3), first_result, 0
    )
    assert [path.stat().st_mtime_ns for path in intact_paths] == mtimes
    assert [path.read_bytes() for path in truncated_paths] == contents


def test_restart_with_changed_scan_or_method_matches_fresh_run(spark, tmp_path, output):
    def run_job(seed: int, search_radius: int, output_dir: str):
        files = {
            f"dmri/1/{name}": text for name, text in format_gradient_files().items()
        }
        files["dmri/1/data.nii.gz"] = gzip.compress(
            encode_nifti(make_head_scan((12, 11, 2), seed=seed))
        )
        method = NonLocalMeans(search_radius=search_radius)
        input_dir = write_files(tmp_path / "in", files)
        return build_maps_from_files(
            spark, input_dir, output_dir, method=method
        ).toArrow()

    run_job(0, 2, output)
    run_job(1, 2, output)
    assert_same_rows(run_job(1, 1, output), run_job(1, 1, f"{output}-fresh"), 0)


def test_holdout_labels_do_not_leak_into_saved_classifier(spark, odd_dir, output):
    inputs = read_volumes(spark, odd_dir), read_gradients(spark, odd_dir)
    labels_df = read_table(spark, odd_dir, "tissue_labels")
    corrupt_holdout_expr = "if((0L + x + y + z) % 5 = 0, 'csf', tissue) AS tissue"
    corrupted_labels_df = labels_df.selectExpr(*tissue.VOXEL_KEYS, corrupt_holdout_expr)
    corrupted_run_df = train_tissue_classifier(
        *inputs, corrupted_labels_df.repartition(3), f"{output}-spoiled"
    )
    train_tissue_classifier(*inputs, labels_df, output)

    model = PipelineModel.load(f"{output}/model")
    baseline_df = tissue.classify_tissues(extract_tissue_features(*inputs), model)

    columns = [*tissue.VOXEL_KEYS, "predicted"]
    assert set(rows_of(corrupted_run_df, *columns)) <= set(
        rows_of(baseline_df, *columns)
    )
    assert (
        spark.read.parquet(f"{output}/accuracy").where("truth IS NULL").first().accuracy
        > 0.9
    )


@pytest.mark.parametrize(("truths", "expected"), [([], "white"), (["gray"], "gray")])
def test_classifier_handles_zero_or_one_training_label(spark, truths, expected):
    feature_exprs = ["0.5D AS fa", "1e-3D AS md", "0D AS radius", "0.3D AS scan_fa"]
    train_df = spark.createDataFrame(zip(truths), "truth string").selectExpr(
        "*", *feature_exprs
    )
    predictions_df = tissue.classify_tissues(
        spark.range(1).selectExpr(*feature_exprs), tissue.train_classifier(train_df)
    )
    assert predictions_df.first().predicted == expected


@pytest.mark.parametrize(
    ("points", "n_clusters"),
    [
        ([], 0),
        ([(0.1, 1e-3)] * 3, 1),
        ([(0.1, 1e-3), (0.1 + 1e-9, 1e-3), (0.1, 5.0)], 3),
    ],
)
def test_clusters_are_empty_only_with_too_few_distinct_points(
    spark, points, n_clusters
):
    clustered_df = tissue.cluster_tissues(
        spark.createDataFrame(points, "fa double, md double")
    )
    assert rows_of(clustered_df.select("cluster_no").distinct()) == [
        (i,) for i in range(n_clusters)
    ]


@pytest.mark.parametrize(
    "settings_used",
    [
        sky.Settings(),
        sky.Settings(SMALL_PATCHES, psf_target=1.3, kernel="lanczos", tile_side=16),
    ],
    ids=["full patches", "matched and tiled"],
)
def test_each_injected_star_is_detected_exactly_once(spark, output, settings_used):
    uploads_df = make_raw_df(spark, "ccd_exposures", make_star_uploads())
    sources_df = sky.build_catalog_from_tables(
        uploads_df, output, settings_used, n_visits=2
    )

    np.testing.assert_allclose(rows_of(sources_df, "cx", "cy"), STARS, atol=0.05)
    assert set(rows_of(spark.read.parquet(f"{output}/patch_list"), "visit")) == {
        (1,),
        (2,),
    }
    rejected_df = spark.read.parquet(f"{output}/calibrated/outcome=rejected")
    assert rows_of(rejected_df, "visit", "ccd", "reason") == [(1, 3, "bad_zero_point")]


def test_sky_job_writes_every_stage_as_fits(spark, tmp_path, output):
    files = dict(ChainMap(*map(exposure_file, make_star_uploads())))
    input_dir = write_files(tmp_path / "in", files)

    main(
        [
            "sky-from-files",
            input_dir,
            output,
            "--patch-size",
            "20",
            "--border",
            "1",
            "--visits",
            "2",
        ]
    )

    def read_header_and_planes(path):
        primary, extensions = decode_fits(Path(output, path).read_bytes())
        values = [extensions[name][1] for name in ("IMAGE", "VARIANCE", "MASK")]
        return primary | extensions["IMAGE"][0], *values

    assert len(list(Path(output, "calibrated").rglob("*.fits"))) == 4
    header, image, _, _ = read_header_and_planes(
        "calibrated/sky/0000002/instcal0000002.1.fits"
    )
    assert abs(np.median(image)) < 1 and header["PSFSIGMA"] == pytest.approx(
        1.1, abs=0.05
    )

    for path in (
        "warps/sky/0000001/instcal0000001.2452_2451.fits",
        "coadds/2452_2451.fits",
    ):
        header, image, variance, mask = read_header_and_planes(path)
        is_missing = np.isnan(image)
        assert image.shape == (22, 22) and 0 < is_missing.mean() < 1
        assert (np.isposinf(variance) == is_missing).all() and (
            (mask == NO_DATA) == is_missing
        ).all()
        assert (header["CTYPE1"], header["CRPIX1"], header["CRPIX2"]) == (
            "RA---STG",
            -38,
            -18,
        )
    assert np.nanargmax(read_header_and_planes("coadds/2451_2451.fits")[1][:5, :5]) == 6

    inputs_df = spark.read.parquet(f"{output}/coadd_inputs").where(
        "px = 2451 AND py = 2451"
    )
    assert rows_of(inputs_df.where("weight > 0"), "visit", "ccd") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]
    kernel_sums_df = (
        spark.read.parquet(f"{output}/coadd_psf").groupBy("px", "py").sum("kernel_v")
    )
    expected_sums = [1 for _ in Path(output, "coadds").iterdir()]
    assert [row[2] for row in kernel_sums_df.collect()] == pytest.approx(expected_sums)
    assert rows_of(spark.read.parquet(f"{output}/rejected_exposures")) == [
        (1, 3, "bad_zero_point")
    ]


def test_clipped_coadd_reports_each_iteration_and_overwrites_previous_output(
    spark, tmp_path, output
):
    for x in (1, 2):
        lines = [f"{x},1,{t},{v}" for t, v in enumerate([1e6, 1e3, *[1, 2] * 19], 1)]
        input_dir = write_files(tmp_path / "in", {"1.csv": "\n".join(lines)})
        main(["clipped-coadd-from-csv", input_dir, output])
    assert rows_of(spark.read.parquet(f"{output}/coadd")) == [(2, 1, 40, 38, 57.0)]
    assert rows_of(spark.read.parquet(f"{output}/clip_report")) == [
        (0, 40),
        (1, 39),
        (2, 38),
    ]


def test_tensor_job_rerun_with_fewer_subjects_overwrites_previous_output(
    spark, odd_dir, output
):
    for n_subjects, expected_subjects in ((3, {(1,), (2,)}), (2, {(1,)})):
        main(["diffusion-tensors", odd_dir, output, "--subjects", str(n_subjects)])
        for table in ("masks", "tensors"):
            output_df = spark.read.parquet(f"{output}/{table}")
            assert set(rows_of(output_df, "subject_id")) == expected_subjects
    assert {
        "block_id",
        *tensors.EIGENVALUE_COLUMNS,
        *tensors.EIGENVECTOR_COLUMNS,
    } <= set(output_df.columns)
    assert rows_of(spark.read.parquet(f"{output}/rejected_subjects")) == [
        (-6, "no_b0_volume")
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("brain-masks", "masks"),
        ("sky-from-tables", "sources"),
        ("sky-by-sql", "survey_depths/1"),
        ("sky-by-band", "mosaics"),
        ("resume-sky", "sources/rows"),
        ("calibrate", "exposure_sources"),
        ("block-fits", "study_fits/1"),
        ("fibre-tracts", "tracts"),
        ("band-catalog", "sources"),
        ("source-blurs", "coadd_sensors"),
        ("blur-models", "rejected_exposures"),
        ("psf-photometry", "point_sources"),
        ("match-blurs", "match_report"),
        ("transients", "kernels"),
        ("repair-hits", "ccd_exposures.parquet"),
        ("match-sky", "sky_offsets"),
        ("level-coadd", "coadd"),
        ("difference-images", "kernels"),
        ("export-nifti", "archive.manifest"),
        ("clipped-coadd-from-warps", "coadd"),
        ("refresh-coadds", "coadd"),
        ("ingest-volumes", "current"),
        ("ingest-exposures", "current"),
    ],
)
def test_commands_with_table_inputs_write_non_empty_output(
    spark, odd_dir, output, name, table
):
    sky_map_args = (
        ["--patch-size", "20", "--border", "1"] if "--border" in JOBS[name][1] else []
    )
    main([name, odd_dir, output, *sky_map_args])
    assert not spark.read.parquet(f"{output}/{table}").isEmpty()


@pytest.mark.parametrize("name", list(JOBS))
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0 and "output" in capsys.readouterr().out
