"""Tests for denoising, tensor fitting and tissue classification against a brute-force reference."""

import re
from itertools import groupby

import numpy as np
import pytest

from lumatile.queries import custom, diffusion
from lumatile.queries.inputs_sql import GRADIENTS, VALID_VOLUMES
from tests.support.compare import assert_same_rows
from tests.support.file_formats import decode_nifti
from tests.support.mri_model import Scan, non_local_means
from tests.support.sessions import fetch_rows


def volume_to_array(volume: dict) -> np.ndarray:
    return np.reshape(volume["voxels"], (volume["nx"], volume["ny"], volume["nz"]))


@pytest.fixture(scope="session")
def scans(duck):
    join_sql = f"FROM ({VALID_VOLUMES}) JOIN ({GRADIENTS}) USING (subject_id, vol)"
    rows = fetch_rows(duck, f"{join_sql} ORDER BY subject_id, vol")
    return {
        subject: Scan(
            np.stack([volume_to_array(row) for row in volumes], axis=-1),
            np.array([row["bval"] for row in volumes]),
            np.array([[row["gx"], row["gy"], row["gz"]] for row in volumes]),
        )
        for subject, (*volumes,) in groupby(rows, lambda row: row["subject_id"])
    }


@pytest.fixture(scope="session")
def fitted(scans):
    return {
        s: scan
        for s, scan in scans.items()
        if scan.has_full_rank and scan.mask is not None
    }


@pytest.fixture(scope="session")
def brain_voxels(fitted):
    return [
        (subject, scan, tuple(voxel))
        for subject, scan in fitted.items()
        for voxel in np.argwhere(scan.mask).tolist()
    ]


@pytest.fixture(scope="session")
def maps(fitted):
    return {subject: scan.maps(scan.values) for subject, scan in fitted.items()}


def test_denoise_volumes(spark, data_dir, duck, scans):
    expected = [
        (row["subject_id"], row["vol"], *voxel, value)
        for row in fetch_rows(duck, VALID_VOLUMES)
        if (scan := scans.get(row["subject_id"])) and scan.mask is not None
        for voxel, value in np.ndenumerate(
            non_local_means(volume_to_array(row), scan.mask)
        )
    ]
    assert_same_rows(diffusion.denoise_volumes(spark, data_dir), expected, 1e-6)


def test_tensor_fit_ols(spark, data_dir, scans):
    expected = [
        (subject, *voxel, *scan.fit(scan.values[voxel], weighted=False))
        for subject, scan in scans.items()
        if scan.has_full_rank
        for voxel in np.ndindex(scan.values.shape[:3])
    ]
    assert_same_rows(diffusion.tensor_fit_ols(spark, data_dir), expected, 1e-12)


def test_tensor_fit_wls(spark, data_dir, brain_voxels):
    expected = [
        (s, *voxel, *scan.fit(scan.values[voxel])) for s, scan, voxel in brain_voxels
    ]
    assert_same_rows(diffusion.tensor_fit_wls(spark, data_dir), expected, 1e-11)


def test_tensor_eigen(spark, data_dir, brain_voxels):
    expected = []
    for subject, scan, voxel in brain_voxels:
        eigenvalues, eigenvectors = scan.eigen(scan.values[voxel])
        has_direction = eigenvalues[0] - eigenvalues[1] > 0.001 * eigenvalues[0]
        expected.append(
            (
                subject,
                *voxel,
                *eigenvalues,
                *(eigenvectors[0] if has_direction else [None] * 3),
            )
        )
    result = diffusion.tensor_eigen(spark, data_dir).toArrow()
    assert_same_rows(result.select(range(7)), [row[:7] for row in expected], 1e-11)
    # The principal eigenvector is up to 1000x more sensitive when the top two eigenvalues are close.
    assert_same_rows(result, expected, 1e-8)


def test_anisotropy_maps(spark, data_dir, maps):
    expected = [(subject, *row) for subject, rows in maps.items() for row in rows]
    assert_same_rows(diffusion.anisotropy_maps(spark, data_dir), expected)


def test_white_matter_summary(spark, data_dir, maps):
    def mean_or_none(values):
        return values.mean() if len(values) else None

    expected = []
    for subject, rows in maps.items():
        fa, md = np.reshape([row[4:6] for row in rows if row[3]], (-1, 2)).T
        is_white_matter = fa > 0.2
        means = map(mean_or_none, (is_white_matter, fa, md, fa[is_white_matter]))
        expected.append((subject, len(fa), is_white_matter.sum(), *means))
    assert_same_rows(diffusion.white_matter_summary(spark, data_dir), expected)


def test_tensors_from_volumes(spark, data_dir, brain_voxels):
    expected = []
    for subject, scan, voxel in brain_voxels:
        coords_and_sizes = zip(voxel, scan.mask.shape, strict=True)
        block_id = np.dot(
            [min(c // (n // 4), 3) if n >= 4 else 3 for c, n in coords_and_sizes],
            [16, 4, 1],
        )
        signal = scan.denoised[voxel]
        expected.append(
            (subject, *voxel, block_id, *scan.eigen(signal)[0], *scan.measures(signal))
        )
    assert_same_rows(
        diffusion.diffusion_tensors_from_volumes(spark, data_dir), expected
    )


def test_block_fits_from_sql_text(spark, data_dir, fitted):
    expected = []
    for subject, scan in fitted.items():
        shape = scan.mask.shape
        block_indices = [
            np.searchsorted(n // 4 * np.arange(1, 4), range(n), "right") for n in shape
        ]
        block_ids = (
            16 * block_indices[0][:, None, None]
            + 4 * block_indices[1][:, None]
            + block_indices[2]
        )
        for block_id in np.unique(block_ids).tolist():
            brain_metrics = list(
                map(scan.measures, scan.denoised[scan.mask & (block_ids == block_id)])
            )
            counts = (
                scan.denoised.shape[-1],
                np.count_nonzero(block_ids == block_id),
                len(brain_metrics),
            )
            means = np.mean(brain_metrics, axis=0) if brain_metrics else (None, None)
            expected.append((subject, block_id, *counts, *means))
    assert_same_rows(custom.sql_block_fits(spark, data_dir), expected)


def test_maps_from_files(spark, data_dir, duck):
    files = {
        row["file_path"]: row["file_bytes"]
        for row in fetch_rows(duck, "FROM scan_files")
    }
    expected = []
    for path, content in files.items():
        path_match = re.fullmatch(r"(dmri/(0|[1-9]\d*)/)data.nii.gz", path)
        header, values = decode_nifti(path, content)
        if (
            not path_match
            or values is None
            or header["rank"] != 4
            or min(values.shape[:3]) < 2
        ):
            continue
        try:
            texts = [files[path_match[1] + name] for name in ("bvals", "bvecs")]
            bvals, bvecs = (np.array(text.split(), float) for text in texts)
            gradients = np.vstack([bvals, bvecs.reshape(3, values.shape[3])]).T
        except (KeyError, AttributeError, ValueError):
            continue
        is_finite = np.isfinite(values).all(axis=(0, 1, 2))
        scan = Scan(
            values[..., is_finite], gradients[is_finite, 0], gradients[is_finite, 1:]
        )
        if (
            np.isfinite(gradients).all()
            and scan.has_full_rank
            and scan.mask is not None
        ):
            expected += [(int(path_match[2]), *row) for row in scan.maps(scan.denoised)]
    assert expected
    assert_same_rows(diffusion.diffusion_maps_from_files(spark, data_dir), expected)


def test_tissue_classifier(spark, data_dir, duck, scans, brain_voxels):
    labels_by_voxel = {}
    for label in fetch_rows(duck, "FROM tissue_labels"):
        tissue, voxel = (label["tissue"] or "").strip(" ").lower(), [
            label[a] for a in "xyz"
        ]
        scan = scans.get(label["subject_id"])
        if tissue in ("gray", "white", "csf") and scan and scan.has_full_rank:
            if all(
                0 <= c < n for c, n in zip(voxel, scan.values.shape[:3], strict=True)
            ):
                labels_by_voxel.setdefault((label["subject_id"], *voxel), set()).add(
                    tissue
                )
    ground_truth = {
        key: tissues.pop()
        for key, tissues in labels_by_voxel.items()
        if len(tissues) == 1
    }
    expected_keys = ground_truth.keys() | {
        (subject, *voxel) for subject, _, voxel in brain_voxels
    }

    result = diffusion.tissue_classifier(spark, data_dir).toArrow()

    expected = [
        (*key, ground_truth.get(key), sum(key[1:]) % 5 == 0) for key in expected_keys
    ]
    assert_same_rows(result.drop_columns("predicted"), expected)
    assert set(result["predicted"].to_pylist()) <= {"gray", "white", "csf"}
    held_out = [row for row in result.to_pylist() if row["held_out"] and row["truth"]]
    assert np.mean([row["predicted"] == row["truth"] for row in held_out]) >= 0.85


def test_tissue_clusters(spark, data_dir, maps):
    result = diffusion.tissue_clusters(spark, data_dir).toArrow()

    expected = [
        (s, *row[:3], *row[4:6]) for s, rows in maps.items() for row in rows if row[3]
    ]
    assert_same_rows(result.select(range(6)), expected)
    result_pdf = result.to_pandas()
    points = result_pdf[["md", "fa"]].to_numpy() * [1000, 1]
    cluster_ids = result_pdf.cluster_no.to_numpy()
    clusters = result_pdf[["cluster_no", "centre_md", "centre_fa"]].drop_duplicates()
    clusters = clusters.sort_values(["centre_md", "centre_fa"])
    assert clusters.cluster_no.tolist() == [0, 1, 2]
    centres = clusters.to_numpy()[:, 1:] * [1000, 1]
    assert (
        np.linalg.norm(points[:, None] - centres, axis=2).argmin(axis=1) == cluster_ids
    ).all()
    for cluster_id, centre in enumerate(centres):
        assert (
            np.linalg.norm(points[cluster_ids == cluster_id].mean(axis=0) - centre)
            < 0.002
        )
