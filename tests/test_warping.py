"""Tests for resampling and mosaicking across different tile and patch sizes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumatile.model import BAD, EXPOSURE, FULL_PATCHES, PATCH, SMALL_PATCHES, WARP_KEYS
from lumatile.operators.sky import warping
from lumatile.operators.sky.background import subtract_background
from lumatile.operators.sky.mosaics import mosaic
from lumatile.operators.sky.patches import stitch_patches
from lumatile.operators.sky.psf import match_psf
from tests.support.compare import assert_same_rows, rows_of
from tests.support.phantoms import (
    make_exposure_upload,
    make_raw_df,
    make_star_field,
    make_wcs,
)

STARS = make_star_field((40, 31), [(10.2, 20.3, 500)])


def to_patch_pixels(tiles):
    return warping.patches_to_cells(tiles, [*EXPOSURE, *PATCH])


@pytest.mark.parametrize("kernel", list(warping.INTERPOLATION_KERNELS))
def test_blur_and_warp_of_overlapping_tiles_match_untiled_result(
    spark, kernel, monkeypatch
):
    upload = make_exposure_upload(
        1, 1, 1, STARS, wcs=make_wcs(30000.2, 60000.7, degrees=40)
    )
    upload["mask"][500] = BAD

    def blur_and_warp(side):
        tiles = subtract_background(
            make_raw_df(spark, "ccd_exposures", [upload]), overlap=7, side=side
        )
        return to_patch_pixels(
            warping.warp(match_psf(tiles, 1.6), SMALL_PATCHES, kernel)
        )

    untiled = blur_and_warp(512)
    monkeypatch.setattr(warping, "CANVAS_SIDE", 9)
    assert untiled.count() > 500
    assert_same_rows(blur_and_warp(13), untiled)


def test_stitched_image_is_independent_of_patch_size(spark):
    upload = make_exposure_upload(
        1, 1, 1, STARS, wcs=make_wcs(49985.2, 47990.7, degrees=-10)
    )
    exposures = make_raw_df(spark, "ccd_exposures", [upload])
    small_patches_df, full_patches_df = (
        stitch_patches(to_patch_pixels(warping.warp(exposures, sky_map)), sky_map)
        for sky_map in (SMALL_PATCHES, FULL_PATCHES)
    )
    assert_same_rows(small_patches_df, full_patches_df)


@pytest.mark.parametrize("kernel", list(warping.INTERPOLATION_KERNELS))
def test_interpolation_at_integer_position_needs_no_neighbours(spark, kernel):
    centred_wcs = make_wcs(49000, 49000) | {
        "crval1": FULL_PATCHES.ra,
        "crval2": FULL_PATCHES.dec,
    }
    upload = make_exposure_upload(
        1, 1, 1, np.zeros((1, 1)), wcs=centred_wcs, image=[3.0], variance=[2.0]
    )
    warps = warping.warp(
        make_raw_df(spark, "ccd_exposures", [upload]), FULL_PATCHES, kernel
    )
    expected = [(1, 1, 24, 24, 1100, 1100, 3.0, 2.0, 0)]
    assert_same_rows(to_patch_pixels(warps), expected)


def test_mosaic_is_independent_of_tile_size(spark):
    uploads = [
        make_exposure_upload(
            ccd, 1, ccd, STARS, wcs=make_wcs(49030.2 - 9 * ccd, 49003.4), flux_mag0=ccd
        )
        for ccd in (1, 2, 3)
    ]
    warps = warping.warp(make_raw_df(spark, "ccd_exposures", uploads), SMALL_PATCHES)
    untiled, tiled = (mosaic(warps, SMALL_PATCHES, side) for side in (512, 5))
    metadata_cols = [*WARP_KEYS, "flux_mag0", "weight"]
    assert_same_rows(
        *(
            warping.patches_to_cells(m, metadata_cols, ccd="winner")
            for m in (tiled, untiled)
        )
    )
    assert_same_rows(
        *(m.selectExpr(*WARP_KEYS, "inline(inputs)") for m in (tiled, untiled))
    )


def test_mosaic_prefers_higher_ccd_id_unless_pixel_is_bad(spark):
    flat = np.zeros((6, 6))
    mask = [0] * 14 + [BAD] + [0] * 21
    uploads = [
        make_exposure_upload(
            1, 1, 9, flat, image=[10.0] * 36, flux_mag0=2.0, mask=mask
        ),
        make_exposure_upload(2, 1, 3, flat, image=[1.0] * 36, flux_mag0=1.0),
    ]
    warps = warping.warp(make_raw_df(spark, "ccd_exposures", uploads), FULL_PATCHES)
    mosaics = mosaic(warps, FULL_PATCHES, 4)

    pixels = warping.patches_to_cells(mosaics, [*WARP_KEYS, "flux_mag0"], ccd="winner")
    grouped_pixels = pixels.groupBy("ccd", F.round("v", 9), "flux_mag0")
    assert rows_of(grouped_pixels.count()) == [(3, 1.0, 1.0, 4), (9, 5.0, 1.0, 21)]
    assert rows_of(mosaics.selectExpr("inline(inputs)")) == [(3, 25, 4), (9, 21, 21)]
