"""Neighbourhood filters match their whole-array reference implementations for any tiling."""

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from lumatile.model import VOLUME_KEYS
from lumatile.operators import stencils, tiles
from lumatile.operators.mri.denoise import NonLocalMeans, denoise
from lumatile.operators.threshold import otsu_threshold, with_value_range
from tests.support import mri_model
from tests.support.compare import rows_of
from tests.support.phantoms import make_image_df, collect_images

IMAGE = np.random.default_rng(0).normal(50, 20, (17, 7, 3))


def filtered(spark, operator, image=IMAGE, element_type="double"):
    return collect_images(
        operator(make_image_df(spark, {(1, 0): image}, element_type))
    )[()]


@pytest.mark.parametrize("side", [2, 100])
def test_convolve_with_asymmetric_kernel(spark, side):
    kernel = np.arange(15.0).reshape(5, 1, 3)
    image_with_nans = np.where(IMAGE > 80, np.nan, IMAGE)
    padded = np.pad(np.nan_to_num(image_with_nans), [(2, 2), (0, 0), (1, 1)])
    expected = (sliding_window_view(padded, kernel.shape) * kernel).sum(axis=(3, 4, 5))
    actual = filtered(
        spark, lambda images: stencils.convolve(images, kernel, side), image_with_nans
    )
    np.testing.assert_allclose(actual, expected)


def test_convolve_rejects_even_sized_kernel(spark):
    with pytest.raises(ValueError, match="odd"):
        stencils.convolve(make_image_df(spark, {}), [[1, 1], [1, 1]])


def test_box_sum_with_larger_radius(spark):
    expected = sliding_window_view(np.pad(IMAGE, 2), (5, 5, 5)).sum(axis=(3, 4, 5))
    actual = filtered(spark, lambda images: stencils.box_sum(images, 2, side=4))
    np.testing.assert_allclose(actual, expected)


@pytest.mark.parametrize(
    ("radius", "passes", "side"), [(1, 3, 4), (4, 2, 5), (2, 1, 100)]
)
@pytest.mark.parametrize("image", [IMAGE, IMAGE // 30], ids=["distinct", "tied"])
def test_median_filter(spark, image, radius, passes, side):
    def smooth(images):
        tiles_df = tiles.cut_tiles(images, tiles.cube_grid(side), radius * passes)
        return stencils.median_filter(tiles_df, radius, passes)

    expected = mri_model.median_filter(image, radius, passes)
    np.testing.assert_array_equal(filtered(spark, smooth, image), expected)


@pytest.mark.parametrize(("place", "steps", "size"), [(2, 1, 7), (0, 1, 4), (2, 2, 25)])
def test_dilate_single_voxel(spark, place, steps, size):
    mask = np.zeros((5, 5, 5), bool)
    mask[place, place, place] = True
    dilated = filtered(
        spark, lambda masks: stencils.dilate(masks, steps, side=2), mask, "boolean"
    )
    assert dilated.sum() == size


def test_noise_estimate_scales_with_intensity_and_includes_edge_effects(spark):
    volumes = dict(enumerate([IMAGE, -3 * IMAGE, 0 * IMAGE, 0 * IMAGE + 1]))
    df = make_image_df(spark, {(1, vol): values for vol, values in volumes.items()})
    noise_levels = rows_of(stencils.estimate_noise(df, VOLUME_KEYS))
    baseline, tripled, zero, constant = (sigma for _, _, sigma in noise_levels)
    assert baseline == pytest.approx(mri_model.noise(IMAGE))
    assert (tripled, zero) == pytest.approx((3 * baseline, 0))
    assert constant > 0


@pytest.mark.parametrize(
    ("method", "side"), [((1, 4, 2), 4), ((2, 1, 1), 6), ((0, 2, 2), 48)]
)
def test_denoising_is_independent_of_tile_size(spark, method, side):
    mask = (IMAGE > 45) & (np.arange(17) > 5)[:, None, None]
    masks = tiles.cut_tiles(
        make_image_df(spark, {(1, 0): mask}, "boolean"), tiles.cube_grid(side)
    )
    actual = filtered(
        spark, lambda volumes: denoise(volumes, masks, NonLocalMeans(*method))
    )
    np.testing.assert_allclose(
        actual, mri_model.non_local_means(IMAGE, mask, *method), atol=1e-9
    )


def test_otsu_on_ties_and_constant_images(spark):
    images = [np.array([0.0, 127.5, 128.5, 256.0]), np.full(3, 7.0), IMAGE.ravel()]
    df = make_image_df(spark, {(1, vol): values for vol, values in enumerate(images)})
    actual = rows_of(
        otsu_threshold(with_value_range(df), VOLUME_KEYS), "vol", "threshold", "n_above"
    )
    threshold = mri_model.otsu(IMAGE)
    assert actual == [
        (0, 0.5, 3),
        (1, 7.0, 0),
        (2, threshold, (IMAGE > threshold).sum()),
    ]
