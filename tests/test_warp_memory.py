"""Warps buffered for an output batch do not keep their full canvas arrays in memory."""

import tracemalloc
from types import SimpleNamespace

import numpy as np

from lumatile.model import BAD, SMALL_PATCHES
from lumatile.operators.sky.warping import warp_tile
from tests.support.phantoms import make_wcs


def test_warps_of_mostly_masked_ccds_have_bounded_memory_usage():
    shape = 200, 200
    ones = np.ones(shape)
    mask = np.full(shape, BAD, np.int32)
    mask[90:100, 90:100] = 0
    geometry = {
        "extent": shape,
        "origin": (0, 0),
        "shape": shape,
        "core": (0, 0, *shape),
    }
    planes = {"image": ones, "variance": ones, "mask": mask}
    tile = SimpleNamespace(wcs=make_wcs(49000.3, 49000.6), **geometry, **planes)

    tracemalloc.start()
    buffered_warps = [
        warp for _ in range(20) for warp in warp_tile(tile, SMALL_PATCHES, "lanczos")
    ]
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(buffered_warps) >= 20 and retained_bytes < 2 << 20
