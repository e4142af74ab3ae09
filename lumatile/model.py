"""Data model shared by all jobs: key columns, axes, mask planes and the sky map."""

from dataclasses import dataclass

SUBJECT_KEYS = ["subject_id"]
VOLUME_KEYS = ["subject_id", "vol"]
EXPOSURE = ["visit", "ccd"]
PATCH = ["px", "py"]
WARP_KEYS = ["visit", "px", "py"]
PATCH_PIXEL_KEYS = ["px", "py", "x", "y"]

# Axes in storage order, slowest-varying first. In a sky image, x is the column and y is the row.
XYZ = ["x", "y", "z"]
YX = ["y", "x"]

# Bit flags for the named mask planes.
BAD = 1
SAT = 2
EDGE = 4
DETECTED = 8
NO_DATA = 16
MASK_PLANES = {
    "BAD": BAD,
    "SAT": SAT,
    "EDGE": EDGE,
    "DETECTED": DETECTED,
    "NO_DATA": NO_DATA,
}
# Marks a pixel that was hit by a cosmic ray and filled in. Only set in repaired exposures.
COSMIC_RAY = 32

# Good pixels can be resampled; clean pixels can also be measured and stacked.
NOT_GOOD_MASK = BAD | NO_DATA
NOT_CLEAN_MASK = NOT_GOOD_MASK | SAT

WCS_FIELDS = [
    "crval1",
    "crval2",
    "crpix1",
    "crpix2",
    "cd1_1",
    "cd1_2",
    "cd2_1",
    "cd2_2",
]

# Flux, in counts, of a magnitude 0 source in a coadd.
COADD_ZERO_POINT = 6e10


@dataclass(frozen=True)
class SkyMap:
    """A square stereographic pixel grid centred on (ra, dec), tiled into bordered square patches.

    Grid x increases westward and grid y northward. Pixel (x, y) of patch (px, py) is at
    grid_x = px * patch_size + x - border, and likewise for y.
    """

    ra: float = 154.10660740464786
    dec: float = -4.9325280994132905
    pixel_arcsec: float = 0.333
    size: int = 98000
    patch_size: int = 2000
    border: int = 100

    @property
    def centre(self) -> float:
        return self.size / 2

    @property
    def patches_per_side(self) -> int:
        return -(-self.size // self.patch_size)

    @property
    def outer_size(self) -> int:
        """Side length of a patch in pixels, including its border."""
        return self.patch_size + 2 * self.border


FULL_PATCHES = SkyMap()
SMALL_PATCHES = SkyMap(patch_size=20, border=1)
