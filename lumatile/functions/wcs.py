"""Conversions between sensor pixels, the sky and the sky grid (Calabretta and Greisen 2002).

Sensors use a gnomonic projection and the grid a stereographic one. Every conversion goes
through a *direction*: a vector (east, north, forward) in the frame of a tangent point. Converting
between projections is then a rotation, which needs no per-pixel trigonometry and avoids
singularities at the poles and wraparound at right ascension 0.

A `wcs` is a struct column or a dict with the fields of `model.WCS_FIELDS`. The formulas build
Spark columns by default; with `lib=numpy` the same formulas operate on arrays within a tile.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, floor, lit, pmod, sqrt, try_divide, when

from lumatile.model import SkyMap

RADIANS_PER_DEGREE = math.pi / 180


def pixel_to_sky(x, y, wcs) -> tuple[Column, Column]:
    """Convert a sensor position to right ascension, in [0, 360), and declination, in degrees."""
    return _direction_to_sky(
        _pixel_to_direction(x, y, wcs), wcs["crval1"], wcs["crval2"]
    )


def sky_to_pixel(ra, dec, wcs) -> tuple[Column, Column]:
    """Convert a sky position less than 90 degrees from the tangent point to a sensor position."""
    direction = _rotate((0.0, 0.0, 1.0), (ra, dec), (wcs["crval1"], wcs["crval2"]), F)
    return _direction_to_pixel(direction, wcs)


def pixel_to_grid(x, y, wcs, sky: SkyMap, lib=F):
    """Convert a sensor position to a fractional grid position; null at the grid's antipode."""
    source = (wcs["crval1"], wcs["crval2"])
    target = _grid_tangent_point(sky, lib)
    return _direction_to_grid(
        _rotate(_pixel_to_direction(x, y, wcs), source, target, lib), sky, lib
    )


def grid_to_pixel(grid_x, grid_y, wcs, sky: SkyMap, lib=F):
    """Convert a grid position to a fractional sensor position."""
    source = _grid_tangent_point(sky, lib)
    target = (wcs["crval1"], wcs["crval2"])
    return _direction_to_pixel(
        _rotate(_grid_to_direction(grid_x, grid_y, sky), source, target, lib), wcs
    )


def sky_to_grid(ra, dec, sky: SkyMap) -> tuple[Column, Column]:
    return _direction_to_grid(
        _rotate((0.0, 0.0, 1.0), (ra, dec), _grid_tangent_point(sky, F), F), sky, F
    )


def grid_to_sky(grid_x, grid_y, sky: SkyMap) -> tuple[Column, Column]:
    return _direction_to_sky(
        _grid_to_direction(grid_x, grid_y, sky), *_grid_tangent_point(sky, F)
    )


def find_patch(grid_x: Column, grid_y: Column, sky: SkyMap) -> tuple[Column, Column]:
    """Return the patch whose inner box contains a grid position; both indices are null off-grid."""
    on_grid = (grid_x >= 0) & (grid_x < sky.size) & (grid_y >= 0) & (grid_y < sky.size)
    px, py = (
        when(on_grid, floor(c / sky.patch_size).cast("int")) for c in (grid_x, grid_y)
    )
    return px, py


def _grid_tangent_point(sky: SkyMap, lib):
    return (lit(sky.ra), lit(sky.dec)) if lib is F else (sky.ra, sky.dec)


def _pixel_to_direction(x, y, wcs):
    dx = x + 1.0 - wcs["crpix1"]
    dy = y + 1.0 - wcs["crpix2"]
    east = (wcs["cd1_1"] * dx + wcs["cd1_2"] * dy) * RADIANS_PER_DEGREE
    north = (wcs["cd2_1"] * dx + wcs["cd2_2"] * dy) * RADIANS_PER_DEGREE
    return east, north, 1.0


def _direction_to_pixel(direction, wcs):
    east, north, forward = direction
    scale = forward * (
        RADIANS_PER_DEGREE * (wcs["cd1_1"] * wcs["cd2_2"] - wcs["cd1_2"] * wcs["cd2_1"])
    )
    dx = (wcs["cd2_2"] * east - wcs["cd1_2"] * north) / scale
    dy = (wcs["cd1_1"] * north - wcs["cd2_1"] * east) / scale
    return dx + (wcs["crpix1"] - 1.0), dy + (wcs["crpix2"] - 1.0)


def _grid_to_direction(grid_x, grid_y, sky: SkyMap):
    pixel_scale = sky.pixel_arcsec / 3600 * RADIANS_PER_DEGREE
    east = (sky.centre - grid_x) * pixel_scale
    north = (grid_y - sky.centre) * pixel_scale
    return east, north, 1.0 - (east * east + north * north) / 4.0


def _direction_to_grid(direction, sky: SkyMap, lib):
    east, north, forward = direction
    denominator = lib.sqrt(east**2 + north**2 + forward**2) + forward
    diameter = 2 / (sky.pixel_arcsec / 3600 * RADIANS_PER_DEGREE)
    scale = (
        try_divide(lit(diameter), denominator) if lib is F else diameter / denominator
    )
    return sky.centre - east * scale, sky.centre + north * scale


def _direction_to_sky(direction, ra, dec):
    east, north, forward = direction
    radial, polar = _rotate_2d(forward, north, dec, F)
    return (
        pmod(ra + F.degrees(atan2(east, radial)), lit(360.0)),
        F.degrees(atan2(polar, sqrt(F.pow(east, 2) + F.pow(radial, 2)))),
    )


def _rotate(direction, source, target, lib):
    """Rotate a direction from the frame of tangent point `source` to that of `target`."""
    east, north, forward = direction
    radial, polar = _rotate_2d(forward, north, source[1], lib)
    radial, east = _rotate_2d(radial, east, source[0] - target[0], lib)
    forward, north = _rotate_2d(radial, polar, -target[1], lib)
    return east, north, forward


def _rotate_2d(x, y, degrees, lib):
    angle = degrees * RADIANS_PER_DEGREE
    cos, sin = lib.cos(angle), lib.sin(angle)
    return x * cos - y * sin, x * sin + y * cos
