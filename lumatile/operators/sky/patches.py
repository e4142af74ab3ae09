"""Sky map patches as DataFrames, and the assignment of exposures and pixels to them."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, struct, transform

from lumatile.functions.wcs import grid_to_sky, pixel_to_grid
from lumatile.model import EXPOSURE, PATCH, SkyMap
from lumatile.operators.cells import build_grid
from lumatile.operators.staging import checkpoint, skew_aware_join, stage
from lumatile.operators.tiles import box_slices

PATCH_RANGE_COLUMNS = ["px_first", "px_last", "py_first", "py_last"]


def build_sky_patches(spark: SparkSession, sky: SkyMap) -> DataFrame:
    """Return every patch with its id, inner corner, inclusive outer bounds and central sky position."""
    side = sky.patches_per_side
    patch_exprs = [f"{10 ** max(len(str(side - 1)), 2)} * px + py AS patch_id"]
    patch_exprs += [f"p{axis} * {sky.patch_size} AS inner_{axis}0" for axis in "xy"]
    for axis in "xy":
        outer_end = f"(p{axis} + 1) * {sky.patch_size} + {sky.border} - 1"
        patch_exprs.append(
            f"greatest(p{axis} * {sky.patch_size} - {sky.border}, 0) AS outer_{axis}0"
        )
        patch_exprs.append(f"least({outer_end}, {sky.size - 1}) AS outer_{axis}1")
    centre_offset = (sky.patch_size - 1) / 2
    ra, dec = grid_to_sky(
        col("inner_x0") + centre_offset, col("inner_y0") + centre_offset, sky
    )
    patches = build_grid(spark, {"px": side, "py": side}).selectExpr(
        *PATCH, *patch_exprs
    )
    return patches.withColumns({"ra_deg": ra, "dec_deg": dec})


def patch_wcs(sky: SkyMap) -> Column:
    """Return the stereographic WCS of the patch identified by px and py, including its border."""
    pixel_scale = sky.pixel_arcsec / 3600
    base_crpix = sky.centre + sky.border + 1
    return expr(
        f"""struct({sky.ra!r}D AS crval1, {sky.dec!r}D AS crval2,
                   {base_crpix}D - px * {sky.patch_size} AS crpix1,
                   {base_crpix}D - py * {sky.patch_size} AS crpix2,
                   {-pixel_scale!r}D AS cd1_1, 0D AS cd1_2, 0D AS cd2_1, {pixel_scale!r}D AS cd2_2)"""
    )


def count_exposures(exposures: DataFrame, sky: SkyMap) -> DataFrame:
    """Count the exposures centred in each patch. Those outside the map get out-of-range patch indices."""
    centre = pixel_to_grid(
        expr("(width - 1) / 2"), expr("(height - 1) / 2"), col("wcs"), sky
    )
    with_centres = exposures.withColumns(dict(zip(PATCH, centre, strict=True)))
    patch_exprs = [
        f"try_cast(floor(nanvl({p}, -1) / {sky.patch_size}) AS int) AS {p}"
        for p in PATCH
    ]
    return (
        with_centres.selectExpr(*patch_exprs)
        .groupBy(*PATCH)
        .agg(count("*").alias("n_exposures"))
    )


def with_patch_range(exposures: DataFrame, sky: SkyMap) -> DataFrame:
    """Add the inclusive range of patches spanned by each exposure's four corners.

    The range is clipped to the map, so it is empty (first > last) for an exposure outside the map.
    """

    def project_corner(corner):
        return array(*pixel_to_grid(corner[0], corner[1], col("wcs"), sky))

    corners = "array(0, 0), array(width - 1, 0), array(0, height - 1), array(width - 1, height - 1)"
    with_corners = exposures.withColumn(
        "corners", transform(expr(f"array({corners})"), project_corner)
    )
    side, bounds = sky.patches_per_side, []
    for i, name in enumerate(PATCH):
        indices = (
            f"transform(corners, c -> floor(nanvl(c[{i}], NULL) / {sky.patch_size}))"
        )
        bounds.append(
            f"int(greatest(least(array_min({indices}), {side}), 0)) AS {name}_first"
        )
        bounds.append(
            f"int(least(greatest(array_max({indices}), -1), {side - 1})) AS {name}_last"
        )
    return with_corners.selectExpr("*", *bounds).drop("corners")


def assign_patches(exposures: DataFrame, sky: SkyMap) -> DataFrame:
    """Return one row per exposure and patch it may overlap, exploding ranges to avoid a spatial join."""
    return _explode_patch_range(with_patch_range(exposures, sky)).select(
        *EXPOSURE, *PATCH
    )


def reuse_patch_list(exposures: DataFrame, sky: SkyMap) -> DataFrame:
    """Assign every exposure the patches that its sensor had in its pointing's first visit.

    `own_patch` flags whether a reused patch is also in the exposure's own range. Patch lists are
    joined as single-row ranges and exploded afterwards, which avoids a many-to-many join for
    pointings with many visits.
    """
    with_ranges = with_patch_range(exposures.where("pointing IS NOT NULL"), sky)
    exposure_ranges = checkpoint(
        with_ranges.select(
            "pointing", *EXPOSURE, struct(*PATCH_RANGE_COLUMNS).alias("own")
        )
    )
    sensor_keys = ["pointing", "ccd"]
    sensors = exposure_ranges.groupBy(*sensor_keys).agg(
        expr("min(struct(visit, own)) AS first"), count("*")
    )
    # Each window partition has one row per sensor, regardless of the pointing's number of visits.
    first_ranges = sensors.toDF(*sensor_keys, "first", "load").selectExpr(
        "*",
        "min(first.visit) OVER (PARTITION BY pointing) AS first_visit",
        "first.own.*",
    )
    first_ranges = stage(
        first_ranges.where("first.visit = first_visit").drop("first"),
        longest=expr("coalesce(max(length(pointing)), 0)"),
    )
    in_own_range = "px BETWEEN own.px_first AND own.px_last AND py BETWEEN own.py_first AND own.py_last"
    exploded = _explode_patch_range(
        skew_aware_join(
            exposure_ranges,
            first_ranges,
            sensor_keys,
            ["visit"],
            first_ranges.metrics["longest"],
        )
    )
    return exploded.selectExpr(
        *EXPOSURE, *PATCH, "first_visit", f"{in_own_range} AS own_patch"
    )


def _explode_patch_range(df: DataFrame) -> DataFrame:
    for p in PATCH:
        indices = f"if({p}_first <= {p}_last, sequence({p}_first, {p}_last), NULL)"
        df = df.selectExpr("*", f"explode({indices}) AS {p}")
    return df


def select_inner_pixels(pixels: DataFrame, sky: SkyMap) -> DataFrame:
    """Filter to pixels within the sky map's patches, excluding patch borders."""
    return pixels.where(is_inner(sky))


def is_inner(sky: SkyMap) -> Column:
    """Return whether px, py, x and y identify a sky map pixel that is not on its patch's border."""
    last_patch = sky.patches_per_side - 1
    last_pixel = sky.border + sky.patch_size - 1
    condition = " AND ".join(
        f"p{axis} BETWEEN 0 AND {last_patch} AND {axis} BETWEEN {sky.border} AND {last_pixel}"
        for axis in "xy"
    )
    return expr(condition)


def stitch_patches(pixels: DataFrame, sky: SkyMap) -> DataFrame:
    """Keep the inner pixels of patches, and replace px, py, x and y by grid_x and grid_y."""
    grid_exprs = [
        f"p{axis} * {sky.patch_size} + {axis} - {sky.border} AS grid_{axis}"
        for axis in "xy"
    ]
    return (
        select_inner_pixels(pixels, sky)
        .selectExpr("*", *grid_exprs)
        .drop(*PATCH, "x", "y")
    )


@dataclass(frozen=True)
class PatchTiling:
    """A partitioning of the sky grid into square tiles up to `longest` wide, each within one patch."""

    sky: SkyMap
    longest: int

    @property
    def per_patch(self) -> int:
        return -(-self.sky.patch_size // self.longest)

    @property
    def side(self) -> int:
        return -(-self.sky.patch_size // self.per_patch)

    def deal(
        self, grid_x: np.ndarray, grid_y: np.ndarray, halo: int
    ) -> Iterator[tuple]:
        """Assign grid pixels to the halo-padded tiles that contain them, yielding tile_x, tile_y,
        the pixel indices and their flat positions in the padded tile. Runs on executors.
        """
        width = self.side + 2 * halo
        columns = self._along(grid_x, halo)
        rows = self._along(grid_y, halo)
        for (tile_x, x, in_column), (tile_y, y, in_row) in product(columns, rows):
            (indices,) = (in_column & in_row).nonzero()
            if indices.size:
                yield tile_x, tile_y, indices, y[indices] * width + x[indices]

    def _along(self, coords: np.ndarray, halo: int) -> Iterator[tuple]:
        size = self.sky.patch_size
        n = self.per_patch
        side = self.side
        bounds = max(int(coords.min()) - halo, 0), int(coords.max()) + halo
        first, last = (bound // size * n + bound % size // side for bound in bounds)
        for tile in range(first, last + 1):
            start = tile % n * side
            offsets = coords - (tile // n * size + start - halo)
            yield tile, offsets, (offsets >= 0) & (
                offsets < min(side, size - start) + 2 * halo
            )

    def box(self, tile_x: int, tile_y: int) -> tuple[tuple, tuple, tuple]:
        """Return a tile's px and py, and its origin and shape in that patch, border included."""
        (py, row), (px, column) = divmod(tile_y, self.per_patch), divmod(
            tile_x, self.per_patch
        )
        starts = row * self.side, column * self.side
        shape = tuple(min(self.side, self.sky.patch_size - start) for start in starts)
        return (px, py), tuple(start + self.sky.border for start in starts), shape

    def cut(
        self, piece: tuple, plane: np.ndarray
    ) -> Iterator[tuple[tuple, np.ndarray]]:
        """Split one plane of a piece of a patch into full-size, NaN-padded tiles. Runs on executors."""
        for row, column in product(range(self.per_patch), repeat=2):
            tile = piece.px * self.per_patch + column, piece.py * self.per_patch + row
            _, origin, shape = self.box(*tile)
            overlap_origin = np.maximum(origin, piece.origin)
            overlap_shape = (
                np.minimum(np.add(origin, shape), np.add(piece.origin, piece.shape))
                - overlap_origin
            )
            if overlap_shape.min() > 0:
                canvas = np.full((self.side, self.side), np.nan)
                overlap = plane[
                    box_slices(overlap_origin - piece.origin, overlap_shape)
                ]
                canvas[box_slices(overlap_origin - origin, overlap_shape)] = overlap
                yield tile, canvas
