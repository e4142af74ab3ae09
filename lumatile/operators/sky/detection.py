"""Source detection and measurement.

An image is filtered with a Gaussian, and pixels whose filtered signal-to-noise ratio exceeds a
threshold are *significant*. A source is an 8-connected component of significant pixels. Pixel ids
are assigned in row-major order and a source takes its smallest pixel id as its own, so source ids
do not depend on partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, expr, lit

from lumatile.model import PATCH, SkyMap
from lumatile.operators.arrow import map_groups, map_rows
from lumatile.operators.components import connected_components
from lumatile.operators.staging import checkpoint
from lumatile.operators.stencils import gaussian_taps, separable_sum
from lumatile.operators.tiles import box_slices, get_plane_array

SKY_PIXEL_COLUMNS = ["grid_x", "grid_y", "v", "variance"]
PIXEL_ARRAYS_SCHEMA = (
    "grid_x array<int>, grid_y array<int>, v array<double>, variance array<double>"
)
MEASUREMENT_COLUMNS = [
    "area",
    "flux",
    "flux_err",
    "peak",
    "cx",
    "cy",
    "mxx",
    "myy",
    "mxy",
]
TILE_KEYS = ["tile_x", "tile_y"]
TILE_SIDE = 256
PSF_FIT_COLUMNS = ["psf_flux", "psf_flux_err"]
LABELLED_PIXEL_SCHEMA = """tile_x bigint, tile_y bigint, grid_x int, grid_y int, v double, variance double,
              snr double, is_peak boolean, label bigint, depth bigint"""
# Aggregate expression for a source's brightest pixel, with ties broken in row-major order.
BRIGHTEST_PIXEL_EXPR = "min(struct(-v AS depth, grid_y, grid_x))"
# (dy, dx) offsets of the four of a pixel's eight neighbours that precede it in row-major order.
PRECEDING_NEIGHBOUR_OFFSETS = ((-1, -1), (-1, 0), (-1, 1), (0, -1))


@dataclass(frozen=True)
class DetectionConfig:
    """Detection threshold, and the sigma and radius of the Gaussian filter in pixels."""

    threshold: float = 5.0
    sigma: float = 1.0
    radius: int = 2

    def signal_to_noise(self, values: np.ndarray, variance: np.ndarray) -> np.ndarray:
        """Return the filtered SNR of a 2-D image. NaN marks missing pixels in input and output."""
        taps = gaussian_taps(self.sigma**2, self.radius)
        is_valid = ~np.isnan(values)
        signal = separable_sum(
            np.pad(np.where(is_valid, values, 0.0), self.radius), taps
        )
        noise_variance = separable_sum(
            np.pad(np.where(is_valid, variance, 0.0), self.radius), taps**2
        )
        with np.errstate(all="ignore"):
            return np.where(is_valid, signal / np.sqrt(noise_variance), np.nan)


def detect_footprints(
    pixels: DataFrame,
    sky: SkyMap,
    detector: DetectionConfig = DetectionConfig(),
    side: int = TILE_SIDE,
    kernels: DataFrame | None = None,
) -> DataFrame:
    """Detect significant pixels in cells (grid_x, grid_y, v, variance) or in patch tiles.

    Returns cells with snr, source_id, and is_peak for local maxima of snr. The sky is labelled in
    overlapping tiles of bounded size. Labels that meet at tile boundaries are then merged by
    connected components on a graph far smaller than the image, so a source may span any number
    of tiles.

    If `kernels` (px, py, dx, dy, kernel_v) is given, its radius must match the detector's. Each
    pixel is filtered with its patch's kernel, falling back to the detector's Gaussian, and the
    output also has psf_flux and psf_flux_err from a point-source fit at that pixel.
    """
    return merge_tile_labels(
        checkpoint(label_tiles(pixels, sky, detector, side, kernels))
    )


def label_tiles(
    pixels: DataFrame,
    sky: SkyMap,
    detector: DetectionConfig = DetectionConfig(),
    side: int = TILE_SIDE,
    kernels: DataFrame | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Label each tile, or just those in `only`, independently (step 1 of `detect_footprints`)."""
    halo = detector.radius + 1
    fit_columns = [] if kernels is None else PSF_FIT_COLUMNS

    def label_tile(
        key: tuple[pa.Scalar, ...], table: pa.Table, psf_table: pa.Table | None
    ) -> pa.Table:
        x, y, v, variance = (
            _flatten_to_numpy(table[name]) for name in SKY_PIXEL_COLUMNS
        )
        top, left = (y.min(), x.min()) if len(x) else (0, 0)
        planes = np.full(
            (2, y.max(initial=0) - top + 1, x.max(initial=0) - left + 1), np.nan
        )
        planes[:, y - top, x - left] = v, variance
        if psf_table is None:
            fit_planes, snr = (), detector.signal_to_noise(*planes)
        else:
            fit_planes = _fit_point_sources(
                planes, (top, left), psf_table, sky, detector
            )
            snr = fit_planes[0] / fit_planes[1]

        # depth is 0 on the tile's edge and -1 in the one-pixel halo owned by neighbouring tiles.
        rows, columns = np.nonzero(snr > detector.threshold)
        local_x = columns + left - key[0].as_py() * side
        local_y = rows + top - key[1].as_py() * side
        depth = np.min(
            [local_x, local_y, side - 1 - local_x, side - 1 - local_y], axis=0
        )
        rows, columns, depth = (
            rows[depth >= -1],
            columns[depth >= -1],
            depth[depth >= -1],
        )
        pixel_ids = (rows + top) * sky.size + columns + left
        return pa.table(
            {
                **{
                    name: np.full(len(rows), value.as_py())
                    for name, value in zip(TILE_KEYS, key)
                },
                "grid_x": (columns + left).astype(np.int32),
                "grid_y": (rows + top).astype(np.int32),
                "v": planes[0, rows, columns],
                "variance": planes[1, rows, columns],
                "snr": snr[rows, columns],
                "is_peak": is_local_peak(snr, rows, columns),
                "label": pixel_ids[
                    label_connected_components(rows, columns, snr.shape)
                ],
                "depth": depth,
                **{
                    name: plane[rows, columns]
                    for name, plane in zip(fit_columns, fit_planes, strict=True)
                },
            }
        )

    if "origin" in pixels.columns:
        tiles = _retile_patches(pixels, sky, side, halo)
    else:
        tiles = _explode_to_tiles(
            pixels.select(*SKY_PIXEL_COLUMNS), "grid_{}", 1, side, halo
        )
    tiles = (
        tiles if only is None else tiles.join(only, TILE_KEYS, "left_semi")
    ).groupBy(*TILE_KEYS)
    schema = ", ".join(
        [LABELLED_PIXEL_SCHEMA, *(f"{name} double" for name in fit_columns)]
    )
    if kernels is None:
        return tiles.applyInArrow(
            lambda key, table: label_tile(key, table, None), schema
        )
    taps = expr("sort_array(collect_list(struct(dy, dx, kernel_v))).kernel_v AS taps")
    tile_kernels = explode_dependent_tiles(
        kernels.groupBy(*PATCH).agg(taps), sky, detector, side
    )
    return tiles.cogroup(tile_kernels.groupBy(*TILE_KEYS)).applyInArrow(
        label_tile, schema
    )


def explode_dependent_tiles(
    patches: DataFrame, sky: SkyMap, detector: DetectionConfig, side: int = TILE_SIDE
) -> DataFrame:
    """Explode each patch row into one row per tile whose labels depend on that patch."""
    origin_template = f"p{{}} * {sky.patch_size}L"
    return _explode_to_tiles(
        patches, origin_template, sky.patch_size, side, detector.radius + 1
    )


def merge_tile_labels(labelled: DataFrame) -> DataFrame:
    """Merge materialized `label_tiles` output across tiles (step 2 of `detect_footprints`)."""
    fit_columns = [name for name in PSF_FIT_COLUMNS if name in labelled.columns]
    boundary_pixels = labelled.where("depth <= 0").groupBy("grid_x", "grid_y")
    label_sets = boundary_pixels.agg(collect_set("label").alias("labels"))
    roots = connected_components(
        label_sets.selectExpr("explode(labels) a", "array_min(labels) b")
    )
    joined = labelled.where("depth >= 0").join(
        roots.side(), expr("label = node"), "left"
    )
    footprints = joined.withColumn("source_id", coalesce("root", "label"))
    return footprints.select(
        "grid_x", "grid_y", "source_id", "snr", "v", "variance", "is_peak", *fit_columns
    )


def compute_patch_snr(
    coadd: DataFrame,
    sky: SkyMap,
    detector: DetectionConfig,
    group_keys: Sequence[str],
    side: int = TILE_SIDE,
) -> DataFrame:
    """Return the inner pixels of patch tiles and their snr as arrays, grouped by `group_keys`."""
    halo = detector.radius

    def compute_tile_snr(chunks):
        chunks = list(chunks)
        x, y, v, variance = (
            np.concatenate([getattr(c, name) for c in chunks])
            for name in SKY_PIXEL_COLUMNS
        )
        rows = y - chunks[0].tile_y * side
        columns = x - chunks[0].tile_x * side
        planes = np.full((2, rows.max() + halo + 1, columns.max() + halo + 1), np.nan)
        planes[:, rows + halo, columns + halo] = v, variance
        snr = detector.signal_to_noise(*planes)[rows + halo, columns + halo]
        in_tile = (np.minimum(rows, columns) >= 0) & (np.maximum(rows, columns) < side)
        yield [values[in_tile] for values in (x, y, v, variance, snr)]

    schema = f"{PIXEL_ARRAYS_SCHEMA}, snr array<double>"
    tiles = _retile_patches(coadd, sky, side, halo, group_keys)
    return map_groups(tiles, [*group_keys, *TILE_KEYS], compute_tile_snr, schema)


def _explode_to_tiles(
    boxes: DataFrame, origin_template: str, length: int, side: int, halo: int
) -> DataFrame:
    """Explode square boxes into one row per tile they overlap, including the tile's halo.

    `origin_template` is a SQL expression for the box origin, with `{}` in place of the axis name.
    """
    for axis in "xy":
        bounds = (
            f"{origin_template.format(axis)} + {offset}"
            for offset in (-halo, length - 1 + halo)
        )
        first, last = (f"greatest({bound}, 0) div {side}" for bound in bounds)
        boxes = boxes.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS tile_{axis}"
        )
    return boxes


def _retile_patches(
    coadd: DataFrame,
    sky: SkyMap,
    side: int,
    halo: int,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Split the inner pixels of patch tiles into one row of arrays per overlapping detection tile."""

    def split_tile(tile):
        inner_origin = np.array([tile.py, tile.px]) * sky.patch_size
        tile_origin = inner_origin - sky.border + tile.origin
        start = np.maximum(tile_origin, inner_origin)
        end = np.minimum(tile_origin + tile.shape, inner_origin + sky.patch_size)
        first = np.maximum(start - halo, 0) // side
        last = (end - 1 + halo) // side
        for tile_index in map(np.array, product(*map(range, first, last + 1))):
            low = np.maximum(start, tile_index * side - halo)
            shape = np.maximum(np.minimum(end, (tile_index + 1) * side + halo) - low, 0)
            window = box_slices(low - tile_origin, shape)
            v, variance = (
                get_plane_array(tile, plane)[window] for plane in ("image", "variance")
            )
            y, x = np.nonzero(~np.isnan(v))
            if len(y):
                yield tile_index[1], tile_index[0], x + low[1], y + low[0], v[
                    y, x
                ], variance[y, x]

    patch_tiles = coadd.select(
        *passthrough_columns, *PATCH, "origin", "shape", "image", "variance"
    )
    return map_rows(
        patch_tiles,
        split_tile,
        f"tile_x bigint, tile_y bigint, {PIXEL_ARRAYS_SCHEMA}",
        passthrough_columns,
    )


def _flatten_to_numpy(values: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(values) if pa.types.is_list(values.type) else values
    ).to_numpy()


def _fit_point_sources(
    planes: np.ndarray,
    origin: tuple,
    psf_table: pa.Table,
    sky: SkyMap,
    detector: DetectionConfig,
) -> np.ndarray:
    """Return the least-squares point-source flux and its error at every pixel of a tile."""
    radius = detector.radius
    size = sky.patch_size
    is_valid = ~np.isnan(planes[0])
    taps = gaussian_taps(detector.sigma**2, radius)
    default_kernel = np.outer(taps, taps) / taps.sum() ** 2
    kernels = {
        (r["py"], r["px"]): np.reshape(r["taps"], default_kernel.shape)
        for r in psf_table.to_pylist()
    }

    padded = np.pad(
        [*np.where(is_valid, planes, 0), is_valid], [(0, 0), *[(radius, radius)] * 2]
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        padded, default_kernel.shape, axis=(1, 2)
    )
    sums = np.full((3, *is_valid.shape), np.nan)
    patch_ranges = (
        range(start // size, (start + n - 1) // size + 1)
        for start, n in zip(origin, is_valid.shape)
    )
    for patch in product(*patch_ranges):
        box = tuple(
            slice(max(p * size - start, 0), (p + 1) * size - start)
            for p, start in zip(patch, origin)
        )
        if is_valid[box].any():
            kernel = kernels.get(patch, default_kernel)
            for total, values, power in zip(sums, windows, (1, 2, 2), strict=True):
                total[box] = np.einsum("yxij,ij->yx", values[box], kernel**power)
    signal, noise_variance, normalization = np.where(is_valid, sums, np.nan)
    return np.stack([signal, np.sqrt(noise_variance)]) / normalization


def measure_sky_sources(footprints: DataFrame, sky: SkyMap) -> DataFrame:
    """Build a source catalog from `detect_footprints`, assigning each source to its peak's patch.

    If point sources were fitted, also include peak_snr and the fit at the highest-snr pixel.
    """
    pixels = footprints.withColumnsRenamed({"grid_x": "x", "grid_y": "y"})
    pixels = pixels.withColumn("width", lit(sky.size))
    fit_aggregates = []
    fit_columns = []
    if PSF_FIT_COLUMNS[0] in pixels.columns:
        fit_aggregates = [
            f"min(struct(-snr, y, x, snr AS peak_snr, {', '.join(PSF_FIT_COLUMNS)})) AS best"
        ]
        fit_columns = [f"best.{name}" for name in ("peak_snr", *PSF_FIT_COLUMNS)]
    patch_exprs = [f"int(peak_{axis} div {sky.patch_size}) AS p{axis}" for axis in "xy"]
    return _measure_sources(pixels, fit_aggregates).selectExpr(
        "source_id", *patch_exprs, *MEASUREMENT_COLUMNS, *fit_columns
    )


def _measure_sources(
    footprints: DataFrame, extra_aggregates: Sequence[str]
) -> DataFrame:
    """Compute area, flux, peak, centroid and second moments for each source.

    Expects columns (source_id, width, x, y, v, variance). Moments are weighted by the positive flux
    and taken relative to the source's first pixel, which is derived from its id. This needs only
    one aggregation and avoids precision loss at large coordinates.
    """
    offsets = footprints.selectExpr(
        "*",
        "greatest(v, 0D) AS w",
        "double(x - source_id % width) AS dx",
        "double(y - source_id div width) AS dy",
    )
    moment_terms = {
        "ex": "dx",
        "ey": "dy",
        "exx": "dx * dx",
        "eyy": "dy * dy",
        "exy": "dx * dy",
    }
    aggregates = [
        "int(count(*)) AS area",
        "sum(v) AS flux",
        "sqrt(sum(variance)) AS flux_err",
        "min(struct(-v AS depth, y, x)) AS top",
        "max(x - dx) AS x0",
        "max(y - dy) AS y0",
        *(
            f"try_divide(sum(w * {term}), sum(w)) AS {name}"
            for name, term in moment_terms.items()
        ),
    ]
    source_stats = offsets.groupBy("source_id").agg(
        *map(expr, [*aggregates, *extra_aggregates])
    )
    return source_stats.selectExpr(
        "*",
        "-top.depth AS peak",
        "top.x AS peak_x",
        "top.y AS peak_y",
        "x0 + ex AS cx",
        "y0 + ey AS cy",
        "abs(exx - ex * ex) AS mxx",
        "abs(eyy - ey * ey) AS myy",
        "exy - ex * ey AS mxy",
    )


def count_sources(sources: DataFrame, patches: DataFrame) -> DataFrame:
    """Count sources per patch, including empty patches. `patches` may contain duplicates."""
    counts = patches.selectExpr("px", "py", "0 AS n").union(
        sources.selectExpr("px", "py", "1")
    )
    return counts.groupBy("px", "py").agg(F.sum("n").alias("n_sources"))


def label_connected_components(
    rows: np.ndarray, columns: np.ndarray, shape: tuple
) -> np.ndarray:
    """Given pixels in row-major order, return the index of the first pixel in each one's component."""
    parent = np.arange(len(rows))
    index = np.full((shape[0] + 2, shape[1] + 2), -1, np.int32)
    index[rows + 1, columns + 1] = parent
    neighbours = np.ravel(
        [
            index[rows + 1 + dy, columns + 1 + dx]
            for dy, dx in PRECEDING_NEIGHBOUR_OFFSETS
        ]
    )
    edges = np.stack([neighbours, np.tile(parent, len(PRECEDING_NEIGHBOUR_OFFSETS))])[
        :, neighbours >= 0
    ]
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent


def is_local_peak(snr: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return whether each pixel's snr exceeds all eight neighbours; the lower pixel id wins ties."""
    padded = np.pad(snr, 1, constant_values=np.nan)
    pixel_snr = snr[rows, columns]
    is_suppressed = np.zeros(len(rows), bool)
    for dy, dx in PRECEDING_NEIGHBOUR_OFFSETS:
        is_suppressed |= padded[rows + 1 + dy, columns + 1 + dx] >= pixel_snr
        is_suppressed |= padded[rows + 1 - dy, columns + 1 - dx] > pixel_snr
    return ~is_suppressed
