"""Mosaicking a visit's warped sensors into a single image per patch."""

from collections import Counter, namedtuple
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from lumatile.model import EXPOSURE, NOT_CLEAN_MASK, PATCH, WARP_KEYS, SkyMap
from lumatile.operators.arrow import map_groups, map_rows
from lumatile.operators.sky.coadd import VARIANCE_CLIP_RULE
from lumatile.operators.sky.exposures import PLANE_SCHEMA, Planes, planes_of
from lumatile.operators.staging import checkpoint
from lumatile.operators.tiles import BOX_SCHEMA, SQUARE_SIDE, box_slices

# A patch's mosaics are finalized in at most this many tasks, which bounds the number of partial
# sums that downstream stacking has to merge.
TASKS_PER_PATCH = 1024

TILE_SCHEMA = f"extent array<int>, {BOX_SCHEMA}, {PLANE_SCHEMA}, winner array<int>"
PART_SCHEMA = f"flux_mag0 double, ccds array<int>, n_good array<int>, {TILE_SCHEMA}"
Part = namedtuple(
    "Part", "flux_mag0 ccds n_good extent origin shape image variance mask winner"
)


def mosaic(
    warps: DataFrame,
    sky: SkyMap,
    side: int = SQUARE_SIDE,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Build one tiled image per visit and patch, on the zero point of its lowest-numbered sensor.

    `extra_keys` are additional grouping columns, such as the band. Where sensors overlap, the
    highest-numbered takes precedence and is recorded in the `winner` plane. Every tile carries its
    mosaic's stacking `weight`, and one tile lists each sensor's valid and used pixel counts in
    `inputs`.

    Sensors are streamed and overlaid tile by tile. Only the overlaid tiles are grouped to compute
    the zero point and weight, so a group holds one patch of data regardless of the sensor count.
    """
    keys = [*extra_keys, *PATCH, "visit"]
    partition_by = [*extra_keys, *PATCH, pmod(xxhash64("visit"), lit(TASKS_PER_PATCH))]
    schema = f"""flux_mag0 double, weight double,
                  inputs array<struct<ccd int, n_good int, n_won int>>, {TILE_SCHEMA}"""
    if sky.outer_size <= side:
        return map_groups(
            warps,
            keys,
            lambda tiles: _finish(overlay_sensors(tiles, side)),
            schema,
            ["ccd"],
            partition_by,
        )

    split_warp = partial(cut_warp, side=side)
    passthrough_columns = [*keys, "ccd", "flux_mag0", "extent"]
    pieces = map_rows(
        warps,
        split_warp,
        f"row int, col int, {BOX_SCHEMA}, {PLANE_SCHEMA}",
        passthrough_columns,
    )
    parts = map_groups(
        pieces,
        [*keys, "row", "col"],
        lambda p: overlay_sensors(p, side),
        PART_SCHEMA,
        ["ccd"],
    )
    return map_groups(parts, keys, _finish, schema, ["origin"], partition_by)


def cut_warp(tile: tuple, side: int) -> Iterator[tuple]:
    """Split a warp along its patch's tile grid, yielding row, col, box and planes. Runs on executors."""
    planes = planes_of(tile)
    start = np.array(tile.origin)
    end = start + tile.shape
    for tile_index in product(*map(range, start // side, -(-end // side))):
        origin = np.maximum(np.multiply(tile_index, side), start)
        shape = np.minimum(np.multiply(tile_index, side) + side, end) - origin
        if not np.isnan((piece := planes.box(origin - start, shape)).image).all():
            yield *tile_index, origin, shape, *piece


def overlay_sensors(pieces: Iterator[tuple], side: int) -> Iterator[Part]:
    """Overlay pieces, sorted by sensor, into one tile on the zero point of the first piece."""
    first = next(pieces)
    origin = tuple(start - start % side for start in first.origin)
    shape = tuple(
        min(side, n - start) for start, n in zip(origin, first.extent, strict=True)
    )
    canvas = Planes.blank(shape)
    winner = np.zeros(shape, np.int32)
    valid_counts = Counter()
    for piece in chain([first], pieces):
        box = np.subtract(piece.origin, origin), piece.shape
        source = planes_of(piece)
        target = canvas.box(*box)
        source, has_data = source.scaled(first.flux_mag0 / piece.flux_mag0), ~np.isnan(
            source.image
        )
        for plane, values in zip(
            (*target, winner[box_slices(*box)]), (*source, piece.ccd)
        ):
            np.copyto(plane, values, where=has_data)
        valid_counts[piece.ccd] += np.count_nonzero(has_data)
    ccds, n_good = np.transpose(list(valid_counts.items()))
    yield Part(
        first.flux_mag0, ccds, n_good, first.extent, origin, shape, *canvas, winner
    )


def _finish(parts: Iterable[Part]) -> Iterator[tuple]:
    parts = list(parts)
    zero_point = min(parts, key=lambda part: part.ccds[0]).flux_mag0
    tiles = [planes_of(part).scaled(zero_point / part.flux_mag0) for part in parts]
    valid_counts, used_counts = Counter(), Counter()
    for part in parts:
        valid_counts.update(dict(zip(part.ccds, part.n_good, strict=True)))
        used_counts.update(
            dict(zip(*np.unique_counts(part.winner[~np.isnan(part.image)])))
        )

    inputs = [
        (ccd, valid_counts[ccd], used_counts[ccd]) for ccd in sorted(valid_counts)
    ]
    weight = compute_stacking_weight(tiles)
    for part, planes in zip(parts, tiles, strict=True):
        yield zero_point, weight, inputs, part.extent, part.origin, part.shape, *planes, part.winner
        inputs = None


def provenance(patch_list: DataFrame, mosaics: DataFrame) -> DataFrame:
    """Return one row per exposure and assigned patch, with its contribution to the mosaic.

    n_good counts its valid pixels and n_won those used in the mosaic. n_ccds is the number of its
    visit's sensors assigned to the patch, and weight is the stacking weight of their mosaic.
    """
    patch_list = checkpoint(patch_list)
    mosaics = checkpoint(
        mosaics.where("inputs IS NOT NULL").select(*WARP_KEYS, "weight", "inputs")
    )
    inputs = mosaics.selectExpr(*WARP_KEYS, "inline(inputs)")
    visits = patch_list.groupBy(*WARP_KEYS).agg(expr("int(count(*)) AS n_ccds"))
    weighted = visits.join(mosaics.select(*WARP_KEYS, "weight"), WARP_KEYS, "left")
    joined = patch_list.join(weighted, WARP_KEYS).join(
        inputs, [*WARP_KEYS, "ccd"], "left"
    )
    counts = [f"coalesce({name}, 0) AS {name}" for name in ("n_good", "n_won")]
    return joined.selectExpr(*EXPOSURE, *PATCH, *counts, "n_ccds", "weight")


def compute_stacking_weight(tiles: list[Planes]) -> float | None:
    """Compute the weight of an in-memory mosaic, using the same rule as `coadd.compute_visit_weights`."""
    variances = np.concatenate(
        [tile.usable(NOT_CLEAN_MASK).variance for tile in tiles], axis=None
    )
    inliers = VARIANCE_CLIP_RULE.survivors(variances[~np.isnan(variances)])
    return 1 / inliers.mean() if inliers.size else None
