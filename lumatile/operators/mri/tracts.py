"""Fibre tractography along each voxel's principal diffusion direction (Mori 1999, Basser 2000).

A streamline can reach any part of the brain, so spatial tiling would cost a shuffle for every
tile boundary crossed. The *seeds* are sharded instead. Each shard gets a copy of its subject's
trackable voxels, which are fewer than the voxels of one volume and far smaller than the
output tracts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, size

from lumatile.functions.diffusion import has_principal_direction, is_white_matter
from lumatile.model import SUBJECT_KEYS, XYZ
from lumatile.operators.arrow import pack_by_key, map_groups
from lumatile.operators.mri import tensors
from lumatile.operators.staging import checkpoint, stage

DIRECTION_COLUMNS = tensors.EIGENVECTOR_COLUMNS[:3]
SEEDS_PER_TASK = 1 << 15
SEED_BATCH_SIZE = 1 << 10
TRACT_SCHEMA = "x int, y int, z int, n_steps int, seed_at int, mean_fa double, points array<array<double>>"


@dataclass(frozen=True)
class TrackingConfig:
    """Tracking parameters: the step size in voxels and the cosine of the maximum turning angle."""

    step: float = 0.4
    min_cosine: float = 0.5

    def __post_init__(self):
        if not self.step > 0:
            raise ValueError("a step needs a positive length")


def select_trackable_voxels(eigen_tiles: DataFrame) -> DataFrame:
    """Select white matter voxels with a principal direction from `decompose_tensors` output.

    Each row includes the voxel's direction and fa.
    """
    cells = tensors.with_diffusion_metrics(
        tensors.voxels(eigen_tiles, tensors.EIGENVALUE_COLUMNS + DIRECTION_COLUMNS)
    )
    trackable = cells.where(
        col("inside") & is_white_matter() & has_principal_direction()
    )
    return trackable.select(*SUBJECT_KEYS, *XYZ, "fa", *DIRECTION_COLUMNS)


def trace_tracts(
    voxels: DataFrame,
    config: TrackingConfig = TrackingConfig(),
    seeds_per_task: int = SEEDS_PER_TASK,
) -> DataFrame:
    """Trace one tract through each trackable voxel, with `points` as (x, y, z) from tail to head.

    Streamlines are propagated forward and backward from the seed, which is at index `seed_at`. A
    streamline stops before entering a voxel that is not trackable, was already visited, or exceeds
    the maximum turning angle. There is no other length limit. `mean_fa` averages over all points.
    """
    packed = checkpoint(pack_by_key(voxels, SUBJECT_KEYS))
    n_shards = ceil(F.sum(size("fa")) / seeds_per_task).alias("ways")
    replicated = packed.join(
        stage(packed.groupBy(*SUBJECT_KEYS).agg(n_shards)).side(), SUBJECT_KEYS
    )
    replicated = replicated.selectExpr("*", "explode(sequence(0, ways - 1)) AS share")

    def trace_shard(group: Iterator[tuple]) -> Iterator[tuple]:
        packed_rows = list(group)
        field = _Field.of(packed_rows)
        seeds = np.arange(packed_rows[0].share, len(field.fa), packed_rows[0].ways)
        for start in range(0, len(seeds), SEED_BATCH_SIZE):
            yield from _trace_seed_batch(
                field, seeds[start : start + SEED_BATCH_SIZE], config
            )

    return map_groups(
        replicated, [*SUBJECT_KEYS, "share"], trace_shard, TRACT_SCHEMA
    ).drop("share")


def summarize_tracts(tracts: DataFrame) -> DataFrame:
    """Return each tract's seed, step count, endpoints and mean anisotropy."""
    endpoint_exprs = [
        f"element_at(points, {position})[{i}] AS {endpoint}_{axis}"
        for endpoint, position in (("head", -1), ("tail", 1))
        for i, axis in enumerate(XYZ)
    ]
    return tracts.selectExpr(*SUBJECT_KEYS, *XYZ, "n_steps", *endpoint_exprs, "mean_fa")


class _Field(NamedTuple):
    """A subject's sorted trackable voxels, with an index lookup grid over their bounding box."""

    places: np.ndarray
    directions: np.ndarray
    fa: np.ndarray
    corner: np.ndarray
    numbers: np.ndarray

    @staticmethod
    def of(packed_rows: list[tuple]) -> "_Field":
        def stack_columns(*names: str) -> np.ndarray:
            return np.hstack(
                [[getattr(row, name) for name in names] for row in packed_rows]
            ).T

        order = np.lexsort(stack_columns(*reversed(XYZ)).T)
        coords = stack_columns(*XYZ)[order]
        corner = coords.min(axis=0) - 1
        index_grid = np.full(coords.max(axis=0) - corner + 2, -1, np.int32)
        index_grid[*(coords - corner).T] = np.arange(len(coords))
        return _Field(
            coords,
            stack_columns(*DIRECTION_COLUMNS)[order],
            stack_columns("fa")[order, 0],
            corner,
            index_grid,
        )

    def voxels_at(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the voxel containing each point, or -1 if it is not trackable."""
        grid_coords = np.floor(points + 0.5).astype(int) - self.corner
        return self.numbers[
            *np.clip(grid_coords, 0, np.subtract(self.numbers.shape, 1)).T
        ]


def _trace_seed_batch(
    field: _Field, seeds: np.ndarray, config: TrackingConfig
) -> Iterator[tuple]:
    signs = np.tile([-1.0, 1.0], len(seeds))[:, None]
    streamline_ids, points, voxels = _propagate_streamlines(
        field, np.repeat(seeds, 2), signs, config
    )
    lengths = np.bincount(streamline_ids, minlength=len(signs))
    streamlines = np.split(
        points[np.argsort(streamline_ids, kind="stable")], np.cumsum(lengths)[:-1]
    )
    fa_sums = field.fa[seeds] + np.bincount(
        streamline_ids // 2, field.fa[voxels], len(seeds)
    )
    for seed, fa_sum, backward, forward in zip(
        field.places[seeds], fa_sums, streamlines[::2], streamlines[1::2]
    ):
        tract = np.vstack([backward[::-1], seed, forward])
        yield *seed.tolist(), len(tract) - 1, len(backward), fa_sum / len(tract), tract


def _propagate_streamlines(
    field: _Field, voxels: np.ndarray, signs: np.ndarray, config: TrackingConfig
) -> list[np.ndarray]:
    """Advance all streamlines in lockstep. Return the streamline id, point and voxel of each step."""
    streamline_ids = np.arange(len(voxels))
    points = field.places[voxels].astype(float)
    directions = signs * field.directions[voxels]
    steps = []
    visited = voxels[:, None].astype(np.int32)
    n_visited = np.ones(len(voxels), int)
    while len(streamline_ids):
        points = points + config.step * directions
        next_voxels = field.voxels_at(points)
        cosine = (field.directions[next_voxels] * directions).sum(axis=1)
        active = (next_voxels >= 0) & (np.abs(cosine) >= config.min_cosine)

        moved = np.flatnonzero(active & (next_voxels != voxels))
        moved_ids = streamline_ids[moved]
        active[moved] = (visited[moved_ids] != next_voxels[moved, None]).all(axis=1)
        if n_visited[moved_ids].max(initial=0) == visited.shape[1]:
            visited = np.hstack([visited, np.full_like(visited, -1)])
        visited[moved_ids, n_visited[moved_ids]] = next_voxels[moved]
        n_visited[moved_ids] += 1

        streamline_ids = streamline_ids[active]
        points = points[active]
        voxels = next_voxels[active]
        directions = (
            np.where(cosine[active, None] < 0, -1, 1) * field.directions[voxels]
        )
        steps.append((streamline_ids, points, voxels))
    return [np.concatenate(column) for column in zip(*steps, strict=True)]
