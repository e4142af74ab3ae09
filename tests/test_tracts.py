"""Compare fibre tracts with a step-by-step reference implementation."""

from itertools import groupby

import numpy as np

from lumatile.operators.mri.tracts import TrackingConfig, trace_tracts
from lumatile.queries import diffusion
from tests.support.compare import assert_same_rows, rows_of

VOXELS_SCHEMA = "subject_id long, x int, y int, z int, fa double, e1_x double, e1_y double, e1_z double"


def reference_path(
    seed: tuple, sign: int, field: dict, config: TrackingConfig
) -> list[tuple]:
    """Return the position and anisotropy at each step. `field` maps voxels to (fa, *direction)."""
    point = np.array(seed, float)
    voxel = seed
    visited = set()
    steps = []
    direction = sign * np.array(field[seed][1:])
    while True:
        point = point + config.step * direction
        next_voxel = tuple(np.floor(point + 0.5).astype(int).tolist())
        if next_voxel not in field or next_voxel in visited:
            return steps
        if abs(cosine := direction @ field[next_voxel][1:]) < config.min_cosine:
            return steps
        visited |= {voxel} - {next_voxel}
        voxel = next_voxel
        direction = np.sign(cosine) * np.array(field[next_voxel][1:])
        steps.append((*point, field[next_voxel][0]))


def reference_tract(
    seed: tuple, field: dict, config: TrackingConfig = TrackingConfig()
) -> np.ndarray:
    backward, forward = (reference_path(seed, sign, field, config) for sign in (-1, 1))
    return np.array([*reversed(backward), (*seed, field[seed][0]), *forward])


def test_fibre_tracts_query_matches_reference(spark, data_dir):
    keys = ["subject_id", "x", "y", "z"]
    white_matter = diffusion.anisotropy_maps(spark, data_dir).where("white_matter")
    voxels = white_matter.join(
        diffusion.tensor_eigen(spark, data_dir).where("e1_x IS NOT NULL"), keys
    )
    voxels = rows_of(voxels, *keys, "fa", "e1_x", "e1_y", "e1_z")
    expected = []
    for subject, rows in groupby(voxels, lambda row: row[0]):
        field = {row[1:4]: row[4:] for row in rows}
        for seed in field:
            tract = reference_tract(seed, field)
            endpoints = *tract[-1, :3], *tract[0, :3]
            expected.append(
                (subject, *seed, len(tract) - 1, *endpoints, tract[:, 3].mean())
            )
    assert max(row[4] for row in expected) > 5
    assert_same_rows(diffusion.fibre_tracts(spark, data_dir), expected)


def test_circular_path_stops_at_visited_voxel_regardless_of_partitioning(spark):
    field = {}
    for x, y in np.ndindex(25, 25):
        if 6 <= (radius := float(np.hypot(x - 12, y - 12))) <= 12:
            sign = (-1) ** (x * y)
            field[x, y, 3] = (
                0.3 + x / 50,
                sign * (12 - y) / radius,
                sign * (x - 12) / radius,
                0.0,
            )
    voxels = spark.createDataFrame(
        [(1, *voxel, *field[voxel]) for voxel in field], VOXELS_SCHEMA
    )
    config = TrackingConfig(step=0.7, min_cosine=0.8)

    tracts = trace_tracts(voxels.repartition(3), config, seeds_per_task=100).collect()

    assert len(tracts) == len(field) and max(tract.n_steps for tract in tracts) > 100
    for tract in tracts:
        seed = tract.x, tract.y, tract.z
        np.testing.assert_allclose(
            tract.points, reference_tract(seed, field, config)[:, :3]
        )
        assert tuple(tract.points[tract.seed_at]) == seed
    assert trace_tracts(voxels.limit(0)).isEmpty()
