"""Synthetic scans and sky images with known ground truth."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumatile.model import SMALL_PATCHES
from lumatile.sources.tables import SCHEMAS

START_TIME = datetime(2024, 3, 1, 3)

# Two b0 (unweighted) volumes and seven diffusion gradient directions.
BVALS = np.array([5, 1000, 1000, 1000, 1000, 10, 1000, 1000, 2000], float)
DIRECTIONS = np.transpose(
    [
        [1, 1, 0, 0, 1, 0, 1, 0, 1],
        [0, 0, 1, 0, 1, 1, 0, 1, -1],
        [0, 0, 0, 1, 0, 0, 1, 1, 1],
    ]
)
BVECS = DIRECTIONS / np.linalg.norm(DIRECTIONS, axis=1, keepdims=True)
FIBRE = np.array([1.7e-3, 0.3e-3, 0.3e-3])
TISSUE = np.array([0.8e-3] * 3)


def make_raw_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with a raw table's schema, filling omitted columns with nulls."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def make_image_df(
    spark: SparkSession, images: dict, element_type: str = "double"
) -> DataFrame:
    """Create a DataFrame of whole-image tiles from arrays keyed by (subject_id, vol)."""
    rows = [
        (*key, values.shape, [0] * values.ndim, values.shape, values.ravel().tolist())
        for key, values in images.items()
    ]
    geometry_ddl = "extent array<int>, origin array<int>, shape array<int>"
    return spark.createDataFrame(
        rows, f"subject_id long, vol int, {geometry_ddl}, data array<{element_type}>"
    )


def collect_images(tiles_df: DataFrame, *keys: str, plane: str = "data") -> dict:
    """Collect tiles and assemble them into one array per key."""
    images = {}
    for tile in tiles_df.collect():
        image = images.setdefault(
            tuple(tile[key] for key in keys), np.full(tile.extent, np.nan)
        )
        slices = tuple(
            slice(start, start + n)
            for start, n in zip(tile.origin, tile.shape, strict=True)
        )
        image[slices] = np.array(tile[plane], float).reshape(tile.shape)
    return images


def make_head_scan(shape: tuple, noise: float = 8.0, seed: int = 0) -> np.ndarray:
    """Simulate an (x, y, z, vol) ellipsoid: x-aligned fibres at low x, isotropic at high x."""
    coords = np.indices(shape)
    axes = zip(coords, shape, strict=True)
    radius_sq = sum(((c - (n - 1) / 2) / max(0.4 * n, 3)) ** 2 for c, n in axes)
    diffusivities = np.where((coords[0] < shape[0] / 2)[..., None], FIBRE, TISSUE)
    signal = (60 + 940 / (1 + radius_sq**4))[..., None] * np.exp(
        -BVALS * (diffusivities @ BVECS.T**2)
    )
    return (signal + np.random.default_rng(seed).normal(0, noise, signal.shape)).astype(
        "f4"
    )


def make_volume_upload(
    upload_id: int, subject: int, vol: int, values: np.ndarray, **overrides
) -> dict:
    return {
        "upload_id": upload_id,
        "subject_id": subject,
        "vol": vol,
        **dict(zip(("nx", "ny", "nz"), values.shape, strict=True)),
        "voxels": values.astype(float).ravel().tolist(),
        "uploaded_at": START_TIME + timedelta(hours=upload_id),
    } | overrides


def format_gradient_files(bvals=BVALS, bvecs=BVECS) -> dict[str, str]:
    rows = ["\t".join(f"{c:.6e}" for c in axis) for axis in np.transpose(bvecs)]
    return {
        "bvals": " " + "  ".join(f"{b:g}" for b in bvals) + "\n",
        "bvecs": "\r\n".join(rows),
    }


def gradient_files(subject: int, files: dict) -> list[dict]:
    return [
        {
            "subject_id": subject,
            "file_name": name,
            "body": body,
            "modified_at": START_TIME,
        }
        for name, body in files.items()
    ]


def make_wcs(
    grid_x: float, grid_y: float, degrees: float = 0.0, mirrored: bool = False
) -> dict:
    """Build a WCS mapping sensor pixel (0, 0) to a grid position, near the grid's pixel scale."""
    sky_grid = SMALL_PATCHES
    pixel_scale = SMALL_PATCHES.pixel_arcsec / 3600
    east, north = np.radians(
        [
            (sky_grid.centre - grid_x) * pixel_scale,
            (grid_y - sky_grid.centre) * pixel_scale,
        ]
    )
    separation = 2 * np.arctan(np.hypot(east, north) / 2)
    bearing = np.arctan2(east, north)
    sin_dec = np.sin(np.radians(sky_grid.dec))
    cos_dec = np.cos(np.radians(sky_grid.dec))
    east_component = np.sin(separation) * np.sin(bearing)
    north_component = np.sin(separation) * np.cos(bearing)
    a = 0.97 * pixel_scale * np.cos(np.radians(degrees))
    b = 0.97 * pixel_scale * np.sin(np.radians(degrees))
    parity = -1 if mirrored else 1
    return {
        "crval1": sky_grid.ra
        + np.degrees(
            np.arctan2(
                east_component, cos_dec * np.cos(separation) - sin_dec * north_component
            )
        ),
        "crval2": np.degrees(
            np.arcsin(sin_dec * np.cos(separation) + cos_dec * north_component)
        ),
        "crpix1": 1.0,
        "crpix2": 1.0,
        "cd1_1": -a * parity,
        "cd1_2": b,
        "cd2_1": b * parity,
        "cd2_2": a,
    }


def make_star_field(shape: tuple, stars: list[tuple], sigma: float = 1.1) -> np.ndarray:
    """Render Gaussian stars, given as (x, y, amplitude), on a zero background."""
    y, x = np.indices(shape)
    return sum(
        (
            amplitude * np.exp(-((x - sx) ** 2 + (y - sy) ** 2) / (2 * sigma**2))
            for sx, sy, amplitude in stars
        ),
        np.zeros(shape),
    )


def make_exposure_upload(
    upload_id: int, visit: int, ccd: int, stars: np.ndarray, **overrides
) -> dict:
    """Build an upload row for a star field on a noisy sky gradient, near the grid centre."""
    rng, (height, width) = np.random.default_rng(upload_id), stars.shape
    image = stars + 100 + 0.1 * np.arange(width) + rng.normal(0, 2, stars.shape)
    return {
        "upload_id": upload_id,
        "visit": visit,
        "ccd": ccd,
        "pointing": "deep",
        "band": "g",
        "width": width,
        "height": height,
        "wcs": make_wcs(49000.3, 49000.6),
        "flux_mag0": 6e10,
        "seeing": 1.1,
        "image": image.ravel().tolist(),
        "variance": (rng.uniform(3.5, 4.5, stars.shape) + stars / 10).ravel().tolist(),
        "mask": [0] * stars.size,
        "observed_at": START_TIME + timedelta(hours=5 * upload_id),
        "uploaded_at": START_TIME + timedelta(hours=7 * upload_id),
    } | overrides


def make_warp_rows(
    visit: int, px: int, py: int, values: np.ndarray, variance=1.0, mask=0
) -> list[dict]:
    """Build one row per warp pixel; variance and mask may be arrays or scalars."""
    variance, mask = np.broadcast_to(variance, values.shape), np.broadcast_to(
        mask, values.shape
    )
    return [
        {"visit": visit, "px": px, "py": py, "x": x, "y": y, "v": float(v)}
        | {"variance": float(variance[y, x]), "mask": int(mask[y, x])}
        for (y, x), v in np.ndenumerate(values)
    ]


def make_warp_header(visit: int, px: int, py: int, **overrides) -> dict:
    timestamp = START_TIME + timedelta(days=1.3 * visit)
    metadata = {"flux_mag0": 6e10, "seeing": 1.0 + visit / 50, "observed_at": timestamp}
    return {
        "visit": visit,
        "px": px,
        "py": py,
        **metadata,
        "written_at": timestamp,
    } | overrides
