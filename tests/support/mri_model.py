"""Brute-force reference MRI pipeline: processes full arrays per voxel, without tiling or Spark."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FACE_OFFSETS = [(1, 0, 0), (-1, 0, 0), (0, 1, 0), (0, -1, 0), (0, 0, 1), (0, 0, -1)]


def sum_face_neighbors(volume: np.ndarray) -> np.ndarray:
    padded = np.pad(volume.astype(float), 1)
    return sum(np.roll(padded, offset, (0, 1, 2)) for offset in FACE_OFFSETS)[
        1:-1, 1:-1, 1:-1
    ]


def noise(volume: np.ndarray) -> float:
    return np.sqrt(np.mean(6 / 7 * (volume - sum_face_neighbors(volume) / 6) ** 2))


def median_filter(image: np.ndarray, radius: int = 4, passes: int = 2) -> np.ndarray:
    for _ in range(passes):
        windows = sliding_window_view(
            np.pad(image, radius, "symmetric"), (2 * radius + 1,) * 3
        )
        image = np.median(windows, axis=(3, 4, 5))
    return image


def otsu(image: np.ndarray) -> float:
    lo, hi = image.min(), image.max()
    if lo == hi:
        return lo
    bins = np.minimum(np.floor(256 * (image - lo) / (hi - lo)), 255)
    splits = [(bins[bins <= k], bins[bins > k]) for k in range(255)]
    best_bin = np.argmax(
        [a.size * b.size * (a.mean() - b.mean()) ** 2 for a, b in splits]
    )
    return lo + (best_bin + 0.5) * (hi - lo) / 256


def non_local_means(
    volume, mask, patch_radius: int = 1, search_radius: int = 4, bias_power: int = 2
):
    sigma, width = noise(volume), 2 * patch_radius + 1
    result = np.where(mask, volume, 0.0)
    patches = sliding_window_view(
        np.pad(volume, patch_radius + search_radius, "reflect"), (width,) * 3
    )
    for x, y, z in np.argwhere(mask & (sigma > 0)):
        neighbors = patches[
            x : x + 2 * search_radius + 1,
            y : y + 2 * search_radius + 1,
            z : z + 2 * search_radius + 1,
        ]
        neighbors = neighbors.reshape(-1, width**3)
        distances = ((neighbors - neighbors[len(neighbors) // 2]) ** 2).sum(axis=1)
        weights = np.exp(-distances / (np.sqrt(2) * width**3 * sigma**2))
        mean_square = np.average(neighbors[:, width**3 // 2] ** 2, weights=weights)
        result[x, y, z] = np.sqrt(max(mean_square - 2 * sigma**bias_power, 0))
    return result


@dataclass
class Scan:
    """A diffusion scan indexed by (x, y, z, volume), with one b-value and b-vector per volume."""

    values: np.ndarray
    bvals: np.ndarray
    bvecs: np.ndarray

    @cached_property
    def design(self) -> np.ndarray:
        x, y, z = self.bvecs.T
        terms = self.bvals * np.array(
            [x * x, 2 * x * y, y * y, 2 * x * z, 2 * y * z, z * z]
        )
        return -np.vstack([terms, np.ones(len(x))]).T

    @cached_property
    def has_full_rank(self) -> bool:
        return np.linalg.matrix_rank(self.design, rtol=1e-6) == 7

    @cached_property
    def mask(self) -> np.ndarray | None:
        if self.bvals.min() > 10:
            return None
        smoothed = median_filter(self.values[..., self.bvals <= 10].mean(axis=-1))
        foreground = smoothed > otsu(smoothed)
        return foreground | (sum_face_neighbors(foreground) > 0)

    @cached_property
    def denoised(self) -> np.ndarray:
        volumes = np.moveaxis(self.values, -1, 0)
        return np.stack(
            [non_local_means(volume, self.mask) for volume in volumes], axis=-1
        )

    def fit(self, signal: np.ndarray, weighted: bool = True) -> list[float]:
        log_signal = np.log(np.maximum(signal, 1))
        beta = np.linalg.lstsq(self.design, log_signal)[0]
        if weighted:
            weights = np.exp(self.design @ beta)
            beta = np.linalg.lstsq(
                weights[:, None] * self.design, weights * log_signal
            )[0]
        return [*beta[:6], -beta[6]]

    def eigen(self, signal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower-clipped eigenvalues and sign-normalized eigenvector rows, largest first."""
        xx, xy, yy, xz, yz, zz, _ = self.fit(signal)
        eigvals, eigvecs = np.linalg.eigh([[xx, xy, xz], [xy, yy, yz], [xz, yz, zz]])
        oriented_eigvecs = [
            v * np.sign(v[np.argmax(np.abs(v))]) for v in eigvecs.T[::-1]
        ]
        return np.maximum(eigvals[::-1], 1e-6 / -self.design.min()), np.array(
            oriented_eigvecs
        )

    def measures(self, signal: np.ndarray) -> tuple[float, float]:
        eigvals, _ = self.eigen(signal)
        md = eigvals.mean()
        return np.sqrt(1.5) * np.linalg.norm(eigvals - md) / np.linalg.norm(eigvals), md

    def maps(self, values: np.ndarray) -> list[tuple]:
        """Return one (x, y, z, inside, fa, md, white_matter) row per voxel."""
        rows = []
        for voxel, inside in np.ndenumerate(self.mask):
            fa, md = self.measures(values[voxel]) if inside else (0.0, 0.0)
            rows.append((*voxel, inside, fa, md, fa > 0.2))
        return rows
