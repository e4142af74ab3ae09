"""Near-duplicate vector detection with multiprobe cross-polytope LSH (Andoni et al. 2015)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product
from math import acos, ceil, pi, prod, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    lit,
    nanvl,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from lumatile.llm import arrays
from lumatile.llm.batches import add_columns
from lumatile.llm.linking import MAX_SLOTS, SimilarityLinker, in_slot

# Cross-polytope dimension. Fixed so that recall is nearly independent of the input dimension.
AXES = 64
ROTATION_ROUNDS = 3
# A sketch holds the sign bits of SKETCH_BITS rotated components. A pair at the threshold is only
# filtered out if its Hamming distance is over SKETCH_DEVIATIONS standard deviations above the mean.
SKETCH_BITS, SKETCH_DEVIATIONS = 2 * AXES, 5
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH that buckets a vector by its nearest signed axis under each pseudo-random rotation.

    Each vector is indexed in one bucket in each of the `tables` and queries its `probes` most
    likely buckets per table for candidates. Each of the `rotations` multiplies the bucket count by
    128; the default suits up to about 100 million vectors per label. Use `recall` to evaluate
    other settings.
    """

    rotations: int = 3
    tables: int = 16
    probes: int = 4
    seed: int = 0

    def __post_init__(self):
        if min(self.rotations, self.tables, self.probes) < 1 or self.slots > MAX_SLOTS:
            raise ValueError(
                f"need a rotation, and 1 to {MAX_SLOTS} probes over all tables"
            )

    @property
    def slots(self) -> int:
        return self.tables * self.probes

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids with shape (vector, table, probe); probe 0 is the home bucket.

        Ids are 32-bit and local to a table, so some collide with more than four rotations.
        """
        rotated = (
            self._rotate(unit_vectors, table, self.rotations)
            for table in range(self.tables)
        )
        return np.stack(list(map(self._probe, rotated)), axis=1)

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return sign-bit sketches whose normalized Hamming distance approximates angle / pi."""
        signs = self._rotate(unit_vectors, self.tables, SKETCH_BITS // AXES) < 0
        return np.packbits(signs.reshape(len(unit_vectors), -1), axis=1).view(np.uint64)

    def recall(self, cosine: float, length: int = AXES, trials: int = 2000) -> float:
        """Estimate the fraction of random pairs with exactly this cosine that become candidates."""
        a, noise = np.random.default_rng(self.seed + 1).standard_normal(
            (2, trials, length)
        )
        a = _l2_normalize(a)
        orthogonal = _l2_normalize(noise - a * (a * noise).sum(axis=1, keepdims=True))
        b = cosine * a + sqrt(1 - cosine**2) * orthogonal
        collides = (self.buckets(a) == self.buckets(b)[:, :, :1]).any(axis=(1, 2))
        hamming_distances = np.bitwise_count(self.sketches(a) ^ self.sketches(b)).sum(
            axis=1
        )
        return float(
            (collides & (hamming_distances <= _max_hamming_distance(cosine))).mean()
        )

    def _rotate(
        self, unit_vectors: np.ndarray, stream_id: int, n_rotations: int
    ) -> np.ndarray:
        """Apply pseudo-random rotations and return an array with shape (vector, rotation, axis).

        Each rotation alternates random sign flips and Hadamard transforms.
        """
        padded_dim = max(AXES, 1 << (unit_vectors.shape[1] - 1).bit_length())
        rotated = np.zeros((padded_dim, 1, len(unit_vectors)), np.float32)
        rotated[: unit_vectors.shape[1], 0] = unit_vectors.T
        rng = np.random.default_rng([self.seed, stream_id])
        for signs in rng.choice(
            np.float32([-1, 1]), (ROTATION_ROUNDS, padded_dim, n_rotations, 1)
        ):
            rotated = hadamard_transform(rotated * signs)
        return np.ascontiguousarray(rotated[:AXES].T)

    def _probe(self, rotated: np.ndarray) -> np.ndarray:
        """Return the buckets to probe, in ascending order of squared gap to the nearest vertices."""
        # Positive floats sort like their bit patterns, so pack the vertex id into the low bits.
        vertex_ids = (2 * np.arange(AXES, dtype=np.uint32)) | (rotated < 0)
        ranked = np.sort(
            np.abs(rotated).view(np.uint32) & ~np.uint32(2 * AXES - 1) | vertex_ids
        )
        ranked = ranked[:, :, : -self.probes - 1 : -1].copy()
        vertices = ranked % (2 * AXES)
        magnitudes = ranked.view(np.float32)
        squared_gaps = (magnitudes[:, :, :1] - magnitudes) ** 2

        # A rank combination sorts after every combination that dominates it, so most can be pruned.
        all_combos = product(range(self.probes), repeat=self.rotations)
        combos = np.array(
            [c for c in all_combos if prod(rank + 1 for rank in c) <= self.probes]
        )
        costs = squared_gaps[:, np.arange(self.rotations), combos].sum(axis=2)
        best = combos[np.argsort(costs, axis=1, kind="stable")[:, : self.probes]]
        buckets = np.zeros(best.shape[:2], np.uint32)
        for rotation in range(self.rotations):
            selected = np.take_along_axis(
                vertices[:, rotation], best[:, :, rotation], axis=1
            )
            buckets = buckets * np.uint32(2 * AXES) + selected
        return buckets


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized fast Walsh-Hadamard transform in place along the first axis."""
    stride = 1
    while stride < len(values):
        pairs = values.reshape(len(values) // (2 * stride), 2, -1)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
        stride *= 2
    return values


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    hashing: CrossPolytopeHash = CrossPolytopeHash(),
    id: str = "vec_id",
    embedding: str = "embedding",
    label: str | None = "label",
    block_size: int = 512,
) -> DataFrame:
    """Cluster near-duplicate vectors by cosine similarity.

    Two vectors are linked if they have the same label and dimension and their cosine similarity,
    computed in double precision, is at least `threshold`. With `label=None`, labels are ignored.
    Every link is verified; `hashing.recall` estimates the fraction of true links that are found.
    The input is scanned twice: once for hashing and once to fetch the vectors that have candidates.

    Returns one row per integer `id`, with `n_links` (the number of directly linked vectors),
    `component_id` (the smallest id in its connected component) and `kept` (whether `id` equals
    `component_id`).

    A vector has no links if its label is null, or if it is null, empty or all zeros or has a null
    or non-finite element. Rows with the same id are deduplicated to one of them. Rows with a null
    id are not compared and yield a single kept row with a null component. Vectors may have any
    dimension, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    scope = lit(0) if label is None else when(col(label).isNotNull(), xxhash64(label))
    input_df = vectors.select(col(id).cast("long"), embedding, scope.cast("long"))
    input_df = input_df.toDF("id", "content", "scope")
    input_cols = (col("content"), col("scope"))
    schema = "digest binary, bytes long, probes array<int>, sketch array<long>"
    hashed_df = add_columns(
        input_df, partial(_hash_vectors, hashing=hashing), schema, *input_cols
    )

    def build_postings(nodes_df: DataFrame) -> DataFrame:
        exploded_df = nodes_df.selectExpr("*", "posexplode(probes) AS (slot, probe)")
        resident_expr = f"slot % {hashing.probes} = 0 AS resident"
        bucket_expr = (
            f"xxhash64(scope, bytes, slot div {hashing.probes}, probe) AS bucket"
        )
        return exploded_df.selectExpr("*", bucket_expr, resident_expr)

    def add_digests(df: DataFrame) -> DataFrame:
        return add_columns(df, _compute_digests, "digest binary", *input_cols).drop(
            "scope"
        )

    # By the triangle inequality, two vectors within half the threshold angle of a third are within
    # the threshold angle of each other.
    core_cosine = sqrt((1 + threshold) / 2) + ROUNDING_MARGIN
    linker = SimilarityLinker(
        post=build_postings,
        content=add_digests,
        verify=partial(_links, hashing=hashing, threshold=threshold),
        in_core=lambda a, b: nanvl(_cosine_similarity(a, b), lit(0.0)).between(
            core_cosine, 1.5
        ),
        block_size=block_size,
        max_flips=_max_hamming_distance(threshold),
    )
    return linker.classes(input_df, hashed_df.drop("content")).select(
        col("id").alias(id),
        "n_links",
        col("class_id").alias("component_id"),
        expr("id <=> class_id AS kept"),
    )


def _max_hamming_distance(cosine: float) -> int:
    flip_probability = acos(cosine) / pi
    expected = SKETCH_BITS * flip_probability
    return ceil(
        expected + SKETCH_DEVIATIONS * sqrt(expected * (1 - flip_probability) + 1)
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarity(a: Column, b: Column) -> Column:
    def dot(u: Column, v: Column) -> Column:
        products = zip_with(u, v, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    return try_divide(dot(a, b), F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def _iter_valid_vectors(
    vectors: pa.Array, scopes: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, matrix) per dimension for finite, nonzero vectors with a non-null scope."""
    dims = (
        pc.if_else(scopes.is_valid(), vectors.value_lengths(), 0)
        .fill_null(0)
        .to_numpy()
    )
    for dim in np.unique(dims[dims > 0]):
        rows = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(rows).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
        )
        is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        if is_valid.any():
            yield rows[is_valid], matrix[is_valid]


def _compute_digests(vectors: pa.Array, scopes: pa.Array) -> list[pa.Array]:
    digests = [None] * len(vectors)
    scope_ids = scopes.fill_null(0).to_numpy()
    for rows, matrix in _iter_valid_vectors(vectors, scopes):
        for row, vector in zip(rows, matrix):
            digests[row] = xxhash.xxh3_128_digest(
                scope_ids[row].tobytes() + vector.tobytes()
            )
    return [pa.array(digests, pa.binary())]


def _hash_vectors(
    vectors: pa.Array, scopes: pa.Array, hashing: CrossPolytopeHash
) -> tuple:
    byte_sizes = np.zeros(len(vectors), np.int64)
    probes = np.zeros((len(vectors), hashing.slots), np.uint32)
    sketches = np.zeros((len(vectors), SKETCH_BITS // 64), np.uint64)
    for rows, matrix in _iter_valid_vectors(vectors, scopes):
        unit_vectors = _l2_normalize(matrix)
        byte_sizes[rows] = unit_vectors[0].nbytes
        probes[rows] = hashing.buckets(unit_vectors).reshape(len(rows), -1)
        sketches[rows] = hashing.sketches(unit_vectors)
    return (
        *_compute_digests(vectors, scopes),
        byte_sizes,
        *map(arrays.pack_rows, (probes, sketches)),
    )


def _links(
    left: pa.RecordBatch,
    right: pa.RecordBatch,
    hashing: CrossPolytopeHash,
    threshold: float,
) -> np.ndarray:
    """Return a mask of candidate pairs that match on label and dimension and meet the threshold."""
    candidates = (
        _candidate_pair_condition(left, right, hashing)
        | _candidate_pair_condition(right, left, hashing).T
    )
    candidates &= left["scope"].to_numpy()[:, None] == right["scope"].to_numpy()
    dims = [batch["content"].value_lengths().to_numpy() for batch in (left, right)]
    is_similar = np.zeros_like(candidates)
    for dim in set(dims[0][candidates.any(axis=1)]) & set(dims[1]):
        rows = [np.flatnonzero(batch_dims == dim) for batch_dims in dims]
        a, b = (
            _l2_normalize(
                batch["content"]
                .take(indices)
                .flatten()
                .to_numpy()
                .reshape(len(indices), -1)
            )
            for batch, indices in zip((left, right), rows)
        )
        is_similar[np.ix_(*rows)] = a @ b.T >= threshold
    return candidates & is_similar


def _candidate_pair_condition(
    queries: pa.RecordBatch, indexed: pa.RecordBatch, hashing: CrossPolytopeHash
):
    """Return a mask of pairs where a query probes the home bucket of a vector with a smaller id.

    Each pair is counted only in the first slot where it collides.
    """
    probes = queries["probes"].flatten().to_numpy().reshape(-1, hashing.slots)
    home_buckets = (
        indexed["probes"]
        .flatten()
        .to_numpy()
        .reshape(-1, hashing.slots)[:, :: hashing.probes]
    )
    pending = queries["id"].to_numpy()[:, None] > indexed["id"].to_numpy()
    candidates = np.zeros_like(pending)
    may_collide = np.isin(
        probes[pending.any(axis=1)], home_buckets[pending.any(axis=0)], kind="sort"
    )
    for slot in np.flatnonzero(may_collide.any(axis=0)):
        collisions = pending & (
            probes[:, slot, None] == home_buckets[:, slot // hashing.probes]
        )
        candidates |= collisions & in_slot(queries, slot)[:, None]
        pending ^= collisions
        if not pending.any():
            break
    return candidates
