"""Jaccard similarity join on word shingles with a MinHash LSH forest (Bawa, Condie, Ganesan 2005).

Each tree is a trie of document labels, stored as a sorted table and searched bottom-up from each
document's leaf. Dissimilar pages that share a template cluster in a few subtries, so documents in
these hot buckets are matched with an exact prefix filter instead (Xiao et al. 2008).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from math import prod

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    size,
    xxhash64,
)

from lumatile.llm import arrays
from lumatile.llm.batches import add_columns, text_of, unique_column_name
from lumatile.llm.linking import MAX_SLOTS, HotBucketFilter, SimilarityLinker, in_slot
from lumatile.llm.words import Words
from lumatile.operators.groups import SaltedGroups
from lumatile.operators.staging import checkpoint, broadcast_if_small, stage

# A document's label in each tree is a long of eight digits, each one byte of a MinHash value.
TRIE_DEPTH = 8
DIGIT_BITS = 8
SHINGLE_CACHE_SIZE = 1 << 16
MAX_MATMUL_CELLS = 1 << 20


@dataclass(frozen=True)
class LshForest:
    """MinHash LSH forest that finds a pair with similarity `threshold` with probability `recall`.

    Recall is higher for pairs above the threshold.
    """

    threshold: float = 0.8
    shingle: int = 5
    recall: float = 0.999999
    trees: int = 48
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and self.shingle > 0 and 0 < self.trees <= MAX_SLOTS
        ):
            raise ValueError(
                f"need a threshold in (0, 1], a shingle, and 1 to {MAX_SLOTS} trees"
            )
        if not self.ascent:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall}"
            )

    @cached_property
    def ascent(self) -> list[tuple[int, int]]:
        """The (tree, prefix length) search steps, or an empty list if the recall is unreachable.

        The search starts from full labels and shortens the prefix one tree at a time, stopping
        once a pair at the threshold collides with the target probability.
        """
        steps, miss_probs = [], [1.0] * self.trees
        for length in range(TRIE_DEPTH, 0, -1):
            for tree in range(self.trees):
                steps.append((tree, length))
                miss_probs[tree] = 1 - self.threshold**length
                if 1 - prod(miss_probs) >= self.recall:
                    return steps
        return []

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def search(self, nodes: DataFrame) -> DataFrame:
        """Return the buckets (subtries) in which each document's `labels` may have candidates.

        The tries are range-partitioned, so even a subtrie holding most documents is split evenly.
        """
        leaves = nodes.selectExpr("id", "bytes", "posexplode(labels) AS (slot, label)")
        partitioned = leaves.repartitionByRange("slot", "label", "id")
        tries = partitioned.sortWithinPartitions("slot", "label")
        matches = checkpoint(tries.mapInArrow(self._climb, leaves.schema.toNullable()))
        return matches.withColumns(
            {"bucket": xxhash64("slot", "label"), "resident": lit(True)}
        )

    def _climb(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shorten each leaf's label until it matches an adjacent one or the recall is reached.

        Unmatched leaves are dropped, and the rest get their tree's shortest prefix in `ascent`.
        The first and last leaves of a batch are kept because their neighbours are in other batches.
        """
        min_lengths = np.full(self.trees, TRIE_DEPTH + 1)
        np.minimum.at(min_lengths, *np.transpose(self.ascent))
        for batch in batches:
            trees = batch["slot"].to_numpy()
            labels = batch["label"].to_numpy().view(np.uint64)
            diffs = np.where(
                trees[1:] == trees[:-1], labels[1:] ^ labels[:-1], ~np.uint64(0)
            )
            diffs = np.pad(diffs, 1)
            min_diffs = np.minimum(diffs[:-1], diffs[1:])
            matched = np.zeros(len(trees), bool)
            for length in range(TRIE_DEPTH, min_lengths.min() - 1, -1):
                pending = np.flatnonzero(~matched & (min_lengths[trees] <= length))
                matched[pending] = (
                    min_diffs[pending] >> DIGIT_BITS * (TRIE_DEPTH - length) == 0
                )
            shifts = (DIGIT_BITS * (TRIE_DEPTH - min_lengths[trees[matched]])).astype(
                np.uint64
            )
            prefixes = pa.array((labels[matched] >> shifts).view(np.int64))
            yield batch.filter(matched).drop_columns("label").append_column(
                "label", prefixes
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's sorted distinct shingle hashes and their digest (null if empty)."""
        words = Words(texts)
        lengths = np.minimum(words.counts, self.shingle)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        shingles = arrays.RollingHash(words.hashes()).of(
            starts, np.repeat(lengths, counts)
        )
        shingles, offsets = shingles.view(np.int64), arrays.lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        runs = arrays.run_offsets(shingles, arrays.parent_indices(offsets))
        shingles, offsets = shingles[runs[:-1]], np.searchsorted(runs, offsets)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end]) if end > start else None
            for start, end in pairwise(offsets.tolist())
        ]
        return arrays.pack_lists(shingles, offsets), pa.array(digests, pa.binary())

    def sketch(self, texts: pa.Array) -> tuple:
        """Return each text's digest, shingle set size in bytes, and MinHash label per tree."""
        sets, digests = self.shingle_sets(texts)
        shingles, offsets = arrays.unpack_lists(sets)
        shingles = shingles.astype(np.uint32) | 1
        rng = np.random.default_rng(self.seed)
        factors = (
            rng.integers(1 << 32, size=self.trees * TRIE_DEPTH, dtype=np.uint32) | 1
        )

        signatures = np.zeros((len(texts), len(factors)), np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        for start, end in pairwise(
            arrays.run_offsets(offsets[non_empty] // SHINGLE_CACHE_SIZE)
        ):
            rows = non_empty[start:end]
            chunk = shingles[offsets[rows[0]] : offsets[rows[-1] + 1]]
            starts, permuted = offsets[rows] - offsets[rows[0]], np.empty_like(chunk)
            minima = [
                np.minimum.reduceat(np.multiply(chunk, f, permuted), starts)
                for f in factors
            ]
            signatures[rows] = np.transpose(minima)
        labels = arrays.mix64(signatures.astype(np.uint64)).astype(np.uint8).view("<i8")
        return digests, 8 * np.diff(offsets), arrays.pack_rows(labels)

    def links(self, left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the candidate pairs whose exact similarity meets the threshold."""
        return self._verified(left, right, self._candidates(left, right))

    def rare_prefixes(self, sets: DataFrame) -> DataFrame:
        """Build prefix filter postings: enough rare shingles that any similar set must share one.

        The smaller set of a pair overlaps by a larger fraction, so its indexing prefix (`host`) is
        shorter than the probing prefix. Shingles unique to one set sort first and are not emitted,
        so a page with enough unique text is never indexed.
        """
        exploded = sets.selectExpr(
            "id", "size(content) AS size", "explode(content) AS bucket"
        )
        by_shingle = SaltedGroups(exploded, ["bucket"], ["id"])
        shared = by_shingle.join(by_shingle.summary(n=count("*")).where("n > 1"))
        by_rarity = expr("sort_array(collect_list(struct(n, bucket))).bucket AS shared")

        def prefix_length_sql(min_overlap: Fraction) -> str:
            num, denom = min_overlap.as_integer_ratio()
            return f"int(size(shared) - (size * {num}L + {denom - 1}) div {denom} + 1)"

        threshold = self.exact_threshold
        probe_sql = f"posexplode(slice(shared, 1, greatest({prefix_length_sql(threshold)}, 0))) AS (place, bucket)"
        index_length_sql = (
            f"{prefix_length_sql(2 * threshold / (1 + threshold))} AS hosted"
        )
        ordered = (
            shared.groupBy("id", "size")
            .agg(by_rarity)
            .selectExpr("*", index_length_sql)
        )
        return ordered.selectExpr("*", probe_sql).selectExpr(
            "id", "bucket", "place < hosted AS host"
        )

    def crowd_links(self, left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the similar pairs among the members of hot buckets.

        A pair is reported only in the first shared bucket group where either side is a `host`.
        """

        def get_earlier_groups(
            side: pa.RecordBatch, column: str
        ) -> tuple[np.ndarray, np.ndarray]:
            leaders, offsets = arrays.unpack_lists(side[column])
            is_earlier = leaders < left["leader"][0].as_py()
            return leaders[is_earlier], arrays.lengths_to_offsets(is_earlier)[offsets]

        seen = _intersection_sizes(
            *get_earlier_groups(left, "hosts"), *get_earlier_groups(right, "leaders")
        )
        seen += _intersection_sizes(
            *get_earlier_groups(left, "leaders"), *get_earlier_groups(right, "hosts")
        )
        host_masks = (
            side["host"].to_numpy(zero_copy_only=False) for side in (left, right)
        )
        return self._verified(
            left, right, np.logical_or.outer(*host_masks) & (seen == 0)
        )

    def _verified(self, left: pa.RecordBatch, right: pa.RecordBatch, mask: np.ndarray):
        rows = np.flatnonzero(mask.any(axis=1))
        columns = np.flatnonzero(mask.any(axis=0))
        if len(rows):
            a = arrays.unpack_lists(left["content"].take(rows))
            b = arrays.unpack_lists(right["content"].take(columns))
            overlap = _intersection_sizes(*a, *b)
            union = np.diff(a[1])[:, None] + np.diff(b[1]) - overlap
            threshold = self.exact_threshold
            mask[np.ix_(rows, columns)] &= (
                overlap * threshold.denominator >= union * threshold.numerator
            )
        return mask

    def _candidates(self, left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        """Return a mask of candidate pairs, each counted only in the subtrie it first collides in."""
        labels = np.concatenate(
            [side["labels"].flatten().to_numpy() for side in (left, right)]
        )
        labels = labels.view(np.uint64).reshape(-1, self.trees).T
        order = np.argsort(labels, axis=1)
        tries = np.take_along_axis(labels, order, axis=1)
        trees, lengths = np.transpose(self.ascent)
        shifts = (DIGIT_BITS * (TRIE_DEPTH - lengths)).astype(np.uint64)
        boundaries = (tries[:, 1:] ^ tries[:, :-1])[trees] >> shifts[:, None] != 0

        pending = np.ones((left.num_rows, right.num_rows), bool)
        candidates = np.zeros_like(pending)
        node_ids = np.empty(labels.shape[1], np.int32)
        for step in np.flatnonzero(~boundaries.all(axis=1)):
            node_ids[order[trees[step]]] = arrays.lengths_to_offsets(boundaries[step])
            collisions = pending & (
                node_ids[: left.num_rows, None] == node_ids[left.num_rows :]
            )
            candidates |= collisions & in_slot(left, trees[step])[:, None]
            pending ^= collisions
            if not pending.any():
                break
        return candidates


def jaccard_join(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    id: str = "doc_id",
    text: str = "text",
    block_size: int = 512,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity at or above the threshold.

    Returns one row per integer `id`, with `n_links` (the number of other documents linked to it,
    including exact duplicates) and `class_id` (the smallest id in its connected component).

    A text shorter than a shingle is treated as a single shingle, and a text with no words is never
    linked. Rows that share an id count as one document, represented by one of their texts. Rows
    with a null id are not compared and produce a single row with a null `class_id`. Texts are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    # Triangle inequality: two sets within half the maximum distance of a third match each other.
    clusters = _cluster_documents(
        docs, forest, id, text, block_size, (1 + forest.exact_threshold) / 2
    )
    return clusters.select(col("id").alias(id), "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    id: str = "doc_id",
    text: str = "text",
    block_size: int = 512,
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each `jaccard_join` cluster.

    Ties on id are broken by the smallest text. Rows with a null id are always kept, and null or
    empty texts never count as duplicates. All columns are preserved; empty input returns no rows.
    """
    # Link counts are not needed, so matching a hot bucket's centre is enough to assign a cluster.
    clusters = _cluster_documents(
        docs, forest, id, text, block_size, forest.exact_threshold
    )
    id_counts = docs.groupBy(col(id).cast("long").alias("id")).count()
    duplicates = clusters.join(id_counts, "id").where("id != class_id OR count > 1")
    duplicates = stage(
        duplicates.selectExpr("id", "id = class_id AS stays"),
        repeated=count_if("stays"),
    )
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        lookup = broadcast_if_small(ids.select("id").toDF(key_col), duplicates.rows)
        return docs.join(lookup, col(id) == col(key_col), how)

    unique_docs = filter_by_ids(duplicates.table, "left_anti")
    if not duplicates.metrics["repeated"]:
        return unique_docs
    tied_docs = filter_by_ids(duplicates.table.where("stays"), "left_semi")
    ranked = tied_docs.withColumn(
        rank_col, row_number().over(Window.partitionBy(id).orderBy(text))
    )
    return unique_docs.union(ranked.where(col(rank_col) == 1).drop(rank_col))


def _cluster_documents(
    docs: DataFrame,
    forest: LshForest,
    id: str,
    text: str,
    block_size: int,
    core_threshold: Fraction,
) -> DataFrame:
    texts = docs.select(col(id).cast("long").alias("id"), col(text).alias("text"))

    def add_shingles(df: DataFrame) -> DataFrame:
        schema = "content array<long>, digest binary"
        return add_columns(df, forest.shingle_sets, schema, text_of("text")).drop(
            "text"
        )

    def in_core(a: Column, b: Column) -> Column:
        overlap = size(array_intersect(a, b)).cast("long")
        return (
            overlap * core_threshold.denominator
            >= (size(a) - overlap + size(b)) * core_threshold.numerator
        )

    schema = "digest binary, bytes long, labels array<long>"
    sketches = add_columns(texts, forest.sketch, schema, text_of("text")).drop("text")
    prefix_filter = HotBucketFilter(forest.rare_prefixes, forest.crowd_links)
    linker = SimilarityLinker(
        forest.search,
        add_shingles,
        forest.links,
        in_core,
        block_size,
        crowd_filter=prefix_filter,
    )
    return linker.classes(texts, sketches)


def _intersection_sizes(
    a: np.ndarray, a_offsets: np.ndarray, b: np.ndarray, b_offsets: np.ndarray
):
    """Return the matrix of pairwise intersection sizes between the sets of two blocks.

    Shingles shared by many pairs are counted with a matrix product, and the rest pair by pair.
    """
    shape = len(a_offsets) - 1, len(b_offsets) - 1
    distinct, codes = np.unique(np.concatenate([a, b]), return_inverse=True)

    def build_inverted_index(codes: np.ndarray, offsets: np.ndarray) -> tuple:
        counts = np.bincount(codes, minlength=len(distinct))
        set_ids = arrays.parent_indices(offsets)[np.argsort(codes, kind="stable")]
        return set_ids, arrays.lengths_to_offsets(counts)[:-1], counts

    def get_postings(
        index: tuple, shingles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        set_ids, starts, counts = index
        positions = arrays.concat_ranges(starts[shingles], counts[shingles])
        return set_ids[positions], np.repeat(np.arange(len(shingles)), counts[shingles])

    def build_incidence(index: tuple, shingles: np.ndarray, n_sets: int) -> np.ndarray:
        matrix = np.zeros((n_sets, len(shingles)), np.float32)
        matrix[get_postings(index, shingles)] = 1
        return matrix

    def iter_chunks(shingles: np.ndarray, cell_counts: np.ndarray):
        bounds = arrays.run_offsets(np.cumsum(cell_counts) // MAX_MATMUL_CELLS)
        return (shingles[start:end] for start, end in pairwise(bounds))

    left = build_inverted_index(codes[: len(a)], a_offsets)
    right = build_inverted_index(codes[len(a) :], b_offsets)
    pair_counts = left[2] * right[2]
    frequent = np.flatnonzero(256 * pair_counts >= prod(shape))
    rare = np.flatnonzero((pair_counts > 0) & (256 * pair_counts < prod(shape)))

    sizes = np.zeros(shape, np.int64)
    for shingles in iter_chunks(frequent, np.full(len(frequent), max(shape))):
        product = (
            build_incidence(left, shingles, shape[0])
            @ build_incidence(right, shingles, shape[1]).T
        )
        sizes += product.astype(np.int64)
    for shingles in iter_chunks(rare, pair_counts[rare]):
        rows, shingle_idx = get_postings(left, shingles)
        columns, posting_idx = get_postings(right, shingles[shingle_idx])
        cells = rows[posting_idx] * shape[1] + columns
        sizes += np.bincount(cells, minlength=sizes.size).reshape(shape)
    return sizes
