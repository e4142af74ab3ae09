"""Sort-based term counting over a shard of texts, without allocating a string per occurrence.

Pointers into the shard's buffer are sorted with multikey quicksort (Bentley and Sedgewick 1997),
which leaves equal terms adjacent and in document order.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lumatile.llm import arrays

SHARD_BYTES = 16 << 20
# A term is a run of ASCII letters and non-ASCII characters. This lookup table lowercases ASCII
# letters and maps every delimiter byte to 0.
CASE_FOLD_TABLE = np.uint8(
    [b if b > 0x7F else b | 0x20 if chr(b).isalpha() else 0 for b in range(256)]
)
# Terms are compared eight bytes at a time, as zero-padded big-endian integers.
KEY_BYTES = 8
KEY_MASKS = np.uint64(
    [(1 << 64) - (1 << 8 * (KEY_BYTES - n)) for n in range(KEY_BYTES + 1)]
)
# Once at most this many pointers remain, fall back to comparing full terms of any length.
SMALL_SORT_THRESHOLD = 256


def count_terms(
    batches: Iterable[pa.RecordBatch], shard_bytes: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    """Aggregate (lang, source, text) rows into (lang, source, term, count, n_docs) per shard."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        rows_per_slice = max(
            batch.num_rows * shard_bytes // max(8 * batch.nbytes, 1), 1
        )
        for start in range(0, batch.num_rows, rows_per_slice):
            buffer.append(batch.slice(start, rows_per_slice))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= shard_bytes:
                yield _count_shard(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield _count_shard(buffer)


def _count_shard(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Count the terms in one shard, grouped by (lang, source).

    Documents are sorted by group first, so each term's occurrences form one run per group.
    """
    docs = pa.concat_batches(batches).sort_by(
        [("lang", "ascending"), ("source", "ascending")]
    )
    padded_texts = pc.binary_join_element_wise(docs["text"], " " * KEY_BYTES, "")
    text, offsets = arrays.unpack_bytes(padded_texts)
    text = CASE_FOLD_TABLE[text]
    docs = docs.drop_columns("text")
    term_bounds = np.flatnonzero(np.diff(text != 0, prepend=False)).astype(np.int32)
    starts, ends = term_bounds.reshape(-1, 2).T
    order, is_first = sort_terms(text, starts, ends)

    n_terms = np.diff(np.searchsorted(starts, offsets))
    doc_ids = np.repeat(np.arange(docs.num_rows, dtype=np.int32), n_terms)[order]
    group_keys = (
        docs["lang"].dictionary_encode().indices.to_numpy(),
        docs["source"].to_numpy(),
    )
    group_ids = arrays.parent_indices(arrays.run_offsets(*group_keys)).astype(np.int32)[
        doc_ids
    ]
    is_first[1:] |= group_ids[1:] != group_ids[:-1]
    run_offsets = np.append(np.flatnonzero(is_first), len(order))
    is_first[1:] |= doc_ids[1:] != doc_ids[:-1]

    first_occurrences = order[run_offsets[:-1]]
    lengths = ends[first_occurrences] - starts[first_occurrences]
    term_bytes = text[arrays.concat_ranges(starts[first_occurrences], lengths)]
    terms = arrays.pack_bytes(term_bytes, arrays.lengths_to_offsets(lengths))
    term_stats = (
        terms.cast(pa.string()),
        np.diff(run_offsets),
        arrays.sums(is_first, run_offsets),
    )
    columns = [*docs.take(doc_ids[run_offsets[:-1]]).columns, *term_stats]
    return pa.record_batch(columns, ["lang", "source", "term", "count", "n_docs"])


def sort_terms(
    text: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a stable argsort of the terms `text[start:end]` and a first-occurrence mask over it.

    Terms must not contain zero bytes, and the last must be followed by eight bytes of padding. Each
    pass applies a three-way partition to every unsorted slice of pointers, using one pivot per
    slice. The equal partition is finished if its terms end within the pivot key; otherwise it is
    sorted on the next eight bytes.
    """
    uint64_view = np.ndarray(
        max(len(text) - KEY_BYTES + 1, 0), ">u8", text, strides=(1,)
    )

    def get_sort_keys(pointers: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        positions = starts[pointers] + depth
        return (
            uint64_view[positions]
            & KEY_MASKS[np.minimum(ends[pointers] - positions, KEY_BYTES)]
        )

    pointers, rng = np.arange(len(starts), dtype=np.int32), np.random.default_rng(0)
    order = np.empty_like(pointers)
    is_first = np.zeros(len(starts), bool)
    keys = get_sort_keys(pointers, 0)
    # Per-slice state: size, offset in the sorted output, and common prefix length in bytes.
    sizes, output_offsets, depths = np.array([[len(pointers)], [0], [0]])

    while len(pointers) > SMALL_SORT_THRESHOLD:
        bounds = arrays.lengths_to_offsets(sizes)
        a, b, c = keys[bounds[:-1] + (rng.random((3, len(sizes))) * sizes).astype(int)]
        pivots = np.clip(c, np.minimum(a, b), np.maximum(a, b))
        lower, equal, higher = _partition_three_way(keys, np.repeat(pivots, sizes))
        n_lower, n_equal = (
            np.diff(np.searchsorted(indices, bounds)) for indices in (lower, equal)
        )

        equal_offsets = output_offsets + n_lower
        slice_done = (pivots & 0xFF == 0) | (n_equal == 1)
        tied = pointers[equal]
        pointer_done = np.repeat(slice_done, n_equal)
        order[arrays.concat_ranges(equal_offsets[slice_done], n_equal[slice_done])] = (
            tied[pointer_done]
        )
        is_first[equal_offsets[slice_done]] = True

        tied = tied[~pointer_done]
        n_tied = n_equal * ~slice_done
        next_keys = get_sort_keys(tied, np.repeat(depths + KEY_BYTES, n_tied))
        pointers = np.concatenate([pointers.take(lower), pointers.take(higher), tied])
        keys = np.concatenate([keys.take(lower), keys.take(higher), next_keys])
        slices = np.block(
            [
                [n_lower, sizes - n_lower - n_equal, n_tied],
                [output_offsets, equal_offsets + n_equal, equal_offsets],
                [depths, depths, depths + KEY_BYTES],
            ]
        )
        sizes, output_offsets, depths = slices.take(np.flatnonzero(slices[0]), axis=1)

    for offset, (start, end) in zip(
        output_offsets, pairwise(arrays.lengths_to_offsets(sizes)), strict=True
    ):
        terms = sorted(
            (text[starts[p] : ends[p]].tobytes(), p) for p in pointers[start:end]
        )
        for i, (term, pointer) in enumerate(terms):
            order[offset + i] = pointer
            is_first[offset + i] = i == 0 or term != terms[i - 1][0]
    return order, is_first


def _partition_three_way(keys: np.ndarray, pivots: np.ndarray) -> list[np.ndarray]:
    lower, higher = keys < pivots, keys > pivots
    return [np.flatnonzero(mask) for mask in (lower, lower == higher, higher)]
