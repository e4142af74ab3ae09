"""Vectorized whitespace tokenization of text batches, without a Python object per word."""

import numpy as np
import pyarrow as pa
import xxhash

from lumatile.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    mix64,
    unpack_bytes,
)

# Words of up to this many bytes use vectorized hashing, eight bytes at a time.
SHORT_WORD_BYTES = 48


class Words:
    """A batch of texts split on ASCII whitespace (space and U+0009 to U+000D), like `bytes.split`.

    Word i is `data[starts[i]:ends[i]]`, and text t contains the words `offsets[t]:offsets[t + 1]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = unpack_bytes(texts)
        self._inside = (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = self._inside[1:] != self._inside[:-1]
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(self._inside & is_boundary[:-1])
        self.ends = np.flatnonzero(self._inside & is_boundary[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct byte values and each word's index."""
        words = pack_bytes(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        prefix_masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

        def read_block(starts, lengths):
            return uint64_view[starts] & prefix_masks[np.minimum(lengths, 8)]

        lengths = self.ends - self.starts
        hashes = mix64(
            lengths.view(np.uint64) * np.uint64(GOLDEN_GAMMA)
            ^ read_block(self.starts, lengths)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ read_block(self.starts[pending] + offset, remaining_bytes)
            )
            pending = pending[remaining_bytes > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `length`-word window in a text, and per-text offsets."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 strings into a flat array of code points and per-string offsets."""
    data, offsets = unpack_bytes(strings)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(data & 0xC0 != 0x80)[offsets]
