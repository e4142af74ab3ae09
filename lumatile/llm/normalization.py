"""Batch SentencePiece normalization that tracks the original offset of every byte.

Texts are concatenated into one array, each delimited by the sentinel bytes BEGIN and END, which
never occur in UTF-8. As a result, no rule or piece can match across a text boundary.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa

from lumatile.llm import arrays

BEGIN, END, SPACE = 0xFE, 0xFF, 0x20
# Pieces represent a space with this character, so the two are indistinguishable in input text.
SPACE_MARK = "▁"


class Aligned(NamedTuple):
    """Bytes paired with the start offset of each byte's source span in its original text."""

    data: np.ndarray
    origin: np.ndarray

    def inserted(self, positions: np.ndarray, data, origin) -> "Aligned":
        return Aligned(
            np.insert(self.data, positions, data),
            np.insert(self.origin, positions, origin),
        )

    def fused(self, starts: np.ndarray, lengths: np.ndarray) -> "Aligned":
        """Map every byte in each given span to the original offset of the span's first byte."""
        origin = self.origin.copy()
        origin[arrays.concat_ranges(starts, lengths)] = np.repeat(
            origin[starts], lengths
        )
        return Aligned(self.data, origin)

    def without(self, positions: np.ndarray) -> "Aligned":
        return (
            Aligned(*(np.delete(values, positions) for values in self))
            if len(positions)
            else self
        )


class LiteralMatcher:
    """Matches literal strings that must not be split, such as a model's user-defined pieces."""

    def __init__(self, strings: Iterable[str]):
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for string in strings:
            self._automaton.add_word(string.encode().decode("latin-1"))
        self._automaton.make_automaton()

    def longest(self, data: np.ndarray) -> np.ndarray:
        """Return the length of the longest match starting at each byte, or 0 if there is none."""
        lengths = np.zeros(len(data), np.int32)
        # Matches are ordered by end position, so the last match for each start is the longest.
        for last_index, length in self._automaton.iter(
            data.tobytes().decode("latin-1")
        ):
            lengths[last_index + 1 - length] = length
        return lengths

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of the non-overlapping leftmost-longest matches."""
        return _select_leftmost_matches(self.longest(data))


class CharacterMap:
    """Precompiled normalization rules: a double-array trie of byte strings, with replacements."""

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_size // 4, 4).astype(np.int64)
        # Unpack the bit fields of each trie unit.
        self._label = units & 0x800000FF
        self._ends_rule = units & 0x100 != 0
        self._children = units >> 10 << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF
        self.replacements = compiled[4 + trie_size :]
        self._pool = np.frombuffer(self.replacements, np.uint8)
        self._terminators = np.flatnonzero(self._pool == 0)

    def apply(self, text: Aligned, protected: LiteralMatcher | None = None) -> Aligned:
        """Apply the longest matching rule from left to right, skipping `protected` literals."""
        lengths, pool_offsets = self._longest_rules(text.data)
        if protected is None:
            starts, lengths = _select_leftmost_matches(lengths)
        else:
            literal_lengths = protected.longest(text.data)
            starts, lengths = _select_leftmost_matches(
                np.where(literal_lengths, literal_lengths, lengths)
            )
            is_rule = literal_lengths[starts] == 0
            text = text.fused(starts[~is_rule], lengths[~is_rule])
            starts = starts[is_rule]
            lengths = lengths[is_rule]
        pool_offsets = pool_offsets[starts]
        sizes = (
            self._terminators[np.searchsorted(self._terminators, pool_offsets)]
            - pool_offsets
        )
        positions = np.repeat(starts - arrays.lengths_to_offsets(lengths)[:-1], sizes)
        return text.without(arrays.concat_ranges(starts, lengths)).inserted(
            positions,
            self._pool[arrays.concat_ranges(pool_offsets, sizes)],
            np.repeat(text.origin[starts], sizes),
        )

    def _longest_rules(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find the longest rule at each character with a vectorized, byte-wise trie traversal."""
        lengths, pool_offsets = np.zeros((2, len(data)), np.int32)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        nodes = np.full(len(starts), self._children[0])
        depth = 0
        while len(starts):
            labels = data[starts + depth]
            nodes ^= labels
            is_active = (self._label[nodes] == labels) & (labels < BEGIN)
            starts = starts[is_active]
            nodes = nodes[is_active]
            depth = depth + 1
            matched = self._ends_rule[nodes]
            nodes ^= self._children[nodes]
            lengths[starts[matched]], pool_offsets[starts[matched]] = (
                depth,
                self._value[nodes[matched]],
            )
        return lengths, pool_offsets


@dataclass(frozen=True)
class Normalizer:
    """Applies optional `rules`, a prefix space (`add_space`) and extra space removal (`squeeze`).

    Rules are not applied inside literals matched by `spared`.
    """

    rules: CharacterMap | None
    add_space: bool
    squeeze: bool
    spared: LiteralMatcher | None = None

    def __call__(self, texts: pa.Array) -> Aligned:
        """Normalize valid UTF-8 texts for the model, using plain spaces instead of SPACE_MARK."""
        data, offsets = arrays.unpack_bytes(texts)
        sizes = np.diff(offsets)
        origin = arrays.concat_ranges(0, sizes).astype(np.int32)
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        # Map each continuation byte (up to three per character) to its lead byte's offset.
        for _ in range(3):
            origin[continuations] = origin[continuations - 1]
        text = Aligned(data, origin).inserted(
            np.repeat(offsets, 2)[1:-1],
            np.tile(np.uint8([BEGIN, END]), len(sizes)),
            np.outer(sizes, [0, 1]).ravel(),
        )
        if self.rules is not None:
            text = self.rules.apply(text, self.spared)
        elif self.spared is not None:
            text = text.fused(*self.spared.find(text.data))
        if self.squeeze:
            spaces = np.flatnonzero(text.data == SPACE)
            text = text.without(spaces[np.isin(text.data[spaces - 1], (SPACE, BEGIN))])
        text = _replace_space_marks(text)
        if self.add_space:
            text_starts = np.flatnonzero(text.data == BEGIN)[sizes > 0] + 1
            text = text.inserted(text_starts, SPACE, text.origin[text_starts])
        return _strip_trailing_spaces(text) if self.squeeze else text


def _select_leftmost_matches(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Select non-overlapping matches from left to right, given the match length at each byte.

    Returns their starts and lengths. Only overlapping matches need to be checked in the loop.
    """
    starts = np.flatnonzero(lengths)
    ends = starts + lengths[starts]
    selected = np.ones(len(starts), bool)
    overlapping = np.flatnonzero(ends[:-1] > starts[1:])
    for match, next_match in zip(
        overlapping, np.searchsorted(starts, ends[overlapping])
    ):
        if selected[match]:
            selected[match + 1 : next_match] = False
    return starts[selected], lengths[starts[selected]]


def _replace_space_marks(text: Aligned) -> Aligned:
    lead_byte, *continuation_bytes = SPACE_MARK.encode()
    positions = np.flatnonzero(text.data == lead_byte)
    for offset, byte in enumerate(continuation_bytes, 1):
        positions = positions[text.data[positions + offset] == byte]
    text.data[positions] = SPACE
    return text.without(np.concatenate([positions + 1, positions + 2]))


def _strip_trailing_spaces(text: Aligned) -> Aligned:
    """Strip trailing spaces by moving END to the first one, so that no piece's span covers them."""
    non_spaces = np.flatnonzero(text.data != SPACE)
    end_indices = np.flatnonzero(text.data[non_spaces] == END)
    ends = non_spaces[end_indices - 1] + 1
    text.data[ends] = END
    return text.without(arrays.concat_ranges(ends + 1, non_spaces[end_indices] - ends))
