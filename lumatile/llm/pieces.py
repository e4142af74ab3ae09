"""SentencePiece encoding and decoding, with each piece's offsets in the original text.

Normalization tracks the original offset of every byte, and a piece's span comes from the offsets at
its boundaries. Labels, redactions and loss masks need these spans because they refer to raw text.

Rows are independent, so no shuffle is needed. Texts are split into chunks at boundaries that no
piece can cross, and each worker runs the BPE merges only once per distinct chunk.
"""

import re
import struct
from collections import defaultdict
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, least, lit, transform, when

from lumatile.llm import arrays
from lumatile.llm.batches import add_columns, cache_per_worker, text_of
from lumatile.llm.normalization import (
    BEGIN,
    END,
    SPACE_MARK,
    CharacterMap,
    LiteralMatcher,
    Normalizer,
)
from lumatile.llm.vocabularies import ID_BYTES, TokenCache, read_vocabulary

ENCODED_SCHEMA = "ids binary, starts array<int>, ends array<int>"
MAX_TEXT_LENGTH = 1 << 31

# Protobuf field numbers for the model, piece, trainer spec and normalizer spec messages.
PIECES, TRAINER, NORMALIZER, DENORMALIZER = 1, 2, 3, 5
SPELLING, SCORE, KIND = 1, 2, 3
ALGORITHM, SPACE_LAST, BYTE_FALLBACK = 3, 24, 35
UNKNOWN_SURFACE, BEGIN_PIECE, END_PIECE = 44, 46, 47
RULES, ADD_SPACE, SQUEEZE, MARK_SPACES = 2, 3, 4, 5
# Enum values for the piece types and the only supported model type.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
BPE = 2

INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame, model: str, text: str = "text", marks: bool = True
) -> DataFrame:
    """Add token `ids`, matching the sentencepiece library for a BPE model, and their byte spans.

    Ids are packed as little-endian 32-bit integers. Piece i covers bytes `starts[i]` to `ends[i]`
    (exclusive). If several pieces encode one character, the last spans its bytes and the others
    have empty spans. With `marks`, BOS and EOS ids are added with empty spans. A user-defined
    piece, such as a chat marker, is neither normalized nor merged with adjacent pieces.

    A null text is treated as empty and yields only BOS and EOS. Rows are encoded independently
    without truncation, and empty input returns no rows. Existing output columns are overwritten.
    """
    get_codec = _load_codec(docs, model)
    return add_columns(
        docs,
        lambda texts: get_codec().encode(texts, marks),
        ENCODED_SCHEMA,
        text_of(text),
    )


def decode(docs: DataFrame, model: str, ids_col: str = "ids") -> DataFrame:
    """Add or replace `decoded`, the text for the packed ids, matching the sentencepiece library.

    Null ids decode to an empty string, and each invalid UTF-8 byte becomes U+FFFD. An
    out-of-vocabulary id decodes as the unknown piece.
    """
    get_codec = _load_codec(docs, model)
    return add_columns(
        docs,
        lambda packed: [get_codec().decode(packed)],
        "decoded string",
        col(ids_col),
    )


def round_trip(
    docs: DataFrame, model: str, text: str = "text", marks: bool = True
) -> DataFrame:
    """Run `encode` and then `decode` in one Python worker rather than two."""
    get_codec = _load_codec(docs, model)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids, *spans = get_codec().encode(texts, marks)
        return [ids, *spans, get_codec().decode(ids)]

    return add_columns(
        docs, encode_and_decode, f"{ENCODED_SCHEMA}, decoded string", text_of(text)
    )


def locate_spans(
    encoded: DataFrame, spans_col: str, text: str = "text", marks: bool = True
) -> DataFrame:
    """Add or replace `piece_spans`, the range of pieces that overlaps each span of the raw text.

    `spans_col` is an array of structs with `start` and `end` in code points, such as labelled
    entities or detected secrets. Each maps to a struct of the same shape holding end-exclusive
    piece indices from `encode`. A character includes all pieces that encode it. BOS and EOS belong
    to no span; `marks` must match the value passed to `encode`.

    Spans may be overlapping or unsorted, and are clipped to the text. A span that is null, empty or
    covers only spaces removed by normalization maps to null. A null array is treated as empty.
    """

    def locate_batch(texts, starts, ends, span_starts, span_ends) -> list[pa.Array]:
        data, text_offsets = arrays.unpack_bytes(texts)
        (
            (starts, piece_offsets),
            (ends, _),
            (span_starts, span_offsets),
            (span_ends, _),
        ) = map(arrays.unpack_lists, (starts, ends, span_starts, span_ends))
        # The texts are concatenated, so one vectorized search covers every span in the batch.
        char_offsets = np.flatnonzero(np.append(data, 0) & 0xC0 != 0x80)
        row = arrays.parent_indices(span_offsets)
        first_chars = np.searchsorted(char_offsets, text_offsets)
        span_starts, span_ends = (
            char_offsets[
                np.clip(
                    first_chars[row] + bounds, first_chars[row], first_chars[row + 1]
                )
            ]
            for bounds in (span_starts, span_ends)
        )
        shift = text_offsets[arrays.parent_indices(piece_offsets)]
        starts, ends = starts + shift, ends + shift
        # A zero-width piece is a prefix of the next, so treat it as covering that one's first byte.
        start_indices = np.searchsorted(
            np.maximum(ends, starts + 1), span_starts, "right"
        )
        start_indices = np.maximum(start_indices, piece_offsets[row] + marks)
        end_indices = np.searchsorted(starts, span_ends)
        null_mask = pa.array(
            (span_starts >= span_ends) | (start_indices >= end_indices)
        )
        relative_indices = [
            start_indices - piece_offsets[row],
            end_indices - piece_offsets[row],
        ]
        piece_spans = pa.StructArray.from_arrays(
            relative_indices, ["start", "end"], mask=null_mask
        )
        return [arrays.pack_lists(piece_spans, span_offsets)]

    def extract_bounds(field: str) -> Column:
        def extract_bound(span: Column) -> Column:
            has_bounds = span["start"].isNotNull() & span["end"].isNotNull()
            return (
                when(has_bounds, least(span[field], lit(MAX_TEXT_LENGTH)))
                .otherwise(0)
                .cast("long")
            )

        return coalesce(transform(spans_col, extract_bound), array())

    inputs = (
        text_of(text),
        col("starts"),
        col("ends"),
        extract_bounds("start"),
        extract_bounds("end"),
    )
    return add_columns(
        encoded, locate_batch, "piece_spans array<struct<start int, end int>>", *inputs
    )


def _load_codec(docs: DataFrame, model: str):
    """Return a per-worker codec getter, rejecting unsupported models before any task starts."""
    PieceCodec(content := read_vocabulary(model))
    return cache_per_worker(docs.sparkSession, PieceCodec, content)


class PieceCodec:
    """Worker-side SentencePiece BPE encoder and decoder, parsed from a serialized model."""

    def __init__(self, content: bytes):
        model_proto = _fields(content)
        trainer, normalizer, denormalizer = (
            _parse_settings(b"".join(model_proto[field]))
            for field in (TRAINER, NORMALIZER, DENORMALIZER)
        )
        pieces = [_parse_settings(piece) for piece in model_proto[PIECES]]
        piece_texts = [
            piece[SPELLING].decode().replace(SPACE_MARK, " ") for piece in pieces
        ]
        self._kinds = np.array([piece.get(KIND, NORMAL) for piece in pieces])
        rules = CharacterMap(normalizer[RULES]) if normalizer.get(RULES) else None
        flags = (bool(normalizer.get(flag, True)) for flag in (ADD_SPACE, SQUEEZE))
        user_defined = [
            p[SPELLING].decode() for p in pieces if p.get(KIND) == USER_DEFINED
        ]
        self._normalize = Normalizer(
            rules, *flags, LiteralMatcher(user_defined) if user_defined else None
        )

        def get_ids_by_kind(kind: int) -> dict[str, int]:
            return {
                piece_texts[i]: i for i in np.flatnonzero(self._kinds == kind).tolist()
            }

        self._ids, self._whole, control_ids = map(
            get_ids_by_kind, (NORMAL, USER_DEFINED, CONTROL)
        )
        self._literals = LiteralMatcher(self._whole) if self._whole else None
        is_supported = (
            trainer.get(ALGORITHM) == BPE
            and np.isin(
                self._kinds, (NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE)
            ).all()
            and not any(" " in piece for piece in user_defined)
            and " " in self._ids
            and normalizer.get(MARK_SPACES, True)
            and not (trainer.get(SPACE_LAST) or denormalizer.get(RULES))
            and not (rules and b"  " in rules.replacements)
        )
        if not is_supported:
            raise ValueError(
                "only BPE models that mark spaces in the usual way are supported"
            )

        self._ranks = {
            piece: -pieces[i].get(SCORE, 0.0) for piece, i in self._ids.items()
        }
        (self._unknown,) = get_ids_by_kind(UNKNOWN).values()
        fallback_ids = get_ids_by_kind(BYTE) if trainer.get(BYTE_FALLBACK) else {}
        self._byte_ids = [
            fallback_ids.get(f"<0x{byte:02X}>", self._unknown) for byte in range(256)
        ]
        special_tokens = trainer.get(BEGIN_PIECE, b"<s>"), trainer.get(
            END_PIECE, b"</s>"
        )
        self._marks = [control_ids.get(token.decode()) for token in special_tokens]

        # Lookup table of byte pairs that can be adjacent within a piece or a character.
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        byte_pairs = {pair for piece in self._ids for pair in pairwise(piece.encode())}
        self._joined[*zip(*byte_pairs)] = True

        # BEGIN and END get temporary ids past the vocabulary until the batch is split into texts.
        self._begin = len(pieces)
        self._end = len(pieces) + 1
        self._lengths = np.ones(len(pieces) + 2, np.int32)
        text_piece_ids = self._ids | self._whole
        self._lengths[[*text_piece_ids.values()]] = [
            len(piece.encode()) for piece in text_piece_ids
        ]
        sentinels = bytes([BEGIN, END]).decode(errors="surrogateescape")
        self._ids |= dict(zip(sentinels, (self._begin, self._end), strict=True))
        self._cache = TokenCache(lambda chunks: map(self._merge, chunks))

        special_surfaces = {
            UNKNOWN: trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()),
            CONTROL: b"",
        }
        surfaces = [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special_surfaces.get(kind, piece.encode())
            )
            for piece, kind in zip(piece_texts, self._kinds.tolist(), strict=True)
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        is_text = np.isin(self._kinds, (NORMAL, USER_DEFINED))
        self._opens_word = is_text & [piece[0] == " " for piece in piece_texts]
        self._continues = np.zeros(len(pieces), bool)
        self._continues[self._byte_ids[0x80:0xC0]] = bool(fallback_ids)

    def encode(self, texts: pa.Array, marks: bool = True) -> list[pa.Array]:
        """Encode non-null, valid UTF-8 texts into the columns of ENCODED_SCHEMA."""
        data, origin = self._normalize(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        if self._literals is not None:
            positions, lengths = self._literals.find(data)
            is_boundary[arrays.concat_ranges(positions, lengths)] = False
            is_boundary[positions] = is_boundary[positions + lengths] = True
        chunks = arrays.pack_bytes(
            data, np.flatnonzero(is_boundary)
        ).dictionary_encode()
        packed, _ = arrays.unpack_bytes(
            self._cache.ids_of(chunks.dictionary).take(chunks.indices)
        )
        ids = packed.view("<u4").copy()
        starts = origin[arrays.lengths_to_offsets(self._lengths.take(ids))[:-1]]

        # Without byte fallback, consecutive unknown characters collapse into one piece.
        unknown = np.flatnonzero(ids == self._unknown)
        if len(repeats := unknown[ids[unknown - 1] == self._unknown]):
            ids, starts = np.delete(ids, repeats), np.delete(starts, repeats)

        ends, dropped = np.roll(starts, -1), np.empty(0, int)
        bos_positions, eos_positions = (
            np.flatnonzero(ids >= self._begin).reshape(-1, 2).T
        )
        ends[bos_positions] = 0
        starts[eos_positions] = ends[eos_positions] = np.diff(
            arrays.unpack_bytes(texts)[1]
        )
        for positions, special_id in zip(
            (bos_positions, eos_positions), self._marks, strict=True
        ):
            if marks and special_id is not None:
                ids[positions] = special_id
            else:
                dropped = np.union1d(dropped, positions)
        offsets = np.append(bos_positions, len(ids))
        offsets -= np.searchsorted(dropped, offsets)
        if len(dropped):
            ids, starts, ends = (
                np.delete(values, dropped) for values in (ids, starts, ends)
            )
        spans = (arrays.pack_lists(bounds, offsets) for bounds in (starts, ends))
        return [arrays.pack_bytes(ids, offsets), *spans]

    def decode(self, packed: pa.Array) -> pa.Array:
        data, offsets = arrays.unpack_bytes(packed.fill_null(b""))
        if (offsets % ID_BYTES).any():
            raise ValueError(f"packed ids have {ID_BYTES} bytes each")
        ids, offsets = data.view("<u4"), offsets // ID_BYTES
        ids = np.where(ids < len(self._kinds), ids, self._unknown)
        # A multi-byte character cannot span a non-byte piece, even one that decodes to nothing.
        continuations = np.flatnonzero(self._continues.take(ids))
        ids[continuations[self._kinds[ids[continuations - 1]] != BYTE]] = (
            self._byte_ids[END]
        )

        decoded_bytes, piece_offsets = arrays.unpack_bytes(self._surfaces.take(ids))
        bounds = np.repeat(piece_offsets[offsets], 2)[:-1]
        bounds[1::2] += [
            self._added_spaces(ids[start:end]) for start, end in pairwise(offsets)
        ]
        texts = arrays.pack_bytes(decoded_bytes, bounds).take(
            np.arange(1, len(bounds) - 1, 2)
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array([INVALID_BYTE_PATTERN.sub("�", text) for text in escaped])

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces of a text that are attributed to the normalizer."""
        count = 0
        for piece_id in ids:
            if self._kinds[piece_id] == CONTROL:
                continue
            count += bool(self._opens_word[piece_id])
            is_space = self._opens_word[piece_id] and self._lengths[piece_id] == 1
            if not (is_space and self._normalize.squeeze):
                break
        return count if self._normalize.add_space or self._normalize.squeeze else 0

    def _merge(self, chunk: str) -> list[int]:
        """Encode a chunk by repeatedly merging the highest-scoring adjacent pair, leftmost first.

        A merged symbol is stored at the index of its first character; absorbed slots are empty.
        """
        if chunk in self._whole:
            return [self._whole[chunk]]
        ranks = self._ranks
        symbols = [*chunk, ""]
        prev = list(range(-1, len(chunk)))
        pairs = enumerate(map(add, chunk, chunk[1:]))
        heap = [(ranks[pair], start, pair) for start, pair in pairs if pair in ranks]
        heapify(heap)
        while heap:
            _, start, piece = heappop(heap)
            middle = start + len(symbols[start])
            end = start + len(piece)
            if not start < middle < end or middle + len(symbols[middle]) != end:
                continue
            symbols[start], symbols[middle], prev[end] = piece, "", start
            if symbols[end] and (pair := piece + symbols[end]) in ranks:
                heappush(heap, (ranks[pair], start, pair))
            if start and (pair := symbols[prev[start]] + piece) in ranks:
                heappush(heap, (ranks[pair], prev[start], pair))

        ids = []
        for symbol in filter(None, symbols):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids += [self._byte_ids[byte] for byte in symbol.encode()]
        return ids


def _fields(message: bytes) -> defaultdict[int, list]:
    """Parse a protobuf message into values by field number, reading fixed-width ones as floats."""
    fields, pos = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] & 0x80:
            pos += 1
        pos += 1
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:pos]))

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
            continue
        float_format = {1: "<d", 5: "<f"}.get(wire_type)
        size = struct.calcsize(float_format) if float_format else read_varint()
        value, pos = message[pos : pos + size], pos + size
        fields[field_number].append(
            struct.unpack(float_format, value)[0] if float_format else value
        )
    return fields


def _parse_settings(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }
