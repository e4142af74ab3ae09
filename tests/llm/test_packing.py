"""Sequence packing: each token is in exactly one piece; sequences are gapless and nearly full."""

import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from lumatile.llm import queries
from lumatile.llm.packing import (
    SequencePacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from lumatile.llm.vocabularies import load_tokenizer, read_vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support.compare import rows_of

VOCABULARY = queries.PACKING_VOCABULARY


def make_pieces(lengths: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, 0, length, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]


def get_piece_lengths(windows) -> list[list[int]]:
    return [[piece.length for piece in window] for window in windows]


def assert_valid_packing(pieces: list, texts: dict, capacity: int) -> list[int]:
    """Validate pieces against the tokenizers library and return the sequence lengths."""
    tokenizer = load_tokenizer(read_vocabulary(VOCABULARY))
    encoded = tokenizer.encode_batch(
        [t or "" for t in texts.values()], add_special_tokens=False
    )
    ids_by_doc = {
        doc_id: np.array([*e.ids, 2], "<u4") for doc_id, e in zip(texts, encoded)
    }

    packed_counts = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.length > 0 and piece.ids_crc32 == crc32(
            ids[piece.start :][: piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.mark.parametrize("seed", range(20))
def test_packing_matches_brute_force_best_fit(seed):
    rng, max_open = random.Random(seed), 1 + seed % 5
    lengths = [rng.randint(1, 45) for _ in range(200)]
    pending = []
    expected = []
    for length in (
        min(total - start, 30) for total in lengths for start in range(0, total, 30)
    ):
        candidates = [window for window in pending if sum(window) + length <= 30]
        window = (
            pending.pop(pending.index(max(candidates, key=sum))) if candidates else []
        )
        if sum(window) + length < 30 and len(pending) == max_open:
            expected.append(pending.pop(pending.index(max(pending, key=sum))))
        (pending if sum(window) + length < 30 else expected).append([*window, length])
    expected += sorted(pending, key=lambda window: -sum(window))
    assert (
        get_piece_lengths(SequencePacker(30, max_open).pack(make_pieces(lengths)))
        == expected
    )


def test_uses_best_fit_and_evicts_fullest_window():
    windows = SequencePacker(capacity=10, open_windows=2).pack(
        make_pieces([5, 7, 2, 6, 4, 23])
    )
    assert get_piece_lengths(windows) == [[7, 2], [6, 4], [10], [10], [5, 3]]


def test_buffered_tokens_are_bounded_by_open_windows():
    rng, consumed_lengths = random.Random(0), []

    def stream_pieces():
        for piece in make_pieces([rng.randint(1, 99) for _ in range(3000)]):
            consumed_lengths.append(piece.length)
            yield piece

    emitted_tokens = 0
    for window in SequencePacker(capacity=100, open_windows=4).pack(stream_pieces()):
        emitted_tokens += sum(piece.length for piece in window)
        assert sum(consumed_lengths) - emitted_tokens < 4 * 100


def test_merge_splits_pieces_only_on_overflow():
    merged = SequencePacker(capacity=10).merge(make_pieces([3, 6, 6, 7, 6, 6]))
    assert get_piece_lengths(merged) == [[7, 3], [6, 4], [2, 6, 2], [4]]


@pytest.mark.parametrize("merged_windows", [256, 3])
def test_each_token_is_packed_exactly_once(spark, merged_windows):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(n % 37, n)) for n in range(300)),
        *["a b " * 17] * 50,
    ]
    packer = SequencePacker(
        capacity=64, open_windows=4, max_padding=0.05, merged_windows=merged_windows
    )
    pieces_df = pack_documents(
        with_clashing_columns(documents(spark, texts)), VOCABULARY, 2, packer
    )

    rows = pieces_df.selectExpr("*", "crc32(ids) AS ids_crc32").collect()
    lengths = assert_valid_packing(rows, dict(enumerate(texts)), 64)
    assert merged_windows < 256 or sum(length < 0.95 * 64 for length in lengths) <= 1

    for sequence in assemble_sequences(pieces_df, 64, pad_id=7).collect():
        pieces = sorted(
            (p.offset, p.ids) for p in rows if p.sequence_id == sequence.sequence_id
        )
        padding = np.full(64 - sequence.n_tokens, 7, "<u4").tobytes()
        assert sequence.offsets == [offset for offset, _ in pieces]
        assert sequence.ids == b"".join(ids for _, ids in pieces) + padding


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pieces_df = pack_documents(
        documents(spark, ["a", "a", None], [1, 1, None]), VOCABULARY, 2
    )
    assert rows_of(pieces_df.fillna(-1), "doc_id", "length") == [
        (-1, 1),
        (1, 2),
        (1, 2),
    ]
    assert rows_of(pack_documents(documents(spark, []), VOCABULARY, 2)) == []


def test_query_packs_all_documents_with_little_padding(spark, corpus_dir, corpus_texts):
    pieces = queries.packed_sequences(spark, corpus_dir).collect()
    assert np.mean(assert_valid_packing(pieces, corpus_texts, 4096)) > 0.99 * 4096
    assert len(pieces) < 1.1 * len(corpus_texts)
