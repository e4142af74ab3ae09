"""SentencePiece token IDs, spans and decoding, checked against the sentencepiece library."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from lumatile.llm import pieces, queries
from lumatile.llm.normalization import SPACE_MARK
from lumatile.llm.pieces import PieceCodec
from lumatile.llm.vocabularies import read_vocabulary
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, to_string_array
from tests.support.compare import rows_of

MODEL = queries.PIECE_MODEL
# Whitespace, out-of-vocabulary characters, and ones normalizers compose, expand, fold or delete.
FRAGMENTS = [*" \n\t▁　\xa0​\x00\x01ẹ́ﬁ①㍿ｶﾞ¨각ẞİ😀\U0010fffd", "  ", "the", "<s>"]
# Format: normalization rule name, whether to prepend a space, whether to remove extra whitespace.
NORMALIZER_VARIANTS = ["nmt_nfkc 1 1", "nmt_nfkc_cf 1 0", "nfkc 0 1", "nfkc 0 0"]
# Synthetic user-defined pieces that overlap, contain whitespace or conflict with normalization.
MARKERS = ["<turn>", "<turn>user", "rn>us", "▁<end>", "\t\t", "①①", "ﬁ▁▁ﬁ", "<ﬁ", "ｶ"]
MODEL_VARIANTS = ["as published", "no fallback", *NORMALIZER_VARIANTS]
MARKER_SPELLINGS = [
    *MARKERS,
    *(marker.replace(SPACE_MARK, " ") for marker in MARKERS),
    "＜turn＞",
]
FRAGMENT_STRATEGY = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
TEXT_STRATEGY = st.lists(FRAGMENT_STRATEGY, max_size=20).map("".join)
MARKER_TEXT_STRATEGY = st.lists(
    st.sampled_from(MARKER_SPELLINGS + FRAGMENTS), max_size=20
).map("".join)


def field(number: int, message: bytes) -> bytes:
    """Encode a nested protobuf message. When appended to a model, its settings take precedence."""
    length_bytes = [len(message) >> shift & 0x7F | 0x80 for shift in (0, 7, 14)]
    return bytes([number << 3 | 2, *length_bytes, len(message) >> 21]) + message


def build_model_variant(name: str) -> bytes:
    """Return the published model, optionally with a built-in normalizer or no byte fallback."""
    model_proto = read_vocabulary(MODEL)
    if name == "no fallback":
        vocab = pieces._fields(model_proto)[pieces.PIECES]
        non_byte_pieces = (
            field(pieces.PIECES, piece) for piece in vocab if b"<0x" not in piece
        )
        return b"".join(non_byte_pieces) + field(
            pieces.TRAINER, bytes([pieces.ALGORITHM << 3, pieces.BPE])
        )
    if name != "as published":
        rule_name, add_prefix, remove_extra_spaces = name.split()
        flags = bytes(
            [
                pieces.ADD_SPACE << 3,
                int(add_prefix),
                pieces.SQUEEZE << 3,
                int(remove_extra_spaces),
            ]
        )
        normalizer = SentencePieceNormalizer(
            rule_name=rule_name, escape_whitespaces=True
        )
        model_proto += field(
            pieces.NORMALIZER, normalizer.serialized_normalizer_spec() + flags
        )
    return model_proto


@pytest.fixture(scope="module", params=MODEL_VARIANTS)
def codecs(request):
    model_proto = build_model_variant(request.param)
    return PieceCodec(model_proto), SentencePieceProcessor(model_proto=model_proto)


@pytest.fixture(scope="module", params=MODEL_VARIANTS)
def marked_codecs(request):
    piece_type = bytes([pieces.KIND << 3, pieces.USER_DEFINED])
    user_pieces = (
        field(pieces.SPELLING, marker.encode()) + piece_type for marker in MARKERS
    )
    model_proto = build_model_variant(request.param) + b"".join(
        field(pieces.PIECES, piece) for piece in user_pieces
    )
    return PieceCodec(model_proto), SentencePieceProcessor(model_proto=model_proto)


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_matches_sentencepiece(codecs, texts: list[str]):
    codec, reference = codecs
    ids, starts, ends = codec.encode(to_string_array(texts), marks=False)
    expected = reference.encode(texts)
    assert ids.to_pylist() == list(map(packed, expected))
    assert codec.decode(ids).to_pylist() == [
        reference.decode(row_ids) for row_ids in expected
    ]
    for text, row_starts, row_ends in zip(texts, starts.to_pylist(), ends.to_pylist()):
        spans = reference.encode_as_offset_mapping(text.encode())["offsets"]
        assert row_ends == [end for _, end in spans] and row_starts[1:] == row_ends[:-1]


@settings(max_examples=300)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_ids_spans_and_decoded_text_match_sentencepiece(codecs, texts):
    assert_matches_sentencepiece(codecs, texts)


@settings(max_examples=300)
@given(st.lists(MARKER_TEXT_STRATEGY, min_size=1, max_size=4))
def test_user_defined_pieces_match_sentencepiece(marked_codecs, texts):
    assert_matches_sentencepiece(marked_codecs, texts)


def test_edge_case_and_long_texts_match_sentencepiece(codecs):
    long_texts = ["ab" * 50_000, " " * 20_001 + "x", "ệ́" * 3000, "汉字かな" * 5000]
    assert_matches_sentencepiece(
        codecs, [text or "" for text in (*EDGE_CASE_TEXTS, *long_texts)]
    )


@given(
    st.lists(
        st.integers(0, 300) | st.sampled_from([1, 172, 198, 29615, 29871]), max_size=8
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(codecs, ids):
    codec, reference = codecs
    rows = [ids, [reference.piece_to_id(SPACE_MARK)] * 2 + ids, ids[::-1]]
    decoded = codec.decode(pa.array(map(packed, rows), pa.binary()))
    assert decoded.to_pylist() == [reference.decode(row) for row in rows]


def test_spans_index_into_unnormalized_text(spark, tmp_path):
    (model_path := tmp_path / "folding.model").write_bytes(
        build_model_variant("nmt_nfkc 1 1")
    )
    text = "  Ｔｈｅ   ﬁrst café "
    (row,) = pieces.encode(documents(spark, [text]), str(model_path)).collect()
    span_texts = [
        text.encode()[start:end].decode() for start, end in zip(row.starts, row.ends)
    ]
    assert span_texts == ["", "Ｔｈｅ", "   ﬁrst", " café", ""]


@pytest.mark.parametrize(
    ("name", "marks"), [("as published", True), ("nmt_nfkc 1 1", False)]
)
def test_locate_spans_maps_raw_text_spans_to_overlapping_pieces(
    spark, tmp_path, name, marks
):
    def find_piece_range(row, start, end):
        if start is None or end is None:
            return None
        byte_start, byte_end = (
            len((row.text or "")[: max(n, 0)].encode()) for n in (start, end)
        )
        spans = [*enumerate(zip(row.starts, row.ends))][marks : len(row.starts) - marks]
        indices = [
            n
            for n, (a, b) in spans
            if max(a, byte_start) < min(max(b, a + 1), byte_end)
        ]
        return (indices[0], indices[-1] + 1) if indices else None

    (model_path := tmp_path / "own.model").write_bytes(build_model_variant(name))
    rng = np.random.default_rng(0)
    edge_spans = [(None, 3), (0, None), (-5, (1 << 63) - 1)]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choice(FRAGMENTS, n % 12)) for n in range(200)),
    ]
    rows = [
        (text, [*map(tuple, rng.integers(0, 12, (8, 2)).tolist()), *edge_spans])
        for text in texts
    ]
    rows += [("none", None), ("long " * 200_000, [(999_990, 999_994)])]
    docs_df = spark.createDataFrame(
        rows, "text string, labels array<struct<start long, end long>>"
    )
    encoded_df = pieces.encode(
        docs_df.withColumn("piece_spans", lit(0)), str(model_path), marks=marks
    )

    located_rows = pieces.locate_spans(encoded_df, "labels", marks=marks).collect()

    assert len(located_rows) == len(rows)
    for row in located_rows:
        assert row.piece_spans == [
            find_piece_range(row, *span) for span in row.labels or []
        ]
    assert pieces.locate_spans(encoded_df.limit(0), "labels").isEmpty()


def test_located_pieces_decode_to_span_text(spark):
    reference = SentencePieceProcessor(model_proto=read_vocabulary(MODEL))
    labels = "array(struct(6 AS start, 7 AS end), struct(8 AS start, 13 AS end), NULL) AS labels"
    docs_df = documents(spark, ["Grüße \U0010fffd world again"]).selectExpr(
        "text", labels
    )
    (row,) = pieces.locate_spans(pieces.encode(docs_df, MODEL), "labels").collect()
    ids, (*spans, null_span) = np.frombuffer(row.ids, "<u4").tolist(), row.piece_spans
    assert [reference.decode(ids[a:b]) for a, b in spans] == [
        "\U0010fffd",
        "world",
    ] and not null_span


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    reference = SentencePieceProcessor(model_proto=read_vocabulary(MODEL))
    docs_df = documents(
        spark, EDGE_CASE_TEXTS * 2, ids=[None] * len(EDGE_CASE_TEXTS) * 2
    )
    docs_df = samples.with_clashing_columns(docs_df)
    docs_df = docs_df.withColumns(
        dict.fromkeys(("ids", "starts", "ends", "decoded"), lit("replaced"))
    )

    rows = pieces.decode(pieces.encode(docs_df, MODEL), MODEL).collect()

    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        ids = reference.encode(row.text or "", add_bos=True, add_eos=True)
        assert (row.ids, row.decoded) == (packed(ids), row.text or "")
        assert row.starts[0] == 0 and row.ends[-1] == len(row.decoded.encode())
    samples.assert_clashing_columns_survive(rows)
    assert pieces.round_trip(documents(spark, []), MODEL).isEmpty()
    invalid_ids_df = spark.createDataFrame(
        [(None,), (packed([1 << 31]),)], "ids binary"
    )
    assert rows_of(pieces.decode(invalid_ids_df, MODEL), "decoded") == [
        ("",),
        (reference.decode([0]),),
    ]


def test_rejects_non_bpe_models():
    unigram_spec = field(pieces.TRAINER, bytes([pieces.ALGORITHM << 3, 1]))
    with pytest.raises(ValueError, match="BPE"):
        PieceCodec(read_vocabulary(MODEL) + unigram_spec)


def test_query_digests_match_sentencepiece(spark, corpus_dir, corpus_texts):
    reference = SentencePieceProcessor(model_proto=read_vocabulary(MODEL))
    expected = []
    for doc_id, text in sorted(corpus_texts.items()):
        ids = reference.encode(text, add_bos=True, add_eos=True)
        digests = (
            sha256(part).hexdigest()
            for part in (packed(ids), reference.decode(ids).encode())
        )
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert rows_of(queries.piece_round_trip(spark, corpus_dir)) == expected
