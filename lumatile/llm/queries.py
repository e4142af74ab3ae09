"""Predefined corpus queries. Each applies one operator to a whole table and reports on every row.

Large outputs, such as texts and token ids, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from lumatile.llm import bpe, pieces
from lumatile.llm.classifier import QualityModel, fit_quality_model
from lumatile.llm.divergence import source_divergence
from lumatile.llm.embeddings import near_duplicate_vectors
from lumatile.llm.fertility import RATIO_COLUMNS, evaluate_texts
from lumatile.llm.jaccard import jaccard_join
from lumatile.llm.packing import pack_documents
from lumatile.llm.secret_scan import HIGH_ENTROPY_KIND, DEFAULT_RULES, find_secrets
from lumatile.llm.sharding import hilbert_shards
from lumatile.llm.substrings import remove_repeats
from lumatile.llm.tables import read_corpus_table
from lumatile.llm.vocabularies import ID_BYTES
from lumatile.operators.staging import checkpoint

MIN_QUALITY = 0.3
NUM_FOLDS = 5
BYTE_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
NUM_SHARDS = 40
RECORD_OVERHEAD = 16


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word spans; return per-document word counts and a digest of the rest."""
    docs = remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"[\x20\x09-\x0D]+", " "
    )
    return docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents outside the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out())
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and predicted label at a threshold of 0.3."""
    scored = quality_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, BYTE_VOCABULARY).select(
        "doc_id", *_token_digest_columns()
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, digests and number of bytes spanned."""
    docs = read_corpus_table(spark, data_dir, "documents")
    spanned_bytes = expr(
        "greatest(element_at(ends, -2) - element_at(starts, 2), 0) AS spanned_bytes"
    )
    return pieces.round_trip(docs, PIECE_MODEL).select(
        "doc_id", *_token_digest_columns(), spanned_bytes
    )


def _token_digest_columns() -> list[Column]:
    return [
        expr(f"octet_length(ids) div {ID_BYTES} AS n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 equal-count shards by Hilbert order of language, source and size."""
    text = coalesce("text", lit(""))
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    sharded = hilbert_shards(
        checkpoint(docs),
        ["lang", "source", "size"],
        NUM_SHARDS,
        ties=["text_crc32", "doc_id"],
    )
    return sharded.selectExpr(
        *("doc_id", "size", "text_crc32", "'rows' AS law", "shard", "slot"),
        *("int(NULL) AS grown_shard", "curve_index"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by rule, a digest of rule-based spans, and all spans."""

    def format_spans_sql(findings: str) -> str:
        spans = f"transform({findings}, s -> concat_ws(':', s.kind, s.start, s.end))"
        return f"array_join({spans}, ',')"

    def count_kind_sql(kind: str) -> str:
        return f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"

    rule_findings = f"filter(secrets, s -> s.kind != '{HIGH_ENTROPY_KIND}')"
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(count_kind_sql(rule.kind) for rule in DEFAULT_RULES),
        f"sha2({format_spans_sql(rule_findings)}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
        count_kind_sql(HIGH_ENTROPY_KIND),
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece with its ids and checksum."""
    return pack_documents(docs, PACKING_VOCABULARY, EOS_TOKEN_ID).selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "ids"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the packed 4096-token sequences."""
    return training_pieces(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard >= 0.8 on five-word shingles."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, tokenizer metrics and whether it passes the filters."""
    return evaluate_texts(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reason", "script", "n_tokens", *RATIO_COLUMNS),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine >= 0.93 per label."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from same-language sources and top 200 distinctive terms."""
    return source_divergence(read_corpus_table(spark, data_dir, "documents"))
