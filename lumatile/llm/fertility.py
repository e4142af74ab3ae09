"""Text quality filters based on tokenizer fertility: how efficiently public tokenizers encode text.

Prose in a given language has a stable number of characters per token. All-caps text, markup, digits
and mojibake split into more tokens, repetitive filler has few distinct tokens, and menus and
keyword lists are dominated by a single separator token.

Each result depends only on the row's text and language, so filtering needs no shuffle and is
independent of other rows.
"""

from collections.abc import Mapping
from dataclasses import astuple, dataclass, field, fields

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log2,
    percentile,
    sqrt,
    struct,
    when,
)
from sentencepiece import SentencePieceProcessor

from lumatile.llm import arrays
from lumatile.llm.batches import add_columns, cache_per_worker, text_of
from lumatile.llm.vocabularies import ID_BYTES, TokenCache, load_ranks, read_vocabulary
from lumatile.llm.words import Words, to_code_points

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Detected Unicode scripts. Letters in any other script map to "Other"; "None" means no letters.
SCRIPTS = (
    *(
        "None",
        "Other",
        "Latin",
        "Greek",
        "Cyrillic",
        "Hebrew",
        "Arabic",
        "Devanagari",
        "Thai",
    ),
    *("Hangul", "Han", "Hiragana", "Katakana"),
)
LETTER_PLANES_END = 0x40000

# The entropy of prose plateaus beyond this many tokens.
ENTROPY_TOKENS = 256

FERTILITY_COLUMNS = ("chars_per_piece", "chars_per_byte_token")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_tokens",
)
RATIO_COLUMNS = (
    *FERTILITY_COLUMNS,
    "fallback_share",
    "token_entropy",
    "collision_entropy",
)
METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in COUNT_COLUMNS),
        *(f"{name} double" for name in RATIO_COLUMNS),
        "script string",
    ]
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for characters per token, byte fallback rate and token entropy.

    `min_entropy` is a fraction of the maximum entropy for the text's length. Collision entropy is
    length-independent, so its threshold is in bits; prose in alphabetic scripts scores 6 to 7.

    Both tokenizers encode words in any language about equally well, but the byte-level one needs
    more tokens for runs of symbols. Below `doubtful` characters per byte token, the two tokenizers
    must therefore agree (see `FertilityRules.agreement`).
    """

    low: float
    high: float
    max_fallback: float
    min_entropy: float = 0.5
    min_collision_entropy: float = 1.5
    doubtful: float = 0.0


ALPHABETIC_THRESHOLDS = Thresholds(
    1.5, 7.0, 0.1, min_collision_entropy=5.3, doubtful=2.25
)
DENSE_SCRIPT_THRESHOLDS = Thresholds(0.4, 3.0, 0.7)
DEFAULT_THRESHOLDS = Thresholds(0.2, 7.0, max_fallback=1.0, min_entropy=0.3)
SCRIPT_THRESHOLDS = {
    "None": ALPHABETIC_THRESHOLDS,
    "Latin": ALPHABETIC_THRESHOLDS,
    "Cyrillic": Thresholds(1.2, 6.0, 0.1, min_collision_entropy=5.0, doubtful=2.0),
    **dict.fromkeys(
        ("Greek", "Hebrew", "Arabic", "Devanagari", "Thai"), Thresholds(0.5, 5.0, 0.4)
    ),
    **dict.fromkeys(("Hangul", "Han", "Hiragana", "Katakana"), DENSE_SCRIPT_THRESHOLDS),
}


@dataclass(frozen=True)
class FertilityRules:
    """Tokenizer files (a SentencePiece model and a tiktoken rank file) and rejection criteria.

    A text uses the thresholds for its language in `languages`, falling back to those for its
    script. Use `fertility_profile` to calibrate thresholds on a corpus. The tokenizers agree if
    byte tokens are on average at least `agreement` times as long as pieces. Thresholds are relaxed
    for short texts by a factor of 1 + `noise` / sqrt(word count).
    """

    pieces: str = "piece_bpe_32k.model"
    byte_tokens: str = "byte_bpe_multi_50k.tiktoken"
    min_words: int = 10
    max_repeat_percent: int = 20
    languages: Mapping[str, Thresholds] = field(default_factory=dict)
    agreement: float = 0.95
    noise: float = 1.0


class TextMetricsCalculator:
    """Counts words, symbols, repeats and tokens, excluding whitespace from characters and tokens."""

    def __init__(self, model_proto: bytes, rank_data: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        byte_tokenizer = load_ranks(rank_data)

        def encode_words(words: list[str]) -> list[list[int]]:
            encoded = zip(words, model.encode(words, num_threads=1))
            return [
                [len(byte_tokenizer.encode_ordinary(f" {word}")), *ids]
                for word, ids in encoded
            ]

        self._cache = TokenCache(encode_words)
        self._is_byte = np.array(
            [model.is_byte(piece_id) for piece_id in range(len(model))]
        )
        self._script_of = np.zeros(LETTER_PLANES_END + 1, np.uint8)
        characters = "".join(map(chr, range(LETTER_PLANES_END)))
        for script_id, name in enumerate(("Letter", *SCRIPTS[2:]), 1):
            for run in regex.finditer(rf"\p{{{name}}}+", characters):
                self._script_of[run.start() : run.end()] = script_id

    def __call__(self, texts: pa.Array) -> list:
        """Compute the METRICS_SCHEMA columns for a batch of texts."""
        words = Words(texts)
        vocabulary, word_ids = words.vocabulary()
        code_points, char_offsets = to_code_points(vocabulary)

        def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
            return arrays.sums(vocab_values.take(word_ids), words.offsets)

        def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> pa.Array:
            return pa.array(
                numerator / np.maximum(denominator, 1), mask=denominator == 0
            )

        data, offsets = arrays.unpack_bytes(self._cache.ids_of(vocabulary))
        entries = data.view("<u4")
        offsets = offsets // ID_BYTES
        piece_ids = np.delete(entries, offsets[:-1])
        piece_offsets = offsets - np.arange(len(offsets))
        token_buffer, _ = arrays.unpack_bytes(
            arrays.pack_bytes(piece_ids, piece_offsets).take(word_ids)
        )

        n_chars = sum_per_text(np.diff(char_offsets))
        n_tokens = sum_per_text(np.diff(piece_offsets))
        entropies = _compute_entropies(token_buffer.view("<u4"), n_tokens)
        return [
            words.counts,
            n_chars,
            sum_per_text(
                arrays.sums(
                    np.isin(code_points, [ord(symbol) for symbol in SYMBOLS]),
                    char_offsets,
                )
            ),
            np.array(
                [
                    _count_duplicate_lines(text)
                    for text in texts.cast(pa.binary()).to_pylist()
                ]
            ),
            _count_repeated_words(words, word_ids),
            n_tokens,
            safe_divide(n_chars, n_tokens),
            safe_divide(n_chars, sum_per_text(entries[offsets[:-1]])),
            safe_divide(
                sum_per_text(arrays.sums(self._is_byte[piece_ids], piece_offsets)),
                n_tokens,
            ),
            *(pa.array(entropy, mask=n_tokens == 0) for entropy in entropies),
            self._main_scripts(words, word_ids, code_points, char_offsets),
        ]

    def _main_scripts(
        self, words: Words, word_ids, code_points, char_offsets
    ) -> pa.Array:
        """Return each text's dominant script, weighting words by length; ties follow SCRIPTS order."""
        char_scripts = self._script_of.take(code_points, mode="clip")
        word_scripts = np.maximum.reduceat(char_scripts, char_offsets[:-1])
        char_counts = np.bincount(
            arrays.parent_indices(words.offsets) * len(SCRIPTS)
            + word_scripts.take(word_ids),
            (np.diff(char_offsets) * (word_scripts > 0)).take(word_ids),
            len(words.counts) * len(SCRIPTS),
        )
        return pa.array(SCRIPTS).take(
            char_counts.reshape(-1, len(SCRIPTS)).argmax(axis=1)
        )


def measure_texts(
    docs: DataFrame, rules: FertilityRules = FertilityRules(), text: str = "text"
) -> DataFrame:
    """Add text quality metric columns. Texts with no words get zero counts and null ratios.

    * `n_words`, `word_chars` (code points in words) and `n_symbols` (those among #*$%&|<>).
    * `n_dup_lines`: non-blank lines that duplicate an earlier line.
    * `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text.
    * `n_tokens`, `chars_per_piece`, `fallback_share` and `token_entropy` (in bits) from the
      SentencePiece model, and `chars_per_byte_token` from the byte-level tokenizer.
    * `collision_entropy`: -log2 of the probability that two of the text's pieces, sampled without
      replacement, are equal. If all pieces are distinct, the count is smoothed to half a pair.
    * `script`: the text's dominant script.

    Texts are not truncated, empty input returns no rows, and existing columns with these names are
    overwritten.
    """
    vocab_data = map(read_vocabulary, (rules.pieces, rules.byte_tokens))
    get_calculator = cache_per_worker(
        docs.sparkSession, TextMetricsCalculator, *vocab_data
    )
    return add_columns(
        docs, lambda texts: get_calculator()(texts), METRICS_SCHEMA, text_of(text)
    )


def evaluate_texts(
    docs: DataFrame,
    rules: FertilityRules = FertilityRules(),
    id: str = "doc_id",
    text: str = "text",
    language: str | None = "lang",
) -> DataFrame:
    """Return each row's id, `measure_texts` metrics, `base_failed`, `reason` and `kept`.

    `base_failed` is true if the text has too few words (including null or empty text) or too many
    repeated words. `reason` is the first rule that failed, or null if the row is kept. Texts are
    not truncated and must be within their thresholds for both tokenizers. Rows are evaluated
    independently, including duplicates and rows with a null id or language. Other columns are
    ignored, and empty input returns no rows.
    """
    too_short = col("n_words") < rules.min_words
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    language_thresholds = _lookup_thresholds("language", rules.languages)
    threshold_cols = (
        language_thresholds,
        _lookup_thresholds("script", SCRIPT_THRESHOLDS),
        _thresholds_literal(DEFAULT_THRESHOLDS),
    )
    input_df = docs.select(id, text, _language_column(language)).toDF(
        "id", "text", "language"
    )
    metrics_df = measure_texts(input_df, rules).withColumn(
        "band", coalesce(*threshold_cols)
    )

    thresholds, (chars_per_piece, chars_per_byte_token) = col("band"), map(
        col, FERTILITY_COLUMNS
    )
    tolerance = 1 + rules.noise / sqrt(greatest("n_words", lit(1)))
    max_entropy = log2(least("n_tokens", lit(ENTROPY_TOKENS)))
    # Word lengths cancel out when comparing the two tokenizers, which removes much of the noise.
    agreement_threshold = least(
        rules.agreement * chars_per_piece / sqrt(tolerance), thresholds.doubtful
    )
    reason = (
        when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(
            col("fallback_share") / tolerance > thresholds.max_fallback, "byte_fallback"
        )
        .when(
            col("token_entropy") * tolerance < thresholds.min_entropy * max_entropy,
            "low_entropy",
        )
        .when(
            least(chars_per_piece, chars_per_byte_token) * tolerance < thresholds.low,
            "short_tokens",
        )
        .when(chars_per_byte_token < agreement_threshold, "short_tokens")
        .when(
            greatest(chars_per_piece, chars_per_byte_token) / tolerance
            > thresholds.high,
            "long_tokens",
        )
        .when(
            col("collision_entropy") * tolerance < thresholds.min_collision_entropy,
            "dominant_token",
        )
    )
    return metrics_df.select(
        col("id").alias(id),
        *COUNT_COLUMNS,
        *RATIO_COLUMNS,
        "script",
        (too_short | repetitive).alias("base_failed"),
        reason.alias("reason"),
        reason.isNull().alias("kept"),
    )


def fertility_profile(
    docs: DataFrame,
    rules: FertilityRules = FertilityRules(),
    text: str = "text",
    language: str | None = "lang",
) -> DataFrame:
    """Return the 1st, 50th and 99th percentiles of each ratio by `language` and `script`.

    Ratios are rounded to two decimal places. All texts with at least `rules.min_words` words are
    included and counted in `n_texts`. A null language forms its own group.
    """
    input_df = docs.select(text, _language_column(language)).toDF("text", "language")
    metrics_df = measure_texts(input_df, rules).where(col("n_words") >= rules.min_words)
    # Rounding bounds the number of distinct values held in the aggregation buffers.
    percentiles = (
        percentile(F.round(name, 2), [0.01, 0.5, 0.99]).alias(name)
        for name in RATIO_COLUMNS
    )
    return metrics_df.groupBy("language", "script").agg(
        count("*").alias("n_texts"), *percentiles
    )


def _language_column(name: str | None) -> Column:
    return (lit(None) if name is None else col(name)).cast("string")


def _thresholds_literal(thresholds: Thresholds | None) -> Column:
    struct_type = (
        f"struct<{', '.join(f'{limit.name}: double' for limit in fields(Thresholds))}>"
    )
    return (struct(*map(lit, astuple(thresholds))) if thresholds else lit(None)).cast(
        struct_type
    )


def _lookup_thresholds(
    column: str, thresholds_by_key: Mapping[str, Thresholds]
) -> Column:
    cases = (
        when(col(column) == key, _thresholds_literal(value))
        for key, value in thresholds_by_key.items()
    )
    return coalesce(*cases, _thresholds_literal(None))


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, word_ids: np.ndarray) -> np.ndarray:
    text_word_keys = (arrays.parent_indices(words.offsets) << 32 | word_ids + 1).view(
        np.uint64
    )
    starts, _ = words.windows(REPEAT_WINDOW)
    ngram_hashes = arrays.RollingHash(arrays.mix64(text_word_keys)).of(
        starts, REPEAT_WINDOW
    )
    ngram_ids = pa.array(ngram_hashes).dictionary_encode().indices.to_numpy()
    starts = starts[np.bincount(ngram_ids).take(ngram_ids) > 1]
    starts, ends = arrays.merge_intervals(starts, starts + REPEAT_WINDOW)
    return arrays.sums(ends - starts, np.searchsorted(starts, words.offsets))


def _compute_entropies(
    tokens: np.ndarray, n_tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's Shannon and collision entropy in bits, from its own token frequencies."""
    keys = np.sort(np.repeat(np.arange(len(n_tokens)) << 32, n_tokens) | tokens)
    run_offsets = arrays.run_offsets(keys)
    counts = np.diff(run_offsets)
    text_indices = keys[run_offsets[:-1]] >> 32
    probabilities = counts / n_tokens[text_indices]
    shannon = np.bincount(
        text_indices, probabilities * np.log2(1 / probabilities), len(n_tokens)
    )
    equal_pairs = np.bincount(text_indices, counts * (counts - 1), len(n_tokens))
    total_pairs = n_tokens * (n_tokens - 1)
    return shannon, np.log2(np.maximum(total_pairs, 1) / np.maximum(equal_pairs, 1))
