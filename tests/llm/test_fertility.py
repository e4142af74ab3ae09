"""Tests for tokenizer fertility metrics against reference counts, and for filtering corrupted text."""

import random
from collections import Counter
from math import comb, log2

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from lumatile.llm import queries
from lumatile.llm.fertility import (
    SCRIPT_THRESHOLDS,
    Thresholds,
    FertilityRules,
    TextMetricsCalculator,
    fertility_profile,
    evaluate_texts,
)
from lumatile.llm.vocabularies import load_ranks, read_vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    documents,
    to_string_array,
    with_clashing_columns,
)
from tests.support.compare import rows_of

COMMON_WORDS = """the of and to in is that for it with as was on be by at this have from or one had
    not but what all were when we there can an your which their said if will each about how up out
    river garden window morning travel between letters mountain kitchen weather slowly""".split()


@pytest.fixture(scope="module")
def files():
    return read_vocabulary(FertilityRules.pieces), read_vocabulary(
        FertilityRules.byte_tokens
    )


@pytest.fixture(scope="module")
def measure(files):
    calculator = TextMetricsCalculator(*files)
    return lambda texts: list(
        zip(*(pa.array(c).to_pylist() for c in calculator(to_string_array(texts))))
    )


def plain(n_words: int, seed: int) -> list[str]:
    return random.Random(seed).choices(COMMON_WORDS, k=n_words)


def word_counts(text: str) -> tuple:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(
            {
                i + j
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for j in range(5)
            }
        ),
    )


@settings(deadline=None)
@given(
    st.lists(
        edge_case_text_strategy | st.text("a# \n", max_size=60), min_size=1, max_size=4
    )
)
def test_word_line_and_repetition_counts_match_reference(measure, texts):
    assert [row[:5] for row in measure(texts * 2)] == list(map(word_counts, texts * 2))


def test_token_metrics_match_reference_tokenizers(measure, files):
    piece_tokenizer = SentencePieceProcessor(model_proto=files[0])
    byte_tokenizer = load_ranks(files[1])
    for text, row in zip(
        EDGE_CASE_TEXTS[3:], measure(EDGE_CASE_TEXTS)[3:], strict=True
    ):
        words = [word.decode() for word in text.encode().split()]
        pieces = sum(piece_tokenizer.encode(words), [])
        n_chars, n_pieces = sum(map(len, words)), len(pieces)
        n_collisions = sum(comb(count, 2) for count in Counter(pieces).values())
        expected = (
            n_pieces,
            n_chars / n_pieces,
            n_chars
            / sum(len(byte_tokenizer.encode_ordinary(f" {word}")) for word in words),
            sum(map(piece_tokenizer.is_byte, pieces)) / n_pieces,
            sum(
                count / n_pieces * log2(n_pieces / count)
                for count in Counter(pieces).values()
            ),
            log2((comb(n_pieces, 2) or 0.5) / (n_collisions or 0.5)),
        )
        assert row[5:11] == pytest.approx(expected)
    assert measure([None]) == [(0, 0, 0, 0, 0, 0, None, None, None, None, None, "None")]


def test_detects_dominant_script(measure):
    texts = ["été 1234567", "ok привет мир", "汉字汉字 a", "ሰላም", "12 #"]
    assert [row[-1] for row in measure(texts)] == [
        "Latin",
        "Cyrillic",
        "Han",
        "Other",
        "None",
    ]


def test_corrupted_texts_are_rejected_with_expected_reason(spark):
    # Deliberately corrupted texts, keyed by expected rejection reason.
    corrupted_texts = {
        "too_short": plain(9, 1),
        "repetitive": plain(20, 2) * 3,
        "byte_fallback": [word + "" for word in plain(200, 3)],
        "low_entropy": random.Random(4).choices(COMMON_WORDS[:7], k=300),
        "dominant_token": [word.upper() + "#%" for word in plain(200, 5)],
        "short_tokens": ["Q".join(word) for word in plain(200, 6)],
    }
    texts = [
        *corrupted_texts.values(),
        None,
        *(plain(10 + 5 * seed, seed) for seed in range(60)),
    ]
    docs = with_clashing_columns(documents(spark, texts)).withColumn("lang", lit(None))

    rows = evaluate_texts(docs.union(docs)).distinct().orderBy("doc_id").collect()

    assert [row.reason for row in rows] == [*corrupted_texts, "too_short", *[None] * 60]
    assert all(row.kept == (row.reason is None) for row in rows)
    assert rows_of(evaluate_texts(documents(spark, []), language=None)) == []


@pytest.mark.parametrize(
    "separator, reason",
    [("|", "dominant_token"), ("/", "dominant_token"), ("·", "short_tokens")],
)
def test_distinguishes_keyword_lists_from_prose_with_same_words(
    spark, corpus, separator, reason
):
    prose_query = "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND lang = 'en'"
    prose = [
        text for (text,) in corpus.sql(f"{prose_query} ORDER BY doc_id").fetchall()
    ]
    # Build synthetic keyword lists from the longer words in the prose.
    words = [word for text in prose for word in text.split() if len(word) > 6]
    keyword_lists = [
        f" {separator} ".join(random.Random(n).sample(words, 100 * n))
        for n in range(2, 8)
    ]

    evaluated_df = evaluate_texts(
        documents(spark, [*keyword_lists, *prose]), language=None
    )
    reasons = [row.reason for row in evaluated_df.orderBy("doc_id").collect()]

    assert reasons[: len(keyword_lists)] == [reason] * len(keyword_lists)
    assert "dominant_token" not in reasons[len(keyword_lists) :]


def test_uses_language_thresholds_with_fallback_to_script_thresholds(spark):
    # Synthetic texts. The garbled and truncated ones are deliberately corrupted.
    garbled = [
        [f"{word[::-1]}qx{i % 10}" for i, word in enumerate(plain(300, n))]
        for n in range(25)
    ]
    garbled = list(map(" ".join, garbled))
    rows = [(i, text, "many") for i, text in enumerate(garbled)]
    rows += [
        (100, garbled[0], "few"),
        (101, garbled[0], "listed"),
        (102, " ".join(plain(300, 0)), "many"),
    ]
    rows += [(103, " ".join(plain(300, 0)), "listed"), (104, garbled[0], "lenient")]
    truncated = " ".join(word[:3] for word in plain(300, 0))
    rows += [(105, truncated, "plain"), (106, truncated, "few")]
    rows += [(200 + n, " ".join(plain(300, n)), "plain") for n in range(25)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    thresholds_by_lang = {
        "listed": Thresholds(2.5, 3, 0),
        "lenient": Thresholds(1, 3, 0),
        "plain": Thresholds(3, 7, 0),
    }
    evaluated_df = evaluate_texts(
        docs, FertilityRules(languages=thresholds_by_lang, noise=0)
    )
    assert rows_of(evaluated_df.where("NOT kept"), "doc_id", "reason") == [
        *((i, "short_tokens") for i in range(len(garbled))),
        (100, "short_tokens"),
        (101, "short_tokens"),
        (103, "long_tokens"),
        (105, "short_tokens"),
    ]


@pytest.mark.parametrize(
    "alphabet, reason",
    [("0123456789", "low_entropy"), ("#*$%&|<>!?@^~", "short_tokens")],
)
def test_noise_is_rejected_regardless_of_document_count(spark, alphabet, reason):
    # Synthetic texts of random digits or symbols.
    choices = random.Random(0).choices
    noise_texts = [
        " ".join("".join(choices(alphabet, k=5)) for _ in range(200))
        for _ in range(200)
    ]
    rows = [(n, text, f"among {n}") for n in (19, 20, 200) for text in noise_texts[:n]]
    evaluated_df = evaluate_texts(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )
    reason_counts = Counter((row.doc_id, row.reason) for row in evaluated_df.collect())
    assert reason_counts == {(n, reason): n for n in (19, 20, 200)}


def test_result_is_independent_of_language_document_count(spark, corpus):
    from_clause = "FROM documents JOIN labels USING (doc_id) ORDER BY doc_id"
    labelled = corpus.sql(f"SELECT text, quality {from_clause}").fetchall()
    high_quality_texts = [text for text, quality in labelled if quality == 1]
    target_texts = [text for text, quality in labelled if quality == 0][
        ::4
    ] + high_quality_texts[:5]
    rows = [
        (n if position == 0 else None, text, f"{n} among {size}")
        for n, target_text in enumerate(target_texts)
        for size in (1, 19, 20, 200)
        for position, text in enumerate(
            [target_text, *high_quality_texts[5 : 4 + size]]
        )
    ]
    evaluated_df = evaluate_texts(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )
    reason_counts = Counter(
        (row.doc_id, row.reason) for row in evaluated_df.where("doc_id >= 0").collect()
    )
    assert set(reason_counts.values()) == {4}
    assert {reason for _, reason in reason_counts} >= {
        None,
        "dominant_token",
        "short_tokens",
    }


def test_profile_reports_metric_ranges_per_language(spark, measure):
    texts = [" ".join(plain(50, seed)) for seed in range(5)]
    docs = documents(spark, [*texts, None]).withColumn("lang", lit(None))
    (profile,) = fertility_profile(docs).collect()
    median = sorted(round(row[6], 2) for row in measure(texts))[2]
    assert profile[:3] == (None, "Latin", 5) and profile.chars_per_piece[1] == median


def test_many_low_quality_documents_do_not_relax_thresholds(spark, corpus):
    from_clause = "FROM documents LEFT JOIN labels USING (doc_id) WHERE lang = 'en' ORDER BY doc_id"
    texts, labels = zip(*corpus.sql(f"SELECT text, quality {from_clause}").fetchall())
    low_quality_texts = [text for text, label in zip(texts, labels) if label == 0]
    noise_text = max((text for text in low_quality_texts if "$$$" in text), key=len)
    low_quality_texts = [
        text
        for text in low_quality_texts
        if len(text.split()) >= 10 and not word_counts(text)[4]
    ]
    # Inject synthetic low-quality rows. Adding 50% more rows makes them a third of the total.
    n_injected = len(texts) // 2
    scenarios = {
        "none": [],
        "copies": [noise_text] * n_injected,
        "mostly copies": [noise_text] * 4 * n_injected,
        "near copies": [f"{noise_text} {n}" for n in range(n_injected)],
        "mixed source": [
            f"{low_quality_texts[n % len(low_quality_texts)]} {n}"
            for n in range(n_injected)
        ],
    }
    rows = [
        (f"{name}/{label}", text, name)
        for name, injected_texts in scenarios.items()
        for text, label in [
            *zip(texts, labels),
            *((text, "crowd") for text in injected_texts),
        ]
    ]

    evaluated_df = evaluate_texts(
        spark.createDataFrame(rows, "doc_id string, text string, lang string")
    )
    rejected_counts = Counter(
        row.doc_id for row in evaluated_df.where("NOT (kept OR base_failed)").collect()
    )

    assert rejected_counts["none/0"] > 5
    for name, injected_texts in scenarios.items():
        assert rejected_counts[f"{name}/0"] == rejected_counts["none/0"], name
        assert rejected_counts[f"{name}/1"] == rejected_counts["none/1"], name
        assert rejected_counts[f"{name}/crowd"] >= 0.9 * len(injected_texts), name


def is_within_band(row) -> bool:
    thresholds = SCRIPT_THRESHOLDS[row.script]
    tolerance = 1 + row.n_words**-0.5
    chars_per_piece = row.chars_per_piece
    chars_per_byte_token = row.chars_per_byte_token
    return (
        all(
            thresholds.low / tolerance <= length <= thresholds.high * tolerance
            for length in (chars_per_piece, chars_per_byte_token)
        )
        and row.fallback_share <= thresholds.max_fallback * tolerance
        and row.token_entropy / log2(min(row.n_tokens, 256))
        >= thresholds.min_entropy / tolerance
        and row.collision_entropy >= thresholds.min_collision_entropy / tolerance
        and (
            chars_per_byte_token >= thresholds.doubtful
            or chars_per_byte_token / chars_per_piece >= 0.95 / tolerance**0.5
        )
    )


def test_query_matches_reference_counts_and_keeps_high_quality_text(
    spark, corpus_dir, corpus, corpus_texts
):
    rows = queries.fertility_verdicts(spark, corpus_dir).orderBy("doc_id").collect()
    expected = [
        (doc_id, *word_counts(text)) for doc_id, text in sorted(corpus_texts.items())
    ]
    assert [row[:6] for row in rows] == expected
    for row in rows:
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and is_within_band(row))

    true_labels = dict(corpus.sql("SELECT doc_id, quality FROM labels").fetchall())
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > 5
    )
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
