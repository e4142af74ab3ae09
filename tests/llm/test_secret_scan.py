"""Secret scanning and redaction. All credentials in this file are fake."""

import random
import re
import string
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumatile.llm import queries
from lumatile.llm.secret_scan import (
    HIGH_ENTROPY_KIND,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from lumatile.llm.vocabularies import load_ranks, read_vocabulary
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, to_string_array
from tests.support.compare import rows_of

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
)
KEYWORDS = ["Token", "API_key", "\u017fecret", "to\u212aen"]
FRAGMENTS = [*"=: \"'\né😀-", *KEYWORDS, "AKIA", "0123456789ABCDEF", "f00" * 4]

NON_SECRETS = [
    "getElementsByTagNameInsideDocument",
    "MAXIMUM_NUMBER_OF_RETRIES_EXCEEDED",
    "usr/local/lib/python3/site-packages/numpy",
    "Donaudampfschifffahrtsgesellschaft",
    "12345678901234567890123x",
    "123E4567-E89B-12D3-A456-426614174000",
    "files/123e4567-e89b-12d3-a456-426614174000/view",
    "01ARZ3NDEKTSV4RRFFQ69G5FAV",
    "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
    sha256(b"public").hexdigest().upper(),
    "-" * 80,
    "SSL_OP_NO_TLS_RENEGOTIATION",
    "x86_64-pc-linux-gnu-gcc-12",
    "2024-01-15_10-30-45_a/b/c",
    "1-2-3-4-5-6-7-8-9-10-11",
]


@pytest.fixture(scope="module")
def scan():
    encoding = load_ranks(read_vocabulary(SecretScanner.vocabulary))
    return lambda texts: [
        [finding[:3] for finding in findings]
        for findings in SecretScanner().scan(to_string_array(texts), encoding)
    ]


def find_secrets_with_regex(text: str) -> list[tuple[str, int, int]]:
    searches = [
        (
            "assign",
            2,
            6,
            re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII),
        ),
        ("access", 0, 20, re.finditer("AKIA[A-Z0-9]+", text)),
        ("hex", 0, 24, re.finditer("[0-9a-f]+", text)),
    ]
    findings = [
        (kind, *match.span())
        for kind, group, min_length, matches in searches
        for match in matches
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "passwd=", "f00" * 8]), max_size=14).map(
        "".join
    )
)
def test_rule_findings_match_reference_regexes(scan, text):
    assert [
        finding for finding in scan([text])[0] if finding[0] != HIGH_ENTROPY_KIND
    ] == find_secrets_with_regex(text)


@pytest.mark.parametrize(
    ("alphabet", "length"),
    [
        (string.ascii_letters + string.digits, 20),
        (string.ascii_letters + string.digits + "+/", 40),
        (string.ascii_lowercase + string.digits, 32),
        (string.ascii_letters, 32),
    ],
)
def test_flags_random_strings_as_high_entropy(scan, alphabet, length):
    keys = [
        "".join(random.Random(seed).choices(alphabet, k=length)) for seed in range(300)
    ]
    findings = scan([f"é {key}." for key in keys])
    assert findings.count([(HIGH_ENTROPY_KIND, 2, 2 + length)]) > 0.97 * len(keys)


@pytest.mark.parametrize("alphabet", [string.ascii_lowercase, string.ascii_uppercase])
@pytest.mark.parametrize("groups", [[20], [24], [5] * 5, [4] * 8])
def test_single_case_random_keys_are_not_treated_as_identifiers(scan, alphabet, groups):
    choices = random.Random(0).choices
    keys = [
        "-".join("".join(choices(alphabet, k=n)) for n in groups) for _ in range(1000)
    ]
    findings = scan([f"é {key}." for key in keys])
    assert findings.count([(HIGH_ENTROPY_KIND, 2, 2 + len(keys[0]))]) > 0.9 * len(keys)


def test_key_with_word_prefix_is_not_treated_as_identifier(scan):
    key = "LIVE_ACCESS_QWKZJXHVBNMTRPLSDFGKWZXQ"
    assert scan([key]) == [[(HIGH_ENTROPY_KIND, 0, len(key))]]


def test_ignores_words_identifiers_and_digests(scan):
    assert scan(NON_SECRETS) == [[]] * len(NON_SECRETS)


def test_finds_and_redacts_secrets_anywhere_in_text(spark):
    filler = "wörd " * 100_000
    secret = f"token = '{'a1' * 15}.x' and q8ZkT3vXb0LmW7yRc2NdHs5J"
    docs_df = samples.with_clashing_columns(
        documents(spark, [*EDGE_CASE_TEXTS, filler + secret])
    )

    rows = redact_secrets(find_secrets(docs_df)).orderBy("doc_id").collect()

    assert [row.text for row in rows] == [
        *EDGE_CASE_TEXTS,
        f"{filler}token = '[SECRET]' and [SECRET]",
    ]
    spans = [
        (s.kind, s.start - len(filler), s.end - len(filler))
        for r in rows
        for s in r.secrets
    ]
    assert spans == [("assign", 0, 41), ("hex", 9, 39), (HIGH_ENTROPY_KIND, 47, 71)]
    samples.assert_clashing_columns_survive(rows)
    assert rows_of(redact_secrets(find_secrets(documents(spark, [])))) == []


def test_query_reports_spans_for_every_document(spark, corpus_dir, corpus_texts):
    expected = []
    for doc_id, text in sorted(corpus_texts.items()):
        kinds = [kind for kind, _, _ in find_secrets_with_regex(text)]
        serialized_spans = ",".join(
            "{}:{}:{}".format(*finding) for finding in find_secrets_with_regex(text)
        )
        counts = map(kinds.count, ("assign", "access", "hex"))
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert rows_of(queries.secret_spans(spark, corpus_dir)) == expected


def test_high_entropy_spans_follow_length_and_chars_per_token_thresholds(scan):
    encoding = load_ranks(read_vocabulary(SecretScanner.vocabulary))
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits
    text = "é"
    expected = []
    for _ in range(500):
        # A digit between lowercase letters rules out an identifier, however many words follow.
        random_chars = rng.choices(alphabet, k=rng.randint(0, 30))
        candidate = "".join(["x1x", *random_chars, *["window"] * rng.randint(0, 4)])
        if (
            len(candidate) >= 20
            and len(candidate) / len(encoding.encode_ordinary(candidate)) < 1.85
        ):
            expected.append(
                (HIGH_ENTROPY_KIND, len(text) + 1, len(text) + 1 + len(candidate))
            )
        text += f" {candidate}"
    assert 100 < len(expected) < 400 and scan([text]) == [expected]
