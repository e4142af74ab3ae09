"""Secret detection using regex rules and tokenizer compression ratio.

A vocabulary trained on natural text averages three or four characters per token on words,
identifiers and paths, but barely more than one on random strings.
"""

import re
from bisect import bisect_left
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from lumatile.llm.batches import (
    add_columns,
    cache_per_worker,
    text_of,
    unique_column_name,
)
from lumatile.llm.vocabularies import load_ranks, read_vocabulary

HIGH_ENTROPY_KIND = "random"
SECRETS_SCHEMA = """secrets array<struct<
    kind string, start long, end long, value_start long, value_end long>>"""


class Finding(NamedTuple):
    """The span of a full match, such as an assignment, and of the secret value within it."""

    kind: str
    start: int
    end: int
    value_start: int
    value_end: int


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that reports matches whose capture `group` has at least `min_length` characters.

    The pattern must behave the same in Python and in RE2, which is used to prefilter the texts.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


DEFAULT_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Allowlist of high-entropy formats that are not secrets: algorithm-prefixed digests, UUIDs, hex
# digests of standard lengths, ULIDs and IPFS content identifiers.
KNOWN_FORMAT_PATTERN = re.compile(
    r"""(?<![A-Za-z0-9]) (?:
        (?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]+=*
      | [0-9a-fA-F]{8} (?:-[0-9a-fA-F]{4}){3} -[0-9a-fA-F]{12}
      | (?:0x)? (?i:[0-9a-f]{128}|[0-9a-f]{96}|[0-9a-f]{64}|[0-9a-f]{56}|[0-9a-f]{40}|[0-9a-f]{32})
      | [0-7][0-9A-HJKMNP-TV-Z]{25}
      | Qm[1-9A-HJ-NP-Za-km-z]{44}
    ) (?![A-Za-z0-9])""",
    re.VERBOSE,
)

# One segment of an identifier or path: a number, or a single-case or camelCase word optionally
# followed by a few digits.
IDENTIFIER_PART_PATTERN = re.compile(
    r"[0-9]+|(?:[A-Z]{1,24}|[a-z]{0,24}(?:[A-Z][a-z]{2,24})*)[0-9]{0,4}"
)
IDENTIFIER_SEPARATOR_PATTERN = re.compile(r"[+/_=-]")
# Words and numbers in an identifier. Single characters are skipped because they are always one
# token, random or not.
IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z][a-z]+|[a-z]{2,}|[A-Z]{2,}|[0-9]{2,}")


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets with regex `rules` and a high-entropy check based on a tiktoken rank file.

    A run of at least `min_length` base64 characters is flagged if its compression ratio is below
    `chars_per_token`, unless it consists of allowlisted formats and identifiers, or lies inside a
    value matched by a rule. An identifier-like string is exempt only if its lowercased words reach
    `chars_per_token`.
    """

    vocabulary: str = "byte_bpe_50k.tiktoken"
    rules: tuple[SecretRule, ...] = DEFAULT_RULES
    min_length: int = 20
    chars_per_token: float = 1.85

    def scan(self, texts: pa.Array, encoding) -> list[list[Finding]]:
        """Return the findings for each text, sorted by start offset and then by rule order."""
        findings_by_row = [[] for _ in range(len(texts))]
        for rule in self.rules:
            for row, matches in _iter_matches(texts, rule.pattern):
                valid_matches = (
                    match
                    for match in matches
                    if len(match[rule.group]) >= rule.min_length
                )
                findings_by_row[row] += [
                    Finding(rule.kind, *m.span(), *m.span(rule.group))
                    for m in valid_matches
                ]

        for row, matches in _iter_matches(
            texts, f"[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}"
        ):
            value_spans = sorted(
                (finding.value_start, finding.value_end)
                for finding in findings_by_row[row]
            )
            running_max_end = list(
                accumulate((end for _, end in value_spans), max, initial=0)
            )
            for match in matches:
                is_covered = (
                    running_max_end[bisect_left(value_spans, (match.start() + 1,))]
                    >= match.end()
                )
                if not is_covered and self._is_random(match[0], encoding):
                    findings_by_row[row].append(
                        Finding(HIGH_ENTROPY_KIND, *match.span(), *match.span())
                    )
        return [
            sorted(findings, key=lambda finding: finding.start)
            for findings in findings_by_row
        ]

    def _is_random(self, candidate: str, encoding) -> bool:
        remainder = KNOWN_FORMAT_PATTERN.sub("", candidate)
        if len(remainder) < self.min_length or self._is_name(remainder, encoding):
            return False
        return len(remainder) < self.chars_per_token * len(
            encoding.encode_ordinary(remainder)
        )

    def _is_name(self, candidate: str, encoding) -> bool:
        """Return whether the candidate looks like an identifier or path.

        Its words must compress well together, and any word of at least `min_length` characters
        must also compress well on its own.
        """

        def compresses_well(*words: str) -> bool:
            # Numbers tokenize poorly but are common in identifiers, so count each as one token.
            normalized = "".join(f" {word.lower()}" for word in words if word.isalpha())
            n_tokens = len(encoding.encode_ordinary(normalized)) + sum(
                map(str.isdigit, words)
            )
            return sum(map(len, words)) >= self.chars_per_token * n_tokens

        if not all(
            map(
                IDENTIFIER_PART_PATTERN.fullmatch,
                IDENTIFIER_SEPARATOR_PATTERN.split(candidate),
            )
        ):
            return False
        words = IDENTIFIER_WORD_PATTERN.findall(candidate)
        long_words = (word for word in words if len(word) >= self.min_length)
        return compresses_well(*words) and all(map(compresses_well, long_words))


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), text: str = "text"
) -> DataFrame:
    """Add a `secrets` array of `Finding`s, with zero-based, end-exclusive code point offsets.

    Findings of the same kind never overlap, but findings of different kinds may. Null or empty text
    yields an empty array. Rows are scanned independently, so duplicates get the same findings, and
    texts are never truncated. An existing `secrets` column is overwritten, and empty input returns
    no rows.
    """
    kernel = partial(
        _find_secrets_kernel, scanner=scanner, encoding=_load_encoding(docs, scanner)
    )
    return add_columns(docs, kernel, SECRETS_SCHEMA, text_of(text))


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    text: str = "text",
    mark: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret value with `mark`, merging overlaps. Everything else is unchanged."""
    redacted_col = unique_column_name(docs, "redacted")
    kernel = partial(
        _redact_secrets_kernel,
        scanner=scanner,
        encoding=_load_encoding(docs, scanner),
        mark=mark,
    )
    redacted_df = add_columns(docs, kernel, f"{redacted_col} string", text_of(text))
    return redacted_df.withColumn(text, coalesce(redacted_col, text)).drop(redacted_col)


def _load_encoding(docs: DataFrame, scanner: SecretScanner):
    return cache_per_worker(
        docs.sparkSession, load_ranks, read_vocabulary(scanner.vocabulary)
    )


def _iter_matches(texts: pa.Array, pattern: str):
    finditer = re.compile(pattern, re.ASCII).finditer
    has_match = pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    return (
        (row, finditer(texts[row].as_py()))
        for row in np.flatnonzero(has_match).tolist()
    )


def _find_secrets_kernel(
    texts: pa.Array, scanner: SecretScanner, encoding
) -> list[pa.Array]:
    finding_type = pa.struct(
        dict.fromkeys(Finding._fields, pa.int64()) | {"kind": pa.string()}
    )
    return [pa.array(scanner.scan(texts, encoding()), pa.list_(finding_type))]


def _redact_secrets_kernel(
    texts: pa.Array, scanner: SecretScanner, encoding, mark: str
) -> list[pa.Array]:
    def redact(text: str, findings: list[Finding]) -> str:
        segments, cursor = [], 0
        for start, end in sorted(
            (finding.value_start, finding.value_end) for finding in findings
        ):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return mark.join([*segments, text[cursor:]])

    row_findings = enumerate(scanner.scan(texts, encoding()))
    redacted = [
        redact(texts[row].as_py(), findings) if findings else None
        for row, findings in row_findings
    ]
    return [pa.array(redacted, pa.string())]
