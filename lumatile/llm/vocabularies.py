"""Loaders for public tokenizer files, and a cache that avoids re-encoding repeated words.

Token IDs are stored in Spark as binary values of packed little-endian unsigned 32-bit integers.
"""

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import batched, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from lumatile.llm import arrays

ID_BYTES = 4
CACHED_CHUNKS = 600_000
MAX_CACHED_LENGTH = 48
CHUNKS_PER_CALL = 4096

# Pre-tokenization regex applied before BPE merges, for vocabularies in tiktoken rank files.
RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# A tokenizer that encodes words independently produces the same IDs whether these chunks are
# encoded separately or concatenated.
PROBE_CHUNKS = (
    "It's",
    " one",
    ",",
    " of",
    " the ",
    " 1",
    " 000,\n",
    "\nline",
    ".",
    "\nÉté ",
)

# Exclusive upper code point bound for Latin, Greek and Cyrillic letters, none of which combines
# with another.
PLAIN_LETTERS_END = 0x500


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, resolving a relative path against $TOKENIZER_DIR."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def load_ranks(content: bytes) -> tiktoken.Encoding:
    entries = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_tokenizer(content: bytes) -> Tokenizer:
    """Load a tokenizer without truncation or padding.

    Parallelism is disabled by default so that each Spark task uses only its own core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def validate_chunked_encoding(tokenizer: Tokenizer) -> None:
    """Raise ValueError if encoding text in chunks would change the token IDs."""
    full_encoding, *chunk_encodings = tokenizer.encode_batch(
        ["".join(PROBE_CHUNKS), *PROBE_CHUNKS], add_special_tokens=False
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if full_encoding.ids != [
        token_id for encoding in chunk_encodings for token_id in encoding.ids
    ] or any(
        t.lstrip or t.rstrip or t.single_word or re.search(r"[\s,.]|^\w+$", t.content)
        for t in added_tokens
    ):
        raise ValueError(
            "this tokenizer's ids for a word depend on the words around it"
        )


def make_fast_pretokenizer(normalizer, pre_tokenizer) -> Callable[[str], str | None]:
    """Build a fast path for normalization and pre-tokenization, which cost more than the merges.

    The returned function maps a space followed by letters to the word the model would receive, and
    returns None for any other chunk. Its translation table is built by probing each letter.
    """
    normalize = str if normalizer is None else normalizer.normalize_str

    def split_words(text: str) -> list[str]:
        return [word for word, _ in pre_tokenizer.pre_tokenize_str(normalize(text))]

    if pre_tokenizer is None or len(split_words(" a")) != 1:
        return lambda chunk: None
    prefix = split_words(" a")[0][:-1]
    translation_table = {}
    for letter in filter(str.isalpha, map(chr, range(PLAIN_LETTERS_END))):
        if len(words := split_words(f" a{letter}a")) == 1:
            translation_table[ord(letter)] = words[0][len(prefix) + 1 : -1]
    is_plain_word = re.compile(f" [{''.join(map(chr, translation_table))}]+").fullmatch
    return lambda chunk: (
        prefix + chunk[1:].translate(translation_table)
        if is_plain_word(chunk)
        else None
    )


class TokenCache:
    """A bounded cache of the token IDs that `encode` returns for short strings."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]]):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        """Return the packed token IDs for each of the given distinct UTF-8 strings."""
        if len(self._known) > CACHED_CHUNKS:
            # Evict the newest entries, since frequent strings tend to be seen early.
            self._known = dict(islice(self._known.items(), CACHED_CHUNKS * 3 // 4))
        chunks = distinct_chunks.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, chunks))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for indices in batched(cache_misses, CHUNKS_PER_CALL):
            texts = [chunks[i].decode(errors="surrogateescape") for i in indices]
            for i, ids in zip(indices, self._encode(texts)):
                packed_ids[i] = array("I", ids).tobytes()
                if len(chunks[i]) <= MAX_CACHED_LENGTH:
                    self._known[chunks[i]] = packed_ids[i]
        return pa.array(packed_ids, pa.large_binary())


class TextEncoder:
    """Encodes texts using a cache of chunks, each roughly one word with its leading space.

    A chunk starts at a space or newline that is not followed by more whitespace or a possible
    special token, and at a comma or period that ends a word. No token spans these boundaries.
    """

    def __init__(
        self, encode: Callable[[str], list[int]], special_tokens: Iterable[str]
    ):
        self._cache = TokenCache(lambda chunks: map(encode, chunks))
        self._starts_word = np.arange(256) > 0x20
        self._starts_word[
            [*UNICODE_SPACE_LEAD_BYTES, *(s.encode()[0] for s in special_tokens)]
        ] = False

    @classmethod
    def of_tokenizer(cls, content: bytes) -> "TextEncoder":
        """Create an encoder that uses the `tokenizers` library for cache misses."""
        tokenizer = load_tokenizer(content)
        pretokenize = make_fast_pretokenizer(
            tokenizer.normalizer, tokenizer.pre_tokenizer
        )
        tokenize_word = tokenizer.model.tokenize

        def encode(chunk: str) -> list[int]:
            if word := pretokenize(chunk):
                return [token.id for token in tokenize_word(word)]
            return tokenizer.encode(chunk, add_special_tokens=False).ids

        return cls(
            encode, (t.content for t in tokenizer.get_added_tokens_decoder().values())
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs for each text."""
        data, offsets = arrays.unpack_bytes(texts)
        spaces = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = self._starts_word.take(data.take(spaces + 1))
        # The lookahead from a text's last byte reads the next text, so it must not cause a split.
        is_boundary[offsets[1:] - 1] = False
        word_ends = spaces[spaces >= 2] - 1
        punctuation = word_ends[
            np.isin(data.take(word_ends), tuple(b",."), kind="sort")
        ]
        is_boundary[punctuation] = (data.take(punctuation - 1) | 0x20) - np.uint8(
            ord("a")
        ) < 26
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        chunks = arrays.pack_bytes(data, boundaries).dictionary_encode()
        ids, id_offsets = arrays.unpack_bytes(
            self._cache.ids_of(chunks.dictionary).take(chunks.indices)
        )
        return arrays.pack_bytes(ids, id_offsets[np.searchsorted(boundaries, offsets)])
