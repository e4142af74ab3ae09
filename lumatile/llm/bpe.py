"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE
encoding of that pair's text (Berglund and van der Merwe 2023). Among the tokens that end a prefix,
exactly one is therefore compatible with the last token of the preceding text. An Aho-Corasick
automaton (Aho and Corasick 1975) lists the candidates for each prefix, so no merges are applied.
"""

import json
import re
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from lumatile.llm import arrays, vocabularies
from lumatile.llm.batches import add_columns, cache_per_worker, text_of
from lumatile.llm.vocabularies import ID_BYTES, TextEncoder

PAIR_CACHE_SIZE = 1 << 17

# A byte-level vocabulary maps these bytes to themselves and the rest to code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class PrefixEncoder:
    """BPE encoder for single words, built from a vocabulary and its merges in rank order."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        size = max(vocabulary.values()) + 1
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        self._made_at = [-1] * size
        self._left = [None] * size
        self._right = [None] * size
        self._automaton = ahocorasick.Automaton()

        reachable = {
            text: token for text, token in vocabulary.items() if len(text) == 1
        }
        for rank, (left, right) in enumerate(merges):
            # A merge is unreachable if an earlier merge always consumes part of either operand.
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(reachable[left], reachable[right])
            ):
                token = reachable[left + right] = vocabulary[left + right]
                pair = self._left[token], self._right[token] = (
                    reachable[left],
                    reachable[right],
                )
                self._made_at[token] = self._rank_of_pair[pair] = rank
        for text, token in reachable.items():
            self._automaton.add_word(text, (token, len(text)))
        self._automaton.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a word. All of its characters must be in the vocabulary."""
        is_compatible = self._compatible
        last_tokens, prefix_length = [], 0
        for end, match in self._automaton.iter(word):
            if end == prefix_length:
                token, length = match
                if length > end or is_compatible(last_tokens[end - length][0], token):
                    last_tokens.append(match)
                    prefix_length += 1

        ids, end = [], len(word) - 1
        while end >= 0:
            token, length = last_tokens[end]
            ids.append(token)
            end -= length
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenation of two tokens as those same two tokens.

        Undoes the merges that produced them, latest first. At every step, the pair at the boundary
        must not have a merge that precedes the one that consumed either of its tokens.
        """
        merge_ranks = self._made_at
        pair_ranks = self._rank_of_pair
        rank_limit = inf
        while pair_ranks.get((left, right), inf) >= rank_limit:
            if merge_ranks[left] > merge_ranks[right]:
                rank_limit = merge_ranks[left]
                left = self._right[left]
            elif merge_ranks[right] >= 0:
                # Merges of equal rank apply left to right, so the boundary pair wins a tie here.
                rank_limit = merge_ranks[right] + 1
                right = self._left[right]
            else:
                return True
        return False


def encode(
    docs: DataFrame, vocabulary: str, text: str = "text", into: str = "ids"
) -> DataFrame:
    """Add a column of token ids, packed as little-endian unsigned 32-bit integers.

    `vocabulary` is the path to a byte-level BPE file from the tokenizers library, and the ids match
    that library's: special tokens in the text are recognised, but none are added. Null text yields
    no ids. Rows are encoded independently, without deduplication or truncation. An existing `into`
    column is replaced, and empty input returns no rows.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, text_encoder, _read_byte_level_vocabulary(vocabulary)
    )
    return add_columns(
        docs, lambda texts: [get_encoder()(texts)], f"`{into}` binary", text_of(text)
    )


def decode(
    docs: DataFrame, vocabulary: str, ids: str = "ids", into: str = "decoded"
) -> DataFrame:
    """Add a column of text decoded from packed token ids, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    get_token_bytes = cache_per_worker(
        docs.sparkSession, _build_token_bytes, _read_byte_level_vocabulary(vocabulary)
    )
    schema = f"`{into}` string"
    return add_columns(
        docs,
        lambda packed_ids: [_decode_ids(packed_ids, get_token_bytes())],
        schema,
        col(ids),
    )


def round_trip(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add the `ids` column from `encode` and `decoded` from `decode`, in one Python worker."""
    get_codec = cache_per_worker(
        docs.sparkSession,
        lambda content: (text_encoder(content), _build_token_bytes(content)),
        _read_byte_level_vocabulary(vocabulary),
    )

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        encoder, token_bytes = get_codec()
        ids = encoder(texts)
        return [ids, _decode_ids(ids, token_bytes)]

    return add_columns(
        docs, encode_and_decode, "ids binary, decoded string", text_of(text)
    )


def _decode_ids(packed_ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    data, offsets = arrays.unpack_bytes(packed_ids.fill_null(b""))
    if (offsets % ID_BYTES).any():
        raise ValueError(f"packed ids have {ID_BYTES} bytes each")
    tokens = np.minimum(data.view("<u4"), len(token_bytes) - 1)
    decoded_bytes, token_offsets = arrays.unpack_bytes(token_bytes.take(tokens))
    texts = arrays.pack_bytes(decoded_bytes, token_offsets[offsets // ID_BYTES])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


def _read_byte_level_vocabulary(path: str) -> bytes:
    content = vocabularies.read_vocabulary(path)
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    vocabularies.validate_chunked_encoding(vocabularies.load_tokenizer(content))
    return content


def text_encoder(content: bytes) -> TextEncoder:
    """Build a full-text encoder from a byte-level vocabulary, for use inside a batch kernel."""
    config = json.loads(content)
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    encode_word = PrefixEncoder(config["model"]["vocab"], merges).encode
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    fast_pretokenize = vocabularies.make_fast_pretokenizer(None, pre_tokenizer)
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    special_patterns = map(re.escape, sorted(special_tokens, key=len, reverse=True))
    split_special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})").split

    def encode_chunk(chunk: str) -> list[int]:
        if word := fast_pretokenize(chunk):
            return encode_word(word)
        ids = []
        for part in split_special(chunk):
            if part in special_tokens:
                ids.append(special_tokens[part])
            else:
                for word, _ in pre_tokenizer.pre_tokenize_str(part):
                    ids += encode_word(word)
        return ids

    return TextEncoder(encode_chunk, special_tokens)


def _build_token_bytes(content: bytes) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    config = json.loads(content)
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    code_point_to_byte = {
        0x100 + index: byte for index, byte in enumerate(non_printable)
    }
    bytes_by_id = {
        token: text.translate(code_point_to_byte).encode("latin-1", errors="replace")
        for text, token in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [bytes_by_id.get(n, b"") for n in range(max(bytes_by_id) + 2)],
        pa.large_binary(),
    )
