"""Removal of repeated passages, found by matching statistics against an FM-index per shard.

Searching every document in every shard would take quadratic time, so shards are cut by content.
A window's *anchor* is its short phrase of least hash, and a *piece* is a run of windows with one
anchor. Equal windows have equal anchors, so sharding pieces by anchor brings them together, and
each piece is searched in one index only. Text moves only for anchors that occur twice, and only
once for each distinct piece.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lumatile.llm import arrays
from lumatile.llm.batches import (
    add_columns,
    text_of,
    unique_column_name,
    rebatch_by_group,
)
from lumatile.llm.fm_index import FMIndex
from lumatile.llm.words import Words
from lumatile.operators.groups import SaltedGroups
from lumatile.operators.staging import checkpoint

ROW_KEYS = ("id_hash", "text_hash")
LOCATION_KEYS = (*ROW_KEYS, "first")
PIECE_KEYS = ("anchor", "digest")
ROUTED_COLUMNS = ("route", "anchor", "digest", "salts", "skipped", "copies", "words")
ROUTED_BATCH_ROWS = 4096
WINDOW_CACHE_SIZE = 1 << 18


def remove_repeats(
    docs: DataFrame,
    window: int = 35,
    id: str = "doc_id",
    text: str = "text",
    shard_bytes: int = 2 << 20,
    crowd: int = 1024,
) -> DataFrame:
    """Cut out every word inside a run of `window` words that also starts anywhere else.

    All occurrences go, also those within one document, and runs are judged on the input. Every row
    comes back with its shortened `text`, `n_words` (before) and `n_removed`. A removed word takes
    the white space after it along; all else stays as it was, and a null text stays null. Ids may be
    null or repeated: each row is a document, so a repeated row is a copy. Texts of any length are
    searched whole. Columns of the two added names are replaced, and an empty table gives no rows.

    `shard_bytes` is the size of an index's text, and an anchor with more than `crowd` distinct
    pieces is spread over many shards. Neither changes the result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    keys = [unique_column_name(docs, name) for name in ROW_KEYS]
    keyed = docs.withColumns({keys[0]: xxhash64(id), keys[1]: xxhash64(text)})
    listed = unique_column_name(docs, "listed")

    def beside_documents(entries: DataFrame, how: str) -> DataFrame:
        fields = struct(*(name for name in entries.columns if name not in ROW_KEYS))
        lists = entries.groupBy(*ROW_KEYS).agg(sort_array(collect_set(fields)))
        return keyed.join(lists.toDF(*keys, listed), keys, how)

    texts = keyed.select(*keys, text_of(text)).toDF(*ROW_KEYS, "text")
    pieces = SaltedGroups(
        checkpoint(_pieces_with_shared_anchors(texts, window)),
        PIECE_KEYS,
        LOCATION_KEYS,
    )
    wanted = beside_documents(_deduplicate_pieces(pieces, crowd), "inner")
    # Both joins take all columns of the documents, so that one shuffle of them serves both.
    wanted = wanted.withColumn(text, text_of(text))
    names = (
        n if n in (text, listed) else f"{listed}_{i}"
        for i, n in enumerate(wanted.columns)
    )
    routed = wanted.toDF(*names).mapInArrow(
        partial(_route_to_shards, text=text, listed=listed, window=window),
        ", ".join(
            f"{name} {'binary' if name == 'words' else 'long'}"
            for name in ROUTED_COLUMNS
        ),
    )
    matches = (
        routed.repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(
            partial(_search_shards, window=window, shard_bytes=shard_bytes),
            "anchor long, digest long, salts long, start long, end long",
        )
    )
    # All windows of a piece overlap, so its matches make one interval, wherever they were found.
    matches = matches.groupBy(*PIECE_KEYS, "salts").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    spans = pieces.join(matches).selectExpr(
        *ROW_KEYS, "first + start AS start", "first + end AS end"
    )

    rest = unique_column_name(docs, "rest")
    schema = f"{rest} string, n_words long, n_removed long"
    cut = add_columns(
        beside_documents(spans, "left"),
        _remove_spans,
        schema,
        text_of(text),
        col(listed),
    )
    return cut.withColumn(text, when(col(text).isNotNull(), col(rest))).drop(
        *keys, listed, rest
    )


def _pieces_with_shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    schema = (
        "first array<int>, length array<int>, anchor array<long>, digest array<long>"
    )
    lists = add_columns(
        texts, partial(_find_pieces, window=window), schema, col("text")
    )
    pieces = checkpoint(lists.drop("text")).selectExpr(
        *ROW_KEYS, "inline(arrays_zip(first, length, anchor, digest))"
    )
    anchors = SaltedGroups(pieces, ["anchor"], LOCATION_KEYS)
    return anchors.join(anchors.summary(uses=count("*")).where("uses > 1"), "left_semi")


def _deduplicate_pieces(pieces: SaltedGroups, crowd: int) -> DataFrame:
    """Each distinct piece with its number of copies and one place to read it from."""
    distinct = pieces.summary(
        copies=count("*"), place=F.min(struct(*LOCATION_KEYS, "length"))
    )
    distinct = checkpoint(
        distinct.selectExpr(*PIECE_KEYS, "salts AS piece_salts", "copies", "place.*")
    )
    anchors = SaltedGroups(distinct, ["anchor"], ["digest"])
    return anchors.join(
        anchors.summary(crowded=count("*") > crowd).where("crowded"), "left"
    )


def _find_pieces(texts: pa.Array, window: int) -> list[pa.Array]:
    words = Words(texts)
    rolling = arrays.RollingHash(words.hashes())
    phrase = max(1, window // 4)
    places = np.arange(max(len(words.starts) - phrase + 1, 0))
    phrases = rolling.of(places, phrase)

    # A sliding minimum by doubling. The low half holds the place, so the leftmost wins a tie.
    least = phrases >> 32 << 32 | places.view(np.uint64)
    covered, choices = 1, window - phrase + 1
    while step := min(covered, choices - covered):
        least = np.minimum(least[:-step], least[step:])
        covered += step

    starts, by_text = words.windows(window)
    anchor_at = least[starts].astype(np.uint32)
    runs = _piece_offsets(anchor_at, phrases, by_text, choices)
    first = starts[runs[:-1]]
    lengths = np.diff(runs) + window - 1
    offsets = np.searchsorted(runs, by_text)
    columns = (
        first - words.offsets[arrays.parent_indices(offsets)],
        lengths,
        phrases[anchor_at[runs[:-1]]].view(np.int64),
        rolling.of(first, lengths).view(np.int64),
    )
    return [arrays.pack_lists(column, offsets) for column in columns]


def _piece_offsets(
    anchor_at: np.ndarray, phrases: np.ndarray, by_text: np.ndarray, longest: int
) -> np.ndarray:
    """Where pieces begin among the windows: wherever the anchor moves, except in periodic text.

    There it moves every few words to an equal phrase. After the first such move, which shows that
    the anchor occurs twice, pieces are instead as long as they may be.
    """
    moves = arrays.run_offsets(anchor_at)[:-1]
    alike = arrays.run_offsets(
        phrases[anchor_at[moves]], np.searchsorted(by_text, moves, "right")
    )
    cuts = moves[arrays.concat_ranges(0, np.diff(alike)) < 2]
    counts = -(-np.diff(cuts, append=len(anchor_at)) // longest)
    return np.append(
        np.repeat(cuts, counts) + longest * arrays.concat_ranges(0, counts),
        len(anchor_at),
    )


def _route_to_shards(
    batches: Iterable[pa.RecordBatch], text: str, listed: str, window: int
) -> Iterator[pa.RecordBatch]:
    """Read the wanted pieces out of their documents and give each the key of its shard.

    The pieces of a crowded anchor travel as single windows, each by its own hash. Once a task
    has sent a window twice, its shard knows that it repeats, and later copies can go anywhere.
    """
    sent = Counter()

    def parts(words: list[bytes], piece: dict) -> Iterator[tuple]:
        name = piece["anchor"], piece["digest"], piece["piece_salts"]
        words = words[piece["first"] : piece["first"] + piece["length"]]
        if not piece["crowded"]:
            yield piece["anchor"], *name, 0, piece["copies"], b" ".join(words)
            return
        if len(sent) > WINDOW_CACHE_SIZE:
            sent.clear()
        for skipped in range(len(words) - window + 1):
            part = b" ".join(words[skipped : skipped + window])
            route = xxhash.xxh3_64_intdigest(part) >> 1
            sent[route] += 1
            if sent[route] <= 2:
                yield route, *name, skipped, piece["copies"], part
            else:
                yield piece["digest"], *name, skipped, sent[route], part

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(column) for column in zip(*rows)], names=ROUTED_COLUMNS
        )

    rows = []
    for batch in batches:
        for document, pieces in zip(batch[text].cast(pa.binary()), batch[listed]):
            words = document.as_py().split()
            for piece in pieces.as_py():
                rows.extend(parts(words, piece))
                if len(rows) >= ROUTED_BATCH_ROWS:
                    yield as_batch(rows)
                    rows = []
    if rows:
        yield as_batch(rows)


def _search_shards(
    batches: Iterable[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Index each shard, stream its pieces through the index, and report their long matches."""
    for shard in rebatch_by_group(batches, ["route"], shard_bytes):
        routes = arrays.run_offsets(shard["route"].to_numpy())
        in_company = arrays.sums(shard["copies"].to_numpy(), routes) > 1
        if not in_company.any():
            continue
        shard = shard.filter(np.repeat(in_company, np.diff(routes)))
        distinct = shard["words"].dictionary_encode()
        piece_of = distinct.indices.to_numpy()
        copies = np.bincount(piece_of, shard["copies"].to_numpy()).astype(np.int64)
        words = Words(distinct.dictionary)
        _, symbols = words.vocabulary()

        # A piece finds itself, so a repeat is a match with two occurrences.
        index = FMIndex(symbols, words.offsets, copies)
        starts = np.flatnonzero(
            index.matching_statistics(symbols, words.offsets, 2, window)
        )

        by_piece = np.searchsorted(starts, words.offsets)
        rows = np.flatnonzero(np.diff(by_piece)[piece_of])
        found = piece_of[rows]
        shift = shard["skipped"].to_numpy()[rows] - words.offsets[found]
        interval = {
            "start": starts[by_piece[found]] + shift,
            "end": starts[by_piece[found + 1] - 1] + window + shift,
        }
        names = {name: shard[name].take(rows) for name in (*PIECE_KEYS, "salts")}
        yield pa.record_batch(names | interval)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    words = Words(texts)
    entries = spans.flatten()
    shift = np.repeat(words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = arrays.merge_intervals(
        *(entries.field(name).to_numpy() + shift for name in ("start", "end"))
    )
    by_text = np.searchsorted(starts, words.offsets)

    next_word = np.append(words.starts, len(words.data))[ends]
    text_end = words.text_offsets[arrays.parent_indices(by_text) + 1]
    gaps = np.column_stack([words.starts[starts], np.minimum(next_word, text_end)])
    stretches = np.diff(gaps.ravel(), prepend=0, append=len(words.data))
    kept = words.data[np.repeat(np.arange(len(stretches)) % 2 == 0, stretches)]
    offsets = words.text_offsets - arrays.lengths_to_offsets(stretches[1::2])[by_text]
    return (
        arrays.pack_bytes(kept, offsets),
        words.counts,
        arrays.sums(ends - starts, by_text),
    )
