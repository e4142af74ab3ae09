"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from math import ceil, inf
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumatile.llm import vocabularies
from lumatile.llm.batches import cache_per_worker, iter_slices, text_of
from lumatile.llm.vocabularies import ID_BYTES, TextEncoder
from lumatile.operators.staging import stage

WINDOWS_PER_BATCH = 128
SEQUENCE_BITS = 32


class Piece(NamedTuple):
    """A contiguous slice of a document's packed token ids, beginning at token offset `start`."""

    doc: Any
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, length: int) -> "Piece":
        ids = self.ids[ID_BYTES * start : ID_BYTES * (start + length)]
        return self._replace(start=self.start + start, ids=ids)


@dataclass(frozen=True)
class SequencePacker:
    """Packs windows of `capacity` tokens, keeping at most `open_windows` open per partition.

    A window is underfilled if its unused fraction exceeds `max_padding`. Underfilled windows are
    merged across partitions, about `merged_windows` per task.
    """

    capacity: int = 4096
    open_windows: int = 64
    max_padding: float = 0.01
    merged_windows: int = 256

    def __post_init__(self):
        if min(self.capacity, self.open_windows, self.merged_windows) < 1:
            raise ValueError("the capacity and the numbers of windows must be positive")

    def is_full(self, window: list[Piece]) -> bool:
        return (
            sum(piece.length for piece in window)
            >= (1 - self.max_padding) * self.capacity
        )

    def best_fit(
        self, pieces: Iterable[Piece], max_open: float
    ) -> Iterator[list[Piece]]:
        """Add each piece to the tightest-fitting window, evicting the fullest beyond `max_open`."""
        open_bins = []
        for piece_index, piece in enumerate(pieces):
            index = bisect_left(open_bins, (piece.length,))
            remaining, _, window = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, 0, [])
            )
            window.append(piece)
            if remaining == piece.length:
                yield window
                continue
            if len(open_bins) >= max_open:
                yield open_bins.pop(0)[2]
            insort(open_bins, (remaining - piece.length, piece_index, window))
        yield from (window for _, _, window in open_bins)

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack documents in arrival order, splitting only those longer than a window."""
        pieces = (
            document.part(start, self.capacity)
            for document in documents
            for start in range(0, document.length, self.capacity)
        )
        return self.best_fit(pieces, self.open_windows)

    def merge(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Repack with best-fit decreasing, then concatenate and re-split underfilled windows."""
        merged, remaining = [], self.capacity
        for window in self.best_fit(
            sorted(pieces, key=lambda piece: -piece.length), inf
        ):
            if self.is_full(window):
                yield window
                continue
            for piece in window:
                if piece.length >= remaining:
                    yield [*merged, piece.part(0, remaining)]
                    merged, remaining, piece = (
                        [],
                        self.capacity,
                        piece.part(remaining, piece.length),
                    )
                if piece.length:
                    merged.append(piece)
                    remaining -= piece.length
        if merged:
            yield merged


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    eos_id: int,
    packer: SequencePacker = SequencePacker(),
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents, append `eos_id` to each, and pack them into sequences.

    Returns one row per piece: `id_col`, `start` (token offset in the document), `length`,
    `doc_tokens`, `sequence_id` (unique, but not consecutive), `offset` (contiguous from 0) and the
    packed `ids`. Every token belongs to exactly one piece. At most one sequence per merge task
    exceeds the packer's padding limit.

    `vocabulary` is a `tokenizers` library file. A null or empty text yields only the EOS token.
    `id_col` is passed through, so it may be null, and duplicate rows are packed separately. A long
    text spans as many sequences as needed. Other columns are ignored, and empty input returns no
    rows.
    """
    content = vocabularies.read_vocabulary(vocabulary)
    vocabularies.validate_chunked_encoding(vocabularies.load_tokenizer(content))
    get_encoder = cache_per_worker(docs.sparkSession, TextEncoder.of_tokenizer, content)
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    texts = docs.select(id_col, text_of(text)).toDF("doc", "text")
    schema = StructType.fromDDL(
        f"""doc {texts.dtypes[0][1]}, start long, length long, doc_tokens long, sequence_id long,
            offset long, ids binary, is_full boolean"""
    )
    arrow_schema = to_arrow_schema(schema)

    def to_record_batches(
        windows: Iterable[list[Piece]], id_prefix: int
    ) -> Iterator[pa.RecordBatch]:
        for window_batch in batched(
            enumerate(windows, id_prefix << SEQUENCE_BITS), WINDOWS_PER_BATCH
        ):
            rows = []
            for sequence_id, window in window_batch:
                offset, is_full = 0, packer.is_full(window)
                for doc, start, doc_tokens, ids in window:
                    length = len(ids) // ID_BYTES
                    rows.append(
                        (
                            doc,
                            start,
                            length,
                            doc_tokens,
                            sequence_id,
                            offset,
                            ids,
                            is_full,
                        )
                    )
                    offset += length
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    def tokenize_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                encoded = get_encoder()(batch["text"][row_slice]).to_pylist()
                for doc, ids in zip(batch["doc"][row_slice].to_pylist(), encoded):
                    yield Piece(doc, 0, len(ids) // ID_BYTES + 1, ids + eos_bytes)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            packer.pack(tokenize_documents(batches)),
            2 * TaskContext.get().partitionId(),
        )

    def merge_group(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        pieces = map(Piece, *(rows[name].to_pylist() for name in Piece._fields))
        merged = to_record_batches(packer.merge(pieces), 2 * key[0].as_py() + 1)
        return pa.Table.from_batches(merged, arrow_schema)

    packed = stage(
        texts.mapInArrow(pack_partition, schema),
        left=expr("sum(IF(is_full, 0, length))"),
    )
    num_tasks = ceil(
        (packed.metrics["left"] or 1) / (packer.capacity * packer.merged_windows)
    )
    underfilled = packed.table.where("NOT is_full")
    groups = underfilled.groupBy(pmod(xxhash64("sequence_id"), lit(num_tasks)))
    pieces = packed.table.where("is_full").unionByName(
        groups.applyInArrow(merge_group, schema)
    )
    return pieces.drop("is_full").withColumnRenamed("doc", id_col)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, piece start `offsets` and padded `ids`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(ids, ID_BYTES * capacity, lit(pad_id.to_bytes(ID_BYTES, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )
