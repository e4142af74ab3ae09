"""Format chat records in any known layout as training text with a loss mask."""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumatile.llm.batches import add_columns, text_of
from lumatile.llm.chat_layouts import LAYOUTS, Layout, Turn, field_paths, fingerprint
from lumatile.operators.arrow import map_groups, map_rows
from lumatile.operators.cells import number_rows
from lumatile.operators.staging import checkpoint, stage

FORMATTED_SCHEMA = """fingerprint string, layout string, turns array<struct<role string, text string>>,
    formatted string, loss_spans array<struct<start long, end long>>, unread array<string>,
    error string"""
ROUND_TRIP_SCHEMA = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""
ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `opening`, role, `divider`, text, `closing` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the `<` of
    each of the three control strings. Content therefore cannot inject a control string, and the
    escaping is reversible. The loss mask covers the text of turns with a role in `trained_roles`.
    """

    opening: str = "<turn>"
    divider: str = "<text>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        tags = set(filter(re.compile(r"<[^<>\\]+>").fullmatch, self.controls))
        if len(tags) < len(self.controls):
            raise ValueError(
                "control strings must be three different tags of the form <name>"
            )

    @property
    def controls(self) -> tuple[str, str, str]:
        return self.opening, self.divider, self.closing

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for control in self.controls:
            text = text.replace(control, f"<\\{control[1:]}")
        return text

    def unescape(self, text: str) -> str:
        return ESCAPE_PATTERN.sub(r"\1", text)

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and its loss mask spans, as code point offsets."""
        lines, spans, offset = [], [], 0
        for role, text in turns:
            header = self.opening + self.escape(role) + self.divider
            body = self.escape(text)
            if role in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            lines.append(f"{header}{body}{self.closing}\n")
            offset += len(lines[-1])
        return "".join(lines), spans

    def parse(self, formatted: str) -> list[Turn]:
        """Parse formatted text back into its original turns."""
        lines = formatted.split(f"{self.closing}\n")[:-1]
        escaped_turns = (
            line.removeprefix(self.opening).split(self.divider) for line in lines
        )
        return [
            (self.unescape(role), self.unescape(text)) for role, text in escaped_turns
        ]


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
    pinned: Mapping[str, Layout] | None = None,
    record: str = "record",
) -> DataFrame:
    """Convert a column of JSON chat records into canonical turns and training text.

    Adds `fingerprint` (a hash of the record's field paths), the selected `layout`, `turns`,
    `formatted`, `loss_spans`, `unread` and `error`, replacing any existing columns with these
    names. A record uses the layout `pinned` to its fingerprint, or else the matching layout that
    covers the most field paths. Ties go to the first layout listed.

    Text is never dropped silently: `unread` lists the non-metadata paths whose text the layout did
    not read. A record with such paths is still formatted, but gets the error `unread_text`.

    A null role or text in a message is treated as empty, and text is never truncated. Rows are
    never dropped: a record that is null, is invalid JSON or matches no layout gets an `error` and
    no turns. Rows are processed independently, including duplicates. Empty input returns no rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(FORMATTED_SCHEMA))

    def select_layout(key: str, paths: set[str]) -> tuple[Layout | None, set[str]]:
        candidates = (layout for layout in layouts if layout.coverage(paths))
        best = max(candidates, key=lambda layout: layout.coverage(paths), default=None)
        layout = (pinned or {}).get(key, best)
        return layout, layout.unread(paths) if layout else paths

    def format_record(raw_record: str, layout_cache: dict[str, tuple]) -> tuple:
        try:
            parsed = json.loads(raw_record)
            paths = field_paths(parsed)
        except (ValueError, RecursionError):
            return None, None, None, None, None, None, "not_json"
        if (key := fingerprint(paths)) not in layout_cache:
            layout_cache[key] = select_layout(key, paths)
        layout, unmapped = layout_cache[key]
        unread = sorted(
            map(
                _sanitize_surrogates,
                unmapped and unmapped & field_paths(parsed, only_text=True),
            )
        )
        if layout is None:
            return key, None, None, None, None, unread, "unknown_layout"
        turns = [
            (_sanitize_surrogates(role), _sanitize_surrogates(text))
            for role, text in layout.turns(parsed)
        ]
        error = "unread_text" if unread else None
        return key, layout.name, turns, *template.render(turns), unread, error

    def format_batch(raw_records: pa.Array) -> list[pa.Array]:
        layout_cache = {}
        rows = [
            format_record(raw_record, layout_cache)
            for raw_record in raw_records.to_pylist()
        ]
        return [
            pa.array(column, data_type)
            for column, data_type in zip(zip(*rows), schema.types)
        ]

    return add_columns(records, format_batch, FORMATTED_SCHEMA, text_of(record))


def layout_report(formatted: DataFrame) -> DataFrame:
    """Count records by fingerprint, layout and error, to show which ones need a mapping."""
    return formatted.groupBy("fingerprint", "layout", "error").agg(
        count("*").alias("n_records")
    )


def collect_turns(
    rows: DataFrame,
    turns_per_part: int = 256,
    id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Aggregate a table with one row per turn into `id`, `part` and `messages` of (role, content).

    Each part holds at most `turns_per_part` rows, even if they share a turn number, so a very long
    conversation is spread across tasks. Concatenating its formatted parts in order gives the text
    of the full conversation. Null roles and texts are treated as empty, null turn numbers sort
    last, and rows with a null id form one conversation. Duplicate rows are kept, and ties on turn
    number are ordered by role and text. Other columns are ignored. Empty input returns no rows.
    """
    turn_number = coalesce(col(turn).cast("long"), lit((1 << 63) - 1))
    turns = rows.select(
        struct(col(id).alias("id")), turn_number, text_of(role), text_of(text)
    )
    turns = turns.toDF("key", "turn", "role", "content")
    sort_cols = ["turn", "role", "content"]
    bucket_expr = (
        f"turn div {turns_per_part} - IF(turn % {turns_per_part} < 0, 1, 0) AS stretch"
    )
    turns = turns.selectExpr("*", bucket_expr).withColumn(
        "hash", xxhash64("key", "stretch")
    )

    indexed = turns.withColumn("place", lit(0))
    hot_keys = stage(turns.groupBy("hash").count().where(col("count") > turns_per_part))
    if hot_keys.rows:
        skewed = turns.join(hot_keys.side(), "hash", "left_semi")
        skewed = checkpoint(skewed.withColumn("copy", monotonically_increasing_id()))
        numbered = number_rows(
            skewed, ["key", "stretch"], [*sort_cols, "copy"], "place"
        ).table
        indexed = indexed.join(hot_keys.side(), "hash", "left_anti").unionByName(
            numbered.drop("copy")
        )

    part = expr(f"array(stretch, place div {turns_per_part}) AS part")
    sorted_turns = sort_array(collect_list(struct(sort_cols))).alias("turns")
    parts = indexed.groupBy("key", part).agg(sorted_turns)
    messages = expr(
        "transform(turns, t -> named_struct('role', t.role, 'content', t.content))"
    )
    return parts.select(col("key.id").alias(id), "part", messages.alias("messages"))


def round_trip_report(
    parts: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
    id: str = "conv_id",
) -> DataFrame:
    """Format rows of `id`, `part` and `record`, parse them back, and summarise each conversation.

    Returns `n_turns`, `turns_sha256` (over each turn's role and text, each followed by a newline),
    the length and digest of the unescaped text under the loss mask, and `formatted_chars`. Records
    that could not be formatted contribute nothing. Digests must consume parts in order, so only
    multi-part conversations are shuffled, and each is streamed through a single task.
    """

    def summarize_conversation(formatted_parts: Iterator[tuple]) -> Iterator[tuple]:
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in (part for part in formatted_parts if part.formatted):
            formatted_chars += len(part.formatted)
            for role, text in template.parse(part.formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part.loss_spans:
                text = template.unescape(part.formatted[span["start"] : span["end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
        yield n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    parts = parts.select(id, "part", "record", xxhash64(id)).toDF(
        "id", "part", "record", "hash"
    )
    multi_part_keys = stage(parts.groupBy("hash").count().where("count > 1")).side()

    def format_parts(join_type: str) -> DataFrame:
        formatted = format_chats(
            parts.join(multi_part_keys, "hash", join_type), template, layouts
        )
        return formatted.select("id", "part", "formatted", "loss_spans")

    single = map_rows(
        format_parts("left_anti"),
        lambda part: summarize_conversation([part]),
        ROUND_TRIP_SCHEMA,
        ["id"],
    )
    multi = map_groups(
        format_parts("left_semi"),
        ["id"],
        summarize_conversation,
        ROUND_TRIP_SCHEMA,
        ["part"],
    )
    return single.union(multi).withColumnRenamed("id", id)


def _sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON allows but UTF-8 cannot encode."""
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
