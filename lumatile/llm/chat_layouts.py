"""Declarative mappings from the JSON layouts of chat datasets to (role, text) turns.

A path identifies a nested field, with `[]` matching every list element: `messages[].content[].text`.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import xxhash

Turn = tuple[str, str]

# Maps the role names used by datasets to canonical roles.
ROLE_ALIASES = (
    *((role, role) for role in ("system", "user", "assistant", "tool")),
    ("human", "user"),
    ("prompter", "user"),
    ("gpt", "assistant"),
    ("bot", "assistant"),
    ("model", "assistant"),
    ("function", "tool"),
)
# Fields that describe a record or message and contain no training text.
METADATA_FIELDS = frozenset(
    """category created dataset id lang language license meta metadata model name source split tags
    timestamp tool_call_id type url uuid""".split()
)


def field_paths(value, prefix: str = "", only_text: bool = False) -> set[str]:
    """Return the paths of all non-null scalars, or only of non-empty strings if `only_text`."""
    if isinstance(value, dict):
        children = (
            (f"{prefix}.{key}" if prefix else key, child)
            for key, child in value.items()
        )
    elif isinstance(value, list):
        children = ((f"{prefix}[]", child) for child in value)
    else:
        include = (
            isinstance(value, str) and value != "" if only_text else value is not None
        )
        return {prefix} if include else set()
    return {
        leaf_path
        for path, child in children
        for leaf_path in field_paths(child, path, only_text)
    }


def fingerprint(paths: set[str]) -> str:
    """Hash a record's field paths, independent of field order and list lengths."""
    return xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())


def extract_values(value, path: str) -> list:
    """Return the non-null values at a path, in order."""
    nodes = [value]
    for segment in path.replace("[]", ".[]").strip(".").split("."):
        if segment == "[]":
            nodes = [
                child for node in nodes if isinstance(node, list) for child in node
            ]
        else:
            nodes = [node.get(segment) for node in nodes if isinstance(node, dict)]
    return [node for node in nodes if node is not None]


def extract_texts(value, *paths: str) -> list[str]:
    """Return the scalars at the given paths as strings, with numbers and booleans JSON-encoded."""
    nodes = (node for path in paths for node in extract_values(value, path))
    scalars = (node for node in nodes if not isinstance(node, dict | list))
    return [
        scalar if isinstance(scalar, str) else json.dumps(scalar) for scalar in scalars
    ]


@dataclass(frozen=True)
class FieldMapping:
    """Maps a field to a turn with a fixed role. Non-empty `extras` follow after a blank line."""

    role: str
    path: str
    extras: tuple[str, ...] = ()
    optional: bool = False

    def reads(self, path: str) -> bool:
        return path in (self.path, *self.extras)

    def fits(self, paths: set[str]) -> bool:
        return self.optional or self.path in paths

    def turns(self, record) -> Iterator[Turn]:
        for text in extract_texts(record, self.path):
            yield self.role, "\n\n".join(
                [text, *filter(None, extract_texts(record, *self.extras))]
            )


@dataclass(frozen=True)
class MessageListMapping:
    """Maps each message in a list to a turn, concatenating its values at the `texts` paths.

    Tool calls at the `calls` paths are appended as JSON, one per line. Roles are normalised by a
    case-insensitive lookup in `aliases`.
    """

    path: str
    role: str
    texts: tuple[str, ...]
    calls: tuple[str, ...] = ()
    aliases: tuple[tuple[str, str], ...] = ROLE_ALIASES

    def reads(self, path: str) -> bool:
        relative_path = path.removeprefix(f"{self.path}.")
        in_call = any(f"{relative_path}.".startswith(f"{call}.") for call in self.calls)
        return relative_path != path and (
            relative_path in (self.role, *self.texts) or in_call
        )

    def fits(self, paths: set[str]) -> bool:
        """Return whether the messages have content at an expected path or contain only roles."""
        message_paths = {path for path in paths if path.startswith(f"{self.path}.")}
        role_paths = {f"{self.path}.{self.role}"}
        return message_paths == role_paths or any(
            map(self.reads, message_paths - role_paths)
        )

    def turns(self, record) -> Iterator[Turn]:
        aliases = dict(self.aliases)
        for message in extract_values(record, self.path):
            role = "".join(extract_texts(message, self.role))
            text = "".join(extract_texts(message, *self.texts))
            calls = (
                call for path in self.calls for call in extract_values(message, path)
            )
            lines = filter(
                None, [text, *(json.dumps(call, ensure_ascii=False) for call in calls)]
            )
            yield aliases.get(role.lower(), role), "\n".join(lines)


@dataclass(frozen=True)
class TurnPairMapping:
    """Maps each pair in an optional list to a user turn and an assistant turn."""

    path: str

    def reads(self, path: str) -> bool:
        return path == f"{self.path}[]"

    def fits(self, paths: set[str]) -> bool:
        return True

    def turns(self, record) -> Iterator[Turn]:
        for pair in extract_values(record, self.path):
            for index, text in enumerate(pair if isinstance(pair, list) else []):
                yield ("user", "assistant")[index % 2], "".join(
                    extract_texts([text], "[]")
                )


@dataclass(frozen=True)
class Layout:
    """A named sequence of mappings, applied in order to extract a record's turns."""

    name: str
    parts: tuple[FieldMapping | MessageListMapping | TurnPairMapping, ...]

    def turns(self, record) -> list[Turn]:
        return [turn for mapping in self.parts for turn in mapping.turns(record)]

    def coverage(self, paths: set[str]) -> int:
        """Return the number of paths this layout reads, or 0 if a required path is missing."""
        if not all(mapping.fits(paths) for mapping in self.parts):
            return 0
        return sum(map(self._reads, paths))

    def unread(self, paths: set[str]) -> set[str]:
        """Return the paths this layout does not read, except those at or under METADATA_FIELDS."""
        unmapped = (path for path in paths if not self._reads(path))
        return {
            path
            for path in unmapped
            if METADATA_FIELDS.isdisjoint(re.split(r"[.\[\]]", path.lower()))
        }

    def _reads(self, path: str) -> bool:
        return any(mapping.reads(path) for mapping in self.parts)


SYSTEM_FIELD = FieldMapping("system", "system", optional=True)
HISTORY = TurnPairMapping("history[]")
TEXTS = ("content", "content[]", "content[].text", "text")
CALLS = ("tool_calls[]", "function_call")


def _make_qa_layout(question: str, answer: str) -> Layout:
    user_mapping = FieldMapping("user", question, extras=("input", "context"))
    mappings = SYSTEM_FIELD, HISTORY, user_mapping, FieldMapping("assistant", answer)
    return Layout(f"{question}_{answer}", mappings)


LAYOUTS = (
    Layout(
        "messages",
        (SYSTEM_FIELD, MessageListMapping("messages[]", "role", TEXTS, CALLS)),
    ),
    Layout("message_list", (MessageListMapping("[]", "role", TEXTS, CALLS),)),
    Layout(
        "speakers",
        (SYSTEM_FIELD, MessageListMapping("conversations[]", "from", ("value",))),
    ),
    Layout(
        "parts",
        (MessageListMapping("contents[]", "role", ("parts[]", "parts[].text")),),
    ),
    _make_qa_layout("instruction", "output"),
    _make_qa_layout("instruction", "response"),
    _make_qa_layout("prompt", "completion"),
    _make_qa_layout("prompt", "response"),
    _make_qa_layout("question", "answer"),
)
# Layout for messages from `collect_turns`, whose roles must be preserved as in the input table.
VERBATIM_LAYOUT = Layout(
    "verbatim", (MessageListMapping("messages[]", "role", ("content",), aliases=()),)
)
