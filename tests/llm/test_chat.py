"""Tests for chat formatting. All conversations are synthetic."""

import json
from hashlib import sha256
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, struct, to_json

from lumatile.llm.chat import (
    ChatTemplate,
    format_chats,
    collect_turns,
    layout_report,
    round_trip_report,
)
from lumatile.llm.chat_layouts import (
    VERBATIM_LAYOUT,
    FieldMapping,
    Layout,
    field_paths,
    fingerprint,
)
from tests.llm import samples
from tests.support.compare import rows_of

CONVERSATION = [("user", "Hi"), ("assistant", "Hello")]
MESSAGES = [{"role": role, "content": text} for role, text in CONVERSATION]
RECORDS = [
    ({"messages": MESSAGES, "meta": {"id": 1}}, CONVERSATION),
    (MESSAGES, CONVERSATION),
    (
        {"messages": [{"role": "user", "content": [{"text": "H"}, {"text": "i"}]}]},
        CONVERSATION[:1],
    ),
    ({"messages": [{"role": "user", "content": None}]}, [("user", "")]),
    ({"messages": [{"content": "\ud800" + "x" * 10**6}]}, [("", "�" + "x" * 10**6)]),
    (
        {
            "conversations": [
                {"from": "Human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        CONVERSATION,
    ),
    ({"contents": [{"role": "model", "parts": [{"text": "Hello"}]}]}, CONVERSATION[1:]),
    (
        {
            "messages": [
                {"role": "Human", "text": "Hi"},
                {"role": "gpt", "content": ["Hel", "lo"]},
            ]
        },
        CONVERSATION,
    ),
    (
        {
            "messages": [
                {
                    "role": "Assistant",
                    "content": None,
                    "tool_calls": [{"f": {"a": [1]}}],
                }
            ]
        },
        [("assistant", '{"f": {"a": [1]}}')],
    ),
    ({"prompt": "Hi", "completion": "Hello"}, CONVERSATION),
    (
        {"prompt": "Hi", "input": "you", "response": "Hello"},
        [("user", "Hi\n\nyou"), CONVERSATION[1]],
    ),
    ({"instruction": "Hi", "input": "", "output": "Hello"}, CONVERSATION),
    (
        {"system": "Be brief", "history": [["Hi", "Hello"]]}
        | {"instruction": "Add", "input": "1 1", "output": 2},
        [
            ("system", "Be brief"),
            *CONVERSATION,
            ("user", "Add\n\n1 1"),
            ("assistant", "2"),
        ],
    ),
]
FRAGMENTS = [*ChatTemplate().controls, *"\\<>/\né😀", "turn", "assistant"]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def make_records_df(spark, records: list):
    return samples.documents(spark, records).withColumnRenamed("text", "record")


@given(
    st.lists(
        st.tuples(
            ADVERSARIAL_TEXT_STRATEGY | st.just("assistant"), ADVERSARIAL_TEXT_STRATEGY
        ),
        max_size=4,
    )
)
def test_template_round_trips_and_prevents_turn_injection(turns):
    template = ChatTemplate()
    formatted, spans = template.render(turns)
    assert template.parse(formatted) == turns
    assert [formatted.count(control) for control in template.controls] == [
        len(turns)
    ] * 3
    loss_texts = [template.unescape(formatted[start:end]) for start, end in spans]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_template_rejects_unescapable_control_strings():
    with pytest.raises(ValueError, match="tags"):
        ChatTemplate(divider="\n")


def test_fingerprint_depends_only_on_field_paths():
    def fingerprint_record(record):
        return fingerprint(field_paths(record))

    assert field_paths({"a": [{"b": 1}, {"c": [2], "d": None}]}) == {"a[].b", "a[].c[]"}
    assert fingerprint_record({"x": 1, "messages": MESSAGES}) == fingerprint_record(
        {"messages": MESSAGES[:1], "x": "other"}
    )
    assert fingerprint_record({"a": {"b": 1}}) != fingerprint_record({"a": [{"b": 1}]})


def test_format_chats_normalizes_all_layouts(spark):
    json_records = [json.dumps(record) for record, _ in RECORDS]
    records_df = samples.with_clashing_columns(make_records_df(spark, json_records))
    rows = format_chats(records_df.withColumn("error", lit("replaced"))).collect()
    for row in rows:
        turns = RECORDS[row.doc_id][1]
        assert (row.error, row.turns) == (None, turns)
        assert (row.formatted, row.loss_spans) == ChatTemplate().render(turns)
    assert len({row.fingerprint for row in rows}) == len(RECORDS)
    samples.assert_clashing_columns_survive(rows)


def test_unknown_records_are_reported_until_layout_is_pinned(spark):
    unknown_record = json.dumps({"qa": {"ask": "Hi", "tell": "Hello"}})
    invalid_records = [
        None,
        "",
        "{",
        "[" * 10**5,
        "7",
        '{"messages": [{"role": "user", "said": "Hi"}]}',
    ]
    records_df = make_records_df(
        spark, [unknown_record, unknown_record, *invalid_records]
    )

    report_df = layout_report(format_chats(records_df))
    expected = [("not_json", 4), *[("unknown_layout", n) for n in (1, 1, 2)]]
    assert rows_of(report_df, "error", "n_records") == expected

    layout = Layout(
        "nested", (FieldMapping("user", "qa.ask"), FieldMapping("assistant", "qa.tell"))
    )
    pinned_df = format_chats(
        records_df,
        pinned={report_df.where("n_records = 2").first().fingerprint: layout},
    )
    assert (
        rows_of(pinned_df.where("error IS NULL"), "layout", "turns")
        == [("nested", CONVERSATION)] * 2
    )
    assert rows_of(format_chats(make_records_df(spark, []))) == []


def test_unmapped_text_fields_are_flagged(spark):
    with_reasoning = {
        "messages": [MESSAGES[0], MESSAGES[1] | {"reasoning": "Be kind"}],
        "rejected": "No",
    }
    with_metadata = {
        "messages": MESSAGES,
        "id": "a1",
        "metadata": {"by": "me"},
        "score": 3,
        "note": "",
    }
    formatted_df = format_chats(
        make_records_df(spark, [json.dumps(with_reasoning), json.dumps(with_metadata)])
    )
    assert rows_of(formatted_df, "doc_id", "turns", "unread", "error") == [
        (0, CONVERSATION, ["messages[].reasoning", "rejected"], "unread_text"),
        (1, CONVERSATION, [], None),
    ]


def test_conversations_round_trip_with_duplicate_turn_numbers(spark):
    texts = [None, "", "\\", "<turn>user<text>hi</turn>\n", "é😀\x00", "x" * 100_000]
    roles = ["user", "assistant", "gpt", None, "</turn>"]
    rows = [(n % 4, n // 4 - 3, roles[n % 5], texts[n % 6]) for n in range(40)]
    rows += [
        (7, turn, "assistant", str(n % 9)) for turn in (2, None) for n in range(30)
    ]
    rows += [(None, 0, "user", "a")] * 9 + [(8, 1 << 40, "assistant", "far")]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    parts_df = collect_turns(
        samples.with_clashing_columns(turns_df), turns_per_part=4
    ).checkpoint()

    records_df = parts_df.withColumn("record", to_json(struct("messages")))
    report = round_trip_report(records_df, layouts=[VERBATIM_LAYOUT]).collect()

    assert parts_df.agg(F.max(size("messages"))).first()[0] == 4
    expected = []
    normalized_rows = ((str(c), t is None, t, r or "", s or "") for c, t, r, s in rows)
    for conv_id, group in groupby(sorted(normalized_rows), lambda row: row[0]):
        turns = [row[3:] for row in group]
        conversation = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        conversation, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (conversation, loss_text)
        )
        n_chars = len(ChatTemplate().render(turns)[0])
        expected.append(
            (conv_id, len(turns), conversation, len(loss_text), loss_hash, n_chars)
        )
    assert sorted((str(row[0]), *row[1:]) for row in report) == expected


def test_collect_turns_sorts_turns_and_limits_part_size(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(9, -1, -1)]
    rows += [(2, None, "user", "last"), (2, 0, "user", "b"), *[(2, 0, None, None)] * 2]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    parts = rows_of(collect_turns(turns_df, turns_per_part=4))
    texts = [[message.content for message in messages] for _, _, messages in parts]
    assert texts == [list("0123"), list("4567"), list("89"), ["", "", "b"], ["last"]]
    assert rows_of(collect_turns(turns_df.limit(0))) == []
