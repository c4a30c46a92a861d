"""Tests for chat formatting. All conversation turns are synthetic."""

import random
from itertools import groupby

import pytest

from tests.helpers import create_df, get_physical_plan, collect_sorted_rows
from txnlens.llm.chat_format import ChatTemplate, format_conversations, read_back
from txnlens.llm.queries import compute_chat_digests
from txnlens.operators.frames import project

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_formatting_matches_hand_computed_example(spark):
    turns = create_df(
        spark,
        TURNS_SCHEMA,
        [(1, 1, "assistant", "a\\b </turn>"), (1, 0, "user", "hi <b> 語")],
    )
    row = read_back(format_conversations(turns)).first()
    escaped = r"a\\b <\/turn>"
    assert (
        row.text
        == f"<turn>user<says>\nhi <b> 語</turn><turn>assistant<says>\n{escaped}</turn>"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        escaped
    ]
    assert (row.n_escaped, row.loss_texts) == (1, ["a\\b </turn>"])


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("### ", ": ", "</s>\n"),
        ChatTemplate("[(", "]|", "$.$"),
    ],
)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(4)
    fragments = [
        *template.markers,
        "\\",
        "\\\\",
        "\n",
        "\r",
        "$1",
        "\\E",
        "\U0001f4b8",
        "ok",
        " ",
    ]
    fragments += [
        part
        for marker in template.markers
        for part in (marker[:-1], marker[1:], marker[0])
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant"]
    rows = [
        (i // 6, i % 6, rng.choice([*roles, make_random_text()]), make_random_text())
        for i in range(1200)
    ]
    formatted = format_conversations(
        create_df(spark, TURNS_SCHEMA, rows[::-1]), template
    )
    actual = {row.conv_id: row for row in read_back(formatted, template).collect()}
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        expected_turns = [turn[2:] for turn in turns]
        assert actual[conv_id].turns == expected_turns
        assert actual[conv_id].loss_texts == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_long_conversation_is_split_into_parts(spark):
    turns = create_df(
        spark, TURNS_SCHEMA, [(1, i, "assistant", f"text {i}") for i in range(10)]
    )
    parts = collect_sorted_rows(
        format_conversations(turns, turns_per_part=4), "part", "text"
    )
    assert [part for part, _ in parts] == [0, 1, 2]
    assert (
        "".join(text for _, text in parts) == format_conversations(turns).first().text
    )
    sparse_turns = turns.withColumn("turn", turns["turn"] * 3000)
    assert collect_sorted_rows(
        compute_chat_digests(sparse_turns)
    ) == collect_sorted_rows(compute_chat_digests(turns))


def test_edge_case_rows(spark):
    long_text = "</turn> " * 100_000
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), *[(1, 0, "user", "a")] * 2]
    rows += [(1, -1, None, None), (None, 0, "assistant", long_text)]
    conflicting_columns = dict.fromkeys(
        ["part", "source", "safe", "said", "rendered", "turns"], "'extra'"
    )
    formatted = format_conversations(
        project(create_df(spark, TURNS_SCHEMA, rows), "*", **conflicting_columns)
    )
    assert collect_sorted_rows(
        read_back(formatted), "conv_id", "turns", "loss_texts"
    ) == [
        (None, [("assistant", long_text)], [long_text]),
        (
            1,
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
            [],
        ),
    ]
    assert "Python" not in get_physical_plan(formatted)


def test_empty_table(spark):
    assert compute_chat_digests(create_df(spark, TURNS_SCHEMA, [])).isEmpty()


def test_parser_returns_null_for_malformed_turns(spark):
    texts = [
        "a<says>\nb</turn>",
        "<turn>a</turn>",
        "<turn>a<says>\nb",
        "<turn>a<says>\nb</turn>c",
    ]
    parsed = project(
        create_df(spark, "text string", zip(texts)), turns=ChatTemplate().parse("text")
    )
    assert collect_sorted_rows(parsed) == [([None],)] * 4


@pytest.mark.parametrize(
    "markers", [("##", ": ", "<e>"), ("<s>", "\\n", "<e>"), ("<s>", "s>", "<e")]
)
def test_rejects_invalid_markers(markers):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(*markers)
