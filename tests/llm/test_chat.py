"""Tests for chat normalisation and formatting. All records and turns are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from shelfsense.llm.chat_layouts import Turn, normalize_turns, field_paths
from shelfsense.llm.chat_rows import collect_turns
from shelfsense.llm.chat_template import ChatTemplate
from tests.llm.texts import EDGE_CASE_TEXTS, VERY_LONG_TEXT, collect_sorted_by_id

EXPECTED_MESSAGES = [("user", "Hi"), ("assistant", "Hello")]
CASES = [
    ({"prompt": "Hi", "completion": "Hello"}, "prompt_completion", EXPECTED_MESSAGES),
    ({"completion": "Hello", "prompt": "Hi"}, "prompt_completion", EXPECTED_MESSAGES),
    (
        {"question": "Hi", "answer": "Hello", "meta": {"tags": [1]}},
        "question_answer",
        EXPECTED_MESSAGES,
    ),
    (
        {"instruction": "Add", "input": "1 2", "output": 3},
        "instruction",
        [("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    (
        {"instruction": "Hi", "context": "", "response": None},
        "context_response",
        [EXPECTED_MESSAGES[0], ("assistant", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "speakers",
        EXPECTED_MESSAGES,
    ),
    (
        {"system": "Be", "history": [dict(EXPECTED_MESSAGES)] * 2},
        "exchanges",
        [("system", "Be"), *EXPECTED_MESSAGES * 2],
    ),
    (
        {
            "prompt": "",
            "completion": "",
            "messages": [{"role": "user", "content": [{"text": "H"}, "i"]}, {}],
        },
        "messages",
        [EXPECTED_MESSAGES[0], ("", "")],
    ),
    (
        {
            "thread": {
                "messages": [
                    {"author": {"role": "tool"}, "content": {"parts": ["a", "\ud800"]}}
                ]
            }
        },
        "authored_parts",
        [("tool", "a?")],
    ),
    ({"messages": []}, None, None),
    ({"prompt": "Hi"}, None, None),
    ([1], None, None),
]


def records(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, record string")


def conversations(spark, chats):
    return spark.createDataFrame(
        list(enumerate(chats)),
        "doc_id long, turns array<struct<role string, text string>>",
    )


def test_field_paths_are_nested_and_unambiguous():
    assert field_paths({"a": [{"b": 1}, {"c": {}}], "a.b": 2}) == {
        "a",
        "a[]",
        "a[].b",
        "a[].c",
        "a\\.b",
    }


def test_converts_each_layout_to_canonical_turns(spark):
    texts = [
        *(json.dumps(record) for record, _, _ in CASES),
        None,
        "",
        '{"prompt": "cut',
        "[" * 100_000,
    ]
    rows = collect_sorted_by_id(
        normalize_turns(records(spark, texts).withColumn("layout", F.lit(0)))
    )
    assert [(row.layout, row.turns) for row in rows] == [case[1:] for case in CASES] + [
        (None, None)
    ] * 4
    fingerprints = [row.schema_fingerprint for row in rows]
    assert (
        fingerprints[0] == fingerprints[1]
        and len(set(fingerprints[1:-4])) == len(CASES) - 1
    )
    assert fingerprints[-4:] == [None] * 4


def test_supports_custom_layouts_and_struct_records(spark):
    df = spark.sql(
        "SELECT named_struct('qa', named_struct('q', 'Hi', 'a', 'Hello')) AS record"
    )
    layouts = {"mine": (Turn("user", ("qa.q",)), Turn("assistant", ("qa.a",)))}
    assert normalize_turns(df, layouts).first().turns == EXPECTED_MESSAGES


def test_format_produces_expected_text_and_loss_spans(spark):
    template = ChatTemplate("<a>", "<b>", "<c>", reserved=("[INST]",))
    row = template.format(
        conversations(spark, [[("user", "😀[INST]"), ("assistant", "\\<c>")]])
    ).first()
    assert row.formatted == r"<a>user<b>😀[\INST]<c><a>assistant<b>\\<\c><c>"
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [r"\\<\c>"]


def test_turns_round_trip_without_control_token_injection(spark):
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [
        template.start,
        template.separator,
        template.end,
        *template.reserved,
        "\\",
        "<",
        "|im_end|>",
        "\n",
        "$1",
    ]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    roles = ["user", "assistant", "assistant", None, template.separator]
    chats = [
        [
            (rng.choice(roles), rng.choice(adversarial_texts))
            for _ in range(rng.randrange(7))
        ]
        for _ in range(300)
    ]
    chats += [[("assistant", text) for text in (*EDGE_CASE_TEXTS, VERY_LONG_TEXT)]]
    formatted = F.col("formatted")
    parsed_cols = {
        "back": template.parse(formatted),
        "trained": template.masked_text(formatted, F.col("loss_spans")),
    }
    rows = collect_sorted_by_id(
        template.format(
            conversations(spark, chats).withColumn("formatted", F.lit(0))
        ).withColumns(parsed_cols)
    )
    for row, turns in zip(rows, chats, strict=True):
        assert row.back == [(role or "", text or "") for role, text in turns]
        assert row.trained == "".join(
            text or "" for role, text in turns if role == "assistant"
        )
        assert (
            row.formatted.count(template.end)
            == row.formatted.count(template.start)
            == len(turns)
        )
        assert not any(token in row.formatted for token in template.reserved)


@pytest.mark.parametrize("conv_id", [7, None])
def test_splits_long_conversation_into_bounded_parts_for_any_turn_numbers(
    spark, large_tables, conv_id
):
    turn_numbers = [*range(-50, 150), *[150] * 200, *[None] * 200]
    rows = [
        (conv_id, turn, "user", f"{i:03}", "mine")
        for i, turn in enumerate(turn_numbers)
    ]
    rows += [
        (1, None, "user", "last", ""),
        (1, 2, None, None, ""),
        (1, 2, None, None, ""),
        (1, 1, "user", "Hi", ""),
    ]
    random.Random(0).shuffle(rows)
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string, part string"
    )
    parts = sorted(collect_turns(turns_df, 16).collect(), key=lambda row: row.part)

    assert [row for row in parts if row.is_whole] == [
        (1, 0, True, [EXPECTED_MESSAGES[0], ("", ""), ("", ""), ("user", "last")])
    ]
    split_parts = [row for row in parts if not row.is_whole]
    assert {row.conv_id for row in split_parts} == {conv_id} and max(
        len(row.turns) for row in split_parts
    ) == 16
    assert [turn.text for row in split_parts for turn in row.turns] == [
        f"{i:03}" for i in range(len(turn_numbers))
    ]
    assert collect_turns(turns_df.limit(0)).collect() == []


def test_handles_null_turns_and_empty_input(spark):
    assert ChatTemplate().format(conversations(spark, [None])).collect() == [
        (0, None, None, None)
    ]
    assert ChatTemplate().format(normalize_turns(records(spark, []))).collect() == []


@pytest.mark.parametrize(
    "marks", [("<a>", "\n", "<c>"), ("###", "<b>", "<c>"), ("<a>", "<a>", "<c>")]
)
def test_rejects_delimiters_vulnerable_to_injection(marks):
    with pytest.raises(ValueError):
        ChatTemplate(*marks)
