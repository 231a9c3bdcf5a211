"""Tests for reply tree path selection and the chat template. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from boltgrid.llm import reply_trees
from boltgrid.llm.chat_template import masked_text, parse_turns
from boltgrid.llm.reply_trees import format_conversations, format_reply_trees
from tests.llm.corpus import is_jvm_only, table

MESSAGE_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_parsed_turns(formatted_df):
    text = F.col("formatted")
    spans = F.col("loss_spans")
    return formatted_df.withColumns(
        {"turns": parse_turns(text), "trained": masked_text(text, spans)}
    ).collect()


def test_formats_best_branch_with_chat_template_and_loss_mask(spark):
    rows = [
        (1, 1, None, "user", "Hi 😀", 0.0),
        (1, 2, 1, "assistant", "No.", 1.0),
        (1, 3, 1, "assistant", "<|a|>", 2.0),
    ]
    result_df = format_reply_trees(table(spark, rows, MESSAGE_SCHEMA))
    expected_text = (
        "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\n<\\|a|><|im_end|>\n"
    )
    assert result_df.collect() == [
        (1, 1, 3, 1.0, expected_text, [(54, 60)])
    ] and is_jvm_only(result_df)
    assert (
        result_df.select("*")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )


@pytest.mark.parametrize("session", ["spark", "without_broadcasts"])
def test_ranked_paths_match_reference_traversal_for_small_and_large_trees(
    request, session, monkeypatch
):
    spark = request.getfixturevalue(session)
    monkeypatch.setattr(reply_trees, "_LARGE_TREE", 40)
    rng = random.Random(4)
    parent_fns = {
        1: lambda n: rng.randrange(n),
        2: lambda n: n - 1,
        3: lambda n: 0,
        None: lambda n: max(n - 2, 0),
    }
    rows = [
        (
            conv,
            n,
            parent_fn(n) if n else None,
            rng.choice(["user", "assistant"]),
            f"{conv}/{n}",
            float(rng.randrange(3)),
        )
        for conv, parent_fn in parent_fns.items()
        for n in range(37 if conv in (1, 2) else 45)
    ]
    expected = {}
    for conv in parent_fns:
        paths = {None: []}
        for _, message_id, parent_id, role, text, score in (
            row for row in rows if row[0] == conv
        ):
            paths[message_id] = [*paths[parent_id], (role, text, score)]
        leaves = set(paths) - {row[2] for row in rows if row[0] == conv}
        ranked = sorted(
            (-sum(turn[2] for turn in paths[n]) / len(paths[n]), -len(paths[n]), n)
            for n in leaves
        )
        expected |= {
            (conv, rank): [turn[:2] for turn in paths[n]]
            for rank, (*_, n) in enumerate(ranked[:3], start=1)
        }
    actual = collect_parsed_turns(
        format_reply_trees(table(spark, rows, MESSAGE_SCHEMA), branches=3)
    )
    assert {(row.conv_id, row.branch): row.turns for row in actual} == expected and len(
        actual
    ) == len(expected)


def test_treats_orphans_as_roots_and_drops_cycles_and_duplicates(spark):
    rows = [
        *[(1, 1, 99, None, None, None), (1, 2, 1, "assistant", "worse", 1.0)],
        *[(1, 2, 1, "assistant", "better", 4.0)] * 2,
        (1, None, 2, "user", "no id", 9.0),
        *[
            (2, 1, 2, "user", "loop", 1.0),
            (2, 2, 1, "user", "loop", 1.0),
            (2, 3, 2, "user", "below", 1.0),
        ],
        *[
            (2, 4, 4, "user", "own parent", 1.0),
            (2, 5, None, "user", "alone", float("nan")),
        ],
    ]
    actual = collect_parsed_turns(
        format_reply_trees(table(spark, rows, MESSAGE_SCHEMA), branches=5)
    )
    assert sorted((row.conv_id, row.score, row.turns) for row in actual) == [
        (1, 2.0, [("", ""), ("assistant", "better")]),
        (2, 0.0, [("user", "alone")]),
    ]


def test_arbitrary_roles_and_text_round_trip_without_special_token_injection(spark):
    rng = random.Random(5)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "😀",
        "assistant",
        "%",
        "+",
    ]

    def make_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = {
        conv: [(rng.choice(["assistant", make_text()]), make_text()) for _ in range(4)]
        for conv in range(100)
    }
    chats[100] = [("assistant", "<|x" * 200_000)]
    rows = [
        (conv, turn, *message)
        for conv, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    actual = collect_parsed_turns(format_conversations(table(spark, rows, TURN_SCHEMA)))
    assert {row.conv_id: row.turns for row in actual} == chats
    assert all(
        row.trained == "".join(text for role, text in row.turns if role == "assistant")
        for row in actual
    )
    assert all(row.formatted.count("<|") == 2 * len(row.turns) for row in actual)


def test_masked_text_slices_many_spans_by_code_point_at_any_offset(spark):
    rng = random.Random(6)
    text = "".join(rng.choices("ab \r\n\x85\u2028\ufeffé😀", k=2**21))
    starts = sorted(rng.sample(range(len(text) - 600), 20_000))
    spans = [(start, start + rng.choice([0, 1, 40, 600])) for start in starts]
    spans += [
        (0, 256),
        (256, 256),
        (255, 257),
        (len(text) - 3, len(text)),
        (len(text), len(text)),
    ]
    rows = [(text, spans), ("", [(0, 0)]), ("short", []), (None, None)]
    masks_df = spark.createDataFrame(
        rows, "formatted string, spans array<struct<start: int, end: int>>"
    )
    actual = [
        row[0]
        for row in masks_df.select(
            masked_text(F.col("formatted"), F.col("spans"))
        ).collect()
    ]
    assert actual == ["".join(text[start:end] for start, end in spans), "", "", None]


@pytest.mark.parametrize(
    "turns, chats",
    [
        ([], []),
        (
            [(None, "z"), (5, "b"), (5, "a"), (5, "a"), (-1, None)],
            [["", "a", "a", "b", "z"]],
        ),
    ],
)
def test_flat_conversations_preserve_all_turns(spark, turns, chats):
    rows = [(7, turn, "user", text) for turn, text in turns]
    actual = collect_parsed_turns(format_conversations(table(spark, rows, TURN_SCHEMA)))
    assert [[turn.text for turn in row.turns] for row in actual] == chats
