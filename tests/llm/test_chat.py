"""Tests for chat formatting. All inline conversation turns are synthetic."""

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq

from gridtide.llm import queries
from gridtide.llm.chat import ChatTemplate, format_conversations, maximal_conversations
from tests.builders import make_df, collect_tuples
from tests.llm.corpora import get_physical_plan, generate_text

CHAT_LOG_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
    "part": "string",
}
MINIMAL_TEMPLATE = ChatTemplate("<", ">", ";")


def render_brute_force(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        conversations[conv_id].append((role, text))
    return {
        conv_id: "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )
        for conv_id, turns in conversations.items()
        if not any(
            other_turns[: len(turns)] == turns
            and (len(other_turns) > len(turns) or other_id < conv_id)
            for other_id, other_turns in conversations.items()
        )
    }


def test_chat_format_matches_reference_without_python_udfs(spark, data_dir, capsys):
    rows = zip(*pq.read_table(f"{data_dir}/conversations.parquet").to_pydict().values())
    formatted = queries.chat_format(spark, data_dir)
    assert dict(collect_tuples(formatted, "conv_id", "text")) == render_brute_force(
        rows
    )
    assert not re.search("Python|Arrow", get_physical_plan(formatted, capsys))


def test_deduplicates_branching_snapshots_spanning_multiple_parts(many_partitions):
    rng, rows = random.Random(4), []
    for conv_id in range(300):
        turn_numbers = sorted(rng.sample(range(12), rng.randrange(1, 8)))
        rows += [
            (conv_id, n, rng.choice(["user", "tool"]), rng.choice("aab"))
            for n in turn_numbers
        ]
    texts = defaultdict(str)
    parts = format_conversations(make_df(CHAT_LOG_SCHEMA, rows), turns_per_part=3)
    for conv_id, _, text in collect_tuples(parts, "conv_id", "part", "text"):
        texts[conv_id] += text
    assert texts == render_brute_force(rows)
    assert collect_tuples(maximal_conversations(make_df(CHAT_LOG_SCHEMA, rows))) == [
        (conv_id,) for conv_id in texts
    ]


def test_trained_spans_cover_assistant_turns_and_end_markers():
    turns = [
        ("user", "hé 🙂"),
        ("assistant", generate_text(1, 50_000)),
        ("user", ""),
        ("assistant", "b"),
    ]
    chat_log = make_df(CHAT_LOG_SCHEMA, [(1, i, *turn) for i, turn in enumerate(turns)])
    (row,) = format_conversations(chat_log, MINIMAL_TEMPLATE).collect()
    assert [row.text[start:end] for start, end in row.trained_spans] == [
        f"{turns[1][1]};",
        "b;",
    ]


def test_handles_nulls_and_duplicate_turns():
    rows = [
        *[(1, 0, "user", "hello")] * 2,
        (1, 1, "assistant", "cut o"),
        (1, 1, "assistant", "cut off"),
        (1, None, None, None),
        (2, 4, None, ""),
        (2, 5, "user", "hello"),
        (None, 0, "user", None),
    ]
    assert collect_tuples(
        format_conversations(make_df(CHAT_LOG_SCHEMA, rows), MINIMAL_TEMPLATE),
        "conv_id",
        "n_turns",
        "text",
    ) == [
        (None, 1, "<user>;"),
        (1, 3, "<unknown>;<user>hello;<assistant>cut off;"),
    ]


def test_handles_empty_input():
    assert collect_tuples(format_conversations(make_df(CHAT_LOG_SCHEMA))) == []
