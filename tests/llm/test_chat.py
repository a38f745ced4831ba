"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest

from linkrank.llm.chat import ChatTemplate, format_conversations
from tests.llm.support import with_clashing_columns
from tests.support import collect_by_key, make_df


def make_turns_df(spark, rows):
    turns_df = make_df(spark, "conv_id long, turn long, role string, text string", rows)
    return with_clashing_columns(turns_df)


def format_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("hot", [False, True])
def test_removes_duplicate_and_prefix_conversations(spark, request, hot):
    if hot:
        request.getfixturevalue("small_keys_are_hot")
    rng = random.Random(0)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    logs = [tuple(rng.choices(choices, k=rng.randint(1, 5))) for _ in range(200)]
    rows = [
        (i, 3 * n + i, *turn)
        for i, log in enumerate(logs)
        for n, turn in enumerate(log)
    ]
    rng.shuffle(rows)
    maximal = set(logs) - {log[:n] for log in logs for n in range(len(log))}
    expected = {
        logs.index(log): (len(log), logs.count(log), format_chatml(log))
        for log in maximal
    }
    result_df = format_conversations(make_turns_df(spark, rows))
    assert (
        collect_by_key(result_df.select("conv_id", "n_turns", "n_copies", "text"))
        == expected
    )


def test_edge_case_turns_and_learned_spans(spark):
    rows = [
        (1, 0, "user", "héllo 😀"),
        (1, 0, "user", "héllo 😀"),
        (1, None, "assistant", "last"),
        (1, 1, None, None),
        (1, 2, "assistant", ""),
        (None, 0, "user", "lost"),
        (2, 0, "user", "tie one"),
        (2, 0, "user", "tie two"),
        (3, 7, "user", "tie two"),
        (3, 7, "user", "tie one"),
    ]
    result_df = format_conversations(
        make_turns_df(spark, rows), ChatTemplate("[", "] ", "\n")
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    first, tied = sorted(result_df.collect())
    assert first.text == "[user] héllo 😀\n[unknown] \n[assistant] \n[assistant] last\n"
    assert [first.text[start:end] for start, end in first.learned_spans] == [
        "\n",
        "last\n",
    ]
    assert (tied.conv_id, tied.n_turns, tied.n_copies) == (2, 2, 2)


def test_splits_oversized_conversation_across_rows(spark):
    turns = [("user", f"{n} " + "x" * (100_000 if n == 40 else 50)) for n in range(100)]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    rows += [(2, n, *turn) for n, turn in enumerate(turns[:99])]
    parts = sorted(
        format_conversations(make_turns_df(spark, rows), part_chars=8000).collect()
    )
    assert {part.conv_id for part in parts} == {1}
    assert max(part.n_turns for part in parts) <= 16
    assert "".join(part.text for part in parts) == format_chatml(turns)


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(make_turns_df(spark, [])).count() == 0
