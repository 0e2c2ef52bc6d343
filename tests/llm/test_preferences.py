"""Tests for preference pair formatting. All chat turns are synthetic."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from termtide.llm.corpus import read_corpus
from termtide.llm.preferences import ChatTemplate, format_preferences
from tests.llm.support import assert_native_plan, table, with_clashing_columns

SIMPLE_TEMPLATE = ChatTemplate(
    before_role="[", after_role="]", end_of_turn="$", separator="\n"
)


def make_turns_df(spark, conversations: dict[int, list[tuple]]):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return table(spark, rows, "conversations")


def render_expected_text(turns: list[tuple]) -> str:
    return "".join(f"[{role}]{text}$\n" for role, text in turns)


def get_masked_spans(row, side: str) -> list[str]:
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


def test_shared_prompt_is_rendered_once_and_loss_mask_selects_only_responses(spark):
    prompt = [
        ("system", "Be brief."),
        ("user", "2+2? 🙂"),
        ("assistant", "4"),
        ("user", "3+3?"),
    ]
    chosen = make_turns_df(
        spark, {7: [*prompt, ("assistant", "6 🙂"), ("user", "ok"), ("assistant", "")]}
    )
    rejected = make_turns_df(spark, {7: [*prompt, ("assistant", "6, or 7")]})
    pairs = format_preferences(chosen, rejected)
    (pair,) = pairs.collect()
    assert (pair.conv_id, pair.part, pair.status, pair.prompt_turns) == (7, 0, "ok", 4)
    assert pair.prompt.startswith(
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n"
    )
    assert pair.rejected == "<|im_start|>assistant\n6, or 7<|im_end|>\n"
    assert get_masked_spans(pair, "chosen") == ["6 🙂<|im_end|>", "<|im_end|>"]
    assert get_masked_spans(pair, "rejected") == ["6, or 7<|im_end|>"]
    assert_native_plan(pairs)


@pytest.mark.parametrize("turns_per_row", [2, 1024])
def test_random_pairs_match_brute_force_for_any_chunk_size(spark, turns_per_row):
    rng = Random(1)

    def generate_turns() -> list[tuple]:
        roles = ["user", "assistant"]
        texts = ["a", "b$\n[user]", ""]
        return [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(5))]

    prompts = {conv_id: generate_turns() for conv_id in range(300)}
    chosen, rejected = (
        {conv_id: turns + generate_turns() for conv_id, turns in prompts.items()}
        for _ in range(2)
    )
    inputs = (make_turns_df(spark, chosen), make_turns_df(spark, rejected))
    parts = defaultdict(list)
    for row in sorted(
        format_preferences(
            *inputs, SIMPLE_TEMPLATE, turns_per_row=turns_per_row
        ).collect()
    ):
        parts[row.conv_id].append(row)

    assert parts.keys() == {
        conv_id for conv_id in prompts if chosen[conv_id] or rejected[conv_id]
    }
    for conv_id, rows in parts.items():
        chosen_turns, rejected_turns, prefix_len = chosen[conv_id], rejected[conv_id], 0
        while (
            prefix_len < min(len(chosen_turns), len(rejected_turns))
            and chosen_turns[prefix_len] == rejected_turns[prefix_len]
        ):
            prefix_len += 1
        assert sum(row.prompt_turns for row in rows) == prefix_len
        assert "".join(row.prompt for row in rows) == render_expected_text(
            chosen_turns[:prefix_len]
        )
        answers = {}
        for side, turns in (("chosen", chosen_turns), ("rejected", rejected_turns)):
            answers[side] = [
                f"{text}$" for role, text in turns[prefix_len:] if role == "assistant"
            ]
            assert "".join(row[side] for row in rows) == render_expected_text(
                turns[prefix_len:]
            )
            assert [
                span for row in rows for span in get_masked_spans(row, side)
            ] == answers[side]
        failures = {
            "identical": chosen_turns == rejected_turns,
            "no_answer": not all(answers.values()),
            "no_prompt": prefix_len == 0,
        }
        assert {row.status for row in rows} == {
            next((f for f in failures if failures[f]), "ok")
        }


def test_handles_nulls_ties_duplicates_and_extra_columns(spark):
    long_text = "word " * 200_000
    shared = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    chosen = [*shared, (1, 5, "assistant", long_text), (None, 0, "user", "lost")]
    inputs = [
        table(spark, rows, "conversations")
        for rows in (chosen, [*shared, (1, 9, "assistant", "no")])
    ]
    (pair,) = format_preferences(
        *map(with_clashing_columns, inputs), SIMPLE_TEMPLATE
    ).collect()
    assert pair.prompt == "[unknown]$\n[user]a$\n[user]b$\n"
    assert (pair.status, get_masked_spans(pair, "chosen")) == ("ok", [f"{long_text}$"])


def test_plan_reuses_shuffle_exchange(spark, sample_folder):
    turns = read_corpus(spark, sample_folder, "conversations")
    pairs = format_preferences(turns, turns)
    pairs.collect()
    assert "ReusedExchange" in pairs._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_pairs(spark):
    assert (
        format_preferences(make_turns_df(spark, {}), make_turns_df(spark, {})).collect()
        == []
    )
