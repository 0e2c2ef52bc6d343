"""Format chosen and rejected conversations as a shared prompt and two loss-masked completions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtide.llm.columns import bind_once, text_or_empty, with_derived_columns

_SIDES = ("chosen", "rejected")
_SPANS_DDL = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``before_role + role + after_role + text + end_of_turn + separator``.

    The loss mask covers the text and end-of-turn marker of each ``trained_role`` turn.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of ``(role, text)`` structs as a single string."""

        def render_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.before_role), turn["role"], F.lit(self.after_role)
            )
            return F.concat(
                header, turn["text"], F.lit(self.end_of_turn + self.separator)
            )

        return F.concat_ws("", F.transform(turns, render_turn))

    def loss_spans(self, turns: Column) -> Column:
        """Return the spans of ``render(turns)`` to train on, as end-exclusive code point offsets."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = (
                acc["at"]
                + F.length(turn["role"])
                + len(self.before_role + self.after_role)
            )
            end = start + F.length(turn["text"]) + len(self.end_of_turn)
            span = F.struct(start.alias("start"), end.alias("end"))
            appended = F.array_append(acc["spans"], span)
            spans = F.when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return F.struct(
                (end + len(self.separator)).alias("at"), spans.alias("spans")
            )

        initial = F.struct(
            F.lit(0).alias("at"), F.array().cast(_SPANS_DDL).alias("spans")
        )
        return F.aggregate(turns, initial, accumulate_spans)["spans"]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    pair_id: str = "conv_id",
    turns_per_row: int = 1024,
) -> DataFrame:
    """Split each pair of conversations at the end of their longest common prefix of turns.

    Both inputs have one row per turn: the pair id, ``turn`` (0, 1, 2..., gaps allowed), ``role``
    and ``text``. Other columns are ignored. Two turns match if their role and text are equal. The
    result has the id, ``part``, ``status``, ``prompt_turns``, ``prompt``, ``chosen``, ``rejected``,
    ``chosen_mask`` and ``rejected_mask``. Concatenating ``prompt`` and a completion gives the full
    conversation, and each mask holds that completion's :meth:`ChatTemplate.loss_spans`.

    Each pair produces one row (part 0) unless its turn numbers reach ``turns_per_row``. Longer
    pairs are split into parts that concatenate in order, so no task collects an unbounded array.

    Every pair is returned. Its ``status`` is ``identical`` if the sides never differ,
    ``no_answer`` if a completion has nothing to train on (e.g. a side is missing), ``no_prompt``
    if the first turns differ, and ``ok`` otherwise. Rows are deduplicated, ties on turn number are
    broken by role and text, and null turn numbers sort first. Null text is treated as empty, null
    roles default to the template's ``missing_role``, and turns with a null pair id are dropped.
    """
    parts = _collect_turns(chosen, rejected, template, pair_id, turns_per_row)
    parts = with_derived_columns(
        parts, _common_prefix_length(), lambda length: {"common": length}
    )
    joined = parts.join(_compute_pair_flags(parts, template), ["pair", "part"])

    prompt_turns = F.when(F.col("after_split"), 0).otherwise(F.col("common"))
    completions = {
        side: F.slice(side, prompt_turns + 1, F.size(side)) for side in _SIDES
    }
    return joined.select(
        F.col("pair").alias(pair_id),
        "part",
        "status",
        prompt_turns.alias("prompt_turns"),
        template.render(F.slice("chosen", 1, prompt_turns)).alias("prompt"),
        *[template.render(turns).alias(side) for side, turns in completions.items()],
        *[
            template.loss_spans(turns).alias(f"{side}_mask")
            for side, turns in completions.items()
        ],
    )


def _collect_turns(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate,
    pair_id: str,
    turns_per_row: int,
) -> DataFrame:
    """Return one row per pair and part, with each side's turns deduplicated and sorted."""
    turn_number = F.col("turn").cast("long")
    turn = F.struct(
        turn_number.alias("turn"),
        F.coalesce("role", F.lit(template.missing_role)).alias("role"),
        text_or_empty("text").alias("text"),
    )
    part = F.floor(F.greatest(turn_number, F.lit(0)) / turns_per_row)
    chosen_turns, rejected_turns = (
        df.select(pair_id, part, F.lit(side), turn).toDF("pair", "part", "side", "turn")
        for side, df in zip(_SIDES, (chosen, rejected))
    )
    agg_exprs = [
        F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("turn")))).alias(
            side
        )
        for side in _SIDES
    ]
    # Apply the downstream join's implied not-null filter here so both sides reuse the same shuffle.
    all_turns = chosen_turns.unionByName(rejected_turns).filter(
        "pair IS NOT NULL AND part IS NOT NULL"
    )
    return all_turns.groupBy("pair", "part").agg(*agg_exprs)


def _common_prefix_length() -> Column:
    def turns_differ(left: Column, right: Column) -> Column:
        return ~(
            left["role"].eqNullSafe(right["role"])
            & left["text"].eqNullSafe(right["text"])
        )

    mismatches = F.array_append(F.zip_with("chosen", "rejected", turns_differ), True)
    return (F.array_position(mismatches, True) - 1).cast("int")


def _compute_pair_flags(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute ``after_split`` and the pair's ``status`` per part, without shuffling the text."""

    def find_last_answer_position(side: str) -> Column:
        from_end = F.array_position(
            F.reverse(F.col(side)["role"]), template.trained_role
        )
        return bind_once(
            from_end, lambda pos: F.when(pos > 0, F.size(side) - pos + 1).otherwise(0)
        )

    prefix_length = F.col("common")
    flags = parts.select(
        "pair",
        "part",
        prefix_length,
        (prefix_length < F.greatest(*map(F.size, _SIDES))).alias("differs"),
        *[find_last_answer_position(side).alias(side) for side in _SIDES],
    )
    pair_window = Window.partitionBy("pair")
    split_part = F.min(F.when(F.col("differs"), F.col("part"))).over(pair_window)
    flags = flags.withColumn(
        "after_split", F.coalesce(F.col("part") > split_part, F.lit(False))
    )

    prompt_turns = F.when(F.col("after_split"), 0).otherwise(prefix_length)
    has_answer = [
        F.bool_or(F.col(side) > prompt_turns).over(pair_window) for side in _SIDES
    ]
    status = (
        F.when(~F.bool_or("differs").over(pair_window), "identical")
        .when(~(has_answer[0] & has_answer[1]), "no_answer")
        .when(F.max(prompt_turns).over(pair_window) == 0, "no_prompt")
        .otherwise("ok")
    )
    return flags.select("pair", "part", "after_split", status.alias("status"))
