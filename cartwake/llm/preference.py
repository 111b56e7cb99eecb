"""Format preference pairs by splitting two conversations into a prompt (their common prefix) and two completions.

Uses only built-in Spark expressions. Loss masks are character spans, so they work with any tokenizer that reports
offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    floor,
    inline,
    length,
    lit,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from cartwake.llm.frames import let, with_struct_fields

TURNS_PER_ROW = 1_024

_SIDES = ("chosen", "rejected")
_SPAN_ACCUMULATOR_SCHEMA = (
    "struct<length: long, spans: array<struct<start: long, end: long>>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, ``after_role``, text, ``closing`` and ``separator``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def cleaned(self, turns: Column) -> Column:
        """Fill nulls and escape embedded template markers with a space, so that content cannot inject a turn."""

        def escape_markers(content: Column, default: str) -> Column:
            content = coalesce(content.cast("string"), lit(default))
            for marker in (self.opening, self.closing):
                if len(marker.strip()) > 1:
                    content = replace(
                        content, lit(marker), lit(f"{marker[0]} {marker[1:]}")
                    )
            return content

        def sanitize_turn(turn: Column) -> Column:
            role = escape_markers(turn["role"], self.unknown_role)
            text = escape_markers(turn["text"], "")
            return struct(role.alias("role"), text.alias("text"))

        return coalesce(transform(turns, sanitize_turn), array())

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        suffix = lit(self.closing + self.separator)
        return array_join(
            transform(
                turns, lambda turn: concat(self._header(turn), turn["text"], suffix)
            ),
            "",
        )

    def loss_spans(self, turns: Column) -> Column:
        """Return the spans of the trained role's text and closing marker in the output of :meth:`render`.

        Offsets are in code points, with exclusive ends.
        """

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(self._header(turn))
            end = start + length(turn["text"]) + len(self.closing)
            extended_spans = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"] == self.trained_role, extended_spans).otherwise(
                acc["spans"]
            )
            return struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        return aggregate(
            turns,
            struct(lit(0), array()).cast(_SPAN_ACCUMULATOR_SCHEMA),
            accumulate_spans,
        )["spans"]

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.after_role))


def _common_prefix_length(chosen: Column, rejected: Column) -> Column:
    """Count the leading turns that have the same role and text on both sides."""
    matches = zip_with(chosen, rejected, lambda left, right: left.eqNullSafe(right))
    return (array_position(array_append(matches, False), False) - 1).cast("int")


def _format_pair(
    chosen: Column, rejected: Column, prefix_length: Column, template: ChatTemplate
) -> Column:
    fields = [
        prefix_length.alias("prompt_turns"),
        template.render(F.slice(chosen, 1, prefix_length)).alias("prompt"),
    ]
    for side, turns in zip(_SIDES, (chosen, rejected)):
        completion = F.slice(turns, prefix_length + 1, size(turns))
        fields += [
            template.render(completion).alias(f"{side}_completion"),
            template.loss_spans(completion).alias(f"{side}_mask"),
        ]
    return struct(*fields)


def format_pairs(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    chosen_col: str = "chosen",
    rejected_col: str = "rejected",
) -> DataFrame:
    """Format preference pairs stored as two arrays of ``struct<role, text>`` per row, without a shuffle.

    Adds ``prompt_turns``, the rendered ``prompt``, and for each side a ``_completion`` and a ``_mask`` of the
    completion's loss spans. Concatenating the prompt and a completion gives that side's full rendered conversation.
    If one side is a prefix of the other, its completion is empty; if they are identical, both are. A null conversation
    is treated as having no turns, a null text as empty and a null role as the template's ``unknown_role``. Duplicate
    rows are preserved, and existing columns with the output names are overwritten.
    """

    def format_sides(sides: Column) -> Column:
        return let(
            _common_prefix_length(sides[0], sides[1]),
            lambda prefix_length: _format_pair(
                sides[0], sides[1], prefix_length, template
            ),
        )

    sides = array(
        template.cleaned(col(chosen_col)), template.cleaned(col(rejected_col))
    )
    return with_struct_fields(pairs, let(sides, format_sides))


def format_turn_rows(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Format preference pairs stored as one row per turn: ``pair_id``, ``side``, ``turn``, ``role`` and ``text``.

    Returns ``pair_id``, ``part``, the columns added by :func:`format_pairs`, and ``trainable``, which is true when both
    completions of the pair have loss spans. Each pair yields one row per ``turns_per_row`` turn numbers, so a very long
    conversation is distributed across tasks; concatenate its parts in order to get the full prompt and completions.
    This requires both sides to use the same numbers for their shared turns.

    Rows whose ``side`` is not ``chosen`` or ``rejected`` are ignored, as are extra columns. Duplicate rows are dropped.
    Ties on turn number are broken by role and text, and turns with a null number sort first in part 0. A null
    ``pair_id`` is treated as a regular key.
    """

    def collect_turns(side: str) -> Column:
        side_turns = collect_set(
            when(col("side") == side, struct("turn", "role", "text"))
        )
        return template.cleaned(sort_array(side_turns)).alias(side)

    def find_last_trained_index(side: str) -> Column:
        indices = transform(
            side, lambda turn, index: when(turn["role"] == template.trained_role, index)
        )
        return coalesce(array_max(indices), lit(-1)).alias(f"{side}_trained")

    part = zeroifnull(floor(col("turn") / turns_per_row)).alias("part")
    parts = turns.where(col("side").isin(*_SIDES)).groupBy(
        struct("pair_id").alias("pair"), part
    )
    parts = parts.agg(*map(collect_turns, _SIDES))
    # Run the window over small per-part statistics only, so a pair's text is not shuffled into a single partition.
    part_stats = parts.select(
        "pair",
        "part",
        _common_prefix_length(*map(col, _SIDES)).alias("common"),
        expr("chosen <> rejected AS differs"),
        *map(find_last_trained_index, _SIDES),
    )
    pair_window = Window.partitionBy("pair")
    has_diverged = bool_or("differs").over(
        pair_window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    )
    part_stats = part_stats.withColumn(
        "common", when(has_diverged, 0).otherwise(col("common"))
    )
    chosen_has_loss, rejected_has_loss = (
        bool_or(expr(f"{side}_trained >= common")).over(pair_window) for side in _SIDES
    )
    part_stats = part_stats.select(
        "pair",
        "part",
        "common",
        (chosen_has_loss & rejected_has_loss).alias("trainable"),
    )
    formatted = inline(array(_format_pair(*map(col, _SIDES), col("common"), template)))
    return parts.join(part_stats, ["pair", "part"]).select(
        "pair.pair_id", "part", formatted, "trainable"
    )
