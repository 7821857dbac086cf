"""Apply a chat template to conversations and compute loss masks by incremental rendering.

The template is an opaque function from turns to a string. It must be append-only: the text added by
rendering one more turn is that turn's span. Templates that rewrite earlier output, for example by
dropping earlier reasoning, are detected and reported.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import batched, groupby, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from slopewise.llm.chat_template import Turn, render
from slopewise.llm.steps import map_rows, materialize
from slopewise.plans.joins import lookup_join
from slopewise.plans.layout import get_max_partitions

Template = Callable[[Sequence[Turn]], str]
Span = tuple[int, int]

PART_SCHEMA = "struct<stretch: long, piece: long>"
SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def format_conversations(
    conversations: DataFrame,
    template: Template = render,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 1024,
) -> DataFrame:
    """Build one training example per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, the rendered ``text``, ``turn_spans`` and ``loss_spans``, which cover the text
    of ``loss_roles`` turns. Spans are half-open code point ranges. ``rewriting_turn`` is the zero-based
    index of the first turn that made the template rewrite earlier output. When it is set,
    ``turn_spans`` is null and ``loss_spans`` are located in the final text instead.

    A conversation with more than ``max_turns`` turns has ``whole`` set to false and is split, without
    truncation, into examples of at most ``max_turns`` turns. These are rendered across tasks and can
    be ordered by the ``part`` struct.

    Rows are ordered by ``turn`` (nulls last), role and text; duplicate rows count as separate turns.
    Null roles and texts are treated as empty, long texts are not truncated, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input yields empty output.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be at least 1")

    def build_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, range_id, is_whole), group_rows in groupby(
            rows, lambda row: row[:3]
        ):
            for chunk_id, turns in enumerate(
                batched((row[3:] for row in group_rows), max_turns)
            ):
                yield conv_id, (range_id, chunk_id), is_whole, *render_with_spans(
                    template, turns, loss_roles
                )

    sorted_turns = (
        _assign_turn_ranges(conversations, max_turns)
        .repartition(
            get_max_partitions(conversations.sparkSession), "conv_id", "stretch"
        )
        .sortWithinPartitions(
            "conv_id", "stretch", asc_nulls_last("turn"), "role", "text"
        )
    )
    return map_rows(
        sorted_turns.select("conv_id", "stretch", "whole", "role", "text"),
        build_examples,
        f"conv_id long, part {PART_SCHEMA}, whole boolean, "
        f"text string, turn_spans {SPANS_SCHEMA}, loss_spans {SPANS_SCHEMA}, rewriting_turn int",
    )


def render_with_spans(
    template: Template, turns: Sequence[Turn], loss_roles: Collection[str]
) -> tuple[str, list[Span] | None, list[Span], int | None]:
    """Render a conversation, returning its text, turn spans, loss spans and first rewriting turn, if any."""
    rendered, offsets, loss_spans = "", [0], []
    for turn_idx, (role, _) in enumerate(turns):
        next_rendered = template(turns[: turn_idx + 1])
        if not next_rendered.startswith(rendered):
            full_text = template(turns)
            loss_spans = [
                _find_text_span(template, turns, i, full_text)
                for i, turn in enumerate(turns)
                if turn[0] in loss_roles
            ]
            return full_text, None, list(filter(None, loss_spans)), turn_idx
        rendered = next_rendered
        offsets.append(len(rendered))
        if role in loss_roles:
            loss_spans.append(
                _find_text_span(template, turns[: turn_idx + 1], turn_idx, rendered)
            )
    return rendered, list(pairwise(offsets)), list(filter(None, loss_spans)), None


def _find_text_span(
    template: Template, turns: Sequence[Turn], idx: int, rendered: str
) -> Span | None:
    """Return the span of the text of turn ``idx`` in ``rendered``, or None if the template omits it.

    The turn is rendered with two different placeholders. The common prefix and suffix of the two
    outputs delimit the turn's text.
    """
    probe_a, probe_b = (
        template([*turns[:idx], (turns[idx][0], placeholder), *turns[idx + 1 :]])
        for placeholder in "ab"
    )
    prefix = _common_prefix(probe_a, probe_b)
    suffix = _common_prefix(probe_a[::-1], probe_b[::-1])[::-1]
    start = len(prefix)
    end = len(rendered) - len(suffix)
    is_valid = (
        probe_a != probe_b
        and start <= end
        and rendered.startswith(prefix)
        and rendered.endswith(suffix)
    )
    return (start, end) if is_valid else None


def _common_prefix(left: str, right: str) -> str:
    return left[
        : bisect_left(
            range(len(left)), True, key=lambda i: not right.startswith(left[: i + 1])
        )
    ]


def _assign_turn_ranges(conversations: DataFrame, max_turns: int) -> DataFrame:
    """Bucket turns into equal-width ranges indexed by ``stretch``, which is 0 for unsplit (``whole``) conversations."""
    turns = conversations.selectExpr(
        "struct(bigint(conv_id) AS conv_id) AS conversation",
        "bigint(turn)",
        "nvl(string(role), '') AS role",
        "nvl(string(text), '') AS text",
    )
    turn_stats = turns.groupBy("conversation").agg(
        expr(f"ceil(count(*) / {max_turns}) AS n_stretches"),
        expr("double(min(turn)) AS first_turn"),
        expr("double(max(turn)) - min(turn) + 1 AS extent"),
    )
    oversized = materialize(turn_stats.where("n_stretches > 1"))
    range_expr = (
        "coalesce(floor((turn - first_turn) * n_stretches / extent), n_stretches, 0)"
    )
    return lookup_join(
        turns, oversized, ["conversation"], "left", oversized.count(), entry_size=6
    ).selectExpr(
        "conversation.conv_id",
        f"{range_expr} AS stretch",
        "n_stretches IS NULL AS whole",
        "turn",
        "role",
        "text",
    )
