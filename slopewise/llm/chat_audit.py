"""Parse formatted conversations to verify that no text was lost and that the loss mask is correct."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from slopewise.llm.chat import PART_SCHEMA
from slopewise.llm.chat_template import parse, unescape
from slopewise.llm.steps import map_rows

SUMMARY_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from the output of ``format_conversations``.

    Assumes the default template. ``turns_sha256`` hashes each turn's role and text, each followed by a
    newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. Text is
    shuffled only for split conversations. SHA-256 needs their parts in order, so they are streamed
    sequentially through one task.
    """
    examples = formatted.select(
        "conv_id", "part", "whole", "text", "loss_spans.start", "loss_spans.end"
    )
    schema = f"conv_id long, part {PART_SCHEMA}, summary struct<{SUMMARY_SCHEMA}>, text string, starts array<int>, ends array<int>"
    preaggregated = map_rows(examples, _summarize_whole_conversations, schema)
    sorted_parts = preaggregated.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_rows(
        sorted_parts,
        _summarize_all_conversations,
        f"conv_id long, summary struct<{SUMMARY_SCHEMA}>",
    ).select("conv_id", "summary.*")


def _summarize_whole_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, part, is_whole, *example in rows:
        yield (
            (conv_id, part, _summarize_parts([example]), None, None, None)
            if is_whole
            else (conv_id, part, None, *example)
        )


def _summarize_all_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (conv_id, summary), parts in groupby(rows, itemgetter(0, 2)):
        yield conv_id, (
            _summarize_parts(part[3:] for part in parts)
            if summary is None
            else tuple(summary.values())
        )


def _summarize_parts(parts: Iterable[Sequence]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for rendered, starts, ends in parts:
        formatted_chars += len(rendered)
        for role, text in parse(rendered):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for start, end in zip(starts, ends):
            text = unescape(rendered[start:end])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
