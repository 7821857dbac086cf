"""Tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from slopewise.llm.chat import format_conversations, render_with_spans
from slopewise.llm.chat_audit import audit_conversations
from slopewise.llm.chat_template import MARKERS, escape, parse, render, unescape
from tests.llm.helpers import collect_by_id, table

CONVERSATION_SCHEMA = "conv_id long, turn long, role string, text string"
TEXTS = st.lists(
    st.sampled_from([*MARKERS, "\\", "<", "[", "/s>", "INST]", "a", "b", "😀", "\n"])
).map("".join)
TURNS = st.lists(
    st.tuples(st.sampled_from(["system", "user", "assistant", "", "[/ROLE]"]), TEXTS),
    min_size=1,
)


def summarize_turns(turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )


@settings(max_examples=300, deadline=None)
@given(TURNS)
def test_conversation_round_trips_with_exact_loss_spans(turns):
    text, turn_spans, loss_spans, rewriting_turn = render_with_spans(
        render, turns, ["assistant"]
    )
    assert (parse(text), rewriting_turn) == (turns, None)
    assert [parse(text[start:end]) for start, end in turn_spans] == [
        [turn] for turn in turns
    ]
    assert [unescape(text[start:end]) for start, end in loss_spans] == [
        t for role, t in turns if role == "assistant"
    ]
    assert not any(
        marker in escape(content) for marker in MARKERS for _, content in turns
    )


def test_supports_custom_template_that_numbers_and_trims_turns(spark):
    def render_numbered(turns):
        return "".join(
            f"#{index} {role}: {text.strip()}\n"
            for index, (role, text) in enumerate(turns)
        )

    df = table(
        spark, [(1, 0, "user", "Hi"), (1, 1, "bot", " a bot: \n")], CONVERSATION_SCHEMA
    )
    row = format_conversations(df, render_numbered, loss_roles=["bot"]).first()
    assert row[3:] == (
        "#0 user: Hi\n#1 bot: a bot:\n",
        [(0, 12), (12, 27)],
        [(20, 26)],
        None,
    )


def test_history_rewrite_is_reported_and_loss_spans_are_still_computed():
    def render_without_past_reasoning(turns):
        *history, (role, text) = turns
        return (
            "".join(
                f"<{speaker}>{content.rpartition('</think>')[2]};"
                for speaker, content in history
            )
            + f"<{role}>{text};"
        )

    turns = [
        ("user", "1+1?"),
        ("assistant", "hm</think>2"),
        ("user", "2+2?"),
        ("assistant", "ah</think>4"),
    ]
    text, turn_spans, loss_spans, rewriting_turn = render_with_spans(
        render_without_past_reasoning, turns, ["assistant"]
    )
    assert (text, turn_spans, rewriting_turn) == (
        render_without_past_reasoning(turns),
        None,
        2,
    )
    assert [text[start:end] for start, end in loss_spans] == ["2", "ah</think>4"]
    assert render_with_spans(lambda prefix: prefix[-1][1], turns, ["assistant"]) == (
        "ah</think>4",
        None,
        [(0, 11)],
        1,
    )


def test_edge_case_rows(spark):
    long_text = "é</s>" * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 7, "user", "b"),
        (1, 7, "assistant", None),
        (1, -1, None, ""),
    ]
    rows += [
        (2, 0, "assistant", long_text),
        (2, 0, "assistant", long_text),
        (None, 0, "tool", "x"),
    ]
    result = collect_by_id(
        audit_conversations(
            format_conversations(table(spark, rows, CONVERSATION_SCHEMA))
        )
    )
    assert {conv_id: row[1:5] for conv_id, row in result.items()} == {
        1: summarize_turns(
            [("", ""), ("assistant", ""), ("user", "b"), ("user", "last")]
        ),
        2: summarize_turns([("assistant", long_text)] * 2),
        None: summarize_turns([("tool", "x")]),
    }
    assert result[None].formatted_chars == len("<s>[ROLE]tool[/ROLE]x[/TURN]")


def test_long_conversation_is_split_across_partitions_without_truncation(
    spark, small_blocks
):
    turns = [
        (("user", "assistant")[index % 2], f"turn {index}") for index in range(2000)
    ]
    rows = [(1, index**2, *turn) for index, turn in enumerate(turns)] + [
        (2, None, "user", "same")
    ] * 50
    formatted_df = format_conversations(
        table(spark, [*rows, (3, 0, "user", "Hi")], CONVERSATION_SCHEMA), max_turns=20
    )
    parts = formatted_df.selectExpr(
        "conv_id", "whole", "size(turn_spans) AS n", "spark_partition_id() AS task"
    ).collect()
    assert all(part.n <= 20 and part.whole == (part.conv_id == 3) for part in parts)
    assert len({part.task for part in parts if part.conv_id == 1}) > 4
    result = collect_by_id(audit_conversations(formatted_df))
    assert (result[1][1:5], result[2].n_turns, result[3].n_turns) == (
        summarize_turns(turns),
        50,
        1,
    )


def test_empty_input(spark):
    assert (
        audit_conversations(
            format_conversations(table(spark, [], CONVERSATION_SCHEMA))
        ).count()
        == 0
    )
