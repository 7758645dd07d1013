"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, size

from navledger.llm import chat, reports
from navledger.llm.chat_audit import compute_conversation_digests
from navledger.llm.tables import TABLE_SCHEMAS
from tests.llm.brute_force import sha256
from tests.llm.support import LARGE_SCALE_CONF, EDGE_CASE_TEXTS, stored_rows, table
from tests.support import collect_rows


def formatted(spark, turns: list[tuple], **options):
    return chat.format_conversations(
        table(spark, turns, TABLE_SCHEMAS["conversations"]), **options
    )


def compute_expected_digests(turns: list[tuple]) -> Counter:
    turns_by_conv = {}
    for conv_id, turn, role, text in turns:
        turns_by_conv.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    expected = Counter()
    for conv_id, conv_turns in turns_by_conv.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        assistant_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        expected[
            conv_id,
            len(conv_turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        ] += 1
    return expected


def test_sorts_and_merges_turns_with_role_markers_and_loss_mask(spark):
    turns = [
        (1, 4, "assistant", "Yes."),
        (1, 1, "user", "Hi 😀"),
        (1, 0, "system", "Be brief."),
        (1, 2, "user", "[INST]"),
        (1, 5, "assistant", "</s>"),
        (1, 6, "tool", "42"),
    ]
    (example,) = formatted(spark, turns).collect()
    assert example.formatted == (
        r"<s>[SYSTEM]Be brief.[/SYSTEM][INST]Hi 😀[MORE][\INST][/INST]"
        r"[REPLY]Yes.[MORE]<\/s></s>[ROLE]tool[TEXT]42[/TEXT]"
    )
    assert [example.formatted[start:end] for start, end in example.loss_mask] == [
        "Yes.",
        r"<\/s>",
    ]


def test_random_control_strings_are_escaped_and_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *chat.CONTROL_STRINGS,
        *(marker[1:] for marker in chat.CONTROL_STRINGS),
    ]
    fragments += ["<", "[", "\\", "\\\\"] * 4 + ["$1", "\n", "😀", " "]

    def generate_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns = [
        (
            n // 6,
            n,
            rng.choice(
                ["user", "assistant", "assistant", "system", generate_random_text()]
            ),
            generate_random_text(),
        )
        for n in range(3000)
    ]
    digests_df = compute_conversation_digests(formatted(spark, turns))
    assert collect_rows(digests_df.drop("formatted_chars")) == compute_expected_digests(
        turns
    )

    escaped_df = table(spark, turns, TABLE_SCHEMAS["conversations"]).select(
        chat.escape(col("text"))
    )
    for (text,) in escaped_df.collect():
        assert not any(marker in text for marker in chat.CONTROL_STRINGS)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    turns = [(1, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    turns += [
        (2, None, "user", "0"),
        (2, 7, "user", "b"),
        (2, 7, "user", "a"),
        (2, 7, None, "c"),
    ]
    turns += [(None, 0, "user", "x")] * 2 + [
        (3, 0, "assistant", "<" + "\\" * 1_000_000 + "s>")
    ]
    digests_df = compute_conversation_digests(formatted(spark, turns))
    assert collect_rows(digests_df.drop("formatted_chars")) == compute_expected_digests(
        turns
    )


@pytest.mark.parametrize("plan", [{}, LARGE_SCALE_CONF], ids=["small", "large"])
def test_skewed_conversation_is_split_into_bounded_segments(spark, settings, plan):
    settings(plan)
    turns = [
        (None, n // 100, "assistant" if n % 3 else "user", f"{n % 50}")
        for n in range(500)
    ]
    turns += [
        (conv_id, n, "user", "short") for conv_id in (1, 2) for n in range(15 + conv_id)
    ]
    examples_df = formatted(spark, turns, max_turns=16)
    turn_counts_df = examples_df.select(
        "conv_id", size(chat.parse_turns(col("formatted")))
    )
    assert collect_rows(turn_counts_df) == {
        (None, 16): 31,
        (None, 4): 1,
        (1, 16): 1,
        (2, 16): 1,
        (2, 1): 1,
    }
    digests_df = compute_conversation_digests(examples_df)
    assert collect_rows(digests_df.drop("formatted_chars")) == compute_expected_digests(
        turns
    )


@pytest.mark.parametrize(("plan", "max_turns"), [({}, 1), (LARGE_SCALE_CONF, 4)])
def test_concatenated_segments_match_unsegmented_conversation(
    spark, settings, plan, max_turns
):
    settings(plan)
    rng = random.Random(2)
    roles = (
        ["system"] * 4 + ["user"] * 2 + ["assistant"] * 11 + ["[MORE]"] * 4 + [None] * 5
    )
    turns = [
        (1, n, role, rng.choice(["", "a 😀", "</s>", "["]))
        for n, role in enumerate(roles)
    ]
    (unsegmented,) = formatted(spark, turns).collect()
    segments_df = formatted(spark, turns, max_turns=max_turns)
    text, mask = "", []
    for segment in sorted(segments_df.collect()):
        mask += [
            (len(text) + start, len(text) + end) for start, end in segment.loss_mask
        ]
        text += segment.formatted
    assert len(text) == len(unsegmented.formatted)
    assert (text, mask) == (unsegmented.formatted, unsegmented.loss_mask)
    (expected,) = compute_expected_digests(turns)
    assert compute_conversation_digests(segments_df).collect() == [
        (*expected, len(text))
    ]


def test_empty_input_returns_no_examples(spark):
    assert compute_conversation_digests(formatted(spark, [])).isEmpty()


def test_formats_sample_data_with_one_shuffle_and_no_python_udfs(spark, sample_dir):
    examples_df = reports.chat_examples(spark, sample_dir)
    plan = examples_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    assert "Python" not in plan and "Arrow" not in plan
    expected = compute_expected_digests(stored_rows(sample_dir, "conversations", "*"))
    assert (
        collect_rows(compute_conversation_digests(examples_df).drop("formatted_chars"))
        == expected
    )
