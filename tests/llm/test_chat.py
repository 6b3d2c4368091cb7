"""Tests for deduplicating and formatting conversation snapshots. All chat turns are synthetic."""

from __future__ import annotations

from random import Random

from filingflow.llm.chat import ChatTemplate, format_chats, find_maximal_conversations
from tests.builders import make_df
from tests.comparing import rows
from tests.llm.corpus import with_conflicting_columns

CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("<", ">", "|")


def test_maximal_conversations_match_brute_force(spark):
    rng = Random(1)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = dict(enumerate(rng.choices(turns, k=rng.randint(1, 6)) for _ in range(300)))
    # Vary the starting turn number and the increment across conversations.
    records = [
        (conv_id, conv_id % 4 + index * (1 + conv_id % 3), *turn)
        for conv_id, chat in chats.items()
        for index, turn in enumerate(chat)
    ]
    expected = [
        (conv_id,)
        for conv_id, chat in chats.items()
        if not any(
            c[: len(chat)] == chat and (c != chat or n < conv_id)
            for n, c in chats.items()
        )
    ]
    assert 20 < len(expected) < 200
    assert (
        rows(
            find_maximal_conversations(
                make_df(spark, CONVERSATIONS_SCHEMA, records), turns_per_part=4
            )
        )
        == expected
    )


def test_format_chats_handles_edge_cases(spark):
    records = [
        (1, 0, "user", "Hi"),
        (2, 0, "user", "Hi"),
        (2, 1, "assistant", "😀"),
        (2, 1, "assistant", "😀"),
        (3, 5, "user", "tie"),
        (3, 5, "assistant", None),
        (3, None, None, "first"),
        (4, 0, "user", "x" * 10**6),
        (None, 0, "user", "stray"),
    ]
    rendered = sorted(
        format_chats(
            with_conflicting_columns(make_df(spark, CONVERSATIONS_SCHEMA, records)),
            MINIMAL_TEMPLATE,
        ).collect()
    )
    assert [(chat.conv_id, chat.n_turns, chat.text) for chat in rendered] == [
        (2, 2, "<user>Hi|<assistant>😀|"),
        (3, 3, "<unknown>first|<assistant>|<user>tie|"),
        (4, 1, f"<user>{'x' * 10**6}|"),
    ]
    targets = [
        [chat.text[start:end] for start, end in chat.trained_spans] for chat in rendered
    ]
    assert targets == [["😀|"], ["|"], []]


def test_long_conversation_is_split_without_losing_turns(spark):
    records = [
        (conv_id, turn, "user", f"{turn}")
        for conv_id in (1, 2)
        for turn in range(2500 + conv_id)
    ]
    parts = rows(
        format_chats(make_df(spark, CONVERSATIONS_SCHEMA, records), MINIMAL_TEMPLATE),
        "conv_id",
        "part",
        "text",
    )
    assert [part[:2] for part in parts] == [(2, 0), (2, 1), (2, 2)]
    assert "".join(part[2] for part in parts) == "".join(
        f"<user>{n}|" for n in range(2502)
    )
