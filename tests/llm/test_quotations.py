"""Test linking replies to parent messages by quoted text. All messages are synthetic."""

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.quotations import build_chat_transcripts, link_replies
from tests.llm.support import assert_native_plan
from tests.support import frame, make_timestamp, collect_sorted_rows

MESSAGES_SCHEMA = "message_id bigint, sent_at bigint, role string, text string"
QUESTION = "When does the north store open on holidays?\nAnd is the bakery counter staffed then?"
LONG_MESSAGE = "\n".join(
    f"stock report, line number {number}" for number in range(5000)
)

EMAILS_BY_ID = {
    1: QUESTION,
    # The quote is rewrapped, differs in case and follows an attribution line.
    2: "On Monday, Kim wrote:\r\n\r\n> when does the north\r\n> store open on holidays? And is\r\n"
    "> the bakery counter staffed then?\r\n\r\nAt nine.",
    3: "Thanks!\n\n> Kim wrote:\n> > When does the north store open on holidays?\n> At nine.",
    # The quote is trimmed to one line.
    4: ">And is the bakery counter staffed then?\nOnly until noon, if 3 > 2.",
    5: "> Nobody here has said this.\nStrange.",
    # The parent message is missing, but the grandparent is present.
    6: "> A lost answer.\n>> Strange.\nAgreed.",
    7: None,
    8: "",
    9: LONG_MESSAGE,
    10: "> stock report, line number 4999\nSeen.",
    # Quotes a message with a later timestamp.
    11: "> Too early.\nHm.",
    12: "Too early.",
}


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (id_, make_timestamp(id_), None if id_ == 7 else "user", text)
        for id_, text in EMAILS_BY_ID.items()
    ]
    messages_df = frame(
        spark, MESSAGES_SCHEMA.replace("at bigint", "at timestamp"), rows
    )
    return link_replies(messages_df)


def test_reconstructs_threads_and_strips_quotes(turns):
    assert collect_sorted_rows(turns.drop("role")) == [
        (1, 0, 1, None, QUESTION),
        (1, 1, 2, 1, "At nine."),
        (1, 2, 3, 2, "Thanks!"),
        (4, 0, 1, None, QUESTION),
        (4, 1, 4, 1, "Only until noon, if 3 > 2."),
        (5, 0, 5, None, "Strange."),
        (5, 1, 6, 5, "Agreed."),
        (7, 0, 7, None, ""),
        (8, 0, 8, None, ""),
        (9, 0, 9, None, LONG_MESSAGE),
        (9, 1, 10, 9, "Seen."),
        (11, 0, 11, None, "Hm."),
        (12, 0, 12, None, "Too early."),
    ]


def test_transcripts_are_in_reply_order_and_split_at_max_turns(turns):
    transcripts_df = build_chat_transcripts(turns, template="%s: %s|", max_turns=2)
    assert collect_sorted_rows(
        transcripts_df.filter("conversation_id IN (1, 7)").drop("messages")
    ) == [
        (1, 0, f"user: {QUESTION}|user: At nine.|"),
        (1, 1, "user: Thanks!|"),
        (7, 0, "unknown: |"),
    ]
    assert_native_plan(transcripts_df)


def test_resolves_ambiguous_quotes_by_nested_quotes_then_timestamp(
    spark, no_broadcasts
):
    texts = [
        "Tea?",
        "Coffee?",
        "> Tea?\nYes.",
        "> Coffee?\nYes.",
        "> > Tea?\n> Yes.\nGood.",
    ]
    texts += ["> Yes.\nFine.", *["Hello.", "> Hello.\nHi."] * 100]
    messages_df = frame(
        spark,
        MESSAGES_SCHEMA,
        [(id_, id_ // 3, "user", t) for id_, t in enumerate(texts)],
    )
    parents = dict(
        collect_sorted_rows(link_replies(messages_df), "message_id", "parent_id")
    )
    greeting_parents = {id_: id_ - 1 if id_ % 2 else None for id_ in range(6, 206)}
    assert parents == {0: None, 1: None, 2: 0, 3: 1, 4: 2, 5: 3, **greeting_parents}


def test_long_thread_with_duplicates_and_nulls_is_numbered_in_order(spark):
    rows = [
        (100 - n, n or None, "user", f"> turn {n - 1}\nturn {n}") for n in range(20)
    ]
    messages_df = frame(
        spark, MESSAGES_SCHEMA, [*rows, rows[5], (None, 3, "user", "turn 2")]
    )
    extra_cols = {name: F.lit(0) for name in ("id", "turn", "lines", "parent")}
    turns_df = link_replies(messages_df.withColumns(extra_cols))
    expected = [(100, n, 100 - n) for n in range(20)]
    assert (
        collect_sorted_rows(turns_df, "conversation_id", "turn", "message_id")
        == expected
    )


def test_empty_input_returns_no_transcripts(spark):
    assert (
        build_chat_transcripts(
            link_replies(frame(spark, MESSAGES_SCHEMA, []))
        ).collect()
        == []
    )
