"""Tests for quotation-based reply threading. All messages are synthetic."""

import random

from skytally.llm.quotations import format_chats, link_replies
from tests.llm.corpora import with_clashing_columns
from tests.support import LARGE_SCALE_CONF, assert_rows_equal, settings

SCHEMA = "message_id long, sent int, author string, text string"


def test_links_replies_with_nested_trimmed_and_rewrapped_quotations(spark):
    rows = [
        (
            50,
            1,
            "ann",
            "Will it freeze tonight in the valley?\n\nAnd is the pass still open?",
        ),
        (
            40,
            2,
            "bo",
            "On Monday, ann wrote:\r\n> will it FREEZE tonight\r\n> in the valley?\r\n\r\nYes, by midnight.",
        ),
        (
            30,
            3,
            "cy",
            "> And is the pass still open?\nIt closed at noon.\n\n\n\nSorry: 2 > 1 accidents.",
        ),
        (
            20,
            4,
            "ann",
            "Thanks\n\nbo wrote:\n > ann wrote:\n > > Will it freeze tonight\n>\n> Yes, by midnight.",
        ),
        (10, 5, "di", "Thanks\n> It closed at noon."),
        (60, 6, "cy", "Welcome\n> Thanks\n>> It closed at noon."),
        (70, 7, "ed", "Same here\n> A message that was lost\n>> Yes, by midnight."),
        (80, 0, "fay", "> Yes, by midnight.\nQuoted before it was said."),
    ]
    threads_df = link_replies(spark.createDataFrame(rows, SCHEMA))
    expected = [
        (50, "ann", None, 50, 0, 0, rows[0][3]),
        (40, "bo", 50, 50, 1, 1, "Yes, by midnight."),
        (30, "cy", 50, 50, 1, 2, "It closed at noon.\n\nSorry: 2 > 1 accidents."),
        (20, "ann", 40, 50, 2, 3, "Thanks"),
        (10, "di", 30, 50, 2, 4, "Thanks"),
        (70, "ed", 40, 50, 2, 5, "Same here"),
        (60, "cy", 10, 50, 3, 6, "Welcome"),
        (80, "fay", None, 80, 0, 0, "Quoted before it was said."),
    ]
    assert_rows_equal(threads_df, expected)
    chats = sorted(format_chats(threads_df, max_turns=4).collect())
    parts = [
        (chat.part, [message.message_id for message in chat.messages]) for chat in chats
    ]
    assert parts == [(0, [50, 40, 30, 20]), (1, [10, 70, 60]), (0, [80])]


def test_deep_reply_chain_and_high_fan_out_message(spark):
    ids = random.Random(0).sample(range(1000), 70)
    rows = [
        (ids[turn], turn, "a", f"> link {turn - 1}\nlink {turn}") for turn in range(70)
    ]
    rows += [
        (1000, 0, "a", "Who is in?"),
        *[(1000 + n, n, "b", "Me\n> Who is in?") for n in range(1, 700)],
    ]
    with settings(spark, LARGE_SCALE_CONF):
        threads_df = link_replies(spark.createDataFrame(rows, SCHEMA))
    expected = [(ids[turn], ids[0], turn, turn) for turn in range(70)]
    expected += [(1000 + n, 1000, min(n, 1), n) for n in range(700)]
    assert_rows_equal(
        threads_df.select("message_id", "conversation_id", "depth", "turn"), expected
    )


def test_edge_case_rows(spark):
    long_text = "\n".join(f"this is line number {i}" for i in range(20_000))
    rows = [
        (1, 1, None, None),
        (2, 1, "a", ""),
        (3, 1, "a", "said at once"),
        (4, 1, "b", "said at once"),
        (4, 1, "b", "said at once"),
        (0, None, "c", "> said at once"),
        (None, 0, "d", "said at once"),
        (5, 2, "a", long_text),
        (6, 3, "b", "> " * 5000 + "this is line number 19999\nseen"),
    ]
    threads_df = link_replies(
        with_clashing_columns(
            spark.createDataFrame(rows, SCHEMA), "order", "lines", "turn"
        )
    )
    expected = [
        (1, None, ""),
        (2, None, ""),
        (3, None, "said at once"),
        (4, None, "said at once"),
        (0, 3, ""),
    ]
    assert_rows_equal(
        threads_df.select("message_id", "parent_id", "content"),
        [*expected, (5, None, long_text), (6, 5, "seen")],
    )
    assert format_chats(link_replies(spark.createDataFrame([], SCHEMA))).collect() == []
