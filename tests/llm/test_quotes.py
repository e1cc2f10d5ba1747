"""Conversations from quoting messages.  All messages are made up for these tests."""

from tablelearn.llm.quotes import build_conversations

SCHEMA = "message_id long, text string, depth string"


def conversations(spark, rows):
    got = build_conversations(spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)).collect()
    return {r["message_id"]: (r["conversation_id"], r["position"], r["parent_id"], r["depth"], r["text"]) for r in got}


def test_replies_follow_what_they_quote(spark):
    rows = [
        (10, "Shall we meet on Friday?\nBring the map."),
        (20, "A new subject altogether"),
        (30, "Yes.\n\nOn Monday Ann wrote:\n> Shall we meet  on friday?\n> Bring the map."),
        (40, "> On Monday Bo wrote:\n>> Shall we meet on Friday?\n> Yes.\nFine with me"),
        (50, "No map here\n> Bring the map."),
        (60, "> never written anywhere\nHello"),
        (70, None),
    ]
    assert conversations(spark, rows) == {
        10: (10, 0, None, 0, "Shall we meet on Friday?\nBring the map."),
        20: (20, 0, None, 0, "A new subject altogether"),
        30: (10, 1, 10, 1, "Yes."),
        40: (10, 2, 30, 2, "Fine with me"),
        50: (10, 3, 10, 1, "No map here"),
        60: (60, 0, None, 0, "Hello"),
        70: (70, 0, None, 0, ""),
    }


def test_a_common_first_message_is_linked_to_the_nearest_one(spark):
    rows = []
    for thread in range(0, 3000, 10):
        rows += [(thread, "Hello there"), (thread + 1, f"> Hello there\nanswer {thread}"), (thread + 2, f"> answer {thread}\n>> Hello there\nthanks")]
    got = conversations(spark, rows)
    assert all(got[i][0] == i - i % 10 and got[i][1] == got[i][3] == i % 10 for i in got)


def test_a_notice_under_many_messages_does_not_link_them(spark):
    notice = "This message is confidential and meant for its addressee only."
    rows = [
        (10, f"Can you send the figures?\nBy Friday\n{notice}"),
        (11, f"Lunch at noon?\n{notice}"),
        (12, f"Here they are\n> Can you send the figures?\n> By Friday\n> {notice}"),
        (13, f"Which ones?\n> Can you send the figures?\n> {notice}"),
    ]
    got = conversations(spark, rows)
    assert {i: got[i][2] for i in got} == {10: None, 11: None, 12: 10, 13: 10}


def test_equal_texts_are_told_apart_by_what_they_quote(spark):
    rows = [(1, "Tea?"), (2, "Cake?"), (3, "Yes\n> Tea?"), (4, "Yes\n> Cake?"), (5, "Good\n> Yes\n>> Tea?")]
    assert conversations(spark, rows)[5][:3] == (1, 2, 3)


def test_a_long_thread_and_odd_rows(spark):
    chain = [(0, "line 0")] + [(i, f"> line {i - 1}\nline {i}") for i in range(1, 40)]
    got = conversations(spark, [*chain, (None, "> line 3\nlost")])
    assert all(got[i][:4] == (0, i, i - 1 if i else None, i) for i in range(40))
    assert got[None] == (None, None, None, None, "lost")
    twice = build_conversations(spark.createDataFrame([(1, "a", ""), (1, "a", ""), (2, "> a\nb", "")], SCHEMA))
    assert sorted((r["conversation_id"], r["position"], r["message_id"]) for r in twice.collect()) == [(1, 0, 1), (1, 1, 1), (1, 2, 2)]
    assert build_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ids_may_be_any_longs(spark):
    rows = [(-9 * 10**18, "Tea at four?"), (9 * 10**18, "> Tea at four?\nGladly")]
    got = conversations(spark, rows)
    assert got[9 * 10**18][:4] == (-9 * 10**18, 1, -9 * 10**18, 1)


def test_a_line_like_an_announcement_stays_where_no_quote_follows(spark):
    rows = [(1, "On Monday Ann wrote:\nnothing at all"), (2, "Really?\nOn Tuesday Bo wrote:\n\n> On Monday Ann wrote:\n> nothing at all")]
    got = conversations(spark, rows)
    assert got[1][4] == rows[0][1]
    assert got[2] == (1, 1, 1, 1, "Really?")
