"""Quotes in messages that are made up for the tests."""

import pytest

from tributary.llm import quotes

FIRST = "Shall we meet on Monday?\nThe room is free.\n\nBring the plans."
SECOND = "On Monday, Ann wrote:\n> Shall we meet on\n> Monday? The room is free.\n\nTuesday is better."
THIRD = "> > Shall we meet on Monday? the room   is free.\n> Tuesday is better.\n\nFine."


def test_levels_and_own_text():
    own, passages = quotes.parse_message(THIRD)
    assert own == "Fine."
    assert passages == [(2, "shall we meet on monday? the room is free."), (1, "tuesday is better."), (0, "fine.")]
    assert quotes.parse_message(SECOND)[0] == "Tuesday is better."
    assert quotes.parse_message(None) == ("", [])


def test_replies_and_conversations(spark):
    rows = [("a", "m1", 1, FIRST), ("a", "m2", 2, SECOND), ("a", "m3", 3, THIRD), ("a", "m4", 4, "> Bring the plans.\nYes"),
            ("a", "m5", 5, "> never written\nWhat?"), ("a", "m6", 6, None), ("b", "m7", 7, SECOND), ("a", "m2", 2, SECOND)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "thread string, message string, sent int, text string, root string")
    got = [(r.message, r.reply_to, r.conversation, r.n_quotes, r.own_text) for r in quotes.reply_conversations(df).collect()]
    assert sorted(got) == [
        ("m1", None, "m1", 0, FIRST), ("m2", "m1", "m1", 1, "Tuesday is better."), ("m2", "m1", "m1", 1, "Tuesday is better."),
        ("m3", "m2", "m1", 2, "Fine."), ("m4", "m1", "m1", 1, "Yes"), ("m5", None, "m5", 1, "What?"),
        ("m6", None, "m6", 0, ""), ("m7", None, "m7", 1, "Tuesday is better.")]


def test_repeated_ids_never_reply_in_a_circle(spark):
    rows = [("a", 1, 1, "The gate is open."), ("a", 2, 3, "> The gate is open.\nClose it."), ("a", 1, 5, "> Close it.\nDone."),
            ("a", 3, None, "> Close it.\nWhy?"), (None, 4, 9, "> Close it.\nNow?"), ("a", None, 9, "> Close it.\nHow?")]
    df = spark.createDataFrame(rows, "thread string, message int, sent int, text string")
    got = {(r.message, r.sent): (r.reply_to, r.conversation) for r in quotes.reply_conversations(df).collect()}
    assert got == {(1, 1): (None, 1), (2, 3): (1, 1), (1, 5): (None, 1), (3, None): (None, 3), (4, 9): (None, 4),
                   (None, 9): (None, None)}


def test_long_conversation(spark):
    """Each message quotes the one before it; two of them answer the same message."""
    rows = [(0, i, i, (f"> line {i - 1}\n" if i else "") + f"line {i}") for i in range(70)]
    rows.append((0, 70, 70, "> line 33\nline 70"))
    df = spark.createDataFrame(rows, "thread int, message int, sent int, text string")
    got = {r.message: (r.reply_to, r.conversation) for r in quotes.reply_conversations(df).collect()}
    assert got == {0: (None, 0), **{i: (i - 1, 0) for i in range(1, 70)}, 70: (33, 0)}


@pytest.mark.parametrize("few", [0, 16])
def test_shared_greetings_do_not_decide(spark, monkeypatch, few):
    monkeypatch.setattr(quotes, "FEW_AUTHORS", few)
    rows = [(0, i, i, f"Hello all,\n\npoint {i}\n\nBest wishes") for i in range(1, 6)]
    rows += [(0, 6, 6, "> Hello all,\n>\n> point 5\n>\n> Best wishes\n\nAgreed"), (0, 7, 7, "> Best wishes\n\nThanks")]
    df = spark.createDataFrame(rows, "thread int, message int, sent int, text string")
    got = {r.message: r.reply_to for r in quotes.reply_conversations(df).collect()}
    assert got == {**dict.fromkeys(range(1, 6)), 6: 5, 7: 5}


def test_passages_with_many_authors_count_together(spark):
    """Message 5 alone wrote both quoted passages; each has 20 authors, most of them later."""
    rows = [(0, i, i, "\n\n".join(["See you soon"] * (i <= 19) + ["Kind regards"] * (i == 5 or i > 19))) for i in range(39)]
    rows += [(0, i, sent, "> See you soon\n>\n> Kind regards\n\nYes") for i, sent in ((39, 3), (40, 40), (41, 41))]
    df = spark.createDataFrame(rows, "thread int, message int, sent int, text string")
    got = {r.message: r.reply_to for r in quotes.reply_conversations(df).collect()}
    assert (got[39], got[40], got[41]) == (2, 5, 5)


def test_parts_of_paragraphs_are_found(spark):
    rows = [("a", 1, 1, FIRST), ("a", 2, 2, "Something else. Not quoted."), ("a", 3, 3, "> The room is free.\nGood."),
            ("a", 4, 4, "> Shall we meet on\n> Monday?\nYes.\n> The room is free. Bring\nFine.")]
    df = spark.createDataFrame(rows, "thread string, message int, sent int, text string")
    got = {r.message: (r.reply_to, r.n_quotes) for r in quotes.reply_conversations(df).collect()}
    assert got == {1: (None, 0), 2: (None, 0), 3: (1, 1), 4: (1, 2)}


def test_no_messages(spark):
    assert quotes.reply_conversations(
        spark.createDataFrame([], "thread long, message long, sent int, text string")).count() == 0
