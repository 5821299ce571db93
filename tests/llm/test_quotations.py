"""Test conversation threading based on quoted text. All messages are synthetic."""

import pytest
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows
from tests.llm.corpus import assert_no_python_udfs_or_cross_joins
from wattbook.llm.quotations import link_quotations

SCHEMA = "message_id string, sent_at int, text string"
QUESTION = "Why did the price spike\nin the north zone last night?"
ANSWER = "A line tripped near the border."
FOOTER = "Sent from the trading desk"
LONG_TEXT = "\n".join(f"Reading number {number} was fine." for number in range(10_000))

# Message ID -> (sent_at, text, expected parent ID, expected text without quotes).
MESSAGES = {
    "ask": (1, f"{QUESTION}\n\n{FOOTER}", None, f"{QUESTION}\n\n{FOOTER}"),
    "other": (2, f"The meter data is late again.\n{FOOTER}\nok", None, None),
    "rewrapped": (
        3,
        f"On Monday, Kim wrote:\r\n> WHY did the price\r\n>  spike in the north\r\n"
        f"> zone last night?\r\n\r\n{ANSWER}",
        "ask",
        ANSWER,
    ),
    "nested": (
        4,
        f"Thanks, that explains it.\n\nLee wrote:\n\n> {ANSWER}\n> Kim wrote:\n"
        "> > Why did the price spike\n>> in the north zone last night?",
        "rewrapped",
        "Thanks, that explains it.",
    ),
    "trimmed": (
        5,
        "> in the north zone last night?\nWest.\n> gone\nok",
        "ask",
        "West.\nok",
    ),
    "orphan": (
        6,
        f"> A reply that the dump has lost.\n> > {ANSWER}\nYes",
        "rewrapped",
        "Yes",
    ),
    "footed": (
        7,
        f"> The meter data is late again.\n> {FOOTER}\nSorry.",
        "other",
        "Sorry.",
    ),
    "vague": (8, "> ok\nWhich one?", None, "Which one?"),
    "brief": (9, "> Sorry.\nFine.", "footed", "Fine."),
    "too early": (None, f"> {ANSWER}", None, ""),
    "tie a": (
        10,
        "We quote each other, first.\n> We quote each other, second.",
        None,
        None,
    ),
    "tie b": (
        10,
        "We quote each other, second.\n> We quote each other, first.",
        "tie a",
        None,
    ),
    "no quote": (
        11,
        "As the operator wrote:\n3 > 2",
        None,
        "As the operator wrote:\n3 > 2",
    ),
    "null": (12, None, None, ""),
    "empty": (12, "", None, ""),
    "long": (13, LONG_TEXT, None, LONG_TEXT),
    "long reply": (
        14,
        ">" * 20_000 + "\n> " + LONG_TEXT.replace("\n", "\n> "),
        "long",
        "",
    ),
}


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (message_id, sent_at, text)
        for message_id, (sent_at, text, _, _) in MESSAGES.items()
    ]
    rows += [rows[0], ("ask", 99, "the same id again"), (None, 1, "no id")]
    conflicting_columns = ["parsed", "Reply", "copy", "one", "part", "depth", "a.b"]
    messages_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(conflicting_columns, lit("mine"))
    )
    linked_df = link_quotations(messages_df)
    assert_no_python_udfs_or_cross_joins(linked_df)
    linked_rows = linked_df.collect()
    assert len(linked_rows) == len(MESSAGES)
    return {row.message_id: row for row in linked_rows}


@pytest.mark.parametrize("name", MESSAGES)
def test_resolves_parent_and_strips_quotes(turns, name):
    _, _, expected_parent_id, expected_text = MESSAGES[name]
    assert turns[name].parent_id == expected_parent_id
    assert expected_text is None or turns[name].text == expected_text


def test_replies_are_ordered_after_their_parents(turns):
    thread = [row for row in turns.values() if row.conversation_id == "ask"]
    assert sorted((row.position, row.depth, row.message_id) for row in thread) == [
        (0, 0, "ask"),
        (1, 1, "rewrapped"),
        (2, 1, "trimmed"),
        (3, 2, "nested"),
        (4, 2, "orphan"),
    ]


def test_conflicting_columns_pass_through(turns):
    assert {
        turns["ask"][name] for name in ("parsed", "Reply", "copy", "one", "part")
    } == {"mine"}


def test_resolves_root_of_long_reply_chain(spark):
    rows = [
        (f"m{n}", n, f"This is message {n}.\n> This is message {n - 1}.")
        for n in range(20)
    ]
    linked_df = link_quotations(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(
        linked_df.select("conversation_id", "sent_at", "depth", "position"),
        [("m0", n, n, n) for n in range(20)],
    )


def test_handles_empty_input(spark):
    assert link_quotations(spark.createDataFrame([], SCHEMA)).isEmpty()


def make_thread_rows(id_prefix, start_time, *texts):
    """Build rows for a synthetic thread in which each reply quotes the previous message in full."""
    rows, quoted = [], ""
    for i, text in enumerate(texts):
        rows.append((f"{id_prefix}{i}", start_time + i, text + quoted))
        quoted = ("\n" + text + quoted).replace("\n", "\n> ")
    return rows


def collect_parent_ids(spark, rows):
    linked_df = link_quotations(spark.createDataFrame(rows, SCHEMA))
    return dict(linked_df.select("message_id", "parent_id").collect())


def test_nested_quotes_disambiguate_candidate_parents(spark):
    # Synthetic test messages.
    canned_reply = "Please restart the meter."
    follow_up = "That did not help at all."
    rows = [
        *make_thread_rows(
            "a", 0, "The north meter is stuck.", canned_reply, follow_up, "Replace it."
        ),
        *make_thread_rows(
            "b",
            10,
            "The south meter is dark.\nIt also hums.",
            canned_reply,
            follow_up,
            "Call us.",
        ),
        *make_thread_rows(
            "copy", 20, "The north meter is stuck.", canned_reply, follow_up
        ),
        *make_thread_rows(
            "c", 30, LONG_TEXT.replace("fine", "late"), LONG_TEXT, "Good."
        ),
        *make_thread_rows(
            "d", 40, LONG_TEXT.replace("fine", "lost"), LONG_TEXT, "Better."
        ),
        ("trimmed", 50, f"Odd.\n> {canned_reply}\n>> It also hums."),
        ("gap", 51, f"Hm.\n> {follow_up}\n>>> It also hums."),
        (
            "orphan",
            52,
            f"So?\n> A reply that was lost.\n>> {canned_reply}\n>>> It also hums.",
        ),
        ("bare", 53, f"Which?\n> {canned_reply}"),
        ("footer", 54, FOOTER),
        *make_thread_rows("both", 60, f"{canned_reply}\n\n{FOOTER}", "Done."),
        ("signed", 70, f"{canned_reply}\n\nKim\n\nRoom 4"),
        ("to signed", 71, f"Will do.\n> {canned_reply}\n>\n> Kim"),
        ("part", 80, f"{canned_reply}\n{FOOTER}"),
        *make_thread_rows(
            "e", 81, "The east meter is wet.", f"{canned_reply}\n{FOOTER}\nLee"
        ),
        ("cut", 83, f"Right.\n> {canned_reply}\n> {FOOTER}\n>> The east meter is wet."),
    ]
    expected = {"a2": "a1", "a3": "a2", "b2": "b1", "b3": "b2", "c2": "c1", "d2": "d1"}
    expected |= {
        "trimmed": "b1",
        "gap": "b2",
        "orphan": "b1",
        "copy2": "a1",
        "bare": "a1",
    }
    expected |= {"both1": "both0", "to signed": "signed", "cut": "e1"}
    parent_ids = collect_parent_ids(spark, rows)
    assert {message_id: parent_ids[message_id] for message_id in expected} == expected


def test_short_quote_links_unless_multiple_earlier_messages_match(spark):
    # Synthetic test messages.
    rows = [
        *make_thread_rows(
            "a", 0, "Shall I send the north prices?", "Yes, please.", "North is sent."
        ),
        *make_thread_rows(
            "b", 10, "Shall I send the south prices?", "Yes, please.", "South is sent."
        ),
        *make_thread_rows("c", 20, "Ready?", "Almost."),
        ("later", 30, "Ready?"),
        ("vague", 31, "Which?\n> Yes, please."),
    ]
    parent_ids = collect_parent_ids(spark, rows)
    assert [parent_ids[message_id] for message_id in ("a2", "b2", "c1", "vague")] == [
        "a1",
        "b1",
        "c0",
        None,
    ]


def test_prefers_parent_containing_all_quoted_passages(spark):
    # Synthetic test messages.
    rows = [
        ("answer", 1, ANSWER),
        ("footer", 2, FOOTER),
        ("both", 3, f"{ANSWER}\nMore tomorrow.\n{FOOTER}"),
        ("reply", 4, f"Thanks.\n> {ANSWER}\n> {FOOTER}"),
    ]
    assert collect_parent_ids(spark, rows)["reply"] == "both"
