"""All messages in these tests are synthetic."""

import random

from gaugebook.llm.quotations import format_chats, link_replies
from tests.llm.corpus import (
    row_multiset,
    make_dataframe,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "conv_id long, turn long, role string, text string"

THREAD = [
    (1, 0, "ann", "Which gauge\nshould we buy?"),
    (1, 1, "bo", "> which  GAUGE should\n> we buy?\n\nThe heated one."),
    (1, 2, "cy", "> should we buy?\nNone at all.\n> never written\n2 > 1"),
    (1, 3, "di", "A new topic."),
    (
        1,
        4,
        "ann",
        ">> Which gauge\r\n> > should we buy?\r\n > The heated one.\r\nToo dear.",
    ),
    (2, 0, "ed", "> The heated one.\nQuoted from elsewhere."),
]


def test_links_and_formats_example_thread(spark):
    linked = link_replies(make_dataframe(spark, THREAD, SCHEMA))
    assert row_multiset(linked) == row_multiset(
        [
            (1, 0, 0, "ann", None, 0, 0, "Which gauge\nshould we buy?"),
            (1, 1, 1, "bo", 0, 1, 1, "The heated one."),
            (1, 2, 4, "ann", 1, 2, 2, "Too dear."),
            (1, 3, 2, "cy", 0, 1, 1, "None at all.\n2 > 1"),
            (1, 4, 3, "di", None, 0, 0, "A new topic."),
            (2, 0, 0, "ed", None, 0, 1, "Quoted from elsewhere."),
        ]
    )
    chats = (
        format_chats(linked, part_messages=3)
        .filter("conv_id = 1")
        .orderBy("part")
        .collect()
    )
    assert [(chat.turns, chat.reply_to) for chat in chats] == [
        ([0, 1, 4], [None, 0, 1]),
        ([2, 3], [0, None]),
    ]
    assert chats[1].text == "<|cy|>\nNone at all.\n2 > 1\n<|di|>\nA new topic."


def test_large_conversation_matches_preorder_traversal(spark, any_limits):
    rng = random.Random(0)
    parents = [None, *range(40)]
    parents += [
        rng.choice([None, 0, turn - 1, rng.randrange(turn)]) for turn in range(41, 300)
    ]
    quotes = [
        "" if parent is None else f"> {generate_text(parent, 9)}\n> Regards\n"
        for parent in parents
    ]
    rows = [
        (7, turn, "user", f"{quote}{generate_text(turn, 9)}\nRegards")
        for turn, quote in enumerate(quotes)
    ]

    def traverse(parent, depth):
        for turn in (turn for turn in range(len(rows)) if parents[turn] == parent):
            yield turn, parent, depth
            yield from traverse(turn, depth + 1)

    linked = link_replies(make_dataframe(spark, rng.sample(rows, len(rows)), SCHEMA))
    expected = row_multiset(
        (position, *node) for position, node in enumerate(traverse(None, 0))
    )
    assert row_multiset(linked, "position", "turn", "reply_to", "depth") == expected


def test_edge_case_rows(spark):
    long_text = "\n".join(generate_text(line, 5) for line in range(20_000))
    rows = [
        (None, 0, None, long_text),
        (None, 1, "a", None),
        (None, 1, "a", None),
        (None, None, "b", ">" * 5000 + generate_text(77, 5)),
        (1, 0, "a", "> later\nsame turn"),
        (1, 0, "b", "> same turn\n"),
        (1, 1, "c", "later"),
    ]
    linked = link_replies(with_conflicting_columns(make_dataframe(spark, rows, SCHEMA)))
    assert row_multiset(
        linked.filter("conv_id IS NULL").drop("conv_id")
    ) == row_multiset(
        [
            (0, 0, None, None, 0, 0, long_text),
            (1, None, "b", 0, 1, 5000, ""),
            (2, 1, "a", None, 0, 0, ""),
        ]
    )
    unlinked = row_multiset(
        linked.filter("conv_id = 1"), "position", "turn", "reply_to"
    )
    assert unlinked == row_multiset([(0, 0, None), (1, 0, None), (2, 1, None)])
    assert (
        format_chats(linked)
        .filter("conv_id IS NULL")
        .first()
        .text.startswith("<|unknown|>\n")
    )


def test_empty_input(spark):
    assert format_chats(link_replies(make_dataframe(spark, [], SCHEMA))).isEmpty()
