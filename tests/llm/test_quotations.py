"""Tests for reconstructing reply trees from quoted text. All messages are synthetic."""

import random
import textwrap

from daybook.llm.quotations import format_conversations, link_replies
from tests.llm.support import generate_text
from tests.support.frames import create_df, collect_rows

MESSAGE_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def create_messages_df(spark, rows):
    return create_df(
        spark,
        MESSAGE_SCHEMA,
        [dict(zip(MESSAGE_SCHEMA, row, strict=True)) for row in rows],
    ).repartition(3)


def create_linked_thread(spark, *texts):
    return link_replies(
        create_messages_df(
            spark, [(1, turn, "ab"[turn % 2], text) for turn, text in enumerate(texts)]
        )
    )


def collect_ordered_tuples(df, *columns):
    return [
        tuple(row.values())
        for row in collect_rows(df.orderBy("conv_id", "turn").select(*columns))
    ]


def test_reconstructs_random_trees_from_nested_and_rewrapped_quotes(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, size in enumerate([1, 2, 10, 150]):
        bodies, nodes, replied_turns = {}, {}, set()
        for turn in range(0, size * 700, 700):
            parent = rng.choice(list(bodies)[-3:] or [None])
            bodies[turn] = (
                f"{generate_text(rng.random(), 14)}.\n{generate_text(rng.random(), 9)}?"
            )
            depth, branch = (nodes[parent][1] + 1, nodes[parent][2]) if turn else (0, 0)
            nodes[turn] = (parent, depth, turn if parent in replied_turns else branch)
            replied_turns.add(parent)
            lines, marker, prefix = [bodies[turn]], rng.choice([">", "> ", " > "]), ""
            while parent is not None and len(prefix) < 5:
                prefix += marker
                lines[:0] = [
                    prefix + line
                    for line in textwrap.wrap(
                        bodies[parent].upper(), rng.randrange(20, 70)
                    )
                ]
                parent = nodes[parent][0]
            rows.append(
                (
                    conv_id,
                    turn,
                    "user",
                    "\n".join(["Someone wrote:"] * bool(turn) + lines),
                )
            )
            expected.append((bodies[turn], 0, *nodes[turn]))
    assert (
        collect_ordered_tuples(
            link_replies(create_messages_df(spark, rows)),
            "text",
            "root",
            "parent",
            "depth",
            "branch",
        )
        == expected
    )


def test_infers_parent_from_quote_nested_quote_or_turn_order(spark):
    linked_df = create_linked_thread(
        spark,
        "Which port? Thanks in advance.",
        "A separate remark. Thanks in advance.",
        "Take the north one.",
        "B wrote:\r\n> > Which port?\r\n> Take the north one.\r\n\r\nAgreed.",
        "> a separate\n> remark!\nFirst answer.\n> Thanks in advance.\nSecond answer, as 2 > 1.",
        "> Nobody said this.\n> This is said later.",
        "This is said later.",
    )
    assert collect_ordered_tuples(linked_df, "parent", "evidence", "text")[2:6] == [
        (0, "nested_quote", "Take the north one."),
        (2, "quote", "Agreed."),
        (1, "quote", "First answer.\nSecond answer, as 2 > 1."),
        (4, "order", ""),
    ]


def test_splits_transcripts_by_branch_and_max_turns(spark):
    linked_df = create_linked_thread(
        spark,
        "Question.",
        "Answer.",
        "> Question.\nOther answer.",
        "> Answer.\nThanks.",
    )
    transcripts_df = format_conversations(linked_df, "%s: %s|", most_turns=2).orderBy(
        "branch", "part"
    )
    assert [
        tuple(row.values())
        for row in collect_rows(
            transcripts_df.select("reply_to", "turns", "transcript")
        )
    ] == [
        (None, [0, 1], "a: Question.|b: Answer.|"),
        (1, [3], "b: Thanks.|"),
        (0, [2], "a: Other answer.|"),
    ]


def test_edge_case_rows_and_empty_table(spark):
    long_text = "\n".join(generate_text(line, 5) for line in range(20_000))
    rows = [
        (1, -5, None, long_text),
        (1, 0, "a", None),
        (1, 2, "a", "copy"),
        (1, 2, "a", "copy"),
        (1, 2, "b", ""),
    ]
    rows += [
        (1, 9, "b", textwrap.indent(long_text, "> ") + "\nYes."),
        (None, 0, "a", "lost"),
        (1, None, "a", "lost"),
    ]
    rows += [(2, 7, "a", ">" * 5000 + " copy")]
    conflicting_columns = [
        f"1 AS {name}" for name in ("parent", "depth", "level", "count")
    ]
    linked_df = link_replies(
        create_messages_df(spark, rows).selectExpr("*", *conflicting_columns)
    )
    assert collect_ordered_tuples(linked_df, "turn", "parent", "text") == [
        (-5, None, long_text),
        (0, -5, ""),
        (2, 0, "copy"),
        (9, -5, "Yes."),
        (7, None, ""),
    ]
    assert (
        format_conversations(linked_df)
        .filter("startswith(transcript, '<|unknown|>')")
        .count()
        == 1
    )
    assert format_conversations(link_replies(create_messages_df(spark, []))).isEmpty()
