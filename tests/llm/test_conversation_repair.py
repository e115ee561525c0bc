"""Test conversation repair against a reference search over edit scripts. All chat turns are synthetic."""

import random

import pytest

from matchflow.llm.conversation_repair import repair_conversations
from matchflow.llm.datasets import CORPUS_SCHEMAS
from matchflow.llm.edit_paths import Edge, EditCosts, find_shortest_paths
from matchflow.session import session_setting
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.repairs import build_reference_report

SCHEMA = CORPUS_SCHEMAS["conversations"]
ROLES = [
    "user",
    "user",
    "assistant",
    "assistant",
    "system",
    "tool",
    "User",
    "agent",
    "",
    None,
]
TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\xa0",
    "Again.",
    "Again.",
    "cut off",
    "Why?\n ",
    "é😀!",
    "a. b\x85",
]


def generate_conversations(count: int, longest: int) -> dict[int | None, list[tuple]]:
    rng = random.Random(32)

    def generate_row(position: int) -> tuple:
        turn = rng.choice(
            [position, position, position, position - 1, 2 * position, None]
        )
        return (
            turn,
            rng.choice(ROLES),
            rng.choice([rng.choice(TEXTS), f"Line {position}.", f"Line {position}!"]),
        )

    conv_ids = [None, *range(count)]
    return {
        conv_id: [
            generate_row(position)
            for position in range(rng.randint(1, rng.choice([3, longest])))
        ]
        for conv_id in conv_ids
    }


@pytest.mark.parametrize(
    ("costs", "segment_rows"),
    [
        (EditCosts(), 512),
        (EditCosts(), 2),
        (EditCosts(3, 7, 1, 2), 3),
        (EditCosts(1, 1, 1, 0), 1),
    ],
)
def test_reports_match_reference_across_segment_sizes(spark, costs, segment_rows):
    conversations = generate_conversations(300, longest=14)
    turns_df = make_df(
        spark,
        SCHEMA,
        [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows],
    )
    expected = [
        (conv_id, *build_reference_report(rows, costs))
        for conv_id, rows in conversations.items()
    ]
    assert any("I" in row[-2] for row in expected) == (costs.insert == 1)
    assert_rows_equal(
        repair_conversations(
            turns_df.repartition(5), costs, segment_rows
        ).report_with_digests(),
        expected,
    )


def test_repair_returns_expected_report_and_turns(spark):
    turns = [
        *[
            (1, 0, "system", "Be brief."),
            (1, 1, "user", "Hello?"),
            (1, 2, "user", "Hello?"),
            (1, 3, "assistant", " "),
        ],
        *[(1, 6, "user", "Good day."), (1, 7, "user", "x" * 200_000 + "?")],
    ]
    repair = repair_conversations(
        make_df(spark, SCHEMA, turns), EditCosts(delete=9, insert=2)
    )
    # KKDDRKI has the same cost but loses the lexicographic tie-break.
    assert_rows_equal(repair.report(), [(1, 2, 1, 1, 0, 2, 21, "KKDDIKR")])
    assert collect_rows(
        repair.turns().orderBy("place").select("turn", "edit", "role", "text")
    ) == [
        *[
            (0, "K", "system", "Be brief."),
            (1, "K", "user", "Hello?"),
            (None, "I", "assistant", ""),
        ],
        *[(6, "K", "user", "Good day."), (7, "R", "assistant", turns[-1][3])],
    ]


def test_large_conversation_is_split_across_tasks(spark):
    turn_exprs = (
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "concat('Line ', id, '.') AS text",
    )
    turns_df = spark.range(0, 20_001, 1, 4).selectExpr(
        "1L AS conv_id", "id AS turn", *turn_exprs
    )
    turns_df = turns_df.union(
        spark.range(0, 20_000, 1, 4).selectExpr(
            "2L", "bigint(NULL)", "'user'", "'Same.'"
        )
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        repair = repair_conversations(turns_df)
    expected = [
        (1, 0, 0, 0, 0, 0, 2, "K" * 20_000 + "D"),
        (2, 0, 0, 19_999, 0, 19_999, 40_000, "D" * 20_000),
    ]
    assert_rows_equal(repair.report(), expected)
    assert (
        repair.rows.groupBy("_metadata.file_name")
        .count()
        .filter("count > 12000")
        .isEmpty()
    )


def test_shortest_paths_order_by_cost_then_audit_string():
    edges = [
        Edge("a", "x", 1, "44"),
        Edge("a", "x", 2, "1"),
        Edge("a", "y", 0, "31"),
        Edge("a", "y", 0, "3"),
    ]
    assert find_shortest_paths("a", [edges]) == {"x": edges[0], "y": edges[3]}


def test_handles_column_name_collisions_extreme_turn_numbers_and_empty_input(spark):
    schema = "conv_id string, turn long, role string, text string, sort_mark int, content int, cost string"
    turns = [
        ("a", -(2**62), "user", "Hi!", 1, 2, "x"),
        ("a", 2**62, "assistant", "Hi!", 1, 2, "x"),
    ]
    turns_df = make_df(spark, schema, turns)
    assert_rows_equal(
        repair_conversations(turns_df).report(), [("a", 2**63 - 1, 0, 0, 0, 0, 0, "KK")]
    )
    assert repair_conversations(turns_df.limit(0)).report_with_digests().isEmpty()
    with pytest.raises(ValueError, match="insert"):
        EditCosts(insert=0)
