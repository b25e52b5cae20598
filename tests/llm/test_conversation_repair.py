"""Test conversation repair against a reference search over full edit sequences. All chat turns are synthetic."""

import random
from itertools import product

import pytest

from strikemood.llm import queries, turn_edits
from strikemood.llm.conversation_repair import (
    repair_conversations,
    get_repaired_turns,
    report_repairs,
)
from strikemood.llm.documents import read_corpus_table
from strikemood.llm.trellis import Trellis
from strikemood.llm.turn_edits import END, FINISHED, START, EditCosts
from tests.llm.corpus import to_multiset, with_clashing_columns
from tests.llm.dialogues import (
    SCHEMA,
    find_min_cost_repair,
    make_malformed_turns,
    expected_reports,
    group_sorted_turns,
)

CHEAP_INSERTS = EditCosts(rerole=2, delete=3, insert=1, truncated=1)


def get_cost_and_edits(symbols, costs=EditCosts()):
    cost, edits = turn_edits.find_min_cost_edits(symbols + END, START, FINISHED, costs)
    return cost, "".join(edit for edit, _ in edits)


def expected_turns(rows):
    repairs = (
        (conv_id, find_min_cost_repair(turns)[2])
        for conv_id, turns in group_sorted_turns(rows)
    )
    return [
        (conv_id, turn_index, *turn)
        for conv_id, turns in repairs
        for turn_index, turn in enumerate(turns)
    ]


def test_min_cost_edits_match_known_examples():
    assert get_cost_and_edits("") == (0, "")
    assert get_cost_and_edits("suaua") == (0, "KKKKK")
    assert get_cost_and_edits("uu") == (1, "KR")
    assert get_cost_and_edits("uau") == (2, "KKD")
    assert get_cost_and_edits("uuu") == (3, "DKR")
    assert get_cost_and_edits("uA") == (4, "DD")
    assert get_cost_and_edits("ua" * 3 + "a" + "ua" * 3, CHEAP_INSERTS) == (
        1,
        "KKKKKKIKKKKKKK",
    )


@pytest.mark.parametrize("costs", [EditCosts(), CHEAP_INSERTS, EditCosts(1, 1, 1, 0)])
def test_short_conversations_get_lexicographically_smallest_min_cost_repair(costs):
    faults = {"x": "blank", "U": "truncated"}
    for symbols in (
        sequence for length in range(5) for sequence in product("suaoUx", repeat=length)
    ):
        turns = [(0, symbol.lower(), "", faults.get(symbol)) for symbol in symbols]
        assert (
            get_cost_and_edits("".join(symbols), costs)
            == find_min_cost_repair(turns, costs)[:2]
        ), symbols


def test_trellis_emits_edits_incrementally_for_long_conversation():
    rng, trellis, n_emitted, max_pending = (
        random.Random(1),
        Trellis(START, EditCosts().slack),
        0,
        0,
    )
    for n_read in range(1, 20_001):
        symbol = "au"[n_read % 2] if rng.random() < 0.9 else rng.choice("suaUx")
        n_emitted += len(
            trellis.advance(turn_edits._build_transitions(symbol, EditCosts()))
        )
        max_pending = max(max_pending, n_read - n_emitted)
    assert max_pending < 100 and all(
        len(trellis.unresolved(state)) == n_read - n_emitted
        for state in trellis.costs()
    )


def test_tie_resolved_at_last_turn_selects_lexicographically_smallest_edits():
    assert get_cost_and_edits("u" * 20_000) == (10_000, "KR" * 10_000)
    assert get_cost_and_edits("u" * 20_001) == (10_002, "D" + "KR" * 10_000)


@pytest.mark.parametrize(
    ("segment_turns", "costs"),
    [(1024, EditCosts()), (4, EditCosts()), (1, CHEAP_INSERTS)],
)
def test_report_for_malformed_turns_is_independent_of_segment_size(
    spark, segment_turns, costs
):
    rows = (
        make_malformed_turns(random.Random(segment_turns), 80, 25)
        + [(100, 0, "user", "Long " * 100_000 + "text.")] * 2
    )
    turns_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA).repartition(3))
    report_df = report_repairs(repair_conversations(turns_df, costs, segment_turns))
    assert to_multiset(report_df) == to_multiset(list(expected_reports(rows, costs)))


def test_skewed_conversation_is_split_across_partitions(
    spark, large_table_plans, many_slices
):
    rows = make_malformed_turns(random.Random(5), 10, 8) + [
        (50, n, "user", f"Line {n}.") for n in range(101)
    ]
    rows += [(50, 7, "user", "Line 7.")] * 60
    repairs_df = repair_conversations(
        spark.createDataFrame(rows, SCHEMA), segment_turns=10
    )
    segments_df = repairs_df.selectExpr(
        "conv_id", "size(steps) AS n", "spark_partition_id() AS task"
    )
    hot_key_segments = segments_df.filter("conv_id = 50").collect()
    assert (
        max(row.n for row in hot_key_segments) == 10
        and len({row.task for row in hot_key_segments}) > 1
    )
    assert to_multiset(get_repaired_turns(repairs_df)) == to_multiset(
        expected_turns(rows)
    )


def test_empty_table_returns_empty_results(spark):
    repairs_df = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert (
        report_repairs(repairs_df).count()
        == get_repaired_turns(repairs_df).count()
        == 0
    )


def test_repair_query_matches_reference_on_full_table(spark, data_dir):
    rows = [
        tuple(row)
        for row in read_corpus_table(spark, data_dir, "conversations").collect()
    ]
    assert to_multiset(
        queries.repair_conversation_turns(spark, data_dir)
    ) == to_multiset(expected_turns(rows))
