"""Minimum-cost repair of conversation structure.

Column expressions detect faults and apply edits; the Viterbi search receives one symbol per turn. Turns are grouped
into segments of bounded length. A multi-segment conversation is searched in three steps to distribute it across
tasks: compute each segment's transitions from every state, run the same search over those transitions, and then
expand each segment's chosen transition into edits. The result equals a single search over the whole conversation.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    expr,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unhex,
    upper,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from strikemood.llm import turn_edits
from strikemood.llm.trellis import Transition, Trellis
from strikemood.llm.turn_edits import FINISHED, START, EditCosts
from strikemood.operators.ordering import with_position
from strikemood.operators.sizing import join_lookup
from strikemood.session import Materializer, materialize, scratch_tables

SEGMENT_TURNS = 1024
FAULTS = ("blank", "duplicate", "truncated")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_WHITE_SPACE = " \t\n\v\f\r"
_TURN_ORDER = ("turn", "role", "text")
# Maximum number of rows per Arrow batch returned from Python.
_BATCH_ROWS = 1024


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Return the minimum-cost repair of each conversation in ``conv_id, turn, role, text``, one row per segment.

    Each row has ``conv_id, segment_no, n_segments, cost`` and ``steps``, an array of ``edit, turn, fault, old_role,
    role, text``. Edit codes are K (keep), R (reassign role), D (delete) and I (insert an empty turn); cost ties go to
    the lexicographically smallest sequence of codes. A turn's fault is the first match among ``blank``,
    ``duplicate`` (same role and text as an earlier turn) and ``truncated`` (does not end in ``.``, ``!`` or ``?``).
    Blank and duplicate turns are always deleted.

    Turns are ordered by number (nulls first), then by role and text. A null role or text becomes a single space, and
    rows with a null ``conv_id`` form one conversation. Repeated rows count as duplicates. Texts and conversations
    are never truncated, extra columns are ignored, and empty input returns an empty result.
    """
    if segment_turns < 1:
        raise ValueError(f"a segment needs at least one turn, not {segment_turns}")
    filled_cols = (coalesce(name, lit(" ")).alias(name) for name in ("role", "text"))
    # Wrap the id in a struct, which is never null, to make the join key null-safe.
    rows = turns.select(
        struct("conv_id").alias("key"),
        col("turn").cast("long").alias("turn"),
        *filled_cols,
    )
    long_keys = materialize(
        rows.groupBy("key").count().filter(col("count") > segment_turns).select("key")
    )
    if long_keys.isEmpty():
        return _plan_segment_edits(_segment_short_conversations(rows), costs)
    with scratch_tables(turns.sparkSession) as store:
        segments = store(
            _segment_long_conversations(
                join_lookup(rows, long_keys, ["key"], "left_semi"), segment_turns, store
            )
        )
        long_segments = materialize(
            segments.join(_find_boundary_states(segments, costs), ["key", "segment_no"])
        )
    return _plan_segment_edits(
        _segment_short_conversations(
            join_lookup(rows, long_keys, ["key"], "left_anti")
        ).unionByName(long_segments),
        costs,
    )


def get_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return the repaired conversations as ``conv_id, turn, role, text``, with turns renumbered from 0."""
    steps = repairs.select(
        struct("conv_id").alias("key"),
        "segment_no",
        posexplode("steps").alias("place", "step"),
    )
    retained_turns = steps.filter(col("step.edit") != "D").select(
        "key", "segment_no", "place", "step.role", "step.text"
    )
    numbered = with_position(retained_turns, ["key"], ["segment_no", "place"])
    return numbered.select(
        "key.conv_id", (col("position") - 1).alias("turn"), "role", "text"
    )


def report_repairs(repairs: DataFrame) -> DataFrame:
    """Return ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, digest`` for each conversation.

    ``gaps`` counts missing turn numbers and ``illegal`` counts invalid role transitions between adjacent turns, both
    before the repair. ``audit`` concatenates the edit codes. ``digest`` is the SHA-256 of the repaired turns as
    ``role:text`` lines. Partial SHA-256 hashes cannot be merged, so segments are streamed through the hash in order.
    """
    original_steps = F.filter("steps", lambda step: step["edit"] != "I")
    retained_steps = F.filter("steps", lambda step: step["edit"] != "D")
    lines = array_join(
        transform(
            retained_steps, lambda step: concat(step["role"], lit(":"), step["text"])
        ),
        "\n",
    )
    initials = col("initials")
    turn_numbers = col("numbers")
    role_pairs = zip_with(
        initials, F.slice(initials, 2, size(initials)), lambda x, y: concat(x, y)
    )
    is_single_segment = col("n_segments") == 1
    segments = repairs.withColumn("given", original_steps).withColumns(
        {
            "initials": transform("given.old_role", lambda role: left(role, lit(1))),
            "numbers": array_distinct(array_compact("given.turn")),
        }
    )
    summaries = segments.select(
        "conv_id",
        "segment_no",
        get(turn_numbers, 0).alias("first_turn"),
        try_element_at(turn_numbers, lit(-1)).alias("last_turn"),
        get(initials, 0).alias("first_initial"),
        element_at(initials, -1).alias("last_initial"),
        zeroifnull(
            array_max(turn_numbers) - array_min(turn_numbers) - size(turn_numbers) + 1
        ).alias("gaps"),
        *(
            _count_occurrences(col("given.fault"), fault).alias(fault)
            for fault in FAULTS
        ),
        size(F.filter(role_pairs, lambda pair: ~pair.isin(*VALID_ROLE_TRANSITIONS)))
        .cast("long")
        .alias("illegal"),
        "cost",
        array_join("steps.edit", "").alias("audit"),
        when(is_single_segment, unhex(sha2(lines, 256))).alias("digest"),
        when(~is_single_segment, lines.cast("binary")).alias("lines"),
    )
    schema = summaries.select(
        "conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "digest"
    ).schema
    return _stream_conversations(summaries, "conv_id", _merge_segment_summaries, schema)


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target)).cast("long")


def _merge_segment_summaries(segments: Iterable[dict]) -> Iterator[dict]:
    """Merge a conversation's ordered segment summaries into one report row."""
    totals = dict.fromkeys(("gaps", *FAULTS, "illegal", "cost"), 0)
    audits = []
    hasher = hashlib.sha256()
    separator = b""
    last_turn = None
    last_initial = None
    for segment in segments:
        for name in totals:
            totals[name] += segment[name]
        if last_turn is not None:
            totals["gaps"] += max(segment["first_turn"] - last_turn - 1, 0)
        if last_initial is not None:
            totals["illegal"] += (
                last_initial + segment["first_initial"] not in VALID_ROLE_TRANSITIONS
            )
        if segment["lines"]:
            hasher.update(separator + segment["lines"])
            separator = b"\n"
        audits.append(segment["audit"])
        last_turn = segment["last_turn"]
        last_initial = segment["last_initial"]
    yield {
        **segment,
        **totals,
        "audit": "".join(audits),
        "digest": segment["digest"] or hasher.digest(),
    }


def _collect_turns(is_duplicate: Column) -> Column:
    """Aggregate a segment's turns into a sorted array, tagging each with its fault."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    return sort_array(
        collect_list(
            struct(*_TURN_ORDER, is_duplicate.alias("is_repeat"), fault.alias("fault"))
        )
    )


def _segment_short_conversations(rows: DataFrame) -> DataFrame:
    """Build one segment per short conversation, using a single shuffle for both grouping and duplicate detection."""
    occurrence = row_number().over(
        Window.partitionBy("key", "role", "text").orderBy("turn")
    )
    numbered = rows.repartition("key").withColumn("sighting", occurrence)
    segment_metadata = {
        "segment_no": 0,
        "n_segments": 1,
        "entry": START,
        "exit": FINISHED,
    }
    segments = numbered.groupBy("key").agg(
        _collect_turns(col("sighting") > 1).alias("turns")
    )
    return segments.withColumns(
        {name: lit(value).cast("long") for name, value in segment_metadata.items()}
    )


def _segment_long_conversations(
    rows: DataFrame, segment_turns: int, store: Materializer
) -> DataFrame:
    """Split long conversations into segments, numbering turns in slices and detecting duplicates by aggregation."""
    content_hash = unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256))
    # A unique row id lets even identical rows be distributed across slices.
    rows_with_id = store(rows.withColumn("row_no", monotonically_increasing_id()))
    numbered = with_position(
        rows_with_id, ["key"], [*_TURN_ORDER, "row_no"]
    ).withColumn("content", content_hash)
    occurrences = numbered.groupBy("key", "content").agg(
        F.min("position").alias("first"), count("*").alias("count")
    )
    duplicates = store(occurrences.filter(col("count") > 1))
    joined = join_lookup(
        numbered, duplicates, ["key", "content"], "left", salt_by=["position"]
    )
    return joined.groupBy(
        "key",
        expr(f"(position - 1) DIV {segment_turns} AS segment_no"),
        expr(f"(position_total - 1) DIV {segment_turns} + 1 AS n_segments"),
    ).agg(
        _collect_turns(col("position") > coalesce("first", "position")).alias("turns")
    )


def _encode_turn_symbols() -> Column:
    def encode_turn(turn: Column) -> Column:
        initial = left(turn["role"], lit(1))
        role_code = when(initial.isin(*turn_edits.INITIALS), initial).otherwise(
            turn_edits.OTHER
        )
        symbol = when(turn["fault"].isNull(), role_code).when(
            turn["fault"] == "truncated", upper(role_code)
        )
        return symbol.otherwise(turn_edits.UNUSABLE)

    end_marker = when(
        col("segment_no") == col("n_segments") - 1, turn_edits.END
    ).otherwise("")
    return concat(array_join(transform("turns", encode_turn), ""), end_marker)


def _find_boundary_states(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Return ``key, segment_no, entry, exit``: each segment's entry and exit states in the optimal repair."""
    transitions_type = DataType.fromDDL(
        "array<struct<entry long, exit long, cost long>>"
    )
    arrow_type = to_arrow_type(transitions_type)

    @arrow_udf(transitions_type)
    def list_transitions(symbols: pa.Array) -> pa.Array:
        return pa.array(
            [
                turn_edits.find_segment_transitions(seq, costs)
                for seq in symbols.to_pylist()
            ],
            arrow_type,
        )

    def find_best_path(rows: Iterable[dict]) -> Iterator[dict]:
        trellis = Trellis(START, costs.slack)
        for row in rows:
            transitions_by_state = defaultdict(list)
            for edge in row.pop("ways"):
                transitions_by_state[edge["entry"]].append(
                    Transition(edge["exit"], edge["cost"], row | edge)
                )
            # Only one survivor path remains after the last segment, so no final flush is needed.
            yield from trellis.advance(transitions_by_state)

    transitions = segments.select(
        "key", "segment_no", list_transitions(_encode_turn_symbols()).alias("ways")
    )
    schema = transitions.selectExpr(
        "key", "segment_no", "ways[0].entry AS entry", "ways[0].exit AS exit"
    ).schema
    return _stream_conversations(transitions, "key", find_best_path, schema)


def _plan_segment_edits(segments: DataFrame, costs: EditCosts) -> DataFrame:
    plan_type = DataType.fromDDL(
        "cost long, edits array<struct<edit string, role string, place int>>"
    )
    arrow_type = to_arrow_type(plan_type)

    def plan_segment(
        symbols: str, entry_state: int, exit_state: int
    ) -> tuple[int, list[tuple]]:
        cost, edits = turn_edits.find_min_cost_edits(
            symbols, entry_state, exit_state, costs
        )
        turn_indices = iter(range(len(symbols)))
        return cost, [
            (edit, role, None if edit == "I" else next(turn_indices))
            for edit, role in edits
        ]

    @arrow_udf(plan_type)
    def plan_batch(
        symbols: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        # Cache plans because many conversations in a batch have the same symbol sequence.
        return pa.array(
            list(
                map(
                    cache(plan_segment),
                    symbols.to_pylist(),
                    entry_states.to_pylist(),
                    exit_states.to_pylist(),
                )
            ),
            arrow_type,
        )

    def build_step(edit: Column) -> Column:
        turn = get("turns", edit["place"])
        return struct(
            edit["edit"].alias("edit"),
            turn["turn"].alias("turn"),
            turn["fault"].alias("fault"),
            turn["role"].alias("old_role"),
            coalesce(edit["role"], turn["role"]).alias("role"),
            coalesce(turn["text"], lit("")).alias("text"),
        )

    planned = segments.withColumn(
        "plan", plan_batch(_encode_turn_symbols(), "entry", "exit")
    )
    steps = transform("plan.edits", build_step).alias("steps")
    return planned.select("key.conv_id", "segment_no", "n_segments", "plan.cost", steps)


def _stream_conversations(
    segments: DataFrame,
    key: str,
    func: Callable[[Iterable[dict]], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Stream each conversation's segments through ``func`` in order, buffering at most one batch at a time."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            result
            for _, group in groupby(rows, itemgetter(key))
            for result in func(group)
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        segments.repartition(key)
        .sortWithinPartitions(key, "segment_no")
        .mapInArrow(process_partition, schema)
    )
