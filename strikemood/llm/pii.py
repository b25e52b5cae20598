"""PII detection: generators propose spans, boosted trees score them, and calibrated thresholds select them.

The fitted trees are compiled to a column expression, so detection and redaction take one JVM pass, with no shuffle.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    concat,
    create_map,
    exists,
    exp,
    explode,
    floor,
    get,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from strikemood.llm.documents import let, text_or_empty
from strikemood.llm.pii_candidates import PII_KINDS, find_candidate_spans, features
from strikemood.operators.sizing import repartition_small_input
from strikemood.session import scratch_tables

# Thresholds are searched over multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 20


class Split(NamedTuple):
    feature: int
    bound: float
    at_most: "Split | float"
    above: "Split | float"


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble whose leaf values sum to a candidate's log-odds, with a probability threshold per PII kind."""

    trees: tuple[Split | float, ...]
    thresholds: Mapping[str, float]

    def probability(self, values: Column) -> Column:
        def evaluate_tree(node: Split | float) -> Column:
            if not isinstance(node, Split):
                return lit(node)
            return when(
                values[node.feature] <= node.bound, evaluate_tree(node.at_most)
            ).otherwise(evaluate_tree(node.above))

        return 1 / (1 + exp(-sum(map(evaluate_tree, self.trees))))


def fit_span_model(
    annotated_df: DataFrame,
    n_trees: int = 12,
    max_depth: int = 5,
    false_negative_cost: float = 3.0,
) -> SpanModel:
    """Train a candidate span classifier on texts annotated with ground-truth ``spans`` (``kind, start, end``).

    A quarter of the texts is held out to tune the thresholds. Each kind gets the threshold with the lowest
    weighted error, where a false negative costs ``false_negative_cost`` times as much as a false positive.

    If there are no training candidates, as with an empty table, the model selects only spans marked ``certain``.
    """
    candidates_df = annotated_df.select(
        "text", "spans", explode(find_candidate_spans(text_or_empty())).alias("span")
    )
    span = col("span")

    def matches_candidate(true_span: Column) -> Column:
        return (
            (true_span["kind"] == span["kind"])
            & (true_span["start"] == span["start"])
            & (true_span["end"] == span["end"])
        )

    examples_df = candidates_df.select(
        "span.kind",
        array_to_vector(features(span)).alias("features"),
        coalesce(exists("spans", matches_candidate), lit(False))
        .cast("double")
        .alias("label"),
        (pmod(xxhash64("text"), lit(4)) == 0).alias("held_out"),
    )
    with scratch_tables(annotated_df.sparkSession) as store:
        examples_df = store(examples_df)
        if examples_df.filter(~col("held_out")).isEmpty():
            return SpanModel((0.0,), dict.fromkeys(PII_KINDS, 1.0))
        classifier = GBTClassifier(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.4,
            minInstancesPerNode=5,
            checkpointInterval=-1,
            seed=42,
        )
        gbt_model = classifier.fit(examples_df.filter(~col("held_out")))
        step = floor(vector_to_array("probability")[1] * _THRESHOLD_STEPS).alias("step")
        holdout_counts = (
            gbt_model.transform(examples_df.filter("held_out"))
            .groupBy("kind", "label", step)
            .count()
            .collect()
        )

    def tune_threshold(kind: str) -> float:
        def cost(min_step: int) -> tuple[float, float]:
            errors = (
                row
                for row in holdout_counts
                if row.kind == kind and (row.step >= min_step) != bool(row.label)
            )
            weighted_error = sum(
                row["count"] * (false_negative_cost if row.label else 1)
                for row in errors
            )
            return weighted_error, abs(min_step - _THRESHOLD_STEPS / 2)

        return min(range(1, _THRESHOLD_STEPS), key=cost) / _THRESHOLD_STEPS

    # MLlib's margin is half the log-odds.
    weighted_trees = zip(gbt_model.trees, gbt_model.treeWeights)
    trees = [
        _parse_tree(iter(tree.toDebugString.splitlines()[1:]), 2 * weight)
        for tree, weight in weighted_trees
    ]
    return SpanModel(tuple(trees), {kind: tune_threshold(kind) for kind in PII_KINDS})


def find_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Detect and redact PII, returning ``doc_id, spans, redacted`` for every row.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, the model's ``score``, and a ``certain``
    flag, set when its format alone identifies it. Such spans are kept regardless of score. Spans are ordered by start.
    ``redacted`` is the text with each run of overlapping spans replaced by a tag such as ``[EMAIL]``.

    A null text has no spans and stays null. Null ids and duplicate rows pass through; other columns are ignored.
    Texts are never truncated, and an empty table gives an empty result.
    """
    thresholds = create_map(
        *(lit(item) for entry in model.thresholds.items() for item in entry)
    )

    def score_span(span: Column) -> Column:
        fields = [
            span[name].alias(name) for name in ("kind", "start", "end", "certain")
        ]
        return struct(*fields, let(features(span), model.probability).alias("score"))

    def is_selected(span: Column) -> Column:
        return span["certain"] | (span["score"] >= thresholds[span["kind"]])

    selected_spans = F.filter(
        transform(find_candidate_spans(text_or_empty()), score_span), is_selected
    )
    spans_df = repartition_small_input(docs.select("doc_id", "text")).withColumn(
        "spans", _drop_nested_spans(selected_spans)
    )
    return spans_df.select(
        "doc_id", "spans", _redact_spans(col("text"), col("spans")).alias("redacted")
    )


def _parse_tree(lines: Iterator[str], weight: float) -> Split | float:
    """Parse a tree from MLlib's debug string, which lists each split condition followed by its two branches."""
    line = next(lines).strip()
    if not (split_match := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
        return weight * float(line.removeprefix("Predict: "))
    left = _parse_tree(lines, weight)
    _ = next(lines)
    right = _parse_tree(lines, weight)
    return Split(int(split_match[1]), float(split_match[2]), left, right)


def _drop_nested_spans(spans: Column) -> Column:
    """Sort spans by start, longest first, and drop those contained in the preceding span unless marked ``certain``."""

    def with_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            ~span["certain"],
            -span["score"],
            span.alias("span"),
        )

    def drop_nested(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: span["certain"]
            | (i == 0)
            | (span["end"] > get(sorted_spans, i - 1)["end"]),
        )

    return let(sort_array(transform(spans, with_sort_key))["span"], drop_nested)


def _redact_spans(text: Column, spans: Column) -> Column:
    # With starts and ends sorted separately, the text outside all spans runs exactly from each end to the next start.
    def rebuild_text(characters: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= ends[i],
                concat(slice_text(ends[i], span["start"]), tag),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(array_max(ends), size(characters)),
        )

    ends = array_prepend(sort_array(spans["end"]), 0)
    redacted = let(
        split(text, ""),
        lambda characters: let(
            ends, lambda bound_ends: rebuild_text(characters, bound_ends)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
