"""Mix sources to target weights by upsampling or downsampling their documents, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from strikemood.llm.documents import text_or_empty
from strikemood.operators.ordering import with_position
from strikemood.operators.sizing import join_lookup
from strikemood.session import materialize

_SAMPLING_RESOLUTION = 2**53


def word_count() -> Column:
    """Count the words in the text, delimited by ASCII whitespace. Null text counts as 0."""
    return regexp_count(text_or_empty(), lit(r"\S+")).cast("long")


def source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum ``size``, such as a token count, per source and return ``source, source_size``.

    Null sources form their own group, and null sizes count as 0.
    """
    return materialize(
        docs.groupBy("source").agg(coalesce(F.sum(size), lit(0)).alias("source_size"))
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column, assigning ``weights`` round-robin to sources sorted by code point, nulls last."""
    ranked = with_position(
        sources.withColumn("corpus", lit(0)), ["corpus"], [asc_nulls_last("source")]
    )
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return ranked.select(
        *sources.columns,
        lit([float(weight) for weight in weights])[weight_index].alias("weight")
    )


def repetition_rates(
    sources: DataFrame, size_ratio: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Compute ``source, source_size, target, rate`` from one ``source, source_size, weight`` row per source.

    A budget of ``size_ratio`` times the total size is allocated in proportion to weight. Each target is capped at
    ``max_rate`` times its source's size, and the excess is redistributed by weight until no target exceeds its cap.
    Sources with no size or weight get a target of 0.
    """
    sources = materialize(
        sources.select(
            "source", "source_size", greatest("weight", lit(0.0)).alias("weight")
        )
    )
    weight = col("weight")
    max_target = col("source_size") * float(max_rate)

    scale = 0.0
    while True:
        is_capped = max_target <= weight * scale
        remaining_budget = F.sum(
            col("source_size") * float(size_ratio)
            - when(is_capped, max_target).otherwise(0.0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale

    target = least(max_target, weight * scale)
    rate = least(
        coalesce(try_divide(target, "source_size"), lit(0.0)), lit(float(max_rate))
    )
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def plan_copies(docs: DataFrame, rates: DataFrame, seed: int = 42) -> DataFrame:
    """Return each row as a ``doc`` struct, with its source's ``source_size, target, rate`` and its own ``n_copies``.

    Each document gets floor(rate) copies, plus one more with probability equal to the rate's fractional part.
    Sampling uses a hash of the seed and ``doc_id``, so it is deterministic across reruns and duplicate rows. If the
    ID is null, the whole row is hashed instead. Sources missing from ``rates`` get no copies.
    """
    source_key = struct("source").alias("source_key")
    sampling_key = coalesce(col("doc_id").cast("string"), to_json(struct("*")))
    draw = (
        pmod(xxhash64(lit(seed), sampling_key), lit(_SAMPLING_RESOLUTION))
        / _SAMPLING_RESOLUTION
    )
    keyed_docs = docs.select(struct("*").alias("doc"), source_key, draw.alias("draw"))
    docs_with_rates = join_lookup(
        keyed_docs,
        rates.select(source_key, "source_size", "target", "rate"),
        ["source_key"],
        "left",
        ["draw"],
    )
    base_copies = floor("rate")
    n_copies = coalesce(
        base_copies + (col("draw") < col("rate") - base_copies).cast("long"), lit(0)
    )
    return docs_with_rates.select(
        "doc", "source_size", "target", "rate", n_copies.alias("n_copies")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 42) -> DataFrame:
    """Resample rows according to ``plan_copies``, keeping all columns and adding a zero-based ``copy_no``.

    An existing ``copy_no`` column is overwritten. Null, empty and long texts are sampled at their source's rate
    like any other, and empty input returns an empty result.
    """
    sampled = plan_copies(docs, rates, seed).filter(col("n_copies") > 0)
    copies = sampled.select(
        "doc", explode(sequence(lit(0), col("n_copies") - 1)).alias("copy_no")
    )
    return copies.select(
        col("doc").withField("copy_no", col("copy_no")).alias("doc")
    ).select("doc.*")
