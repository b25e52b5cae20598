"""Corpus-level token alignment statistics for mapping one tokenizer's ids to another's.

A link is a pair of A and B tokens whose byte ranges overlap. These functions take the output of ``align_tokens``.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    monotonically_increasing_id,
    shiftleft,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strikemood.llm.alignment import SMALL_BATCH_CONF
from strikemood.llm.arrays import Ragged, from_arrow, sizes_to_offsets, text_bytes
from strikemood.llm.fragments import TokenGroups
from strikemood.llm.tokenizer_pair import TokenizerPair, encoder
from strikemood.operators.sizing import join_lookup
from strikemood.session import default_settings, materialize, scratch_tables

# Maximum number of id pair counts to broadcast, at 17 bytes each. Larger tables fall back to a join.
BROADCAST_PAIRS = 4_000_000
# Approximate number of A tokens per batch. A single text that exceeds this is processed whole.
_BATCH_TOKENS = 2**18
_SUMMARY_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, digest binary"
)


def count_links(aligned: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return ``a_id, b_id, n_links, is_best`` for every linked id pair in the corpus.

    ``is_best`` flags the most frequently linked A id for each B id, including ties. Duplicate rows are counted
    separately. Links are pre-aggregated map-side, so a frequent pair is shuffled only once per task.
    """

    def count_pairs(batch: pa.RecordBatch) -> dict:
        pairs, counts = pc.value_counts(
            _extract_links(batch, tokenizers).values
        ).flatten()
        return {"pair": pairs, "n_links": counts}

    by_pair = _map_bounded_batches(
        aligned.select("a_ids", "b_ids"), count_pairs, "pair long, n_links long"
    ).groupBy("pair")
    pair_counts_df = by_pair.agg(F.sum("n_links").alias("n_links")).selectExpr(
        "int(pair >> 32) AS a_id", f"int(pair & {2**32 - 1}) AS b_id", "n_links"
    )
    # Each window partition has at most one row per A id.
    is_best = col("n_links") == F.max("n_links").over(Window.partitionBy("b_id"))
    with default_settings(aligned.sparkSession, SMALL_BATCH_CONF):
        return materialize(pair_counts_df.withColumn("is_best", is_best))


def summarise_alignments(
    aligned: DataFrame, counts: DataFrame, tokenizers: TokenizerPair
) -> DataFrame:
    """Return ``doc_id, n_a, n_b, n_groups, n_links, digest, n_best, count_sum`` for every row.

    ``n_best`` is the number of the row's links flagged ``is_best`` in ``counts``, and ``count_sum`` sums the pair
    counts of all the row's links. Pairs missing from ``counts`` contribute zero. ``digest`` is the SHA-256 of the
    groups serialized as ``a1,a2|b1;a3|b2,b3``. Rows without tokens get zero counts and a null digest.
    """
    pair_key = shiftleft(col("a_id").cast("long"), 32) + col("b_id")
    counts = counts.select(
        pair_key.alias("pair"), col("n_links").alias("count"), "is_best"
    )
    score_fn = _score_by_lookup if counts.count() <= BROADCAST_PAIRS else _score_by_join
    with default_settings(aligned.sparkSession, SMALL_BATCH_CONF):
        return score_fn(
            aligned.select("doc_id", *TokenGroups._fields), counts, tokenizers
        )


def _score_by_lookup(
    aligned: DataFrame, counts: DataFrame, tokenizers: TokenizerPair
) -> DataFrame:
    pairs, totals, is_best = (column.to_numpy() for column in counts.toArrow().columns)
    # Missing pairs get index -1, which selects the appended zero.
    lookup = pd.Index(pairs), np.append(is_best, False), np.append(totals, 0)
    broadcast_lookup = aligned.sparkSession.sparkContext.broadcast(lookup)

    def score_batch(batch: pa.RecordBatch) -> dict:
        (pair_index, *metrics), links = broadcast_lookup.value, _extract_links(
            batch, tokenizers
        )
        indices = pair_index.get_indexer(links.values)
        n_best, count_sum = (
            np.diff(sizes_to_offsets(values[indices])[links.offsets])
            for values in metrics
        )
        return {
            **_summarise_batch(batch, links, tokenizers),
            "n_best": n_best,
            "count_sum": count_sum,
        }

    return materialize(
        _map_bounded_batches(
            aligned, score_batch, f"{_SUMMARY_SCHEMA}, n_best long, count_sum long"
        )
    )


def _score_by_join(
    aligned: DataFrame, counts: DataFrame, tokenizers: TokenizerPair
) -> DataFrame:
    def count_pairs(batch: pa.RecordBatch) -> dict:
        links = _extract_links(batch, tokenizers)
        pairs, frequencies = zip(
            *(
                np.unique(links.row(row), return_counts=True)
                for row in range(batch.num_rows)
            )
        )
        return {
            **_summarise_batch(batch, links, tokenizers),
            "pair": list(pairs),
            "repeats": list(frequencies),
        }

    summary_df = _map_bounded_batches(
        aligned,
        count_pairs,
        f"{_SUMMARY_SCHEMA}, pair array<long>, repeats array<long>",
    )
    with scratch_tables(aligned.sparkSession) as store:
        summary_df = store(
            summary_df.withColumn("row_no", monotonically_increasing_id())
        )
        exploded_df = summary_df.select("row_no", inline(arrays_zip("pair", "repeats")))
        scores = join_lookup(exploded_df, counts, ["pair"]).groupBy("row_no")
        scores = scores.agg(
            F.sum(col("repeats") * col("is_best").cast("long")).alias("n_best"),
            F.sum(col("repeats") * col("count")).alias("count_sum"),
        )
        joined_df = summary_df.drop("pair", "repeats").join(scores, "row_no", "left")
        return materialize(joined_df.fillna(0, ["n_best", "count_sum"]).drop("row_no"))


def _map_bounded_batches(
    aligned: DataFrame, batch_fn: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                sizes_to_offsets(pc.list_value_length(batch["a_ids"]).to_numpy())[:-1]
                // _BATCH_TOKENS
            )
            for start, stop in pairwise(
                [
                    *np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(),
                    batch.num_rows,
                ]
            ):
                yield pa.RecordBatch.from_pydict(
                    batch_fn(batch[start:stop]), schema=arrow_schema
                )

    return aligned.mapInArrow(process_partition, schema)


def _extract_links(batch: pa.RecordBatch, tokenizers: TokenizerPair) -> Ragged:
    """Return each row's links, packed as ``a_id << 32 | b_id``. A link ends at every A or B token boundary."""
    a_ids = from_arrow(batch["a_ids"])
    b_ids = from_arrow(batch["b_ids"])
    enc = encoder(tokenizers)
    a_bounds = sizes_to_offsets(enc.a_lengths[a_ids.values])
    b_bounds = sizes_to_offsets(enc.b_lengths[b_ids.values])
    is_end = np.zeros(a_bounds[-1] + 1, np.bool_)
    is_end[a_bounds[1:]] = is_end[b_bounds[1:]] = True
    link_offsets = is_end.cumsum()
    high_bits = np.repeat(
        a_ids.values.astype(np.int64) << 32, np.diff(link_offsets[a_bounds])
    )
    low_bits = np.repeat(b_ids.values, np.diff(link_offsets[b_bounds]))
    return Ragged(high_bits | low_bits, link_offsets[a_bounds[a_ids.offsets]])


def _summarise_batch(
    batch: pa.RecordBatch, links: Ragged, tokenizers: TokenizerPair
) -> dict:
    a_ids, b_ids, a_sizes, b_sizes = (
        from_arrow(batch[name]) for name in TokenGroups._fields
    )
    # Runs of A and B ids alternate. Ids are comma-separated, and each run ends with "|" (A) or ";" (B).
    run_lengths = np.column_stack((a_sizes.values, b_sizes.values)).ravel()
    is_b_run = np.arange(len(run_lengths)) % 2 == 1
    is_b_token = np.repeat(is_b_run, run_lengths)
    lookup_indices = np.empty(len(is_b_token), np.int32)
    lookup_indices[~is_b_token], lookup_indices[is_b_token] = (
        3 * a_ids.values,
        3 * b_ids.values,
    )
    lookup_indices[run_lengths.cumsum() - 1] += 1 + is_b_run
    text = text_bytes(_serialize_token_ids(tokenizers).take(lookup_indices))
    bounds = pairwise(text.offsets[a_ids.offsets + b_ids.offsets].tolist())
    return {
        "doc_id": batch["doc_id"],
        "n_a": a_ids.sizes,
        "n_b": b_ids.sizes,
        "n_groups": a_sizes.sizes,
        "n_links": links.sizes,
        "digest": [
            (
                hashlib.sha256(text.values[start : end - 1]).digest()
                if end > start
                else None
            )
            for start, end in bounds
        ],
    }


@lru_cache(maxsize=1)
def _serialize_token_ids(tokenizers: TokenizerPair) -> pa.Array:
    enc = encoder(tokenizers)
    n_ids = max(len(enc.a_bytes), len(enc.b_bytes))
    return pa.array(
        [f"{token_id}{sep}".encode() for token_id in range(n_ids) for sep in ",|;"],
        pa.large_binary(),
    )
