"""Cross-tokenizer alignment: group the tokens of tokenizers A and B that cover the same bytes.

Texts are split into byte ranges, each producing one fragment. Single-range texts are aligned map-side.
The ranges of longer texts are repartitioned across all tasks, and their fragments are merged by tree reduction.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    when,
)

from strikemood.llm.arrays import Ragged, map_texts, sizes_to_offsets, text_bytes
from strikemood.llm.documents import text_or_empty
from strikemood.llm.fragments import (
    INVALID_FRAGMENT,
    Fragment,
    TokenGroups,
    build_fragment,
)
from strikemood.llm.tokenizer_pair import TokenizerPair, encoder, find_split_points
from strikemood.operators.sizing import get_shuffle_partitions
from strikemood.session import (
    Materializer,
    default_settings,
    materialize,
    scratch_tables,
)

RANGE_BYTES = 32 * 2**10
# Number of adjacent fragments merged in each tree reduction step.
FAN_IN = 16
# Larger than the default, because each distinct word in a batch is encoded only once.
_BATCH_BYTES = 3 * 2**20
# Each row holds thousands of ids, so Spark's default batch sizes would use hundreds of megabytes.
SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
}

_GROUPS_SCHEMA = ", ".join(f"{name} array<int>" for name in TokenGroups._fields)
_FRAGMENT_PARTS = ("prefix", "closed", "suffix")
_POSITION_SCHEMA = "row_no long, doc_id long, part_no long, n_parts long"
_FRAGMENT_SCHEMA = f"{', '.join(f'{part} struct<{_GROUPS_SCHEMA}>' for part in _FRAGMENT_PARTS)}, has_cut boolean, is_spoilt boolean"


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    range_bytes: int = RANGE_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each row's token ids and alignment group sizes as ``doc_id, a_ids, b_ids, a_sizes, b_sizes``.

    Both sequences encode the text with a leading space and no special tokens; special-token strings are treated
    as plain text. Groups end at shared token boundaries. The result is independent of ``range_bytes`` and ``fan_in``.

    A text produces no tokens if it is null, empty, or does not round-trip byte for byte through both tokenizers.
    Texts are never truncated. Null ids and duplicate rows pass through, other columns are ignored,
    and empty input produces empty output.
    """
    if range_bytes < 1 or fan_in < 2:
        raise ValueError(
            "a range needs at least one byte, and a step of the tree at least two fragments"
        )

    def align_batch(batch: pa.RecordBatch) -> dict:
        stops = text_bytes(batch["text"]).sizes
        fragments = _build_fragments(
            batch["text"], np.zeros_like(stops), stops, tokenizers
        )
        return {
            "doc_id": batch["doc_id"],
            **_group_columns([fragment.whole() for fragment in fragments]),
        }

    prefixed_text = when(text_or_empty() != "", concat(lit(" "), "text")).otherwise("")
    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), prefixed_text.alias("text")
    )
    is_long = octet_length("text") > range_bytes
    with default_settings(docs.sparkSession, SMALL_BATCH_CONF), scratch_tables(
        docs.sparkSession
    ) as checkpoint:
        ranges_df = checkpoint(
            _split_into_ranges(texts_df.filter(is_long), range_bytes)
        )
        aligned_df = map_texts(
            texts_df.filter(~is_long),
            align_batch,
            f"doc_id long, {_GROUPS_SCHEMA}",
            batch_bytes=_BATCH_BYTES,
        )
        return materialize(
            aligned_df
            if ranges_df.isEmpty()
            else aligned_df.union(
                _merge_fragments(ranges_df, tokenizers, fan_in, checkpoint)
            )
        )


def _split_into_ranges(texts_df: DataFrame, range_bytes: int) -> DataFrame:
    """Return one row per range, with byte offsets ``start`` and ``stop`` into a ``text`` extended to split points."""

    def split_batch(batch: pa.RecordBatch) -> dict:
        ranges = [
            list(_iter_text_ranges(text.encode(), range_bytes))
            for text in batch["text"].to_pylist()
        ]
        return {"doc_id": batch["doc_id"], "ranges": ranges}

    ranges_df = map_texts(
        texts_df,
        split_batch,
        "doc_id long, ranges array<struct<text string, start long, stop long>>",
    )
    # The task that assigns a row's id also writes all its ranges, so a retry cannot mix up two texts.
    indexed_df = ranges_df.withColumns(
        {
            "row_no": monotonically_increasing_id(),
            "n_parts": size("ranges").cast("long"),
        }
    )
    exploded_df = indexed_df.select(
        "row_no", "doc_id", "n_parts", posexplode("ranges").alias("part_no", "range")
    )
    return exploded_df.select(
        "row_no",
        "doc_id",
        col("part_no").cast("long").alias("part_no"),
        "n_parts",
        "range.*",
    )


def _iter_text_ranges(text: bytes, range_bytes: int) -> Iterator[tuple[str, int, int]]:
    """Yield each range's text, extended to the enclosing split points, with its start and stop offsets.

    Words must be encoded whole, so only the first range boundary in a word is kept and it is encoded at most twice.
    """
    splits = np.concatenate(
        ([0], find_split_points(np.frombuffer(text, np.uint8)), [len(text)])
    )
    bounds = np.arange(0, len(text), range_bytes)
    _, first_indices = np.unique(
        np.searchsorted(splits, bounds, side="right"), return_index=True
    )
    for start, stop in pairwise([*bounds[first_indices].tolist(), len(text)]):
        low = int(splits[np.searchsorted(splits, start, side="right") - 1])
        high = splits[np.searchsorted(splits, stop)]
        yield text[low:high].decode(), start - low, stop - low


def _build_fragments(
    texts: pa.Array, starts: np.ndarray, stops: np.ndarray, tokenizers: TokenizerPair
) -> Iterator[Fragment]:
    pair_encoder = encoder(tokenizers)
    a_ids, b_ids = pair_encoder.encode(texts)
    for row, n_bytes in enumerate(text_bytes(texts).sizes):
        fragment_args = []
        for ids, lengths in (
            (a_ids.row(row), pair_encoder.a_lengths),
            (b_ids.row(row), pair_encoder.b_lengths),
        ):
            ends = lengths[ids].cumsum()
            token_slice = slice(
                *ends.searchsorted((starts[row], stops[row]), side="right")
            )
            fragment_args += ids[token_slice], ends[token_slice]
        # A word that fails to round-trip has no tokens, so the tokens cover fewer bytes than the text.
        yield (
            build_fragment(*fragment_args)
            if ends[-1:].sum() == n_bytes
            else INVALID_FRAGMENT
        )


def _merge_fragments(
    ranges_df: DataFrame,
    tokenizers: TokenizerPair,
    fan_in: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Compute each text's token groups by tree reduction. Texts reduced to one fragment skip the remaining levels."""

    def encode_batch(batch: pa.RecordBatch) -> dict:
        fragments = _build_fragments(
            batch["text"],
            batch["start"].to_numpy(),
            batch["stop"].to_numpy(),
            tokenizers,
        )
        return {name: batch[name] for name in batch.schema.names} | _fragment_columns(
            list(fragments)
        )

    def merge_siblings(siblings: pa.Table) -> pa.Table:
        siblings = siblings.sort_by("part_no")
        (position,) = siblings.select(["row_no", "doc_id", "part_no", "n_parts"])[
            :1
        ].to_pylist()
        position |= {
            "part_no": position["part_no"] // fan_in,
            "n_parts": -(-position["n_parts"] // fan_in),
        }
        columns = {
            name: pa.array([value], pa.int64()) for name, value in position.items()
        }
        return pa.table(
            columns | _fragment_columns([sum(_read_fragments(siblings), Fragment())])
        )

    repartitioned_df = ranges_df.repartition(
        get_shuffle_partitions(ranges_df), "row_no", "part_no"
    )
    position_columns = tuple(ranges_df.drop("text").columns)
    levels = [
        checkpoint(
            map_texts(
                repartitioned_df,
                encode_batch,
                f"{_POSITION_SCHEMA}, {_FRAGMENT_SCHEMA}",
                position_columns,
                _BATCH_BYTES,
            )
        )
    ]
    while not (pending_df := levels[-1].filter(col("n_parts") > 1)).isEmpty():
        sibling_groups = pending_df.withColumn(
            "parent", floor(col("part_no") / fan_in)
        ).groupBy("row_no", "parent")
        levels.append(
            checkpoint(
                sibling_groups.applyInArrow(
                    merge_siblings, f"{_POSITION_SCHEMA}, {_FRAGMENT_SCHEMA}"
                )
            )
        )
    merged_columns = (
        concat(*(col(part)[name] for part in _FRAGMENT_PARTS)).alias(name)
        for name in TokenGroups._fields
    )
    return (
        reduce(DataFrame.union, levels)
        .filter(col("n_parts") == 1)
        .select("doc_id", *merged_columns)
    )


def _group_columns(rows: Sequence[TokenGroups]) -> dict[str, pa.Array]:
    return {
        name: Ragged(
            np.concatenate(arrays),
            sizes_to_offsets(np.array([len(array) for array in arrays])),
        ).to_arrow()
        for name, arrays in zip(TokenGroups._fields, zip(*rows))
    }


def _fragment_columns(fragments: Sequence[Fragment]) -> dict[str, pa.Array]:
    columns = {}
    for part in _FRAGMENT_PARTS:
        fields = _group_columns([getattr(fragment, part) for fragment in fragments])
        columns[part] = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return columns | {
        flag: pa.array([getattr(fragment, flag) for fragment in fragments])
        for flag in ("has_cut", "is_spoilt")
    }


def _read_fragments(table: pa.Table) -> Iterator[Fragment]:
    for row in range(table.num_rows):
        parts = (
            TokenGroups(
                *(
                    table[part][row][name].values.to_numpy()
                    for name in TokenGroups._fields
                )
            )
            for part in _FRAGMENT_PARTS
        )
        yield Fragment(
            *parts, table["has_cut"][row].as_py(), table["is_spoilt"][row].as_py()
        )
