"""Exact deduplication using three-stage aggregation, so no single task holds all of a large duplicate group."""

import hashlib
from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    dense_rank,
    desc,
    first,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from strikemood.llm.arrays import map_texts
from strikemood.session import materialize, scratch_tables

WHITE_SPACE = b" \t\n\v\f\r"
# Bytes of text per batch for map-side aggregation of duplicates before the shuffle.
LOCAL_BYTES = 32 * 2**20
_LOCAL_GROUPS_SCHEMA = "digest binary, content binary, members array<long>, n_rows long, n_points long, best_id long"


def sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def find_exact_duplicates(
    docs: DataFrame,
    ignored_chars: bytes = WHITE_SPACE,
    n_salts: int = 256,
    digest: Callable[[bytes], bytes] = sha256,
) -> DataFrame:
    """Group exact duplicates and return ``doc_id, keep_id, group_size, kept, digest`` for every row.

    Texts are duplicates if their content is equal after removing the ASCII characters in ``ignored_chars``.
    Each group keeps the row with the most code points, breaking ties by smallest id.

    Duplicates are aggregated per batch, then within each of ``n_salts`` salt buckets per digest, and finally
    across buckets. Every stage compares the full content, so hash collisions never merge different texts.

    Null, empty and blank texts form one group. Null ids sort last in ties. Repeated rows are counted
    individually, and exactly one row per group is marked ``kept``. Extra columns are ignored.
    Texts are never truncated, and empty input returns an empty result.
    """
    local_groups = map_texts(
        docs,
        lambda batch: _combine_batch(batch, ignored_chars, digest),
        _LOCAL_GROUPS_SCHEMA,
        batch_bytes=LOCAL_BYTES,
    )
    salted = _combine_groups(
        local_groups.withColumn("salt", pmod(xxhash64("members"), n_salts)),
        "digest",
        "salt",
    )
    join_keys = ["digest", "salt", "variant"]
    with scratch_tables(docs.sparkSession) as store:
        # Only the top-ranked row of each salted group needs its content in the final stage.
        salted = store(salted.withColumn("content", when(col("wins"), col("content"))))
        representatives = salted.filter("wins").withColumn("part", struct(*join_keys))
        global_groups = _combine_groups(representatives, "digest").select(
            "part.*",
            col("best_id").alias("keep_id"),
            col("n_rows").alias("group_size"),
            col("wins").alias("part_wins"),
        )
        rows = salted.join(global_groups, join_keys).select(
            "*", posexplode("members").alias("place", "doc_id")
        )
        is_kept = col("part_wins") & col("wins") & (col("place") == 0)
        return materialize(
            rows.select(
                "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
            )
        )


def _combine_batch(
    batch: pa.RecordBatch, ignored_chars: bytes, digest: Callable[[bytes], bytes]
) -> dict:
    """Return one row per distinct content in the batch, with member ids ordered by longest text, then smallest id."""
    rows = batch.append_column("n_points", pc.utf8_length(batch["text"]))
    rows = rows.sort_by([("n_points", "descending"), ("doc_id", "ascending")])
    indices_by_content = defaultdict(list)
    for i, text in enumerate(rows["text"].cast(pa.large_binary())):
        indices_by_content[text.as_py().translate(None, ignored_chars)].append(i)
    doc_ids = rows["doc_id"].to_pylist()
    best_indices = [indices[0] for indices in indices_by_content.values()]
    return {
        "digest": [digest(content) for content in indices_by_content],
        "content": list(indices_by_content),
        "members": [
            [doc_ids[i] for i in indices] for indices in indices_by_content.values()
        ],
        "n_rows": [len(indices) for indices in indices_by_content.values()],
        "n_points": rows["n_points"].take(best_indices),
        "best_id": rows["doc_id"].take(best_indices),
    }


def _combine_groups(groups: DataFrame, *keys: str) -> DataFrame:
    """Compute the total row count and best id across groups with the same keys and content.

    ``wins`` flags the top-ranked group, and ``variant`` numbers the distinct contents that share the same keys.
    """
    window = Window.partitionBy(*keys, "content").orderBy(
        desc("n_points"), asc_nulls_last("best_id")
    )
    numbered = groups.withColumn(
        "variant", dense_rank().over(Window.partitionBy(*keys).orderBy("content"))
    )
    return numbered.withColumns(
        {
            "wins": row_number().over(window) == 1,
            "best_id": first("best_id").over(window),
            "n_rows": F.sum("n_rows").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
