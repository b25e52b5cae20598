"""An exact Jaccard self-join on word shingles, as a blocked sparse product of the incidence matrix with itself.

The matrix has a row per distinct set of shingles and a column per shingle. Bounds that follow from the sizes
of the sets (Xiao, Wang, Lin and Yu, 2008) first remove rows that can have no link, and then pairs of row blocks
between which there can be none. The remaining pairs of blocks are multiplied, each in bounded memory.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from strikemood.llm import arrays
from strikemood.llm.arrays import Ragged
from strikemood.llm.components import connected_components
from strikemood.llm.documents import row_key
from strikemood.operators.sizing import join_lookup, get_shuffle_partitions
from strikemood.session import Materializer, materialize, scratch_tables

# A block of rows holds about this many rows or entries, whichever comes first.
BLOCK_ROWS = 512
BLOCK_ENTRIES = 2**18
# Columns that fill more than one cell in _DENSE_CELLS of a product are multiplied in dense panels.
_DENSE_CELLS = 256
_PANEL_COLUMNS = 2048
# The columns that screen the rows hold this many times the share of a set that a linked set may lack.
_SCREEN_MARGIN = 1.6


@dataclass(frozen=True)
class Similarity:
    """Sets of ``width``-word shingles link when their intersection is at least ``threshold`` of their union."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def links(self, overlap, size, other_size):
        """The exact test, on columns or on arrays of integers."""
        p, q = self.ratio
        return overlap * (p + q) >= (size + other_size) * p

    def can_link(self, overlap: Column, size: Column) -> Column:
        """Whether this overlap would link a set of this size with any set at all."""
        return self.links(overlap, size, overlap)

    def largest_partner(self, overlap: Column, size: Column) -> Column:
        """The size of the largest set that this overlap would link a set of this size with."""
        p, q = self.ratio
        return floor(overlap * (p + q) / p) - size


def link_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """``doc_id, n_shingles, component_id, component_size, kept, key`` for every row.

    Words are separated by ASCII white space, and A to Z are lowered. A text's set is its distinct shingles;
    fewer words than a shingle has make one. ``component_id`` is the smallest id that links reach, its own included.
    ``kept`` marks that document, and ``key`` is the ``row_key`` by which to find its row again.

    A null or blank text has an empty set and no links, and a row with a null id has none either; both are
    kept. Repeated rows get equal results, and all count in ``component_size``. Other columns are ignored.
    A text of any length is read whole, and an empty table gives an empty result.
    """
    with scratch_tables(docs.sparkSession) as store:
        rows = store(_summarise_shingle_sets(docs, similarity))
        linkable = (col("size") > 0) & col("key.doc_id").isNotNull()
        copies = (
            rows.filter(linkable)
            .groupBy("digest", "size")
            .agg(F.min("key").alias("key"), count("*").alias("n"))
        )
        sets = store(copies.withColumn("set_id", monotonically_increasing_id()))

        matrix = store(
            _build_incidence_matrix(
                docs, store(_prefilter_sets(rows, sets, similarity)), similarity, store
            )
        )
        components = connected_components(
            _find_similarity_edges(matrix, similarity, store)
        ).withColumnRenamed("node", "set_id")

        labelled = sets.join(components, "set_id", "left").withColumn(
            "component", coalesce("component", "set_id")
        )
        labelled = store(labelled.select("digest", "component", "key", "n"))
        firsts = store(
            labelled.groupBy("component").agg(
                F.min("key").alias("first"), F.sum("n").alias("n_rows")
            )
        )
        outcomes = store(
            join_lookup(
                labelled.select("digest", "component"), firsts, ["component"]
            ).drop("component")
        )
        members = rows.select(
            "key",
            "size",
            when(linkable, col("digest")).otherwise(lit(b"")).alias("digest"),
        )
        first = coalesce("first", "key")
        return materialize(
            join_lookup(members, outcomes, ["digest"], "left").select(
                "key.doc_id",
                col("size").alias("n_shingles"),
                first["doc_id"].alias("component_id"),
                coalesce("n_rows", lit(1)).alias("component_size"),
                (first == col("key")).alias("kept"),
                "key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """The rows that ``link_near_duplicates`` keeps, with all their columns, and one of any that is repeated."""
    linked = link_near_duplicates(docs, similarity).filter(col("component_size") > 1)
    outcomes = materialize(linked.groupBy("key", "kept").count())
    rows = docs.select(struct("*").alias("doc"), row_key().alias("key"))
    marked = join_lookup(rows, outcomes, ["key"], "left", salt_by=None)
    single = marked.filter(col("kept").isNull() | (col("kept") & (col("count") == 1)))
    if not outcomes.filter(col("count") > 1).isEmpty():
        single = single.union(
            marked.filter(col("kept") & (col("count") > 1)).dropDuplicates(["key"])
        )
    return single.select("doc.*")


def _build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    words = arrays.word_hashes(pc.ascii_lower(texts), arrays.NON_SPACE_MASK)
    return arrays.unique_per_row(arrays.shingle_hashes(words, width))


def _summarise_shingle_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """``key, size, digest`` of every row's set, and ``screen``, its shingles in the screening columns."""
    last_column = (
        int(min(_SCREEN_MARGIN * (1 - similarity.threshold), 1) * 2**64) - 2**63
    )

    def summarise(batch: pa.RecordBatch) -> dict:
        sets = _build_shingle_sets(batch["text"], similarity.width)
        return {
            "key": batch["key"],
            "size": sets.sizes,
            "digest": [
                xxhash.xxh3_128_digest(sets.row(index))
                for index in range(batch.num_rows)
            ],
            "screen": sets.where(sets.values < last_column).to_arrow(),
        }

    schema = "key struct<doc_id: long, text_hash: long>, size long, digest binary, screen array<long>"
    return arrays.map_texts(docs, summarise, schema, (row_key().alias("key"),))


def _prefilter_sets(
    rows: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """``set_id, key`` of the sets that remain once those with too many shingles of their own are ruled out."""
    entries = (
        rows.select("key", "screen")
        .join(sets, "key")
        .select("set_id", explode("screen").alias("shingle"))
    )
    columns = entries.groupBy("shingle").agg(
        F.min("set_id").alias("set_id"), count("*").alias("n_sets")
    )
    own = (
        columns.filter(col("n_sets") == 1)
        .groupBy("set_id")
        .agg(count("*").alias("n_own"))
    )
    bounded = sets.join(own, "set_id", "left").withColumn(
        "overlap", col("size") - coalesce("n_own", lit(0))
    )
    return bounded.filter(similarity.can_link(col("overlap"), col("size"))).select(
        "set_id", "key"
    )


def _build_incidence_matrix(
    docs: DataFrame, sets: DataFrame, similarity: Similarity, store: Materializer
) -> DataFrame:
    """The rows ``set_id, size, columns, rank`` of the matrix, without the columns that only one set has.

    Columns are listed rarest first. The lowest ``rank`` among near copies is that of the most typical one.
    """

    def shingle(batch: pa.RecordBatch) -> dict:
        shingles = _build_shingle_sets(batch["text"], similarity.width)
        return {
            "set_id": batch["set_id"],
            "size": shingles.sizes,
            "shingles": shingles.to_arrow(),
        }

    texts = join_lookup(
        docs.select(row_key().alias("key"), "text"), sets, ["key"], salt_by=None
    )
    texts = texts.dropDuplicates(["set_id"])
    whole = store(
        arrays.map_texts(
            texts, shingle, "set_id long, size long, shingles array<long>", ("set_id",)
        )
    )
    entries = whole.select("set_id", "size", explode("shingles").alias("shingle"))
    shared = store(
        entries.groupBy("shingle")
        .agg(count("*").alias("n_sets"))
        .filter(col("n_sets") > 1)
    )
    rows = (
        join_lookup(entries, shared, ["shingle"])
        .repartition("set_id")
        .groupBy("set_id", "size")
        .agg(
            sort_array(collect_list(struct("n_sets", "shingle")))["shingle"].alias(
                "columns"
            ),
            struct((col("size") / F.sum("n_sets")).alias("rarity"), "set_id").alias(
                "rank"
            ),
        )
    )
    return rows.filter(similarity.can_link(F.size("columns").cast("long"), col("size")))


def _find_similarity_edges(
    matrix: DataFrame, similarity: Similarity, store: Materializer
) -> DataFrame:
    """Edges ``left, right`` between sets that connect exactly what all links would.

    Rows are grouped under an anchor, the most typical set that they share a leading column with. Those
    that link with their anchor are settled: they are connected already and aren't multiplied with each other.
    """
    leading = store(_get_prefix_entries(matrix, similarity, store))
    anchors = store(
        leading.groupBy("set_id").agg(F.min("leader")["set_id"].alias("anchor"))
    )
    anchor_rows = matrix.select("set_id", "size", "columns").toDF(
        "anchor", "anchor_size", "anchor_columns"
    )
    anchored = join_lookup(
        matrix.drop("rank").join(anchors, "set_id"),
        anchor_rows,
        ["anchor"],
        salt_by=["set_id"],
    )
    overlap = F.size(array_intersect("columns", "anchor_columns")).cast("long")
    settled = similarity.links(overlap, col("size"), col("anchor_size")).alias(
        "settled"
    )
    rows = store(
        anchored.select(
            "set_id", "size", "columns", struct("anchor", settled).alias("group")
        )
    )

    needed = greatest(count("*") / BLOCK_ROWS, F.sum("size") / BLOCK_ENTRIES)
    groups = store(rows.groupBy("group").agg(ceil(needed).alias("n_blocks")))
    sized = join_lookup(rows, groups, ["group"], salt_by=["set_id"])
    block = struct("group", pmod(xxhash64("set_id"), col("n_blocks")).alias("part"))
    placed = sized.select("set_id", "size", "columns", block.alias("block"))
    products = _candidate_block_pairs(
        leading.join(sized.select("set_id", "group", "n_blocks"), "set_id"), store
    )

    def multiply(factors: pa.Table) -> pa.Table:
        return _find_spanning_edges(
            factors.filter(factors["is_left"]),
            factors.filter(factors["is_right"]),
            similarity,
        )

    factors = products.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    ).join(placed, "block")
    sides = {f"is_{side}": col("block") == col(side) for side in ("left", "right")}
    found = (
        factors.withColumns(sides)
        .groupBy("left", "right")
        .applyInArrow(multiply, "left long, right long")
    )
    return found.union(rows.filter("group.settled").select("set_id", "group.anchor"))


def _get_prefix_entries(
    matrix: DataFrame, similarity: Similarity, store: Materializer
) -> DataFrame:
    """The entries whose column can be the rarest one that two linked sets share, with the column's ``leader``.

    The overlap of such sets is at most the number of columns from there on. That limits the size of a
    partner to the entry's ``reach``, and rules out all but the first few entries of a row.
    """
    listed = matrix.select(
        "set_id",
        "size",
        "rank",
        F.size("columns").cast("long").alias("n"),
        posexplode("columns"),
    )
    remaining = col("n") - col("pos")
    size = col("size")
    reach = similarity.largest_partner(remaining, size).alias("reach")
    entries = listed.filter(similarity.can_link(remaining, size)).select(
        "set_id", "size", "rank", col("col").alias("shingle"), reach
    )
    columns = entries.groupBy("shingle").agg(
        F.min("rank").alias("leader"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        count("*").alias("n_sets"),
    )
    columns = columns.filter(
        (col("n_sets") > 1) & (col("most_reach") >= col("least_size"))
    )
    joined = join_lookup(entries.drop("rank"), store(columns), ["shingle"])
    live = joined.filter(
        (col("reach") >= col("least_size")) & (size <= col("most_reach"))
    )
    return live.select("shingle", "set_id", "size", "reach", "leader")


def _candidate_block_pairs(entries: DataFrame, store: Materializer) -> DataFrame:
    """The distinct pairs of blocks ``left, right`` between which a link may still be missing.

    Groups are paired first, so that the many blocks of a large settled group never meet each other.
    """
    bounds = (
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        count("*").alias("n_sets"),
    )
    groups = store(entries.groupBy("shingle", "group", "n_blocks").agg(*bounds))
    one = col("one.group")
    other = col("other.group")
    is_open = (one < other) | (
        (one == other) & ~one["settled"] & (col("one.n_sets") > 1)
    )
    in_reach = (col("one.size") <= col("other.reach")) & (
        col("other.size") <= col("one.reach")
    )
    meeting = (
        groups.alias("one")
        .join(groups.alias("other"), "shingle")
        .filter(is_open & in_reach)
    )
    pairs = meeting.select(
        struct(one, "one.n_blocks"), struct(other, "other.n_blocks")
    ).toDF("left", "right")
    pairs = pairs.distinct()
    for side in ("left", "right"):
        part = explode(sequence(lit(0), col(f"{side}.n_blocks") - 1))
        parts = pairs.repartition(
            get_shuffle_partitions(pairs), "left", "right"
        ).withColumn("part", part)
        pairs = parts.withColumn(side, struct(f"{side}.group", "part")).drop("part")
    return pairs.filter(col("left") <= col("right"))


def _find_spanning_edges(
    left: pa.Table, right: pa.Table, similarity: Similarity
) -> pa.Table:
    """At most one edge per row, which together connect what the links between two blocks connect."""
    overlaps = multiply_blocks(
        arrays.from_arrow(left["columns"]), arrays.from_arrow(right["columns"])
    )
    rows, columns = np.nonzero(
        similarity.links(
            overlaps, left["size"].to_numpy()[:, None], right["size"].to_numpy()
        )
    )
    ids, ends = np.unique(
        [left["set_id"].to_numpy()[rows], right["set_id"].to_numpy()[columns]],
        return_inverse=True,
    )
    ends = ends.reshape(2, -1)
    roots = np.arange(len(ids))
    while (roots[ends[0]] != roots[ends[1]]).any():
        np.minimum.at(roots, roots[ends].max(axis=0), roots[ends].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.table({"left": ids, "right": ids[roots]})


def multiply_blocks(left: Ragged, right: Ragged) -> np.ndarray:
    """The number of columns that each row of one block shares with each row of another."""
    shape = len(left.sizes), len(right.sizes)
    names, columns = np.unique(
        np.concatenate((left.values, right.values)), return_inverse=True
    )
    left_columns, right_columns = np.split(columns, [len(left.values)])
    left_rows = arrays.ragged_indices(left.sizes)[0]
    right_rows = arrays.ragged_indices(right.sizes)[0]
    heights = np.bincount(right_columns, minlength=len(names))
    is_dense = (
        np.bincount(left_columns, minlength=len(names)) * heights * _DENSE_CELLS
        > shape[0] * shape[1]
    )

    by_column = Ragged(
        right_rows[np.argsort(right_columns)], arrays.sizes_to_offsets(heights)
    )
    entry, place = arrays.ragged_indices(np.where(is_dense, 0, heights)[left_columns])
    cells = (
        left_rows[entry] * shape[1]
        + by_column.values[by_column.offsets[left_columns[entry]] + place]
    )
    overlaps = np.bincount(cells, minlength=shape[0] * shape[1]).reshape(shape)

    panel_of, place_of = np.divmod(
        np.where(is_dense, np.cumsum(is_dense) - 1, -1), _PANEL_COLUMNS
    )

    def panel(
        number: int, rows: np.ndarray, columns: np.ndarray, n_rows: int
    ) -> np.ndarray:
        inside = panel_of[columns] == number
        dense = np.zeros((n_rows, np.count_nonzero(panel_of == number)), np.float32)
        dense[rows[inside], place_of[columns[inside]]] = 1
        return dense

    for number in range(panel_of.max(initial=-1) + 1):
        product = (
            panel(number, left_rows, left_columns, shape[0])
            @ panel(number, right_rows, right_columns, shape[1]).T
        )
        overlaps += product.astype(np.int64)
    return overlaps
