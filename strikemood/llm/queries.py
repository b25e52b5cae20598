"""Jobs that run each operator with its production settings over the full ``documents`` table in a data directory."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from strikemood.llm import (
    alignment,
    conversation_repair,
    decontamination,
    exact_dedup,
    jaccard_join,
    licenses,
    mixing,
    pii,
    pii_candidates,
    pii_examples,
    secret_scan,
    sharding,
    token_counts,
    token_links,
    toxicity,
)
from strikemood.llm.documents import read_corpus_table, text_or_empty
from strikemood.llm.tokenizer_pair import TokenizerPair
from strikemood.session import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
SECOND_TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)
# Two regions, each with four racks of five equally weighted shards.
SHARD_TREE = sharding.ShardTree([1.0] * 40)
# Bytes a record occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 16


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count tokens per document and flag those over the context limit. Uses ``$TOKENIZER_DIR`` by default."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts_df = token_counts.count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_file
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace differences."""
    duplicates_df = exact_dedup.find_exact_duplicates(
        read_corpus_table(spark, data_dir)
    )
    return duplicates_df.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def fit_corpus_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on a directory's documents and labels, holding out the labels for a fifth of the ids."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_held_out()
    )
    return toxicity.fit_toxicity(read_corpus_table(spark, data_dir), train_labels_df)


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label, and toxic passages."""
    scores_df = toxicity.score_toxicity(
        read_corpus_table(spark, data_dir), fit_corpus_toxicity(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license family mentions (the baseline), all detected licenses, and highest coverage."""
    scanned_df = licenses.scan_licenses(read_corpus_table(spark, data_dir))
    return scanned_df.withColumn(
        "names", F.filter("matches", lambda match: match["kind"] == "name")
    ).select(
        "doc_id",
        "n_words",
        size("names").cast("long").alias("n_base"),
        array_min("names.word").alias("first_word"),
        array_max("names.word").alias("last_word"),
        array_join(sort_array(array_distinct("names.label")), ",").alias("base_labels"),
        array_join(sort_array(array_distinct("matches.label")), ",").alias("labels"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents connected by a Jaccard similarity of at least 0.85 on four-word shingles."""
    similarity = jaccard_join.Similarity(width=4, threshold=0.85)
    return jaccard_join.link_near_duplicates(
        read_corpus_table(spark, data_dir), similarity
    ).drop("key")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document that contains benchmark items, with those items and the highest containment."""
    docs = read_corpus_table(spark, data_dir)
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return (
        decontamination.find_contamination(docs, benchmark_df)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("containment").alias("containment"),
        )
    )


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's ``certain`` PII spans (the baseline), and list all spans by kind and start."""
    model = pii.fit_span_model(pii_examples.synthetic_annotations(spark))
    spans_df = pii.find_pii(read_corpus_table(spark, data_dir), model)
    spans_by_kind = concat(
        *(
            _filter_spans_by_kind(col("spans"), kind)
            for kind in pii_candidates.PII_KINDS
        )
    )
    spans_df = spans_df.select("doc_id", spans_by_kind.alias("spans"))
    return _build_span_report(
        spans_df,
        F.filter("spans", lambda span: span["certain"]),
        ("email", "ip", "card", "phone"),
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words each document contributes to a corpus-sized weighted mix, with at most three copies of each."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "source", mixing.word_count().alias("size")
    )
    docs = materialize(docs)
    sources = mixing.with_cyclic_weights(
        mixing.source_sizes(docs, col("size")), SOURCE_WEIGHTS
    )
    plan_df = mixing.plan_copies(docs, mixing.repetition_rates(sources))
    n_sampled_words = col("n_copies") * col("doc.size")
    return plan_df.select(
        "doc.doc_id",
        "doc.size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "n_copies",
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's pattern-matched secrets (the baseline), and list all spans by start and kind."""
    spans_df = secret_scan.find_secrets(read_corpus_table(spark, data_dir))
    return _build_span_report(
        spans_df,
        F.filter("spans", lambda span: span["kind"] != "random"),
        ("assign", "access", "hex"),
    )


def align_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document under two tokenizers, by default from ``$TOKENIZER_DIR``, and score its links corpus-wide."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = TokenizerPair.load(
        os.path.join(directory, TOKENIZER_FILE),
        os.path.join(directory, SECOND_TOKENIZER_FILE),
    )
    aligned_df = alignment.align_tokens(read_corpus_table(spark, data_dir), tokenizers)
    summaries_df = token_links.summarise_alignments(
        aligned_df, token_links.count_links(aligned_df, tokenizers), tokenizers
    )
    return summaries_df.withColumn(
        "groups_sha256", coalesce(lower(F.hex("digest")), lit(""))
    ).drop("digest")


def repair_conversation_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make its role sequence valid."""
    repairs_df = conversation_repair.repair_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )
    return conversation_repair.get_repaired_turns(repairs_df)


def shard_documents(
    spark: SparkSession, data_dir: str, tree: sharding.ShardTree = SHARD_TREE
) -> DataFrame:
    """List each document's size, checksum, shard and slot, and its shard after one more is added to the tree.

    ``law`` is ``key``: placement depends only on the id and the tree, so duplicate texts are sharded independently.
    """
    records_df = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = sharding.assign_shards(
        records_df, tree, then_by=["size", "text_crc32"]
    )
    grown_shard = sharding.locate_shard(col("doc_id"), tree.grown())["shard"]
    return sharded_df.select(
        *records_df.columns,
        "shard",
        "slot",
        grown_shard.alias("grown_shard"),
        "region",
        "rack",
    )


JOBS = (
    count_document_tokens,
    group_exact_copies,
    score_document_toxicity,
    scan_document_licenses,
    group_near_copies,
    find_benchmark_leaks,
    scan_personal_data,
    plan_source_mix,
    scan_secrets,
    align_document_tokens,
    repair_conversation_turns,
    shard_documents,
)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _filter_spans_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _build_span_report(
    spans_df: DataFrame, baseline_spans: Column, baseline_kinds: Sequence[str]
) -> DataFrame:
    def serialize_spans(column_name: str) -> Column:
        return array_join(
            transform(
                column_name,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return spans_df.withColumn("base", baseline_spans).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(col("base"), kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in baseline_kinds
        ),
        sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )
