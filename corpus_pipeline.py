"""Build a training mix: toxicity filtering, line and document deduplication, decontamination, source mixing.

Each stage takes the session, the previous stage's output, and the directory of input tables.
All but the last return only ``DOCUMENT_COLUMNS``. Documents with null or blank text pass every filter,
and empty input produces empty output. Texts are never truncated. Null ids sort first.
Duplicate rows are treated identically, except that near-duplicate removal keeps only one.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from strikemood.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    mixing,
    queries,
    toxicity,
)
from strikemood.llm.documents import DOCUMENT_COLUMNS, read_corpus_table
from strikemood.session import build_session, materialize, scratch_tables


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``data_dir``.

    Duplicate rows are treated identically.
    """
    return toxicity.drop_toxic(
        docs.select(*DOCUMENT_COLUMNS), queries.fit_corpus_toxicity(spark, data_dir)
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate similar lines and recompute ``n_chars``. Drop documents that lose all their words."""
    deduped_df = line_dedup.dedupe_lines(docs.select(*DOCUMENT_COLUMNS))
    is_changed = col("n_removed") > 0
    n_chars = when(is_changed, length("text").cast("long")).otherwise(col("n_chars"))
    filtered_df = deduped_df.filter(~is_changed | line_dedup.has_words(col("text")))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of a benchmark item in ``data_dir``.

    Matching an item's dominant line also counts, since line deduplication may have removed its other lines.
    """
    benchmark_df = decontamination.with_dominant_lines(
        read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), benchmark_df
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weighted share of all words. ``copy_no`` identifies each copy."""
    sources_df = mixing.with_cyclic_weights(
        mixing.source_sizes(docs, mixing.word_count()), queries.SOURCE_WEIGHTS
    )
    return mixing.mix_sources(
        docs.select(*DOCUMENT_COLUMNS), mixing.repetition_rates(sources_df)
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result as Parquet in shared storage."""
    *filter_stages, (_, mix_stage) = STAGES
    docs = read_corpus_table(spark, data_dir)
    with scratch_tables(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, data_dir))
        return materialize(mix_stage(spark, docs, data_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument("result", help="a new folder for the mix, as Parquet")
    options = parser.parse_args()
    run_pipeline(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.result
    )
