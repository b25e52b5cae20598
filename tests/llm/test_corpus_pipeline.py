"""Test the pipeline on a corpus seeded with a test case for each stage. All texts and toxic terms are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from strikemood.llm.documents import DOCUMENT_COLUMNS, SCHEMAS, read_corpus_table
from strikemood.session import materialize
from tests.llm.corpus import TextGenerator, to_multiset, with_clashing_columns


def write_input_tables(spark, input_dir, **tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(2).write.parquet(
            f"{input_dir}/{name}.parquet"
        )
    return str(input_dir)


@pytest.fixture
def planted(spark, tmp_path):
    generator = TextGenerator()
    texts = {n: f"{generator.text(60)}\n{generator.text(40)}" for n in range(300)}
    toxic_ids = range(0, 300, 10)
    texts |= {n: f"{texts[n]} grobnik {generator.text(3)} snarfle" for n in toxic_ids}
    benchmark_item = generator.text(30)
    footer = "Subscribe to our newsletter!"
    texts |= {n: f"{texts[n]}\n{footer}" for n in (10, 11, 12, 13)}
    texts |= {
        301: texts[1],
        302: texts[2].replace("\n", " ") + " more",
        303: f"{generator.text(500)} {benchmark_item}",
        304: None,
        305: "",
    }
    docs = [
        (n, text, "en", None if n % 50 == 1 else f"s{n % 3}", text and len(text) or 0)
        for n, text in texts.items()
    ]
    labels = [(n, 1, int(n in toxic_ids)) for n in range(250)]
    return write_input_tables(
        spark,
        tmp_path,
        documents=docs + docs[5:6],
        labels=labels,
        benchmark=[(1, benchmark_item)],
    )


def test_each_stage_removes_only_expected_documents(spark, planted):
    docs_df, removed_ids = read_corpus_table(spark, planted), {}
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, with_clashing_columns(docs_df), planted))
        assert filtered_df.dtypes == docs_df.dtypes
        removed_ids[name] = sorted(
            row.doc_id
            for row in docs_df.select("doc_id")
            .exceptAll(filtered_df.select("doc_id"))
            .collect()
        )
        docs_df = filtered_df
    assert removed_ids == {
        "toxicity": list(range(0, 300, 10)),
        "line_dedup": [301],
        "jaccard_join": [5, 302],
        "decontamination": [303],
    }
    rows = docs_df.collect()
    assert [row.doc_id for row in rows if "Subscribe" in (row.text or "")] == [11]
    assert all(row.n_chars == len(row.text or "") for row in rows)

    mixed_rows = (
        mix_stage(spark, with_clashing_columns(docs_df), planted)
        .select(*DOCUMENT_COLUMNS)
        .collect()
    )
    counts = Counter(row.source for row in mixed_rows)
    assert (
        set(mixed_rows) <= set(rows)
        and counts[None] == 18
        and counts["s0"] < counts["s1"] < counts["s2"]
    )


def test_removes_near_duplicate_document_with_small_edits_in_every_line(
    spark, tmp_path
):
    generator = TextGenerator()
    originals = [
        [generator.text(n_words) for n_words in (20, 25, 30, 40, 57, 80)]
        for _ in range(20)
    ]
    near_duplicates = [
        [generator.edited(line, 1 + i % 2) for i, line in enumerate(lines)]
        for lines in originals
    ]
    rows = [
        (n, text, "en", "s0", len(text))
        for n, text in enumerate(map("\n".join, originals + near_duplicates))
    ]
    input_dir = write_input_tables(spark, tmp_path, documents=rows)
    docs_df = read_corpus_table(spark, input_dir)
    for name in ("line_dedup", "jaccard_join"):
        docs_df = materialize(
            dict(corpus_pipeline.STAGES)[name](spark, docs_df, input_dir)
        )
        assert sorted(map(tuple, docs_df.collect())) == rows[: len(originals)]


def test_pipeline_drops_leak_containing_duplicate_line_and_keeps_edge_case_rows(
    spark, tmp_path
):
    generator = TextGenerator()
    instruction = generator.text(12)
    question = generator.text(30)
    texts = {
        1: f"{instruction}\n{generator.text(50)}",
        2: f"{generator.text(80)}\n{instruction}\n{question}",
        3: "\n".join(generator.text(30) for _ in range(2000)),
        None: generator.text(40),
    }
    rows = [(doc_id, text, "en", "s0", len(text)) for doc_id, text in texts.items()]
    input_dir = write_input_tables(
        spark,
        tmp_path,
        documents=rows + rows[:1],
        benchmark=[(1, f"{instruction}\n{question}")],
    )
    assert to_multiset(
        corpus_pipeline.run_pipeline(spark, input_dir).drop("copy_no")
    ) == to_multiset([row for row in rows if row[0] != 2])


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run_pipeline(spark, write_input_tables(spark, tmp_path))
    assert mixed_df.columns == [*DOCUMENT_COLUMNS, "copy_no"] and mixed_df.count() == 0


def test_line_dedup_runs_without_python_on_executors(spark, tmp_path, monkeypatch):
    generator = TextGenerator()
    line = generator.text(30)
    rows = [
        (n, text, "en", "s0", len(text))
        for n, text in enumerate([line, generator.edited(line, 2)])
    ]
    docs_df = read_corpus_table(
        spark, write_input_tables(spark, tmp_path, documents=rows)
    )
    for name in ("mapInArrow", "mapInPandas"):
        monkeypatch.setattr(type(docs_df), name, None)
    assert to_multiset(
        corpus_pipeline.drop_repeated_lines(spark, docs_df, str(tmp_path))
    ) == to_multiset(rows[:1])
