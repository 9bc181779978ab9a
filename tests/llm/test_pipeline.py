"""Test each corpus pipeline stage by comparing its output with its input."""

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from qavault.llm.tables import SCHEMAS, read_table
from qavault.runtime import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    with_literal_columns,
)


@pytest.fixture(scope="module")
def results(spark, large_dir):
    """Return each stage's output for a sample with edge cases and conflicting column names."""
    edge_case_rows = [
        (-n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    docs = read_table(spark, large_dir, "documents").filter(
        "source IN ('src0', 'src1', 'src2')"
    )
    docs = docs.union(
        docs.filter("doc_id % 9 = 0").withColumn("doc_id", docs.doc_id + 10**6)
    )
    docs = docs.union(spark.createDataFrame(edge_case_rows * 2, SCHEMAS["documents"]))
    docs = with_literal_columns(
        docs, score="s", rejected=1, doc=2, lines_removed=3, component_id=4
    )
    stage_outputs = {"input": materialize(docs)}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = materialize(stage(spark, docs, large_dir))
    return stage_outputs


def collect_texts(docs) -> dict:
    return dict(docs.select("doc_id", "text").collect())


def test_stages_before_packing_preserve_columns(results):
    passthrough = [
        "doc_id",
        "lang",
        "source",
        "score",
        "rejected",
        "doc",
        "lines_removed",
    ]
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert results[name].dtypes == results["input"].dtypes
        assert (
            results[name]
            .select(passthrough)
            .exceptAll(results["input"].select(passthrough))
            .isEmpty()
        )


@pytest.mark.parametrize(
    "before, stage, column, bad",
    [("input", "toxicity", "toxic", 1), ("toxicity", "quality", "quality", 0)],
)
def test_filters_drop_bad_documents_and_retain_clean_documents(
    spark, large_dir, results, before, stage, column, bad
):
    labels = dict(
        read_table(spark, large_dir, "labels").select("doc_id", column).collect()
    )
    input_texts = collect_texts(results[before])
    output_texts = collect_texts(results[stage])
    assert (
        np.mean([d in output_texts for d in input_texts if labels.get(d) == bad]) < 0.05
    )
    assert (
        np.mean([d in output_texts for d in input_texts if labels.get(d) == 1 - bad])
        > 0.98
    )


def test_line_dedup_shortens_texts_and_keeps_every_document(results):
    inputs = collect_texts(results["quality"])
    cleaned = results["line_dedup"].collect()
    assert len(cleaned) == results["quality"].count()
    changed = [row for row in cleaned if row.text != inputs[row.doc_id]]
    assert changed and all(
        row.n_chars == len(row.text) < len(inputs[row.doc_id]) for row in changed
    )


def test_keeps_and_packs_one_document_per_duplicate_cluster(results):
    input_texts = collect_texts(results["line_dedup"])
    expected = sorted(
        {component for _, _, component in brute_force_components(input_texts)}
    )
    assert (
        sorted(row.doc_id for row in results["near_duplicates"].collect()) == expected
    )
    assert (
        sorted(row.doc_id for row in results["packing"].filter("start = 0").collect())
        == expected
    )
    assert len(expected) < len(input_texts)


def test_empty_tables_produce_no_sequences(spark, tiny_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{tiny_dir}/{name}").slice(0, 0), tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
