"""Test the pipeline on synthetic documents and edge-case rows. The credential used here is fake."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    junk,
    prose,
    write_corpus,
)
from tests.support import make_df

STAGES = dict(corpus_pipeline.STAGES)


def test_applies_every_stage_and_keeps_clean_documents(spark, tokenizer, tmp_path):
    rng = random.Random(0)
    clean = [prose(rng, 150) for _ in range(30)]
    low_quality = [junk(rng, 100) for _ in range(12)]
    benchmark_text = prose(rng, 30)
    secret_context = prose(rng, 80)
    dropped = [
        *low_quality,
        "too short",
        None,
        clean[0],
        clean[1] + " the end",
        f"{prose(rng, 90)} {benchmark_text}",
    ]
    labels = [(doc_id, int(doc_id < 30), 0) for doc_id in range(10, 40)]
    corpus_dir = write_corpus(
        tmp_path,
        [*clean, *dropped, f"{secret_context} token=k8Zq2LmP"],
        labels,
        [(0, benchmark_text)],
    )

    rows = collect_sorted_by_id(corpus_pipeline.run(spark, corpus_dir))
    expected = [*clean, f"{secret_context} token=[REDACTED]"]
    assert [(row.ids, row.n_chars) for row in rows] == [
        (tokenizer.encode(text).ids, len(text)) for text in expected
    ]


@pytest.mark.parametrize(
    "name, rows_left",
    [
        ("quality_rules", 2),
        ("near_dedup", 14),
        ("decontamination", 31),
        ("secret_scan", 33),
        ("bpe_encoding", 33),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_conflicting_columns(
    spark, odd_corpus, name, rows_left
):
    clean_row = (None, prose(random.Random(1), 80))
    docs = documents(spark, EDGE_CASE_TEXTS * 2).union(
        make_df(spark, DOCUMENTS_SCHEMA, [clean_row, clean_row, (None,)])
    )
    extra_columns = [
        "kept",
        "n_words",
        "class_id",
        "contaminated",
        "secrets",
        "row",
        "digest",
        "a.b",
    ]
    docs = docs.withColumns(dict.fromkeys(extra_columns, lit("mine")))

    result_df = STAGES[name](spark, docs, odd_corpus)
    assert name == "bpe_encoding" or result_df.dtypes == docs.dtypes
    assert [
        [row[column] for column in extra_columns] for row in result_df.collect()
    ] == [["mine"] * len(extra_columns)] * rows_left


def test_empty_tables_produce_empty_corpus(spark, vocabulary_folder, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, []))
        .select("doc_id", "ids")
        .collect()
        == []
    )
