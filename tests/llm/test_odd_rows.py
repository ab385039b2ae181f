"""Test that every operator returns one row per input row despite nulls, duplicates, empty input or column conflicts."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit

from dinemart.llm.bpe import decode, encode
from dinemart.llm.decontamination import find_contamination
from dinemart.llm.guess_cost import GuessModel
from dinemart.llm.language_id import fit_language_model, identify_language
from dinemart.llm.license_scan import scan_licenses
from dinemart.llm.lm_scoring import score_likelihood
from dinemart.llm.near_duplicates import near_duplicate_classes
from dinemart.llm.quality_rules import assess_quality, fit_line_model
from dinemart.llm.secret_scan import scan_secrets
from dinemart.llm.token_counts import count_tokens, split_prose_sections
from dinemart.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
)
from tests.support import make_df

# Maps each operator to one of its output columns and that column's expected value for null text.
EXPECTED_RESULTS = {
    "near_duplicates": ("class_size", 5),
    "bpe": ("decoded", ""),
    "secrets": ("secrets", []),
    "contamination": ("n_hit", 0),
    "toxicity": ("toxic_spans", []),
    "likelihood": ("n_tokens", 1),
    "token_counts": ("n_tokens", 0),
    "quality": ("kept", False),
    "licenses": ("labels", []),
    "language": ("lang_pred", "und"),
}
# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = "digest node label key word count row number rare found hash marks item_id _found a.b c`d".split()


@pytest.fixture(scope="module")
def operators(spark, vocabulary, pieces) -> dict[str, Callable[[DataFrame], DataFrame]]:
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(i, i % 2, i % 2) for i in range(20)] * 2 + [(None, 1, 1)],
    )
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(1, "word " * 12), (None, None)])
    return {
        "near_duplicates": near_duplicate_classes,
        "bpe": lambda docs: decode(encode(docs, vocabulary), vocabulary),
        "secrets": lambda docs: scan_secrets(docs, GuessModel()),
        "contamination": lambda docs: find_contamination(docs, benchmark),
        "toxicity": lambda docs: score_toxicity(docs, fit_toxicity_model(docs, labels)),
        "likelihood": lambda docs: score_likelihood(docs, pieces, col("doc_id") > 3),
        "token_counts": lambda docs: count_tokens(
            docs, vocabulary, split_prose_sections()
        ),
        "quality": lambda docs: assess_quality(docs, fit_line_model(docs, labels)),
        "licenses": scan_licenses,
        "language": lambda docs: identify_language(docs, fit_language_model(docs)),
    }


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_preserves_edge_case_rows_and_passthrough_columns(spark, operators, name):
    output_column, expected_for_null = EXPECTED_RESULTS[name]
    edge_case_df = documents(spark, EDGE_CASE_TEXTS)
    invalid_utf8_df = make_df(spark, DOCUMENTS_SCHEMA, [(99,)]).withColumn(
        "text", lit(b"broken \xff\xc3 bytes").cast("string")
    )
    docs = (
        edge_case_df.union(edge_case_df)
        .union(invalid_utf8_df)
        .union(
            make_df(
                spark, DOCUMENTS_SCHEMA, [(None,), (None, "x"), (3, "another text")]
            )
        )
    )
    extra_columns = {
        column: create_map(lit(column), lit(1))
        for column in [*CONFLICTING_COLUMNS, output_column.upper()]
    }
    docs = docs.repartition(3).withColumns({"original": F.hex("text"), **extra_columns})

    result_df = operators[name](docs)
    rows = result_df.drop("text").collect()
    added_columns = [
        column for column in result_df.columns if column not in docs.columns
    ]
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) + 4
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert all(
        row[column] == {column: 1} for row in rows for column in CONFLICTING_COLUMNS
    )
    assert [row[output_column] for row in rows if row.original is None] == [
        expected_for_null
    ] * 3
    outputs_by_text = {}
    for row in rows:
        outputs = [row[column] for column in added_columns]
        assert None not in outputs and outputs == outputs_by_text.setdefault(
            row.original or "", outputs
        )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_empty_input_returns_empty_result(spark, operators, name):
    result_df = operators[name](documents(spark, []))
    assert EXPECTED_RESULTS[name][0] in result_df.columns and result_df.collect() == []


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_all_null_texts_return_default_values(spark, operators, name):
    output_column, expected_for_null = EXPECTED_RESULTS[name]
    assert [
        row[output_column]
        for row in operators[name](documents(spark, [None] * 5)).collect()
    ] == [expected_for_null] * 5
