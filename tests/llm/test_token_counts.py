"""Tests for per-section token counts, checked against offsets from the tokenizers library."""

import random

import pytest
from pyspark.sql.functions import col

from dinemart.llm.token_counts import (
    ASSIGNMENT_RULES,
    count_tokens,
    concat_fields_with_sections,
    split_prose_sections,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted_by_id, prose
from tests.support import make_df

SECTIONED_SCHEMA = (
    "doc_id int, text string, sections array<struct<name string, start int, end int>>"
)


@pytest.mark.parametrize("rule", ASSIGNMENT_RULES)
def test_section_token_counts_match_brute_force(spark, vocabulary, tokenizer, rule):
    rng, rows, expected = random.Random(0), [], []
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS, *(prose(rng, 8, lang) for lang in ["en", "de", "ru"] * 30)]
    ):
        spans = [
            (rng.randint(-3, 40), rng.randint(0, 70)) for _ in range(rng.randrange(5))
        ]
        rows.append((doc_id, text, [("same name", *span) for span in spans]))
        offsets = tokenizer.encode(text or "").offsets
        counts = [0] * len(spans)
        n_crossing = 0
        for token_start, token_end in offsets:
            overlaps = {
                i: range(max(token_start, start), min(token_end, end))
                for i, (start, end) in enumerate(spans)
            }
            scores = {
                i: {
                    "majority": len(overlap),
                    "first": -overlap.start,
                    "last": overlap.stop,
                }[rule]
                for i, overlap in overlaps.items()
                if overlap
            }
            if scores:
                counts[max(scores, key=scores.get)] += 1
            n_crossing += any(
                0 < len(overlap) < token_end - token_start
                for overlap in overlaps.values()
            )
        expected.append((len(offsets), n_crossing, len(offsets) - sum(counts), counts))

    actual = collect_sorted_by_id(
        count_tokens(
            make_df(spark, SECTIONED_SCHEMA, rows), vocabulary, col("sections"), rule
        )
    )
    actual_counts = [
        [section.n_tokens for section in row.section_tokens] for row in actual
    ]
    assert [
        (row.n_tokens, row.n_crossing, row.n_outside, section_counts)
        for row, section_counts in zip(actual, actual_counts)
    ] == expected


def test_null_sections_and_bounds_get_no_tokens(spark, vocabulary):
    rows = [
        (0, "one two", None),
        (1, "one two", [None, ("open", None, 7), ("open", 0, None), (None, 0, 3)]),
    ]
    actual = collect_sorted_by_id(
        count_tokens(
            make_df(spark, SECTIONED_SCHEMA, rows), vocabulary, col("sections")
        )
    )
    assert [
        (row.n_outside, [section.n_tokens for section in row.section_tokens])
        for row in actual
    ] == [
        (2, []),
        (1, [0, 0, 0, 1]),
    ]


def test_counts_tokens_per_field_in_concatenated_text(spark, vocabulary):
    rows = [(0, "Hello world", "Good day to you"), (1, None, "x")]
    df = make_df(spark, "doc_id int, title string, body string", rows)
    text, sections = concat_fields_with_sections(
        {name: col(name) for name in ("title", "body")}
    )
    actual = collect_sorted_by_id(
        count_tokens(df.withColumn("text", text), vocabulary, sections)
    )
    assert [[tuple(section) for section in row.section_tokens] for row in actual] == [
        [("title", 0, 11, 2), ("body", 12, 27, 4)],
        [("title", 0, 0, 0), ("body", 1, 2, 1)],
    ]
    assert [row.n_outside for row in actual] == [1, 1]


def test_prose_sections_cover_all_tokens(spark, vocabulary):
    actual = collect_sorted_by_id(
        count_tokens(
            documents(spark, ["Hi there. More here\nBye", *EDGE_CASE_TEXTS]),
            vocabulary,
            split_prose_sections(),
        )
    )
    assert [tuple(section) for section in actual[0].section_tokens] == [
        ("lead", 0, 10, 3),
        ("body", 10, 20, 3),
        ("closing", 20, 23, 2),
    ]
    assert actual[0].n_crossing == 1 and not any(row.n_outside for row in actual)


def test_rejects_unknown_assignment_rule(spark, vocabulary):
    with pytest.raises(ValueError, match="majority"):
        count_tokens(documents(spark, []), vocabulary, split_prose_sections(), "random")
