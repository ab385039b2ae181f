"""Test winnowing-based decontamination against a brute-force lookup of every window."""

import random

import pyarrow as pa
import pytest

from dinemart.llm import decontamination
from dinemart.llm.decontamination import drop_contaminated, find_contamination, winnow
from dinemart.llm.texts import ALPHANUMERIC, Texts
from tests.llm import brute_force
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    documents,
    collect_sorted_by_id,
    prose,
)
from tests.support import assert_rows, make_df


def test_winnowing_fingerprints_are_sparse_and_cover_every_window():
    words = Texts.of(pa.array([prose(random.Random(0), 5_000)])).words(ALPHANUMERIC)
    positions = set(winnow(words, 10, 6)[0])
    assert len(positions) < 0.4 * 5_000
    assert all(
        positions.intersection(range(start, start + 5)) for start in range(5_000 - 9)
    )


@pytest.mark.parametrize(
    "window, gram, most_slots",
    [(10, 6, decontamination.MOST_SLOTS), (10, 6, 1), (7, 2, 50)],
)
def test_hits_match_brute_force_with_three_word_vocabulary(
    spark, monkeypatch, window, gram, most_slots
):
    monkeypatch.setattr(decontamination, "MOST_SLOTS", most_slots)
    rng = random.Random(1)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice("aaABé") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [(item_id, generate_text(rng.randint(6, 16))) for item_id in range(25)]
    items += [
        items[0],
        (1, generate_text(12)),
        (None, "only here"),
        (30, "Rare"),
        (31, None),
        (32, "?!"),
        (33, "a " * 40),
    ]
    texts = [generate_text(rng.randrange(80)) for _ in range(200)] + [
        "ONLY-here",
        "a rare one",
        "a " * 99,
        "É",
        None,
    ]

    rows = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts),
            make_df(spark, BENCHMARK_SCHEMA, items),
            window,
            gram,
        )
    )
    for row, (positions, item_ids) in zip(
        rows, brute_force.find_ngram_overlaps(texts, items, window), strict=True
    ):
        assert [
            position for start, end in row.hit_spans for position in range(start, end)
        ] == sorted(positions)
        assert (row.n_hit, row.item_ids, row.contaminated) == (
            len(positions),
            sorted(item_ids),
            bool(positions),
        )
        assert row.n_words == len(brute_force.normalized_words(row.text))
    assert 20 < sum(row.contaminated for row in rows) < 190


def test_drops_ten_word_overlap_but_not_nine_word_overlap_or_shared_id(spark):
    words = [f"w{i}" for i in range(30)]
    ten_words, nine_words, head, tail = (
        " ".join(words[start:end]) for start, end in [(3, 13), (3, 12), (0, 5), (5, 12)]
    )
    rows = [
        (1, f"x {ten_words} y"),
        (1, f"x {nine_words} y"),
        (None, ten_words),
        (None, None),
        (2, head),
        (3, tail),
        (3, tail),
    ]
    clean_df = drop_contaminated(
        make_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(1),
        make_df(spark, BENCHMARK_SCHEMA, [(0, " ".join(words))]),
    )
    assert_rows(clean_df.select("doc_id", "text"), [rows[1], *rows[3:]])


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    original_join = decontamination.lookup_join
    join_row_counts = []

    def spy_join(*args):
        join_row_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(decontamination, "lookup_join", spy_join)
    phrase = "which of the following is the best answer to"
    items = [(i, f"item{i} {phrase} question{i % 2} here") for i in range(300)]
    texts = [
        f"{phrase} question1",
        *(f"text{i} {phrase} life{i} there" for i in range(300)),
    ]
    first_row, *other_rows = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, items)
        )
    )
    assert (first_row.n_hit, first_row.item_ids) == (10, list(range(1, 300, 2)))
    assert not any(row.contaminated for row in other_rows) and max(
        join_row_counts
    ) <= 3 * len(texts)
