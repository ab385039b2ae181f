"""Test the queries on the sample and edge-case corpora against brute-force references or held-out labels."""

import struct
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from dinemart.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import collect_sorted_by_id
from tests.support import assert_rows, data_folder


def read_parquet_rows(sf_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{sf_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def assign_fold(doc_id: int, n_folds: int) -> int:
    return crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module", params=["sample", "odd"])
def sf_dir(request, odd_corpus) -> str:
    return odd_corpus if request.param == "odd" else data_folder("sf0.001")


@pytest.fixture(scope="module")
def texts(sf_dir) -> dict[int, str | None]:
    return dict(sorted(read_parquet_rows(sf_dir, "documents", "doc_id", "text")))


def test_near_duplicates(spark, sf_dir, texts):
    doc_ids = list(texts)
    labels = brute_force.cluster_similar_texts(list(texts.values()))
    expected = [
        (doc_id, doc_ids[label], labels.count(label))
        for doc_id, label in zip(doc_ids, labels)
    ]
    assert_rows(queries.near_duplicates(spark, sf_dir), expected)


def test_bpe_round_trip(spark, sf_dir, texts, tokenizer):
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), sha256(packed).hexdigest(), digest(decoded)))
    assert_rows(queries.bpe_round_trip(spark, sf_dir), expected)


def test_secret_spans(spark, sf_dir, texts):
    for row, text in zip(
        collect_sorted_by_id(queries.secret_spans(spark, sf_dir)),
        texts.values(),
        strict=True,
    ):
        secrets = brute_force.shaped_secrets(text)
        spans = [f"{kind}:{start}:{end}" for kind, start, end in secrets]
        kinds = [kind for kind, _, _ in secrets]
        assert row[1:5] == (
            *map(kinds.count, ("assign", "access", "hex")),
            digest(",".join(spans)),
        )
        assert set(spans) <= set(row.spans.split(","))


def test_benchmark_overlap(spark, sf_dir, texts):
    overlaps = brute_force.find_ngram_overlaps(
        texts.values(), read_parquet_rows(sf_dir, "benchmark", "item_id", "text")
    )
    expected = []
    for (doc_id, text), (hits, item_ids) in zip(texts.items(), overlaps):
        items_digest = digest(",".join(sorted(map(str, item_ids))))
        expected.append(
            (
                doc_id,
                len(brute_force.normalized_words(text)),
                len(hits),
                len(item_ids),
                items_digest,
                bool(hits),
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_overlap(spark, sf_dir), expected)


def test_likelihood_scores(spark, sf_dir, texts):
    train_mask = [assign_fold(doc_id, 7) != 2 for doc_id in texts]
    scores = brute_force.compute_unigram_scores(list(texts.values()), train_mask)
    result_df = queries.likelihood_scores(spark, sf_dir)
    expected = [
        (doc_id, not is_train, *metrics)
        for doc_id, is_train, metrics in zip(texts, train_mask, scores)
    ]
    assert_rows(
        result_df.filter("score < 0 AND score > double('-inf')").drop("score"), expected
    )


def test_section_token_counts(spark, sf_dir, texts, tokenizer):
    result_df = queries.section_token_counts(spark, sf_dir)
    expected = [
        (doc_id, *[len(tokenizer.encode(text or ""))] * 2)
        for doc_id, text in texts.items()
    ]
    assert_rows(
        result_df.selectExpr(
            "doc_id", "n_tokens", "lead_tokens + body_tokens + closing_tokens"
        ),
        expected,
    )


def test_quality_verdicts(spark, sf_dir, texts):
    rows = collect_sorted_by_id(queries.quality_verdicts(spark, sf_dir))
    assert [row[:7] for row in rows] == [
        (doc_id, *brute_force.quality_measures(text)) for doc_id, text in texts.items()
    ]
    labels = dict(read_parquet_rows(sf_dir, "labels", "doc_id", "quality"))
    eval_rows = [
        row
        for row in rows
        if not row.base_failed and labels.get(row.doc_id) is not None
    ]
    assert [row.kept for row in eval_rows] == [
        labels[row.doc_id] == 1 for row in eval_rows
    ]


def test_license_labels(spark, sf_dir, texts):
    for row, text in zip(
        collect_sorted_by_id(queries.license_labels(spark, sf_dir)),
        texts.values(),
        strict=True,
    ):
        phrases = brute_force.find_license_phrases(text)
        starts = [start for start, _ in phrases]
        labels = sorted({label for _, label in phrases})
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (
            len(brute_force.normalized_words(text)),
            len(starts),
            *start_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_toxicity_scores_are_accurate_on_held_out_documents(spark):
    sample_dir = data_folder("sf0.01")
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    labels = dict(read_parquet_rows(sample_dir, "labels", "doc_id", "toxic"))
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert outcomes.count((0, 1)) <= 1 and outcomes.count((1, 1)) > outcomes.count(
        (1, 0)
    )


def test_language_predictions_are_accurate_on_held_out_documents(spark):
    sample_dir = data_folder("sf0.01")
    rows = queries.language_predictions(spark, sample_dir).collect()
    langs = dict(read_parquet_rows(sample_dir, "documents", "doc_id", "lang"))
    assert len(rows) == len(langs) and all(
        row.held_out == (assign_fold(row.doc_id, 3) == 1) for row in rows
    )
    is_correct = [row.lang_pred == langs[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
