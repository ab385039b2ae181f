"""Test DartMinHash against exact weighted Jaccard similarity, and clustering against an all-pairs comparison."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, left, lit

from dinemart.llm import copy_links, frames
from dinemart.llm.dart_minhash import WeightedSets, compute_signatures
from dinemart.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, collect_sorted_by_id, prose
from tests.support import assert_rows, make_df


def make_weighted_sets(*weights: np.ndarray) -> WeightedSets:
    set_indices, elements = np.nonzero(weights)
    return WeightedSets(
        len(weights),
        set_indices,
        elements.astype(np.uint64),
        np.array(weights)[set_indices, elements],
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "elements, scale", [(1, 1.0), (3, 0.3), (40, 2.0), (40, 500.0), (5_000, 1.0)]
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(elements, scale):
    rng = np.random.default_rng(elements)
    weights_a = scale * rng.exponential(size=elements)
    weights_b = weights_a * rng.uniform(0.3, 1.7, elements)
    signature_a, signature_b = compute_signatures(
        make_weighted_sets(weights_a, weights_b), 4_096
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(similarity, abs=0.03)


def test_signature_is_independent_of_other_sets_in_batch():
    light = np.array([1.0, 2, 0])
    heavy = np.array([900.0, 1, 70])
    empty = np.zeros(3)
    signatures = compute_signatures(make_weighted_sets(heavy, empty, light), 64)
    assert np.array_equal(
        signatures[2], compute_signatures(make_weighted_sets(light), 64)[0]
    )
    assert np.isfinite(signatures[[0, 2]]).all() and np.isinf(signatures[1]).all()


def test_peak_memory_is_bounded_for_many_small_sets():
    n_sets = 4_000
    tracemalloc.start()
    signatures = compute_signatures(
        WeightedSets(
            n_sets,
            np.arange(n_sets),
            np.arange(n_sets, dtype=np.uint64),
            np.ones(n_sets),
        ),
        192,
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.isfinite(signatures).all() and peak < 4 * signatures.nbytes


@pytest.mark.parametrize(
    "block_texts, broadcast_bytes",
    [(copy_links.BLOCK_TEXTS, frames.BROADCAST_BYTES), (8, 0)],
)
def test_clusters_match_brute_force_for_any_block_size(
    spark, monkeypatch, block_texts, broadcast_bytes
):
    monkeypatch.setattr(copy_links, "BLOCK_TEXTS", block_texts)
    monkeypatch.setattr(copy_links, "ENVOYS", 2)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    original = prose(rng, 150)
    passage = prose(rng, 70)
    chain = [prose(rng, 150)]
    # Cover variants near the threshold, edits of those, a chain with dissimilar ends, and texts sharing only a passage.
    variants = [apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(90)]
    derived = [apply_random_edits(rng, text, 1) for text in variants[:30]]
    # Append a long unique suffix so that each text is similar only to the variant it extends.
    derived += [f"{text} {prose(rng, 30)}" for text in variants[30:60]]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *variants,
        *derived,
        *chain,
        *(f"{passage} {prose(rng, 25)}" for _ in range(30)),
        original.upper(),
    ]
    texts += [
        "spam " * 50,
        "spam " * 55,
        "spam " * 90,
        "two words",
        "Two  words",
        "two",
        None,
        "",
        " ",
        "\n",
    ]
    rng.shuffle(texts)

    expected = brute_force.cluster_similar_texts(texts)
    rows = collect_sorted_by_id(near_duplicate_classes(documents(spark, texts)))
    assert [(row.class_id, row.class_size) for row in rows] == [
        (label, expected.count(label)) for label in expected
    ]


def test_links_pair_at_threshold_but_not_below(spark):
    def make_numbered_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    texts = [
        make_numbered_text("a", 100),
        make_numbered_text("a", 80),
        make_numbered_text("b", 100),
        make_numbered_text("b", 79),
    ]
    assert [
        row.class_id
        for row in collect_sorted_by_id(near_duplicate_classes(documents(spark, texts)))
    ] == [0, 0, 2, 3]


def test_skewed_input_is_clustered_in_one_pass_with_bounded_task_size(
    spark, monkeypatch
):
    monkeypatch.setattr(copy_links, "BLOCK_TEXTS", 64)
    original_compare = copy_links._compare
    max_task_sizes = []

    def spy_compare(members, similarity):
        max_task_sizes.append(
            members.groupBy("cell", "task").count().agg(F.max("count")).first()[0]
        )
        return original_compare(members, similarity)

    monkeypatch.setattr(copy_links, "_compare", spy_compare)
    rng = random.Random(2)
    original = prose(rng, 150)
    template = prose(rng, 150)
    texts = [
        apply_random_edits(rng, text, n_edits)
        for text, n_edits in [(original, 1), (template, 8)]
        for _ in range(1_500)
    ]
    clusters_df = near_duplicate_classes(documents(spark, texts + texts[:1] * 500))
    assert_rows(
        clusters_df.groupBy("class_size").agg(count_distinct("class_id")),
        [(2_000, 1), (1, 1_500)],
    )
    assert max_task_sizes[0] < 128 and max_task_sizes[1:] == [None]


def test_bucket_blocks_are_distributed_evenly_across_partitions(spark):
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks_df = spark.range(-n_partitions, 2 * n_partitions).selectExpr(
        "7L AS cell", "id AS block"
    )
    partition_ids_df = copy_links._group_round_robin(blocks_df, "block").applyInArrow(
        lambda block: pa.table({"partition": [TaskContext.get().partitionId()]}),
        "partition long",
    )
    assert sorted(row.partition for row in partition_ids_df.collect()) == sorted(
        [*range(n_partitions)] * 3
    )


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    rng = random.Random(3)
    first, second, third, unique = (prose(rng, 100) for _ in range(4))
    rows = [
        (None, first),
        (7, first + " more"),
        (7, first + " more"),
        (9, first),
        (None, second),
        (None, second),
    ]
    rows += [(5, third), (5, third + " more"), (7, unique), (3, None), (2, "")]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, DOCUMENTS_SCHEMA, rows)
    ).select("doc_id", left("text", lit(50)))
    assert_rows(
        deduplicated_df,
        [
            (7, first[:50]),
            (None, second[:50]),
            (5, third[:50]),
            (7, unique[:50]),
            (2, ""),
        ],
    )
