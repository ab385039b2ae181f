"""Fold assignment and bounded sampling of labelled documents for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, posexplode, xxhash64

from dinemart.llm.arrays import to_list_array, mix64, offsets_to_row_indices
from dinemart.llm.batches import with_kernel_columns
from dinemart.llm.frames import sanitize_text
from dinemart.llm.texts import NOT_SPACE, Texts
from dinemart.operators.joins import lookup_join
from dinemart.sources.scratch import materialize

_SKETCH_SIZE = 4
_SKETCH_SHINGLE_WORDS = 4


def in_fold(key: str, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the key as a string, modulo ``num_folds``, is ``fold``. False for null keys."""
    return (crc32(col(key).cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Sample the ``text`` and boolean ``label`` of at most ``max_documents`` documents by ``doc_id`` hash.

    Documents with null or conflicting labels are dropped. Duplicates and likely near-duplicates are
    removed so that the model does not overfit to the words of a heavily duplicated text.
    """
    label = col(label_col).cast("boolean")
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("most"))
        .filter("label = most")
    )
    valid_labels = lookup_join(
        valid_labels, docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    sample = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = sample.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    sample = materialize(
        with_kernel_columns(
            sample, _compute_minhash_sketches, "marks array<long>", col("text")
        )
    )

    minhashes = sample.select(
        "doc_id", "label", posexplode("marks").alias("place", "mark")
    )
    first_per_bucket = minhashes.groupBy("label", "place", "mark").agg(
        F.min("doc_id").alias("doc_id")
    )
    deduplicated_ids = (
        first_per_bucket.groupBy("doc_id").count().filter(col("count") == _SKETCH_SIZE)
    )
    return materialize(
        sample.join(broadcast(deduplicated_ids), "doc_id", "semi").select(
            "text", "label"
        )
    )


def collect_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect the first ``max_rows`` rows in hash order, so that partitioning does not affect training."""
    return df.orderBy(xxhash64(*df.columns)).limit(max_rows).toArrow()


def _compute_minhash_sketches(strings: pa.Array) -> tuple:
    """Compute a small MinHash sketch of each text's shingles. Near-duplicates are likely to share a value."""
    words = Texts.of(strings).words(NOT_SPACE)
    row_idx = offsets_to_row_indices(words.bounds)
    remaining = words.remaining()
    is_complete = (
        remaining >= np.minimum(np.diff(words.bounds), _SKETCH_SHINGLE_WORDS)[row_idx]
    )
    row_idx = row_idx[is_complete]
    shingle_hashes = words.gram_hashes(_SKETCH_SHINGLE_WORDS)[is_complete]
    sketches = np.full((len(strings), _SKETCH_SIZE), np.iinfo(np.int64).max)
    for hash_idx in range(_SKETCH_SIZE):
        np.minimum.at(
            sketches[:, hash_idx],
            row_idx,
            mix64(shingle_hashes + hash_idx).view(np.int64),
        )
    return (
        to_list_array(sketches.ravel(), np.arange(len(strings) + 1) * _SKETCH_SIZE),
    )
