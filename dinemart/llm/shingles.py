"""Weighted word shingle sets, and exact pairwise similarity for a bounded number of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dinemart.llm.arrays import GOLDEN_GAMMA, expand_ranges, offsets_to_row_indices
from dinemart.llm.dart_minhash import WeightedSets
from dinemart.llm.texts import NOT_SPACE, Texts

_HASH_BITS = 48
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and LSH candidate generation.

    Words are split on ASCII whitespace, and ASCII letters are case-insensitive. A text with fewer than
    ``shingle_words`` words is a single shingle. With the default bands, the false negative probability
    is 6 in 100,000 for a pair exactly at the threshold and 3 in 10,000,000 at a similarity of 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6


def build_shingle_sets(strings: pa.Array, shingle_size: int) -> WeightedSets:
    """Return the hashed shingles of each text, weighted by occurrence count."""
    words = Texts.of(strings).lower().words(NOT_SPACE)
    is_shingle_start = words.remaining() >= shingle_size
    is_shingle_start[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    packed_keys = offsets_to_row_indices(words.bounds).view(
        np.uint64
    ) << _HASH_BITS | words.gram_hashes(shingle_size) >> (64 - _HASH_BITS)
    keys, counts = np.unique(packed_keys[is_shingle_start], return_counts=True)
    return WeightedSets(
        len(strings),
        (keys >> _HASH_BITS).view(np.int64),
        keys & (2**_HASH_BITS - 1),
        counts,
    )


def expand_occurrences(sets: WeightedSets) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and a hashed (shingle, occurrence number) key for each shingle occurrence.

    The number of keys two sets share is their multiset intersection size: the sum of per-shingle minimum counts.
    """
    entry_idx, occurrence_idx = expand_ranges(0, sets.weights)
    return (
        sets.owners[entry_idx],
        (sets.elements[entry_idx] + occurrence_idx.view(np.uint64) * GOLDEN_GAMMA)
        * GOLDEN_GAMMA,
    )


def build_similarity_matrix(sets: WeightedSets, threshold: float) -> np.ndarray:
    """Flag pairs with weighted Jaccard similarity >= ``threshold``, using an incidence matrix of shared occurrences."""
    set_indices, keys = expand_occurrences(sets)
    _, col_idx, doc_freq = np.unique(keys, return_inverse=True, return_counts=True)
    is_shared = doc_freq[col_idx] > 1
    row_idx = set_indices[is_shared]
    col_idx = (np.cumsum(doc_freq > 1) - 1)[col_idx[is_shared]]

    intersection = np.zeros((sets.count, sets.count))
    n_cols = np.count_nonzero(doc_freq > 1)
    chunk_size = _MATRIX_CELLS // sets.count
    for start in range(0, n_cols, chunk_size):
        in_chunk = (start <= col_idx) & (col_idx < start + chunk_size)
        incidence = np.zeros((sets.count, min(chunk_size, n_cols - start)), np.float32)
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        intersection += incidence @ incidence.T
    return (
        intersection / (np.add.outer(sets.totals(), sets.totals()) - intersection)
        >= threshold
    )


def connected_components(adjacency: np.ndarray) -> list[np.ndarray]:
    """Return the sorted node indices of each connected component, excluding singletons."""
    components = []
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        visited = frontier = adjacency[unvisited.argmax()]
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~visited
            visited = visited | frontier
        components.append(np.flatnonzero(visited))
        unvisited &= ~visited
    return components
