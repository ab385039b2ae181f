"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element has a (weight, rank) quadrant filled with pseudorandom points, called darts, that depend
only on the element's hash and average one per unit area. A dart hits a set if it lies below the weight
of its element. Each dart is assigned to one signature coordinate, which stores the minimum rank among
its hits. The probability that two sets agree in a coordinate then equals their weighted Jaccard
similarity. Only the lowest-ranked darts need to be generated, so k coordinates for a set of n
elements cost about n + k log k hashes rather than n * k.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from dinemart.llm.arrays import GOLDEN_GAMMA, mix64, expand_ranges

# Approximate number of darts held in memory at once. Every set needs about as many darts regardless
# of its size, so the byte size of a batch of texts does not bound them.
DART_BATCH_SIZE = 1 << 15

# Maps 16 random bits to the number of darts in a unit area, which is Poisson distributed with mean 1.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(10)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


class WeightedSets(NamedTuple):
    """A batch of ``count`` weighted sets, stored as parallel arrays with one entry per element of each set."""

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(self.owners, self.weights, self.count)


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return each set's minimum dart rank in each of ``num_hashes`` coordinates, or infinity for an empty set."""
    min_ranks = np.full((sets.count, num_hashes), np.inf)
    # Enough darts to fill every coordinate for about 7 in 8 sets. The rest retry with a higher rank limit.
    rank_limits = num_hashes * (math.log(num_hashes) + 2) / sets.totals()[sets.owners]
    pending = np.arange(len(rank_limits))
    while len(pending):
        batch_ids = (
            np.cumsum(np.maximum(sets.weights[pending] * rank_limits[pending], 1))
            // DART_BATCH_SIZE
        )
        for batch in np.split(pending, np.flatnonzero(np.diff(batch_ids)) + 1):
            row_offsets = sets.owners[batch] * num_hashes
            for entry_idx, rank, random_bits in _generate_darts(
                sets.elements[batch], sets.weights[batch], rank_limits[batch]
            ):
                np.minimum.at(
                    min_ranks.reshape(-1),
                    row_offsets[entry_idx] + (random_bits * num_hashes >> 16),
                    rank,
                )
        pending = np.flatnonzero(np.isinf(min_ranks).any(axis=1)[sets.owners])
        rank_limits *= 1.5
    return min_ranks


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per set and band. Two sets share a key if they agree in every coordinate of that band."""
    banded = signatures.view(np.uint64).reshape(len(signatures), num_bands, -1)
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in range(banded.shape[2]):
        keys = mix64(keys * GOLDEN_GAMMA + banded[:, :, row])
    return keys.view(np.int64)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the element index, rank and 16 random bits of the darts below each element's weight and rank limit.

    Both axes are split into intervals that double in length, forming regions. Each region is a grid
    of unit areas, and only the areas that start below the weight and rank limit are visited.
    """
    for weight_level in range(math.ceil(math.log2(1 + weights.max()))):
        weight_start = 2**weight_level - 1
        eligible = np.flatnonzero(weights > weight_start)
        for rank_level in range(math.ceil(math.log2(1 + rank_limits[eligible].max()))):
            rank_start = 2**rank_level - 1
            entries = eligible[rank_limits[eligible] > rank_start]
            row_height = 2.0 ** (rank_level - weight_level)
            # Each element's extent within the region's grid, in columns and in rows.
            x_limit = np.minimum(
                (weights[entries] - weight_start) * row_height, 2**rank_level
            )
            y_limit = np.minimum(
                (rank_limits[entries] - rank_start) / row_height, 2**weight_level
            )

            row_to_entry, row = expand_ranges(0, np.ceil(y_limit).astype(np.int64))
            row_keys = (row << 16 | weight_level << 8 | rank_level).view(np.uint64)
            row_seeds = mix64(elements[entries][row_to_entry] + row_keys * GOLDEN_GAMMA)
            area_to_row, column = expand_ranges(
                0, np.ceil(x_limit).astype(np.int64)[row_to_entry]
            )
            area_seeds = mix64(row_seeds[area_to_row] + column.view(np.uint64))
            area_idx, dart_number = expand_ranges(
                1, _POISSON_TABLE[(area_seeds >> 48).view(np.int64)]
            )
            bits = mix64(area_seeds[area_idx] + dart_number.view(np.uint64)).view(
                np.int64
            )

            row_idx = area_to_row[area_idx]
            entry_idx = row_to_entry[row_idx]
            x = column[area_idx] + (bits >> 32 & 0xFFFF) / 2**16
            y = row[row_idx] + (bits & 0xFFFFFFFF) / 2**32
            hits = np.flatnonzero((x < x_limit[entry_idx]) & (y < y_limit[entry_idx]))
            yield entries[entry_idx[hits]], rank_start + y[hits] * row_height, bits[
                hits
            ] >> 48 & 0xFFFF
