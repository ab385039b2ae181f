"""Word probabilities under a unigram model of subword pieces (Kudo, "Subword Regularization", 2018).

Pieces are independent, so a word's probability is the sum over all of its segmentations. These form
a lattice with a node at every byte offset and an edge for every matching piece. The forward
algorithm sums over the lattice paths in log space, vectorised across all words in a batch.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from dinemart.llm.arrays import expand_ranges
from dinemart.llm.texts import Texts

# The empty piece is the end-of-text marker and the root of the trie.
END_OF_TEXT = b""


@dataclass(frozen=True)
class PieceModel:
    """A unigram model of subword pieces, stored as a byte-level trie.

    Attributes:
        branches: Lookup key of each node, encoded as ``256 * parent + incoming_byte``.
        log_probabilities: Natural log-probability of each node's piece, or ``-inf`` if the node
            is not a complete piece.
    """

    branches: pd.Index
    log_probabilities: np.ndarray

    @classmethod
    def of(cls, weights: Mapping[bytes, float]) -> "PieceModel":
        """Build a model with piece probabilities proportional to ``weights``. A leading space marks a word start."""
        prefixes = sorted(
            {piece[:length] for piece in weights for length in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        branches = pd.Index(
            [
                256 * node_ids[prefix[:-1]] + prefix[-1] if prefix else -1
                for prefix in prefixes
            ]
        )
        return cls(branches, np.empty(0)).weighted(
            np.array([weights.get(prefix, 0.0) for prefix in prefixes])
        )

    def weighted(self, weights: np.ndarray) -> "PieceModel":
        """Return a model with the same trie and probabilities proportional to the per-node ``weights``."""
        with np.errstate(divide="ignore"):
            return PieceModel(self.branches, np.log(weights / weights.sum()))


def load_pieces(path: str) -> PieceModel:
    """Load the pieces of a SentencePiece model, weighted by their scores.

    Unigram scores are log-probabilities and are used directly. BPE scores are negated ranks and are
    converted to probabilities using Zipf's law; whitespace pieces, which BPE models leave unranked,
    are ranked by ID. Every byte is added as a fallback piece with the minimum weight, so that any
    text can be segmented. The end-of-text marker gets the weight of the 100th most likely piece.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, scores.round()):
        weights = 1 / (1 + np.where(-scores < len(model), -scores, np.arange(len(ids))))
    else:
        weights = np.exp(scores)
    default_weights = {bytes([byte]): weights.min() for byte in range(256)} | {
        END_OF_TEXT: np.sort(weights)[-100:][0]
    }
    encoded_pieces = (
        model.id_to_piece(piece_id).replace("▁", " ").encode() for piece_id in ids
    )
    return PieceModel.of(default_weights | dict(zip(encoded_pieces, weights)))


class Lattice:
    """Segmentation lattice for a batch of words, each prefixed with a space. An empty word marks end of text."""

    def __init__(self, model: PieceModel, words: pa.Array) -> None:
        texts = Texts.of(words)
        sizes = np.diff(texts.bounds)
        self._model, self._ends_text = model, sizes == 0
        # Each word has a node before its leading space, one before each byte, and a final node with no outgoing edge.
        self._word, depth = expand_ranges(0, sizes + 2)
        self._first = np.flatnonzero(depth == 0)
        self._last = np.cumsum(sizes + 2) - 1
        has_next_byte = depth <= sizes[self._word]
        next_bytes = np.full(len(depth), ord(" "))
        next_bytes[has_next_byte & (depth > 0)] = texts.data

        edges = []
        starts = np.flatnonzero(has_next_byte)
        ends = starts
        trie_nodes = np.zeros(len(starts), np.int64)
        while len(starts):
            trie_nodes = model.branches.get_indexer(256 * trie_nodes + next_bytes[ends])
            ends = ends + 1
            is_piece = (trie_nodes >= 0) & np.isfinite(
                model.log_probabilities[trie_nodes]
            )
            edges.append(
                np.stack(
                    [starts[is_piece], ends[is_piece], trie_nodes[is_piece]],
                    dtype=np.int32,
                )
            )
            can_extend = (trie_nodes >= 0) & has_next_byte[ends]
            starts = starts[can_extend]
            ends = ends[can_extend]
            trie_nodes = trie_nodes[can_extend]

        edges = np.concatenate(edges, axis=1)
        edge_depths = depth.astype(np.min_scalar_type(depth.max()))[edges[0]]
        self._starts, self._ends, self._pieces = edges[
            :, np.argsort(edge_depths, kind="stable")
        ]
        self._scores = model.log_probabilities[self._pieces]
        self._layers = np.append(0, np.cumsum(np.bincount(edge_depths)))

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log-probability of each word."""
        return np.where(
            self._ends_text,
            self._model.log_probabilities[0],
            self._forward()[self._last],
        )

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each trie node's piece, with words weighted by ``word_counts``."""
        forward = self._forward()
        backward = self._backward()
        word_ids = self._word[self._starts]
        posteriors = np.exp(
            forward[self._starts]
            + self._scores
            + backward[self._ends]
            - forward[self._last][word_ids]
        )
        edge_counts = posteriors * np.where(self._ends_text, 0, word_counts)[word_ids]
        piece_counts = np.bincount(self._pieces, edge_counts, len(self._model.branches))
        piece_counts[0] = word_counts[self._ends_text].sum()
        return piece_counts

    def _forward(self) -> np.ndarray:
        return self._sweep(
            self._first, self._starts, self._ends, pairwise(self._layers)
        )

    def _backward(self) -> np.ndarray:
        return self._sweep(
            self._last,
            self._ends,
            self._starts,
            zip(self._layers[-2::-1], self._layers[:0:-1]),
        )

    def _sweep(
        self,
        initial_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        layers,
    ) -> np.ndarray:
        """Return the log-sum-exp of the scores of all paths from an initial node to each node.

        Each layer is the index range of the edges that start at the same depth.
        """
        log_sums = np.full(len(self._word), -np.inf)
        log_sums[initial_nodes] = 0
        for start, end in layers:
            np.logaddexp.at(
                log_sums,
                targets[start:end],
                log_sums[sources[start:end]] + self._scores[start:end],
            )
        return log_sums
