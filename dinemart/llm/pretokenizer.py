r"""Pre-tokenization for byte-level BPE: split texts into the words within which merges are applied.

This is a vectorized, batch-level equivalent of the following pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from dinemart.llm.arrays import expand_ranges
from dinemart.llm.texts import Texts

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# One representative per character class: letter, number and other non-whitespace. The fourth class is whitespace.
_CLASS_MEMBERS = "a1!"
_SPACE = len(_CLASS_MEMBERS)


class Pretokenizer:
    """Splits texts into words. Each of ``special_tokens`` is a single word and terminates the preceding text."""

    def __init__(self, special_tokens: Iterable[bytes]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._classes: dict[int, int] = {}

    def word_bounds(self, texts: Texts) -> np.ndarray:
        """Return word boundaries as byte offsets into the batch. Every byte belongs to a word."""
        code_points = texts.code_points()
        offsets = texts.character_offsets()
        special_spans = np.searchsorted(offsets, self._special_spans(texts))
        # Pad the arrays so that the contraction lookahead stays in bounds.
        classes = np.pad(self._classify(code_points), (0, 3))
        code_points = np.pad(code_points, (0, 3))
        is_break = np.zeros(len(code_points), bool)
        is_break[np.searchsorted(offsets, texts.bounds)] = is_break[special_spans] = (
            True
        )

        is_start = is_break | (classes != np.roll(classes, 1))
        # Split off the last whitespace character before a word. If it is a plain space, attach it to that word.
        is_space = classes == _SPACE
        last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_break[1:])
        is_start[last_spaces] = True
        is_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for shift, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + shift] == ord(letter))
                    & ~is_break[matches + shift]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        is_start[
            expand_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )[1]
        ] = False
        return offsets[is_start[: len(offsets)]]

    def _special_spans(self, texts: Texts) -> np.ndarray:
        data, spans = texts.data.tobytes(), []
        if self._special and self._special.search(data):
            spans = [
                match.span()
                for bounds in pairwise(texts.bounds)
                for match in self._special.finditer(data, *bounds)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Regex engines support different Unicode versions, so this probes the tokenizers library to see
        which class representative it groups with each character. Results are cached per code point.
        """
        counts = np.bincount(code_points)
        splitter = ByteLevel(add_prefix_space=False)
        lookup = np.zeros(len(counts), np.uint8)
        for code_point in np.flatnonzero(counts).tolist():
            if code_point not in self._classes:
                in_class = [
                    len(splitter.pre_tokenize_str(member + chr(code_point))) == 1
                    for member in _CLASS_MEMBERS
                ]
                self._classes[code_point] = [*in_class, True].index(True)
            lookup[code_point] = self._classes[code_point]
        return lookup[code_points]
