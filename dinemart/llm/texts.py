"""Flat array representations of text batches and their words, so tasks avoid Python loops over characters or words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from dinemart.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    to_list_array,
    mix64,
    to_struct_array,
    offsets_to_row_indices,
)


def byte_class(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_class(b" \t\n\v\f\r")
# ASCII letters and digits, plus all non-ASCII bytes.
ALPHANUMERIC = byte_class(
    bytes(byte for byte in range(256) if byte > 127 or chr(byte).isalnum())
)

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    Attributes:
        starts, ends: Byte offsets of each word in the batch.
        bounds: Offsets of each text into the word arrays.
        ids: Index of each word in ``distinct``.
        distinct: The unique words, as bytes.
    """

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray
    distinct: pa.Array

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return self.bounds[1:][offsets_to_row_indices(self.bounds)] - np.arange(
            len(self.ids)
        )

    def gram_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        word_hashes = hash_strings(self.distinct)[self.ids]
        remaining = self.remaining()
        ngram_hashes = word_hashes
        for shift in range(1, ngram_size):
            ngram_hashes = ngram_hashes * GOLDEN_GAMMA + np.roll(
                word_hashes, -shift
            ) * (remaining > shift)
        return mix64(ngram_hashes)


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes, with their byte offsets in ``bounds``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        """Return a view of the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(_LOWER_CASE[self.data], self.bounds)

    def code_points(self) -> np.ndarray:
        """Return the Unicode code points of all texts as a flat array."""
        return np.frombuffer(str(self.data, "utf-8").encode("utf-32-le"), np.uint32)

    def leading_bytes(self) -> np.ndarray:
        """Return a mask of the bytes that start a UTF-8 character."""
        return self.data & 0xC0 != 0x80

    def character_offsets(self) -> np.ndarray:
        """Return character boundaries as byte offsets into the batch."""
        return np.append(np.flatnonzero(self.leading_bytes()), len(self.data))

    def character_spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Convert sorted batch byte spans to a list of text-relative (start, end) code point offsets per text."""
        continuation_offsets = np.flatnonzero(~self.leading_bytes())
        bounds = np.searchsorted(starts, self.bounds)
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (self.bounds[offsets_to_row_indices(bounds)], starts, ends)
        )
        return to_list_array(
            to_struct_array(start=starts - text_starts, end=ends - text_starts), bounds
        )

    def words(self, word_bytes: np.ndarray) -> Words:
        """Split the texts into words, defined as runs of bytes in the ``word_bytes`` class."""
        return self.runs(word_bytes[self.data])

    def count_words(self, word_bytes: np.ndarray) -> np.ndarray:
        """Count the runs of bytes in the ``word_bytes`` class for each text."""
        return np.diff(
            np.searchsorted(self._spans(word_bytes[self.data])[0], self.bounds)
        )

    def runs(self, mask: np.ndarray) -> Words:
        """Return the contiguous runs of bytes selected by ``mask``. Runs never cross text boundaries."""
        starts, ends = self._spans(mask)
        encoded = (
            Texts(self.data[mask], sizes_to_offsets(ends - starts))
            .to_arrow()
            .dictionary_encode()
        )
        return Words(
            starts,
            ends,
            np.searchsorted(starts, self.bounds),
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )

    def _spans(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prev_selected = np.append(False, mask)
        next_selected = np.append(mask, False)
        is_boundary = prev_selected != next_selected
        is_boundary[self.bounds] = True
        return np.flatnonzero(is_boundary & next_selected), np.flatnonzero(
            is_boundary & prev_selected
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value in a binary array, deterministic across processes."""
    return np.fromiter(
        map(xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )
