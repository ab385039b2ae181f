"""Byte-level BPE encoding and decoding with a pretrained vocabulary, using a trie of words.

Dropping the last token of an encoding leaves the encoding of the bytes before that token. The state
of a prefix is therefore just its last token: the only token that ends the prefix and would not merge
with the last token of the preceding bytes. Each task inserts its distinct uncached words into a trie
and propagates these states depth first, so every shared prefix is encoded only once.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, length, lit, substring
from pyspark.sql.types import BinaryType

from dinemart.errors import SettingError
from dinemart.llm.arrays import sizes_to_offsets, to_list_array, expand_ranges
from dinemart.llm.batches import with_kernel_columns
from dinemart.llm.frames import sanitize_text
from dinemart.llm.pretokenizer import Pretokenizer
from dinemart.llm.texts import Texts

# A task resets all of its caches once the cached words exceed this many bytes.
REMEMBERED_BYTES = 12 << 20

_PACKED_ID_DTYPE = np.dtype("<u4")
_WORD_START = -1


class Vocabulary:
    """The tokens and merge rules of a byte-level BPE model.

    Attributes:
        spellings: The byte sequence of each token, indexed by id.
        sizes: The length of each token in bytes.
        special: The ids of the special tokens, which are matched literally wherever they occur.
        ids: The id of every byte sequence that is reachable through merges.
    """

    def __init__(
        self,
        token_bytes: list[bytes],
        special_tokens: dict[bytes, int],
        merges: Iterable[tuple[int, ...]],
    ) -> None:
        self.spellings = token_bytes
        self.special = special_tokens
        self.sizes = np.array([len(piece) for piece in token_bytes])
        self.ids = {
            piece: token for token, piece in enumerate(token_bytes) if len(piece) == 1
        }
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = [(-1, -1, -1)] * len(token_bytes)
        for rank, (left, right, merged) in enumerate(merges):
            if (
                token_bytes[left] in self.ids
                and token_bytes[right] in self.ids
                and self.stay_apart(left, right)
            ):
                self._ranks[left, right] = rank
                self._origins[merged] = (rank, left, right)
                self.ids[token_bytes[merged]] = merged

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode back to the same two tokens.

        Undoes their merges, latest first, looking for a step at which the pair at the boundary
        would have merged instead. Merges of equal rank are applied left to right.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


class Trie(NamedTuple):
    """An array-backed trie with its nodes in depth-first order.

    Attributes:
        depths: The length of each node's prefix.
        places: The offset in the word buffer of each prefix's last byte, in the first word with that prefix.
        paths: The node index for each byte of each word.
    """

    depths: np.ndarray
    places: np.ndarray
    paths: np.ndarray

    @classmethod
    def of(cls, words: Texts) -> "Trie":
        """Build a trie from sorted words. Each word adds nodes after its common prefix with the previous word."""
        sizes = np.diff(words.bounds)
        word_idx, depths = expand_ranges(1, sizes)
        positions = np.arange(len(word_idx))
        prev_sizes = np.append(0, sizes)[word_idx]
        mismatch_counts = sizes_to_offsets(
            (depths > prev_sizes) | (words.data != words.data[positions - prev_sizes])
        )
        is_new = mismatch_counts[1:] > mismatch_counts[words.bounds][word_idx]
        # A byte that adds no node reuses the most recent node at the same depth.
        by_depth = np.argsort(
            depths.astype(np.min_scalar_type(sizes.max(initial=0))), kind="stable"
        )
        paths = np.empty_like(positions)
        paths[by_depth] = (
            np.cumsum(is_new)[
                by_depth[np.maximum.accumulate(positions * is_new[by_depth])]
            ]
            - 1
        )
        return cls(depths[is_new], positions[is_new], paths)


class Encoder:
    """A BPE encoder that caches word encodings across the batches of one task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._pretokenizer = Pretokenizer(vocabulary.special)
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        word_offsets = self._pretokenizer.word_bounds(texts)
        words = Texts(texts.data, word_offsets).to_arrow().dictionary_encode()
        cache_indices = self._learn(words.dictionary)
        packed = Texts.of(self._encodings.take(cache_indices[words.indices.to_numpy()]))
        return (
            packed.data.view(np.uint32),
            packed.bounds[np.searchsorted(word_offsets, texts.bounds)] // 4,
        )

    def _forget(self) -> None:
        special_tokens = self.vocabulary.special
        self._words = pa.array(list(special_tokens), pa.large_binary())
        self._encodings = pa.array(
            [np.uint32(token).tobytes() for token in special_tokens.values()],
            pa.large_binary(),
        )
        # Memoizes, for each token, whether it can follow a given previous token.
        self._follows: dict[int, dict[int, bool]] = defaultdict(
            partial(dict, {_WORD_START: True})
        )
        # Maps a last token and the next byte to the token they produced before, which is usually right again.
        self._hints: dict[int, dict[int, tuple]] = defaultdict(dict)

    def _learn(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every input word."""
        if self._words.nbytes > REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(distinct_words.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        self._encodings = pa.concat_arrays(
            [
                self._encodings,
                self._encode_sorted(Texts.of(distinct_words.take(misses))),
            ]
        )
        return cache_indices

    def _encode_sorted(self, words: Texts) -> pa.Array:
        """Return the packed ids of each word by backtracking through the last tokens on its trie path."""
        trie = Trie.of(words)
        last = np.fromiter(self._walk(trie, words), np.uint32, len(trie.depths))[
            trie.paths
        ]
        starts = words.bounds[:-1]
        ends = words.bounds[1:]
        is_token_end = np.zeros(len(last), bool)
        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - self.vocabulary.sizes[last[ends - 1]]
            starts, ends = starts[starts < ends], ends[starts < ends]
        return Texts(
            last[is_token_end].view(np.uint8),
            4 * sizes_to_offsets(is_token_end)[words.bounds],
        ).to_arrow()

    def _walk(self, trie: Trie, words: Texts) -> Iterator[int]:
        """Yield each node's last token, depth first. ``last[n]`` holds it for the current path's first n bytes."""
        data = words.data.tobytes()
        hints = self._hints
        no_hint = (None, 0, {})
        last = [_WORD_START] * (trie.depths.max(initial=0) + 1)
        for depth, position in zip(memoryview(trie.depths), memoryview(trie.places)):
            token, size, can_follow = hints[last[depth - 1]].get(
                data[position], no_hint
            )
            if not can_follow.get(last[depth - size]):
                token = self._last_token(data, position + 1, depth, last)
            last[depth] = token
            yield token

    def _last_token(self, data: bytes, end: int, depth: int, last: list[int]) -> int:
        """Find the unique token that ends a prefix and can follow the last token of the preceding bytes."""
        vocabulary = self.vocabulary
        for size in range(1, depth + 1):
            if (token := vocabulary.ids.get(data[end - size : end])) is not None:
                can_follow = self._follows[token]
                prev_token = last[depth - size]
                if prev_token not in can_follow:
                    can_follow[prev_token] = vocabulary.stay_apart(prev_token, token)
                if can_follow[prev_token]:
                    break
        if size <= len(vocabulary.spellings[last[depth - 1]]) + 1:
            self._hints[last[depth - 1]][data[end - 1]] = token, size, can_follow
        return token


def load_vocabulary(path: str) -> Vocabulary:
    """Read a plain byte-level BPE model in the JSON format of the tokenizers library."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported = [
        config["normalizer"],
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (
        model["type"] != "BPE"
        or pretokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise SettingError(f"{path} is not a plain byte-level BPE model")

    # The file stores printable, non-space Latin-1 bytes as is, and maps the rest, in order, to U+0100 onward.
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)).difference(printable_bytes)), 256)
    )
    ids = model["vocab"]
    special_tokens = {token["content"].encode(): token["id"] for token in added_tokens}
    id_to_bytes = {token: piece for piece, token in special_tokens.items()}
    for token_text, token in ids.items():
        if token not in id_to_bytes:
            id_to_bytes[token] = token_text.translate(unicode_to_byte).encode("latin-1")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = ((ids[left], ids[right], ids[left + right]) for left, right in pairs)
    return Vocabulary(
        [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)],
        special_tokens,
        merges,
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text", packed: bool = False
) -> DataFrame:
    """Tokenize each text in full, adding its token ``ids`` and the token count ``n_tokens``.

    The ids are an array or, if ``packed``, little-endian uint32 bytes as read by training data loaders.
    Null and empty texts have no tokens. No special tokens are added, but any in the text get their ids.
    """
    schema = f"ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return with_kernel_columns(
        docs, partial(_encode, Encoder(vocabulary), packed), schema, sanitize_text(text)
    )


def decode(docs: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Decode array or packed token ids into a ``decoded`` text column.

    A null input decodes to an empty string, and individual null or unknown ids are skipped. Invalid
    UTF-8, such as when the ids end mid-character, becomes the replacement character.
    """
    token_bytes = pa.array([*vocabulary.spellings, b""], pa.large_binary())
    if isinstance(docs.select(ids).schema[0].dataType, BinaryType):
        column = coalesce(substring(ids, 1, length(ids) - length(ids) % 4), lit(b""))
    else:
        column = coalesce(col(ids).cast("array<long>"), array())
    return with_kernel_columns(
        docs, partial(_decode, token_bytes), "decoded string", column
    )


def _encode(encoder: Encoder, packed: bool, strings: pa.Array) -> tuple:
    ids, offsets = encoder.encode(Texts.of(strings))
    column = (
        Texts(ids.astype(_PACKED_ID_DTYPE).view(np.uint8), 4 * offsets).to_arrow()
        if packed
        else to_list_array(ids, offsets)
    )
    return column, np.diff(offsets)


def _decode(token_bytes: pa.Array, column: pa.Array) -> tuple:
    if pa.types.is_list(column.type):
        ids = column.flatten().fill_null(-1).to_numpy().view(np.uint64)
        offsets = sizes_to_offsets(column.value_lengths())
    else:
        packed = Texts.of(column)
        ids = packed.data.view(_PACKED_ID_DTYPE)
        offsets = packed.bounds // 4
    tokens = Texts.of(token_bytes.take(np.minimum(ids, len(token_bytes) - 1)))
    text_bytes = Texts(tokens.data, tokens.bounds[offsets]).to_arrow().to_pylist()
    return ([data.decode(errors="replace") for data in text_bytes],)
