"""Test BPE encoding and decoding against the tokenizers library and a naive pairwise merge."""

import random
import struct
from itertools import pairwise, product

import pyarrow as pa
import pytest

from dinemart.errors import SettingError
from dinemart.llm import bpe
from dinemart.llm.bpe import Encoder, Trie, Vocabulary, decode, encode, load_vocabulary
from dinemart.llm.texts import Texts
from dinemart.llm.vocabularies import vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted_by_id
from tests.support import make_df

FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ll",
    "D",
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "aa",
    "é",
    "1",
    "٣",
    "!",
    "-",
    "=",
    "\x1c",
]
FRAGMENTS += ["\x85", "\xa0", "\0", "😀", "中", "the", "ing", "<|", "<|endoftext|>"]


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(Texts.of(pa.array(texts)))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def test_token_ids_match_reference_tokenizer_after_cache_eviction(
    vocabulary, tokenizer, monkeypatch
):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 10_000)
    rng = random.Random(0)
    encoder = Encoder(vocabulary)
    for _ in range(5):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(2_000)
        ]
        assert encode_texts(encoder, texts) == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_unicode_tokenization_matches_reference_tokenizer(vocabulary, tokenizer):
    codes = [*range(0x3100), *range(0xE000, 0x33500, 11)]
    texts = [
        "".join(f"{chr(code)}'s " for code in codes[start : start + 50])
        for start in range(0, len(codes), 50)
    ]
    assert encode_texts(Encoder(vocabulary), texts) == [
        tokenizer.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoding_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    token_bytes = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(range(len(token_bytes)), k=2)
        if token_bytes[left] + token_bytes[right] not in token_bytes:
            merges.append((left, right, len(token_bytes)))
            token_bytes.append(token_bytes[left] + token_bytes[right])

    def apply_merges(word: str) -> list[int]:
        tokens = ["ab".index(letter) for letter in word]
        for left, right, token in merges:
            while (left, right) in (pairs := list(pairwise(tokens))):
                index = pairs.index((left, right))
                tokens[index : index + 2] = [token]
        return tokens

    words = [
        "".join(letters)
        for length in range(1, 9)
        for letters in product("ab", repeat=length)
    ]
    rng.shuffle(words)
    assert encode_texts(Encoder(Vocabulary(token_bytes, {}, merges)), words) == list(
        map(apply_merges, words)
    )


def test_trie_stores_unique_prefixes_in_depth_first_order():
    words = sorted([b"tea", b"team", b"t", b"teams", b"ten", b"a", b"teapot", b"sea"])
    trie = Trie.of(Texts.of(pa.array(words)))
    data = b"".join(words)
    nodes = [
        data[offset + 1 - depth : offset + 1]
        for depth, offset in zip(trie.depths, trie.places)
    ]
    prefixes = [word[:length] for word in words for length in range(1, len(word) + 1)]
    assert (
        nodes == sorted(set(prefixes))
        and [nodes[node] for node in trie.paths] == prefixes
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_texts_round_trip_exactly(spark, vocabulary, tokenizer, packed):
    for row in decode(
        encode(documents(spark, EDGE_CASE_TEXTS), vocabulary, packed=packed), vocabulary
    ).collect():
        ids = tokenizer.encode(row.text or "").ids
        assert row.ids == (struct.pack(f"<{len(ids)}I", *ids) if packed else ids)
        assert (row.n_tokens, row.decoded) == (len(ids), row.text or "")


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(256), 50_256, 60_000], k=rng.randrange(6))
        for _ in range(500)
    ]
    df = make_df(
        spark,
        "doc_id int, ids array<int>",
        enumerate([*id_lists, None, [None, -5, 64]]),
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "a"]
    assert [
        row.decoded for row in collect_sorted_by_id(decode(df, vocabulary))
    ] == expected


def test_load_vocabulary_rejects_non_byte_level_model(vocabulary_folder):
    with pytest.raises(SettingError, match="byte-level"):
        load_vocabulary(vocabulary_path("word_bpe_49k.json", vocabulary_folder))
