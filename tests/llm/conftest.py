"""Shared vocabulary and corpus fixtures."""

import os
import random

import pytest
from tokenizers import Tokenizer

from dinemart.llm.bpe import Vocabulary, load_vocabulary
from dinemart.llm.lattice import PieceModel, load_pieces
from dinemart.llm.vocabularies import BYTE_BPE_FILE, SENTENCEPIECE_FILE, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, junk, prose, write_corpus


@pytest.fixture(scope="session")
def vocabulary_folder() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def vocabulary(vocabulary_folder: str) -> Vocabulary:
    return load_vocabulary(vocabulary_path(BYTE_BPE_FILE, vocabulary_folder))


@pytest.fixture(scope="session")
def tokenizer(vocabulary_folder: str) -> Tokenizer:
    """The byte-level BPE vocabulary loaded with the ``tokenizers`` library."""
    return Tokenizer.from_file(vocabulary_path(BYTE_BPE_FILE, vocabulary_folder))


@pytest.fixture(scope="session")
def pieces(vocabulary_folder: str) -> PieceModel:
    return load_pieces(vocabulary_path(SENTENCEPIECE_FILE, vocabulary_folder))


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory, vocabulary_folder: str) -> str:
    """A directory with quality-labelled texts, edge-case texts, and a benchmark that overlaps some of each."""
    rng = random.Random(0)
    prose_texts = [prose(rng, 120) for _ in range(40)]
    junk_texts = [junk(rng, 120) for _ in range(20)]
    labels = [
        (doc_id, int(doc_id < len(prose_texts)), 0)
        for doc_id in range(len(prose_texts) + len(junk_texts))
    ] + [(60, None, None)]
    benchmark_items = [
        (10, " ".join(prose_texts[0].split()[5:40])),
        (9, prose_texts[0][:200].upper()),
        (2, "Cc, BY"),
        (3, None),
        (4, "..."),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        [*prose_texts, *junk_texts, *EDGE_CASE_TEXTS],
        labels,
        benchmark_items,
    )
