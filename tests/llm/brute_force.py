"""Brute-force reference implementations of the corpus operators in plain Python."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations
from math import log10


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def word_ngrams(words: Sequence[str], ngram_size: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[start:] for start in range(ngram_size))))


def cluster_similar_texts(
    texts: Sequence[str | None], threshold: float = 0.8
) -> list[int]:
    """Label each text with the lowest index in its connected component of near-duplicates."""
    tokenized_texts = [split_on_whitespace(lower(text)) for text in texts]
    shingles = [
        Counter(word_ngrams(words, min(5, len(words)))) for words in tokenized_texts
    ]
    shingle_sets, labels = list(map(frozenset, shingles)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        is_similar = not shingle_sets[i].isdisjoint(shingle_sets[j]) and (
            (shingles[i] & shingles[j]).total() / (shingles[i] | shingles[j]).total()
            >= threshold
        )
        if is_similar or (texts[i] or "") == (texts[j] or ""):
            min_label, max_label = sorted([labels[i], labels[j]])
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def shaped_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    secrets = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, lower(text))
        if len(match[2]) >= 6
    ]
    for kind, pattern, min_length in [
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ]:
        secrets += [
            (kind, *match.span())
            for match in re.finditer(pattern, text or "")
            if len(match[0]) >= min_length
        ]
    return sorted(secrets, key=lambda secret: secret[1])


def find_ngram_overlaps(
    texts: Iterable[str | None],
    benchmark_items: Iterable[Sequence],
    ngram_size: int = 10,
) -> list[tuple[set, set]]:
    """Return each text's overlapping word positions and the IDs of the matching benchmark items."""
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, item_text in benchmark_items:
        for ngram in word_ngrams(
            normalized_words(item_text),
            min(ngram_size, len(normalized_words(item_text))),
        ):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    overlaps = []
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for text in texts:
        positions, item_ids = set(), set()
        for length in ngram_lengths:
            for start, ngram in enumerate(word_ngrams(normalized_words(text), length)):
                if ngram in item_ids_by_ngram:
                    positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        overlaps.append((positions, item_ids))
    return overlaps


def quality_measures(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigram_counts = Counter(word_ngrams(words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(word_ngrams(words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def compute_unigram_scores(
    texts: Sequence[str | None], train_mask: Sequence[bool]
) -> list[tuple[int, int, int, float]]:
    tokenized_texts = [[*split_on_whitespace(lower(text)), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_train in zip(tokenized_texts, train_mask)
        if is_train
        for token in tokens
    )
    total = counts.total()
    denominator = counts.total() + len(counts) + 1
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(log10((counts[t] + 1) / denominator) for t in tokens),
        )
        for tokens in tokenized_texts
    ]


def find_license_phrases(text: str | None) -> list[tuple[int, str]]:
    license_by_phrase = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    indexed_ngrams = [
        pair
        for size in (2, 3)
        for pair in enumerate(map(" ".join, word_ngrams(normalized_words(text), size)))
    ]
    return [
        (start, license_by_phrase[ngram])
        for start, ngram in indexed_ngrams
        if ngram in license_by_phrase
    ]
