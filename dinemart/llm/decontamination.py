"""Detect benchmark contamination in training texts by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of a text, the word n-gram with the minimum hash is selected as a fingerprint. The
choice depends only on the window, so a document and a benchmark item that share a window also share a
fingerprint at the same position in it. Fingerprints include their surrounding words. They are joined on
hash, and each hit is expanded to the few windows that contain its n-gram; a window matches if an item
has the same words around the same fingerprint. The result is exact: no shared window is missed, and hash
collisions cause no false matches. The benchmark side of both joins is unique on the join key, so a
phrase common to many items and many documents never causes a many-to-many join.

A size-bounded bitmap of the benchmark's fingerprints filters out nearly all corpus fingerprints
before the join. A larger benchmark only raises the filter's false positive rate.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
)

from dinemart.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    expand_ranges,
    to_struct_array,
    offsets_to_row_indices,
)
from dinemart.llm.batches import with_kernel_columns
from dinemart.llm.frames import (
    text_digest,
    sanitize_text,
    with_findings,
    temp_column_name,
)
from dinemart.llm.texts import ALPHANUMERIC, Texts, Words
from dinemart.operators.joins import lookup_join
from dinemart.sources.scratch import materialize_with_metric

WINDOW_WORDS = 10
NGRAM_WORDS = 6

# The bitmap has this many 64-bit slots per benchmark fingerprint, capped at 32 MB.
SLOTS_PER_FINGERPRINT = 32
MOST_SLOTS = 1 << 22

# ``context`` holds the words of all windows containing the n-gram, and ``start`` is the position of its first word.
_FINGERPRINTS_SCHEMA = "fingerprints array<struct<hash long, window int, start int, context array<string>>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    ngram_size: int = NGRAM_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add columns describing each text's overlap with a ``benchmark`` of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared ignoring ASCII case. A
    word is a hit if it is part of a match of ``window`` consecutive words of an item, or of an entire
    shorter item. The added columns are ``n_words``, ``n_hit``, ``hit_spans`` (start and exclusive end,
    as word offsets), ``item_ids`` (distinct and sorted) and ``contaminated``.

    Null and empty texts have no words, in either input. An item with a null id produces hits but is not
    listed. Duplicate items count once, and duplicate documents all get the same result.
    """
    overlap_col = temp_column_name()
    joined = with_findings(
        docs,
        text_digest(text),
        _find_overlaps(docs, benchmark, window, ngram_size, text),
        overlap_col,
    )
    columns = {
        "n_hit": coalesce(f"{overlap_col}.n_hit", lit(0)),
        "hit_spans": coalesce(f"{overlap_col}.hit_spans", array()),
        "item_ids": coalesce(f"{overlap_col}.item_ids", array()),
        "contaminated": isnotnull(overlap_col),
    }
    return (
        with_kernel_columns(joined, _count_words, "n_words long", sanitize_text(text))
        .withColumns(columns)
        .drop(overlap_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    ngram_size: int = NGRAM_WORDS,
    text: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, leaving the rest unchanged."""
    overlap_col = temp_column_name()
    items_without_ids = benchmark.select(
        "text", lit(None).cast("long").alias("item_id")
    )
    overlaps = _find_overlaps(docs, items_without_ids, window, ngram_size, text).select(
        "digest", "n_hit"
    )
    return (
        with_findings(docs, text_digest(text), overlaps, overlap_col)
        .filter(isnull(overlap_col))
        .drop(overlap_col)
    )


def winnow(words: Words, window: int, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the n-grams with the minimum hash in some window (leftmost on ties)."""
    hashes = words.gram_hashes(ngram_size)
    starts = np.flatnonzero(words.remaining() >= window)
    is_selected = np.zeros(len(hashes), bool)
    if len(starts):
        is_selected[
            starts
            + sliding_window_view(hashes, window - ngram_size + 1).argmin(axis=1)[
                starts
            ]
        ] = True
    return np.flatnonzero(is_selected), (hashes[is_selected] + window).view(np.int64)


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, ngram_size: int, text: str
) -> DataFrame:
    """Return ``n_hit``, ``hit_spans`` and ``item_ids`` for each contaminated text, keyed by ``digest``."""
    items = with_kernel_columns(
        benchmark,
        partial(_item_fingerprints, window, ngram_size),
        _FINGERPRINTS_SCHEMA,
        sanitize_text("text"),
    )
    items = items.select("item_id", inline("fingerprints"))
    items, (num_fingerprints, window_sizes) = materialize_with_metric(
        items, struct(count("*"), collect_set("window"))
    )

    kernel = partial(
        _document_fingerprints,
        window_sizes or [window],
        ngram_size,
        _build_bitmap(items, num_fingerprints),
    )
    probes = with_kernel_columns(
        docs.select(sanitize_text(text).alias("text")),
        kernel,
        _FINGERPRINTS_SCHEMA,
        col("text"),
    )
    probes = probes.filter(F.size("fingerprints") > 0).select(
        text_digest("text").alias("digest"), "fingerprints"
    )
    probes = probes.distinct().select("digest", inline("fingerprints"))

    candidates = lookup_join(probes, items.select("hash").distinct(), "hash", "semi")
    item_passages = (
        _expand_to_windows(items)
        .groupBy("hash", "passage")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    matches = lookup_join(
        _expand_to_windows(candidates), item_passages, ["hash", "passage"]
    )

    spans = collect_set(
        struct("start", (col("start") + col("window") - 1).alias("last"))
    )
    positions = _sorted_union(
        transform(spans, lambda span: sequence(span["start"], span["last"]))
    )
    overlaps = matches.groupBy("digest").agg(
        positions.alias("places"),
        _sorted_union(collect_set("item_ids")).alias("item_ids"),
    )
    n_hit = F.size("places").cast("long")
    return overlaps.select(
        "digest",
        n_hit.alias("n_hit"),
        _collapse_to_ranges("places").alias("hit_spans"),
        "item_ids",
    )


def _build_bitmap(fingerprints: DataFrame, num_fingerprints: int) -> np.ndarray:
    """Build a bitmap of 64-bit slots with a bit set for each fingerprint."""
    bitmap = np.zeros(
        min(MOST_SLOTS, SLOTS_PER_FINGERPRINT * num_fingerprints + 1), np.int64
    )
    slot = pmod(shiftright("hash", 6), lit(len(bitmap))).alias("slot")
    slot_masks = (
        fingerprints.groupBy(slot)
        .agg(expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits"))
        .toArrow()
    )
    bitmap[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return bitmap


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint's context into one row per window, with its ``start`` and its words as ``passage``."""
    shifted = fingerprints.withColumn(
        "shift", explode(sequence(lit(0), F.size("context") - col("window")))
    )
    passage = array_join(F.slice("context", col("shift") + 1, "window"), " ")
    return shifted.withColumns(
        {"start": col("start") + col("shift"), "passage": passage}
    ).drop("context", "shift")


def _sorted_union(arrays: Column) -> Column:
    """Flatten nested arrays into a sorted array of distinct values."""
    return sort_array(array_distinct(flatten(arrays)))


def _collapse_to_ranges(positions_col: str) -> Column:
    """Collapse sorted distinct integers into half-open ranges."""
    next_positions = transform(positions_col, lambda position: position + 1)
    starts = array_except(positions_col, next_positions)
    ends = array_except(next_positions, positions_col)
    return arrays_zip(starts.alias("start"), ends.alias("end"))


def _words(strings: pa.Array) -> Words:
    return Texts.of(strings).lower().words(ALPHANUMERIC)


def _count_words(strings: pa.Array) -> tuple:
    return (Texts.of(strings).count_words(ALPHANUMERIC),)


def _item_fingerprints(window: int, ngram_size: int, strings: pa.Array) -> tuple:
    """Fingerprint benchmark items. An item shorter than ``window`` uses its own length as the window size."""
    words, by_window = _words(strings), {}
    item_window = np.minimum(np.diff(words.bounds), window)[
        offsets_to_row_indices(words.bounds)
    ]
    for size in {window, *np.unique(item_window).tolist()}:
        positions, hashes = winnow(words, size, min(ngram_size, size))
        by_window[size] = (
            positions[item_window[positions] == size],
            hashes[item_window[positions] == size],
        )
    return (_with_context(words, ngram_size, by_window),)


def _document_fingerprints(
    window_sizes: list[int], ngram_size: int, bitmap: np.ndarray, strings: pa.Array
) -> tuple:
    """Fingerprint documents at every window size in the benchmark, keeping the hashes that pass the bitmap filter."""
    words, by_window = _words(strings), {}
    for size in window_sizes:
        positions, hashes = winnow(words, size, min(ngram_size, size))
        in_bitmap = bitmap[(hashes >> 6) % len(bitmap)] >> (hashes & 63) & 1 == 1
        by_window[size] = positions[in_bitmap], hashes[in_bitmap]
    return (_with_context(words, ngram_size, by_window),)


def _with_context(
    words: Words, ngram_size: int, by_window: dict[int, tuple[np.ndarray, np.ndarray]]
) -> pa.Array:
    """Return the fingerprints of each text, along with the words of every window that contains them."""
    positions, hashes = map(np.concatenate, zip(*by_window.values()))
    window_sizes = np.repeat(
        list(by_window), [len(selected) for selected, _ in by_window.values()]
    )
    order = np.argsort(positions, kind="stable")
    positions = positions[order]
    hashes = hashes[order]
    window_sizes = window_sizes[order]
    text_idx = np.searchsorted(words.bounds, positions, "right") - 1
    starts = np.maximum(
        positions + np.minimum(window_sizes, ngram_size) - window_sizes,
        words.bounds[text_idx],
    )
    sizes = np.minimum(positions + window_sizes, words.bounds[text_idx + 1]) - starts
    context = to_list_array(
        words.distinct.take(words.ids[expand_ranges(starts, sizes)[1]]),
        sizes_to_offsets(sizes),
    )
    fingerprints = to_struct_array(
        hash=hashes,
        window=window_sizes,
        start=starts - words.bounds[text_idx],
        context=context,
    )
    return to_list_array(fingerprints, np.searchsorted(positions, words.bounds))
