"""Document token counts, broken down by field or section.

Tokens can cross section boundaries, so encoding sections separately gives counts that do not add
up to what a model sees. Instead, each document is encoded once, each token's character span is
joined to the sections it overlaps, and an assignment rule selects one of them.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    lit,
    nullif,
    regexp_instr,
    struct,
    substring_index,
    when,
)

from dinemart.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    expand_ranges,
    to_struct_array,
    row_sums,
    offsets_to_row_indices,
)
from dinemart.llm.batches import with_kernel_columns
from dinemart.llm.bpe import Encoder, Vocabulary
from dinemart.llm.frames import sanitize_text
from dinemart.llm.texts import Texts

ASSIGNMENT_RULES = ("majority", "first", "last")

_SECTION_SCHEMA = "name string, start long, end long"
_COUNTS_SCHEMA = f"n_tokens long, n_crossing long, n_outside long, section_tokens array<struct<{_SECTION_SCHEMA}, n_tokens long>>"


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column,
    rule: str = "majority",
    text_col: str = "text",
) -> DataFrame:
    """Add each text's ``n_tokens`` and a ``section_tokens`` array with the ``n_tokens`` of each section.

    ``sections`` is an array of (name, start, end) in code points, end exclusive. Sections may be
    unordered, leave gaps or overlap. Each token is assigned to the overlapping section that contains
    the most of its characters (rule ``majority``), the earliest (``first``) or the latest
    (``last``). Ties go to the section listed first. ``n_crossing`` counts tokens that only partially
    overlap a section. ``n_outside`` counts tokens outside all sections, so it and the section counts
    sum to ``n_tokens``.

    Null or empty texts have no tokens, and a null array has no sections. A section gets no tokens if
    it is null, empty, reversed, outside the text or has a null bound.
    """
    if rule not in ASSIGNMENT_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ASSIGNMENT_RULES)}")
    section_array = coalesce(
        sections.cast(f"array<struct<{_SECTION_SCHEMA}>>"), array()
    )
    return with_kernel_columns(
        docs,
        partial(_count_batch, Encoder(vocabulary), rule),
        _COUNTS_SCHEMA,
        sanitize_text(text_col),
        section_array,
    )


def concat_fields_with_sections(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated fields and one section per field, excluding separators. Nulls are treated as empty."""
    values = {name: coalesce(value, lit("")) for name, value in fields.items()}
    sections, start = [], lit(0)
    for name, value in values.items():
        sections.append(_section_struct(name, start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    return concat_ws(separator, *values.values()), array(*sections)


def split_prose_sections(text_col: str = "text") -> Column:
    """Split plain prose into ``lead``, ``body`` and ``closing`` sections that cover the whole text.

    The lead is the first sentence or line, including its terminating whitespace. The closing is
    everything after the last line break.
    """
    text = sanitize_text(text_col)
    length = F.length(text)
    lead_end = coalesce(
        nullif(regexp_instr(text, lit(r"(?<=[.!?])\s|\n")), lit(0)), length
    )
    body_end = when(
        text.contains("\n"), length - F.length(substring_index(text, "\n", -1))
    ).otherwise(length)
    bounds = [lit(0), lead_end, body_end, length]
    return array(*map(_section_struct, ("lead", "body", "closing"), bounds, bounds[1:]))


def _section_struct(name: str, start: Column, end: Column) -> Column:
    return struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))


def _count_batch(
    encoder: Encoder, rule: str, strings: pa.Array, sections: pa.Array
) -> tuple:
    texts = Texts.of(strings)
    ids, token_bounds = encoder.encode(texts)
    # Positions are character offsets from the start of the batch.
    offsets = texts.character_offsets()
    token_offsets = sizes_to_offsets(encoder.vocabulary.sizes[ids])
    section_bounds = sizes_to_offsets(sections.value_lengths())
    text_bounds = np.searchsorted(offsets, texts.bounds)
    names, raw_starts, raw_ends = sections.flatten().flatten()
    text_indices = offsets_to_row_indices(section_bounds)
    text_starts = text_bounds[text_indices]
    text_lengths = np.diff(text_bounds)[text_indices]
    starts = text_starts + np.clip(
        raw_starts.fill_null(len(texts.data)).to_numpy(), 0, text_lengths
    )
    ends = text_starts + np.clip(raw_ends.fill_null(0).to_numpy(), 0, text_lengths)

    # Interval join. Tokens are ordered, so each section overlaps a contiguous range in which only the first and last
    # token can cross its boundaries. The tokens in between are grouped into runs, each represented by its first token.
    start_token = np.searchsorted(token_offsets, offsets[starts], "right") - 1
    end_token = np.where(
        starts < ends, np.searchsorted(token_offsets, offsets[ends]), start_token
    )
    run_offsets = np.unique(
        np.concatenate(
            [token_bounds, start_token, start_token + 1, end_token - 1, end_token]
        ).clip(0, len(ids))
    )
    first_run = np.searchsorted(run_offsets, start_token)
    run_sizes = np.diff(run_offsets)
    section_idx, run_idx = expand_ranges(
        first_run, np.searchsorted(run_offsets, end_token) - first_run
    )
    # A token that contains part of a multi-byte character spans the whole character.
    token_starts = (
        np.searchsorted(offsets, token_offsets[run_offsets[run_idx]], "right") - 1
    )
    token_ends = np.searchsorted(offsets, token_offsets[run_offsets[run_idx] + 1])
    overlap_starts = np.maximum(token_starts, starts[section_idx])
    overlap_ends = np.minimum(token_ends, ends[section_idx])

    priority = {
        "majority": overlap_ends - overlap_starts,
        "first": -overlap_starts,
        "last": overlap_ends,
    }[rule] * len(starts) - section_idx
    unassigned = np.iinfo(np.int64).min
    max_priority = np.full(len(run_sizes), unassigned)
    is_crossing = np.zeros(len(run_sizes), bool)
    np.maximum.at(max_priority, run_idx, priority)
    is_crossing[run_idx[overlap_ends - overlap_starts < token_ends - token_starts]] = (
        True
    )
    section_counts = np.bincount(
        section_idx,
        run_sizes[run_idx] * (priority == max_priority[run_idx]),
        len(starts),
    ).astype(np.int64)

    run_bounds = np.searchsorted(run_offsets, token_bounds)
    n_crossing, n_outside = (
        row_sums(run_sizes * mask, run_bounds)
        for mask in (is_crossing, max_priority == unassigned)
    )
    section_tokens = to_list_array(
        to_struct_array(
            name=names, start=raw_starts, end=raw_ends, n_tokens=section_counts
        ),
        section_bounds,
    )
    return np.diff(token_bounds), n_crossing, n_outside, section_tokens
