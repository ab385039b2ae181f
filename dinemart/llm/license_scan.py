"""Rule-based licence detection using built-in Spark functions, without a shuffle.

A single-pass keyword prefilter selects the rules to evaluate for each text; most texts need none.
When matches overlap, the more specific one takes precedence. For example,
"GNU Lesser General Public License, version 2.1" is not reported as GPL version 2.
"""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    arrays_overlap,
    col,
    concat,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    zeroifnull,
    zip_with,
)

from dinemart.functions import evaluate_once
from dinemart.llm.frames import sanitize_text, temp_column_name
from dinemart.llm.license_rules import RULES, Priority, Rule

# List each character: Java regex classes use a lookup table for single characters but test ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}"
    for code in range(128)
    if chr(code) not in string.ascii_lowercase + string.digits
)
_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULE_TYPE = "struct<label string, keywords array<string>, pattern string, priority int, base boolean, rule int>"


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Scan each full text and add ``n_words``, ``detections``, sorted distinct ``labels`` and ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching ignores ASCII case. Each
    detection holds its ``start`` and ``end`` word offsets (zero-based, end exclusive), the ``rule``
    index, and the rule's ``label``, ``priority`` and ``base`` flag. A non-base match is dropped if a
    higher-priority match overlaps it or an equal-priority match contains it; ties on identical spans
    go to the earlier rule. The score is the highest detected priority, normalized to [0, 1].

    Null or empty texts have no words or detections and score 0. Rows are scanned independently.
    """
    words, keywords, normalized, matches, max_distance = (
        temp_column_name() for _ in range(5)
    )
    # Full lowercasing is faster than ASCII-only lowercasing, and neither shifts word boundaries nor misses keywords.
    all_words = regexp_extract_all(
        lower(sanitize_text(text)), lit(f"[^{_SEPARATORS}]+"), 0
    )
    all_keywords = _json_literal(
        sorted({keyword for rule in rules for keyword in rule.keywords}),
        "array<string>",
    )
    lowercased = concat(
        lit(" "),
        translate(sanitize_text(text), _UPPERCASE, _UPPERCASE.lower()),
        lit(" "),
    )

    scanned = docs.withColumn(words, evaluate_once(all_words))
    for name, expr in {
        keywords: array_intersect(words, all_keywords),
        normalized: when(
            size(keywords) > 0, regexp_replace(lowercased, f"[{_SEPARATORS}]+", " ")
        ),
        matches: when(
            size(keywords) > 0, _find_matches(rules, col(keywords), col(normalized))
        ).otherwise(array()),
        max_distance: _max_overlap_distance(col(matches)),
    }.items():
        scanned = scanned.withColumn(name, evaluate_once(expr))

    results = {
        "n_words": size(words).cast("long"),
        "detections": _resolve_overlaps(col(matches), col(max_distance)),
    }
    summary = {
        "labels": sort_array(array_distinct("detections.label")),
        "score": zeroifnull(array_max("detections.priority")) / max(Priority).value,
    }
    return (
        scanned.withColumns(results)
        .withColumns(summary)
        .drop(words, keywords, normalized, matches, max_distance)
    )


def _json_literal(value: object, data_type: str) -> Column:
    """Encode a large value as a single JSON literal, which Catalyst parses once at planning time."""
    return from_json(lit(json.dumps(value)), data_type)


def _find_matches(
    rules: Sequence[Rule], keywords: Column, normalized: Column
) -> Column:
    """Return the matches of all rules that pass the keyword prefilter, sorted by start offset."""
    indexed_rules = [
        rule._asdict() | {"pattern": f" ({rule.pattern})(?= )", "rule": index}
        for index, rule in enumerate(rules)
    ]

    def has_match(rule: Column) -> Column:
        return arrays_overlap(rule["keywords"], keywords) & regexp_like(
            normalized, rule["pattern"]
        )

    def mark_matches(rule: Column) -> Column:
        """Add a ``words`` field with each match wrapped in brackets, which never occur within a word."""
        marked = split(
            trim(regexp_replace(normalized, rule["pattern"], lit(" [$1]"))), " "
        )
        return rule.withField("words", marked)

    def extract_spans(rule: Column) -> Column:
        starts = transform(
            rule["words"], lambda word, index: when(word.startswith("["), index)
        )
        ends = transform(
            rule["words"], lambda word, index: when(word.endswith("]"), index + 1)
        )
        rule_fields = [
            rule[field].alias(field) for field in ("rule", "label", "priority", "base")
        ]
        return zip_with(
            array_compact(starts),
            array_compact(ends),
            lambda start, end: struct(
                start.alias("start"), end.alias("end"), *rule_fields
            ),
        )

    matching_rules = F.filter(
        _json_literal(indexed_rules, f"array<{_RULE_TYPE}>"), has_match
    )
    return sort_array(
        flatten(transform(transform(matching_rules, mark_matches), extract_spans))
    )


def _max_overlap_distance(matches: Column) -> Column:
    """Bound the index distance between overlapping matches, given that a rule starts at most one match per word."""
    max_length = array_max(
        transform(matches, lambda match: match["end"] - match["start"])
    )
    return zeroifnull(max_length) * size(array_distinct(matches["rule"]))


def _resolve_overlaps(matches: Column, max_distance: Column) -> Column:
    """Drop suppressed matches. Only nearby matches are compared, keeping run time linear on long texts."""

    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
        contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
        wins_tie = (other["end"] - other["start"] > match["end"] - match["start"]) | (
            other["rule"] < match["rule"]
        )
        same_priority = other["priority"] == match["priority"]
        return (overlaps & (other["priority"] > match["priority"])) | (
            same_priority & contains & wins_tie
        )

    def should_keep(match: Column, i: Column) -> Column:
        neighbours = sequence(
            greatest(i - max_distance, lit(0)),
            least(i + max_distance, size(matches) - 1),
        )
        return match["base"] | ~exists(
            neighbours, lambda j: suppresses(get(matches, j), match)
        )

    return F.filter(matches, should_keep)
