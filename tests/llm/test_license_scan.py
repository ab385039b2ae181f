"""Test license rules on realistic notices, and overlap resolution against a brute-force scan."""

import random
import re
from re import _parser

from dinemart.llm.license_rules import RULES, Priority, Rule
from dinemart.llm.license_scan import scan_licenses
from tests.llm import brute_force
from tests.llm.corpus import documents, collect_sorted_by_id
from tests.support import physical_plan

NOTICES = {
    "Released under the MIT License.": "mit",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0,mit",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except': "apache-2.0",
    "GNU General Public License, version 3.": "gpl,gpl-3.0",
    "GNU Lesser General Public License version 2.1": "gpl,lgpl-2.1",
    "GNU Affero General Public License v3": "agpl-3.0,gpl",
    "the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version": "gpl,gpl-2.0-or-later",
    "Code: GPLv3. Fonts: SIL Open Font License 1.1": "gpl-3.0,ofl-1.1",
    "Licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa-4.0",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "creativecommons.org/licenses/by-sa/3.0/": "cc-by-sa-3.0",
    "the BSD 3-Clause Clear licence": "bsd-3-clause-clear",
    "Neither the name of Foo Ltd nor the names of its contributors may be used to endorse or promote products": (
        "bsd-3-clause"
    ),
    "Copyright (c) 2021 Foo.\nAll\trights reserved": "copyright,reserved",
    "© 2020. Tous droits réservés.": "copyright,reserved",
    "SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note": "gpl-2.0,linux-syscall-note",
    "under the Apache License v2.0 with LLVM Exceptions": "apache-2.0,llvm-exception",
    "Non-Profit Open Software License 3.0": "nposl-3.0",
    "the Clarified Artistic License": "clartistic",
    "This software is licensed, not sold.": "proprietary",
    "Wszelkie prawa zastrzeżone.": "reserved",
    "The llama community met in the Eclipse project's test suite": "",
    "Ich gehe mit dem Apache 2 Mal zum General": "",
    "small rights reserved, accby, the mitten license": "",
}


def detections(text: str, rules: list[Rule]) -> list[tuple[int, int, int]]:
    normalized = f" {' '.join(brute_force.normalized_words(text))} "
    matches = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    )

    def is_suppressed_by(match: tuple, other: tuple) -> bool:
        span = set(range(*match[:2]))
        other_span = set(range(*other[:2]))
        if rules[other[2]].priority != rules[match[2]].priority:
            return rules[other[2]].priority > rules[match[2]].priority and bool(
                span & other_span
            )
        return span < other_span or (span == other_span and other[2] < match[2])

    return [
        match
        for match in matches
        if rules[match[2]].base
        or not any(is_suppressed_by(match, other) for other in matches)
    ]


def generate_matching_text(rng: random.Random, parsed_pattern: list[tuple]) -> str:
    """Generate a random string that matches a parsed regex."""
    generators = {
        "LITERAL": chr,
        "BRANCH": lambda branch: generate_matching_text(rng, rng.choice(branch[1])),
        "IN": lambda members: generate_matching_text(rng, members[:1]),
        "RANGE": lambda bounds: chr(bounds[0]),
        "NOT_LITERAL": lambda _: "x",
        "ASSERT_NOT": lambda _: "",
        "MAX_REPEAT": lambda repeat: generate_matching_text(rng, repeat[2])
        * rng.randint(repeat[0], 1),
    }
    return "".join(
        generators[str(opcode).replace("MIN_", "MAX_")](value)
        for opcode, value in parsed_pattern
    )


def test_notices_get_their_most_specific_labels(spark):
    rows = collect_sorted_by_id(scan_licenses(documents(spark, NOTICES)))
    assert {row.text: ",".join(row.labels) for row in rows} == NOTICES
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in rows)


def test_every_label_is_reachable_and_keyword_prefilter_drops_no_matches(spark):
    rng = random.Random(0)
    texts = [
        *NOTICES,
        *sorted(
            {
                generate_matching_text(rng, _parser.parse(rule.pattern))
                for rule in RULES
                for _ in range(8)
            }
        ),
    ]
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    assert [[match[:3] for match in row.detections] for row in rows] == [
        detections(text, RULES) for text in texts
    ]
    assert {match.label for row in rows for match in row.detections} == {
        rule.label for rule in RULES
    }


def test_overlap_resolution_matches_brute_force(spark):
    rng = random.Random(1)
    phrases = [rng.choices("abc", k=rng.randint(1, 5)) for _ in range(30)]
    rules = [
        Rule(
            "any",
            words[:1],
            " ".join(words),
            rng.choice(list(Priority)),
            len(words) == 4,
        )
        for words in phrases
    ]
    texts = [" ".join(rng.choices("abcC", k=rng.randrange(60))) for _ in range(60)]
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts), rules))
    assert [[match[:3] for match in row.detections] for row in rows] == [
        detections(text, rules) for text in texts
    ]


def test_scans_repeated_notices_without_python_udf_or_shuffle(spark):
    scanned_df = scan_licenses(documents(spark, ["CC BY-SA 4.0, " * 10_000]))
    assert tuple(scanned_df.selectExpr("size(detections)", "labels").first()) == (
        20_000,
        ["cc-by", "cc-by-sa-4.0"],
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(scanned_df))
