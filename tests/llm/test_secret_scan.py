"""Test guess cost estimation and secret scanning. All passwords and keys used here are fake."""

import random
from functools import cache

import pytest

from dinemart.llm.guess_cost import SEGMENT_COST, GuessModel, brute_force_cost
from dinemart.llm.secret_scan import (
    GUESSED_KIND,
    extract_common_words,
    redact_secrets,
    scan_secrets,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, collect_sorted_by_id


@pytest.fixture(scope="module")
def model(vocabulary) -> GuessModel:
    return GuessModel(extract_common_words(vocabulary))


@pytest.mark.parametrize(
    "value, kinds",
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("dragon14.07.1989", ["word", "date"]),
        ("zxcvbnm2019", ["walk", "date"]),
        ("lmnopqrs", ["walk"]),
        ("q9#q9#q9#q9#", ["brute-force", "repeat"]),
        ("Summerx8Kq", ["word", "brute-force"]),
    ],
)
def test_segments_value_into_lowest_cost_patterns(model, value, kinds):
    assert model.cheapest(value)[1] == kinds


def test_cost_is_minimum_over_all_segmentations(model):
    rng = random.Random(0)
    for _ in range(200):
        value = "".join(
            rng.choices(
                ["pass", "word", "1999", "0704", "asd", "fg", "aaa", "X", "7", "!"], k=4
            )
        )
        patterns = list(model.patterns(value))

        @cache
        def min_prefix_cost(end: int) -> float:
            brute_force_segments = [
                (start, sum(map(brute_force_cost, value[start:end])))
                for start in range(end)
            ]
            segments = brute_force_segments + [
                (start, cost) for _, start, cost in patterns[end - 1]
            ]
            return min(
                cost + (min_prefix_cost(start) + SEGMENT_COST if start else 0)
                for start, cost in segments
            )

        assert model.cheapest(value)[0] == pytest.approx(min_prefix_cost(len(value)))


def test_fixed_pattern_detection_matches_brute_force(spark, model):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "é😀",
        "\n",
        "AKIA",
        "abc",
        ".",
    ]
    fragments += ["0123456789ab", "ABCDEFGH"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3_000)]
    rows = collect_sorted_by_id(scan_secrets(documents(spark, texts), model))
    pattern_matches = [
        [secret[:3] for secret in row.secrets if secret.kind != GUESSED_KIND]
        for row in rows
    ]
    assert pattern_matches == list(map(brute_force.shaped_secrets, texts))
    assert {kind for secrets in pattern_matches for kind, _, _ in secrets} == {
        "assign",
        "access",
        "hex",
    }


def test_reports_values_in_credential_context_only_if_hard_to_guess(spark, model):
    expected_by_text = {
        "db_pwd: Zq8#vT!2mw.": ["Zq8#vT!2mw"],
        "My password is k7$Rw9zP, keep it safe": ["k7$Rw9zP"],
        'passphrase = "velvet oyster crank lagoon"': ["velvet oyster crank lagoon"],
        "postgres://app:u8Fk2qLz@db/main": ["u8Fk2qLz"],
        "run --password x4!Hn7qq now": ["x4!Hn7qq"],
        "Authorization: Bearer Zx81Qm.kP0sVv7": ["Zx81Qm.kP0sVv7"],
        "Contraseña: ñ7#Lp2vq": ["ñ7#Lp2vq"],
        "pwd: changeme": [],
        "pwd: xxxxxxxxxxxxxxxxxxxx": [],
        "pwd: qwertyuiop": [],
        "pwd: ${QZX_VAULT_ITEM}": [],
        "pwd = keyring.fetch_entry(name)": [],
        "The password is incomprehensible": [],
        "A compass: magnetised": [],
    }
    rows = collect_sorted_by_id(scan_secrets(documents(spark, expected_by_text), model))
    assert {
        row.text: [row.text[secret.start : secret.end] for secret in row.secrets]
        for row in rows
    } == expected_by_text


def test_redaction_covers_overlapping_secrets_and_rescan_finds_none(spark, model):
    texts = [
        f'é token = "{"0f" * 20}" and AKIA{"Q7" * 8}.',
        "password=abcdef!Z9#x rest",
        "token: none",
        None,
        "",
    ]
    expected = [
        'é token = "[REDACTED]" and [REDACTED].',
        "password=[REDACTED] rest",
        "token: none",
        None,
        "",
    ]
    redacted_df = redact_secrets(documents(spark, texts), model, length="n_chars")
    assert collect_sorted_by_id(redacted_df) == collect_sorted_by_id(
        documents(spark, expected)
    )
    assert not any(row.secrets for row in scan_secrets(redacted_df, model).collect())


def test_long_value_is_reported_once_per_kind(spark, model):
    [row] = scan_secrets(
        documents(spark, ["secret=" + random.Random(2).randbytes(20_000).hex()]), model
    ).collect()
    assert [secret[:4] for secret in row.secrets] == [
        ("assign", 0, 40_007, 7),
        ("hex", 7, 40_007, 7),
    ]
