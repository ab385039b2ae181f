"""Secret detection and redaction.

Three fixed patterns are always reported: a value assigned to a name such as ``password``, a cloud
access key, and a long hexadecimal string. Any other value in a credential context is reported if
its guess cost is high enough, which distinguishes real passwords from prose ("the password is
required") and placeholders ("changeme", "xxxxxxxx").
"""

import re
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from dinemart.llm.batches import with_kernel_columns
from dinemart.llm.bpe import Vocabulary
from dinemart.llm.frames import sanitize_text, temp_column_name
from dinemart.llm.guess_cost import GuessModel

# Minimum guess cost (log10 of the number of guesses) for reporting a value in a credential context.
MIN_GUESS_COST = 7.0
PLACEHOLDER = "[REDACTED]"
GUESSED_KIND = "credential"


class SecretPattern(NamedTuple):
    """A detection rule. The only capture group in ``pattern`` is the value, with minimum length ``shortest``."""

    kind: str
    pattern: str
    shortest: int
    chosen_by_people: bool = False


class Secret(NamedTuple):
    """A detected secret. See :func:`scan_secrets` for the fields."""

    kind: str
    start: int
    end: int
    value_start: int
    guess_cost: float | None = None
    segments: list[str] | None = None


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        True,
    ),
    SecretPattern("access", "(AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", "([0-9a-f]{24,})", 24),
)

_CREDENTIAL_NAME = (
    r"(?i:pass(?:word|wd|phrase|code|wort)|(?:\b|_)(?:pass|pwd|pw)|kennwort|contrase[nñ]a|mot de passe"
    r"|secret|token|credentials?|(?:api|access|auth|private|secret)[-_ ]?key)"
)
_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)]))"""
# After "is", require a digit or special character in the value, or every rare word would be a false positive.
_PASSWORD_LIKE_VALUE = (
    r"""["']?([^\s"'0-9!@#$%^&*+=_]*[0-9!@#$%^&*+=_](?:[^\s"']*[^\s"'.,;)])?)"""
)
CONTEXT_PATTERNS = (
    rf"""{_CREDENTIAL_NAME}["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE}""",
    rf"{_CREDENTIAL_NAME} (?:is|was|ist|lautet|est|es):? {_PASSWORD_LIKE_VALUE}",
    rf"--{_CREDENTIAL_NAME} +{_VALUE}",
    r"://[^\s:/@]*:([^\s/@]+)@",
    r"(?:\bBearer|Authorization: *Basic) +([A-Za-z0-9+/_.~=-]*[A-Za-z0-9=])",
)

_SECRETS_SCHEMA = """secrets array<struct<
    kind string, start long, end long, value_start long, guess_cost double, segments array<string>>>"""
_ANY_PATTERN = "|".join(
    [*(rule.pattern for rule in SECRET_PATTERNS), *CONTEXT_PATTERNS]
)
# A reference to a value stored elsewhere: ${NAME}, $NAME, {{name}}, <name>, [name], a call or a subscript.
_REFERENCE = re.compile(r"\$?\{.*|\$[A-Z_]+|<.*>|\[.*\]|[A-Za-z_.]+[(\[][A-Za-z_.]*\]?")


def scan_secrets(
    docs: DataFrame,
    model: GuessModel,
    min_cost: float = MIN_GUESS_COST,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``secrets`` array with the findings in each full text, ordered by start and then by kind.

    Each has a ``kind`` and ``start`` and ``end`` code point offsets (end exclusive). An assignment's span
    includes the name, and ``value_start`` marks where the value begins; other spans cover only the value.
    Values in a credential context also have a ``guess_cost`` and ``segments``, the segment kinds of their
    lowest-cost segmentation. Secrets of different kinds may overlap. Findings do not contain the secret
    values. Null or empty texts have no findings, and rows are scanned independently.
    """
    return with_kernel_columns(
        docs,
        partial(_scan_batch, model, min_cost),
        _SECRETS_SCHEMA,
        sanitize_text(text_col),
    )


def redact_secrets(
    docs: DataFrame,
    model: GuessModel,
    min_cost: float = MIN_GUESS_COST,
    text_col: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Replace each secret value with a placeholder, merging overlaps. Nulls and texts without secrets are unchanged.

    ``length`` is the name of an optional character count column, which is updated for redacted rows.
    """
    temp_col = temp_column_name()
    redacted_df = with_kernel_columns(
        docs,
        partial(_redact_batch, model, min_cost),
        f"{temp_col} string",
        sanitize_text(text_col),
    )
    length_update = {length: coalesce(F.length(temp_col), length)} if length else {}
    return redacted_df.withColumns(
        {text_col: coalesce(temp_col, text_col), **length_update}
    ).drop(temp_col)


def extract_common_words(vocabulary: Vocabulary) -> list[str]:
    """Return the vocabulary's whole-word tokens. BPE merges frequent words first, so they are already ranked."""
    return [
        token[1:].decode().lower()
        for token in vocabulary.spellings
        if re.fullmatch(rb" [A-Za-z]{3,}", token)
    ]


def _find_candidate_texts(strings: pa.Array) -> Iterator[tuple[int, str]]:
    """Prefilter with one combined regex, yielding (row index, text) for the few texts that match any pattern."""
    for row_idx in np.flatnonzero(pc.match_substring_regex(strings, _ANY_PATTERN)):
        yield row_idx, strings[row_idx].as_py()


def _find_secrets(model: GuessModel, min_cost: float, text: str) -> list[Secret]:
    estimate_cost, secrets = cache(model.cheapest), []
    for kind, pattern, min_length, is_user_chosen in SECRET_PATTERNS:
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                estimate = estimate_cost(match[1]) if is_user_chosen else ()
                secrets.append(Secret(kind, *match.span(), match.start(1), *estimate))

    seen_spans = {(secret.value_start, secret.end) for secret in secrets}
    for pattern in CONTEXT_PATTERNS:
        for match in re.finditer(pattern, text, re.ASCII):
            value = match[match.lastindex]
            span = match.span(match.lastindex)
            if (
                span not in seen_spans
                and not _REFERENCE.fullmatch(value)
                and estimate_cost(value)[0] >= min_cost
            ):
                seen_spans.add(span)
                secrets.append(
                    Secret(GUESSED_KIND, *span, span[0], *estimate_cost(value))
                )
    return sorted(secrets, key=lambda secret: secret.start)


def _scan_batch(model: GuessModel, min_cost: float, strings: pa.Array) -> tuple:
    secrets_by_row: list[list[Secret]] = [[]] * len(strings)
    for row_idx, text in _find_candidate_texts(strings):
        secrets_by_row[row_idx] = _find_secrets(model, min_cost, text)
    return (secrets_by_row,)


def _redact_batch(model: GuessModel, min_cost: float, strings: pa.Array) -> tuple:
    redacted: list[str | None] = [None] * len(strings)
    for row_idx, text in _find_candidate_texts(strings):
        parts, cursor = [], 0
        for start, end in sorted(
            (secret.value_start, secret.end)
            for secret in _find_secrets(model, min_cost, text)
        ):
            if start >= cursor:
                parts.append(text[cursor:start])
            cursor = max(cursor, end)
        redacted[row_idx] = PLACEHOLDER.join([*parts, text[cursor:]]) if parts else None
    return (redacted,)
