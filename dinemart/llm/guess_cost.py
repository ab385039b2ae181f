"""Password guess estimation, based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation", 2016.

An attacker tries dictionary words, dates, repeats and keyboard walks, alone or concatenated, before
brute force. The cost of a value is that of its minimum-cost segmentation into these patterns, found
by dynamic programming in time linear in its length. All costs are base-10 logarithms of guess counts.
"""

import re
from collections.abc import Iterable, Iterator
from math import inf, log10
from typing import NamedTuple

# Frequently used passwords and placeholder values common in documentation.
COMMON_PASSWORDS = """
    password 123456 qwerty admin letmein welcome iloveyou monkey dragon abc123 football baseball master sunshine
    princess login shadow superman trustno1 passwd secret token root test guest default changeme example sample
    dummy placeholder redacted hidden none null true false undefined todo fixme your my here api key foo bar
""".split()

# Each layout lists its rows as (unshifted, shifted); each row is offset half a key to the right of the one above.
# The alphabet is treated as a single-row keyboard.
KEYBOARD_LAYOUTS = (
    (
        ("1234567890-=", "!@#$%^&*()_+"),
        ("qwertyuiop[]", "QWERTYUIOP{}"),
        ("asdfghjkl;'", 'ASDFGHJKL:"'),
        ("zxcvbnm,./", "ZXCVBNM<>?"),
    ),
    (("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),),
)

# Longer words, keyboard walks and repeated units are split into multiple segments.
MAX_SEGMENT_LENGTH = 24
# Cost of choosing the pattern type for each segment after the first.
SEGMENT_COST = log10(5)

_LEET = str.maketrans(
    "4@3105$7ABCDEFGHIJKLMNOPQRSTUVWXYZ", "aaeiosstabcdefghijklmnopqrstuvwxyz"
)
_NEIGHBOUR_OFFSETS = ((0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0))
_KEY_POSITIONS = [
    {
        key: (row, column)
        for row, cases in enumerate(layout)
        for keys in cases
        for column, key in enumerate(keys)
    }
    for layout in KEYBOARD_LAYOUTS
]
_DAY = "(0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(0?[1-9]|1[0-2])"
_YEAR = "(19|20)?[0-9][0-9]"
_GAP = "[-/._]?"
_DATE = re.compile(
    "|".join(
        map(
            _GAP.join,
            [(_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR), (_YEAR, _MONTH, _DAY)],
        )
    )
)
_FULL_YEAR = re.compile("(19|20)[0-9][0-9]")


class Segment(NamedTuple):
    """A substring that begins at ``start`` and matches the pattern type ``kind``. The end offset is implicit."""

    kind: str
    start: int
    cost: float


class GuessModel:
    """Guess estimator whose dictionary is the common passwords followed by ``words``, most likely first."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        ranked_words = dict.fromkeys(
            word.translate(_LEET) for word in [*COMMON_PASSWORDS, *words]
        )
        self._word_costs = {
            word: log10(rank) for rank, word in enumerate(ranked_words, 2)
        }

    def cheapest(self, value: str) -> tuple[float, list[str]]:
        """Return the cost and pattern types of the minimum-cost segmentation."""
        # best[n] is the last segment of the optimal segmentation of value[:n], with the cumulative cost.
        best = [Segment("", 0, -SEGMENT_COST)]
        brute_force = Segment("brute-force", 0, inf)
        for end, (char, matches) in enumerate(zip(value, self.patterns(value)), 1):
            if best[-1].cost + SEGMENT_COST < brute_force.cost:
                brute_force = Segment(
                    brute_force.kind, end - 1, best[-1].cost + SEGMENT_COST
                )
            cheapest = brute_force = Segment(
                brute_force.kind,
                brute_force.start,
                brute_force.cost + brute_force_cost(char),
            )
            for kind, start, cost in matches:
                if (
                    total_cost := best[start].cost + SEGMENT_COST + cost
                ) < cheapest.cost:
                    cheapest = Segment(kind, start, total_cost)
            best.append(cheapest)

        kinds, end = [], len(value)
        while end:
            kinds.append(best[end].kind)
            end = best[end].start
        return max(best[-1].cost, 0.0), kinds[::-1]

    def patterns(self, value: str) -> Iterator[list[Segment]]:
        """Yield the word, date, keyboard walk and repeat matches that end at each character."""
        normalized = value.translate(_LEET)
        run_lengths = [0] * (MAX_SEGMENT_LENGTH + 1)
        for end in range(1, len(value) + 1):
            matches = [
                *self._words(value, normalized, end),
                *_match_dates(value, end),
                *_match_keyboard_walks(value, end),
            ]
            # run_lengths[period] counts consecutive trailing characters equal to the one `period` positions earlier.
            for period in range(1, min(end, MAX_SEGMENT_LENGTH + 1)):
                run_lengths[period] = length = (
                    run_lengths[period] + 1
                    if value[end - 1] == value[end - 1 - period]
                    else 0
                )
                if length >= max(period, 2):
                    matches.append(
                        Segment("repeat", end - length, log10(1 + length / period))
                    )
            yield matches

    def _words(self, value: str, normalized: str, end: int) -> Iterator[Segment]:
        """Yield dictionary matches that end at ``end``.

        Each uppercase letter or leet substitution doubles the guess count. An all-uppercase or
        all-digit match doubles it only once.
        """
        for start in range(max(0, end - MAX_SEGMENT_LENGTH), end - 1):
            if (cost := self._word_costs.get(normalized[start:end])) is not None:
                token = value[start:end]
                num_substitutions = sum(map(str.__ne__, token, normalized[start:end]))
                is_uniform = token.isdigit() or (token.isalpha() and token.isupper())
                yield Segment(
                    "word",
                    start,
                    cost + log10(2) * (1 if is_uniform else num_substitutions),
                )


def brute_force_cost(char: str) -> float:
    """Return the cost of brute-forcing the character's class: digits, letters of one case, or symbols."""
    return log10(10 if char.isdigit() else 26 if char.isalpha() else 33)


def _match_dates(value: str, end: int) -> Iterator[Segment]:
    for start in range(max(0, end - 10), end - 3) if value[end - 1].isdigit() else ():
        if _FULL_YEAR.fullmatch(value, start, end):
            yield Segment("date", start, log10(100))
        elif _DATE.fullmatch(value, start, end):
            yield Segment(
                "date",
                start,
                log10(100 * 365 * (1 if value[start:end].isdigit() else 4)),
            )


def _match_keyboard_walks(value: str, end: int) -> Iterator[Segment]:
    """Yield keyboard walks that end at ``end``. The cost covers the start key, length and direction of each turn."""
    for keys in _KEY_POSITIONS:
        turns, direction = 0, None
        for start in range(end - 2, max(-1, end - MAX_SEGMENT_LENGTH - 1), -1):
            pos = keys.get(value[start])
            next_pos = keys.get(value[start + 1])
            offset = pos and next_pos and (next_pos[0] - pos[0], next_pos[1] - pos[1])
            if offset not in _NEIGHBOUR_OFFSETS:
                break
            turns = turns + (offset != direction)
            direction = offset
            if end - start >= 3:
                yield Segment(
                    "walk",
                    start,
                    log10(len(keys) * (end - start))
                    + turns * log10(len(_NEIGHBOUR_OFFSETS)),
                )
