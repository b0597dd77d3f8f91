"""Password strength estimation by minimum-cost segmentation into patterns (Wheeler, 2016).

Costs are in bits, the base-2 logarithm of the number of guesses, so segment costs are additive.
All matchers and the segmentation search run in time linear in the password length.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, pairwise

import ahocorasick

Segment = tuple[int, int, float]

# Cost of guessing the pattern type of the next segment.
SEGMENT_BITS = 2.0
MIN_WORD_CHARS = 3

# US keyboard rows as (unshifted, shifted). Each row is offset half a key to the right of the one above.
KEYBOARD_ROWS = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
KEY_POSITIONS = {
    key: (row, column)
    for row, pair in enumerate(KEYBOARD_ROWS)
    for keys in pair
    for column, key in enumerate(keys)
}
ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Maps common leetspeak digits and symbols back to letters.
LEET_TABLE = str.maketrans("4@31!05$7", "aaeiiosst")

_YEAR = "(?:19|20)[0-9][0-9]"
_MONTH = "(?:1[0-2]|0[1-9])"
_DAY = "(?:3[01]|[12][0-9]|0[1-9])"
# Maps each date format regex to the number of dates it can represent.
DATE_PATTERNS = {
    _YEAR: 200,
    rf"{_YEAR}([-./_]?){_MONTH}\2{_DAY}": 200 * 366,
    rf"{_DAY}([-./_]?){_MONTH}\2(?:19|20)?[0-9][0-9]": 200 * 366,
    rf"{_MONTH}([-./_]?){_DAY}\2(?:19|20)?[0-9][0-9]": 200 * 366,
}
REPEAT_PATTERN = re.compile(r"(.{1,16}?)\1+", re.DOTALL)


class GuessCostEstimator:
    """Estimates password guess cost from a ranked dictionary of lower-case words and common patterns."""

    def __init__(self, ranked_words: Sequence[str]) -> None:
        self._words = ahocorasick.Automaton()
        for rank, word in enumerate(dict.fromkeys(ranked_words), 1):
            if len(word) >= MIN_WORD_CHARS:
                self._words.add_word(word, (len(word), math.log2(rank)))
        self._words.make_automaton()

    def bits(self, password: str) -> float:
        """Return the minimum cost of splitting the password into :meth:`segments` and brute-force spans."""
        segments_by_end = defaultdict(list)
        for start, end, bits in self.segments(password):
            segments_by_end[end].append((start, bits))
        min_costs = [-SEGMENT_BITS]
        brute_force_cost = math.inf
        for end, character in enumerate(password, 1):
            brute_force_cost = min(
                brute_force_cost, min_costs[-1] + SEGMENT_BITS
            ) + character_bits(character)
            pattern_costs = (
                min_costs[start] + SEGMENT_BITS + bits
                for start, bits in segments_by_end.pop(end, ())
            )
            min_costs.append(min([brute_force_cost, *pattern_costs]))
        return max(min_costs[-1], 0.0)

    def segments(self, password: str) -> Iterator[Segment]:
        """Yield ``(start, end, bits)`` for each word, date, repeat, keyboard walk and sequence such as ``abcd``."""
        matchers = (
            self._known_words,
            _match_dates,
            self._repeats,
            _match_keyboard_walks,
            _match_sequences,
        )
        return chain.from_iterable(matcher(password) for matcher in matchers)

    def _known_words(self, password: str) -> Iterator[Segment]:
        lowered = password.translate(LOWERCASE_TABLE)
        for variant in (
            {lowered, lowered.translate(LEET_TABLE)} if len(self._words) else ()
        ):
            for last_index, (length, rank_bits) in self._words.iter(variant):
                span = slice(last_index + 1 - length, last_index + 1)
                n_substitutions = sum(
                    a != b for a, b in zip(lowered[span], variant[span], strict=True)
                )
                yield span.start, span.stop, rank_bits + n_substitutions + _capitalization_bits(
                    password[span]
                )

    def _repeats(self, password: str) -> Iterator[Segment]:
        for match in REPEAT_PATTERN.finditer(password):
            yield *match.span(), self.bits(match[1]) + math.log2(
                len(match[0]) / len(match[1])
            )


def character_bits(character: str) -> float:
    """Return a character's brute-force cost based on its class: digit, lower case, upper case or other."""
    if character in string.digits:
        return math.log2(10)
    if character in string.ascii_letters:
        return math.log2(26) + character.isupper()
    return math.log2(33 if character.isascii() else 100)


def _capitalization_bits(word: str) -> float:
    n_upper = sum(map(str.isupper, word))
    if word.istitle() or word.isupper():
        return 1.0
    return math.log2(math.comb(len(word), n_upper)) + bool(n_upper)


def _match_dates(password: str) -> Iterator[Segment]:
    for pattern, n_dates in DATE_PATTERNS.items():
        for match in re.finditer(f"(?=({pattern}))", password):
            yield *match.span(1), math.log2(n_dates) + 2 * (not match[1].isdigit())


def _match_keyboard_walks(password: str) -> Iterator[Segment]:
    """Yield runs of adjacent keys, scored by starting key, length, direction changes and use of shift."""
    positions = [KEY_POSITIONS.get(key, (math.nan, math.nan)) for key in password]
    steps = [
        (row - prev_row, column - prev_column)
        for (prev_row, prev_column), (row, column) in pairwise(positions)
    ]
    start = 0
    for is_adjacent, group in groupby(steps, ADJACENT_KEY_OFFSETS.__contains__):
        walk = list(group)
        if is_adjacent and len(walk) >= 2:
            keys = password[start : start + len(walk) + 1]
            n_turns = sum(1 for _ in groupby(walk))
            bits = math.log2(len(KEY_POSITIONS) / 2 * len(keys)) + n_turns * math.log2(
                len(ADJACENT_KEY_OFFSETS)
            )
            yield start, start + len(keys), bits + (
                not keys.isalnum() or keys != keys.lower()
            )
        start += len(walk)


def _match_sequences(password: str) -> Iterator[Segment]:
    start = 0
    for step, group in groupby(
        ord(curr) - ord(prev) for prev, curr in pairwise(password)
    ):
        n_steps = sum(1 for _ in group)
        if abs(step) == 1 and n_steps >= 2:
            yield start, start + n_steps + 1, character_bits(
                password[start]
            ) + math.log2(n_steps) + (step < 0)
        start += n_steps
