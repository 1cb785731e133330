"""Estimate guessability by minimum-cost segmentation into patterns (Wheeler, USENIX 2016).

Costs are measured in bits (log2 of the number of guesses), so segment costs are additive.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import NamedTuple

# Per-segment overhead for choosing one of the five pattern kinds.
SEGMENT_BITS = math.log2(5)
MIN_PATTERN_LENGTH = 3
MAX_PATTERN_LENGTH = 24

# US keyboard layout by row, unshifted and shifted.
_KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEYBOARD = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column)
    for layer in (_KEYBOARD, _SHIFTED_KEYBOARD)
    for row, keys in enumerate(layer)
    for column, key in enumerate(keys)
}
_SHIFTED_KEYS = set("".join(_SHIFTED_KEYBOARD))
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Map uppercase letters and common leetspeak substitutions to lowercase letters.
_LEET_TRANSLATION = str.maketrans(
    string.ascii_uppercase + "4@31!0$57", string.ascii_lowercase + "aaeiiosst"
)
_CHARSET_SIZES = {"[a-z]": 26, "[A-Z]": 26, "[0-9]": 10, "[^a-zA-Z0-9]": 33}

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_N_YEARS, _N_DATE_FORMATS = 200, 12
_DATE_GUESSES = {
    _YEAR: _N_YEARS,
    **{
        "[-/.]?".join(parts): _N_YEARS * 365 * _N_DATE_FORMATS
        for year in (_YEAR, "[0-9]{2}")
        for parts in ((_DAY, _MONTH, year), (_MONTH, _DAY, year), (year, _MONTH, _DAY))
    },
}
_REPEAT = re.compile(rf"(.{{1,{MAX_PATTERN_LENGTH}}}?)\1+", re.DOTALL)


class Segment(NamedTuple):
    """A pattern match covering the characters `start:stop` of a value."""

    kind: str
    start: int
    stop: int
    bits: float


def find_min_cost_segmentation(
    value: str, ranks: Mapping[str, int]
) -> tuple[float, list[Segment]]:
    """Return a value's minimum total cost and its segmentation, using dynamic programming.

    `ranks` maps dictionary words to their rank, where 1 is the most likely. Ties favor brute force.
    """
    segments_by_stop = defaultdict(list)
    for segment in find_patterns(value, ranks):
        segments_by_stop[segment.stop].append(segment)
    bits_per_char = brute_force_bits_per_char(value)
    cost, backpointers, best_start = [0.0], [None], 0
    for stop in range(1, len(value) + 1):
        # Brute force has a constant cost per character, so only its best start needs tracking.
        if cost[stop - 1] < cost[best_start] + (stop - 1 - best_start) * bits_per_char:
            best_start = stop - 1
        brute_force = Segment(
            "brute_force", best_start, stop, (stop - best_start) * bits_per_char
        )
        best = min(
            [brute_force, *segments_by_stop[stop]], key=lambda s: cost[s.start] + s.bits
        )
        cost.append(cost[best.start] + best.bits + SEGMENT_BITS)
        backpointers.append(best)

    segments, stop = [], len(value)
    while stop:
        segments.append(backpointers[stop])
        stop = backpointers[stop].start
    return cost[-1], segments[::-1]


def brute_force_bits_per_char(value: str) -> float:
    """Return the brute-force cost per character, given the character classes in the value."""
    return math.log2(
        sum(
            size
            for charset, size in _CHARSET_SIZES.items()
            if re.search(charset, value)
        )
        or 1
    )


def normalize_leetspeak(value: str) -> str:
    """Lowercase and undo leetspeak. Dictionary lookups use only substrings of the result."""
    return value.translate(_LEET_TRANSLATION)


def find_patterns(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Find all dictionary words, dates, repeats and keyboard walks in the value."""
    return chain(
        _match_dictionary_words(value, ranks),
        _match_dates(value),
        _match_repeats(value, ranks),
        _match_keyboard_walks(value),
    )


def _match_dictionary_words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Yield word matches, scored by rank plus one bit per uppercase letter or substitution."""
    normalized = normalize_leetspeak(value)
    for start in range(len(value)):
        max_stop = min(start + MAX_PATTERN_LENGTH, len(value))
        for stop in range(start + MIN_PATTERN_LENGTH, max_stop + 1):
            if rank := ranks.get(word := normalized[start:stop]):
                original = value[start:stop]
                n_changes = (
                    1
                    if original == word.upper()
                    else sum(map(str.__ne__, original, word))
                )
                yield Segment("word", start, stop, math.log2(rank) + n_changes)


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, guesses in _DATE_GUESSES.items():
        for match in re.finditer(f"(?=({pattern}))", value):
            yield Segment("date", *match.span(1), math.log2(guesses))


def _match_repeats(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Yield repeats, scored by the cost of the repeated unit and the repeat count."""
    for match in _REPEAT.finditer(value):
        unit_bits = find_min_cost_segmentation(match[1], ranks)[0] - SEGMENT_BITS
        yield Segment(
            "repeat",
            *match.span(),
            unit_bits + math.log2(len(match[0]) / len(match[1])),
        )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield keyboard walks, scored by starting key, length, direction changes and shift toggles."""
    positions = [_KEY_POSITIONS.get(key) for key in value]
    for start in range(len(value)):
        bits = math.log2(len(_KEY_POSITIONS))
        direction = None
        for end in range(start + 1, min(start + MAX_PATTERN_LENGTH, len(value))):
            prev, curr = positions[end - 1], positions[end]
            offset = prev and curr and (curr[0] - prev[0], curr[1] - prev[1])
            if offset not in _ADJACENT_KEY_OFFSETS:
                break
            if offset != direction:
                bits = bits + math.log2(len(_ADJACENT_KEY_OFFSETS))
                direction = offset
            bits += (value[end - 1] in _SHIFTED_KEYS) != (value[end] in _SHIFTED_KEYS)
            if end + 1 - start >= MIN_PATTERN_LENGTH:
                yield Segment(
                    "keyboard_walk", start, end + 1, bits + math.log2(end + 1 - start)
                )
