"""Test secret detection by pattern and by guessing cost. All credentials here are fake."""

import math
import re
from functools import cache
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftop.llm import guessing, jobs

RANKS = {"password": 1, "dragon": 16, "drag": 900}
ASSIGNMENT = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = {
    "assign": (ASSIGNMENT, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_scan(doc_id, text):
    matches = sorted(
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    spans_csv = ",".join(span for *_, span in matches)
    counts = {f"n_{kind}": spans_csv.count(kind) for kind in REFERENCE_PATTERNS}
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": sha256(spans_csv.encode()).hexdigest(),
    }


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("", []),
        ("Dr4gon25/12/1999", ["word", "date"]),
        ("qwertyuiopk7k7k7k7k7", ["keyboard_walk", "repeat"]),
        ("passwordJ#9x~dragon", ["word", "brute_force", "word"]),
        ("1qazxsw2", ["keyboard_walk"]),
        ("z" * 5000, ["repeat"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_segmentation_identifies_pattern_kinds(value, kinds):
    assert [
        segment.kind for segment in guessing.find_min_cost_segmentation(value, RANKS)[1]
    ] == kinds


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(["drag", "on", "1999", "12", "qwer", "aa", "Z", "#"]),
        max_size=7,
    )
)
def test_segmentation_has_minimum_cost(fragments):
    value = "".join(fragments)
    patterns = list(guessing.find_patterns(value, RANKS))
    bits_per_char = guessing.brute_force_bits_per_char(value)

    @cache
    def min_cost(start):
        steps = [
            (start + n, n * bits_per_char) for n in range(1, len(value) - start + 1)
        ]
        steps += [
            (pattern.stop, pattern.bits)
            for pattern in patterns
            if pattern.start == start
        ]
        costs = (guessing.SEGMENT_BITS + bits + min_cost(stop) for stop, bits in steps)
        return min(costs, default=0)

    bits, segments = guessing.find_min_cost_segmentation(value, RANKS)
    assert bits == pytest.approx(min_cost(0))
    assert "".join(value[segment.start : segment.stop] for segment in segments) == value
