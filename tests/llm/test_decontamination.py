"""Test benchmark contamination detection against brute-force greedy string tiling."""

from itertools import product

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftop.llm import jobs
from rooftop.llm.decontamination import find_leaks
from rooftop.llm.tiling import Tokens, greedy_string_tiling


def reference_tiles(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def match_length(starts):
        length = 0
        for item_token, text_token in zip(item[starts[0] :], text[starts[1] :]):
            if item_token is None or item_token != text_token:
                break
            length += 1
        return length

    starts = [
        (i, j)
        for i, j in product(range(len(item)), range(len(text)))
        if item[i] == text[j]
    ]
    while starts:
        item_pos, text_pos = max(starts, key=match_length)
        length = match_length((item_pos, text_pos))
        if length < min_match:
            break
        item[item_pos : item_pos + length] = text[text_pos : text_pos + length] = [
            None
        ] * length
        tiles.append((item_pos, text_pos, length))
    return tiles


def tokens_and_seeds(text):
    tokens = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    return tokens, set(zip(*(tokens[offset:] for offset in range(5))))


@settings(deadline=None)
@given(st.text("abc", max_size=25), st.text("abc", max_size=40), st.integers(1, 4))
def test_greedy_string_tiling_matches_reference(item, text, min_match):
    actual = greedy_string_tiling(
        Tokens(" ".join(item)), Tokens(", ".join(text.upper())), min_match
    )
    assert actual == reference_tiles(item, text, min_match)
