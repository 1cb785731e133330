"""Test byte-level BPE against tiktoken and a naive reference that merges one pair at a time."""

import random
import sys
from itertools import compress, pairwise
from types import SimpleNamespace

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftop.llm import jobs, pre_tokens
from rooftop.llm.bpe import Codec, Vocabulary
from rooftop.llm.rank_queue import RankQueue, merge_pairs

SURROGATES = range(0xD800, 0xE000)


def test_encoding_matches_tiktoken_across_unicode_scripts(ranks, tiktoken_encode):
    codec = Codec(SimpleNamespace(value=ranks))
    code_points = [*range(0x3100), *range(0x3100, sys.maxunicode, 37)]
    characters = (chr(cp) for cp in code_points if cp not in SURROGATES)
    text = "".join(f"a{c}1 {c}  {c}. {c}'s" for c in characters)
    texts = [text, text.encode("ascii", "ignore").decode()]
    actual = [np.frombuffer(ids, "<u4").tolist() for ids in codec.encode(texts)]
    assert actual == list(map(tiktoken_encode, texts))


@pytest.mark.parametrize(
    ("member", "kind"), [("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")]
)
def test_character_classes_match_tiktoken_for_all_code_points(member, kind):
    characters = [chr(cp) for cp in range(sys.maxunicode + 1) if cp not in SURROGATES]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        kind, pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    n_pieces = np.diff(pre_tokens.split([member + char for char in characters]).firsts)
    same_class_chars = "".join(compress(characters, n_pieces == 1))
    assert same_class_chars == encoding.decode(
        encoding.encode_ordinary("".join(characters))
    )


@settings(deadline=None, max_examples=2000)
@given(
    st.lists(
        st.lists(st.sampled_from([*"'stmdrevlS1.é🏠 \n\xa0\x1c", "'re", "'ve", "'ll"]))
    )
)
def test_batch_pre_tokenization_matches_per_text_regex(fragments):
    texts = list(map("".join, fragments))
    pieces, char_offsets, text_offsets = pre_tokens.split(texts)
    actual = [piece.decode() for piece in pieces.to_pylist()]
    assert np.diff(char_offsets).tolist() == list(map(len, actual))
    expected = [regex.findall(pre_tokens.PATTERN, text) for text in texts]
    assert [actual[start:stop] for start, stop in pairwise(text_offsets)] == expected


def test_long_pre_token_matches_tiktoken(ranks, tiktoken_encode):
    word = "".join(random.Random(1).choices("etaoinsé", k=30_000))
    assert merge_pairs([word.encode()], ranks, RankQueue(len(ranks))) == [
        tiktoken_encode(word)
    ]


@settings(deadline=None)
@given(
    st.text("ab", min_size=6),
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
)
def test_merges_lowest_rank_leftmost_pair_first(word, tokens):
    ranks = {
        token.encode(): 300 * rank for rank, token in enumerate(["a", "b", *tokens])
    }
    parts = [letter.encode() for letter in word]
    while True:
        pairs = [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not pairs:
            break
        _, index = min(pairs)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    queue = RankQueue(300 * len(ranks))
    assert (
        merge_pairs([word.encode()] * 2, ranks, queue)
        == [[ranks[part] for part in parts]] * 2
    )
    assert not queue.top and not any(queue.low) and not any(queue.middle)


def test_rejects_vocabulary_with_missing_byte_tokens(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 1\n")
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(spark, tmp_path / "ranks")
