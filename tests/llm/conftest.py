import base64
import os
from pathlib import Path

import pytest
import tiktoken

from rooftop.llm.bpe import DEFAULT_RANKS, Vocabulary
from rooftop.llm.pre_tokens import PATTERN


@pytest.fixture
def corpus(request):
    """A corpus fixture, selected by indirect parametrization."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def ranks():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANKS).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="session")
def tiktoken_encode(ranks):
    options = {"pat_str": PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("same ranks", **options).encode_ordinary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.load(spark)
