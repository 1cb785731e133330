"""Byte-level BPE tokenization from a ranks file, as column expressions that need no shuffle.

Token ids are packed as little-endian unsigned 32-bit integers, the layout that training data
loaders memory-map. `unpack_ids` converts them to an array.
"""

import base64
import os
import struct
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, filterfalse, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from rooftop.llm import pre_tokens
from rooftop.llm.batches import map_documents, map_slices
from rooftop.llm.corpus import sanitized_text
from rooftop.llm.rank_queue import RankQueue, merge_pairs

ID_BYTES = 4
DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

_MAX_CACHED_BYTES = 6 * 1024**2
_MAX_CACHED_PIECES = 500_000
_MERGE_BATCH_SIZE = 4096


class Codec:
    """Per-task BPE encoder and decoder, with a bounded cache of encoded pre-tokens."""

    def __init__(self, ranks: Broadcast):
        self._ranks = ranks
        self._packed: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Return the packed token ids of each text."""
        split, offsets, ids = self._encode_pieces(texts)
        return [
            ids[start:stop] for start, stop in pairwise(offsets[split.firsts].tolist())
        ]

    def measure(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Return cumulative (character, token) counts at each text's pre-token boundaries.

        The counts accumulate across texts, so only their differences are meaningful.
        """
        split, offsets, _ = self._encode_pieces(texts)
        totals = np.column_stack([split.starts, offsets // ID_BYTES])
        return [
            totals[first : last + 1] for first, last in pairwise(split.firsts.tolist())
        ]

    def decode(self, packed_ids: bytes | None) -> bytes:
        """Decode packed token ids to bytes."""
        symbols = self._symbols.take(np.frombuffer(packed_ids or b"", "<u4"))
        return symbols.buffers()[2][: symbols.total_values_length].to_pybytes()

    def _encode_pieces(
        self, texts: Sequence[str | None]
    ) -> tuple[pre_tokens.PreTokens, np.ndarray, bytes]:
        """Return the texts' pre-tokens, the byte offset of each one's ids, and all packed ids."""
        split = pre_tokens.split([text or "" for text in texts])
        dict_encoded = split.pieces.dictionary_encode()
        unique_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(unique_pieces)
        cached_ids = pa.array(
            list(map(self._packed.get, unique_pieces)), pa.large_binary()
        )
        _, offsets, ids = cached_ids.take(dict_encoded.indices).buffers()
        return (
            split,
            np.frombuffer(offsets, np.int64, len(split.starts)),
            ids.to_pybytes(),
        )

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode and cache new pre-tokens. All `pieces` stay cached at least until the next call."""
        if (
            len(self._packed) > _MAX_CACHED_PIECES
            or self._cached_bytes > _MAX_CACHED_BYTES
        ):
            self._packed, self._cached_bytes = {}, 0
        ranks = self._ranks.value
        for batch in batched(
            filterfalse(self._packed.__contains__, pieces), _MERGE_BATCH_SIZE
        ):
            self._cached_bytes += sum(map(len, batch))
            merged = merge_pairs(batch, ranks, self._queue)
            for piece, token_id, ids in zip(batch, map(ranks.get, batch), merged):
                # A pre-token in the vocabulary maps to its own id, even if no merges produce it.
                ids = ids if token_id is None else [token_id]
                self._packed[piece] = struct.pack(f"<{len(ids)}I", *ids)

    @cached_property
    def _queue(self) -> RankQueue:
        return RankQueue(len(self._ranks.value))

    @cached_property
    def _symbols(self) -> pa.Array:
        return pa.array(
            sorted(self._ranks.value, key=self._ranks.value.get), pa.binary()
        )


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer ranks, broadcast once. Their size depends on the ranks file, not the corpus."""

    ranks: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path | None = None) -> Self:
        """Load a `.tiktoken` file, which has a base64-encoded token and its rank on each line.

        Defaults to the multilingual vocabulary in `$TOKENIZER_DIR`.
        """
        path = path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANKS
        entries = Path(path).read_bytes().split()
        ranks = dict(zip(map(base64.b64decode, entries[::2]), map(int, entries[1::2])))
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError(f"The ranks in {path} do not count from 0 without gaps")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{path} is not byte-level: some bytes have no token")
        return cls(spark.sparkContext.broadcast(ranks))

    def encode(self, text: Column | str) -> Column:
        """Encode full texts as packed ids, without special tokens; empty for null or empty text."""
        return map_slices(Codec(self.ranks).encode, "binary", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode packed ids to bytes; empty for null. An out-of-vocabulary id raises an error."""
        return map_documents(Codec(self.ranks).decode, "binary", ids)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode each text, adding checksums that can be used to verify a copy.

    Returns `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256` and the packed `ids` for each row.
    """
    codec = Codec(vocabulary.ranks)

    def encode_and_decode(texts: list[str]) -> list[tuple[bytes, bytes]]:
        return [(ids, codec.decode(ids)) for ids in codec.encode(texts)]

    result_col = map_slices(
        encode_and_decode, "ids binary, decoded binary", sanitized_text()
    )
    return docs.select("doc_id", result_col.alias("coded")).select(
        "doc_id",
        (length("coded.ids") / ID_BYTES).cast("bigint").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.ids",
    )


def unpack_ids(ids: Column | str) -> Column:
    """Convert packed ids to an array of integers; empty for null."""

    def unpack(packed_ids: bytes | None) -> np.ndarray:
        return np.frombuffer(packed_ids or b"", "<i4")

    return map_documents(unpack, "array<int>", ids)
