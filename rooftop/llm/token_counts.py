"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document has a segment tree over its pre-tokens, serialized to a binary column that can be
stored alongside the text. Applying an edit locates its leaf, re-encodes from there until the new
pre-token boundaries realign with the old ones, and updates the ancestors of the changed leaves.
"""

from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from rooftop.llm.batches import map_slices
from rooftop.llm.bpe import Codec, Vocabulary
from rooftop.llm.corpus import join_results, sanitized_text
from rooftop.llm.pre_tokens import CONTEXT_CHARS

PRE_TOKENS_PER_LEAF = 16

_PATCHED_SCHEMA = (
    "text string, n_tokens bigint, tree binary, "
    "n_tokens_before bigint, n_edits bigint, n_chars_reencoded bigint"
)


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, edits: DataFrame | None = None
) -> DataFrame:
    """Return each row's `doc_id`, `text` (empty if null), `n_tokens` and `tree` for later edits.

    If given, `edits` are applied in the same pass; see `apply_edits`.
    """
    null_tree = lit(None).cast("binary").alias("tree")
    texts = docs.select("doc_id", sanitized_text().alias("text"), null_tree)
    return apply_edits(texts, edits, vocabulary)


def apply_edits(
    token_counts: DataFrame, edits: DataFrame | None, vocabulary: Vocabulary
) -> DataFrame:
    """Apply a patch to the output of `count_tokens` or a previous `apply_edits` call.

    Each edit replaces the code points in `[start, stop)` with `replacement` (null deletes them)
    in every row with its `doc_id`. Offsets refer to the text before the patch and are clamped to
    its bounds. An overlapping edit is truncated at the start of the next one. Edits with the same
    start are deduplicated by keeping the greatest `(stop, replacement)`, so duplicates have no
    effect. Edits with a null ID or offset are ignored. If a row's tree is null, it is built first.

    The result also includes `n_tokens_before`, `n_edits` and `n_chars_reencoded`.
    """
    codec = Codec(vocabulary.ranks)

    def patch_batch(
        texts: list[str], serialized_trees: list[bytes | None], patches: list
    ) -> list[tuple]:
        new_totals = codec.measure(
            [text for text, tree in zip(texts, serialized_trees) if tree is None]
        )
        new_trees = (SegmentTree.over(_build_leaves(totals)) for totals in new_totals)
        trees = [
            next(new_trees) if tree is None else SegmentTree.load(tree)
            for tree in serialized_trees
        ]
        buffers = list(map(_EditBuffer, texts, trees, patches))
        _patch_buffers(buffers, codec)
        return [buffer.result() for buffer in buffers]

    docs = token_counts.select("doc_id", "text", "tree")
    changes = lit(None).cast("array<int>")
    if edits is not None:
        patches = (
            edits.select("doc_id", "start", "stop", "replacement")
            .dropna(subset=["doc_id", "start", "stop"])
            .groupBy("doc_id", "start")
            .agg(F.max(struct("start", "stop", "replacement")).alias("change"))
            .groupBy(col("doc_id").alias("key"))
            .agg(sort_array(collect_list("change")).alias("changes"))
        )
        docs, patch = join_results(docs, col("doc_id"), patches)
        changes = patch["changes"]
    patched = map_slices(patch_batch, _PATCHED_SCHEMA, "text", "tree", changes).alias(
        "patched"
    )
    return docs.select("doc_id", patched).select("doc_id", "patched.*")


class SegmentTree:
    """Sums of (characters, tokens) over pre-token ranges. Node i has children 2i and 2i + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> Self:
        """Build the tree, padded with empty leaves to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * width, 2), "<i4")
        sums[width : width + len(leaves)] = leaves
        while width > 1:
            children = sums[width : 2 * width]
            sums[width // 2 : width] = children[::2] + children[1::2]
            width //= 2
        return cls(sums)

    @classmethod
    def load(cls, serialized: bytes) -> Self:
        """Deserialize a tree from the bytes of its `sums` array."""
        return cls(np.frombuffer(serialized, "<i4").reshape(-1, 2).copy())

    @property
    def width(self) -> int:
        """The number of leaves, which is also the node index of the first leaf."""
        return len(self.sums) // 2

    @property
    def leaves(self) -> np.ndarray:
        """A writable view of the leaf nodes."""
        return self.sums[self.width :]

    @property
    def n_tokens(self) -> int:
        """The total token count of the text."""
        return int(self.sums[1, 1])

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at `offset`."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            middle = start + self.sums.item(node, 0)
            if offset >= middle:
                node, start = node + 1, middle
        return node - self.width, start

    def replace(self, first: int, stop: int, leaves: np.ndarray) -> None:
        """Replace the leaves in `[first, stop)` with `leaves` and update their ancestors."""
        if len(leaves) > stop - first:
            spliced = np.vstack([self.leaves[:first], leaves, self.leaves[stop:]])
            self.sums = self.over(spliced[spliced[:, 0] > 0]).sums
            return
        self.leaves[first:stop] = 0
        self.leaves[first : first + len(leaves)] = leaves
        low = first + self.width
        high = stop - 1 + self.width
        while low < high:
            low, high = low // 2, high // 2
            children = self.sums[2 * low : 2 * high + 2]
            self.sums[low : high + 1] = children[::2] + children[1::2]
        # Above the lowest common ancestor, each level adds one sibling's sum.
        path = low >> np.arange(low.bit_length() - 1)
        self.sums[path >> 1] = self.sums[low] + self.sums[path ^ 1].cumsum(axis=0)


class _Region(NamedTuple):
    """The leaf range `[first, stop)`, with its edited `length` and its `text` plus context."""

    first: int
    stop: int
    length: int
    text: str


class _EditBuffer:
    """A document with pending edits, applied in reverse order so that offsets stay valid."""

    def __init__(self, text: str, tree: SegmentTree, changes: list[dict] | None):
        self.text = text
        self.tree = tree
        self.changes = changes or []
        self.n_tokens_before, self.n_edits, self.n_reencoded = (
            tree.n_tokens,
            len(self.changes),
            0,
        )
        self._limit = len(text)
        # While the tree is stale: the last pre-edit offset to re-encode, and the change in length.
        self._reach, self._growth = None, 0

    def needs_encoding(self) -> bool:
        """Apply the next edit if the tree is up to date, then return whether it is stale."""
        if self._reach is None and self.changes:
            change = self.changes.pop()
            start = min(max(change["start"], 0), self._limit)
            stop = min(max(change["stop"], start), self._limit)
            replacement = change["replacement"] or ""
            self.text, self._limit = (
                self.text[:start] + replacement + self.text[stop:],
                start,
            )
            self._reach, self._growth = stop, len(replacement) - (stop - start)
        return self._reach is not None

    def region(self) -> _Region:
        """Return the leaf-aligned region that the current edit may affect."""
        first, first_start = self.tree.locate(max(self._limit - CONTEXT_CHARS, 0))
        last, last_start = self.tree.locate(self._reach)
        end = last_start + self.tree.leaves.item(last, 0) + self._growth
        return _Region(
            first,
            last + 1,
            end - first_start,
            self.text[first_start : end + CONTEXT_CHARS],
        )

    def settle(self, region: _Region, totals: np.ndarray) -> None:
        """Replace the region's leaves if it ends on a pre-token boundary; otherwise extend it.

        Unchanged text after a pre-token boundary splits the same way as before.
        """
        self.n_reencoded += len(region.text)
        end = totals.item(0, 0) + region.length
        n_pre_tokens = totals[:, 0].searchsorted(end)
        if totals.item(n_pre_tokens, 0) == end:
            self.tree.replace(
                region.first, region.stop, _build_leaves(totals[: n_pre_tokens + 1])
            )
            self._reach = None
        else:
            self._reach += region.length

    def result(self) -> tuple:
        counts = self.n_tokens_before, self.n_edits, self.n_reencoded
        return self.text, self.tree.n_tokens, self.tree.sums.tobytes(), *counts


def _patch_buffers(buffers: list[_EditBuffer], codec: Codec) -> None:
    """Apply edits to all buffers in rounds, to batch the BPE merges of their new pre-tokens."""
    while buffers := [buffer for buffer in buffers if buffer.needs_encoding()]:
        regions = [buffer.region() for buffer in buffers]
        region_totals = codec.measure([region.text for region in regions])
        for buffer, region, totals in zip(buffers, regions, region_totals):
            buffer.settle(region, totals)


def _build_leaves(totals: np.ndarray) -> np.ndarray:
    """Return (characters, tokens) counts per leaf. The last leaf includes any extra pre-tokens."""
    n_leaves = max((len(totals) - 1) // PRE_TOKENS_PER_LEAF, 1)
    starts = totals[: n_leaves * PRE_TOKENS_PER_LEAF : PRE_TOKENS_PER_LEAF]
    return np.concatenate([starts[1:], totals[-1:]]) - starts
