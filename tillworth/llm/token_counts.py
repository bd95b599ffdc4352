"""Exact token counts that are updated incrementally after edits, without re-encoding the whole document.

Each document stores two segment trees over the same leaves, which are runs of whole pre-tokens. One sums
characters, to locate the leaves affected by an edit, and the other sums tokens. An edit re-encodes those leaves,
with enough context to keep their outer boundaries stable, and then updates their ancestors' sums.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct, transform

from tillworth.llm.arrays import iter_chunks
from tillworth.llm.columns import doc_id, sanitized_text
from tillworth.llm.fragments import (
    ENCODING_CHUNK_BYTES,
    Encoding,
    FragmentEncoder,
    Vocabulary,
)

PRE_TOKENS_PER_LEAF = 32
# Maximum distance at which a character can affect a pre-token boundary, not counting added tokens.
BOUNDARY_MARGIN = 4
TOKEN_COUNTS_SCHEMA = "doc_id long, text string, n_tokens long, char_sums array<int>, token_sums array<int>"

LeafCounts = tuple[list[int], list[int]]


@dataclass
class SegmentTree:
    """A segment tree in heap order: node 1 is the root, node n sums 2n and 2n + 1, and the second half holds leaves."""

    nodes: list[int]

    @classmethod
    def over(cls, leaves: list[int]) -> Self:
        """Build a tree from `leaves`, zero-padded to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [0] * width + leaves + [0] * (width - len(leaves))
        for node in range(width - 1, 0, -1):
            nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
        return cls(nodes)

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index of the leaf containing `position`, with the prefix sums before and after that leaf."""
        nodes = self.nodes
        width = len(self.nodes) // 2
        node = 1
        prefix_sum = 0
        while node < width:
            node *= 2
            if position >= prefix_sum + nodes[node]:
                prefix_sum += nodes[node]
                node += 1
        return node - width, prefix_sum, prefix_sum + nodes[node]

    def replace(self, first: int, end: int, leaves: list[int]) -> None:
        """Replace the leaves in the range [`first`, `end`) with `leaves`.

        Up to twice as many leaves are merged into the existing slots, so only their ancestors change. Beyond
        that, the leaves are spliced in and the tree is rebuilt, which requires no re-encoding.
        """
        nodes = self.nodes
        width = len(self.nodes) // 2
        n_slots = end - first
        low, high = width + first, width + end - 1
        if len(leaves) > 2 * n_slots:
            self.nodes = self.over(
                [leaf for leaf in nodes[width:low] + leaves + nodes[high + 1 :] if leaf]
            ).nodes
            return
        slot_ranges = pairwise(
            len(leaves) * slot // n_slots for slot in range(n_slots + 1)
        )
        nodes[low : high + 1] = [sum(leaves[begin:stop]) for begin, stop in slot_ranges]
        while low > 1:
            low, high = low // 2, high // 2
            for node in range(low, high + 1):
                nodes[node] = nodes[2 * node] + nodes[2 * node + 1]


@dataclass
class CountedText:
    """A text with segment trees of its character and token counts."""

    text: str
    chars: SegmentTree
    tokens: SegmentTree
    reencoded_chars: int = 0

    def edit(
        self, start: int, length: int, insert: str, context: int
    ) -> tuple[int, int, str]:
        """Apply an edit and return the range of stale leaves with the updated text that they cover."""
        old_length = len(self.text)
        start = min(max(start, 0), old_length)
        stop = min(start + max(length, 0), old_length)
        first_leaf, region_start, _ = self.chars.locate(max(start - context, 0))
        last_leaf, _, region_end = self.chars.locate(
            max(min(stop + context, old_length) - 1, 0)
        )
        self.text = self.text[:start] + insert + self.text[stop:]
        return (
            first_leaf,
            last_leaf + 1,
            self.text[region_start : region_end + len(self.text) - old_length],
        )

    def refresh(self, first: int, end: int, leaves: LeafCounts) -> None:
        """Replace stale leaves with the counts from their re-encoded text."""
        self.chars.replace(first, end, leaves[0])
        self.tokens.replace(first, end, leaves[1])
        self.reencoded_chars += sum(leaves[0])


def _compute_leaf_counts(
    encoding: Encoding, pre_tokens_per_leaf: int
) -> list[LeafCounts]:
    """Return the per-leaf character and token counts for each text."""
    boundaries = np.flatnonzero(encoding.divisible[:-1])
    offsets = encoding.text_offsets
    starts = np.searchsorted(boundaries, offsets, side="right")
    splits = [
        boundaries[first + pre_tokens_per_leaf - 1 : end : pre_tokens_per_leaf]
        for first, end in pairwise(starts)
    ]
    edges = np.union1d(np.concatenate(splits), offsets)
    continuation_bytes = np.searchsorted(np.flatnonzero(encoding.data >> 6 == 2), edges)
    chars = np.diff(edges - continuation_bytes).tolist()
    tokens = np.diff(encoding.ids_before(edges)).tolist()
    return [
        (chars[first:end], tokens[first:end])
        for first, end in pairwise(np.searchsorted(edges, offsets).tolist())
    ]


def _to_arrow_columns(
    doc_ids: pa.Array, counted_docs: Sequence[CountedText]
) -> dict[str, pa.Array]:
    return {
        "doc_id": doc_ids,
        "text": pa.array([doc.text for doc in counted_docs], pa.string()),
        "n_tokens": pa.array([doc.tokens.nodes[1] for doc in counted_docs], pa.int64()),
        "char_sums": pa.array(
            [doc.chars.nodes for doc in counted_docs], pa.list_(pa.int32())
        ),
        "token_sums": pa.array(
            [doc.tokens.nodes for doc in counted_docs], pa.list_(pa.int32())
        ),
    }


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pre_tokens_per_leaf: int = PRE_TOKENS_PER_LEAF,
) -> DataFrame:
    """Return `doc_id`, `text`, `n_tokens` and both segment trees for each row. Store the result to apply edits later.

    Null or empty text has 0 tokens, and long text just produces a deeper tree. Duplicate rows are counted
    separately, other columns are ignored, and empty input gives empty output.
    """

    def count_partition(batches):
        encoder = FragmentEncoder(vocabulary)
        for chunk in iter_chunks(batches, ENCODING_CHUNK_BYTES):
            leaf_counts = _compute_leaf_counts(
                encoder.encode(chunk["text"]), pre_tokens_per_leaf
            )
            counted_docs = [
                CountedText(text, SegmentTree.over(chars), SegmentTree.over(tokens))
                for text, (chars, tokens) in zip(
                    chunk["text"].to_pylist(), leaf_counts, strict=True
                )
            ]
            yield pa.record_batch(_to_arrow_columns(chunk["doc_id"], counted_docs))

    return docs.select(doc_id(), sanitized_text()).mapInArrow(
        count_partition, TOKEN_COUNTS_SCHEMA
    )


def apply_edits(
    counts: DataFrame,
    edits: Column,
    vocabulary: Vocabulary,
    pre_tokens_per_leaf: int = PRE_TOKENS_PER_LEAF,
) -> DataFrame:
    """Apply edits to the output of `count_tokens` or of this function, adding `added_tokens` and `reencoded_chars`.

    `edits` is an array of structs, each replacing `length` characters at the zero-based offset `start` with
    `insert`. Edits apply sequentially, so offsets refer to the text after all earlier edits. Ranges are clipped
    to the text. Null numbers default to 0, a null `insert` defaults to empty, and a null array is a no-op.
    """
    context = BOUNDARY_MARGIN + max(map(len, vocabulary.added), default=0)

    def edit_partition(batches):
        encoder = FragmentEncoder(vocabulary)
        for chunk in iter_chunks(batches, ENCODING_CHUNK_BYTES):
            rows = zip(
                *(
                    chunk[name].to_pylist()
                    for name in ("text", "char_sums", "token_sums")
                ),
                strict=True,
            )
            docs = [
                CountedText(text, SegmentTree(chars), SegmentTree(tokens))
                for text, chars, tokens in rows
            ]
            pending = [
                (doc, stack[::-1])
                for doc, stack in zip(docs, chunk["edits"].to_pylist(), strict=True)
                if stack
            ]
            # Batch the next edit of every document into a single encode call.
            while pending:
                stale = [
                    doc.edit(**stack.pop(), context=context) for doc, stack in pending
                ]
                leaf_counts = _compute_leaf_counts(
                    encoder.encode(pa.array([region for *_, region in stale])),
                    pre_tokens_per_leaf,
                )
                for (doc, _), (first, end, _), leaves in zip(
                    pending, stale, leaf_counts, strict=True
                ):
                    doc.refresh(first, end, leaves)
                pending = [(doc, stack) for doc, stack in pending if stack]
            columns = _to_arrow_columns(chunk["doc_id"], docs)
            columns["added_tokens"] = (
                columns["n_tokens"].to_numpy() - chunk["n_tokens"].to_numpy()
            )
            yield pa.record_batch(
                columns | {"reencoded_chars": [doc.reencoded_chars for doc in docs]}
            )

    def fill_defaults(edit: Column) -> Column:
        defaults = {"start": 0, "length": 0, "insert": ""}
        return struct(
            *(
                coalesce(edit[name], lit(value)).alias(name)
                for name, value in defaults.items()
            )
        )

    normalised_edits = transform(edits, fill_defaults).alias("edits")
    df = counts.select(
        "doc_id", "text", "n_tokens", "char_sums", "token_sums", normalised_edits
    )
    return df.mapInArrow(
        edit_partition,
        f"{TOKEN_COUNTS_SCHEMA}, added_tokens long, reencoded_chars long",
    )
