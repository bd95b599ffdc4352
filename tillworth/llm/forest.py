"""Task-level MinHash LSH forest (Bawa, Condie and Ganesan, 2005): signature computation and similarity search."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillworth.llm.arrays import hash_texts, lengths_to_offsets, tokenize_words

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# For small inputs, several permutations are applied at once, up to this many values per batch.
PERMUTATION_BATCH_SIZE = 2**18


def _combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each running hash."""
    hashes = (hashes ^ values) * HASH_MULTIPLIER
    return hashes ^ hashes >> 29


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest of `trees` prefix tries, each indexing a text by a label of `depth` MinHash values.

    Two texts are linked if the Jaccard similarity of their sets of `shingle_words`-word shingles is at least
    `threshold`. A pair exactly at the threshold is found with probability `recall`; more similar pairs are
    found with higher probability.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    depth: int = 9

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self.shingle_words > 0 and self.depth > 0):
            raise ValueError(f"impossible settings: {self}")
        if self.recall_at(1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall}"
            )

    def recall_at(self, prefix_len: int) -> float:
        """Return the probability that a pair at the threshold shares a prefix of this length in at least one tree."""
        return 1 - (1 - self.threshold**prefix_len) ** self.trees

    @cached_property
    def shortest_prefix(self) -> int:
        """The prefix length at which the target recall is reached and searches stop."""
        return next(
            length
            for length in range(self.depth, 0, -1)
            if self.recall_at(length) >= self.recall
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        """The odd multipliers used to permute shingle hashes, indexed by tree and level."""
        seeds = [
            xxhash.xxh32_intdigest(b"%d %d" % index) | 1
            for index in np.ndindex(self.trees, self.depth)
        ]
        return np.array(seeds, np.uint32).reshape(self.trees, self.depth)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text. Short texts are padded to one shingle."""
        words = tokenize_words(pc.utf8_lower(texts))
        offsets = lengths_to_offsets(np.maximum(words.counts, self.shingle_words))
        padded = np.zeros(offsets[-1] + self.shingle_words, np.uint64)
        shifts = offsets[:-1] - lengths_to_offsets(words.counts)[:-1]
        padded[np.arange(len(words.codes)) + shifts[words.rows]] = hash_texts(
            words.distinct
        )[words.codes]
        hashes = np.ones(offsets[-1], np.uint64)
        for shift in range(self.shingle_words):
            hashes = _combine_hashes(hashes, padded[shift : shift + len(hashes)])
        per_text = (
            np.sort(hashes[start : end - self.shingle_words + 1])
            for start, end in pairwise(offsets.tolist())
        )
        return [
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
            for shingles in per_text
        ]

    def labels(self, sets: list[np.ndarray], length: int) -> np.ndarray:
        """Return the first `length` MinHash values of each label, indexed by set, tree and level."""
        values = (np.concatenate(sets) >> 32).astype(np.uint32) | 1
        offsets = lengths_to_offsets(list(map(len, sets)))[:-1]
        step = max(PERMUTATION_BATCH_SIZE // len(values), 1)
        multipliers = self._permutations[:, :length].reshape(-1, 1)
        minhashes = [
            np.minimum.reduceat(
                multipliers[start : start + step] * values, offsets, axis=1
            )
            for start in range(0, len(multipliers), step)
        ]
        return np.concatenate(minhashes).T.reshape(len(sets), self.trees, length)

    def subtries(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the hash of each set's subtrie at `shortest_prefix` in each tree. Searches stay within a subtrie."""
        hashes = np.arange(self.trees, dtype=np.uint64) << 32
        for values in np.moveaxis(self.labels(sets, self.shortest_prefix), 2, 0):
            hashes = _combine_hashes(hashes, values)
        return hashes.view(np.int64)

    def candidates(self, labels: np.ndarray, eligible: np.ndarray) -> np.ndarray:
        """Return a mask of the eligible pairs that collide during a synchronous bottom-up search of all trees.

        Each trie is stored as its sorted labels, so a node is a run of labels with a common prefix. A text stops
        shortening its prefix once all of its eligible pairs are matched, or when the target recall is reached.
        """
        trees = np.arange(self.trees)
        order = np.lexsort(np.moveaxis(labels, 2, 0)[::-1], axis=0)
        sorted_labels = labels[order, trees]
        common_prefix_lens = np.cumprod(
            sorted_labels[1:] == sorted_labels[:-1], axis=2
        ).sum(axis=2)
        unmatched = eligible.copy()
        node_ids = np.zeros(order.shape, np.int32)
        for prefix_len in range(self.depth, self.shortest_prefix - 1, -1):
            active_rows = np.flatnonzero(unmatched.any(axis=1))
            if not len(active_rows):
                break
            node_ids[order[1:], trees] = np.cumsum(
                common_prefix_lens < prefix_len, axis=0
            )
            unmatched[active_rows] &= (node_ids[active_rows, None] != node_ids).all(
                axis=2
            )
        return eligible & ~unmatched

    def links(self, sets: list[np.ndarray], pair_mask: np.ndarray) -> np.ndarray:
        """Filter a square pair mask to the LSH candidates whose exact Jaccard similarity meets the threshold."""
        sizes = np.array(list(map(len, sets)))
        close_in_size = (
            np.minimum.outer(sizes, sizes) / np.maximum.outer(sizes, sizes)
            >= self.threshold
        )
        linked = self.candidates(
            self.labels(sets, self.depth), pair_mask & close_in_size
        )
        if linked.any():
            bits = _shared_shingle_bits(sets, sizes)
            for left in np.flatnonzero(linked.any(axis=1)):
                rights = np.flatnonzero(linked[left])
                overlap = np.bitwise_count(bits[left] & bits[rights]).sum(
                    axis=1, dtype=np.int64
                )
                linked[left, rights] = (
                    overlap / (sizes[left] + sizes[rights] - overlap) >= self.threshold
                )
        return linked

    def is_in_core(self, shingles: np.ndarray, centroid: np.ndarray) -> bool:
        """Return whether a set is close enough to `centroid` to be linked to every other set passing this check.

        Two sets that lack m and n of the centroid's c shingles and have e and f extra ones have a similarity of at
        least (c - m - n) / (c + e + f), which lies between (c - 2m) / (c + 2e) and (c - 2n) / (c + 2f).
        """
        overlap = len(np.intersect1d(shingles, centroid, assume_unique=True))
        return (2 * overlap - len(centroid)) / (
            len(centroid) + 2 * (len(shingles) - overlap)
        ) >= self.threshold


def consensus(sets: list[np.ndarray]) -> np.ndarray:
    """Return the shingles that occur in more than half of the sets."""
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    return shingles[2 * counts > len(sets)]


def _shared_shingle_bits(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a bit vector over the shingles that occur in at least two sets."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    is_repeat = np.zeros(len(shingles) + 1, bool)
    is_repeat[1:-1] = sorted_shingles[1:] == sorted_shingles[:-1]
    is_shared = is_repeat[:-1] | is_repeat[1:]
    columns = np.cumsum(~is_repeat[:-1][is_shared], dtype=np.uint64)
    bits = np.zeros((len(sets), int(columns.max(initial=0)) // 64 + 1), np.uint64)
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    np.add.at(
        bits.ravel(),
        rows * bits.shape[1] + (columns // 64).astype(np.int64),
        np.uint64(1) << columns % 64,
    )
    return bits


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]
