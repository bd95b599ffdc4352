"""Exchange clustering (Kneser and Ney, 1993), distributed following Uszkoreit and Brants (2008).

Searches for the word classes that maximize the corpus likelihood under a class bigram model. Units (integer word
IDs) are partitioned into blocks, and the sparse bigram counts are stored as a table with one compressed row per block.
Each task moves every unit in its block to the class with the highest gain, holding the units of other blocks
fixed. Only the class assignments are broadcast, at one byte per unit for up to 256 classes. Class 0 is reserved
for unit 0, the text boundary.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworth.llm.arrays import lengths_to_offsets, split_ranges_by_size
from tillworth.runtime import materialize, staging_scope

MIN_BLOCKS = 16
TOKENS_PER_BLOCK = 2**20
# Rare units are reassigned in batches between class count updates. These cap a batch's unit count and token share.
STEP_UNITS = 2048
STEP_SHARE = 1e-3
# Convergence tolerance: stop once a sweep gains less log-likelihood per token than this.
MIN_GAIN = 1e-3

TokenStreamReader = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


class BigramCounts(NamedTuple):
    """Bigram counts sorted by key. Each key packs the unit (upper 32 bits), a side bit and the neighbour."""

    keys: np.ndarray
    counts: np.ndarray


class ContextCounts(NamedTuple):
    """Compact form of `BigramCounts`. `sizes` gives the number of `neighbours` and `counts` for each entry of `sides`.

    A side is encoded as 2 * unit, plus 1 if the neighbours precede the unit.
    """

    sides: np.ndarray
    sizes: np.ndarray
    neighbours: np.ndarray
    counts: np.ndarray

    def bigrams(self) -> BigramCounts:
        """Expand to `BigramCounts`, with one key per count."""
        return BigramCounts(
            np.repeat(self.sides << 31, self.sizes) | self.neighbours, self.counts
        )


BLOCK_SCHEMA = (
    "block long, sides binary, sizes binary, neighbours binary, counts binary"
)


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers, downcasting and byte-shuffling them first to improve the compression ratio."""
    downcast = numbers.astype(np.min_scalar_type(numbers.max()), copy=False)
    planes = downcast.view(np.uint8).reshape(len(downcast), -1).T
    return np.array(planes.shape, np.uint32).tobytes() + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def _decompress_ints(compressed: pa.Buffer) -> np.ndarray:
    width, length = np.frombuffer(compressed[:8], np.uint32).tolist()
    planes = np.frombuffer(
        pa.decompress(compressed[8:], width * length, "zstd", asbytes=True), np.uint8
    )
    return (
        np.stack(list(planes.reshape(width, length)), axis=1).ravel().view(f"u{width}")
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def _serialize_contexts(block: int, bigrams: BigramCounts) -> dict[str, int | bytes]:
    """Serialize a `ContextCounts` row. Sides and neighbours mostly ascend, so they are delta-encoded modulo 2**32."""
    sides = (bigrams.keys >> 31).astype(np.uint32)
    neighbours = bigrams.keys.astype(np.uint32) & 2**31 - 1
    starts, zero = _run_starts(sides), np.uint32(0)
    return {
        "block": block,
        "sides": _compress_ints(np.diff(sides[starts], prepend=zero)),
        "sizes": _compress_ints(np.diff(starts, append=len(sides))),
        "neighbours": _compress_ints(np.diff(neighbours, prepend=zero)),
        "counts": _compress_ints(bigrams.counts),
    }


def _deserialize_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, ContextCounts]]:
    for batch in batches:
        for block, *compressed in zip(*batch.columns, strict=True):
            sides, sizes, neighbours, counts = (
                _decompress_ints(values.as_buffer()) for values in compressed
            )
            sides = np.cumsum(sides, dtype=np.int64)
            neighbours = np.cumsum(neighbours, dtype=np.uint32)
            yield block.as_py(), ContextCounts(
                sides, sizes.astype(np.int64), neighbours, counts
            )


def _merge_bigram_counts(partials: list[BigramCounts]) -> BigramCounts:
    keys, counts = map(np.concatenate, zip(*partials, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = _run_starts(keys)
    return BigramCounts(keys[starts], np.add.reduceat(counts, starts, dtype=np.uint64))


def _blocks(texts: DataFrame, streams: TokenStreamReader, n_blocks: int) -> DataFrame:
    """Build one row per block with the left and right neighbour counts of each of its units."""

    def count_by_block(batches):
        for stream in streams(batches):
            left, right = stream[:-1], stream[1:]
            keys = np.concatenate(
                [
                    (left << 32 | right)[left > 0],
                    (right << 32 | 2**31 | left)[right > 0],
                ]
            )
            keys, counts = np.unique(keys, return_counts=True)
            blocks = ((keys >> 32).astype(np.uint32) % n_blocks).astype(
                np.min_scalar_type(n_blocks)
            )
            order = np.argsort(blocks, kind="stable")
            rows = [
                _serialize_contexts(
                    block,
                    BigramCounts(keys[order[start:end]], counts[order[start:end]]),
                )
                for block, (start, end) in enumerate(
                    pairwise(lengths_to_offsets(np.bincount(blocks)))
                )
                if start < end
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    def merge_partials(batches):
        for block, group in groupby(_deserialize_contexts(batches), itemgetter(0)):
            partials, n_buffered = [], 0
            for _, contexts in group:
                partials.append(contexts.bigrams())
                n_buffered += len(contexts.counts)
                if n_buffered > max(TOKENS_PER_BLOCK, len(partials[0].keys)):
                    partials = [_merge_bigram_counts(partials)]
                    n_buffered = 0
            yield pa.RecordBatch.from_pylist(
                [_serialize_contexts(block, _merge_bigram_counts(partials))]
            )

    shuffled = (
        texts.mapInArrow(count_by_block, BLOCK_SCHEMA)
        .repartition(n_blocks, "block")
        .sortWithinPartitions("block")
    )
    return materialize(shuffled.mapInArrow(merge_partials, BLOCK_SCHEMA))


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    values = np.maximum(counts, 1.0)
    return np.multiply(counts, np.log(values, out=values), out=values)


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def log_likelihood(pairs: np.ndarray) -> float:
    """Compute the class-dependent term of the corpus log-likelihood from the class bigram counts."""
    return (
        _x_log_x(pairs).sum()
        - _x_log_x(pairs.sum(axis=0)).sum()
        - _x_log_x(pairs.sum(axis=1)).sum()
    )


def insertion_gains(
    pairs: np.ndarray, after: np.ndarray, before: np.ndarray, loops: float
) -> np.ndarray:
    """Compute the `log_likelihood` gain from inserting a unit not counted in `pairs` into each class.

    `after` and `before` count its successors and predecessors by class, excluding the self-loops counted in `loops`.
    """

    def marginal_delta(
        totals: np.ndarray, neighbour_counts: np.ndarray, unit_count: float
    ) -> np.ndarray:
        return _x_log_x_delta(totals, neighbour_counts).sum() + _x_log_x_delta(
            totals + neighbour_counts, unit_count
        )

    diag = pairs.diagonal()
    cell_delta = _x_log_x_delta(pairs, after).sum(axis=1) + _x_log_x_delta(
        pairs.T, before
    ).sum(axis=1)
    diag_correction = (
        _x_log_x_delta(diag, after + before + loops)
        - _x_log_x_delta(diag, after)
        - _x_log_x_delta(diag, before)
    )
    row_delta = marginal_delta(pairs.sum(axis=1), before, after.sum() + loops)
    col_delta = marginal_delta(pairs.sum(axis=0), after, before.sum() + loops)
    return cell_delta + diag_correction - row_delta - col_delta


def reassignment_gains(
    pairs: np.ndarray, sides: np.ndarray, loops: np.ndarray, old: np.ndarray
) -> np.ndarray:
    """Compute `insertion_gains` for a batch of units, up to a per-unit constant, as if each alone left its `old` class.

    Each row of `sides` concatenates a unit's `after` and `before`. Logarithms are computed only for nonzero entries.
    """
    n_classes, rows = len(pairs), np.arange(len(old))
    after = sides[:, :n_classes]
    before = sides[:, n_classes:]
    cells = np.vstack([pairs.T, pairs])
    unit_freqs = after.sum(axis=1) + loops
    class_totals = pairs.sum(axis=1)
    unique_freqs, freq_index = np.unique(unit_freqs, return_inverse=True)
    gains = (sides == 1).astype(float) @ _x_log_x_delta(cells, 1)
    gains -= (2 * _x_log_x_delta(class_totals, unique_freqs[:, None])).take(
        freq_index, axis=0
    )

    unit, cell = np.divmod(np.flatnonzero(sides > 1), len(cells))
    unique_keys, key_index = np.unique(
        sides[unit, cell].astype(np.int64) * len(cells) + cell, return_inverse=True
    )
    increments, cell = np.divmod(unique_keys, len(cells))
    cell_deltas = _x_log_x(cells[cell] + increments[:, None]) - _x_log_x(cells)[cell]
    starts = np.flatnonzero(np.diff(unit, prepend=-1))
    gains[unit[starts]] += np.add.reduceat(cell_deltas.take(key_index, axis=0), starts)

    # Correct the cells where the destination class's row and column intersect each other and those of the source class.
    unit, dst = np.divmod(
        np.flatnonzero((after > 0) | (before > 0) | (loops > 0)[:, None]), n_classes
    )
    src = old[unit]
    n_out = after[unit, dst]
    n_in = before[unit, dst]
    diag = pairs.diagonal()[dst]
    removal_out = _x_log_x_delta(pairs[src, dst], -n_out)
    removal_in = _x_log_x_delta(pairs[dst, src], -n_in)
    correction = (
        _x_log_x_delta(pairs[src, dst] + before[unit, src], -n_out) - removal_out
    )
    correction += _x_log_x_delta(pairs[dst, src] + after[unit, src], -n_in) - removal_in
    gains[unit, dst] += (
        correction
        + _x_log_x_delta(diag + n_out, n_in + loops[unit])
        - _x_log_x_delta(diag, n_in)
    )

    removal = np.bincount(
        unit, np.where(dst != src, removal_out + removal_in, 0), len(old)
    )
    n_within = after[rows, old] + before[rows, old] + loops
    gains[rows, old] = (
        2 * _x_log_x_delta(class_totals[old], -unit_freqs)
        - removal
        - _x_log_x_delta(pairs[old, old], -n_within)
    )
    return gains


def _best_classes(
    pairs: np.ndarray, sides: np.ndarray, loops: np.ndarray, old: np.ndarray
) -> np.ndarray:
    """Return the class with the highest `reassignment_gains` value for each unit.

    A move must gain more than log(n_classes), the cost of encoding the new class. Without this penalty, rare words
    would overfit to their incidental neighbours and the model would generalize worse to unseen text.
    """
    gains = reassignment_gains(pairs, sides, loops, old)
    gains[np.arange(len(old)), old] += np.log(len(pairs))
    gains[:, 0] = -np.inf
    return gains.argmax(axis=1)


def _best_classes_for_singletons(
    pairs: np.ndarray, neighbours: np.ndarray, old: np.ndarray
) -> np.ndarray:
    """Compute `_best_classes` for units seen once, deduplicating on their (current, next, previous) classes."""
    shape = (len(pairs),) * 3
    unique_keys, key_index = np.unique(
        np.ravel_multi_index((old, *neighbours.T), shape), return_inverse=True
    )
    old, after, before = np.unravel_index(unique_keys, shape)
    sides = np.zeros((len(unique_keys), 2 * len(pairs)))
    rows = np.arange(len(unique_keys))
    sides[rows, after] = sides[rows, len(pairs) + before] = 1
    return _best_classes(pairs, sides, np.zeros(len(unique_keys)), old)[key_index]


def _exchange_block(
    contexts: ContextCounts, classes: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reassign each unit in a block to its best class, and return the units with their new classes."""
    classes, pairs, n_classes = classes.copy(), pairs.copy(), len(pairs)
    unit_starts = _run_starts(contexts.sides >> 1)
    units = contexts.sides[unit_starts] >> 1
    side_offsets = np.append(unit_starts, len(contexts.sides))
    offsets = lengths_to_offsets(contexts.sizes)[side_offsets]
    unit_freqs = np.add.reduceat(contexts.counts, offsets[:-1], dtype=np.uint64) / 2
    unit_weights = np.ceil(STEP_UNITS * unit_freqs / (STEP_SHARE * pairs.sum())).astype(
        np.int64
    )
    for start, end in split_ranges_by_size(unit_weights, STEP_UNITS):
        entry_slice = slice(offsets[start], offsets[end])
        side_slice = slice(side_offsets[start], side_offsets[end])
        neighbours = contexts.neighbours[entry_slice]
        counts = contexts.counts[entry_slice]
        batch = units[start:end]
        sizes = np.diff(offsets[start : end + 1])
        precedes = np.repeat(
            (contexts.sides[side_slice] & 1).astype(np.int32),
            contexts.sizes[side_slice],
        )
        rows = np.repeat(np.arange(len(batch), dtype=np.int32), sizes)
        old = classes[batch]
        neighbour_classes = classes.take(neighbours)
        if (unit_freqs[start:end] == 1).all():
            new = _best_classes_for_singletons(
                pairs, neighbour_classes.reshape(-1, 2), old
            )
        else:
            cells = (2 * rows + precedes) * n_classes + neighbour_classes
            is_loop = neighbours == np.repeat(batch, sizes)
            sides = np.bincount(
                cells, counts * ~is_loop, 2 * len(batch) * n_classes
            ).reshape(len(batch), -1)
            new = _best_classes(
                pairs,
                sides,
                np.bincount(rows[is_loop], counts[is_loop], len(batch)) / 2,
                old,
            )
        classes[batch] = new

        # A bigram of two moved units is stored under both, so deduplicate it to avoid double counting.
        moved = np.flatnonzero(np.repeat(new != old, sizes))
        moved = moved[
            (precedes[moved] == 0)
            | (classes[neighbours[moved]] == neighbour_classes[moved])
        ]
        for sign, unit_cls, neighbour_cls in (
            (-1, old, neighbour_classes[moved]),
            (1, new, classes[neighbours[moved]]),
        ):
            pairs += sign * _pair_counts(
                unit_cls[rows[moved]],
                neighbour_cls,
                precedes[moved],
                counts[moved],
                n_classes,
            )
    return units, classes[units]


def _pair_counts(
    unit_cls: np.ndarray,
    neighbour_cls: np.ndarray,
    precedes: np.ndarray,
    counts: np.ndarray,
    size: int,
) -> np.ndarray:
    following, preceding = np.bincount(
        (precedes * size + unit_cls) * size + neighbour_cls, counts, 2 * size**2
    ).reshape(2, size, -1)
    return following + preceding.T


def _count_class_bigrams(
    blocks: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_partition(batches):
        pairs = np.zeros((n_classes, n_classes))
        for _, (sides, sizes, neighbours, counts) in _deserialize_contexts(batches):
            cells = np.repeat(
                ((sides & 1) * n_classes + classes_bc.value[sides >> 1]) * n_classes,
                sizes,
            )
            cells += classes_bc.value.take(neighbours)
            following, preceding = np.bincount(
                cells, counts, 2 * n_classes**2
            ).reshape(2, n_classes, -1)
            pairs += following
            # The boundary unit has no contexts, so bigrams starting with it are stored only under their second unit.
            pairs[0] += preceding[:, 0]
        yield pa.record_batch({"pairs": [pairs.tobytes()]})

    classes_bc = blocks.sparkSession.sparkContext.broadcast(classes)
    partials = [
        np.frombuffer(row.pairs)
        for row in blocks.mapInArrow(count_partition, "pairs binary").collect()
    ]
    classes_bc.destroy()
    return sum(partials, np.zeros(n_classes**2)).reshape(n_classes, n_classes)


def _propose_classes(
    blocks: DataFrame, n_blocks: int, classes: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    def exchange_partition(batches):
        for block, contexts in _deserialize_contexts(batches):
            units, new_classes = _exchange_block(contexts, classes_bc.value, pairs)
            block_classes = classes_bc.value[block::n_blocks].copy()
            block_classes[units // n_blocks] = new_classes
            yield pa.record_batch(
                {"block": [block], "classes": [block_classes.tobytes()]}
            )

    classes_bc = blocks.sparkSession.sparkContext.broadcast(classes)
    proposed = classes.copy()
    for row in blocks.mapInArrow(
        exchange_partition, "block long, classes binary"
    ).collect():
        proposed[row.block :: n_blocks] = np.frombuffer(row.classes, classes.dtype)
    classes_bc.destroy()
    return proposed


@staging_scope()
def exchange_classes(
    texts: DataFrame,
    streams: TokenStreamReader,
    n_units: int,
    n_tokens: int,
    n_classes: int,
    max_sweeps: int,
) -> np.ndarray:
    """Return the class of each unit. `streams` converts batches of `texts` to unit arrays with 0 around each text.

    Concurrent moves in different blocks can cancel each other's gains. If a sweep does not improve the likelihood,
    it is retried with the moves from half as many blocks, and discarded if even a single block gives no improvement.
    """
    n_blocks = max(MIN_BLOCKS, n_tokens // TOKENS_PER_BLOCK)
    blocks = _blocks(texts, streams, n_blocks)
    last_class = n_classes - 1
    # The most frequent units start in their own classes and the rest share one (Martin, Liermann and Ney, 1998).
    classes = np.full(n_units, last_class, np.min_scalar_type(last_class))
    classes[:last_class] = np.arange(min(last_class, n_units))
    pairs = _count_class_bigrams(blocks, classes, n_classes)
    for sweep in range(max_sweeps):
        proposed = _propose_classes(blocks, n_blocks, classes, pairs)
        n_active_blocks = n_blocks
        gain = 0.0
        while n_active_blocks and gain <= 0 and (proposed != classes).any():
            trial_classes = classes.copy()
            for block in (
                np.arange(n_active_blocks) - sweep * n_active_blocks
            ) % n_blocks:
                trial_classes[block::n_blocks] = proposed[block::n_blocks]
            trial_pairs = _count_class_bigrams(blocks, trial_classes, n_classes)
            gain = log_likelihood(trial_pairs) - log_likelihood(pairs)
            n_active_blocks = n_active_blocks // 2
        if gain > 0:
            classes, pairs = trial_classes, trial_pairs
        if gain <= MIN_GAIN * pairs.sum():
            break
    return classes
