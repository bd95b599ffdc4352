"""Array helpers for tasks that process Arrow batches of text."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Target size of the text a task processes at a time. Larger documents are not split.
CHUNK_BYTES = 4 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_ranges_by_size(lengths: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose lengths, excluding each range's last element, sum to at most `limit`."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // limit, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(lengths)])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of the batches, each with roughly `chunk_bytes` in its `text` column."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch.slice(start, end - start)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from the slices of `values` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each text."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_bytes(texts)), np.uint64, len(texts)
    )


def to_python_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a Python `bytes` object."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words: the distinct words, each occurrence's code and row in order, and counts per row."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def tokenize_words(texts: pa.Array) -> TokenizedWords:
    """Split each text into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    rows = np.repeat(np.arange(len(texts)), word_lists.value_lengths().to_numpy())
    non_empty = pc.binary_length(words).to_numpy() > 0
    if not non_empty.all():
        words = words.filter(non_empty)
        rows = rows[non_empty]
    encoded = words.dictionary_encode()
    return TokenizedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        rows,
        np.bincount(rows, minlength=len(texts)),
    )
