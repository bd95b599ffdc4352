"""Batch byte-level BPE encoding using forced-boundary splitting.

Two adjacent bytes can be merged only if some vocabulary token contains that byte pair. Any other pair is a
guaranteed token boundary (a "cut"), as is every pre-token boundary. The fragments between cuts are
deduplicated and encoded independently, and their token ids are concatenated.
"""

import json
import os
import re
from array import array
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillworth.llm.arrays import (
    to_python_bytes,
    flatten_text_bytes,
    to_binary_array,
    lengths_to_offsets,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
FRAGMENT_CACHE_SIZE = 600_000
# Encoding needs about 40 bytes of working memory per byte of text, so input is processed in chunks of this size.
ENCODING_CHUNK_BYTES = 2**20

UNKNOWN, LETTER, NUMBER, OTHER, SPACE = range(5)
# English contraction suffixes that the byte-level pre-tokenizer splits into separate pre-tokens.
CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# Vocabulary files represent printable bytes as themselves and all other bytes as code points from 256 up.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_TO_UNICODE = {byte: byte for byte in _PRINTABLE} | {
    byte: 256 + rank
    for rank, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}


class Vocabulary(NamedTuple):
    """The tokenizer JSON, the bytes of each token id, the added tokens, and a mask of byte pairs found in no token."""

    definition: str
    tokens: pa.Array
    added: dict[bytes, int]
    forced_cuts: np.ndarray


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a byte-level BPE file in `tokenizers` format, by default from the `TOKENIZER_DIR` directory.

    Only the driver needs the file. Raises `ValueError` if the tokenizer's configuration does not allow fragments
    to be encoded independently.
    """
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError("the tokenizer is not a plain byte-level BPE")

    unicode_to_byte = {code: byte for byte, code in BYTE_TO_UNICODE.items()}
    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_token = {token_id: content for content, token_id in added_tokens.items()}
    for token_str, token_id in model["vocab"].items():
        if token_id not in id_to_token:
            id_to_token[token_id] = token_str.translate(unicode_to_byte).encode(
                "latin-1"
            )
    forced_cuts = np.ones(2**16, bool)
    forced_cuts[
        list(
            {
                left << 8 | right
                for token in id_to_token.values()
                for left, right in pairwise(token)
            }
        )
    ] = False
    tokens = pa.array(
        [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)],
        pa.large_binary(),
    )
    return Vocabulary(definition, tokens, added_tokens, forced_cuts)


class Encoding(NamedTuple):
    """The concatenated encoding of a batch of texts. Positions are byte offsets into `data`."""

    data: np.ndarray
    text_offsets: np.ndarray
    ids: np.ndarray
    cuts: np.ndarray
    ids_before_cut: np.ndarray
    # True at pre-token boundaries where a text can be split and both sides encoded independently.
    divisible: np.ndarray

    def ids_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of token ids before each position. Every position must be in `cuts`."""
        return self.ids_before_cut[np.searchsorted(self.cuts, positions)]

    @property
    def id_offsets(self) -> np.ndarray:
        """The start offset of each text in `ids`, followed by the end offset of the last text."""
        return self.ids_before(self.text_offsets)


def _match_spans(matches: Iterable[re.Match]) -> np.ndarray:
    return np.array([match.span() for match in matches], np.int64).reshape(-1, 2)


class FragmentEncoder:
    """Per-task BPE encoder with a bounded fragment cache shared across batches."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._vocabulary = vocabulary
        self._model = tokenizer.model
        self._splitter = tokenizer.pre_tokenizer
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or rb"(?!)")
        self._remembered: dict[bytes, bytes] = {}
        self._kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self._kinds[:128] = [self._kind_of(chr(code)) for code in range(128)]

    def _kind_of(self, character: str) -> int:
        """Classify a character by probing the pre-tokenizer, whose Unicode tables may differ from Python's."""
        for kind, example in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
            if len(self._splitter.pre_tokenize_str(example + character)) == 1:
                return kind
        return SPACE

    def _kind_of_each_byte(self, data: np.ndarray) -> np.ndarray:
        kinds = self._kinds.take(data)
        non_ascii = np.flatnonzero(data > 127)
        codes = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        for code in np.unique(codes[self._kinds[codes] == UNKNOWN]):
            self._kinds[code] = self._kind_of(chr(code))
        kinds[non_ascii] = np.repeat(
            self._kinds[codes], 2 + (codes > 0x7FF) + (codes > 0xFFFF)
        )
        return kinds

    def _added_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text_spans = pairwise(offsets.tolist()) if self._added.search(data) else ()
        return _match_spans(
            match
            for start, end in text_spans
            for match in self._added.finditer(data, start, end)
        )

    @staticmethod
    def _pre_token_starts(
        data: np.ndarray, kinds: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pre-token starts. `is_boundary` marks where a text or an added token begins or ends."""
        is_start = is_boundary.copy()
        is_start[1:-1] |= kinds[1:] != kinds[:-1]
        # Split off the last whitespace character before other text; a plain space joins the next pre-token.
        last_whitespace = np.flatnonzero(
            is_start[1:-1] & ~is_boundary[1:-1] & (kinds[:-1] == SPACE)
        )
        is_plain_space = data[last_whitespace] == ord(" ")
        is_start[last_whitespace[is_plain_space] + 1] = False
        for _ in range(2):
            last_whitespace[~is_plain_space] -= (
                data[last_whitespace[~is_plain_space]] >> 6 == 2
            )
        is_start[last_whitespace] = True
        start, end = _match_spans(CONTRACTION.finditer(data)).T
        is_contraction = (
            is_start[start] & ~is_boundary[start + 1] & ~is_boundary[end - 1]
        )
        is_start[start[is_contraction] + 1], is_start[end[is_contraction]] = False, True
        return is_start

    def _merge(self, fragment: bytes) -> bytes:
        if fragment in self._vocabulary.added:
            ids = [self._vocabulary.added[fragment]]
        else:
            ids = [
                token.id
                for token in self._model.tokenize(
                    fragment.decode("latin-1").translate(BYTE_TO_UNICODE)
                )
            ]
        packed = self._remembered[fragment] = array("i", ids).tobytes()
        return packed

    def encode(self, texts: pa.Array) -> Encoding:
        """Encode a batch of non-null texts. Each occurrence of an added token is encoded as that token's id."""
        data, offsets = flatten_text_bytes(texts)
        kinds = self._kind_of_each_byte(data)
        added_spans = self._added_spans(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[added_spans.ravel()] = True
        is_start = self._pre_token_starts(data, kinds, is_boundary)
        is_cut = is_start.copy()
        is_cut[1:-1] |= self._vocabulary.forced_cuts.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        for start, end in added_spans:
            is_start[start + 1 : end] = is_cut[start + 1 : end] = False
        is_start[1:] &= kinds != SPACE

        cuts = np.flatnonzero(is_cut)
        fragments = to_binary_array(data, cuts).dictionary_encode()
        if len(self._remembered) > FRAGMENT_CACHE_SIZE:
            self._remembered.clear()
        get_cached = self._remembered.get
        packed = [
            get_cached(fragment) or self._merge(fragment)
            for fragment in to_python_bytes(fragments.dictionary)
        ]
        ids, id_byte_offsets = flatten_text_bytes(
            pa.array(packed, pa.large_binary()).take(fragments.indices)
        )
        return Encoding(
            data, offsets, ids.view(np.int32), cuts, id_byte_offsets // 4, is_start
        )


def decode_token_ids(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    is_known = (ids >= 0) & (ids < len(vocabulary.tokens))
    data, token_offsets = flatten_text_bytes(
        vocabulary.tokens.take(pa.array(ids, mask=~is_known))
    )
    texts = to_binary_array(
        data,
        token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ],
    )
    return pa.array(
        [text.decode(errors="replace") for text in to_python_bytes(texts)], pa.string()
    )
