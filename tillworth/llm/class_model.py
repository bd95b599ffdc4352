"""Text scoring with a class-based n-gram model (Brown et al., 1992).

P(word | history) = P(class | classes of the history) * P(word | class). Transitions use Witten-Bell
interpolation. Emissions use additive smoothing, with a pseudo-count for each word in a class and one unknown word.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Exchange clustering assigns
each training word to a class based on its own context. Only out-of-vocabulary words are classified by suffix,
using the majority class of the training words in their suffix group. Every word keeps its own corpus-wide count.
The full vocabulary stays in a DataFrame; tasks receive only a bounded lexicon of the most frequent words and the
class assignments.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillworth.llm.arrays import (
    TokenizedWords,
    flatten_text_bytes,
    iter_chunks,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    tokenize_words,
)
from tillworth.llm.columns import doc_id, join_rows, sanitized_text
from tillworth.llm.exchange import exchange_classes
from tillworth.runtime import materialize, new_staging_path, staging_scope

SUFFIX_BYTES = 3
# Maximum number of cells in any class-indexed array held by a task or the model.
MAX_CELLS = 2**24


@dataclass(frozen=True)
class ClassModelSettings:
    """Model hyperparameters. `lexicon_words` only controls which words are looked up in-task rather than joined."""

    order: int = 3
    classes: int = 64
    ending_groups: int = 1_500
    max_sweeps: int = 8
    pseudo_count: float = 1.0
    lexicon_words: int = 400_000

    def __post_init__(self) -> None:
        if (
            self.order < 2
            or self.classes < 2
            or self.ending_groups < 1
            or self.pseudo_count <= 0
        ):
            raise ValueError(f"impossible settings: {self}")
        if max(self.classes**self.order, self.classes * self.ending_groups) > MAX_CELLS:
            raise ValueError(
                f"the tables by class would have more than {MAX_CELLS} cells"
            )


DEFAULT_SETTINGS = ClassModelSettings()


class ClassModel(NamedTuple):
    """A fitted class-based n-gram model.

    `vocabulary` holds each training `word` with its `count` and `unit` id; `lexicon` holds the most frequent ones.
    `classes` is indexed by unit id: 0 is the document boundary, followed by the `n_words` training words in
    descending count order, then the suffix groups that represent out-of-vocabulary words.
    """

    settings: ClassModelSettings
    vocabulary: DataFrame
    lexicon: pa.Table
    n_words: int
    classes: Broadcast
    log_transitions: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray


class TokenBatch(NamedTuple):
    """The flattened unit ids of the words in a batch of texts, and the word count of each text."""

    units: np.ndarray
    lengths: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row index of each word."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def ending_groups(words: pa.Array, n_groups: int) -> np.ndarray:
    """Assign each word to a suffix group by hashing its last `SUFFIX_BYTES` bytes."""
    data, offsets = flatten_text_bytes(words)
    suffixes = np.zeros(len(words), np.int64)
    for offset_from_end in range(1, SUFFIX_BYTES + 1):
        suffixes = (
            suffixes << 8
            | data[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])]
        )
    return (suffixes * 0x9E3779B1 >> 16) % n_groups


def _tokenize_chunk(chunk: pa.RecordBatch) -> TokenizedWords:
    return tokenize_words(pc.ascii_lower(chunk["text"]))


def _encode_documents(
    docs: DataFrame,
    vocabulary: DataFrame,
    lexicon: pa.Table,
    n_words: int,
    n_groups: int,
) -> DataFrame:
    """Encode each row's `text` as packed unit ids, to be read by `_unpack_tokens`.

    Words outside the lexicon are encoded as their suffix group. For those in the training vocabulary, a join
    adds the position, unit id and count to the `rare` column.
    """
    frequent_words = lexicon["word"]

    def encode_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = _tokenize_chunk(chunk)
        ranks = (
            pc.index_in(words.distinct, value_set=frequent_words)
            .fill_null(-1)
            .to_numpy()
        )
        units = 1 + np.where(
            ranks >= 0, ranks, n_words + ending_groups(words.distinct, n_groups)
        )
        rare_indices = np.flatnonzero((ranks < 0)[words.codes])
        offsets = lengths_to_offsets(words.counts)
        rare_offsets = lengths_to_offsets(
            np.bincount(words.rows[rare_indices], minlength=len(chunk))
        )
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": to_binary_array(
                    units.astype(np.int32)[words.codes], 4 * offsets
                ).cast(pa.binary()),
                "at": to_list_array(
                    (rare_indices - offsets[words.rows[rare_indices]]).astype(np.int32),
                    rare_offsets,
                ),
                "word": to_list_array(
                    words.distinct.take(words.codes[rare_indices]), rare_offsets
                ),
            }
        )

    texts = docs.select(doc_id(), sanitized_text())
    schema = "doc_id long, text binary, at array<int>, word array<string>"
    encoded = texts.mapInArrow(
        lambda batches: map(encode_chunk, iter_chunks(batches)), schema
    )
    encoded = materialize(encoded.withColumn("row", monotonically_increasing_id()))
    rare_words = (
        encoded.select("row", inline(arrays_zip("at", "word")))
        .join(
            vocabulary.filter(col("unit") > len(lexicon)).hint("shuffle_hash"), "word"
        )
        .groupBy("row")
        .agg(collect_list(struct("at", "unit", "count")).alias("rare"))
    )
    return join_rows(encoded.select("row", "doc_id", "text"), rare_words, "left").drop(
        "row"
    )


def _fill_rare_words(
    values: np.ndarray, chunk: pa.RecordBatch, lengths: np.ndarray, field: str
) -> np.ndarray:
    """Overwrite the rare-word entries of the per-word `values` in place with `field` from the `rare` column."""
    rare_words = chunk["rare"].flatten()
    rare_per_row = chunk["rare"].value_lengths().fill_null(0).to_numpy()
    values[
        np.repeat(lengths_to_offsets(lengths)[:-1], rare_per_row)
        + rare_words.field("at").to_numpy()
    ] = rare_words.field(field).to_numpy()
    return values


def _unpack_tokens(chunk: pa.RecordBatch) -> TokenBatch:
    data, offsets = flatten_text_bytes(chunk["text"])
    lengths = np.diff(offsets) // 4
    return TokenBatch(
        _fill_rare_words(data.view(np.int32).astype(np.int64), chunk, lengths, "unit"),
        lengths,
    )


def _iter_token_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.insert(tokens.units, lengths_to_offsets(tokens.lengths), 0)
        for tokens in map(_unpack_tokens, iter_chunks(batches))
    )


def _ngram_indices(
    tokens: TokenBatch, classes: np.ndarray, n_classes: int, order: int
) -> np.ndarray:
    """Return the flat index of each token's class n-gram, including end tokens. Texts are padded with class 0."""
    word_positions = np.arange(len(tokens.units)) + (order - 1) * (tokens.rows + 1)
    end_positions = lengths_to_offsets(tokens.lengths + order - 1)[1:]
    stream = np.zeros(end_positions[-1] + 1, np.int64)
    is_token = np.zeros(end_positions[-1] + 1, bool)
    stream[word_positions] = classes[tokens.units]
    is_token[word_positions] = is_token[end_positions] = True
    return sum(np.roll(stream, lag) * n_classes**lag for lag in range(order))[is_token]


def _count_ngrams(
    encoded: DataFrame, classes: Broadcast, n_classes: int, order: int
) -> np.ndarray:
    """Count class n-grams, pre-aggregating within each partition before the shuffle."""

    def count_partition(batches):
        counts = np.zeros(n_classes**order, np.int64)
        for tokens in map(_unpack_tokens, iter_chunks(batches)):
            np.add.at(
                counts, _ngram_indices(tokens, classes.value, n_classes, order), 1
            )
        cells = np.flatnonzero(counts)
        yield from pa.table(
            {"cell": cells.astype(np.int32), "counts": counts[cells]}
        ).to_batches(2**18)

    return _collect_dense_counts(
        encoded.mapInArrow(count_partition, "cell int, counts long"),
        (n_classes,) * order,
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches):
        for words in map(_tokenize_chunk, iter_chunks(batches)):
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.codes)}
            )

    partial_counts = texts.mapInArrow(count_partition, "word string, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _assign_unit_ids(counts: DataFrame) -> tuple[DataFrame, int, int]:
    """Assign 1-based `unit` ids by descending count. Return the vocabulary, its size and the total token count."""
    ranked = materialize(counts).orderBy(desc("count"), "word")
    ranked = materialize(
        ranked.withColumns(
            {"part": spark_partition_id(), "id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        ranked.groupBy("part").agg(F.min("id"), count("*"), F.sum("count")).collect()
    )
    id_offsets = [0] * (partition_stats[-1].part + 1 if partition_stats else 1)
    n_words = 0
    n_tokens = 0
    for partition_id, min_id, word_count, token_count in partition_stats:
        id_offsets[partition_id], n_words, n_tokens = (
            n_words + 1 - min_id,
            n_words + word_count,
            n_tokens + token_count,
        )
    unit = (col("id") + lit(id_offsets)[col("part")]).cast("int")
    return ranked.select("word", "count", unit.alias("unit")), n_words, n_tokens


def _count_words_by_suffix(
    vocabulary: DataFrame, classes: np.ndarray, settings: ClassModelSettings
) -> np.ndarray:
    """Count training words by suffix group and class."""

    def count_partition(batches):
        counts = np.zeros((settings.ending_groups, settings.classes), np.int64)
        for batch in batches:
            np.add.at(
                counts,
                (
                    ending_groups(batch["word"], len(counts)),
                    classes[batch["unit"].to_numpy()],
                ),
                1,
            )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "counts": counts.flat[cells]})

    partial_counts = vocabulary.select("word", "unit").mapInArrow(
        count_partition, "cell long, counts long"
    )
    return _collect_dense_counts(
        partial_counts, (settings.ending_groups, settings.classes)
    )


def _collect_dense_counts(
    partial_counts: DataFrame, shape: tuple[int, ...]
) -> np.ndarray:
    sparse_counts = (
        partial_counts.groupBy("cell").agg(F.sum("counts").alias("counts")).toArrow()
    )
    counts = np.zeros(shape, np.int64)
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["counts"].to_numpy()
    return counts


def witten_bell(counts: np.ndarray) -> np.ndarray:
    """Estimate P(last index | preceding indices), interpolating with lower orders down to a uniform distribution."""
    lower_order_probs = (
        witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    )
    n_continuations = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_continuations * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + n_continuations
    )


def fit_class_model(
    docs: DataFrame, settings: ClassModelSettings = DEFAULT_SETTINGS
) -> ClassModel:
    """Fit the model on all rows, including duplicates.

    Null or empty text counts as a single end token. Empty input produces a uniform model.
    """
    vocabulary, n_words, n_tokens = _assign_unit_ids(
        _count_words(docs.select(sanitized_text()))
    )
    lexicon = (
        vocabulary.filter(col("unit") <= settings.lexicon_words)
        .toArrow()
        .sort_by("unit")
        .combine_chunks()
    )
    texts = docs.select(lit(None).alias("doc_id"), "text")
    with staging_scope():
        staging_path = new_staging_path(docs.sparkSession)
        with staging_scope():
            encoded = materialize(
                _encode_documents(
                    texts, vocabulary, lexicon, n_words, settings.ending_groups
                ),
                staging_path,
            )

        word_classes = exchange_classes(
            encoded,
            _iter_token_streams,
            1 + n_words,
            n_tokens,
            settings.classes,
            settings.max_sweeps,
        )
        suffix_counts = _count_words_by_suffix(vocabulary, word_classes, settings)
        class_words = suffix_counts.sum(axis=0)
        # Break ties, including suffix groups with no training words, in favor of the class with the most words.
        oov_classes = 1 + (suffix_counts + class_words / (n_words + 1))[:, 1:].argmax(
            axis=1
        )
        classes = docs.sparkSession.sparkContext.broadcast(
            np.concatenate([word_classes, oov_classes.astype(word_classes.dtype)])
        )
        ngram_counts = _count_ngrams(encoded, classes, settings.classes, settings.order)

    class_tokens = ngram_counts.reshape(-1, settings.classes).sum(axis=0)
    class_words[0] = class_tokens[0] > 0
    log_transitions = np.log10(witten_bell(ngram_counts))
    return ClassModel(
        settings,
        vocabulary,
        lexicon,
        n_words,
        classes,
        log_transitions,
        class_tokens,
        class_words,
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each row, returning `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score`, `score` and `perplexity`.

    `score` is the log10 probability of the text under the model. `base_score` is the same under an add-one unigram
    baseline fitted on the same training tokens. `n_known` counts the tokens seen in training. Null or empty text
    is scored as a single end token, and long text is never truncated. Duplicate rows get identical scores, extra
    columns are ignored, and empty input produces empty output.
    """
    settings = model.settings
    classes = model.classes
    n_end_tokens = int(model.class_tokens[0])
    train_tokens = int(model.class_tokens.sum())
    vocab_size = int(model.class_words.sum())
    emission_totals = model.class_tokens + settings.pseudo_count * (
        model.class_words + 1
    )
    emission_totals[0] = 1
    class_scores = (model.log_transitions - np.log10(emission_totals)).ravel()
    lexicon_counts = np.pad(model.lexicon["count"].to_numpy(), 1)

    def score_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        tokens = _unpack_tokens(chunk)
        rows, n_tokens = tokens.rows, tokens.lengths + 1
        counts = _fill_rare_words(
            lexicon_counts.take(tokens.units, mode="clip"),
            chunk,
            tokens.lengths,
            "count",
        )
        cells = _ngram_indices(tokens, classes.value, settings.classes, settings.order)

        def sum_log_counts(pseudo_count: float) -> np.ndarray:
            return np.bincount(rows, np.log10(counts + pseudo_count), len(chunk))

        class_score_sums = np.add.reduceat(
            class_scores[cells], lengths_to_offsets(n_tokens)[:-1]
        )
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": n_tokens,
                "n_known": np.bincount(rows[counts > 0], minlength=len(chunk))
                + (n_end_tokens > 0),
                "base_score": sum_log_counts(1)
                + log10(n_end_tokens + 1)
                - n_tokens * log10(train_tokens + vocab_size + 1),
                "score": sum_log_counts(settings.pseudo_count) + class_score_sums,
            }
        )

    encoded = _encode_documents(
        docs, model.vocabulary, model.lexicon, model.n_words, settings.ending_groups
    )
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return encoded.mapInArrow(
        lambda batches: map(score_chunk, iter_chunks(batches)), schema
    ).select(
        "doc_id",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )
