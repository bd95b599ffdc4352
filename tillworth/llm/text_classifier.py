"""Text classification by logistic regression on shape features and per-word naive Bayes log-odds ratios."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    pmod,
    xxhash64,
)

from tillworth.llm.arrays import (
    flatten_text_bytes,
    iter_chunks,
    hash_texts,
    to_list_array,
    lengths_to_offsets,
    tokenize_words,
)
from tillworth.llm.columns import doc_id, sanitized_text
from tillworth.runtime import materialize

MAX_EXAMPLES = 20_000
WORD_BUCKETS = 2**19
CHARACTER_GROUPS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>{}[]=_~^\\/@+",
    "\n",
)
# The k highest and k lowest word log-odds ratios in a text are used as individual features.
TOP_K_WORDS = 5
N_FEATURES = len(CHARACTER_GROUPS) + 2 * TOP_K_WORDS + 6
# Pseudo-count of documents used to shrink each word's positive rate toward the base rate.
WORD_PRIOR_DOCUMENTS = 10
RIDGE_PENALTY = 1.0
MAX_NEWTON_STEPS = 50


class TextFeatures(NamedTuple):
    """Features for a batch of texts: one row of shape features per text and the hash buckets of its distinct words."""

    shapes: np.ndarray
    buckets: np.ndarray
    offsets: np.ndarray


def _reduce_segments(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment between consecutive offsets with `operation`, returning 0 for empty segments."""
    results = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    results[non_empty] = operation.reduceat(values, offsets[:-1][non_empty])
    return results


def extract_text_features(texts: pa.Array) -> TextFeatures:
    """Extract features from full texts. Words are lowercased and stripped of surrounding punctuation."""
    words, (data, byte_offsets) = tokenize_words(texts), flatten_text_bytes(texts)
    hashes = (
        hash_texts(pc.utf8_lower(pc.ascii_trim(words.distinct, string.punctuation)))
        % WORD_BUCKETS
    )
    keys, counts = np.unique(
        words.rows * WORD_BUCKETS + hashes.astype(np.int64)[words.codes],
        return_counts=True,
    )
    offsets = lengths_to_offsets(
        np.bincount(keys // WORD_BUCKETS, minlength=len(texts))
    )
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(np.diff(byte_offsets), 1)
    byte_to_group = np.full(256, -1, np.int8)
    for group_id, group in enumerate(CHARACTER_GROUPS):
        byte_to_group[list(group.encode())] = group_id
    group_ids = byte_to_group.take(data)
    group_fractions = [
        np.diff(np.searchsorted(np.flatnonzero(group_ids == group_id), byte_offsets))
        / n_bytes
        for group_id in range(len(CHARACTER_GROUPS))
    ]
    diversity = [
        np.diff(offsets) / n_words,
        _reduce_segments(np.maximum, counts, offsets) / n_words,
    ]
    shapes = np.column_stack(
        [
            *group_fractions,
            *diversity,
            np.log(n_words),
            n_words**-0.5,
            np.log(n_bytes / n_words),
        ]
    )
    return TextFeatures(shapes, (keys % WORD_BUCKETS).astype(np.int32), offsets)


class WordCounts(NamedTuple):
    """Per-bucket document frequencies among labelled and positive examples, plus the base rate."""

    labelled: np.ndarray
    positive: np.ndarray
    rate: float

    def features(
        self, text_features: TextFeatures, training_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Build the feature matrix: each text's shape features and its top-k, bottom-k and mean word log-odds ratios.

        Pass `training_labels` for training examples to exclude each one from its own counts (leave-one-out).
        """
        sizes = np.diff(text_features.offsets)
        labelled = self.labelled[text_features.buckets]
        positive = self.positive[text_features.buckets]
        if training_labels is not None:
            labelled = labelled - 1
            positive = positive - np.repeat(training_labels, sizes)
        positive_weight = 1 + positive / (WORD_PRIOR_DOCUMENTS * self.rate)
        negative_weight = 1 + (labelled - positive) / (
            WORD_PRIOR_DOCUMENTS * (1 - self.rate)
        )
        log_ratios = np.log(positive_weight / negative_weight)
        top_k, bottom_k = np.zeros((2, len(sizes), TOP_K_WORDS))
        for row, ranked in enumerate(
            map(np.sort, np.split(log_ratios, text_features.offsets[1:-1]))
        ):
            top_k[row, : len(ranked)], bottom_k[row, : len(ranked)] = (
                ranked[::-1][:TOP_K_WORDS],
                ranked[:TOP_K_WORDS],
            )
        mean = _reduce_segments(np.add, log_ratios, text_features.offsets) / np.maximum(
            sizes, 1
        )
        return np.column_stack([text_features.shapes, top_k, bottom_k, mean])


class TextClassifier(NamedTuple):
    """A binary classifier for one label."""

    words: WordCounts
    weights: np.ndarray
    intercept: float

    def log_odds(self, text_features: TextFeatures) -> np.ndarray:
        """Return the label's log-odds for each text, assuming the base rate of the training set."""
        return self.words.features(text_features) @ self.weights + self.intercept


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, base_rate: float
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept, with a ridge penalty on standardised features that shrinks toward the base rate."""
    offset = np.log(base_rate / (1 - base_rate))
    if len(np.unique(labels)) < 2:
        return np.zeros(N_FEATURES), offset
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 1e-2)
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    weights = np.zeros(N_FEATURES + 1)

    def loss(coefs: np.ndarray) -> float:
        log_odds = design @ coefs + offset
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + RIDGE_PENALTY * coefs @ coefs / 2

    for _ in range(MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -(design @ weights + offset)))
        hessian = design.T * (probs * (1 - probs)) @ design + RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - probs) - RIDGE_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-7:
            break
    return weights[:-1] / scale, offset + weights[-1] - (weights[:-1] / scale) @ mean


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, targets: Sequence[str], max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled texts by id hash and return their features with `label0`, `label1`, ..."""
    label_cols = [f"label{index}" for index in range(len(targets))]
    max_labels = [F.max(name).alias(name) for name in label_cols]
    labels_df = labels.select(
        doc_id(), *((col(target).cast("int") > 0).cast("int") for target in targets)
    )
    labels_df = (
        labels_df.toDF("doc_id", *label_cols)
        .dropna(subset="doc_id")
        .dropna(how="all", subset=label_cols)
    )
    sample_key = pmod(
        xxhash64("doc_id"), max(labels_df.select("doc_id").distinct().count(), 1)
    )
    sample = (
        labels_df.filter(sample_key < 2 * max_examples)
        .groupBy("doc_id")
        .agg(*max_labels)
    )
    sample = sample.orderBy(sample_key, "doc_id").limit(max_examples)

    def featurize_partition(batches):
        for chunk in iter_chunks(batches):
            features = extract_text_features(chunk["text"])
            columns = {
                "shape": list(features.shapes),
                "buckets": to_list_array(features.buckets, features.offsets),
            }
            yield pa.record_batch(columns | {name: chunk[name] for name in label_cols})

    texts = docs.select(doc_id(), sanitized_text()).join(broadcast(sample), "doc_id")
    texts = (
        texts.groupBy("doc_id")
        .agg(F.max("text").alias("text"), *max_labels)
        .groupBy("text")
        .agg(*max_labels)
    )
    schema = ", ".join(
        [
            "shape array<double>",
            "buckets array<int>",
            *(f"{name} int" for name in label_cols),
        ]
    )
    return materialize(texts.mapInArrow(featurize_partition, schema))


def _fit_classifier(examples: DataFrame) -> TextClassifier:
    aggs = [
        count("label").alias("labelled"),
        count_if(col("label") == 1).alias("positive"),
    ]
    n_labelled, n_positive = examples.agg(*aggs).first()
    by_bucket = (
        examples.select("label", explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(*aggs)
        .toArrow()
    )
    counts = np.zeros((2, WORD_BUCKETS), np.int32)
    counts[:, by_bucket["bucket"].to_numpy()] = [
        by_bucket[name].to_numpy() for name in ("labelled", "positive")
    ]
    word_counts = WordCounts(*counts, rate=(n_positive + 1) / (n_labelled + 2))

    def build_training_rows(batches):
        for batch in batches:
            shapes = batch["shape"].flatten().to_numpy().reshape(len(batch), -1)
            offsets = lengths_to_offsets(batch["buckets"].value_lengths().to_numpy())
            features = TextFeatures(
                shapes, batch["buckets"].flatten().to_numpy(), offsets
            )
            labels = batch["label"].to_numpy()
            yield pa.record_batch(
                {
                    "rows": [
                        np.column_stack(
                            [word_counts.features(features, labels), labels]
                        ).tobytes()
                    ]
                }
            )

    blocks = examples.mapInArrow(build_training_rows, "rows binary").collect()
    rows = np.frombuffer(b"".join(block.rows for block in blocks)).reshape(
        -1, N_FEATURES + 1
    )
    rows = rows[np.lexsort(rows.T)]
    return TextClassifier(
        word_counts,
        *_fit_logistic_regression(rows[:, :-1], rows[:, -1], word_counts.rate),
    )


def fit_text_classifiers(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality",),
    max_examples: int = MAX_EXAMPLES,
) -> dict[str, TextClassifier]:
    """Fit one classifier per 0/1 column of `labels` named in `targets`, using at most `max_examples` texts.

    Null labels and ids are ignored. Rows with the same text or id are deduplicated into one example, which is
    positive if any of them is. Unless both classes are present, the classifier predicts the smoothed base rate.
    """
    examples = _sample_training_examples(docs, labels, targets, max_examples)
    return {
        target: _fit_classifier(
            examples.selectExpr("shape", "buckets", f"label{index} AS label").dropna(
                subset="label"
            )
        )
        for index, target in enumerate(targets)
    }
