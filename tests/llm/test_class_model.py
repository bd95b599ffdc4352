"""Tests for the class-based language model, using a reference implementation and held-out text."""

import random
import re
from collections import Counter
from dataclasses import replace
from functools import cache
from itertools import pairwise
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tillworth.llm import exchange
from tillworth.llm.class_model import (
    ClassModelSettings,
    ending_groups,
    fit_class_model,
    score_documents,
    witten_bell,
)
from tillworth.llm.exchange import insertion_gains, log_likelihood, reassignment_gains
from tillworth.runtime import materialize

END = " "
PARTS_OF_SPEECH = [
    ["the", "a", "this"],
    ["cat", "Dog", "bird", "Émeu"],
    ["sees", "hears", "likes"],
]
SETTINGS = ClassModelSettings(
    classes=8, ending_groups=5, pseudo_count=0.5, lexicon_words=6
)


def generate_sentences(seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for words in PARTS_OF_SPEECH * 12)


def tokens(text):
    return [
        *split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
        END,
    ]


TRAINING_ROWS = [
    *make_edge_case_rows(long_words=300),
    *((seed, generate_sentences(seed)) for seed in range(150)),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_class_model(
        documents(spark, TRAINING_ROWS, clashing=["word", "count"]), SETTINGS
    )


@cache
def units_of(vocabulary):
    return dict(vocabulary.select("word", "unit").collect())


def get_word_classes(model, words):
    oov_units = (
        1
        + model.n_words
        + ending_groups(pa.array(words, pa.string()), model.settings.ending_groups)
    )
    return model.classes.value[
        list(map(units_of(model.vocabulary).get, words, oov_units))
    ].tolist()


def test_exchange_clustering_separates_parts_of_speech(model):
    class_sets = [
        set(get_word_classes(model, tokens(" ".join(words))[:-1]))
        for words in PARTS_OF_SPEECH
    ]
    assert sum(map(len, class_sets)) == len(set.union(*class_sets))


def test_scores_match_reference_implementation(spark, model):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    trigrams = np.zeros((8, 8, 8))
    for _, text in TRAINING_ROWS:
        class_ids = [0, 0, *get_word_classes(model, tokens(text)[:-1]), 0]
        np.add.at(trigrams, (class_ids[:-2], class_ids[1:-1], class_ids[2:]), 1)
    transitions = witten_bell(trigrams)
    class_sizes = Counter(get_word_classes(model, list(counts.keys() - {END})))
    class_totals = [
        trigrams[..., class_id].sum() + 0.5 * (class_sizes[class_id] + 1)
        for class_id in range(8)
    ]

    def compute_expected_row(doc_id, text):
        doc_tokens = tokens(text)
        class_ids = [0, 0, *get_word_classes(model, doc_tokens[:-1]), 0]
        base_score = sum(
            log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in doc_tokens
        )
        emission_score = sum(
            log10((counts[word] + 0.5) / class_totals[class_id])
            for word, class_id in zip(doc_tokens[:-1], class_ids[2:-1], strict=True)
        )
        score = emission_score + float(
            np.log10(transitions[class_ids[:-2], class_ids[1:-1], class_ids[2:]]).sum()
        )
        n_known = sum(token in counts for token in doc_tokens)
        return (
            doc_id,
            len(doc_tokens),
            n_known,
            counts.total(),
            base_score,
            score,
            10 ** (-score / len(doc_tokens)),
        )

    rows = [
        *make_edge_case_rows(),
        (1, generate_sentences("new")),
        (2, "THE unseen émeu"),
    ]
    assert_rows_equal(
        score_documents(documents(spark, rows, clashing=["score", "rare"]), model),
        [compute_expected_row(*r) for r in rows],
    )


def test_held_out_text_scores_above_unigram_baseline_and_reversed_text(spark, model):
    text = generate_sentences("held out")
    docs = documents(spark, [(1, text), (2, " ".join(reversed(text.split())))])
    forward, backward = score_documents(docs, model).orderBy("doc_id").collect()
    assert forward.score > forward.base_score + 10
    assert forward.perplexity < 5 < 50 < backward.perplexity


def test_model_fitted_on_empty_corpus_can_score(spark):
    empty_df = documents(spark, [])
    model = fit_class_model(empty_df, SETTINGS)
    assert_rows_equal(
        score_documents(documents(spark, [(1, "a")]), model),
        [(1, 2, 0, 0, 0.0, 2 * log10(1 / 8), 8.0)],
    )
    assert score_documents(empty_df, model).isEmpty()


def test_witten_bell_probabilities_are_positive_and_sum_to_one():
    counts = np.random.default_rng(1).poisson(0.2, (5, 5, 5))
    assert np.allclose(witten_bell(counts).sum(axis=-1), 1)
    assert witten_bell(counts).min() > 0


def test_insertion_gain_equals_log_likelihood_change():
    rng = np.random.default_rng(2)
    class_bigrams = rng.poisson(2, (4, 4))
    successors = rng.poisson(2, 4)
    predecessors = rng.poisson(2, 4)
    for target, gain in enumerate(
        insertion_gains(class_bigrams, successors, predecessors, loops=3)
    ):
        updated = class_bigrams.copy()
        updated[target] += successors
        updated[:, target] += predecessors
        updated[target, target] += 3
        assert gain == pytest.approx(
            log_likelihood(updated) - log_likelihood(class_bigrams)
        )


def test_many_rare_words_with_same_suffix_are_clustered_by_context(spark):
    # The numbered words are synthetic.
    rows = [(n, f"the n{n}ing will v{n}ing now") for n in range(3000)] * 5
    model = fit_class_model(documents(spark, rows))
    swapped_rows = [(n, f"the v{n}ing will n{n}ing now") for n in range(3000)]
    original_scores, swapped_scores = (
        score_documents(documents(spark, corpus), model).select("doc_id", "score")
        for corpus in (rows, swapped_rows)
    )
    original_scores = dict(original_scores.collect())
    assert all(
        original_scores[doc_id] > score + 1
        for doc_id, score in swapped_scores.collect()
    )


def test_batched_reassignment_gains_match_per_unit_gains():
    rng = np.random.default_rng(3)
    unit_ids = rng.zipf(1.3, 400) % 40
    current_classes = rng.integers(5, size=40)
    bigrams = np.zeros((40, 40))
    np.add.at(bigrams, (unit_ids, np.roll(unit_ids, -1)), 1)
    membership = np.eye(5)[current_classes]
    self_loops = bigrams.diagonal()
    successors, predecessors = (
        (matrix - np.diag(self_loops)) @ membership for matrix in (bigrams, bigrams.T)
    )
    for unit, gains in enumerate(
        reassignment_gains(
            membership.T @ bigrams @ membership,
            np.hstack([successors, predecessors]),
            self_loops,
            current_classes,
        )
    ):
        other_membership = membership * (np.arange(40) != unit)[:, None]
        expected = insertion_gains(
            other_membership.T @ bigrams @ other_membership,
            successors[unit],
            predecessors[unit],
            self_loops[unit],
        )
        assert np.allclose(gains - gains[0], expected - expected[0])


def test_serialized_counts_use_under_eight_bytes_per_bigram(spark, monkeypatch):
    def materialize_and_record_size(blocks):
        materialized = materialize(blocks)
        byte_sizes.append(materialized.toArrow().nbytes)
        return materialized

    byte_sizes = []
    texts = [generate_text(seed, 500, SYLLABLES[:5]) for seed in range(60)]
    monkeypatch.setattr(exchange, "materialize", materialize_and_record_size)
    fit_class_model(documents(spark, enumerate(texts)), replace(SETTINGS, max_sweeps=1))
    assert (
        0
        < sum(byte_sizes)
        < 8 * len({bigram for text in texts for bigram in pairwise(tokens(text))})
    )


def test_serialization_preserves_max_unit_ids_and_large_counts():
    max_unit = 2**31 - 1
    keys = np.array(
        [
            1 << 32 | max_unit,
            1 << 32 | 2**31,
            max_unit << 32 | 7,
            max_unit << 32 | 2**31 | max_unit,
        ]
    )
    counts = np.array([1, 300, 2**40, 70_000])
    row = exchange._serialize_contexts(3, exchange.BigramCounts(keys, counts))
    ((block, contexts),) = exchange._deserialize_contexts(
        [pa.RecordBatch.from_pylist([row])]
    )
    assert block == 3
    assert [values.tolist() for values in contexts.bigrams()] == [
        keys.tolist(),
        counts.tolist(),
    ]


def test_singleton_class_assignment_matches_general_case():
    rng, one_hot = np.random.default_rng(4), np.eye(6)
    class_bigrams = rng.choice([2.0, 50.0, 5000.0], (6, 6))
    neighbours = rng.integers(6, size=(500, 2))
    current_classes = rng.integers(1, 6, 500)
    expected = exchange._best_classes(
        class_bigrams,
        one_hot[neighbours].reshape(500, -1),
        np.zeros(500),
        current_classes,
    )
    assert (expected != current_classes).any()
    assert (
        exchange._best_classes_for_singletons(
            class_bigrams, neighbours, current_classes
        ).tolist()
        == expected.tolist()
    )
