"""Hierarchical empirical Bayes document classification that combines text scores with host and path priors.

Each host's positive rate has a Beta prior centred on the corpus rate, and each path's rate has one centred
on its host's rate. Posteriors come from grouped sums of the text classifier's probabilities, and each prior's
strength is estimated from the between-group variance. As a result, sparse sites shrink toward their parent
level, and differences between sites that are only sampling noise have no effect.
"""

from collections.abc import Mapping, Sequence
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    lit,
    log1p,
    lower,
    regexp_extract,
    try_divide,
    try_parse_url,
    when,
)

from tillworth.llm.arrays import iter_chunks
from tillworth.llm.columns import doc_id, sanitized_text
from tillworth.llm.text_classifier import TextClassifier, extract_text_features
from tillworth.operators.joins import attach_by_key
from tillworth.runtime import materialize

# Bounds on prior strength, expressed as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e6


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercase host and top-level directory, or nulls if the URL cannot be parsed."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return lower(host), regexp_extract(path, "^/([^/]*)/", 1)


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _posterior_mean(
    prior: Column, strength: float, n_docs: Column, n_positives: Column
) -> Column:
    return (strength * prior + n_positives) / (strength + n_docs)


def _estimate_prior_strength(
    prior: Column, n_docs: Column, n_positives: Column
) -> Column:
    """Return an aggregate expression over groups for the method-of-moments estimate of a Beta prior's strength."""
    overdispersion = (n_positives - n_docs * prior) ** 2 / (
        n_docs * prior * (1 - prior)
    ) - 1
    correlation = try_divide(F.sum(when(n_docs > 1, overdispersion)), F.sum(n_docs - 1))
    return greatest(
        1 / greatest(correlation, lit(1 / (MAX_STRENGTH + 1))) - 1, lit(MIN_STRENGTH)
    )


def _score_texts(df: DataFrame, classifiers: Mapping[str, TextClassifier]) -> DataFrame:
    def score_partition(batches):
        for chunk in iter_chunks(batches):
            features = extract_text_features(chunk["text"])
            scores = {
                f"{target}_log_odds": model.log_odds(features)
                for target, model in classifiers.items()
            }
            yield pa.record_batch(
                {name: chunk[name] for name in ("doc_id", "host", "path")} | scores
            )

    score_schema = ", ".join(f"{target}_log_odds double" for target in classifiers)
    return df.mapInArrow(
        score_partition, f"doc_id long, host string, path string, {score_schema}"
    )


def _aggregate_site_totals(
    scored_df: DataFrame, targets: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return document counts and expected positives per host, and per path joined with its host's totals."""
    path_sums = [
        F.sum(_probability(col(f"{target}_log_odds"))).alias(f"path_{target}")
        for target in targets
    ]
    paths = materialize(
        scored_df.groupBy("host", "path").agg(
            count("*").alias("path_documents"), *path_sums
        )
    )
    host_sums = [
        F.sum(f"path_{name}").alias(f"host_{name}") for name in ("documents", *targets)
    ]
    hosts = paths.groupBy("host").agg(*host_sums)
    return hosts, attach_by_key(paths, hosts, ["host"])


def _build_result_columns(
    target: str, training_rate: float, hosts: DataFrame, paths: DataFrame
) -> list[Column]:
    """Build the output columns for one label, to be selected from rows joined with their host and path totals."""
    host, path = (
        [col(f"{level}_documents"), col(f"{level}_{target}")]
        for level in ("host", "path")
    )
    n_docs, n_positives = hosts.agg(*map(F.sum, host)).first()
    corpus_rate = lit(((n_positives or 0) + 1) / ((n_docs or 0) + 2))
    (host_strength,) = hosts.agg(_estimate_prior_strength(corpus_rate, *host)).first()
    # Estimate a path's prior from the host's other paths to avoid counting a document at both levels.
    path_prior = _posterior_mean(
        corpus_rate, host_strength, host[0] - path[0], host[1] - path[1]
    )
    (path_strength,) = paths.agg(_estimate_prior_strength(path_prior, *path)).first()

    log_odds = col(f"{target}_log_odds")
    text_probability = _probability(log_odds)
    prior = _posterior_mean(
        path_prior, path_strength, path[0] - 1, path[1] - text_probability
    )
    log_likelihood_ratio = log_odds - log(training_rate / (1 - training_rate))
    return [
        text_probability.alias(f"{target}_from_text"),
        _posterior_mean(corpus_rate, host_strength, *host).alias(f"{target}_of_host"),
        _posterior_mean(path_prior, path_strength, *path).alias(f"{target}_of_path"),
        _probability(log_likelihood_ratio + F.log(prior) - log1p(-prior)).alias(
            f"{target}_probability"
        ),
    ]


def classify_documents(
    docs: DataFrame,
    classifiers: Mapping[str, TextClassifier],
    host: Column,
    path: Column,
) -> DataFrame:
    """Score every row, returning `doc_id` and four columns per classifier.

    For a label NAME, the columns are `NAME_from_text`, the posterior rates `NAME_of_host` and `NAME_of_path`, and
    `NAME_probability`, which applies the text's likelihood ratio to the path's leave-one-out rate.

    All rows count toward site totals, including duplicates. A null host or path forms its own group, null text
    is treated as empty, and long text is not truncated. Other columns are ignored. Empty input gives empty output.
    """
    df = docs.select(
        doc_id(),
        host.cast("string").alias("host"),
        path.cast("string").alias("path"),
        sanitized_text(),
    )
    scored_df = materialize(_score_texts(df, classifiers))
    hosts, paths = _aggregate_site_totals(scored_df, list(classifiers))
    results = [
        _build_result_columns(target, model.words.rate, hosts, paths)
        for target, model in classifiers.items()
    ]
    return attach_by_key(scored_df, paths, ["host", "path"]).select(
        "doc_id", *(c for cols in results for c in cols)
    )
