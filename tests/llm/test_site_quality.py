"""Tests for the site-aware quality classifier, using held-out labels and sites of known quality."""

from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tillworth.llm.queries import table
from tillworth.llm.site_quality import classify_documents, parse_host_and_path
from tillworth.llm.text_classifier import fit_text_classifiers
from tillworth.sources.tables import create_local_df


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_predicts_held_out_labels(spark, medium_tables):
    docs, labels_df = (
        table(spark, medium_tables, name) for name in ("documents", "labels")
    )
    classifiers = fit_text_classifiers(docs, labels_df.filter("doc_id % 3 != 0"))
    predictions_df = classify_documents(docs, classifiers, col("source"), col("lang"))
    held_out = predictions_df.join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    ).collect()
    for quality in (0, 1):
        assert (
            fmean(
                (row.quality_probability > 0.5) == quality
                for row in held_out
                if row.quality == quality
            )
            > 0.9
        )


def test_ambiguous_text_uses_path_prior_and_sparse_site_uses_corpus_prior(spark):
    site_labels = dict.fromkeys(["good.test/a", "good.test/b", "good.test/c"], 1)
    site_labels |= dict.fromkeys(["good.test/spam", "bad.test/a", "bad.test/b"], 0)
    pages = [
        (generate_text((site, n), 40), site, is_good)
        for site, is_good in site_labels.items()
        for n in range(20)
    ]
    rows = [
        (n, text if is_good else text.upper(), f"https://{site}/{n}")
        for n, (text, site, is_good) in enumerate(pages)
    ]
    ambiguous_text = (
        generate_text("half", 20) + " " + generate_text("other half", 20).upper()
    )
    url_prefixes = [
        "good.test/a",
        "GOOD.test/new",
        "lone.test/a",
        "good.test/spam",
        "bad.test/a",
    ]
    rows += [
        (1000 + i, ambiguous_text, f"https://{prefix}/page")
        for i, prefix in enumerate(url_prefixes)
    ]

    docs = documents(spark, rows, "url string")
    labels_df = labels(
        spark, [(doc_id, is_good) for doc_id, (*_, is_good) in enumerate(pages)]
    )
    classifiers = fit_text_classifiers(docs, labels_df, max_examples=60)
    assert classifiers["quality"].words.labelled.max() <= 60
    predictions_df = (
        classify_documents(docs, classifiers, *parse_host_and_path(col("url")))
        .filter("doc_id >= 1000")
        .orderBy("doc_id")
    )
    good_path, new_path, sparse_site, spam_path, bad_path = predictions_df.collect()
    assert (
        good_path.quality_probability
        > new_path.quality_probability
        > sparse_site.quality_probability
    )
    assert (
        sparse_site.quality_probability
        > spam_path.quality_probability
        > bad_path.quality_probability
    )
    assert sparse_site.quality_probability == pytest.approx(
        sparse_site.quality_from_text, abs=0.15
    )
    assert (
        good_path.quality_of_path
        > 0.85
        > good_path.quality_of_host
        > 0.6
        > 0.2
        > spam_path.quality_of_path
    )


@pytest.mark.parametrize(
    "known",
    [[], [(-5, 1), (-5, 0), (None, 1), (-20, 0), (-6, 1), (-17, None), (404, 1)]],
)
def test_edge_case_rows_and_labels_yield_valid_probabilities(spark, known):
    rows = [
        (*row, None if i % 2 else "a") for i, row in enumerate(make_edge_case_rows())
    ]
    docs = documents(
        spark, rows, "source string", ["quality", "host", "path", "label0"]
    )
    classifiers = fit_text_classifiers(docs, labels(spark, known))
    predictions_df = classify_documents(docs, classifiers, col("source"), lit(None))
    assert_rows_equal(
        predictions_df.selectExpr("doc_id", "quality_probability BETWEEN 0 AND 1"),
        [(row[0], True) for row in rows],
    )
    assert classify_documents(
        docs.limit(0), classifiers, col("source"), lit(None)
    ).isEmpty()
