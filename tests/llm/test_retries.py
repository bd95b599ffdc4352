"""Tests that results are unchanged when every task reading the corpus fails once mid-run and is retried."""

import pytest
from pyspark import TaskContext

from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, generate_text
from tillworth.llm.near_duplicates import jaccard_join
from tillworth.llm.surrogates import pseudonymise
from tillworth.llm.token_files import read_token_files, write_token_files
from tillworth.runtime import materialize, new_staging_path


@pytest.fixture(scope="module")
def docs(spark):
    # The email addresses are synthetic.
    rows = [
        (doc_id, f"{generate_text(doc_id % 25, 80)} user{doc_id}@example.com")
        for doc_id in range(60)
    ]
    return materialize(documents(spark, rows).select("doc_id", "text"))


def inject_task_failure(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_near_duplicate_clusters_are_unchanged_by_task_retries(docs):
    assert_rows_equal(
        jaccard_join(inject_task_failure(docs)).select("doc_id", "class_id"),
        [(n, n % 25) for n in range(60)],
    )


def test_pseudonymisation_is_unchanged_by_task_retries(docs):
    assert_rows_equal(
        pseudonymise(inject_task_failure(docs), "made-up key"),
        pseudonymise(docs, "made-up key"),
    )


def test_token_files_are_unchanged_by_task_retries(spark, docs, vocabulary):
    def round_trip(df):
        staging_path = new_staging_path(spark)
        write_token_files(df, staging_path, vocabulary, end_id=0, docs_per_shard=7)
        return read_token_files(spark, staging_path, with_ids=False)

    assert_rows_equal(round_trip(inject_task_failure(docs)), round_trip(docs))
