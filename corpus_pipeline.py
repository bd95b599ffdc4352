"""Convert raw documents to token ids: filter, deduplicate, decontaminate, pseudonymise and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the
last preserve the input columns, regardless of their names or null values. Every stage processes long texts
without truncation, treats a null id like any other id, and returns an empty DataFrame for empty input.

Run it with `spark-submit corpus_pipeline.py DATA OUTPUT`.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from tillworth.llm import bpe
from tillworth.llm.decontamination import drop_leaks
from tillworth.llm.fragments import load_vocabulary
from tillworth.llm.line_rules import clean_documents
from tillworth.llm.near_duplicates import drop_near_duplicates
from tillworth.llm.queries import get_surrogate_secret, table
from tillworth.llm.surrogates import pseudonymise
from tillworth.runtime import materialize, new_staging_path, staging_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules, with per-source boilerplate lines removed.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Duplicate rows are reduced to one row. Null and empty texts are treated as a single group.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data and credentials with surrogate values.

    Null and empty texts are unchanged, and duplicate rows get identical replacements.
    """
    return pseudonymise(docs, get_surrogate_secret(spark))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and the SHA-256 digest of its decoded text.

    Null and empty texts produce no token ids. Duplicate rows are each encoded.
    """
    encoded = bpe.encode(docs, load_vocabulary(), round_trip=True)
    return encoded.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", replace_personal_data),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared staging directory."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        staging_path = new_staging_path(spark)
        with staging_scope():
            docs = materialize(stage(spark, docs, sf_dir), staging_path)
    return docs


if __name__ == "__main__":
    data, output = sys.argv[1:]
    session = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(session, data).write.parquet(output)
