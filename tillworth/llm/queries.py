"""Predefined corpus queries over a directory containing the `documents`, `benchmark` and `labels` tables."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, crc32, expr, lit, sha2, size, to_json

from tillworth.llm import bpe
from tillworth.llm.class_model import fit_class_model, score_documents
from tillworth.llm.decontamination import find_leaks
from tillworth.llm.fragments import load_vocabulary
from tillworth.llm.line_rules import apply_line_rules
from tillworth.llm.near_duplicates import jaccard_join
from tillworth.llm.site_quality import classify_documents
from tillworth.llm.surrogates import replace_personal_data
from tillworth.llm.text_classifier import fit_text_classifiers
from tillworth.llm.token_files import read_token_files, write_token_files
from tillworth.runtime import new_staging_path

SECRET_SETTING = "spark.tillworth.surrogates.secret"
# This key is public, so it is only suitable for trying out the library.
TRIAL_SECRET = "trial"
END_ID = 0
FOLDS, HELD_OUT_FOLD = 7, 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the surrogate secret from the Spark config, or warn and fall back to the public trial secret."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        warnings.warn(
            f"{SECRET_SETTING} is not set, so surrogates are drawn with a public key",
            stacklevel=2,
        )
    return secret or TRIAL_SECRET


def is_held_out() -> Column:
    """Return whether a document is in the fold held out from language model training."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, matched item ids and highest similarity."""
    leaks = find_leaks(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return leaks.selectExpr(
        "doc_id",
        "contaminated",
        "matches.item_id AS item_ids",
        "nvl(array_max(matches.similarity), 0) AS similarity",
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a class-based trigram model trained on six of the seven folds."""
    docs = table(spark, data_dir, "documents")
    scores = score_documents(docs, fit_class_model(docs.filter(~is_held_out())))
    return scores.select("doc_id", is_held_out().alias("held_out"), *scores.columns[1:])


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.encode(
        table(spark, data_dir, "documents"), load_vocabulary(), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's location, length and checksum."""
    staging_path = new_staging_path(spark)
    write_token_files(
        table(spark, data_dir, "documents"), staging_path, load_vocabulary(), END_ID
    )
    return read_token_files(spark, staging_path, with_ids=False)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics, counts of removed per-source boilerplate, and `kept` flag."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return apply_line_rules(docs).drop("text", "source")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    return jaccard_join(table(spark, data_dir, "documents"))


def site_aware_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, marking high-quality, non-toxic ones as `kept`.

    The documents have no URL, so `source` is used as the host and `lang` as the path.
    """
    docs = table(spark, data_dir, "documents")
    classifiers = fit_text_classifiers(
        docs, table(spark, data_dir, "labels"), ("quality", "toxic")
    )
    predictions = classify_documents(
        docs, classifiers, host=col("source"), path=col("lang")
    )
    return predictions.withColumn(
        "kept", expr("quality_probability >= 0.5 AND toxic_probability <= 0.5")
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with personal data and credentials replaced by surrogates."""
    return replace_personal_data(
        table(spark, data_dir, "documents").select("doc_id", "text"),
        get_surrogate_secret(spark),
    )
