"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tillworth.runtime import materialize

MAX_BROADCAST_BYTES = 16 * 2**20
# Rows of a hot key per salt value. The replicated rows then amount to about 0.1% of the join output.
ROWS_PER_SALT = 1_000
MAX_SALTS = 2**16
# Maximum number of hot key hashes to broadcast. Any other key holds less than 1/100,000 of the rows.
HOT_KEYS = 100_000


def with_global_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the columns of the single-row DataFrame `stats` to every row.

    The values are collected eagerly and added as literals, so later actions neither join nor recompute them.
    """
    (row,) = stats.take(2)
    return df.withColumns(
        {
            field.name: lit(row[field.name]).cast(field.dataType)
            for field in stats.schema
        }
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on shared key columns using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salt_hot_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to both sides, spreading the hot keys of `df` over salts and replicating `other` per salt."""
    # Cast the join keys to a common type, since equal values of different types can hash differently.
    key_schema = df.select(*keys).union(other.select(*keys)).schema
    key_hash = xxhash64(*(col(field.name).cast(field.dataType) for field in key_schema))
    key_counts = (
        df.groupBy(key_hash.alias("_hash")).count().filter(col("count") > ROWS_PER_SALT)
    )
    salt_count = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS)).alias(
        "_salts"
    )
    hot_keys = broadcast(
        materialize(
            key_counts.orderBy(desc("count"))
            .limit(HOT_KEYS)
            .select("_hash", salt_count)
        )
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, key_hash == col("_hash"), "left")
            .withColumn("_salt", salt)
            .drop("_hash", "_salts")
        )

    num_salts = coalesce("_salts", lit(1))
    return add_salt(df, pmod(F.hash("*"), num_salts)), add_salt(
        other, explode(sequence(lit(0), num_salts - 1))
    )


def salted_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `join_null_safe`, but spread each hot key of `df` across tasks in proportion to its row count.

    `df` is read twice: once to count rows per key and once for the join.
    """
    return join_null_safe(*salt_hot_keys(df, other, keys), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _estimate_size_bytes(field: StructField) -> Column:
    """Estimate the size in bytes of a column's value. Nested values are measured by their string form."""
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, StringType | BinaryType
    ):
        return lit(8)
    return 8 + coalesce(octet_length(col(field.name).cast("string")), lit(0))


def attach_by_key(
    df: DataFrame,
    stats: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join `stats`, which has one or a few rows per key, onto `df`, tolerating key skew in `df`.

    The size of `stats` is estimated as it is materialized. Use a broadcast join if small, else a salted join.
    """
    observation = Observation()
    stats = materialize(
        stats.observe(
            observation,
            F.sum(sum(map(_estimate_size_bytes, stats.schema))).alias("bytes"),
        )
    )
    if (observation.get["bytes"] or 0) <= max_broadcast_bytes:
        return join_null_safe(df, broadcast(stats), keys, how)
    return salted_join(df, stats, keys, how)


def filter_to_batch_range(
    history: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Filter `history` to the rows whose `column` lies between the batch's minimum and maximum.

    If the column tends to increase over time, Parquet statistics let the scan skip most of the history.
    """
    low, high = batch.agg(F.min(column), F.max(column)).first()
    return history.filter(col(column).between(low, high))


def filter_by_batch_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large `history` table to the rows whose key occurs in `batch`.

    As long as the batch's keys fit within Spark's broadcast threshold, `history` is scanned without a shuffle.
    """
    return history.join(batch.select(*keys).distinct(), list(keys), "left_semi")


def filter_new_rows(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the much larger `history`. Expects `batch` to be unique by `keys`."""
    return batch.join(
        filter_by_batch_keys(history.select(*keys), batch, keys),
        list(keys),
        "left_anti",
    )
