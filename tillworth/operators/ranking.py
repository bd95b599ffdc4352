"""Top-k reports. Each partition is reduced to its local top rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc_nulls_last,
    pmod,
    row_number,
    xxhash64,
)

# Up to this k, Spark's window group limit optimisation prunes each partition's groups before the shuffle.
_SPARK_GROUP_LIMIT = 1_000


def top_k(
    df: DataFrame,
    column: str,
    k: int,
    tie_break: str = "customer_id",
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top `k` rows by `column`, overall or per `within` group, with their rank as `place`.

    Nulls sort last and ties are broken by ascending `tie_break`.
    """
    sort_order = [desc_nulls_last(column), asc(tie_break)]
    candidates = df if within else df.orderBy(*sort_order).limit(k)
    if within and k > _SPARK_GROUP_LIMIT:
        local_rank = row_number().over(
            Window.partitionBy(*within, "_slice").orderBy(*sort_order)
        )
        salted = df.withColumn("_slice", pmod(xxhash64(tie_break), _SPARK_GROUP_LIMIT))
        candidates = salted.withColumn("_place", local_rank).filter(col("_place") <= k)
    rank = row_number().over(Window.partitionBy(*within).orderBy(*sort_order))
    other_columns = [name for name in df.columns if name not in within]
    return candidates.select(*within, rank.alias("place"), *other_columns).filter(
        col("place") <= k
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first `n` rows sorted by `order_by` and then by every other column, nulls last."""
    sort_columns = dict.fromkeys([*order_by, *df.columns])
    return df.orderBy(*map(asc_nulls_last, sort_columns)).limit(n)
