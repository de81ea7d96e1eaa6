"""Hot key detection for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

# A key is hot if it has at least 1 in N of all rows and too many for one task to process quickly.
HOT_KEY_ONE_IN = 10_000
HOT_KEY_ROW_THRESHOLD = 50_000


def frequent_keys(
    df: DataFrame, keys: Sequence[Column | str], one_in_n: int
) -> DataFrame:
    """Return keys with at least ``1 / one_in_n`` of all rows, their ``count`` and the ``total``.

    At most ``one_in_n`` keys can qualify.
    """
    counts = df.groupBy(*keys).count()
    counts_with_total = counts.withColumn("total", counts.agg(F.sum("count")).scalar())
    return counts_with_total.filter(col("count") * one_in_n >= col("total"))


def has_hot_key(
    df: DataFrame, key_col: str, hot_rows: int = HOT_KEY_ROW_THRESHOLD
) -> Column:
    """Eagerly count rows per key hash and return a predicate that matches the hot keys."""
    frequent_hashes = frequent_keys(
        df, [xxhash64(key_col).alias("hash")], HOT_KEY_ONE_IN
    )
    hot_hashes = [
        row["hash"]
        for row in frequent_hashes.filter(col("count") >= hot_rows).collect()
    ]
    return xxhash64(key_col).isin(hot_hashes) if hot_hashes else lit(False)
