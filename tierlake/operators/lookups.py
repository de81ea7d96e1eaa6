"""Broadcast and salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

BROADCAST_BYTES = 32 * 1024 * 1024
SALT_BUCKETS = 4096
STREAM_SALT_BUCKETS = 32


def salt(*columns: Column | str, values: int = SALT_BUCKETS) -> Column:
    """Return a salt that distributes rows evenly and is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(values))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting hot keys to distribute them across tasks.

    ``lookup_df`` should have few rows per key. Each is replicated only for the salts that occur
    with its key in ``df``, so a rare key needs one copy regardless of the number of salt buckets.
    """
    salted = df.withColumn("_salt", salt(*df.columns))
    replicated_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


class Lookup:
    """A lookup table with one row per ``key``, measured once to choose a join strategy.

    Tables up to ``broadcast_bytes`` are broadcast to avoid a shuffle. Larger tables use a salted
    shuffle join. Both strategies support streaming DataFrames.
    """

    def __init__(
        self, entries: DataFrame, key: str, broadcast_bytes: int = BROADCAST_BYTES
    ) -> None:
        self._entries = entries
        self._key = key
        size_bytes = entries.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
        self.is_small = (size_bytes or 0) <= broadcast_bytes

    def attach(self, df: DataFrame, join_key: Column, output_col: str) -> DataFrame:
        """Add the lookup row matching ``join_key`` as a struct column, null if unmatched."""
        lookup_df = self._entries.select(
            col(self._key).alias("_key"), struct("*").alias(output_col)
        )
        keyed = df.withColumn("_key", join_key)
        if self.is_small:
            joined = keyed.join(broadcast(lookup_df), "_key", "left")
        elif df.isStreaming:
            all_salts = explode(sequence(lit(0), lit(STREAM_SALT_BUCKETS - 1)))
            salted = keyed.withColumn(
                "_salt", salt(*df.columns, values=STREAM_SALT_BUCKETS)
            )
            joined = salted.join(
                lookup_df.withColumn("_salt", all_salts), ["_key", "_salt"], "left"
            )
        else:
            joined = salted_join(keyed, lookup_df, ["_key"], "left")
        return joined.select(*df.columns, output_col)
