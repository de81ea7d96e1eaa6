"""Reproducible stratified samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, least, lit, row_number, struct, xxhash64

# Up to this rank limit, Spark by default applies a per-partition top-k before the shuffle.
MAX_SAMPLE_SIZE = 1000


def stratified_sample(
    df: DataFrame, stratum: str, key: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` keys per stratum, with their rank ``draw_no`` and sampling ``weight``.

    The keys with the smallest hashes are selected, so the sample is independent of row order and
    of other strata. Each task shuffles at most ``size`` rows per stratum.
    """
    if not 0 < size <= MAX_SAMPLE_SIZE:
        raise ValueError(f"The sample size must be from 1 to {MAX_SAMPLE_SIZE}")
    keys = df.select(struct(stratum).alias("stratum"), key)
    window = Window.partitionBy("stratum").orderBy(xxhash64(lit(seed), key), key)
    sample = keys.withColumn("draw_no", row_number().over(window)).filter(
        col("draw_no") <= size
    )
    weight = col("count") / least("count", lit(size))
    return sample.join(keys.groupBy("stratum").count(), "stratum").select(
        "stratum.*", "draw_no", key, weight.alias("weight")
    )
