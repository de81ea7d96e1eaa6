"""Materialize intermediate tables for jobs whose shuffles are larger than the corpus."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tierlake.session import preferring
from tierlake.sources.scratch import materialized

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Store = Callable[[DataFrame], DataFrame]


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame on shared storage until the context exits.

    Within the context, Spark deletes shuffle files as each write finishes, so local disks hold only
    one step's shuffle data at a time, and losing an executor recomputes at most the current step.
    """
    with preferring(spark, _SHUFFLE_CLEANUP_CONF), ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized(df))
