"""SparkSession lifecycle helpers and default configuration."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # The progress bar would interleave with the job's log lines, which are parsed as JSON.
    "spark.ui.showConsoleProgress": "false",
    # Recording the call site of every column expression takes longer than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Tables are read from explicit file paths. A listing job isn't worth it for a few hundred.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}

WRITE_CONF = {
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let a task write a few date partitions concurrently instead of sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# Number of active ``preferring`` contexts using each setting, by session ID and config key.
_conf_ref_counts: Counter[tuple[str, str]] = Counter()
_conf_ref_counts_lock = threading.Lock()


def build_session(
    app_name: str, log_level: str = "WARN", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resources are left to ``spark-submit``.

    The Spark UI is disabled unless ``conf`` turns on ``spark.ui.enabled``.
    """
    settings = {**_SESSION_CONF, **(conf or {})}
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel(log_level)
    return spark


def stop_session(spark: SparkSession) -> None:
    """Stop a session, closing its streaming state stores first.

    In local mode they would otherwise still be open, with RocksDB's threads running, while the
    process unloads the native library.
    """
    getattr(
        spark._jvm, "org.apache.spark.sql.execution.streaming.state.StateStore"
    ).stop()
    spark.stop()


@contextmanager
def preferring(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the SQL settings in ``conf`` that are not already set on the session.

    Settings are reference counted, so contexts may overlap across threads: the first to enter
    sets a key and the last to exit unsets it.
    """
    session_id = spark._jsparkSession.sessionUUID()
    acquired_keys = []
    try:
        with _conf_ref_counts_lock:
            for key, value in conf.items():
                if (
                    _conf_ref_counts[session_id, key]
                    or spark.conf.get(key, None) is None
                ):
                    spark.conf.set(key, value)
                    _conf_ref_counts[session_id, key] += 1
                    acquired_keys.append(key)
        yield
    finally:
        with _conf_ref_counts_lock:
            for key in acquired_keys:
                _conf_ref_counts[session_id, key] -= 1
                if not _conf_ref_counts[session_id, key]:
                    del _conf_ref_counts[session_id, key]
                    spark.conf.unset(key)
