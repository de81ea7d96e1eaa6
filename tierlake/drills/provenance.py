"""Row-level provenance derived from the commit history of an append-only table."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tierlake.tables.history import Commit
from tierlake.tables.versioned import VersionedTable


def read_with_commit_label(
    table: VersionedTable, label_column: str, label_fn: Callable[[Commit], int | str]
) -> DataFrame:
    """Read the table, tagging each row with the label of the commit that appended it."""
    files_by_label = defaultdict(list)
    for commit in table.history:
        files_by_label[label_fn(commit)] += commit.added
    snapshot = table.current()
    labelled_dfs = [
        table.read_files(paths, snapshot).withColumn(label_column, lit(label))
        for label, paths in files_by_label.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def read_with_run_number(
    table: VersionedTable, run_end_versions: Sequence[int]
) -> DataFrame:
    """Read the table with a 1-based ``run_no``, given the version at which each run ended."""
    return read_with_commit_label(
        table,
        "run_no",
        lambda commit: bisect_left(run_end_versions, commit.version) + 1,
    )
