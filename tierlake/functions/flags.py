"""Encode named boolean flags as one compact string that is cheap to store and group by."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, when


def concat_true_flag_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in mapping order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
