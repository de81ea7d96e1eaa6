"""Dataset validation rules as column expressions. A rule that evaluates to null fails."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tierlake.functions.flags import concat_true_flag_names
from tierlake.plans.dataset import Dataset


def failed_rules(dataset: Dataset) -> Column:
    """Return the comma-separated names of the rules that a row fails, in rule order."""
    rules = dataset.rules.items()
    return concat_true_flag_names(
        {name: expr(f"({rule}) is not true") for name, rule in rules}
    )


def is_valid(dataset: Dataset) -> Column:
    """Return whether a row passes all rules. The result is never null."""
    return expr(
        " and ".join(f"({rule}) is true" for rule in dataset.rules.values()) or "true"
    )


def filter_valid_rows(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Return rows that pass all rules. Rules are applied unwrapped to allow predicate pushdown."""
    return bronze.filter(
        " and ".join(f"({rule})" for rule in dataset.rules.values()) or "true"
    )


def rejected_rows(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the invalid rows, with the names of the rules they fail in ``failed_rules``."""
    return bronze.filter(~is_valid(dataset)).withColumn(
        "failed_rules", failed_rules(dataset)
    )
