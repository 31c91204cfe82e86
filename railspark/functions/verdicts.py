"""Validation helpers. Every check adds a `reason` column, which is null for accepted rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, col, concat_ws, lit, when


def first_failure(**rules: Column) -> Column:
    """Return the name of the first rule whose failure condition is true. Null conditions pass."""
    (name, is_violated), *remaining_rules = rules.items()
    reason = when(is_violated, name)
    for name, is_violated in remaining_rules:
        reason = reason.when(is_violated, name)
    return reason


def is_accepted() -> Column:
    return col("reason").isNull()


def if_accepted(value: Column | str) -> Column:
    """Return `value` for accepted rows and null for rejected rows."""
    return when(is_accepted(), col(value) if isinstance(value, str) else value)


def raise_on_rejected(validated: DataFrame, key: str) -> DataFrame:
    """Add a lazy assertion that fails an action on a rejected row, with its `key` and reason."""
    message = concat_ws(" ", lit(key), key, lit("was rejected:"), "reason")
    return validated.filter(assert_true(is_accepted(), message).isNull())


def is_true(condition: Column) -> Column:
    """Treat a null condition as false so that it can be safely negated."""
    return condition.eqNullSafe(True)
