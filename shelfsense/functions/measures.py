"""Column expressions for report metrics: action counts, percentages and buckets."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_action(action: str) -> Column:
    """Count the rows in a group that match `action` exactly."""
    return F.count_if(F.col("action") == action)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null when `total` is 0."""
    part = F.col(part) if isinstance(part, str) else part
    return F.try_divide(100.0 * part, total)


def percent_or_zero(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or 0 when `total` is 0."""
    return F.coalesce(percent(part, total), F.lit(0.0))


def bucket(value_col: str, labels: Mapping[float, str | int]) -> Column:
    """Return the label of the highest lower bound at or below the value, or null if there is none."""
    column = F.col(value_col)
    label = F
    for lower_bound in sorted(labels, reverse=True):
        label = label.when(column >= lower_bound, labels[lower_bound])
    return label


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two integers and round half up, with no floating-point arithmetic before rounding."""
    numerator = numerator.cast("decimal(30, 0)")
    denominator = denominator.cast("decimal(30, 0)")
    scaled_numerator = numerator * (2 * 10**decimals) + denominator
    return F.call_function("div", scaled_numerator, denominator * 2) / 10**decimals
