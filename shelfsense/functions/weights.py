"""Action weights and decay factors for time and repeated interactions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfsense.settings import ACTION_WEIGHTS, DAY, DECAY_DAYS, REPEAT_DECAY


def action_weight(
    action_col: str = "action", weights: Mapping[str, float] = ACTION_WEIGHTS
) -> Column:
    """Look up an action's weight by exact match, defaulting to 0 for unknown actions."""
    action = F.col(action_col)
    weight_expr = F
    for action_name, weight in weights.items():
        weight_expr = weight_expr.when(action == action_name, float(weight))
    return weight_expr.otherwise(0.0)


def days_before(as_of: int, epoch_col: str = "created") -> Column:
    """Return the age in fractional days, which is negative for timestamps after `as_of`."""
    return (as_of - F.col(epoch_col)) / DAY


def recency_decay(age_days: Column, scale_days: float = DECAY_DAYS) -> Column:
    """Return an exponential decay factor that down-weights older interactions in ratings."""
    return F.exp(-age_days / scale_days)


def gap_decay(gap_seconds: Column, scale_days: float = DECAY_DAYS) -> Column:
    """Return a Gaussian decay factor for the time between two events in a session."""
    scaled_gap = gap_seconds / DAY / scale_days
    return F.exp(-(scaled_gap * scaled_gap))


def repeat_decay(count: Column, factor: float = REPEAT_DECAY) -> Column:
    """Return the discount factor for a user-product rating summed over `count` interactions."""
    return F.pow(F.lit(factor), count - 1)
