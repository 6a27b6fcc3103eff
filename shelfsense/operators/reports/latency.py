"""Reports on view-to-cart conversion latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsense.functions.measures import percent
from shelfsense.operators.distributions import histogram
from shelfsense.settings import CART, DAY, HOUR, VIEW

MAX_GAP_SECONDS = 72 * HOUR
SLICE_SECONDS = 30 * DAY


def view_to_cart_gaps(
    interactions: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Compute `gap_seconds` for each view directly followed by a cart add for the same user and product.

    Events are ordered by time, then id, then views first. Gaps of 0 or at least `max_gap` are
    excluded, so only the first and last event of each second matter. This lets crawler bursts be
    pre-aggregated to one row per second before the shuffle. Time slices that overlap by `max_gap`
    bound the size of each window partition.
    """
    action, event_id = F.col("action"), F.col("id")
    view_id = F.when(action == VIEW, event_id)
    cart_id = F.when(action == CART, event_id)
    per_second = (
        interactions.filter(action.isin(VIEW, CART) & F.col("product_id").isNotNull())
        .groupBy("user_uid", "product_id", "created")
        .agg(
            F.coalesce(F.min(cart_id) < F.min(view_id), F.min(view_id).isNull()).alias(
                "opens_cart"
            ),
            F.coalesce(F.max(view_id) > F.max(cart_id), F.max(cart_id).isNull()).alias(
                "closes_view"
            ),
        )
    )
    slice_seconds = max(SLICE_SECONDS, max_gap)
    event_slice = F.floor(F.col("created") / slice_seconds)
    overlapping_slices = F.sequence(
        event_slice, F.floor((F.col("created") + max_gap) / slice_seconds)
    )
    window = Window.partitionBy("user_uid", "product_id", "slice").orderBy("created")
    viewed_at = F.lag(F.when(F.col("closes_view"), F.col("created"))).over(window)
    return (
        per_second.withColumn("slice", F.explode(overlapping_slices))
        .withColumn("gap_seconds", F.col("created") - viewed_at)
        .filter(
            F.col("opens_cart")
            & (F.col("slice") == event_slice)
            & (F.col("gap_seconds") < max_gap)
        )
        .select("user_uid", "product_id", "gap_seconds")
    )


def latency_summary(gaps: DataFrame) -> DataFrame:
    """Compute the gaps' mean, exact median and standard deviation in hours, and the share under an hour.

    Gaps are whole seconds below a limit, so the median is computed over values of bounded cardinality.
    """
    gap = F.col("gap_seconds")
    return gaps.agg(
        F.count("*").alias("conversions"),
        (F.avg(gap) / HOUR).alias("mean_hours"),
        (F.median(gap) / HOUR).alias("median_hours"),
        (F.stddev_samp(gap) / HOUR).alias("stddev_hours"),
        F.count_if(gap < HOUR).alias("quick_conversions"),
    ).withColumn("quick_pct", percent("quick_conversions", "conversions"))


def latency_histogram(gaps: DataFrame, num_bins: int = 50) -> DataFrame:
    """Build an equal-width histogram of the gaps, with bin edges in hours."""
    bin_counts = histogram(gaps, "gap_seconds", num_bins, unit=HOUR)
    return bin_counts.toDF("bin", "from_hours", "to_hours", "conversions")
