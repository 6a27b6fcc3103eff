"""Weighted product co-occurrence within user sessions.

An event is paired with each of the same user's later events less than one session length away, and with
each simultaneous event on a different product. The pair's weight depends on the later action and decays
with the time gap.

Most functions here expect bot-filtered interactions. The daily interaction limit bounds both the rows per
user and the pairs per event, so a single sort by user and a sliding window find all pairs.
Order lines and streams have no such bound, so `order_pair_weights` and `pair_new_events` use tiled joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsense.functions.weights import action_weight, gap_decay
from shelfsense.operators.ratings import active_keys
from shelfsense.operators.tiles import tile_groups, tiled_self_join
from shelfsense.session import materialize, get_parallelism
from shelfsense.settings import (
    MIN_PRODUCT_INTERACTIONS,
    MIN_USER_INTERACTIONS,
    SESSION_SECONDS,
)
from shelfsense.sources.schemas import TARGET_PRODUCT_COL, SOURCE_PRODUCT_COL

MICROS = 1_000_000
TILE_ROWS = 1_000

# Longer time slots replicate fewer rows into the next slot, but compare more rows that are too far apart to pair.
SESSIONS_PER_SLOT = 2


def active_events(
    interactions: DataFrame,
    min_user: int = MIN_USER_INTERACTIONS,
    min_product: int = MIN_PRODUCT_INTERACTIONS,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Return events whose user and product both meet their minimum interaction counts.

    Counts cover rows with a non-null `product_id` and are computed before either threshold is applied.
    Pass `tally`, a precomputed `count` of `interactions` by `product_id`, to avoid an extra scan.
    """
    has_product = F.col("product_id").isNotNull()
    events = interactions.filter(has_product)
    count_source, count_expr = (
        (events, F.count("*"))
        if tally is None
        else (tally.filter(has_product), F.sum("count"))
    )
    active_products = active_keys(count_source, "product_id", count_expr, min_product)
    # Counting with a window keeps the rows partitioned by user, as the pairing step requires.
    user_event_count = F.count("*").over(Window.partitionBy("user_uid"))
    active_user_events = (
        _repartition_by_user(events)
        .withColumn("user_rows", user_event_count)
        .filter(F.col("user_rows") >= min_user)
    )
    return active_products.join_to(active_user_events.drop("user_rows"), "left_semi")


def pair_events(
    interactions: DataFrame,
    carry: Sequence[str] = (),
    session_seconds: int = SESSION_SECONDS,
) -> DataFrame:
    """Return one row per event pair, with `product_id` and the `carry` columns prefixed by `left_` and `right_`."""
    event_cols = [*carry, "product_id"]
    events = _repartition_by_user(interactions.filter(F.col("product_id").isNotNull()))
    session_window = (
        Window.partitionBy("user_uid")
        .orderBy("created")
        .rangeBetween(0, session_seconds - 1)
    )
    event = F.struct(*event_cols, "created", action_weight().alias("action_weight"))
    candidates = events.withColumn(
        "session", F.collect_list(event).over(session_window)
    ).select("user_uid", "created", *event_cols, F.explode("session").alias("later"))
    gap = F.col("later.created") - F.col("created")
    return candidates.filter(
        _is_valid_pair(gap, "product_id", "later.product_id")
    ).select(
        "user_uid",
        *[
            F.col(source).alias(f"{side}_{name}")
            for name in event_cols
            for side, source in (("left", name), ("right", f"later.{name}"))
        ],
        gap.alias("gap_seconds"),
        (F.col("later.action_weight") * gap_decay(gap)).alias("weight"),
    )


def pair_new_events(
    new_events: DataFrame,
    existing_events: DataFrame,
    session_seconds: int = SESSION_SECONDS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the incremental `pair_events` rows, with event ids, from adding `new_events` to `existing_events`.

    All events must have a non-null `product_id`. Events are bucketed into session-length time slots, and
    each new event is joined to the same user's events in its own slot and the two adjacent slots.
    """
    slot = F.floor(F.col("created") / session_seconds)
    event = F.struct(
        "id", "product_id", "created", action_weight().alias("action_weight")
    )
    new_by_slot = new_events.select(
        "user_uid",
        F.explode(F.sequence(slot - 1, slot + 1)).alias("slot"),
        event.alias("arrival"),
    )
    all_events = new_events.withColumn("is_new", F.lit(True)).unionByName(
        existing_events.withColumn("is_new", F.lit(False))
    )
    all_by_slot = materialize(
        all_events.select(
            "user_uid", slot.alias("slot"), event.alias("partner"), "is_new"
        )
    )
    tile_sizes = {"left_rows": tile_rows, "right_rows": tile_rows}
    tiles = tile_groups(
        new_by_slot,
        all_by_slot,
        ["user_uid", "slot"],
        left_id=["arrival"],
        right_id=["partner"],
        **tile_sizes,
    )

    # Two new events join in both orders. A match with an existing event occurs once, so emit its reverse too.
    forward = F.struct(F.col("arrival").alias("left"), F.col("partner").alias("right"))
    reverse = F.when(
        ~F.col("is_new"),
        F.struct(F.col("partner").alias("left"), F.col("arrival").alias("right")),
    )
    joined = tiles.left.join(tiles.right.hint("merge"), tiles.keys)
    candidates = joined.select("user_uid", F.inline(F.array(forward, reverse)))
    gap = F.col("right.created") - F.col("left.created")
    return candidates.filter(
        (gap < session_seconds)
        & _is_valid_pair(gap, "left.product_id", "right.product_id")
    ).select(
        "user_uid",
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in ("id", "product_id")
            for side in ("left", "right")
        ),
        gap.alias("gap_seconds"),
        (F.col("right.action_weight") * gap_decay(gap)).alias("weight"),
    )


def pair_weights(
    interactions: DataFrame, session_seconds: int = SESSION_SECONDS
) -> DataFrame:
    """Return the total weight of each ordered product pair, including self-pairs."""
    return _sum_pair_weights(pair_events(interactions, session_seconds=session_seconds))


def order_purchases(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return `(customer, product_id, ordered_at)` for each order line, dropping rows with nulls.

    `orders` has one row per join key, so adaptive query execution can split a skewed order's lines across tasks.
    """
    lines = order_lines.join(orders, order_lines.l_orderkey == orders.o_orderkey)
    return (
        lines.select("o_custkey", "l_partkey", "o_orderdate")
        .toDF("customer", "product_id", "ordered_at")
        .dropna()
    )


def order_pair_weights(
    purchases: DataFrame,
    session_seconds: int = SESSION_SECONDS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Compute `pair_weights` for the output of `order_purchases`, with no limit on purchases per session.

    Duplicate purchases are pre-aggregated and their counts multiplied. Each purchase is assigned to the
    one or two time slots that its session overlaps, and a pair is counted only in the slot of its
    later purchase. Skewed slots are split into tiles. Simultaneous purchases have the same weight in both
    directions, so those pairs are generated once and mirrored after aggregation.
    """
    session_micros = session_seconds * MICROS
    ordered_at = F.col("at")

    def to_slot(micros: Column) -> Column:
        return F.floor(micros / (SESSIONS_PER_SLOT * session_micros))

    grouped = purchases.groupBy(
        "customer", "product_id", _epoch_micros(purchases, "ordered_at").alias("at")
    )
    purchase_counts = materialize(grouped.agg(F.count("*").alias("lines")))
    slotted = purchase_counts.withColumn(
        "slot",
        F.explode(
            F.sequence(to_slot(ordered_at), to_slot(ordered_at + session_micros - 1))
        ),
    )
    joined = tiled_self_join(
        slotted, ["customer", "slot"], ["product_id", "at"], tile_rows
    )
    gap = F.col("r.at") - F.col("l.at")
    is_later_purchase_slot = to_slot(F.greatest("l.at", "r.at")) == F.col("slot")
    valid_pairs = joined.filter(
        is_later_purchase_slot
        & (gap < session_micros)
        & _is_valid_pair(gap, "l.product_id", "r.product_id")
    )
    pairs = valid_pairs.filter(
        (gap > 0) | (F.col("l.product_id") < F.col("r.product_id"))
    ).select(
        F.col("l.product_id").alias("left_product_id"),
        F.col("r.product_id").alias("right_product_id"),
        (gap_decay(gap / MICROS) * F.col("l.lines") * F.col("r.lines")).alias("weight"),
        (gap == 0).alias("is_mutual"),
    )
    return _sum_bidirectional_weights(pairs)


def _repartition_by_user(events: DataFrame) -> DataFrame:
    """Repartition by user at full parallelism, even for small inputs, because pairing multiplies the row count."""
    return events.repartition(get_parallelism(events.sparkSession), "user_uid")


def _is_valid_pair(gap: Column, left_product: str, right_product: str) -> Column:
    return (gap > 0) | ((gap == 0) & (F.col(left_product) != F.col(right_product)))


def _sum_pair_weights(pairs: DataFrame, *extra_aggs: Column) -> DataFrame:
    group_keys = [
        F.col("left_product_id").alias(SOURCE_PRODUCT_COL),
        F.col("right_product_id").alias(TARGET_PRODUCT_COL),
    ]
    return pairs.groupBy(*group_keys).agg(
        F.sum("weight").alias("interaction_weight"), *extra_aggs
    )


def _sum_bidirectional_weights(pairs: DataFrame) -> DataFrame:
    """Sum weights like `_sum_pair_weights`, counting `is_mutual` pairs in both directions.

    Pairs are canonicalized with the smaller id on the left, so both directions share one shuffle row.
    """
    left = F.col("left_product_id")
    right = F.col("right_product_id")
    weight = F.col("weight")
    is_reversed = left > right
    canonical_pairs = pairs.select(
        F.when(is_reversed, right).otherwise(left).alias("left_product_id"),
        F.when(is_reversed, left).otherwise(right).alias("right_product_id"),
        F.when(is_reversed, None).otherwise(weight).alias("weight"),
        F.when(is_reversed | F.col("is_mutual"), weight).alias("reverse_weight"),
    )
    totals = _sum_pair_weights(
        canonical_pairs, F.sum("reverse_weight").alias("reverse_weight")
    )
    forward = (SOURCE_PRODUCT_COL, TARGET_PRODUCT_COL, "interaction_weight")
    reverse = (TARGET_PRODUCT_COL, SOURCE_PRODUCT_COL, "reverse_weight")
    directed_pairs = totals.select(
        F.stack(F.lit(2), *forward, *reverse).alias(*forward)
    )
    return directed_pairs.filter(F.col("interaction_weight").isNotNull())


def _epoch_micros(df: DataFrame, column: str) -> Column:
    """Convert `column` to epoch microseconds. Timezone-naive values are read as UTC, ignoring the session time zone."""
    if df.schema[column].dataType.typeName() == "timestamp":
        return F.unix_micros(column)
    elapsed = F.col(column).cast("timestamp_ntz") - F.lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return (elapsed.cast("decimal(24, 6)") * MICROS).cast("bigint")
