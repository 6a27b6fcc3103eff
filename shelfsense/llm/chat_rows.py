"""Aggregate a table with one row per chat turn into arrays of turns, for conversations of any length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.llm.frames import column, aggregate_per_key, text_of
from shelfsense.session import materialize

TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")


def collect_turns(
    df: DataFrame,
    turns_per_part: int = 128,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return `conv_id`, `part`, `is_whole` and `turns`, the array of (`role`, `text`) that `ChatTemplate` expects.

    A conversation with up to `turns_per_part` rows produces one row with `is_whole` set. Longer ones are
    sorted across tasks and split into parts of at most that many turns. Part numbers are increasing but
    not consecutive; concatenating the formatted parts in that order gives the formatted conversation.

    A null role or text becomes an empty string. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null id form a single conversation.
    """
    if turns_per_part < 1:
        raise ValueError("a part has one turn at least")
    turns = df.select(
        column(id_column).alias("conv_id"),
        F.to_json(F.array(column(id_column))).alias("key"),
        column(turn_column).isNull().alias("unnumbered"),
        column(turn_column).alias("turn"),
        text_of(role_column).alias("role"),
        text_of(text_column).alias("text"),
    )
    oversized = aggregate_per_key(turns, "key", F.col("members") > turns_per_part)
    unsplit = _aggregate_turns(
        oversized.join_to(turns, "left_anti").withColumn("part", F.lit(0).cast("long")),
        is_whole=True,
    )
    if not oversized.count:
        return unsplit

    sort_keys = ["conv_id", *TURN_SORT_COLUMNS]
    ordered = (
        oversized.join_to(turns, "left_semi")
        .drop("key")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    indexed = materialize(ordered.withColumn("place", F.monotonically_increasing_id()))
    return unsplit.union(
        _aggregate_turns(
            indexed.withColumn("part", F.expr(f"place div {turns_per_part}")),
            is_whole=False,
        )
    )


def _aggregate_turns(turns: DataFrame, is_whole: bool) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list(F.struct(*TURN_SORT_COLUMNS)))
    messages = F.transform(
        sorted_turns, lambda turn: turn.dropFields("unnumbered", "turn")
    )
    return turns.groupBy("conv_id", "part").agg(
        F.lit(is_whole).alias("is_whole"), messages.alias("turns")
    )
