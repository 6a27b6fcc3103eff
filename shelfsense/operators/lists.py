"""Recommendation lists in the shop's serving format: a key and a JSON array of product ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsense.settings import LIST_LIFETIME, OVERALL_LIST_KEY


def homepage_lists(
    users: DataFrame,
    user_recs: DataFrame,
    overall_recs: DataFrame,
    as_of: int,
    ttl: int = LIST_LIFETIME,
) -> DataFrame:
    """Build a list for each of `users` from the ranked `user_recs`, plus one from `overall_recs`."""
    user_lists = build_json_lists(users, user_recs, "user_uid", "product_id")
    overall_list = overall_recs.agg(F.lit(OVERALL_LIST_KEY), _list_json("product_id"))
    return (
        user_lists.filter(F.col("user_uid") != OVERALL_LIST_KEY)
        .withColumnRenamed("user_uid", "list_key")
        .union(overall_list)
        .withColumn("expires_at", F.lit(as_of + ttl).cast("bigint"))
    )


def cross_sell_lists(source_products: DataFrame, recs: DataFrame) -> DataFrame:
    """Build a list for each source product. Empty lists are needed to clear previous recommendations."""
    return build_json_lists(source_products, recs, "product_id", "recommended_id")


def filter_unexpired(store: DataFrame, as_of: int) -> DataFrame:
    """Return the stored lists that expire after `as_of`."""
    return store.filter(F.col("expires_at") > as_of)


def get_homepage_list(store: DataFrame, user_uid: str, as_of: int) -> DataFrame:
    """Return the user's unexpired list, falling back to the overall list."""
    key = F.col("list_key")
    return (
        filter_unexpired(store, as_of)
        .filter(key.isin(user_uid, OVERALL_LIST_KEY))
        .orderBy(key != user_uid)
        .limit(1)
    )


def upsert(store: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert `updates` into `store` by `key`, flagging inserted and updated rows as `refreshed`."""
    value_columns = [name for name in updates.columns if name != key]
    new = updates.select(key, F.struct(*value_columns).alias("new"))
    old = store.select(key, F.struct(*value_columns).alias("old"))
    merged = F.coalesce("new", "old")
    return new.join(old, key, "full").select(
        key,
        *[merged[name].alias(name) for name in value_columns],
        F.col("new").isNotNull().alias("refreshed")
    )


def build_json_lists(
    keys_df: DataFrame, ranked: DataFrame, key: str, item_col: str
) -> DataFrame:
    """Build `list_json` per `key` from `ranked`. Keys found only in `keys_df` get an empty list."""
    combined = ranked.select(key, "rank", item_col).unionByName(
        keys_df.select(key), allowMissingColumns=True
    )
    return combined.groupBy(key).agg(_list_json(item_col))


def _list_json(item_col: str) -> Column:
    """Aggregate ranked rows, already limited to the list size, into a JSON array such as '[7, 3]'."""
    entry = F.when(F.col("rank").isNotNull(), F.struct("rank", item_col))
    items = F.sort_array(F.collect_list(entry))[item_col].cast("array<string>")
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]")).alias(
        "list_json"
    )
