"""Convert raw tracker records to interactions: one typed row per event and product.

Product ids are stored in the JSON payload `info`: in `id` for views and cart adds, and in the
comma-separated `content_ids` for other actions. `validate_activities` parses the payload once;
the other functions work on its output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from shelfsense.functions import json_values as json
from shelfsense.settings import ACTION_WEIGHTS, CHECKOUT, PURCHASE, VIEW, WISHLIST

LIST_ACTIONS = (PURCHASE, CHECKOUT, WISHLIST)

# The product id format sent by trackers, and the placeholders they send for a missing id.
PRODUCT_TOKEN = r" *([0-9]{1,15})(?:\.0)? *"
PLACEHOLDER_TOKENS = ("", "nan")


def validate_activities(activities: DataFrame) -> DataFrame:
    """Validate records and replace `info` with `rejection` and `named_products`, without dropping rows.

    `rejection` is the first failed rule, if any: 'bad_info', 'no_user', 'other_action' or
    'no_referrer' (a view without a referrer). `named_products` holds the raw product id string
    for records that pass every rule.
    """
    passthrough_columns = [name for name in activities.columns if name != "info"]
    if isinstance(activities.schema["info"].dataType, VariantType):
        parsed = activities.withColumnRenamed("info", "payload")
    else:
        parsed = json.with_parsed_json(activities, F.col("info"), "payload")

    action = F.col("action")
    rejection_reason = (
        F.when(F.col("user_uid").isNull(), "no_user")
        .when(action.isNull() | ~action.isin(*ACTION_WEIGHTS), "other_action")
        .when(
            (action == VIEW)
            & ~json.is_present(json.get_field("payload", "$.referrer")),
            "no_referrer",
        )
    )
    content_ids = json.get_field("payload", "$.content_ids")
    single_id = json.get_field("payload", "$.id")
    parsed = parsed.withColumn(
        "named", F.when(action.isin(*LIST_ACTIONS), content_ids).otherwise(single_id)
    )
    raw_ids = F.when(
        ~action.isin(*LIST_ACTIONS) | json.is_scalar(F.col("named")),
        json.as_text(F.col("named")),
    )
    # An invalid payload yields no products anyway, so this check only runs when `rejection` is read.
    has_fields = F.size(F.col("payload").try_cast("map<string, variant>")) > 0
    return parsed.select(
        *passthrough_columns,
        F.when(has_fields, rejection_reason).otherwise("bad_info").alias("rejection"),
        F.when(rejection_reason.isNull(), raw_ids).alias("named_products"),
    )


def explode_products(validated: DataFrame) -> DataFrame:
    """Return one row per valid product token, with its index among the valid tokens in `product_position`."""
    passthrough_columns = [
        name
        for name in validated.columns
        if name not in ("rejection", "named_products")
    ]
    products = F.posexplode(_product_ids()).alias("product_position", "product_id")
    return validated.select(*passthrough_columns, products).select(
        *passthrough_columns, "product_id", "product_position"
    )


def clean(activities: DataFrame) -> DataFrame:
    """Extract interactions from raw records, preserving other columns and duplicates."""
    return explode_products(validate_activities(activities))


def summarize_outcomes(validated: DataFrame) -> DataFrame:
    """Count records and their resulting interactions by action and validation outcome."""
    with_counts = validated.withColumn(
        "products", F.coalesce(F.array_size(_product_ids()), F.lit(0))
    )
    valid_outcome = F.when(F.col("products") == 0, "no_product").otherwise("kept")
    return with_counts.groupBy(
        "action", F.coalesce("rejection", valid_outcome).alias("outcome")
    ).agg(F.count("*").alias("records"), F.sum("products").alias("interactions"))


def malformed_tokens(validated: DataFrame) -> DataFrame:
    """Count tokens that are neither a product id nor a placeholder. These indicate a tracker bug."""
    raw_ids = F.col("named_products")
    tokens = F.when(
        F.col("action").isin(*LIST_ACTIONS), F.split(raw_ids, ",")
    ).otherwise(F.array(raw_ids))
    token = F.col("token")
    return (
        validated.select(F.explode(tokens).alias("raw"))
        .select(F.trim("raw").alias("token"))
        .filter(
            ~token.isin(*PLACEHOLDER_TOKENS) & ~token.rlike(rf"\A{PRODUCT_TOKEN}\z")
        )
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"))
    )


def _product_ids() -> Column:
    list_ids = F.regexp_extract_all(
        "named_products", F.lit(rf"(?<![^,]){PRODUCT_TOKEN}(?![^,])")
    )
    single_id = F.regexp_extract_all("named_products", F.lit(rf"\A{PRODUCT_TOKEN}\z"))
    return (
        F.when(F.col("action").isin(*LIST_ACTIONS), list_ids)
        .otherwise(single_id)
        .cast("array<bigint>")
    )
