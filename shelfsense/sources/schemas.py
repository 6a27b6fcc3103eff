"""Schemas for all datasets the library reads. Times are Unix seconds."""

INTERACTIONS = (
    "id bigint, action string, user_uid string, created bigint, product_id bigint"
)
INTERACTION_COLUMNS = ("id", "action", "user_uid", "created", "product_id")
# `merged_at` is the reference time of the refresh that added the row; null for rows from the initial load.
HISTORY = f"{INTERACTIONS}, merged_at bigint"

ACTIVITIES = "id bigint, action string, user_uid string, info string, created bigint"
ACTIVITY_PAGES = (
    "page_id bigint, fetched_at timestamp, event_type string, page_offset int, "
    "status_code int, body string"
)
INTERACTION_LINES = "line_id bigint, line string"

CATALOG = "id bigint, stock int, status string, title string"
PRODUCTS = f"{CATALOG}, sku string, price double, manufacturer string"
PRODUCT_PAGES = "page_id bigint, fetched_at timestamp, page_offset int, status_code int, body string"
PRODUCT_DETAILS = (
    "id bigint, title string, description string, text string, category string, "
    "status string, price double"
)

# Pairs are directed: the source is the product being viewed, and the target is recommended alongside it.
SOURCE_PRODUCT_COL = "product_to_recommend_id"
TARGET_PRODUCT_COL = "product_for_recommendation_id"
PRODUCT_PAIRS = f"{SOURCE_PRODUCT_COL} bigint, {TARGET_PRODUCT_COL} bigint, interaction_weight double"

HOMEPAGE_STORE = "list_key string, list_json string, expires_at bigint"
CROSS_SELL_STORE = "product_id bigint, list_json string"

USER_FACTORS = "user_uid string, features array<float>"
PRODUCT_FACTORS = "product_id bigint, features array<float>"
MODEL = "side string, entity string, features array<float>"

TABLE_SCHEMAS = {
    "interactions": INTERACTIONS,
    "activities": ACTIVITIES,
    "activity_pages": ACTIVITY_PAGES,
    "interaction_lines": INTERACTION_LINES,
    "products": PRODUCTS,
    "product_pages": PRODUCT_PAGES,
    "product_details": PRODUCT_DETAILS,
    "product_pairs": PRODUCT_PAIRS,
    "homepage_store": HOMEPAGE_STORE,
    "cross_sell_store": CROSS_SELL_STORE,
    "user_factors": USER_FACTORS,
    "product_factors": PRODUCT_FACTORS,
}
