"""Human-readable lists for the shop owner: the overall top products and an example from each recommender.

Each section is a single short list, so its rows are plain dicts that fit in a job's metrics.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.operators import catalog, cross_sell, ratings, scoring
from shelfsense.operators.factors import FactorModel
from shelfsense.session import materialize
from shelfsense.settings import LIST_SIZE, OVERALL_LIST_KEY
from shelfsense.sources.schemas import SOURCE_PRODUCT_COL

SCHEMA = "section string, rank int, list_key string, product_id bigint, title string, score double"
HEADINGS = {
    "overall": "Top products",
    "homepage": "Homepage of user {}",
    "cross_sell": "Offered with product {}",
}


def build_overall_section(
    rating_matrix: DataFrame,
    products: DataFrame,
    size: int = LIST_SIZE,
    overall_list: DataFrame | None = None,
) -> list[dict]:
    """Return the fallback list for unknown visitors, ranking it here unless `overall_list` is provided."""
    top_products = (
        ratings.top_products_overall(rating_matrix, products, size)
        if overall_list is None
        else overall_list
    )
    return _build_section(
        "overall",
        top_products.withColumn("list_key", F.lit(OVERALL_LIST_KEY)).collect(),
        products,
    )


def build_homepage_section(
    model: FactorModel,
    products: DataFrame,
    user_uid: str | None = None,
    size: int = LIST_SIZE,
) -> list[dict]:
    """Return the homepage list for `user_uid`, or for the smallest uid in the model if the user is unknown."""
    is_requested_user = F.col("user_uid").eqNullSafe(F.lit(user_uid).cast("string"))
    user = materialize(
        model.users.orderBy(is_requested_user.desc(), "user_uid").limit(1)
    )
    top_products = scoring.top_products(
        user, catalog.filter_available(model.products, products), size
    )
    return _build_section(
        "homepage",
        top_products.withColumnRenamed("user_uid", "list_key").collect(),
        products,
    )


def build_cross_sell_section(
    pairs: DataFrame,
    products: DataFrame,
    product_id: int | None = None,
    size: int = LIST_SIZE,
    offers: DataFrame | None = None,
) -> list[dict]:
    """Return the offers for `product_id` or, if it has none, for the smallest source product id in `pairs`.

    If precomputed `offers` are provided, `pairs` only needs to contain the source products.
    """
    (fallback_id,) = pairs.agg(F.min(SOURCE_PRODUCT_COL)).first()
    if offers is None:
        offers = cross_sell.top_offers(
            pairs.filter(F.col(SOURCE_PRODUCT_COL).isin(product_id, fallback_id)),
            products,
            size,
        )
    examples = offers.filter(F.col("product_id").isin(product_id, fallback_id))
    rows = examples.toDF("list_key", "rank", "product_id", "score").collect()
    return _build_section(
        "cross_sell",
        [row for row in rows if row.list_key == product_id] or rows,
        products,
    )


def format_sections(rows: Sequence[dict]) -> str:
    """Format each section as numbered lines under its heading."""
    lines = []
    for (section, key), entries in groupby(
        rows, lambda row: (row["section"], row["list_key"])
    ):
        lines.append(HEADINGS[section].format(key))
        lines += [
            "{rank:3}. {title} (product {product_id}, score {score:.4g})".format(**row)
            for row in entries
        ]
        lines.append("")
    return "\n".join(lines)


def _build_section(name: str, rows: Sequence, products: DataFrame) -> list[dict]:
    section_products = catalog.available(products).filter(
        F.col("product_id").isin([row.product_id for row in rows])
    )
    titles = dict(section_products.collect())
    return [
        {
            **row.asDict(),
            "section": name,
            "list_key": str(row.list_key),
            "title": titles[row.product_id],
        }
        for row in sorted(rows, key=lambda row: row.rank)
    ]
