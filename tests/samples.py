"""Helpers for building small test inputs. All users, products and events in the tests are synthetic."""

import json
import random

from pyspark.sql.types import StructType

from shelfsense.settings import ACTION_WEIGHTS, DAY, HOUR
from shelfsense.sources import schemas
from shelfsense.sources.tables import records_to_df

NOW = 1_706_745_600


def table(spark, rows, schema):
    column_names = StructType.fromDDL(schema).fieldNames()
    return records_to_df(spark, [dict(zip(column_names, row)) for row in rows], schema)


def make_event(user, product, created=NOW - DAY, action="content_view", event_id=0):
    return event_id, action, user, created, product


def interactions(spark, rows):
    return table(spark, rows, schemas.INTERACTIONS)


def tuples(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row) for row in selected_df.collect())


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def random_events(count, seed, n_users=6, n_products=8):
    """Generate events, including edge cases. Coarse timestamps make ties and exact session-length gaps common."""
    rng = random.Random(seed)
    actions = [*ACTION_WEIGHTS, "content_view", "Purchase"]
    rows = [
        make_event(
            rng.choice(["", "U0", *(f"u{i}" for i in range(n_users))]),
            rng.choice([None, 5_000_000_001, *range(n_products)]),
            NOW - rng.randrange(-2, 40) * 3 * HOUR + rng.choice([0, 0, 1]),
            rng.choice(actions),
            event_id,
        )
        for event_id in range(count)
    ]
    return rows + rows[:5]


def record(event_id, user, info, created=NOW - HOUR, action="add_to_cart"):
    return {
        "id": event_id,
        "action": action,
        "user_uid": user,
        "info": info,
        "created": created,
    }


def make_activity_page(page_id, records, status=200):
    body = (
        records
        if isinstance(records, str | None)
        else json.dumps({"data": {"activities": records}})
    )
    return page_id, None, "add_to_cart", 0, status, body


def make_product_page(page_id, products, status=200):
    body = (
        products
        if isinstance(products, str | None)
        else json.dumps({"data": {"products": products}})
    )
    return page_id, None, 0, status, body
