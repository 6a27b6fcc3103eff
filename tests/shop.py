"""A small synthetic shop dataset: two user groups, each interacting with its own group of products."""

from shelfsense.settings import DAY, AlsSettings, RunSettings
from tests.samples import NOW, make_event

# Ten iterations are enough for ALS to converge on this dataset from any random initialization.
ALS_SETTINGS = AlsSettings(factors=2, iterations=10, alpha=40)
RUN_SETTINGS = RunSettings(as_of=NOW, model=ALS_SETTINGS, list_size=3)

USER_PRODUCT_PAIRS = [
    (f"u{user}", product)
    for user in range(40)
    for product in range(16)
    if user % 2 == product % 2 and (user + product) % 3
]
EVENTS = [
    make_event(user, product, NOW - 2 * DAY + product, "add_to_cart", n)
    for n, (user, product) in enumerate(USER_PRODUCT_PAIRS)
]
EDGE_CASE_EVENTS = [
    make_event("u0", 1, NOW - 101 * DAY, event_id=1_000),
    make_event("u0", 2, NOW + DAY, event_id=1_001),
    *(make_event("bot", 3, event_id=2_000 + n) for n in range(151)),
]


def catalogue(sold_out=(0,)):
    """Return product records in the API's format. Product 15 is always missing from the catalog."""
    return [
        {"id": n, "stock": 0 if n in sold_out else 5, "status": "Published"}
        for n in range(15)
    ]


def make_export_csv_lines():
    return [
        "id,action,user_uid,created,product_id",
        *(
            f"{event_id},{action},{user},{created},{product}.0"
            for event_id, action, user, created, product in EVENTS
        ),
    ]
