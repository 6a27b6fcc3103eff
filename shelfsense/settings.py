"""Business constants and job settings."""

from dataclasses import dataclass

HOUR = 3_600
DAY = 86_400

PURCHASE = "purchase"
CHECKOUT = "initiate_checkout"
CART = "add_to_cart"
WISHLIST = "add_to_wishlist"
VIEW = "content_view"

# Implicit-feedback weights: how strongly each tracked action signals interest in a product.
ACTION_WEIGHTS = {PURCHASE: 1.0, CHECKOUT: 0.7, CART: 0.5, WISHLIST: 0.3, VIEW: 0.1}

# Ratings: the time-decay scale, and the discount factor for each repeat interaction.
DECAY_DAYS = 25
REPEAT_DECAY = 0.8

# A user with more interactions than this on one UTC day is classified as a bot.
DAILY_LIMIT = 150

# Minimum number of interactions for a user or product to be included in a recommender.
MIN_USER_INTERACTIONS = 3
MIN_PRODUCT_INTERACTIONS = 5

# BM25: how quickly a rating saturates, and how strongly popular products are down-weighted.
BM25_K1 = 1.2
BM25_B = 0.3

# Cross-sell: the session length, and the weight a pair must exceed to be recommended.
SESSION_SECONDS = 12 * HOUR
MIN_PAIR_WEIGHT = 0.1

# Settings for the cached history and the published lists.
HISTORY_DAYS = 100
LIST_SIZE = 18
LIST_LIFETIME = 7 * DAY
OVERALL_LIST_KEY = "top_overall_recommendations"


@dataclass(frozen=True)
class AlsSettings:
    """Settings for an implicit-feedback ALS model. The defaults are for the homepage recommender.

    Factor vectors are stored in single precision between half-steps, which halves the data transferred.
    Set `double_precision` when the loss must be accurate to full precision.
    """

    factors: int = 800
    iterations: int = 35
    alpha: float = 800
    regularization: float = 0.005
    seed: int = 42
    nonnegative: bool = False
    double_precision: bool = False


STUDY_MODEL = AlsSettings(factors=100, iterations=20, alpha=40, nonnegative=True)


@dataclass(frozen=True)
class RunSettings:
    """Settings for one run of the recommender jobs.

    `as_of` is the run's reference time in Unix seconds. Restarting a run with the same `run_id`
    (derived from `as_of` by default) resumes it after its last completed stage. With
    `strict`, future timestamps and unknown actions fail the run instead of being skipped. With
    `warm_start`, training starts from the previous run's product factors and needs fewer iterations.
    The owner's report shows the lists for `example_user` and `example_product`, defaulting to the first ones.
    """

    as_of: int
    model: AlsSettings = AlsSettings()
    history_days: int = HISTORY_DAYS
    daily_limit: int = DAILY_LIMIT
    list_size: int = LIST_SIZE
    list_lifetime: int = LIST_LIFETIME
    strict: bool = False
    warm_start: bool = False
    run_id: str | None = None
    example_user: str | None = None
    example_product: int | None = None

    @property
    def label(self) -> str:
        """The commit label for this run's table writes."""
        return f"run-{self.run_id or self.as_of}"
