"""Top-k maximum inner product search for a batch of users against one product shard, within a task.

A score is bounded by the product of the two vector norms. Products are therefore scanned in blocks by descending
norm, stopping once a block can't reach the user's k-th best score (Teflioudi, Gemulla and Mykytiuk, 2015).
The bound uses a basis that balances user and product spread, because a direction present on only one
side, such as popularity, inflates norms without contributing to scores. The basis does not affect scores.
A float32 pass with an error margin selects the few candidates that are rescored in float64.
"""

import numpy as np

from shelfsense.functions.top_scores import top_k_per_row
from shelfsense.functions.vectors import concat_ranges

RUN_PRODUCTS = 512

# Batch size for scoring user-product pairs, in vector elements (pairs times factors).
PAIR_VALUES = 2**16

# A change of basis is only worthwhile above this many products per factor. The relative spread of each axis is
# clipped to at least MIN_WIDTH, which keeps the transform's rounding error well below float32 error.
MIN_PRODUCTS_PER_FACTOR = 16
MIN_WIDTH = 0.01


class Shard:
    """Search index over product vectors ordered by id. If `decimals` is set, scores are rounded before comparison.

    A sample of `typical_users` improves pruning. Results are exact for any user.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        decimals: int | None = None,
        typical_users: np.ndarray | None = None,
    ):
        self.vectors = vectors
        self.decimals = decimals
        self.basis = _BalancedBasis(vectors, typical_users)
        self.longest = np.fmax.reduce(_l2_norms(vectors))
        norms = np.concatenate(
            [
                _l2_norms(self.basis.products(block))
                for block in _split_into_blocks(vectors)
            ]
        )
        norm_order = np.argsort(-norms, kind="stable")
        self.runs = [np.sort(block) for block in _split_into_blocks(norm_order)]
        self.reaches = norms[norm_order[::RUN_PRODUCTS]]
        balanced = (self.basis.products(vectors[block]) for block in self.runs)
        self.coarse = [
            _to_scaled_float32(products, max_norm).T
            for products, max_norm in zip(balanced, self.reaches)
        ]
        self.error = (vectors.shape[1] + 4) * 2.0**-23

    def best(
        self,
        users: np.ndarray,
        size: int,
        excluded: tuple[np.ndarray, np.ndarray],
        min_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each user's top `size` products and scores, breaking ties by lowest product index.

        Skips `excluded` user-product pairs and scores below the user's minimum. Unfilled slots have product -1.
        """
        lists = _Lists(self, users, size, excluded, min_scores)
        users = self.basis.users(users)
        norms = _l2_norms(users)
        # All products tie for a zero vector, so take the first ones that aren't excluded.
        zero_users = np.flatnonzero(norms == 0)
        active = np.flatnonzero(norms > 0)
        counts = (
            size + np.bincount(excluded[0], minlength=len(users))[zero_users]
        ).clip(max=len(self.vectors))
        lists.offer(
            np.repeat(zero_users, counts), concat_ranges(np.zeros_like(counts), counts)
        )

        unit_vectors = _to_scaled_float32(users[active], norms[active, None])
        min_norms = self._demands(min_scores[active], norms[active])
        buffer = np.empty(len(users) * RUN_PRODUCTS, np.float32)
        for block, max_norm, scaled_block in zip(self.runs, self.reaches, self.coarse):
            if lists.waiting > size * len(active) / 2:
                lists.settle()
                min_norms = self._demands(lists.scores[active, -1], norms[active])
            if not (is_active := min_norms <= max_norm * (1 + self.error)).all():
                active = active[is_active]
                unit_vectors = unit_vectors[is_active]
                min_norms = min_norms[is_active]
            if not len(active):
                break
            thresholds = (
                (min_norms / (max_norm or 1) - self.error)
                .clip(min=-2)
                .astype(np.float32)
            )
            estimates = buffer[: len(active) * len(block)].reshape(
                len(active), len(block)
            )
            self._offer_run(
                lists,
                active,
                block,
                np.matmul(unit_vectors, scaled_block, out=estimates),
                thresholds,
            )
        lists.settle()
        return lists.products, lists.scores

    def prospects(
        self, users: np.ndarray, kth_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a lower bound just below each user's k-th best score, and the product norm needed to reach it."""
        norms = _l2_norms(users)
        min_scores = kth_scores - self.error * norms * self.longest - self._rounding
        with np.errstate(divide="ignore", invalid="ignore"):
            return min_scores, np.where(
                norms > 0, self._demands(min_scores, norms), -np.inf
            )

    def rounded(self, scores: np.ndarray) -> np.ndarray:
        """Round scores to `decimals`, if set, for comparison and output."""
        return (scores if self.decimals is None else scores.round(self.decimals)) + 0.0

    @property
    def _rounding(self) -> float:
        return 0.0 if self.decimals is None else 10.0**-self.decimals

    def _demands(self, scores: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return (scores - self._rounding) / norms

    def _offer_run(
        self,
        lists: "_Lists",
        users: np.ndarray,
        run: np.ndarray,
        estimates: np.ndarray,
        thresholds: np.ndarray,
    ) -> None:
        """Queue products that meet a user's threshold. If many do (early on, or with ties), queue only the top k."""
        candidate_rows = np.flatnonzero(
            estimates[np.arange(len(users)), estimates.argmax(axis=1)] >= thresholds
        )
        if not len(candidate_rows):
            return
        users = users[candidate_rows]
        is_candidate = estimates[candidate_rows] >= thresholds[candidate_rows, None]
        needs_pruning = is_candidate.sum(axis=1, dtype=np.uint16) > 2 * lists.size
        rows, columns = np.divmod(
            np.flatnonzero(is_candidate[~needs_pruning]), len(run)
        )
        lists.offer(users[~needs_pruning][rows], run[columns])
        if needs_pruning.any():
            users, (excluded_users, excluded_products) = (
                users[needs_pruning],
                lists.excluded,
            )
            scores = self.rounded(
                lists.users[users] @ self.vectors[run].astype(np.float64).T
            )
            in_block = np.isin(excluded_products, run) & np.isin(excluded_users, users)
            scores[
                users.searchsorted(excluded_users[in_block]),
                run.searchsorted(excluded_products[in_block]),
            ] = -np.inf
            rows, _, columns = top_k_per_row(scores, lists.size)
            lists.offer(users[rows], run[columns])


class _BalancedBasis:
    """Change of basis that balances user and product spread with reciprocal scaling, preserving dot products."""

    def __init__(self, products: np.ndarray, users: np.ndarray | None):
        self.for_products = self.for_users = None
        if users is None or len(products) <= max(
            RUN_PRODUCTS, MIN_PRODUCTS_PER_FACTOR * products.shape[1]
        ):
            return
        axes, scales = _principal_axes(products)
        rotation, user_scales = _principal_axes(
            _to_scaled_float32(users, _l2_norms(users)[:, None]) @ (axes * scales)
        )
        self.for_products = (axes / scales) @ (rotation * np.sqrt(user_scales))
        self.for_users = (axes * scales) @ (rotation / np.sqrt(user_scales))

    def products(self, vectors: np.ndarray) -> np.ndarray:
        return vectors if self.for_products is None else vectors @ self.for_products

    def users(self, vectors: np.ndarray) -> np.ndarray:
        return vectors if self.for_users is None else vectors @ self.for_users


class _Lists:
    """Running top-k `products` and `scores` per user. Candidates are buffered to amortize the cost of sorting."""

    def __init__(
        self,
        shard: Shard,
        users: np.ndarray,
        size: int,
        excluded: tuple[np.ndarray, np.ndarray],
        min_scores: np.ndarray,
    ):
        self.shard = shard
        self.users = users
        self.size = size
        self.excluded = excluded
        self.products = np.full((len(users), size), -1)
        self.scores = np.repeat(min_scores[:, None], size, axis=1)
        self.offers, self.waiting = [], 0
        self._barred = np.append(
            np.sort(self._pairs(*excluded)), np.iinfo(np.int64).max
        )

    def offer(self, users: np.ndarray, products: np.ndarray) -> None:
        self.offers.append((users, products))
        self.waiting += len(users)

    def settle(self) -> None:
        """Score the buffered candidates and merge them into the top-k lists."""
        if not self.waiting:
            return
        users, products = map(np.concatenate, zip(*self.offers))
        self.offers, self.waiting = [], 0
        scores = self._score(users, products)
        pair_keys = self._pairs(users, products)
        is_eligible = (scores >= self.scores[users, -1]) & (
            self._barred[self._barred.searchsorted(pair_keys)] != pair_keys
        )
        affected_users = np.unique(users[is_eligible])
        is_filled = self.products[affected_users] >= 0
        users = np.append(
            np.repeat(affected_users, is_filled.sum(axis=1)), users[is_eligible]
        )
        products = np.append(
            self.products[affected_users][is_filled], products[is_eligible]
        )
        scores = np.append(self.scores[affected_users][is_filled], scores[is_eligible])
        order = np.lexsort((products, -scores, users))
        ranks = np.arange(len(order)) - users[order].searchsorted(users[order])
        top_k = order[ranks < self.size]
        ranks = ranks[ranks < self.size]
        self.products[users[top_k], ranks], self.scores[users[top_k], ranks] = (
            products[top_k],
            scores[top_k],
        )

    def _pairs(self, users: np.ndarray, products: np.ndarray) -> np.ndarray:
        return users * len(self.shard.vectors) + products

    def _score(self, users: np.ndarray, products: np.ndarray) -> np.ndarray:
        """Score pairs with a fixed summation order, so identical vectors tie regardless of their position."""
        scores = np.empty(len(users))
        batch_size = max(1, PAIR_VALUES // max(1, self.users.shape[1]))
        for start in range(0, len(users), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = (
                self.users[users[batch]] * self.shard.vectors[products[batch]]
            ).sum(axis=1)
        return self.shard.rounded(scores)


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(RUN_PRODUCTS, len(rows), RUN_PRODUCTS))


def _principal_axes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the principal axes of `vectors` and the spread along each axis relative to the largest."""
    gram = sum(
        block.T @ block.astype(np.float64) for block in _split_into_blocks(vectors)
    )
    if not (gram.any() and np.isfinite(gram).all()):
        gram = np.eye(len(gram))
    variances, axes = np.linalg.eigh(gram)
    return axes, np.sqrt((variances / variances[-1:]).clip(min=MIN_WIDTH**2))


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))


def _to_scaled_float32(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Divide vectors by `norms` and cast to float32, flushing tiny values to zero to avoid slow subnormals."""
    scaled = vectors.astype(np.float64) / np.where(norms > 0, norms, 1)
    return np.where(np.abs(scaled) > 1e-15, scaled, 0).astype(np.float32)
