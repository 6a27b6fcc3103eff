"""Row-wise top-k selection on a score matrix within a task."""

import numpy as np

STRIPES_PER_RANK = 12


def top_k_per_row(
    scores: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, 1-based rank and column of each row's top `size` scores, breaking ties by lowest column.

    Scores of -inf are never selected. The maxima of a few column stripes give a lower bound
    on the k-th best score, so only the few candidates that meet it need to be sorted.
    """
    if not scores.size:
        return np.empty(0, int), np.empty(0, np.int32), np.empty(0, int)
    num_rows, num_cols = scores.shape
    size = min(size, num_cols)
    num_stripes = min(num_cols, STRIPES_PER_RANK * size)
    maxima = (
        scores[:, : num_cols - num_cols % num_stripes]
        .reshape(num_rows, -1, num_stripes)
        .max(axis=1)
    )
    thresholds = np.partition(maxima, -size, axis=1)[:, -size].clip(
        min=np.finfo(scores.dtype).min
    )
    rows, columns = np.divmod(
        np.flatnonzero(_contenders(scores, thresholds[:, None], size)), num_cols
    )
    columns = columns[np.lexsort((-scores[rows, columns], rows))]
    ranks = (np.arange(len(rows)) - np.searchsorted(rows, rows) + 1).astype(np.int32)
    in_top_k = ranks <= size
    return rows[in_top_k], ranks[in_top_k], columns[in_top_k]


def _contenders(scores: np.ndarray, thresholds: np.ndarray, size: int) -> np.ndarray:
    """Flag scores that meet their row's threshold. If many equal it (e.g. a zero vector), keep the first `size` ties."""
    is_candidate = scores >= thresholds
    if np.count_nonzero(is_candidate) > STRIPES_PER_RANK * size * len(scores):
        for row in np.flatnonzero(
            np.count_nonzero(is_candidate, axis=1) > STRIPES_PER_RANK * size
        ):
            is_candidate[row, np.flatnonzero(scores[row] == thresholds[row])[size:]] = (
                False
            )
    return is_candidate
