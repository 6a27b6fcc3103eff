"""A suffix array over concatenated strings, with vectorized multi-pattern search."""

import numpy as np

from shelfsense.llm import arrays
from shelfsense.llm.words import LOW_BYTE_MASKS, uint64_windows


class SuffixArray:
    """An index of the UTF-8 suffixes that start at character boundaries, sorted by their first `depth` bytes.

    Each suffix stops at the end of its own string, so matches never cross string boundaries.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, depth: int):
        self._eights = uint64_windows(data)
        self._string_ends = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))
        self.suffixes = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
        keys = self._keys(self.suffixes, 0)
        order = np.argsort(keys)
        self.suffixes = self.suffixes[order]
        self._leading_keys = keys = keys[order]
        is_group_start = arrays.run_starts(keys)
        indices = np.arange(len(keys), dtype=np.int32)

        # Break ties within each group of equal prefixes by sorting on the next eight bytes.
        for prefix_len in range(8, depth, 8):
            is_tied = ~(is_group_start & np.roll(is_group_start, -1)) & (
                keys & 0xFF != 0
            )
            groups = np.cumsum(is_group_start[is_tied])
            indices = indices[is_tied]
            keys = self._keys(self.suffixes[indices], prefix_len)
            order = np.lexsort((keys, groups))
            self.suffixes[indices], keys = self.suffixes[indices[order]], keys[order]
            is_group_start = arrays.run_starts(keys) | arrays.run_starts(groups)

    def occurrences(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and pattern indices of all matches. Patterns must not contain zero bytes."""
        windows = uint64_windows(data)
        lengths = np.diff(offsets)
        low = np.zeros(len(lengths), np.int64)
        high = np.full(len(lengths), len(self.suffixes))
        for prefix_len in range(0, lengths.max(initial=0), 8):
            active = np.flatnonzero((lengths > prefix_len) & (low < high))
            masks = LOW_BYTE_MASKS[np.minimum(lengths[active] - prefix_len, 8)]
            search_keys = windows[offsets[active] + prefix_len] & masks
            low[active] = self._first_above(
                search_keys.byteswap() - 1, low[active], high[active], prefix_len
            )
            high[active] = self._first_above(
                (search_keys | ~masks).byteswap(), low[active], high[active], prefix_len
            )
        pattern_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), high - low)
        return self.suffixes[arrays.concat_ranges(low, high - low)], pattern_indices

    def _keys(self, suffixes: np.ndarray, prefix_len: int) -> np.ndarray:
        """Return the eight bytes after `prefix_len` in each suffix as zero-padded, big-endian sort keys."""
        ends = self._string_ends[suffixes]
        starts = np.minimum(suffixes + prefix_len, ends)
        return (
            self._eights[starts] & LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
        ).byteswap()

    def _first_above(
        self, limits: np.ndarray, low: np.ndarray, high: np.ndarray, prefix_len: int
    ) -> np.ndarray:
        """Find the first suffix in each range whose key exceeds its limit, using a vectorized binary search."""
        if not prefix_len:
            return np.searchsorted(self._leading_keys, limits, side="right")
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            is_above = self._keys(self.suffixes[middle], prefix_len) > limits[active]
            high[active[is_above]] = middle[is_above]
            low[active[~is_above]] = middle[~is_above] + 1
        return low
