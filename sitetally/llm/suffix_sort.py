"""Sort the suffixes of a bounded block of text with a difference cover.

Implements Karkkainen, "Fast BWT in small space by blockwise suffix sorting" (2007). Suffixes are first
sorted by a short prefix. Ranks of longer prefixes are precomputed only for a sample: the positions whose remainder
is in the cover. Any two suffixes reach sampled positions after a common shift shorter than the initial prefix, so
a tie of any length is broken by looking up two ranks.
"""

from __future__ import annotations

import numpy as np

# A perfect difference set: every remainder modulo 21 is the difference of two of these.
PERIOD = 21
DIFFERENCE_COVER = (0, 1, 4, 14, 16)
MIN_DEPTH = 2 * PERIOD

_RANK_BITS = 21
# Lookup tables: whether a shifted remainder is in the cover, and the smallest shift that puts two remainders in it.
_SAMPLED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_SHIFT = (_SAMPLED[:, None] & _SAMPLED[None, :]).argmax(axis=2)
_SAMPLED_BEFORE = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


def suffix_ranks(
    text: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's rank in the suffix array, sorted by bucket and then by the first ``depth`` bytes.

    Tied suffixes share the minimum rank. Every suffix must have at least ``depth`` bytes in the text.
    """
    if depth < MIN_DEPTH or len(text) + 2 * depth >= 1 << _RANK_BITS:
        raise ValueError(
            f"the depth must be {MIN_DEPTH} or more, and the block smaller than 2 MB"
        )
    padded = np.pad(text, (0, 2 * depth))
    words = np.ndarray(len(padded) - 7, ">u8", padded, strides=1).astype(np.uint64)
    prefix_ranks = _extend_ranks(_dense_ranks(words), 8, PERIOD, 1)
    sample_positions = (
        np.arange(len(prefix_ranks) // PERIOD)[:, None] * PERIOD + DIFFERENCE_COVER
    ).ravel()
    sample_ranks = _extend_ranks(
        prefix_ranks[sample_positions],
        1,
        (depth - PERIOD + 1) // PERIOD,
        len(DIFFERENCE_COVER),
    )

    def get_tiebreak_key(suffix: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Pack the sample rank at the shifted position with the ranks of the last two periods before ``depth``."""
        period, remainder = np.divmod(suffix + shift, PERIOD)
        sample_rank = sample_ranks[
            period * len(DIFFERENCE_COVER) + _SAMPLED_BEFORE[remainder]
        ]
        return _pack_ranks(
            sample_rank,
            prefix_ranks[suffix + depth - 2 * PERIOD],
            prefix_ranks[suffix + depth - PERIOD],
        )

    groups = _dense_ranks(buckets << _RANK_BITS | prefix_ranks[suffixes])
    group_sizes = np.bincount(groups)
    ranks = (np.cumsum(group_sizes) - group_sizes)[groups]

    # Three-way quicksort of all equal-prefix groups at once; each group is identified by its minimum rank.
    tied = np.random.default_rng(0).permutation(np.flatnonzero(group_sizes[groups] > 1))
    pivots = np.empty(len(suffixes), np.int64)
    while len(tied):
        group, suffix = ranks[tied], suffixes[tied]
        pivots[group] = suffix
        pivot = pivots[group]
        shift = _SHIFT[suffix % PERIOD, pivot % PERIOD]
        cmp = get_tiebreak_key(suffix, shift) - get_tiebreak_key(pivot, shift)
        num_less, num_equal = (
            np.bincount(group[mask], minlength=len(suffixes))[group]
            for mask in (cmp < 0, cmp == 0)
        )
        ranks[tied] += num_less * (cmp >= 0) + num_equal * (cmp > 0)
        tied = tied[cmp != 0]
    return ranks


def _extend_ranks(
    ranks: np.ndarray, current_steps: int, target_steps: int, stride: int
) -> np.ndarray:
    """Extend prefix ranks from ``current_steps`` to ``target_steps`` steps of text, with ``stride`` entries per step."""
    while current_steps < target_steps:
        extra_steps = min(2 * current_steps, target_steps - current_steps)
        mid_offset = min(current_steps, extra_steps) * stride
        last_offset = extra_steps * stride
        ranks = _dense_ranks(
            _pack_ranks(
                ranks[:-last_offset],
                ranks[mid_offset:][: len(ranks) - last_offset],
                ranks[last_offset:],
            )
        )
        current_steps += extra_steps
    return ranks


def _pack_ranks(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    return (first << _RANK_BITS | second) << _RANK_BITS | third


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    sorted_keys = keys[order]
    ranks = np.zeros(len(keys), np.int64)
    ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
    return ranks
