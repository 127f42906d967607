"""Vectorised 64-bit hashing of words and sliding windows over batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from sitetally.llm.batches import counts_to_offsets, expand_ranges

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB

_LOW_32_MASK = 0xFFFFFFFF
_MAX_RUN_LENGTH = 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values. Distinct inputs give distinct outputs."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def generate_seeds(count: int) -> np.ndarray:
    """Return the first ``count`` values of a fixed pseudorandom sequence."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN)


def compute_minhash(
    hashes: np.ndarray, seed: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return each sequence's MinHash under the permutation defined by ``seed``. Sequences must be non-empty."""
    return mix64(np.minimum.reduceat((hashes ^ seed) * _FIRST, starts))


def extend_window_hashes(
    hashes: np.ndarray, width: int, target_width: int
) -> np.ndarray:
    """Combine sliding-window hashes of ``width`` items into hashes of ``target_width`` items."""
    while width < target_width:
        step = min(width, target_width - width)
        hashes = mix64(hashes[:-step] * _GOLDEN + hashes[step:])
        width += step
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and per-text offsets. Words are lowercased and split on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(non_empty).cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    counts = np.bincount(
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
        minlength=len(texts),
    )
    return vocab_hashes[encoded.indices.to_numpy()], counts_to_offsets(counts)


class Runs(NamedTuple):
    """Runs of ``size`` consecutive windows, beginning at ``start``, that share the same minimum hash.

    ``anchor`` is that hash. ``echo`` is true if it occurs more than once in the run.
    """

    sequence: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    echo: np.ndarray


def find_anchored_runs(
    hashes: np.ndarray, window_size: int, starts: np.ndarray, counts: np.ndarray
) -> Runs:
    """Group the ``counts[i]`` windows beginning at ``starts[i]`` into runs. Each window spans ``window_size`` hashes.

    A window's anchor depends only on its content, so identical windows always fall in runs with the same anchor.
    """
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step

    def get_anchors(positions: np.ndarray) -> np.ndarray:
        return hashes[minima[positions] & _LOW_32_MASK]

    changes = np.flatnonzero(minima[1:] != minima[:-1]) + 1
    stops = starts + counts
    boundaries = np.sort(
        np.concatenate(
            [changes[get_anchors(changes) != get_anchors(changes - 1)], starts, stops]
        )
    )
    run_starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    sequence_ids = np.searchsorted(starts, run_starts, "right") - 1
    in_bounds = (sequence_ids >= 0) & (run_starts < stops[sequence_ids])
    n_chunks = np.where(in_bounds, -(-sizes // _MAX_RUN_LENGTH), 0)
    offsets = expand_ranges(np.zeros_like(n_chunks), n_chunks) * _MAX_RUN_LENGTH
    run_starts = np.repeat(run_starts, n_chunks) + offsets
    sizes = np.minimum(np.repeat(sizes, n_chunks) - offsets, _MAX_RUN_LENGTH)
    anchor_repeats = minima[run_starts] != minima[run_starts + sizes - 1]
    return Runs(
        np.repeat(sequence_ids, n_chunks),
        run_starts,
        sizes,
        get_anchors(run_starts).view(np.int64),
        anchor_repeats,
    )
