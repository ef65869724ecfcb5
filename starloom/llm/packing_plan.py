"""Compute a bin-packing plan from the histogram of chunk lengths, so that its size depends only on the capacity.

First, Martello and Toth's reduction fixes every sequence of up to three chunks that dominates all other ways to
pack its first chunk, and so is part of an optimal packing. The rest are packed by best-fit decreasing: longest
first, each into the sequence with the tightest fit. Equal-length chunks and equally full sequences are batched.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Run(NamedTuple):
    """The placement of ``pieces`` equal-length chunks, starting at rank ``first_rank`` within that length.

    Consecutive sequences from ``first_sequence`` each get ``per_sequence`` chunks, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_runs(histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Assign ``histogram[length]`` chunks of each length to zero-indexed sequences of at most ``capacity`` tokens."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        if length is None or not 1 <= length <= capacity:
            raise ValueError(
                f"A piece has the length {length}, which is not from 1 to {capacity}"
            )
        counts[length] = count

    runs: list[Run] = []
    next_rank: Counter[int] = Counter()
    for (
        length,
        first_sequence,
        n_sequences,
        per_sequence,
        offset,
    ) in _generate_placements(counts):
        runs.append(
            Run(
                length,
                next_rank[length],
                n_sequences * per_sequence,
                first_sequence,
                per_sequence,
                offset,
            )
        )
        next_rank[length] += runs[-1].pieces
    return runs


def extract_dominant_sets(counts: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """Yield each dominant set and its number of copies, subtracting them from ``counts`` in place.

    ``counts`` holds the number of chunks of each length up to the capacity. Removing chunks only removes
    alternatives, so a set stays dominant until its chunks run out, and removing it may make other sets dominant.
    """
    reduced = True
    while reduced:
        reduced = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (lengths := find_dominant_set(length, counts)):
                n_copies = min(
                    int(counts[member]) // required
                    for member, required in Counter(lengths).items()
                )
                np.subtract.at(counts, lengths, n_copies)
                reduced = True
                yield lengths, n_copies


def find_dominant_set(length: int, counts: np.ndarray) -> list[int] | None:
    """Return the lengths in a dominant set containing a chunk of ``length``, or None if none is found.

    A set is dominant if any alternative choice of the other chunks could be packed into their slots.
    """
    free_space = len(counts) - 1 - length
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if not candidates.size:
        return [length]
    longest = int(candidates[-1])
    if longest == free_space:
        return [length, longest]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None

    # At most two more chunks fit. Pair each candidate with the longest preceding one that fits alongside it.
    pair_indices = np.minimum(
        candidates.searchsorted(free_space - candidates, "right"),
        np.arange(len(candidates)),
    )
    paired_lengths = np.append(0, candidates)[pair_indices]
    improving_lengths = paired_lengths[candidates + paired_lengths > longest]
    if not improving_lengths.size:
        return [length, longest]
    return (
        [length, longest, int(paired_lengths[-1])]
        if paired_lengths[-1] == improving_lengths.max()
        else None
    )


def _generate_placements(
    counts: np.ndarray,
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield ``(length, first_sequence, n_sequences, per_sequence, offset)`` covering all chunks in ``counts``."""
    next_sequence = 0
    for lengths, n_copies in extract_dominant_sets(counts):
        for index, length in enumerate(lengths):
            yield length, next_sequence, n_copies, 1, sum(lengths[:index])
        next_sequence += n_copies
    yield from _best_fit_decreasing(counts, next_sequence)


def _best_fit_decreasing(
    counts: np.ndarray, first_sequence: int
) -> Iterator[tuple[int, int, int, int, int]]:
    capacity = len(counts) - 1
    # Sorted (free space, first id, size) groups of consecutive, equally full sequences. All sequences start empty.
    groups = [(capacity, first_sequence, int(counts.sum()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            free_space, first_id, group_size = groups.pop(
                bisect_left(groups, (length,))
            )
            # A sequence remains the best fit until it has no space for another chunk of this length.
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(group_size, n_remaining // per_sequence)
            yield length, first_id, n_filled, per_sequence, capacity - free_space
            n_remaining -= n_filled * per_sequence
            insort(groups, (free_space - per_sequence * length, first_id, n_filled))
            if n_filled < group_size:
                insort(groups, (free_space, first_id + n_filled, group_size - n_filled))
