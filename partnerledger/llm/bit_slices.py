"""Hamming distances of one fingerprint to 64 others at a time, for use inside a task.

A block of 64 fingerprints is stored vertically: plane p is one word that holds bit p of each, a lane
apiece. The distances are vertical too, one word for each binary digit.
"""

import numpy as np

LANES = 64
LOW_LANE_MASKS = np.array(
    [2**count - 1 for count in range(LANES + 1)], np.uint64
).view(np.int64)
PLANES_BETWEEN_CHECKS = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """``planes[p, b]`` holds bit ``p`` of the fingerprints in block ``b``."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<i8"
    )


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """The positions ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits.

    A carry-save adder takes two planes of mismatches at a time into the counters. These start so high
    that a lane overflows just as it exceeds the radius, and a block is abandoned once all lanes have.
    """
    planes = to_bit_planes(fingerprints)
    query, block, alive = _plan_comparisons(ends)
    digits = max(radius.bit_length(), 1)
    start = 2**digits - 1 - radius
    counters = [
        np.full(len(query), -(start >> digit & 1), np.int64) for digit in range(digits)
    ]
    for plane in range(0, 64, 2):
        own = fingerprints[query]
        first, second = (
            planes[bit, block] ^ -(own >> bit & 1) for bit in (plane, plane + 1)
        )
        odd = first ^ second
        counters[0], carry = counters[0] ^ odd, first & second | counters[0] & odd
        for digit in range(1, digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        alive &= ~carry
        if (plane + 2) % PLANES_BETWEEN_CHECKS == 0:
            hopeful = np.flatnonzero(alive)
            query, block, alive, *counters = (
                values[hopeful] for values in (query, block, alive, *counters)
            )
    found, lane = np.nonzero(_unpack_bits(alive))
    return query[found], block[found] * LANES + lane


def find_component_roots(count: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each of ``count`` positions, the lowest one that the pairs ``one``, ``other`` connect it to."""
    roots = np.arange(count)
    while len(one):
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(roots, onward := roots[roots]):
            roots = onward
        apart = roots[one] != roots[other]
        one = roots[one[apart]]
        other = roots[other[apart]]
    return roots


def _plan_comparisons(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each position with each block that holds later members of its bucket, and the lanes that those take."""
    after = np.arange(len(ends)) + 1
    block_counts = np.where(ends > after, (ends - 1) // LANES - after // LANES + 1, 0)
    query = np.repeat(after - 1, block_counts)
    block = (
        after[query] // LANES
        + np.arange(len(query))
        - (np.cumsum(block_counts) - block_counts)[query]
    )
    below_end, below_start = (
        LOW_LANE_MASKS[np.clip(edge[query] - block * LANES, 0, LANES)]
        for edge in (ends, after)
    )
    return query, block, below_end & ~below_start


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 bits a value, the lowest first."""
    return np.unpackbits(
        values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
