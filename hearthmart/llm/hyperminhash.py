"""HyperMinHash sketches of shingle sets (Yu and Weber, "MinHash in LogLog space", 2020).

Each shingle is hashed into one of 256 buckets. A bucket stores its minimum hash in a 16-bit
floating-point-style register: 6 bits for the leading-zero count and 10 bits for the mantissa.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthmart.llm.words import Words, lengths_to_offsets, splitmix64, window_hashes

BUCKET_BITS = 8
MANTISSA_BITS = 10
BUCKETS = 1 << BUCKET_BITS

_VALUE_BITS = 52


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    ASCII letters are lowercased first. A text with fewer than ``width`` words yields one shingle
    of all its words, and a text with no words yields an empty set.
    """
    words = Words.of(pc.ascii_lower(texts))
    tokens = words.hashes()
    shingles = splitmix64(window_hashes(tokens, width)).view(np.int64)
    sets = []
    for start, count in zip(
        lengths_to_offsets(words.counts).tolist(), words.counts.tolist(), strict=False
    ):
        if count >= width:
            sorted_hashes = np.sort(shingles[start : start + count - width + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            text_hash = window_hashes(tokens[start : start + count], max(count, 1))
            sets.append(splitmix64(text_hash).view(np.int64))
    return sets


def sketch(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one row of registers per set. Smaller hashes give larger values; 0 means empty."""
    hashes = np.concatenate(sets).view(np.uint64)
    set_index = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    bucket = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    value = (hashes & np.uint64((1 << _VALUE_BITS) - 1)).view(np.int64) | 1
    fraction, bit_length = np.frexp(value.astype(np.float64))
    leading_zeros = _VALUE_BITS - bit_length
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    packed = ((leading_zeros + 1) << MANTISSA_BITS) | (
        (1 << MANTISSA_BITS) - 1 - mantissa
    )
    registers = np.zeros(len(sets) * BUCKETS, np.uint16)
    np.maximum.at(registers, set_index * BUCKETS + bucket, packed.astype(np.uint16))
    return registers.reshape(len(sets), BUCKETS)


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the widest LSH band that meets ``miss_rate`` for pairs at ``similarity``, or 1."""
    widths = range(1, BUCKETS + 1)
    valid_widths = [
        w for w in widths if (1 - similarity**w) ** (BUCKETS // w) <= miss_rate
    ]
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of ``width`` registers to a signed 64-bit key. Sketches must be non-empty."""
    num_bands = BUCKETS // width
    position_tags = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(32)
    register_hashes = splitmix64(_densify(registers) | position_tags)[
        :, : num_bands * width
    ]
    return (
        register_hashes.reshape(len(registers), num_bands, width)
        .sum(axis=2)
        .view(np.int64)
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Tag registers with their bucket index and fill empty ones from non-empty buckets.

    Without densification, all short texts would collide on their empty bands. Each empty bucket
    probes the others in a fixed random order (Shrivastava 2017), which keeps the collision
    probability equal to the Jaccard similarity.
    """
    sort_keys = splitmix64(np.arange(1, BUCKETS * BUCKETS + 1, dtype=np.uint64))
    probe_order = np.argsort(sort_keys.reshape(BUCKETS, BUCKETS), axis=1).T
    tagged = registers.astype(np.uint64) | (
        np.arange(BUCKETS, dtype=np.uint64) << np.uint64(16)
    )
    row, bucket = np.nonzero(registers == 0)
    for probes in probe_order:
        source_bucket = probes[bucket]
        found = registers[row, source_bucket] != 0
        tagged[row[found], bucket[found]] = tagged[row[found], source_bucket[found]]
        row, bucket = row[~found], bucket[~found]
    return tagged


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. The mantissa splits each interval
    [2^-i, 2^(1-i)) into equal-width bins, and two minima collide if they fall in the same bin.
    """
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    edges = 2.0 ** -np.arange(33)
    joint_survival = np.exp(-np.outer(rate + other_rates, edges))
    mean_bin_width = np.diff(joint_survival, axis=1) @ edges[1:] / (1 << MANTISSA_BITS)
    return BUCKETS * mean_bin_width * rate * other_rates / (rate + other_rates)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between one sketch and each of the others.

    Returns the collision-corrected estimates and the number of buckets each is based on.
    """
    non_empty = (other_registers | registers) != 0
    bucket_counts = non_empty.sum(axis=1, dtype=np.int16)
    matches = ((other_registers == registers) & non_empty).sum(axis=1, dtype=np.int16)
    return (
        matches - expected_collisions(size, other_sizes)
    ) / bucket_counts, bucket_counts
