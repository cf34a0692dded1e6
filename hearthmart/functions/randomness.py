"""Deterministic pseudorandom numbers derived from row keys, independent of partitioning.

``rand()`` can change with input partitioning and task retries. A seeded hash of the key does not,
so splits and samples are reproducible on any cluster.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    expr,
    shiftrightunsigned,
    xxhash64,
    zip_with,
)

from hearthmart.functions.sql_text import column, identifier, literal

_MANTISSA_BITS = 53
_HASH_SEED = 42
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def shuffle_key_sql(key_expr: str, seed: int) -> str:
    """Return the :func:`shuffle_key` SQL for an arbitrary key expression."""
    return f"xxhash64({literal(seed)}, {key_expr})"


def shuffle_key(key_col: str, seed: int) -> Column:
    """Return a seeded 64-bit hash of ``key_col`` for sorting keys in pseudorandom order."""
    return expr(shuffle_key_sql(identifier(key_col), seed))


def _hash_to_uniform(hashed: Column) -> Column:
    return shiftrightunsigned(hashed, 64 - _MANTISSA_BITS) / 2.0**_MANTISSA_BITS


def uniform_draw(key_col: str, seed: int) -> Column:
    """Return a deterministic uniform value in [0, 1) for each key."""
    return _hash_to_uniform(shuffle_key(key_col, seed))


def uniform_draws(key_col: str, seeds: Sequence[int]) -> Column:
    """Return an array with one :func:`uniform_draw` per seed.

    Uses a single loop to avoid generating code for each seed.
    """
    # Referencing a computed key inside the lambda would re-evaluate it for every seed.
    keys = array_repeat(column(key_col), len(seeds))
    return zip_with(
        expr(literal(seeds)),
        keys,
        lambda seed, key: _hash_to_uniform(xxhash64(seed, key)),
    )


def uniform_draws_numpy(keys: np.ndarray, seed: int) -> np.ndarray:
    """Compute :func:`uniform_draw` within a task, for 64-bit ``keys`` and a 32-bit ``seed``."""
    p1, p2, p3, p4, p5 = _XXH64_PRIMES

    def rotate_left(state: np.ndarray, bits: int) -> np.ndarray:
        return state << bits | state >> 64 - bits

    def avalanche(state: np.ndarray) -> np.ndarray:
        state = (state ^ state >> 33) * p2
        state = (state ^ state >> 29) * p3
        return state ^ state >> 32

    mixed_seed = np.array([seed % 2**32], np.uint64) * p1
    seed_hash = avalanche(rotate_left(mixed_seed ^ (_HASH_SEED + p5 + 4), 23) * p2 + p3)
    mixed_keys = rotate_left(keys.view(np.uint64) * p2, 31) * p1
    hashed = avalanche(rotate_left(mixed_keys ^ (seed_hash + p5 + 8), 27) * p1 + p4)
    return (hashed >> 64 - _MANTISSA_BITS) / 2.0**_MANTISSA_BITS
