"""Deterministic random values derived only from a seed, a purpose and the row id.

Results are unaffected by partitioning and task retries.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ALPHABET = string.digits + string.ascii_letters


def random_bits(seed: int, purpose: str, row_id: Column) -> Column:
    """Return 64 random bits, independent across seeds, purposes and rows."""
    return F.xxhash64(F.lit(f"{seed}:{purpose}"), row_id)


def bernoulli_trial(bits: Column, probability: float) -> Column:
    """Return true with the given probability."""
    return F.shiftrightunsigned(bits, 11) < int(probability * 2**53)


def random_distinct_chars(bits: Column, length: int) -> Column:
    """Generate a random string of ``length`` distinct ASCII letters and digits.

    The alphabet is sorted by one random key per character. Vectorising this per batch in NumPy is
    about seven times as fast as using Spark's array functions row by row.
    """
    if not 0 < length <= len(ALPHABET):
        raise ValueError(f"length must be between 1 and {len(ALPHABET)}, not {length}")

    def sample_chars(seeds: pa.Array) -> pa.Array:
        sort_keys = _splitmix64(seeds.to_numpy().view(np.uint64), len(ALPHABET))
        chars = np.frombuffer(ALPHABET.encode(), np.uint8)[
            sort_keys.argsort()[:, :length]
        ]
        return pa.array(chars.view(f"S{length}").ravel()).cast(pa.string())

    return F.arrow_udf(sample_chars, StringType())(bits)


def _splitmix64(seeds: np.ndarray, count: int) -> np.ndarray:
    """Return the first ``count`` outputs of the SplitMix64 generator, one row per seed."""
    steps = np.arange(1, count + 1, dtype=np.uint64)
    state = seeds[:, None] + steps * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> 31)
