"""Pseudo-random values that depend only on a seed and a row key, so retries and reruns are deterministic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_FRACTION = 0.2
SPLIT_SEED = 2021


def held_out(
    key: str, seed: int = SPLIT_SEED, fraction: float = HOLDOUT_FRACTION
) -> Column:
    """Flag about ``fraction`` of keys as holdout. Uses MD5 of plain text so any SQL engine can reproduce the split."""
    if not 0 <= fraction < 1:
        raise ValueError("the held-out share must be at least 0 and below 1")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return digest < f"{int(fraction * 2**32):08x}"


def random_long(key: str, *seeds: int) -> Column:
    """Hash the seeds and key to a uniformly distributed 64-bit integer."""
    return F.xxhash64(*map(F.lit, seeds), key)


def random_normal_array(keys: list[str], size: int, stddev: float, seed: int) -> Column:
    """Generate ``size`` independent zero-mean normal samples (Box-Muller), keyed by the SQL expressions ``keys``."""

    def sample_uniform(stream_id: int) -> str:
        bits = f"shiftrightunsigned(xxhash64({seed}, {', '.join(keys)}, place, {stream_id}), 12)"
        return f"({bits} + 0.5D) / {2**52}D"

    normal_expr = (
        f"sqrt(-2 * ln({sample_uniform(0)})) * cos({math.tau}D * {sample_uniform(1)})"
    )
    return F.expr(
        f"transform(sequence(1, {size}), place -> {float(stddev)}D * {normal_expr})"
    )
