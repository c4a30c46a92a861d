"""Deterministic sampling based on a hash of the row key and a seed.

Unlike ``rand`` or ``randomSplit``, results are stable across task retries, file layout changes and
added rows, and can be reproduced in any system that supports MD5.
"""

SPLIT_SEED = 13241
HOLDOUT_SEED = 0

_NUM_HASH_BUCKETS = 10_000


def draw(key: str, seed: int) -> str:
    """Hash ``seed:key`` to a uniform 32-bit integer using the first eight hex digits of its MD5."""
    return (
        f"bigint(conv(substr(md5(concat('{seed:d}:', string({key}))), 1, 8), 16, 10))"
    )


def in_train_split(
    key: str, train_fraction: float = 0.8, seed: int = SPLIT_SEED
) -> str:
    """Return true for about ``train_fraction`` of keys. A larger fraction selects a superset."""
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"train_fraction must be between 0 and 1, got {train_fraction}"
        )
    return f"({draw(key, seed)} % {_NUM_HASH_BUCKETS} < {round(train_fraction * _NUM_HASH_BUCKETS)})"


def assign_fold(key: str, num_folds: int, seed: int = SPLIT_SEED) -> str:
    """Assign the key to a cross-validation fold, from 0 to ``num_folds - 1``."""
    if num_folds < 2:
        raise ValueError(f"need at least two folds, got {num_folds}")
    return f"int({draw(key, seed)} % {num_folds})"
