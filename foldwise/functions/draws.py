"""Deterministic random values hashed from row keys, stable across retries, reruns and input order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def shuffle_key(key: str, seed: int) -> Column:
    """Return the MD5 hex digest of ``seed:key``, giving a sort order that any engine can reproduce."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def uniform_draw(salt: str, *keys: Column | str) -> Column:
    """Return a uniform sample from [0, 1). Samples for different salts or keys are independent."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), *keys), 11) / float(2**53)


def random_choice(choices: Column, draw: Column) -> Column:
    """Select an element from a non-empty array using a uniform draw."""
    return F.get(choices, F.floor(draw * F.size(choices)).cast("int"))
