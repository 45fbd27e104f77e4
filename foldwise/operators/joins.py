"""A lookup join that handles data skew by broadcasting or salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000
HOT_KEY_FRACTION = 0.001
SALT_BUCKETS = 1024


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    broadcast_rows: int = BROADCAST_ROWS,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most one bounded-width row per join key.

    The lookup is counted, and broadcast only if it is small; checkpoint it first if it is expensive to
    compute. Otherwise both sides are shuffled, and each key with more than ``HOT_KEY_FRACTION`` of
    the rows is salted across ``SALT_BUCKETS`` buckets, with its lookup row replicated to each. Pass
    ``keys_like`` to detect hot keys from a DataFrame that has the same keys but is cheaper to scan.
    """
    if lookup_df.count() <= broadcast_rows:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in join_keys}
    )
    key_hash = F.xxhash64(*join_keys)
    key_hashes_df = (df if keys_like is None else keys_like).select(
        key_hash.alias("key")
    )
    [hot_key_hashes] = key_hashes_df.stat.freqItems(["key"], HOT_KEY_FRACTION).first()
    num_salts = F.when(key_hash.isin(hot_key_hashes), SALT_BUCKETS).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), num_salts))
    replicated_lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )
