"""Sharding by proportional stratified interleaving.

Each source's rows are put in a seeded random order and spaced evenly between 0 and 1 by rank. Sorting all rows by
this fractional rank interleaves the sources in proportion to their sizes, so every contiguous range of rows,
and hence every shard, has the same source distribution as the whole table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.draws import uniform_draw
from foldwise.llm.corpus import replicate_rows, row_key, join_decisions, source_key
from foldwise.llm.offsets import uniform_slice_id, with_offset
from foldwise.storage import checkpoint_dataframe

NUM_SHARDS = 24


def assign_interleaved_shards(
    df: DataFrame, num_shards: int = NUM_SHARDS, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive ``slot`` within it. Shard sizes differ by at most one row.

    Only the ``source`` column is required, and null is treated as a regular source. Assignments depend on row
    content and the seed, never on input order. Each duplicate row gets its own independently sampled position.
    If there are fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_counts = checkpoint_dataframe(
        df.groupBy(row_key(df).alias("key"), source_key().alias("stratum")).count()
    )
    num_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    shuffled = replicate_rows(key_counts).withColumn(
        "draw", uniform_draw(f"shard order {seed}", "key", "copy")
    )
    ranked = with_offset(
        shuffled,
        ["stratum"],
        uniform_slice_id(F.col("draw"), num_rows),
        ["draw", "key"],
        F.lit(1),
    )

    # Add a random phase per source; otherwise every single-row source would land in the middle shard.
    fraction = (
        F.col("offset") + uniform_draw(f"shard phase {seed}", "stratum")
    ) / F.col("total")
    fractional_ranks = checkpoint_dataframe(
        ranked.select("key", fraction.alias("fraction"))
    )
    ordered = with_offset(
        fractional_ranks,
        [],
        uniform_slice_id(F.col("fraction"), num_rows),
        ["fraction", "key"],
        F.lit(1),
    )
    assignments = ordered.withColumn(
        "shard", F.expr(f"int(offset * {num_shards} div total)")
    )
    slot = F.expr(f"offset - (shard * total + {num_shards - 1}) div {num_shards}")
    return join_decisions(df, assignments.select("key", "shard", slot.alias("slot")))


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write Parquet files to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(output_dir, partitionBy="shard")
