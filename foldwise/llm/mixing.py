"""Mix sources to target weights using Sainte-Laguë apportionment.

The mixture consists of fixed-size blocks of tokens, where a token is a word. Each block is allocated to the
source with the highest quotient ``target / (2 * allocated blocks + 1)``. Shards are contiguous ranges of this
allocation order, so each has a whole number of blocks from every source, in proportion to the targets.

A seed determines the block contents. Each source's documents are shuffled and concatenated into a stream that
repeats every epoch (the ``lap`` column), and the source's blocks are read sequentially from that stream. No text
is therefore repeated until its source is exhausted, and at most one document per source is partially sampled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.draws import uniform_draw
from foldwise.llm.corpus import WHITESPACE_CHARS, row_key, join_decisions, source_key
from foldwise.llm.offsets import uniform_slice_id, with_offset
from foldwise.llm.sharding import NUM_SHARDS
from foldwise.operators.joins import join_lookup
from foldwise.operators.ordering import SLICE_COLUMN, with_range_slice
from foldwise.storage import checkpoint_dataframe

# The default block size is 1% of the smallest target, or smaller if that would yield too few blocks.
BLOCKS_IN_SMALLEST_TARGET = 100
MIN_BLOCKS = 2**14


@dataclass(frozen=True)
class MixingResult:
    """Block allocations and per-document word counts for a mixture.

    ``quotas`` holds the number of ``blocks`` each ``source`` contributes to each ``shard``, starting at
    ``first_block``. ``shares`` has one row per input row, with ``doc_id``, ``source``, ``size``, ``source_size``,
    the source's ``target`` and ``taken``, the number of words sampled including repeats.
    """

    docs: DataFrame
    block_tokens: int
    quotas: DataFrame
    shares: DataFrame

    def spans(self) -> DataFrame:
        """Return the exact word spans: ``shard``, ``doc_id``, ``lap``, zero-based ``first_word`` and ``n_words``."""
        size, epoch = F.col("size"), F.col("lap")
        doc_epochs = self.shares.filter("taken > 0").withColumn(
            "lap", F.explode(F.expr("sequence(0, (taken - 1) div size)"))
        )
        block_ranges = self.quotas.groupBy(source_key().alias("stratum")).agg(
            F.collect_list(F.struct("shard", "first_block", "blocks")).alias("ranges")
        )
        doc_start = epoch * F.col("source_size") + F.col("offset")
        span_start = F.greatest(doc_start, F.col("first_block") * self.block_tokens)
        span_end = F.least(
            doc_start + F.least(size, F.col("taken") - epoch * size),
            (F.col("first_block") + F.col("blocks")) * self.block_tokens,
        )
        overlaps = (
            join_lookup(doc_epochs, block_ranges, ["stratum"], "inner")
            .select("*", F.inline("ranges"))
            .filter(span_start < span_end)
        )
        span_columns = (span_start - doc_start).alias("first_word"), (
            span_end - span_start
        ).alias("n_words")
        return overlaps.select("shard", "doc_id", "lap", *span_columns)

    def documents(self) -> DataFrame:
        """Return one whole row per sampled copy. A partial copy is included if it covers at least half the text."""
        repeats = F.expr("int((2 * taken + size) div (2 * greatest(size, 1)))")
        return join_decisions(
            self.docs,
            self.shares.select(F.explode(F.array_repeat("key", repeats)).alias("key")),
        )


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(
        F.regexp_count("text", F.lit(f"[^{WHITESPACE_CHARS}]+")), F.lit(0)
    ).cast("bigint")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, with sources in code-point order, null last."""
    sources = checkpoint_dataframe(
        with_range_slice(
            docs.select("source", source_key().alias("stratum")).distinct(), ["stratum"]
        )
    )
    numbered = with_offset(
        sources.withColumnRenamed(SLICE_COLUMN, "part"),
        [],
        F.col("part"),
        ["stratum"],
        F.lit(1),
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("offset") % len(weights)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def _with_targets(sources: DataFrame, budget: float) -> DataFrame:
    """Add ``target`` by splitting the budget by ``weight`` and redistributing any excess over a source's ``limit``."""
    scale, prev_uncapped_weight = 0.0, None
    while True:
        is_capped = F.col("weight") * scale >= F.col("limit")
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, F.col("limit"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or (
            prev_uncapped_weight is not None and uncapped_weight >= prev_uncapped_weight
        ):
            return sources.withColumn(
                "target",
                F.least(F.col("weight") * scale, F.col("limit").cast("double")),
            )
        scale = max(scale, (budget - (capped_tokens or 0)) / uncapped_weight)
        prev_uncapped_weight = uncapped_weight


def _apportion(
    sources: DataFrame, num_blocks: int, block_tokens: int, shards: int
) -> DataFrame:
    """Compute per-shard quotas from the ``num_blocks`` highest quotients. No source gets a block beyond its limit.

    Only quotients near each shard boundary are ranked, so the cost does not grow with the number of blocks.
    """
    target_blocks = F.col("target") / block_tokens
    shard_end = F.col("end")
    total_blocks = max(num_blocks, 1)
    # Rounding error is at most half a block per source, which bounds how far a block can be from its ideal position.
    slack = sources.count() + 1
    guaranteed_blocks = F.floor(
        target_blocks * F.greatest(shard_end - slack, F.lit(0)) / total_blocks
    )
    max_position = (
        F.when(shard_end + slack < num_blocks, shard_end).otherwise(total_blocks)
        + slack
    ) / total_blocks
    max_blocks = F.least(
        F.ceil(target_blocks * max_position) + 1, F.ceil(F.col("limit") / block_tokens)
    )
    boundaries = (
        sources.filter("target > 0")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .withColumn(
            "end", F.expr(f"((shard + 1L) * {num_blocks} + {shards - 1}) div {shards}")
        )
        .withColumn("sure", guaranteed_blocks)
    )
    unallocated = boundaries.groupBy("shard").agg(
        (F.max("end") - F.sum("sure")).alias("open")
    )
    # The sort key ``turn`` is the inverse of the quotient, scaled to be uniform from 0 to about 1.
    quotients = boundaries.withColumn(
        "won", F.explode(F.sequence("sure", max_blocks - 1))
    ).select(
        "shard",
        "source",
        "stratum",
        "sure",
        ((2 * F.col("won") + 1) / (2 * target_blocks)).alias("turn"),
    )
    ranked = with_offset(
        quotients,
        ["shard"],
        uniform_slice_id(F.col("turn"), num_blocks),
        ["turn", "stratum"],
        F.lit(1),
    )
    cumulative = (
        ranked.join(F.broadcast(unallocated), "shard")
        .groupBy("shard", "source")
        .agg((F.max("sure") + F.count_if(F.col("offset") < F.col("open"))).alias("won"))
        .withColumn(
            "first_block",
            F.lag("won", default=0).over(Window.partitionBy("source").orderBy("shard")),
        )
    )
    quotas = cumulative.select(
        "shard",
        "source",
        (F.col("won") - F.col("first_block")).alias("blocks"),
        "first_block",
    )
    return checkpoint_dataframe(quotas.filter("blocks > 0"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    shards: int = NUM_SHARDS,
    block_tokens: int | None = None,
    seed: int = 0,
) -> MixingResult:
    """Sample ``share`` times the word count of ``docs`` according to ``weights``, a table of ``source`` and ``weight``.

    Each source's target is capped at ``max_repeats`` times its size, and its allocation is within about one block
    of the target. Null is treated as a regular source. Sources without a positive weight and texts without words
    contribute nothing. Duplicate rows count separately. Ties between quotients are broken by source in code-point
    order. Empty input produces an empty mixture.
    """
    key = row_key(docs).alias("key")
    stratum = source_key().alias("stratum")
    doc_sizes = checkpoint_dataframe(
        docs.select(key, "doc_id", "source", stratum, word_count().alias("size"))
    )
    sources = checkpoint_dataframe(
        doc_sizes.groupBy("stratum", "source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
        .join(
            weights.groupBy(stratum).agg(
                F.max("weight").cast("double").alias("weight")
            ),
            "stratum",
            "left",
        )
        .withColumns(
            {
                "weight": F.greatest("weight", F.lit(0.0)),
                "limit": F.col("source_size") * max_repeats,
            }
        )
    )
    num_rows, num_words = sources.agg(F.sum("rows"), F.sum("source_size")).first()
    sources = _with_targets(sources, share * (num_words or 0))
    budget, min_target = (
        sources.filter("target > 0")
        .agg(F.sum("target"), F.min("target"))
        .fillna(0)
        .first()
    )
    if block_tokens is None:
        default_block_tokens = min(
            min_target / BLOCKS_IN_SMALLEST_TARGET, budget / MIN_BLOCKS
        )
        block_tokens = max(1, int(default_block_tokens))
    quotas = _apportion(sources, round(budget / block_tokens), block_tokens, shards)

    source_blocks = quotas.groupBy(stratum).agg(F.sum("blocks").alias("blocks"))
    allocated_tokens = F.least(
        F.coalesce("blocks", F.lit(0)) * block_tokens, F.col("limit")
    ).alias("granted")
    allocations = checkpoint_dataframe(
        sources.join(source_blocks, "stratum", "left").select(
            "stratum", "source_size", "target", allocated_tokens
        )
    )
    shuffled = doc_sizes.withColumn("draw", uniform_draw(f"mixing {seed}", "key"))
    doc_offsets = with_offset(
        shuffled,
        ["stratum"],
        uniform_slice_id(F.col("draw"), num_rows or 0),
        ["draw", "key"],
        F.col("size"),
    )
    full_epochs = F.expr("granted div greatest(source_size, 1)")
    remaining_tokens = (
        F.col("granted") - full_epochs * F.col("source_size") - F.col("offset")
    )
    sampled_tokens = full_epochs * F.col("size") + F.greatest(
        F.lit(0), F.least(remaining_tokens, "size")
    )
    shares = join_lookup(
        doc_offsets, allocations, ["stratum"], "inner", keys_like=doc_sizes
    ).withColumn("taken", sampled_tokens)
    return MixingResult(docs, block_tokens, quotas, shares)
