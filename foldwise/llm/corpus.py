"""Corpus table specs, row keys, and bounded sampling of classifier training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.draws import uniform_draw
from foldwise.operators.joins import join_lookup
from foldwise.running import get_compute_partition_count
from foldwise.sources.schemas import TableSpec
from foldwise.storage import checkpoint_dataframe

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    key="doc_id",
)
LABELS = TableSpec("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = TableSpec(
    "benchmark", {"item_id": "bigint", "text": "string"}, key="item_id"
)

# Space, tab, line feed, vertical tab, form feed and carriage return, for use inside a character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
COPIES_PER_TASK = 100_000


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that it resolves even if it contains special characters."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def source_key() -> Column:
    """Return a non-null key for ``source`` that preserves its sort order, with nulls last."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("-"))


def row_key(rows: DataFrame) -> Column:
    """Return a 128-bit hash of all columns, which identifies a row without requiring an id."""
    columns = [F.col(quote_identifier(name)) for name in rows.columns]
    hash_inputs = [
        expr for column in columns for expr in (column.isNull(), column.cast("string"))
    ]
    return F.struct(
        *(F.xxhash64(F.lit(half), *hash_inputs).alias(half) for half in ("high", "low"))
    )


def unpacked(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct column and append ``extra_cols``, which replace fields of the same name."""
    fields = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in fields),
        *(extra_cols[name].alias(name) for name in extra_cols),
    )


def replicate_rows(rows: DataFrame) -> DataFrame:
    """Repeat each row ``count`` times, numbering ``copy`` from 1. A hot ``key`` is spread over several tasks."""
    chunks = rows.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "count", F.lit(COPIES_PER_TASK)))
    )
    overflow = chunks.filter("copy > 1").repartition(
        get_compute_partition_count(rows.sparkSession), "key", "copy"
    )
    chunk_end = F.least(F.col("copy") + COPIES_PER_TASK - 1, "count")
    return (
        chunks.filter("copy = 1")
        .union(overflow)
        .withColumn("copy", F.explode(F.sequence("copy", chunk_end)))
        .drop("count")
    )


def _salted_join(
    keyed: DataFrame, decisions: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Join ``hot_keys`` only, salting each key's decisions into ``lots`` buckets and replicating its row to each."""
    salt = F.explode(F.sequence(F.lit(0), F.col("lots") - 1)).alias("lot")
    replicated = (
        join_lookup(keyed, hot_keys, ["key"], "inner")
        .dropDuplicates(["key"])
        .select("key", "row", salt)
    )
    salted = join_lookup(decisions, hot_keys, ["key"], "inner").withColumn(
        "lot", F.pmod(F.xxhash64("serial"), "lots")
    )
    # Decisions are small until joined to texts, so Spark would otherwise broadcast them or coalesce their partitions.
    salted = salted.repartition(
        get_compute_partition_count(keyed.sparkSession), "key", "lot"
    )
    return salted.join(replicated.hint("merge"), ["key", "lot"])


def join_decisions(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join each decision to the row whose :func:`row_key` equals its ``key``, adding the decision's other columns.

    Operators compute decisions on narrow tables and call this last, so that texts are shuffled only once. A row
    with more than ``COPIES_PER_TASK`` decisions is spread over several tasks by a salted join.
    """
    extra_cols = {
        name: F.col("decision")[name] for name in decisions.columns if name != "key"
    }
    keyed = rows.select(row_key(rows).alias("key"), F.struct("*").alias("row"))
    row_id = F.monotonically_increasing_id().alias("serial")
    decisions = checkpoint_dataframe(
        decisions.select("key", F.struct("*").alias("decision"), row_id)
    )
    num_salts = F.ceil(F.count("*") / COPIES_PER_TASK).alias("lots")
    hot_keys = checkpoint_dataframe(
        decisions.groupBy("key").agg(num_salts).filter("lots > 1")
    )
    non_skewed = join_lookup(decisions, hot_keys, ["key"], "left_anti")
    joined = unpacked(
        keyed.dropDuplicates(["key"]).join(non_skewed, "key"), **extra_cols
    )
    return (
        joined.union(unpacked(_salted_join(keyed, decisions, hot_keys), **extra_cols))
        if hot_keys.count()
        else joined
    )


def sample_examples(
    docs: DataFrame, labels: DataFrame, size: int, balanced: bool = False
) -> DataFrame:
    """Sample up to ``size`` distinct labelled texts as ``doc_id``, ``text``, ``label`` and the text hash ``digest``.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null id, text or label are dropped. Duplicate texts
    count once, keeping the smallest id and that id's smallest label. Sampling depends only on the texts;
    ``balanced`` favours rare labels so that each gets about the same share.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("digest")).dropna()
    labelled = texts.drop("text").join(
        labels.select("doc_id", "label").dropna().distinct(), "doc_id"
    )
    deduped = labelled.groupBy("digest").agg(
        F.min(F.struct("doc_id", "label")).alias("first")
    )
    deduped = deduped.select("digest", "first.*")
    priority = uniform_draw("examples", "digest")
    if balanced:
        deduped = checkpoint_dataframe(deduped)
        deduped = join_lookup(deduped, deduped.groupBy("label").count(), ["label"])
        priority = priority * F.col("count")
    sampled = (
        deduped.orderBy(priority, "digest")
        .limit(size)
        .select("doc_id", "digest", "label")
    )
    return checkpoint_dataframe(
        texts.join(F.broadcast(sampled), ["doc_id", "digest"]).dropDuplicates(
            ["digest"]
        )
    )
