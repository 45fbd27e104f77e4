"""Incrementally update tables from the stream of driving steps."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from foldwise.operators.steps import TRIAL_KEY, select_trial_inputs, trial_totals
from foldwise.sources.outputs import UpsertTable
from foldwise.sources.value_store import ActionValueStore


def get_totals_table(folder: str) -> UpsertTable:
    return UpsertTable(f"{folder}/totals", TRIAL_KEY)


def upsert_trial_totals(steps: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert trial totals into :func:`get_totals_table`. Steps are deduplicated, and late steps are never dropped.

    The key of every step stays in the state store. There is no watermark, so files may arrive in any order.
    """
    return (
        trial_totals(select_trial_inputs(steps))
        .writeStream.outputMode("update")
        .foreachBatch(get_totals_table(folder).upsert)
        .option("checkpointLocation", f"{folder}/progress")
    )


def upsert_action_values(
    steps: DataFrame, agents: DataFrame, store: ActionValueStore
) -> DataStreamWriter:
    """Merge each micro-batch into the store.

    The history needed for late steps is kept in a table rather than in keyed streaming state, where a
    high-volume agent would be a hot key with all its steps in a single task.
    """
    writer = steps.writeStream.foreachBatch(lambda batch, _: store.merge(batch, agents))
    return writer.option("checkpointLocation", f"{store.folder}/progress")
