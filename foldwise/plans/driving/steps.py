"""Queries over the step log and the position log."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.junctions import sensed_traffic
from foldwise.operators.steps import score_steps, build_trial_log, count_violations
from foldwise.sources.schemas import CAB_AGENTS, CAB_POSITIONS, CAB_STEPS
from foldwise.sources.tables import read_table
from foldwise.sources.trial_logs import write_trial_logs
from foldwise.storage import scratch_folder
from foldwise.streaming.landing import run_available_now, replay_in_batches
from foldwise.streaming.steps import upsert_trial_totals, get_totals_table

REPLAY_BATCHES = 3


def read_steps_and_agents(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, CAB_STEPS), read_table(spark, folder, CAB_AGENTS)


def replayed_steps(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """Replay the step log in batches by ``received_at`` range, yielding the stream after each batch lands."""
    arrival_time = F.col("received_at").cast("timestamp")
    steps_df = read_table(spark, folder, CAB_STEPS)
    return replay_in_batches(
        steps_df,
        CAB_STEPS,
        arrival_time,
        scratch_folder(spark, "steps"),
        REPLAY_BATCHES,
    )


def step_violation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each step against the traffic rules and count the outcomes per agent."""
    return count_violations(read_table(spark, folder, CAB_STEPS))


def step_reward_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the expected reward for each valid step to detect corrupted rewards in the log."""
    return score_steps(*read_steps_and_agents(spark, folder))


def junction_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Return the oncoming, left and right traffic observed by each vehicle at each tick."""
    return sensed_traffic(read_table(spark, folder, CAB_POSITIONS))


def trial_log_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate steps into trials and write each agent's trials to ``trial_logs`` as CSV."""
    trials_df = build_trial_log(*read_steps_and_agents(spark, folder))
    write_trial_logs(
        trials_df, f"{output or scratch_folder(spark, 'export')}/trial_logs"
    )
    return trials_df


def stream_trial_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the steps into running totals per trial, restarting the query between batches."""
    store_folder = scratch_folder(spark, "trial-totals")
    for steps_df in replayed_steps(spark, folder):
        run_available_now(upsert_trial_totals(steps_df, store_folder))
    return (
        get_totals_table(store_folder).read(spark).drop("initial_deadline", "epsilon")
    )
