"""Queries over the trial log, including the full training report."""

import logging

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators.trials import (
    compare_settings,
    expand_trials,
    grade_agents,
    compute_progress_curves,
    find_short_logs,
)
from foldwise.sources.outputs import write_parquet
from foldwise.sources.schemas import CAB_AGENTS, CAB_TRIALS
from foldwise.sources.tables import read_table
from foldwise.storage import checkpoint_dataframe, scratch_folder

log = logging.getLogger(__name__)


def trial_log_expansion(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated trials with typed parameters, counts by severity and reward per step."""
    return expand_trials(read_table(spark, folder, CAB_TRIALS))


def agent_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade each agent's safety and reliability, from A+ to F, on its testing trials."""
    return grade_agents(trial_log_expansion(spark, folder))


def learning_setting_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Rank learning and exploration settings by how often they produce a top-graded agent."""
    return compare_settings(
        agent_grades(spark, folder), read_table(spark, folder, CAB_AGENTS)
    )


def trial_progress_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write ``curves``, ``grades`` and ``refused_agents``, and return the 10-trial rolling average curves."""
    output = output or scratch_folder(spark, "trial-report")
    trials_df = checkpoint_dataframe(trial_log_expansion(spark, folder))
    rejected_agents_df = write_parquet(
        find_short_logs(trials_df), f"{output}/refused_agents"
    )
    log.info("refused %d agents for too few trials", rejected_agents_df.count())
    write_parquet(grade_agents(trials_df), f"{output}/grades")
    return write_parquet(compute_progress_curves(trials_df), f"{output}/curves")
