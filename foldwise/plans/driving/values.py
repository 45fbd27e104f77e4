"""Queries over the action values (Q-values) and policies learned from the step log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.action_values import (
    STATE_KEY,
    assign_actions,
    audit_policy,
    best_actions,
    prepare_learning_steps,
    replay_steps,
    format_report_blocks,
    build_agent_reports,
    decode_states,
    explode_action_values,
)
from foldwise.plans.driving.steps import replayed_steps, read_steps_and_agents
from foldwise.sources.outputs import write_text
from foldwise.sources.schemas import CAB_AGENTS
from foldwise.sources.tables import read_table
from foldwise.sources.value_store import ActionValueStore
from foldwise.storage import checkpoint_dataframe, scratch_folder
from foldwise.streaming.landing import run_available_now
from foldwise.streaming.steps import upsert_action_values

RECENT_HOURS = 168


def _states(spark: SparkSession, folder: str) -> DataFrame:
    return replay_steps(prepare_learning_steps(*read_steps_and_agents(spark, folder)))


def action_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Q-values of all four actions for each state visited by a learning agent."""
    return explode_action_values(_states(spark, folder))


def greedy_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each agent's highest-valued action for each visited state, including ties."""
    policy_columns = (
        F.explode("best").alias("action"),
        "q",
        F.size("best").alias("tied"),
    )
    return decode_states(
        best_actions(_states(spark, folder)).select(*STATE_KEY, *policy_columns)
    )


def policy_safety_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the traffic rule compliance of each agent's learned policy with its logged actions on the same steps."""
    steps_df, _ = read_steps_and_agents(spark, folder)
    return audit_policy(steps_df, _states(spark, folder))


def action_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Select an epsilon-greedy action for each logged step, using the exploration rate in effect at that step."""
    return assign_actions(*read_steps_and_agents(spark, folder), _states(spark, folder))


def action_value_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each agent's Q-values to ``value_reports`` as text and return the formatted block for each state."""
    blocks_df = format_report_blocks(checkpoint_dataframe(_states(spark, folder)))
    output = output or scratch_folder(spark, "export")
    write_text(
        build_agent_reports(blocks_df), f"{output}/value_reports", per=["agent_id"]
    )
    return blocks_df


def action_value_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Store Q-values as of a week before the log ends, merge in later steps and report each row's change type."""
    steps_df, agents_df = read_steps_and_agents(spark, folder)
    cutoff = F.max("received_at") - F.expr(f"INTERVAL {RECENT_HOURS} HOURS")
    cutoff = F.lit(steps_df.agg(cutoff.cast("string")).first()[0]).cast("timestamp_ntz")
    store = ActionValueStore(scratch_folder(spark, "action-values"))
    initial_version = store.merge(
        steps_df.filter(F.col("received_at") <= cutoff), agents_df
    )
    store.merge(steps_df.filter(F.col("received_at") > cutoff), agents_df)

    before_df = store.states(spark, initial_version).toDF(
        *STATE_KEY, "q_before", "updates_before"
    )
    change_type = (
        F.when(F.isnull("updates_before"), "inserted")
        .when(F.col("updates") > F.col("updates_before"), "updated")
        .otherwise("unchanged")
    )
    comparison_df = explode_action_values(
        before_df.join(store.states(spark), list(STATE_KEY), "right")
    )
    return comparison_df.withColumn("change", change_type).drop("updates_before")


def stream_action_values(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the steps into the action value store, restarting the query between batches."""
    agents_df = read_table(spark, folder, CAB_AGENTS)
    store = ActionValueStore(scratch_folder(spark, "action-values"))
    for steps_df in replayed_steps(spark, folder):
        run_available_now(upsert_action_values(steps_df, agents_df, store))
    return explode_action_values(store.states(spark))
