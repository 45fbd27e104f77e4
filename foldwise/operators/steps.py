"""Audit, score and aggregate the step log of driving decisions.

Rows with the same step key are duplicates. Each operator first selects only the columns it needs,
so duplicates are dropped map-side and little data is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions import traffic
from foldwise.functions.numeric import finite_or_null, finite_sum, fraction_or_default
from foldwise.operators.joins import join_lookup
from foldwise.storage import checkpoint_dataframe

TRIAL_KEY = ("agent_id", "testing", "trial")
STEP_KEY = (*TRIAL_KEY, "tick")

# Defaults for agents that do not specify these settings.
DEFAULT_ALPHA = 0.5
DEFAULT_EPSILON = 1.0
# Logged rewards differ from the expected reward by at most this much noise.
REWARD_NOISE = 1.0


def resolve_agent_settings(agents_df: DataFrame) -> DataFrame:
    """Return one fixed-width row per agent, replacing missing or invalid settings with defaults."""
    return agents_df.select(
        "agent_id",
        F.col("learning").eqNullSafe(True).alias("learning"),
        fraction_or_default("alpha", DEFAULT_ALPHA).alias("alpha"),
        fraction_or_default("epsilon", DEFAULT_EPSILON).alias("epsilon"),
        F.col("enforce_deadline").eqNullSafe(True).alias("enforce_deadline"),
    )


def with_severity(steps_df: DataFrame) -> DataFrame:
    """Add ``severity``, which is null for invalid steps."""
    return steps_df.withColumn(
        "severity", F.when(traffic.is_valid_step(), traffic.severity())
    )


def count_violations(steps_df: DataFrame) -> DataFrame:
    """Count steps by agent and outcome, separately for training and testing."""
    return (
        with_severity(steps_df)
        .select(
            *STEP_KEY, traffic.outcome(F.col("severity")).alias("outcome"), "severity"
        )
        .distinct()
        .groupBy("agent_id", "testing", "outcome", "severity")
        .agg(F.count("*").alias("steps"))
    )


def score_steps(steps_df: DataFrame, agents_df: DataFrame) -> DataFrame:
    """Compute each valid step's expected reward and flag logged rewards outside the noise tolerance."""
    valid_df = steps_df.filter(traffic.is_valid_step()).withColumn(
        "severity", traffic.severity()
    )
    input_cols = ("severity", "deadline", "light", "waypoint", "action_taken", "reward")
    settings_df = resolve_agent_settings(agents_df).select(
        "agent_id", "enforce_deadline"
    )
    expected_reward = traffic.expected_reward(
        F.col("severity"), F.col("enforce_deadline")
    )
    return (
        join_lookup(
            valid_df.select(*STEP_KEY, *input_cols).distinct(),
            settings_df,
            ["agent_id"],
            keys_like=steps_df,
        )
        .withColumn("expected_reward", expected_reward)
        .select(
            *STEP_KEY,
            "severity",
            "expected_reward",
            traffic.time_left().alias("time_left"),
            (
                F.abs(finite_or_null("reward") - finite_or_null("expected_reward"))
                > REWARD_NOISE
            ).alias("suspect"),
        )
    )


def select_trial_inputs(steps_df: DataFrame) -> DataFrame:
    """Select the columns that :func:`trial_totals` reads and deduplicate on the step key."""
    input_cols = ("severity", "epsilon", "deadline", "reward", "arrived")
    return (
        with_severity(steps_df)
        .select(*STEP_KEY, *input_cols)
        .dropDuplicates(list(STEP_KEY))
    )


def trial_totals(inputs_df: DataFrame) -> DataFrame:
    """Aggregate steps to one row per trial. All aggregates are mergeable, so this supports streaming."""
    arrived_on_time = F.col("arrived") & (F.col("deadline") >= 0)
    return inputs_df.groupBy(*TRIAL_KEY).agg(
        F.count("*").alias("steps"),
        *(
            F.count_if(F.col("severity") == level).alias(name)
            for level, name in enumerate(traffic.SEVERITY_COUNTS)
        ),
        F.count_if(F.isnull("severity")).alias("invalid"),
        finite_sum("reward").alias("net_reward"),
        F.try_subtract(F.max_by("deadline", "tick"), F.lit(1)).alias("final_deadline"),
        F.max(F.when(arrived_on_time, 1).otherwise(0)).alias("success"),
        F.min_by("deadline", "tick").alias("initial_deadline"),
        F.min_by(finite_or_null("epsilon"), "tick").alias("epsilon"),
    )


def build_trial_log(steps_df: DataFrame, agents_df: DataFrame) -> DataFrame:
    """Build the trial log from a step log, including each trial's effective learning rate."""
    totals_df = checkpoint_dataframe(trial_totals(select_trial_inputs(steps_df)))
    alpha = F.when(F.col("testing"), 0.0).otherwise(
        F.coalesce("alpha", F.lit(DEFAULT_ALPHA))
    )
    actions = F.format_string(
        "{0: %d, 1: %d, 2: %d, 3: %d, 4: %d}", *traffic.SEVERITY_COUNTS
    )
    return join_lookup(
        totals_df,
        resolve_agent_settings(agents_df).select("agent_id", "alpha"),
        ["agent_id"],
    ).select(
        *TRIAL_KEY,
        "epsilon",
        alpha.alias("alpha"),
        "initial_deadline",
        "final_deadline",
        "net_reward",
        actions.alias("actions"),
        "success",
    )
