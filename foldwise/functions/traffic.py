"""Column expressions that apply the traffic rules and reward schedule to step log rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions.text import decode

MOVES = ("none", "forward", "left", "right")
LIGHTS = ("red", "green")

# Report count names, outcome labels and rewards, indexed by severity level.
SEVERITY_COUNTS = ("good", "minor", "major", "minor_acc", "major_acc")
FAULTS = {
    1: "minor_violation",
    2: "major_violation",
    3: "minor_accident",
    4: "major_accident",
}
FAULT_REWARDS = {1: -5.0, 2: -10.0, 3: -20.0, 4: -40.0}


def is_valid_step() -> Column:
    """Check that the light and all five move columns exactly match allowed values."""
    move_cols = ("waypoint", "oncoming", "from_left", "from_right", "action_taken")
    return F.expr(
        " AND ".join(
            [f"light IN {LIGHTS}", *(f"{column} IN {MOVES}" for column in move_cols)]
        )
    )


def severity() -> Column:
    """Return the action's severity, from 0 (legal) to 4 (major accident). Assumes a valid step."""
    return F.expr("""
        CASE WHEN light = 'red' THEN
            CASE WHEN action_taken = 'none' THEN 0
                 WHEN action_taken = 'right' THEN if(from_left = 'forward', 3, 0)
                 WHEN 'forward' IN (from_left, from_right) THEN 4
                 WHEN action_taken = 'left' AND oncoming = 'right' THEN 4
                 ELSE 2 END
        WHEN action_taken = 'left' AND oncoming IN ('forward', 'right') THEN 3
        WHEN action_taken = 'none' AND oncoming != 'left' THEN 1
        ELSE 0 END""")


def outcome(severity_level: Column) -> Column:
    """Return the outcome label for a step with the given severity, or 'invalid' if the severity is null."""
    return (
        F.when(severity_level.isNull(), "invalid")
        .when(severity_level > 0, decode(severity_level, FAULTS))
        .when(F.col("action_taken") == F.col("waypoint"), "followed")
        .when(F.col("action_taken") == "none", F.concat(F.lit("idled_"), "light"))
        .otherwise("off_route")
    )


def _allowed_ticks() -> Column:
    total = F.col("tick").cast("double") + F.col("deadline")
    return F.when(total > 0, total)


def time_left() -> Column:
    """Return the percentage of the trial's ticks remaining after the step."""
    return 100 * (F.col("deadline") - 1.0) / _allowed_ticks()


def expected_reward(severity_level: Column, deadline_enforced: Column) -> Column:
    """Return the reward before noise. Legal steps earn less as an enforced deadline approaches."""
    time_penalty = (F.pow(10.0, F.col("tick") / _allowed_ticks()) - 1) / 9
    base_reward = F.when(
        outcome(severity_level).isin("followed", "idled_red"), 2.0
    ).otherwise(1.0)
    penalty = F.when(deadline_enforced, time_penalty).otherwise(0.0)
    return F.coalesce(decode(severity_level, FAULT_REWARDS), base_reward - penalty)
