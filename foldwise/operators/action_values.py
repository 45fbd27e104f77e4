"""Learn action values (Q-values) from logged steps and use them to select actions.

Replaying ``q = (1 - alpha) * q + alpha * reward`` from 0 gives each reward a final weight of
``alpha * (1 - alpha) ** n``, where ``n`` is the number of subsequent updates. The replay is therefore
a weighted sum that can be range-partitioned, regardless of the length of an agent's history.

A *state table* has one row per agent and ``state``, with arrays ``q`` and ``updates`` ordered by
``MOVES``. The 128 possible states are encoded as integers and decoded only for output.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.draws import random_choice, uniform_draw
from foldwise.functions.numeric import is_finite
from foldwise.functions.text import category_index
from foldwise.functions.traffic import (
    LIGHTS,
    MOVES,
    SEVERITY_COUNTS,
    is_valid_step,
    severity,
)
from foldwise.functions.vectors import nested_literal
from foldwise.operators.joins import join_lookup
from foldwise.operators.ordering import SLICE_COLUMN, with_range_slice
from foldwise.operators.steps import STEP_KEY, resolve_agent_settings
from foldwise.running import repartition_and_group
from foldwise.storage import checkpoint_dataframe

# The columns that make up an agent's state, and the allowed values of each.
STATE = {"waypoint": MOVES, "light": LIGHTS, "oncoming": MOVES, "from_left": MOVES}
STATE_KEY = ("agent_id", "state")

# Values that differ only by floating-point summation error are treated as ties.
TIE_TOLERANCE = 1e-13


def _encode_state() -> Column:
    state_id = F.lit(0)
    for column, categories in STATE.items():
        state_id = state_id * len(categories) + category_index(column, categories)
    return state_id.alias("state")


def decode_states(states: DataFrame) -> DataFrame:
    """Replace the encoded ``state`` with its four categorical columns."""
    state_values = nested_literal(
        list(product(*STATE.values())), "array<array<string>>"
    )[F.col("state")]
    state_cols = (state_values[idx].alias(name) for idx, name in enumerate(STATE))
    return states.select("agent_id", *state_cols, *states.drop(*STATE_KEY).columns)


def prepare_learning_steps(steps: DataFrame, agents: DataFrame) -> DataFrame:
    """Return the valid, deduplicated steps of learning agents, joined with each agent's ``alpha``.

    A testing step only records that its state was visited. Its other values are set to null, so testing
    steps deduplicate to one row per state.
    """
    update_cols = {"action": category_index("action_taken", MOVES)} | {
        n: F.col(n) for n in ("trial", "tick", "reward")
    }
    valid_steps = steps.filter(is_valid_step() & is_finite("reward")).select(
        "agent_id",
        _encode_state(),
        *(
            F.when(~F.col("testing"), value).alias(name)
            for name, value in update_cols.items()
        ),
    )
    learning_agents = (
        resolve_agent_settings(agents).filter("learning").select("agent_id", "alpha")
    )
    return join_lookup(
        valid_steps.distinct(), learning_agents, ["agent_id"], "inner", keys_like=steps
    )


def replay_steps(learning_steps: DataFrame, *extra_keys: str) -> DataFrame:
    """Build a state table by replaying the output of :func:`prepare_learning_steps` in trial and tick order."""
    group_keys = (*STATE_KEY, *extra_keys)
    decay = 1 - F.col("alpha")
    newest_first = Window.partitionBy(*group_keys, "action", SLICE_COLUMN).orderBy(
        F.desc("trial"), F.desc("tick")
    )
    weight = F.col("alpha") * F.pow(decay, F.row_number().over(newest_first) - 1)
    slice_totals = (
        with_range_slice(learning_steps, [*group_keys, "action", "trial", "tick"])
        .withColumn("q", weight * F.col("reward"))
        .groupBy(*group_keys, "action", SLICE_COLUMN, "alpha")
        .agg(F.sum("q").alias("q"), F.count("*").alias("updates"))
        .repartition(*STATE_KEY)
    )
    remaining_updates = F.sum("updates").over(
        Window.partitionBy(*group_keys, "action").orderBy(F.desc(SLICE_COLUMN))
    )

    def sum_by_action(name: str) -> Column:
        sums = (
            F.expr(f"sum(if(action = {action}, {name}, 0))")
            for action in range(len(MOVES))
        )
        return F.array(*sums).alias(name)

    return (
        slice_totals.withColumn(
            "q", F.col("q") * F.pow(decay, remaining_updates - F.col("updates"))
        )
        .groupBy(*group_keys)
        .agg(sum_by_action("q"), sum_by_action("updates"))
    )


def compute_state_updates(
    states: DataFrame, applied_steps: DataFrame, new_steps: DataFrame
) -> DataFrame:
    """Return the state table rows to upsert for ``new_steps``.

    Only each state's *tail* is replayed: the ``applied_steps`` at or after its earliest new step. The tail is
    empty unless a step arrives late or is a duplicate. Its contribution is subtracted from the stored value,
    the remainder is decayed once per new step, and the tail is reapplied with the new steps merged in order.
    """
    event_time = F.when(F.isnotnull("action"), F.struct("trial", "tick"))
    replay_starts = checkpoint_dataframe(
        new_steps.groupBy(*STATE_KEY).agg(F.min(event_time).alias("start"))
    )
    tail_steps = (
        join_lookup(applied_steps, replay_starts, STATE_KEY, "inner")
        .filter(event_time >= F.col("start"))
        .drop("start")
    )
    replay_input = tail_steps.withColumn("revised", F.explode(F.lit([False, True])))
    replay_input = replay_input.unionByName(
        new_steps.withColumn("revised", F.lit(True))
    ).distinct()
    stats = F.struct("q", "updates")
    is_revised = F.col("revised")
    replayed = (
        replay_steps(
            replay_input.withColumn("keep", 1 - F.col("alpha")), "keep", "revised"
        )
        .groupBy(*STATE_KEY, "keep")
        .agg(
            F.max(F.when(~is_revised, stats)).alias("old"),
            F.max(F.when(is_revised, stats)).alias("new"),
        )
    )

    def element_sql(array_col: str, action: int) -> str:
        return f"coalesce({array_col}[{action}], 0)"

    q_values, update_counts = [], []
    for action in range(len(MOVES)):
        stored_q = element_sql("q", action)
        num_added = f"{element_sql('new.updates', action)} - {element_sql('old.updates', action)}"
        decayed_q = (
            f"({stored_q} - {element_sql('old.q', action)}) * pow(keep, {num_added})"
        )
        q_values.append(
            F.expr(
                f"if({num_added} = 0, {stored_q}, {decayed_q} + {element_sql('new.q', action)})"
            )
        )
        update_counts.append(F.expr(f"{element_sql('updates', action)} + {num_added}"))
    return (
        replayed.join(states, list(STATE_KEY), "left")
        .filter(~F.array(*update_counts).eqNullSafe(F.col("updates")))
        .select(
            *STATE_KEY,
            F.array(*q_values).alias("q"),
            F.array(*update_counts).alias("updates"),
        )
    )


def explode_action_values(states: DataFrame) -> DataFrame:
    """Decode a state table and explode its arrays into one row per state and ``action``."""
    value_cols = (
        F.col(name)[F.col("place")].alias(name)
        for name in states.drop(*STATE_KEY).columns
    )
    exploded = states.select(
        "*", F.posexplode(F.lit(list(MOVES))).alias("place", "action")
    )
    return decode_states(exploded.select(*STATE_KEY, "action", *value_cols))


def best_actions(states: DataFrame) -> DataFrame:
    """Return each state's maximum ``q`` and the array ``best`` of all actions tied for it."""
    max_q = F.array_max("q")
    tie_threshold = max_q - TIE_TOLERANCE * F.abs(max_q)
    greedy_actions = F.filter(
        F.lit(list(MOVES)), lambda _, idx: F.col("q")[idx] >= tie_threshold
    )
    return states.select(*STATE_KEY, greedy_actions.alias("best"), max_q.alias("q"))


def assign_actions(steps: DataFrame, agents: DataFrame, states: DataFrame) -> DataFrame:
    """Choose an epsilon-greedy action for every valid step. Non-learning agents always explore."""
    logged_epsilon = F.nanvl(F.coalesce("epsilon", F.lit(0.0)), F.lit(0.0))
    epsilon = F.when(F.col("testing"), 0.0).otherwise(
        F.least(F.greatest(logged_epsilon, F.lit(0.0)), F.lit(1.0))
    )
    valid_steps = steps.filter(is_valid_step()).select(
        *STEP_KEY, _encode_state(), epsilon.alias("rate")
    )
    agent_settings = resolve_agent_settings(agents).select("agent_id", "learning")
    policy = best_actions(states).drop("q")
    enriched_steps = join_lookup(
        valid_steps.distinct(), agent_settings, ["agent_id"], keys_like=steps
    )
    enriched_steps = join_lookup(
        enriched_steps, checkpoint_dataframe(policy), STATE_KEY, keys_like=valid_steps
    )

    all_actions = F.lit(list(MOVES))
    greedy_actions = F.coalesce("best", all_actions)
    explore_rate = F.when(F.col("learning"), F.col("rate")).otherwise(1.0)
    should_explore = uniform_draw("explore", *STEP_KEY) < explore_rate
    chosen_action = random_choice(
        F.when(should_explore, all_actions).otherwise(greedy_actions),
        uniform_draw("choose", *STEP_KEY),
    )
    return enriched_steps.select(
        *STEP_KEY,
        explore_rate.alias("explore_rate"),
        F.size(greedy_actions).alias("best_actions"),
        should_explore.alias("explored"),
        chosen_action.alias("chosen"),
    )


def audit_policy(steps: DataFrame, states: DataFrame) -> DataFrame:
    """Compute, per agent in a state table, the fraction of logged steps at each severity under its greedy policy.

    Tied actions split a step's weight equally. Steps are pre-aggregated by state and traffic conditions, which
    leaves at most 512 rows per agent.
    """
    traffic_cols = ("light", "oncoming", "from_left", "from_right")
    step_count = F.col("steps")
    valid_steps = steps.filter(is_valid_step() & is_finite("reward"))
    scenario_counts = (
        valid_steps.select(
            *STEP_KEY, _encode_state(), *traffic_cols, (severity() == 0).alias("lawful")
        )
        .distinct()
        .groupBy(*STATE_KEY, *traffic_cols)
        .agg(F.count("*").alias("steps"), F.count_if("lawful").alias("lawful"))
    )
    scored_actions = (
        scenario_counts.join(best_actions(states), list(STATE_KEY))
        .select("*", F.posexplode("best").alias("choice", "action_taken"))
        .withColumn("severity", severity())
    )
    is_first_choice = F.col("choice") == 0
    severity_col = F.col("severity")
    total_steps = F.sum(F.when(is_first_choice, step_count))
    return scored_actions.groupBy("agent_id").agg(
        total_steps.alias("steps"),
        F.size(F.collect_set("state")).cast("bigint").alias("states"),
        F.size(F.collect_set(F.when(severity_col > 0, F.col("state"))))
        .cast("bigint")
        .alias("unsafe_states"),
        *(
            (
                F.sum(
                    F.when(
                        severity_col == level, step_count / F.size("best")
                    ).otherwise(0.0)
                )
                / total_steps
            ).alias(name)
            for level, name in enumerate(SEVERITY_COUNTS)
        ),
        (F.sum(F.when(is_first_choice, F.col("lawful"))) / total_steps).alias(
            "logged_good"
        ),
    )


def format_report_blocks(states: DataFrame) -> DataFrame:
    """Format each state as a text ``block``: a heading for the state, then one line per action with its Q-value."""

    def format_value(name: str) -> Column:
        return F.when(F.col(name) == "none", "None").otherwise(
            F.format_string("'%s'", name)
        )

    heading = F.format_string("(%s, (%s, %s, %s))", *map(format_value, STATE))
    lines = (
        F.format_string(f" -- {move.replace('none', 'None')} : %.2f", F.col("q")[idx])
        for idx, move in enumerate(MOVES)
    )
    return decode_states(states).select(
        "agent_id", *STATE, F.concat_ws("\n", heading, *lines).alias("block")
    )


def build_agent_reports(blocks: DataFrame) -> DataFrame:
    """Build one ``report`` per agent: a title banner followed by its sorted blocks, separated by blank lines."""
    divider = "=" * 42
    banner = F.format_string(
        f"{divider}\nLearned action values of agent %d\n{divider}", "agent_id"
    )
    text = F.concat_ws("\n\n", banner, F.sort_array(F.collect_list("block")))
    return repartition_and_group(blocks, "agent_id").agg(
        F.concat(text, F.lit("\n")).alias("report")
    )
