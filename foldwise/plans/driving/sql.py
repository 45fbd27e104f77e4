"""Straightforward DuckDB SQL equivalents of the driving queries, using full-partition windows and self-joins."""

from foldwise.functions.traffic import SEVERITY_COUNTS

_VALID_ACTIONS = "('none', 'forward', 'left', 'right')"
_STATE_KEY = "agent_id, waypoint, light, oncoming, from_left"

_SEVERITY_EXPR = """CASE
    WHEN NOT valid THEN NULL
    WHEN light = 'red' AND action_taken IN ('forward', 'left')
        AND 'forward' IN (from_left, from_right) THEN 4
    WHEN light = 'red' AND action_taken = 'left' AND oncoming = 'right' THEN 4
    WHEN light = 'red' AND action_taken IN ('forward', 'left') THEN 2
    WHEN light = 'green' AND action_taken = 'left' AND oncoming IN ('forward', 'right') THEN 3
    WHEN light = 'red' AND action_taken = 'right' AND from_left = 'forward' THEN 3
    WHEN light = 'green' AND action_taken = 'none' AND oncoming != 'left' THEN 1
    ELSE 0 END"""

_STEPS_CTE = f"""
checked AS (
    SELECT DISTINCT *, coalesce(
        light IN ('red', 'green') AND waypoint IN {_VALID_ACTIONS} AND oncoming IN {_VALID_ACTIONS}
        AND from_left IN {_VALID_ACTIONS} AND from_right IN {_VALID_ACTIONS} AND action_taken IN {_VALID_ACTIONS},
        false) AS valid
    FROM cab_steps),
steps AS (
    SELECT *, {_SEVERITY_EXPR} AS severity
    FROM checked),
agents AS (
    SELECT agent_id, coalesce(learning, false) AS learning, enforce_deadline,
        if(alpha BETWEEN 0 AND 1, alpha, 0.5) AS alpha,
        if(epsilon BETWEEN 0 AND 1, epsilon, 1) AS epsilon
    FROM cab_agents)"""

STEP_VIOLATION_AUDIT = f"""
WITH {_STEPS_CTE}
SELECT agent_id, testing, CASE
        WHEN NOT valid THEN 'invalid'
        WHEN severity > 0 THEN
            ['minor_violation', 'major_violation', 'minor_accident', 'major_accident'][severity]
        WHEN action_taken = waypoint THEN 'followed'
        WHEN action_taken = 'none' THEN 'idled_' || light
        ELSE 'off_route' END AS outcome,
    severity, count(*) AS steps
FROM steps GROUP BY ALL"""

STEP_REWARD_SCORING = f"""
WITH {_STEPS_CTE},
priced AS (
    SELECT steps.*, if(tick + deadline > 0, tick + deadline, NULL) AS total,
        if(enforce_deadline, (pow(10, tick / total) - 1) / 9, 0) AS penalty,
        CASE WHEN severity > 0 THEN [-5, -10, -20, -40][severity]
            WHEN action_taken = waypoint OR action_taken = 'none' AND light = 'red' THEN 2 - penalty
            ELSE 1 - penalty END AS expected_reward
    FROM steps LEFT JOIN agents USING (agent_id) WHERE valid)
SELECT agent_id, testing, trial, tick, severity, expected_reward,
    100 * (deadline - 1) / total AS time_left,
    if(isfinite(reward - expected_reward), abs(reward - expected_reward) > 1, NULL) AS suspect
FROM priced"""

_TOTALS_CTE = f"""{_STEPS_CTE},
totals AS (
    SELECT agent_id, testing, trial, count(*) AS steps,
        count(*) FILTER (severity = 0) AS good, count(*) FILTER (severity = 1) AS minor,
        count(*) FILTER (severity = 2) AS major, count(*) FILTER (severity = 3) AS minor_acc,
        count(*) FILTER (severity = 4) AS major_acc, count(*) FILTER (NOT valid) AS invalid,
        coalesce(sum(reward) FILTER (isfinite(reward)), 0) AS net_reward,
        last(deadline ORDER BY tick) - 1 AS final_deadline,
        max(if(arrived AND deadline >= 0, 1, 0)) AS success,
        first(deadline ORDER BY tick) AS initial_deadline,
        first(if(isfinite(epsilon), epsilon, NULL) ORDER BY tick) AS epsilon
    FROM steps GROUP BY ALL)"""

TRIAL_TOTALS = (
    f"WITH {_TOTALS_CTE} SELECT * EXCLUDE (initial_deadline, epsilon) FROM totals"
)

TRIAL_LOG = f"""
WITH {_TOTALS_CTE}
SELECT agent_id, testing, trial, totals.epsilon, if(testing, 0, coalesce(alpha, 0.5)) AS alpha,
    initial_deadline, final_deadline, net_reward,
    printf('{{0: %d, 1: %d, 2: %d, 3: %d, 4: %d}}', good, minor, major, minor_acc, major_acc)
        AS actions,
    success
FROM totals LEFT JOIN agents USING (agent_id)"""


def _action_values_sql(received_filter: str = "true") -> str:
    return f"""
WITH {_STEPS_CTE},
histories AS (
    SELECT {_STATE_KEY}, action, alpha, coalesce(
        list(reward ORDER BY trial, tick) FILTER (NOT testing AND action_taken = action), []) AS paid
    FROM steps JOIN agents USING (agent_id),
        unnest(['none', 'forward', 'left', 'right']) AS moves(action)
    WHERE learning AND valid AND isfinite(reward) AND {received_filter}
    GROUP BY ALL)
SELECT {_STATE_KEY}, action,
    list_reduce([0::DOUBLE] || paid, lambda q, reward: (1 - alpha) * q + alpha * reward) AS q,
    len(paid) AS updates
FROM histories"""


ACTION_VALUES = _action_values_sql()

GREEDY_POLICY = f"""
WITH best AS (FROM ({ACTION_VALUES}) QUALIFY q = max(q) OVER (PARTITION BY {_STATE_KEY}))
SELECT {_STATE_KEY}, action, q, (count(*) OVER (PARTITION BY {_STATE_KEY}))::INTEGER AS tied FROM best"""

_SEVERITY_RATE_EXPRS = ", ".join(
    f"sum(if(severity = {level}, weight, 0)) / sum(weight) AS {name}"
    for level, name in enumerate(SEVERITY_COUNTS)
)

POLICY_SAFETY_AUDIT = f"""
WITH {_STEPS_CTE},
replaced AS (
    SELECT steps.* EXCLUDE (action_taken, severity), severity AS logged, action AS action_taken, 1 / tied AS weight
    FROM steps JOIN ({GREEDY_POLICY}) USING ({_STATE_KEY}) WHERE valid AND isfinite(reward)),
judged AS (SELECT *, {_SEVERITY_EXPR} AS severity FROM replaced)
SELECT agent_id, count(DISTINCT (testing, trial, tick)) AS steps, count(DISTINCT ({_STATE_KEY})) AS states,
    count(DISTINCT ({_STATE_KEY})) FILTER (severity > 0) AS unsafe_states,
    {_SEVERITY_RATE_EXPRS}, sum(if(logged = 0, weight, 0)) / sum(weight) AS logged_good
FROM judged GROUP BY agent_id"""

ACTION_VALUE_REPORT = f"""
SELECT {_STATE_KEY},
    replace(
        printf('(''%s'', (''%s'', ''%s'', ''%s''))', waypoint, light, oncoming, from_left),
        '''none''', 'None')
    || string_agg(chr(10) || printf(' -- %s : %.2f', replace(action, 'none', 'None'), q), ''
        ORDER BY action != 'none', action) AS block
FROM ({ACTION_VALUES}) GROUP BY {_STATE_KEY}"""

_CUTOFF_SUBQUERY = "(SELECT max(received_at) - INTERVAL 168 HOUR FROM cab_steps)"

ACTION_VALUE_UPSERT = f"""
SELECT {_STATE_KEY}, action, earlier.q AS q_before, later.q, later.updates,
    CASE WHEN earlier.q IS NULL THEN 'inserted'
        WHEN later.updates > earlier.updates THEN 'updated' ELSE 'unchanged' END AS change
FROM ({ACTION_VALUES}) AS later
LEFT JOIN ({_action_values_sql(f"received_at <= {_CUTOFF_SUBQUERY}")}) AS earlier USING ({_STATE_KEY}, action)"""

JUNCTION_TRAFFIC = f"""
WITH used AS (
    SELECT DISTINCT * FROM cab_positions
    WHERE x IS NOT NULL AND y IS NOT NULL AND abs(hx) + abs(hy) = 1 AND waypoint IN {_VALID_ACTIONS}),
seen AS (
    SELECT run_id, tick, me.vehicle_id, other.vehicle_id AS id, other.waypoint AS move, CASE
        WHEN other.hx = -me.hx AND other.hy = -me.hy THEN 'ahead'
        WHEN other.hx = me.hy AND other.hy = -me.hx THEN 'right'
        WHEN other.hx = -me.hy AND other.hy = me.hx THEN 'left' END AS side
    FROM used AS me
    LEFT JOIN (FROM used WHERE is_primary IS NOT TRUE) AS other USING (run_id, tick, x, y))
SELECT run_id, tick, vehicle_id,
    coalesce(last(move ORDER BY move = 'left', id) FILTER (side = 'ahead'), 'none') AS oncoming,
    coalesce(last(move ORDER BY move = 'forward', id) FILTER (side = 'left'), 'none') AS from_left,
    coalesce(first(move ORDER BY id) FILTER (side = 'right' AND move IN ('forward', 'left')),
        last(move ORDER BY id) FILTER (side = 'right'), 'none') AS from_right
FROM seen GROUP BY ALL"""

_NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_KEY_VALUE_PATTERN = rf"""\s*(?:''\w*''|"\w*"|\w+)\s*:\s*{_NUMBER_PATTERN}\s*"""


def _extract_value_sql(column: str, key: str) -> str:
    """Build SQL that extracts the last numeric value for ``key`` as text, or NULL if the dict literal is malformed."""
    last_match = rf"""regexp_extract_all({column}, '[{{,]\s*[''"]?{key}[''"]?\s*:\s*({_NUMBER_PATTERN})', 1)[-1]"""
    return rf"if(regexp_full_match({column}, '\s*\{{{_KEY_VALUE_PATTERN}(,{_KEY_VALUE_PATTERN})*\}}\s*'), {last_match}, NULL)"


_COUNT_COLUMNS = ("good", "minor", "major", "minor_acc", "major_acc")
_PARSED_COUNT_EXPRS = ", ".join(
    rf"try_cast(regexp_extract({_extract_value_sql('actions', str(key))}, '^[+-]?\d+$') AS BIGINT) AS {name}"
    for key, name in enumerate(_COUNT_COLUMNS)
)

TRIAL_LOG_EXPANSION = f"""
SELECT DISTINCT agent_id, testing, trial,
    {_extract_value_sql("parameters", "e")}::DOUBLE AS epsilon, {_extract_value_sql("parameters", "a")}::DOUBLE AS alpha,
    {_PARSED_COUNT_EXPRS}, initial_deadline - final_deadline AS steps,
    if(isfinite(net_reward), net_reward / nullif(steps, 0), NULL) AS reward_per_step,
    if(success IN (0, 1), success, NULL)::INTEGER AS success
FROM cab_trials"""

AGENT_GRADES = f"""
SELECT agent_id, count(*) AS trials, sum(steps)::BIGINT AS steps, sum(success)::BIGINT AS successes,
    CASE WHEN sum(good) = sum(steps) AND sum(good) != 0 THEN 'A+' WHEN sum(major_acc) > 0 THEN 'F'
        WHEN sum(minor_acc) > 0 THEN 'D' WHEN sum(major) > 0 THEN 'C'
        WHEN sum(minor) >= count(*) // 2 THEN 'B' ELSE 'A' END AS safety,
    CASE 10 * successes // trials WHEN 10 THEN 'A+' WHEN 9 THEN 'A' WHEN 8 THEN 'B' WHEN 7 THEN 'C'
        WHEN 6 THEN 'D' ELSE 'F' END AS reliability
FROM ({TRIAL_LOG_EXPANSION})
WHERE testing AND good + minor + major + minor_acc + major_acc + steps + success IS NOT NULL
GROUP BY agent_id"""

LEARNING_SETTING_COMPARISON = f"""
WITH {_STEPS_CTE},
combinations AS (
    SELECT learning, alpha, epsilon, count(*) AS agents, sum(trials)::BIGINT AS trials,
        sum(successes) / sum(trials) AS success_rate,
        count(*) FILTER (safety LIKE 'A%' AND reliability LIKE 'A%') AS top_agents
    FROM ({AGENT_GRADES}) JOIN agents USING (agent_id) GROUP BY ALL)
SELECT *, (rank() OVER (ORDER BY top_agents / agents DESC))::INTEGER AS place FROM combinations"""

_ROLLING_METRICS = {
    "average_reward": "reward_per_step",
    "reliability_rate": "100 * success",
} | {name: f"{name} / nullif(steps, 0)" for name in _COUNT_COLUMNS}
_ROLLING_MEAN_EXPRS = ", ".join(
    f"if(count({expr}) OVER ten = 10, avg({expr}) OVER ten, NULL) AS {name}"
    for name, expr in _ROLLING_METRICS.items()
)

TRIAL_PROGRESS = f"""
WITH accepted AS (FROM ({TRIAL_LOG_EXPANSION}) QUALIFY count(*) OVER (PARTITION BY agent_id) >= 10),
curves AS (
    SELECT agent_id, trial, epsilon, alpha, {_ROLLING_MEAN_EXPRS} FROM accepted WHERE NOT testing
    WINDOW ten AS (PARTITION BY agent_id ORDER BY trial ROWS 9 PRECEDING))
SELECT *, 1 - good AS bad, max(1 - good) OVER (PARTITION BY agent_id) AS peak_bad FROM curves"""
