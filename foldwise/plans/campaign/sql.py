"""DuckDB reference SQL for the deterministic campaign queries. Neighbour search is brute force."""

NUMERIC_COLUMNS = "age campaign emp_var_rate cons_price_idx cons_conf_idx euribor3m nr_employed".split()
_CATEGORICAL_COLUMNS = "job marital education credit_default housing loan contact call_month day_of_week poutcome"

_CALLS_CTE = """
eligible AS (
    SELECT *, (y = 'yes')::INTEGER AS label, md5('1:' || call_id) AS shuffle FROM campaign_calls
    WHERE y IN ('yes', 'no') AND credit_default IS DISTINCT FROM 'yes'),
quotas AS (
    SELECT count(*) AS n, (3 * n + 9) // 10 AS t, (2 * t * sum(label) + n) // nullif(2 * n, 0) AS t1
    FROM eligible),
assigned AS (
    SELECT eligible.*, if(
        row_number() OVER (PARTITION BY label ORDER BY shuffle) <= if(label = 1, t1, t - t1),
        'test', 'train') AS split
    FROM eligible, quotas),
calls AS (
    SELECT *, row_number() OVER (PARTITION BY split ORDER BY shuffle) - 1 AS position
    FROM assigned)"""

CAMPAIGN_SPLIT = f"WITH {_CALLS_CTE} SELECT call_id, label, split, position FROM calls"

CAMPAIGN_FOLDS = f"""
WITH {_CALLS_CTE}
SELECT call_id, label, (r % 5 + 1)::INTEGER AS fold_of_5, (r % 10 + 1)::INTEGER AS fold_of_10
FROM (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY position) - 1 AS r
    FROM calls WHERE split = 'train')"""

CAMPAIGN_CLASS_WEIGHTS = f"""
WITH {_CALLS_CTE}
SELECT call_id, label, 100 * count(*) OVER same / count(*) OVER () AS class_percent,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER same) AS weight
FROM calls WHERE split = 'train' WINDOW same AS (PARTITION BY label)"""

_FINITE_EXPRS = ", ".join(
    f"if(isfinite({name}::DOUBLE), {name}, NULL) AS {name}" for name in NUMERIC_COLUMNS
)
_STANDARDISED_EXPRS = ", ".join(
    f"coalesce(({name} - avg({name}) OVER own) / nullif(stddev_pop({name}) OVER own, 0), 0) AS {name}"
    for name in NUMERIC_COLUMNS
)

CAMPAIGN_FEATURE_MATRIX = f"""
WITH {_CALLS_CTE},
raw AS (
    SELECT call_id, split, label, {_FINITE_EXPRS},
        [{", ".join(f"'{name}_' || {name}" for name in _CATEGORICAL_COLUMNS.split())}] AS named
    FROM (SELECT * REPLACE (ln(if(campaign > 0, campaign, NULL)) AS campaign) FROM calls)),
vocabulary AS (
    SELECT coalesce(list_distinct(flatten(list(named))), []) AS known FROM raw WHERE split = 'train')
SELECT call_id, split, label, {_STANDARDISED_EXPRS},
    list_filter(named, lambda name: list_contains(known, name)) AS indicators,
    (7 + len(known))::INTEGER AS width
FROM raw, vocabulary WINDOW own AS (PARTITION BY split)"""


def _nearest_neighbours_sql(split: str, num_neighbours: int) -> str:
    return f"""
WITH matrix AS ({CAMPAIGN_FEATURE_MATRIX}),
vectors AS (
    SELECT call_id, split, label, [{", ".join(NUMERIC_COLUMNS)}]
        || list_transform(known, lambda name: list_contains(indicators, name)::DOUBLE) AS v
    FROM matrix, (SELECT list_distinct(flatten(list(indicators))) AS known FROM matrix)),
pairs AS (
    SELECT a.call_id, a.label, b.call_id AS neighbour_id, b.label AS neighbour_label,
        round(list_distance(a.v, b.v) ** 2, 6) AS sq_distance
    FROM vectors AS a, vectors AS b
    WHERE a.split = '{split}' AND b.split = 'train' AND a.call_id != b.call_id)
SELECT *,
    (row_number() OVER (PARTITION BY call_id ORDER BY sq_distance, neighbour_id))::INTEGER AS place
FROM pairs QUALIFY place <= {num_neighbours}"""


CAMPAIGN_NEIGHBOURS = f"SELECT call_id, place, neighbour_id, sq_distance FROM ({_nearest_neighbours_sql('test', 5)})"

CAMPAIGN_NEIGHBOUR_VOTES = f"""
SELECT call_id, label, avg(neighbour_label) AS score, (score > 0.5)::INTEGER AS predicted,
    arg_min(neighbour_label, place) AS nearest_label
FROM ({_nearest_neighbours_sql("test", 5)}) GROUP BY call_id, label"""

CAMPAIGN_BOUNDARY_LINKS = f"""
WITH nearest AS ({_nearest_neighbours_sql("train", 1)})
SELECT a.call_id AS positive_id, b.call_id AS negative_id, a.sq_distance
FROM nearest AS a JOIN nearest AS b ON a.neighbour_id = b.call_id AND b.neighbour_id = a.call_id
WHERE a.label = 1 AND b.label = 0"""
