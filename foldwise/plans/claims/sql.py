"""DuckDB reference SQL for the deterministic claim queries."""

from foldwise.plans.claims.features import SELECTED_NUMERIC_COLUMNS
from foldwise.sources.schemas import (
    CLAIM_CATEGORICAL_COLUMNS,
    CLAIM_NUMERIC_COLUMNS,
    CLAIMS_TEST,
    CLAIMS_TRAIN,
)

_MEASURES = list(CLAIM_NUMERIC_COLUMNS)
_KEPT = list(SELECTED_NUMERIC_COLUMNS)

_CLAIMS_CTE = """
claims AS (
    SELECT 'train' AS split, * FROM claims_train
    UNION ALL BY NAME SELECT 'test' AS split, * FROM claims_test)"""

_LEVELS_CTE = f"""{_CLAIMS_CTE},
cells AS (
    SELECT split, claim_id, unnest({list(CLAIM_CATEGORICAL_COLUMNS)}) AS column_name,
        unnest([{", ".join(CLAIM_CATEGORICAL_COLUMNS)}]) AS level
    FROM claims),
levels AS (
    SELECT split, column_name, level, count(*) AS claims, 100 * count(*) / n AS percent,
        100 * count(*) <= n AS rare, 100 * count(*) > 99 * n AS dominant
    FROM cells JOIN (SELECT split, count(*) AS n FROM claims GROUP BY split) USING (split)
    WHERE level IS NOT NULL GROUP BY split, column_name, level, n)"""

_NUMERIC_VALUES_CTE = f"""
numbers AS (
    FROM (
        SELECT claim_id, unnest({[*_MEASURES, "loss"]}) AS column_name,
            unnest([{", ".join(_MEASURES)}, loss]) AS v
        FROM claims_train)
    WHERE isfinite(v))"""

CLAIM_PREVIEW = """
SELECT *, row_number() OVER (ORDER BY claim_id) - 1 AS position FROM claims_train QUALIFY position < 5"""

CLAIM_LEVEL_FREQUENCIES = f"WITH {_LEVELS_CTE} FROM levels"

CLAIM_LEVEL_MISMATCH = f"""
WITH {_LEVELS_CTE}
SELECT column_name, level, split AS only_in, claims,
    count(*) FILTER (split = 'train') OVER (PARTITION BY column_name) AS train_levels,
    count(*) FILTER (split = 'test') OVER (PARTITION BY column_name) AS test_levels
FROM levels QUALIFY count(*) OVER (PARTITION BY column_name, level) = 1"""


def _column_overview_sql(split: str, column_types: dict[str, str]) -> str:
    roles = {
        "claim_id": "id",
        "loss": "label",
        "string": "categorical",
        "double": "numeric",
    }
    struct_exprs = []
    for position, (name, data_type) in enumerate(column_types.items(), 1):
        value_expr = (
            f"if(isfinite({name}), {name}, NULL)" if data_type == "double" else name
        )
        struct_exprs.append(
            f"{{column_name: '{name}', position: {position}, data_type: '{data_type}',"
            f" role: '{roles.get(name) or roles[data_type]}', claims: count(*),"
            f" missing: count(*) - count({value_expr}), distinct_values: count(DISTINCT {value_expr})}}"
        )
    subquery = f"(SELECT [{', '.join(struct_exprs)}] AS entries FROM claims_{split})"
    return (
        f"SELECT '{split}' AS split, unnest(entries, recursive := true) FROM {subquery}"
    )


CLAIM_COLUMN_OVERVIEW = f"""
{_column_overview_sql("train", CLAIMS_TRAIN.columns)} UNION ALL {_column_overview_sql("test", CLAIMS_TEST.columns)}"""

CLAIM_NUMERIC_PROFILE = f"""
WITH {_NUMERIC_VALUES_CTE}
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum,
    quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3,
    max(v) AS maximum, if(min(v) < max(v), skewness(v), NULL) AS skewness
FROM unnest({[*_MEASURES, "loss"]}) AS names(column_name)
LEFT JOIN numbers USING (column_name) GROUP BY column_name"""

CLAIM_CORRELATIONS = f"""
WITH {_NUMERIC_VALUES_CTE},
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.v AS x, b.v AS y
    FROM numbers AS a JOIN numbers AS b USING (claim_id))
SELECT column_a, column_b, count(x) AS n,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM (FROM unnest({_MEASURES}) AS a(column_a), unnest({_MEASURES}) AS b(column_b))
LEFT JOIN pairs USING (column_a, column_b) GROUP BY ALL"""

CLAIM_CORRELATED_PRUNING = f"""
WITH closest AS (
    SELECT column_a AS column_name, column_b AS partner, r FROM ({CLAIM_CORRELATIONS})
    WHERE r IS NOT NULL AND column_b[5:]::INTEGER < column_a[5:]::INTEGER
    QUALIFY row_number() OVER (PARTITION BY column_a ORDER BY -abs(r), column_b[5:]::INTEGER) = 1)
SELECT *, coalesce(abs(r) > 0.8, false) AS dropped
FROM unnest({_MEASURES}) AS names(column_name) LEFT JOIN closest USING (column_name)"""

CLAIM_HISTOGRAMS = f"""
WITH {_NUMERIC_VALUES_CTE},
ends AS (
    SELECT column_name, if(min(v) = max(v), 0.5, 0) AS pad, min(v) - pad AS lo, max(v) + pad AS hi
    FROM numbers WHERE column_name IN {_KEPT} GROUP BY column_name)
SELECT column_name, bin::INTEGER AS bin, lo + bin * (hi - lo) / 10 AS lower_edge,
    lo + (bin + 1) * (hi - lo) / 10 AS upper_edge,
    count(*) FILTER (least(floor((v - lo) / (hi - lo) * 10), 9) = bin) AS claims
FROM numbers JOIN ends USING (column_name), range(10) AS bins(bin) GROUP BY ALL"""

CLAIM_PAIR_DENSITY = f"""
WITH {_NUMERIC_VALUES_CTE},
ends AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM numbers GROUP BY column_name),
binned AS (
    SELECT *, if(lo = hi, 0, least(floor((v - lo) / (hi - lo) * 10), 9))::INTEGER AS bin,
        list_position({_KEPT}, column_name) AS place
    FROM numbers JOIN ends USING (column_name))
SELECT a.column_name AS column_a, b.column_name AS column_b, a.bin AS bin_a, b.bin AS bin_b,
    count(*) AS claims
FROM binned AS a JOIN binned AS b USING (claim_id) WHERE a.place < b.place GROUP BY ALL"""

CLAIM_BOX_SUMMARY = f"""
WITH {_NUMERIC_VALUES_CTE},
boxes AS (
    SELECT column_name, quantile_cont(v, 0.25) AS q1, median(v) AS median,
        quantile_cont(v, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) - 1e-12 AS lo, q3 + 1.5 * (q3 - q1) + 1e-12 AS hi
    FROM numbers WHERE column_name IN {_KEPT} GROUP BY column_name)
SELECT column_name, q1, median, q3,
    min(v) FILTER (v >= lo) AS low_whisker, max(v) FILTER (v <= hi) AS high_whisker,
    count(*) FILTER (v < lo) AS low_outliers, count(*) FILTER (v > hi) AS high_outliers
FROM numbers JOIN boxes USING (column_name) GROUP BY ALL"""

CLAIM_FOLDS = """
SELECT claim_id, row_number() OVER (ORDER BY claim_id) - 1 AS position,
    (ntile(10) OVER (ORDER BY claim_id))::INTEGER AS fold
FROM claims_train WHERE isfinite(loss) AND loss > -200"""

_IMPUTED_EXPRS = ", ".join(
    f"coalesce(if(isfinite({name}), {name}, NULL),"
    f" (SELECT avg({name}) FROM claims_train WHERE isfinite({name})), 0) AS {name}"
    for name in _KEPT
)

CLAIM_FEATURE_MATRIX = f"""
WITH {_LEVELS_CTE},
renamed AS (
    SELECT split, claim_id, column_name, column_name || '_' || if(rare, 'rare', level) AS indicator
    FROM cells JOIN levels USING (split, column_name, level)
    WHERE column_name NOT IN (SELECT column_name FROM levels WHERE dominant AND split = 'train')),
shared AS (SELECT indicator FROM renamed GROUP BY indicator HAVING count(DISTINCT split) = 2),
lists AS (
    SELECT split, claim_id, list(indicator ORDER BY column_name[4:]::INTEGER) AS indicators
    FROM renamed SEMI JOIN shared USING (indicator) GROUP BY ALL)
SELECT split, claim_id, coalesce(indicators, []) AS indicators,
    (SELECT count(*) + 10 FROM shared)::INTEGER AS width, {_IMPUTED_EXPRS},
    ln(if(isfinite(loss) AND loss > -200, loss + 200, NULL)) AS target
FROM claims LEFT JOIN lists USING (split, claim_id)"""
