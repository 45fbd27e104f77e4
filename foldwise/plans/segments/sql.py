"""DuckDB SQL equivalents of the spend queries that do not require PCA."""

from foldwise.sources.schemas import SPEND_CATEGORIES

_CATEGORY_COLUMNS = list(SPEND_CATEGORIES)

_LOG_SPEND_CTE = f"""
usable AS (FROM buyer_spend WHERE {" AND ".join(f"{name} > 0" for name in _CATEGORY_COLUMNS)}),
logs AS (
    SELECT buyer_id, unnest({_CATEGORY_COLUMNS}) AS category, ln(unnest([{", ".join(_CATEGORY_COLUMNS)}])) AS v
    FROM usable)"""

_INLIERS_CTE = f"""{_LOG_SPEND_CTE},
fences AS (
    SELECT category, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM logs GROUP BY category),
outside AS (FROM logs JOIN fences USING (category) WHERE v < lower_fence OR v > upper_fence),
kept AS (FROM usable ANTI JOIN outside USING (buyer_id))"""

SPEND_CLEAN_TABLE = f"""
WITH {_INLIERS_CTE}
SELECT buyer_id, row_number() OVER (ORDER BY buyer_id) - 1 AS position,
    CASE channel WHEN 1 THEN 'Hotel/Restaurant/Cafe' WHEN 2 THEN 'Retailer' ELSE 'unknown' END
        AS channel_name,
    {", ".join(f"ln({name}) AS {name}" for name in _CATEGORY_COLUMNS)}
FROM kept"""

SPEND_OUTLIER_FLAGS = f"""
WITH {_INLIERS_CTE}
SELECT buyer_id, category, v AS log_amount, lower_fence, upper_fence,
    (count(*) OVER (PARTITION BY buyer_id))::INTEGER AS flags, flags > 1 AS repeated
FROM outside"""

_SUMMARY_STAT_EXPRS = """
avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum, quantile_cont(v, 0.25) AS q1,
median(v) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS maximum"""

TYPICAL_SPEND = f"""
WITH {_INLIERS_CTE}
SELECT category, count(v) AS buyers, {_SUMMARY_STAT_EXPRS}, exp(avg(v)) AS typical_amount
FROM unnest({_CATEGORY_COLUMNS}) AS names(category)
LEFT JOIN (FROM logs SEMI JOIN kept USING (buyer_id)) USING (category) GROUP BY category"""

SPEND_PROFILE = f"""
SELECT category, count(v) AS n, {_SUMMARY_STAT_EXPRS}, if(min(v) < max(v), skewness(v), NULL) AS skewness
FROM unnest({_CATEGORY_COLUMNS}) AS names(category) LEFT JOIN (
    SELECT unnest({_CATEGORY_COLUMNS}) AS category, unnest([{", ".join(_CATEGORY_COLUMNS)}])::DOUBLE AS v FROM buyer_spend
) USING (category) GROUP BY category"""

SPEND_PAIR_DENSITY = f"""
WITH {_LOG_SPEND_CTE},
ends AS (SELECT category, min(v) AS lo, max(v) AS hi FROM logs GROUP BY category),
binned AS (
    SELECT *, if(lo = hi, 0, least(floor((v - lo) / (hi - lo) * 10), 9))::INTEGER AS bin
    FROM logs JOIN ends USING (category))
SELECT a.category AS category_a, b.category AS category_b, a.bin AS bin_a, b.bin AS bin_b,
    count(*) AS buyers
FROM binned AS a JOIN binned AS b USING (buyer_id)
WHERE list_position({_CATEGORY_COLUMNS}, a.category) < list_position({_CATEGORY_COLUMNS}, b.category) GROUP BY ALL"""

SPEND_KERNEL_DENSITY = f"""
WITH {_LOG_SPEND_CTE},
spreads AS (
    SELECT category, min(v) AS lo, max(v) AS hi, stddev_samp(v) * count(*) ** -0.2 AS bandwidth
    FROM logs GROUP BY category HAVING lo < hi),
grid AS (SELECT *, lo + point * (hi - lo) / 999 AS x FROM spreads, range(1000) AS points(point))
SELECT category, point::INTEGER AS point, x, bandwidth,
    avg(exp(-((x - v) ** 2) / (2 * bandwidth ** 2)) / (bandwidth * sqrt(2 * pi()))) AS density
FROM grid JOIN logs USING (category) GROUP BY ALL"""
