"""DuckDB SQL equivalent of the raw density curves, evaluating the kernel for every value and grid point."""

from foldwise.plans.campaign.sql import CAMPAIGN_SPLIT, NUMERIC_COLUMNS
from foldwise.sources.schemas import SPEND_CATEGORIES


def _cells(source: str, columns: list[str], table: str) -> str:
    cast_exprs = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"SELECT '{source}' AS source, unnest({columns}) AS column_name, unnest([{cast_exprs}]) AS v FROM {table}"


RAW_DENSITY_CURVES = f"""
WITH train AS (FROM campaign_calls JOIN ({CAMPAIGN_SPLIT}) USING (call_id) WHERE split = 'train'),
cells AS (
    FROM ({_cells("spend", list(SPEND_CATEGORIES), "buyer_spend")} UNION ALL {_cells("campaign", NUMERIC_COLUMNS, "train")})
    WHERE isfinite(v)),
spreads AS (
    SELECT source, column_name, count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * n ** -0.2 AS bandwidth
    FROM cells GROUP BY source, column_name HAVING lo < hi),
grid AS (SELECT *, lo + point * (hi - lo) / 999 AS x FROM spreads, range(1000) AS points(point))
SELECT source, column_name, point::INTEGER AS point, n, x, bandwidth,
    avg(exp(-((x - v) ** 2) / (2 * bandwidth ** 2)) / (bandwidth * sqrt(2 * pi()))) AS density
FROM grid JOIN cells USING (source, column_name) GROUP BY ALL"""
