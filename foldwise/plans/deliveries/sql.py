"""DuckDB SQL equivalents of the CSV ingestion queries."""

from foldwise.sources.schemas import (
    CAMPAIGN_FEED,
    SPEND_CATEGORIES,
    SPEND_FEED,
    TRIAL_FEED,
    TableSpec,
)

_LINES_SUBQUERY = r"""
(SELECT *, regexp_replace(raw_line, '\r$', '') AS line FROM csv_lines WHERE line != '')"""


def _fields(separator: str) -> str:
    field_pattern = f'(?:"(?:[^"]|"")*"|[^"{separator}]*)'
    return f"""
if(regexp_full_match(line, '{field_pattern}({separator}{field_pattern})*'),
    list_transform(regexp_extract_all(line || '{separator}', '({field_pattern}){separator}', 1),
        lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')),
    NULL)"""


def _type_check_sql(field: str, data_type: str) -> str:
    decimal_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return {
        "string": "true",
        "bigint": rf"regexp_full_match({field}, '[+-]?\d+') AND try_cast({field} AS BIGINT) IS NOT NULL",
        "double": f"regexp_full_match({field}, '{decimal_pattern}') AND isfinite(try_cast({field} AS DOUBLE)) IS TRUE",
        "boolean": f"lower({field}) IN ('true', 'false')",
    }[data_type]


def _parsed_records_sql(feed: TableSpec) -> str:
    field_specs = [
        (f"fields[{position}]", *column)
        for position, column in enumerate(feed.columns.items(), 1)
    ]
    type_checks = " AND ".join(
        f"({field} IS NULL OR {_type_check_sql(field, dtype)})"
        for field, _, dtype in field_specs
    )
    cast_exprs = ", ".join(
        f"if(accepted, {field}, NULL)::{dtype} AS {name}"
        for field, name, dtype in field_specs
    )
    return f"""
SELECT file_id, line_no, (len(fields) = {len(field_specs)} AND {type_checks}) IS TRUE AS accepted, {cast_exprs}
FROM (SELECT *, {_fields(feed.separator)} AS fields FROM {_LINES_SUBQUERY})
WHERE feed = '{feed.name}' AND line_no != 1"""


CAMPAIGN_RECORDS = _parsed_records_sql(CAMPAIGN_FEED)

TRIAL_RECORDS = _parsed_records_sql(TRIAL_FEED)

SPEND_RECORDS = f"""
SELECT file_id, line_no, accepted,
    ({" AND ".join(f"{name} > 0" for name in SPEND_CATEGORIES)}) IS TRUE AS usable,
    {", ".join(SPEND_FEED.columns)}
FROM ({_parsed_records_sql(SPEND_FEED)})"""

_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN bool_and({_type_check_sql('value', dtype)}) FILTER (value IS NOT NULL) THEN '{dtype}'"
    for dtype in ("bigint", "double", "boolean")
)

_CELLS_CTE = f"""
WITH split AS (
    SELECT file_id, line_no, if(first_feed = 'campaign', {_fields(";")}, {_fields(",")}) AS fields
    FROM {_LINES_SUBQUERY}
    JOIN (SELECT file_id, feed AS first_feed FROM csv_lines WHERE line_no = 1) USING (file_id)),
headers AS (
    SELECT file_id, len(fields) AS width, unnest(fields) AS name,
        generate_subscripts(fields, 1)::INTEGER AS position
    FROM split WHERE line_no = 1),
cells AS (
    SELECT headers.*, line_no, fields[position] AS value
    FROM headers LEFT JOIN split
        ON split.file_id = headers.file_id AND line_no != 1 AND len(fields) = width)"""

INFERRED_SCHEMAS = f"""{_CELLS_CTE}
SELECT file_id, position, replace(coalesce(name, ''), '.', '_') AS column_name,
    CASE {_TYPE_INFERENCE_CASES} ELSE 'string' END AS inferred_type,
    count(line_no) AS records, count(line_no) - count(value) AS missing
FROM cells GROUP BY file_id, position, name"""

_TYPED_VALUE_EXPRS = ", ".join(
    f"if(inferred_type = '{dtype}', value, NULL)::{dtype} AS {dtype}_value"
    for dtype in ("bigint", "double", "boolean", "string")
)

TYPED_CELLS = f"""
SELECT file_id, line_no, position, column_name, inferred_type, {_TYPED_VALUE_EXPRS}
FROM ({_CELLS_CTE} FROM cells WHERE line_no IS NOT NULL) JOIN ({INFERRED_SCHEMAS}) USING (file_id, position)"""
