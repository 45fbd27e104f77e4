"""DuckDB SQL equivalents of the deterministic student queries."""

from foldwise.sources.schemas import STUDENTS

_FEATURES = list(STUDENTS.columns.items())[1:-1]
_NUMERIC_COLUMNS = [name for name, data_type in _FEATURES if data_type == "bigint"]
_CATEGORICAL_COLUMNS = [name for name, data_type in _FEATURES if data_type == "string"]

STUDENT_OVERVIEW = """
SELECT count(*) AS students, 30 AS features, 13 AS numeric_features, 17 AS text_features,
    count(*) FILTER (s.passed = 'yes') AS passed, count(*) FILTER (s.passed = 'no') AS failed,
    count(*) FILTER (s.passed IN ('yes', 'no') IS NOT TRUE) AS unlabelled,
    100 * count(*) FILTER (s.passed = 'yes') / nullif(count(*), 0) AS pass_percent
FROM students AS s"""

STUDENT_SPLIT = """
SELECT student_id, if(r < t, 'test', 'train') AS split, if(r < t, r, r - t) AS position
FROM (
    SELECT student_id, row_number() OVER (ORDER BY md5('1:' || student_id)) - 1 AS r,
        (95 * count(*) OVER () + 394) // 395 AS t
    FROM students WHERE passed IN ('yes', 'no'))"""

STUDENT_FEATURE_MATRIX = f"""
WITH cells AS (
    SELECT student_id, unnest({_CATEGORICAL_COLUMNS}) AS name, unnest([{", ".join(_CATEGORICAL_COLUMNS)}]) AS level
    FROM students),
kinds AS (
    SELECT name, coalesce(bool_and(level IN ('yes', 'no')), true) AS is_flag,
        if(is_flag, 1, count(DISTINCT level)) AS indicators
    FROM cells GROUP BY name),
lists AS (
    SELECT student_id,
        list(if(is_flag, name, name || '_' || level) ORDER BY list_position({_CATEGORICAL_COLUMNS}, name)) AS set
    FROM cells JOIN kinds USING (name) WHERE if(is_flag, level = 'yes', level IS NOT NULL)
    GROUP BY student_id)
SELECT student_id, CASE passed WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label,
    {", ".join(f"coalesce({name}, avg({name}) OVER (), 0) AS {name}" for name in _NUMERIC_COLUMNS)},
    coalesce(lists.set, []) AS indicators, (SELECT 13 + sum(indicators) FROM kinds)::INTEGER AS width
FROM students LEFT JOIN lists USING (student_id)"""
