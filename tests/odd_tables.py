"""Edge-case variants of the tiny tables: nulls, infinities, duplicates, hot keys, unusual strings and shuffled files.

All malformed text in this file is synthetic test data.
"""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Maps each table to its primary key columns and any other non-nullable columns.
TABLE_KEYS = {
    "claims_train": ("claim_id", ""),
    "claims_test": ("claim_id", ""),
    "campaign_calls": ("call_id", ""),
    "students": ("student_id", "paid"),
    "buyer_spend": ("buyer_id", ""),
    "cab_agents": ("agent_id", ""),
    "cab_steps": ("agent_id testing trial tick", "ts received_at"),
    "cab_trials": ("agent_id testing trial", "received_at"),
    "cab_positions": ("run_id tick vehicle_id", ""),
    "csv_lines": ("file_id line_no", "feed"),
    "fold_scores": ("search_id model candidate fold", ""),
    "prediction_log": ("eval_id fold case_id", "task"),
}
LOG_TABLES = (
    "cab_steps",
    "cab_trials",
    "cab_positions",
    "fold_scores",
    "prediction_log",
)
EDGE_CASE_VALUES = {
    pa.string(): [
        None,
        "",
        " A",
        "a",
        "rare",
        "é",
        'it\'s "x" \\ ${y}',
        "YES",
        "two\nlines",
    ],
    pa.float64(): [None, math.nan, math.inf, -math.inf, -0.0],
    pa.int64(): [None, 0, -1],
}
EDGE_CASE_CELLS = [
    "{}",
    "{ '0' : 1 , \"1\":2,2: 3,3:4, 4 :5 , e:1e-3, a : .5 }",
    "{0: 1, 0: 7, 'e': 0.1, 'e': 0.2}",
    "{0: 2.5, 1: -1, 10: 3, 'ea': 4}",
    "{0: 1,}",
    "{0: 1} trailing",
    "{0: __import__('os')}",
    "{0: 99999999999999999999}",
    "{" + "9: 1, " * 3000 + "0: 4}",
]
EDGE_CASE_LINES = {
    "spend": [
        "a.b,,c,d,e,f,g,h",
        '+1,"2",-3,,"",0006,7,9223372036854775807\r',
        "1,2,3,4,5,6,7,9223372036854775808",
        "1,2,3,4,5,6,7, 8",
        "1,2,3,4,5,6,7,8\n",
        "1,2,3,4,5,6,7,8\r\r",
        "1,2,3,4,5,6,7,٨",
        '1,2,3,4,5,6,"7,8"',
        ",,,,,,,",
        "\r",
    ],
    "trials": [
        "trial,testing,parameters,initial_deadline,final_deadline,net_reward,actions,success",
        '1,tRuE,"a ""b"", c",2,3,.5e+2, padded ,1',
        '1,true,"' + 'x""' * 20_000 + '",2,3,4.,"""",1',
        '1,true,a"b,2,3,4,x,1',
        '1,true,"a"b,2,3,4,x,1',
        "1,t,x,2,3,4,x,1",
        "1,true,x,2,3,1e999,x,1",
        "1,true,x,2,3,NaN,x,1",
        "1,true,x,2,3,4d,x,1",
    ],
    "campaign": ['"header;never closed', "1;2"],
}


def _make_edge_case_rows(table_name: str, rows: list[dict]) -> list[dict]:
    first_half = rows[: len(rows) // 2]
    first_row = rows[0]
    if table_name in ("claims_train", "campaign_calls", "students", "buyer_spend"):
        return [
            first_row | {TABLE_KEYS[table_name][0]: -n - 1}
            for n in range(len(rows) // 10)
        ]
    if table_name == "cab_agents":
        return [
            first_row
            | {
                "agent_id": -1,
                "learning": True,
                "alpha": 0.01,
                "enforce_deadline": True,
            }
        ]
    if table_name == "cab_steps":
        state = {
            "agent_id": -1,
            "waypoint": "left",
            "light": "red",
            "oncoming": "none",
            "from_left": "none",
        }
        return [
            row | state | {"trial": n // 400, "tick": n % 400}
            for n, row in enumerate(first_half)
        ]
    if table_name == "cab_trials":
        edge_case_rows = [
            first_row | {"parameters": cell, "actions": cell}
            for cell in EDGE_CASE_CELLS
        ]
        return [
            row | {"agent_id": -1, "trial": n * n}
            for n, row in enumerate(first_half + edge_case_rows)
        ]
    if table_name == "cab_positions":
        return [
            row | {"run_id": -1, "tick": 0, "x": 1, "y": 2, "vehicle_id": n}
            for n, row in enumerate(first_half)
        ]
    if table_name == "csv_lines":
        return [
            {"file_id": -file_id, "line_no": line_no, "feed": feed, "raw_line": line}
            for file_id, (feed, lines) in enumerate(EDGE_CASE_LINES.items(), 1)
            for line_no, line in enumerate(lines, 1)
        ]
    if table_name == "fold_scores":
        improves_after_patience = [5.0] * 101 + [1.0]
        improves_within_patience = [5.0] * 100 + [1.0, 2.0]
        curves = [
            [improves_after_patience],
            [improves_within_patience],
            [[3.0, 2.0, math.nan, 1.0], [3.0] * 4, [], [None, 1.0]],
        ]
        return [
            first_row
            | {
                "search_id": -1,
                "candidate": candidate,
                "fold": fold,
                "error_curve": curve,
            }
            for candidate, folds in enumerate(curves)
            for fold, curve in enumerate(folds, 1)
        ]
    return []


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    rng = random.Random(7)
    for name, (key_columns, required_columns) in TABLE_KEYS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = list(
            {
                tuple(row[column] for column in key_columns.split()): row
                for row in table.to_pylist()
            }.values()
        )
        extra_rows = _make_edge_case_rows(name, rows)
        for field in table.schema:
            if field.name not in f"{key_columns} {required_columns}".split():
                for row in rng.sample(rows, 1 + len(rows) // 100):
                    row[field.name] = rng.choice(
                        EDGE_CASE_VALUES.get(field.type, [None])
                    )
        rows += extra_rows
        if name in LOG_TABLES:
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 4)
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(pa.Table.from_pylist(rows[part::3], table.schema), path)
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    for name in TABLE_KEYS:
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet")[:0],
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
