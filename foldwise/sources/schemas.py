"""Input table definitions: names, schemas and CSV format settings."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, plus the columns that its CSV files may omit or name differently.

    A missing ``key`` column is generated from row order, and a missing ``file_key`` is derived from the file
    name. ``aliases`` maps lowercase header names to column names.
    """

    name: str
    columns: dict[str, str]
    key: str | None = None
    file_key: str | None = None
    separator: str = ","
    aliases: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def _expand_column_groups(*groups: tuple[str, str]) -> dict[str, str]:
    return {name: data_type for names, data_type in groups for name in names.split()}


CLAIM_CATEGORICAL_COLUMNS = tuple(f"cat{number}" for number in range(1, 117))
CLAIM_NUMERIC_COLUMNS = tuple(f"cont{number}" for number in range(1, 15))
SPEND_CATEGORIES = (
    "fresh",
    "milk",
    "grocery",
    "frozen",
    "detergents_paper",
    "delicatessen",
)

# Record schemas for the three incoming file feeds.
CAMPAIGN_FEED = TableSpec(
    "campaign",
    _expand_column_groups(
        ("age", "bigint"),
        ("job marital education credit_default housing loan", "string"),
        ("contact call_month day_of_week", "string"),
        ("duration campaign pdays previous", "bigint"),
        ("poutcome", "string"),
        ("emp_var_rate cons_price_idx cons_conf_idx euribor3m nr_employed", "double"),
        ("y", "string"),
    ),
    separator=";",
)
SPEND_FEED = TableSpec(
    "spend", dict.fromkeys(("channel", "region_code", *SPEND_CATEGORIES), "bigint")
)
TRIAL_FEED = TableSpec(
    "trials",
    _expand_column_groups(
        ("trial", "bigint"),
        ("testing", "boolean"),
        ("parameters", "string"),
        ("initial_deadline final_deadline", "bigint"),
        ("net_reward", "double"),
        ("actions", "string"),
        ("success", "bigint"),
    ),
)
CSV_LINES = TableSpec(
    "csv_lines",
    _expand_column_groups(("file_id line_no", "bigint"), ("feed raw_line", "string")),
)

CLAIMS_TEST = TableSpec(
    "claims_test",
    {"claim_id": "bigint"}
    | dict.fromkeys(CLAIM_CATEGORICAL_COLUMNS, "string")
    | dict.fromkeys(CLAIM_NUMERIC_COLUMNS, "double"),
    key="claim_id",
    aliases={"id": "claim_id"},
)
CLAIMS_TRAIN = TableSpec(
    "claims_train",
    CLAIMS_TEST.columns | {"loss": "double"},
    key="claim_id",
    aliases=CLAIMS_TEST.aliases,
)
CAMPAIGN_CALLS = TableSpec(
    "campaign_calls",
    {"call_id": "bigint"} | CAMPAIGN_FEED.columns,
    key="call_id",
    separator=";",
    aliases={"default": "credit_default", "month": "call_month"},
)
BUYER_SPEND = TableSpec(
    "buyer_spend",
    {"buyer_id": "bigint"} | SPEND_FEED.columns,
    key="buyer_id",
    aliases={"region": "region_code"},
)
STUDENTS = TableSpec(
    "students",
    _expand_column_groups(
        ("student_id", "bigint"),
        ("school sex", "string"),
        ("age", "bigint"),
        ("address famsize pstatus", "string"),
        ("medu fedu", "bigint"),
        ("mjob fjob reason guardian", "string"),
        ("traveltime studytime failures", "bigint"),
        ("schoolsup famsup paid activities nursery higher internet romantic", "string"),
        ("famrel freetime goout dalc walc health absences", "bigint"),
        ("passed", "string"),
    ),
    key="student_id",
)
CAB_AGENTS = TableSpec(
    "cab_agents",
    _expand_column_groups(
        ("agent_id", "bigint"),
        ("learning", "boolean"),
        ("alpha epsilon", "double"),
        ("enforce_deadline", "boolean"),
    ),
)
CAB_STEPS = TableSpec(
    "cab_steps",
    _expand_column_groups(
        ("agent_id", "bigint"),
        ("testing", "boolean"),
        ("trial tick", "bigint"),
        ("received_at", "timestamp_ntz"),
        ("epsilon", "double"),
        ("deadline", "bigint"),
        ("waypoint light oncoming from_left from_right action_taken", "string"),
        ("reward", "double"),
        ("arrived", "boolean"),
    ),
)
CAB_TRIALS = TableSpec(
    "cab_trials", {"agent_id": "bigint"} | TRIAL_FEED.columns, file_key="agent_id"
)
CAB_POSITIONS = TableSpec(
    "cab_positions",
    _expand_column_groups(
        ("run_id tick vehicle_id x y hx hy", "bigint"),
        ("waypoint", "string"),
        ("is_primary", "boolean"),
    ),
)
FOLD_SCORES = TableSpec(
    "fold_scores",
    _expand_column_groups(
        ("search_id", "bigint"),
        ("model", "string"),
        ("candidate fold", "bigint"),
        ("params", "string"),
        ("score fit_seconds", "double"),
        ("error_curve", "array<double>"),
    ),
)
PREDICTION_LOG = TableSpec(
    "prediction_log",
    _expand_column_groups(
        ("eval_id fold case_id", "bigint"),
        ("task", "string"),
        ("actual predicted", "double"),
    ),
)
