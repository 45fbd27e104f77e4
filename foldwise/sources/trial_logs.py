"""Write the trial log as per-agent CSV files, in the format that the trial report expects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.operators.steps import TRIAL_KEY
from foldwise.running import get_compute_partition_count
from foldwise.sources.outputs import write_csv
from foldwise.sources.schemas import CAB_TRIALS


def write_trial_logs(trials: DataFrame, folder: str) -> None:
    """Write each agent's trials, training trials first. A long log spans multiple files, ordered by name."""
    param_entries = (
        F.concat(F.lit(f"'{name[0]}': "), name) for name in ("alpha", "epsilon")
    )
    formatted = trials.withColumns(
        {
            "testing": F.initcap(F.col("testing").cast("string")),
            "parameters": F.concat(
                F.lit("{"), F.concat_ws(", ", *param_entries), F.lit("}")
            ),
        }
    )
    partitioned = formatted.repartitionByRange(
        get_compute_partition_count(trials.sparkSession), *TRIAL_KEY
    )
    write_csv(
        partitioned.sortWithinPartitions(*TRIAL_KEY).select(*CAB_TRIALS.columns),
        folder,
        per=["agent_id"],
    )
