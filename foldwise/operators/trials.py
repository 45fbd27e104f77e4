"""Parse the trial log and compute metrics, progress curves and grades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.numeric import finite_or_null
from foldwise.functions.text import extract_dict_number, normalize_dict_pairs
from foldwise.functions.traffic import SEVERITY_COUNTS
from foldwise.operators.joins import join_lookup
from foldwise.operators.ordering import with_rank, with_rolling_means
from foldwise.operators.steps import TRIAL_KEY, resolve_agent_settings
from foldwise.storage import checkpoint_dataframe

ROLLING_WINDOW_TRIALS = 10
# Minimum percentage of successful trials for each reliability grade.
RELIABILITY_GRADES = {"A+": 100, "A": 90, "B": 80, "C": 70, "D": 60, "F": 0}
TOP_GRADES = ("A+", "A")


def expand_trials(trials_df: DataFrame) -> DataFrame:
    """Deduplicate trials, parse ``parameters`` and ``actions``, and derive per-step metrics."""
    deduplicated_df = trials_df.select(
        *TRIAL_KEY,
        "parameters",
        "actions",
        F.try_subtract("initial_deadline", "final_deadline").alias("steps"),
        finite_or_null("net_reward").alias("net_reward"),
        F.when(F.col("success").isin(0, 1), F.col("success"))
        .cast("int")
        .alias("success"),
    ).distinct()
    return deduplicated_df.withColumns(
        {name: normalize_dict_pairs(name) for name in ("parameters", "actions")}
    ).select(
        *TRIAL_KEY,
        finite_or_null(extract_dict_number("parameters", "e", "double")).alias(
            "epsilon"
        ),
        finite_or_null(extract_dict_number("parameters", "a", "double")).alias("alpha"),
        *(
            extract_dict_number("actions", str(key), "bigint").alias(name)
            for key, name in enumerate(SEVERITY_COUNTS)
        ),
        "steps",
        F.try_divide("net_reward", "steps").alias("reward_per_step"),
        "success",
    )


def find_short_logs(expanded_df: DataFrame) -> DataFrame:
    """Return the trial counts of agents with too few trials to fill one rolling window."""
    counts_df = expanded_df.groupBy("agent_id").agg(F.count("*").alias("trials"))
    return counts_df.filter(F.col("trials") < ROLLING_WINDOW_TRIALS)


def compute_progress_curves(expanded_df: DataFrame) -> DataFrame:
    """Compute rolling reward, reliability and violation rates over each agent's training trials."""
    metrics = {
        "average_reward": F.col("reward_per_step"),
        "reliability_rate": F.col("success") * 100.0,
        **{name: F.try_divide(name, "steps") for name in SEVERITY_COUNTS},
    }
    training_df = expanded_df.filter(~F.col("testing"))
    eligible_df = join_lookup(
        training_df,
        checkpoint_dataframe(find_short_logs(expanded_df)),
        ["agent_id"],
        "left_anti",
    )
    curves_df = checkpoint_dataframe(
        with_rolling_means(
            eligible_df, ["agent_id"], ["trial"], metrics, ROLLING_WINDOW_TRIALS
        )
        .select("agent_id", "trial", "epsilon", "alpha", *metrics)
        .withColumn("bad", 1 - F.col("good"))
    )
    peaks_df = curves_df.groupBy("agent_id").agg(F.max("bad").alias("peak_bad"))
    return join_lookup(curves_df, checkpoint_dataframe(peaks_df), ["agent_id"])


def _safety_grade() -> Column:
    return (
        F.when((F.col("good") == F.col("steps")) & (F.col("good") != 0), "A+")
        .when(F.col("major_acc") > 0, "F")
        .when(F.col("minor_acc") > 0, "D")
        .when(F.col("major") > 0, "C")
        .when(F.col("minor") >= F.expr("trials div 2"), "B")
        .otherwise("A")
    )


def _reliability_grade() -> Column:
    grade_exprs = (
        F.when(F.col("successes") * 100 >= F.col("trials") * min_percent, grade)
        for grade, min_percent in RELIABILITY_GRADES.items()
    )
    return F.coalesce(*grade_exprs)


def grade_agents(expanded_df: DataFrame) -> DataFrame:
    """Grade each agent's safety and reliability, using only testing trials with no missing counts."""
    sum_cols = {"successes": "success"} | {
        name: name for name in ("steps", *SEVERITY_COUNTS)
    }
    # Aggregate conditionally: with a filter, predicate pushdown would repeat the parsing for every count.
    is_complete = F.expr(
        " AND ".join(f"{source} IS NOT NULL" for source in sum_cols.values())
    )
    return (
        expanded_df.filter("testing")
        .groupBy("agent_id")
        .agg(
            F.count_if(is_complete).alias("trials"),
            *(
                F.sum(F.when(is_complete, F.col(source))).alias(name)
                for name, source in sum_cols.items()
            ),
        )
        .filter("trials > 0")
        .withColumns({"safety": _safety_grade(), "reliability": _reliability_grade()})
        .select("agent_id", "trials", "steps", "successes", "safety", "reliability")
    )


def compare_settings(grades_df: DataFrame, agents_df: DataFrame) -> DataFrame:
    """Rank setting combinations by the fraction of agents with top safety and reliability grades."""
    has_top_grades = F.col("safety").isin(*TOP_GRADES) & F.col("reliability").isin(
        *TOP_GRADES
    )
    combinations_df = (
        grades_df.join(resolve_agent_settings(agents_df), "agent_id")
        .groupBy("learning", "alpha", "epsilon")
        .agg(
            F.count("*").alias("agents"),
            F.sum("trials").alias("trials"),
            (F.sum("successes") / F.sum("trials")).alias("success_rate"),
            F.count_if(has_top_grades).alias("top_agents"),
        )
    )
    ranked_df = with_rank(
        combinations_df, F.col("top_agents") / F.col("agents"), "place"
    )
    return ranked_df.withColumn("place", F.col("place").cast("int"))
