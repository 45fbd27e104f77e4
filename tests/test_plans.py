"""Check physical plans for filter pushdown, column pruning, and no Python UDFs or single-partition shuffles."""

import re

import pytest
from foldwise.plans.driving import steps, trials, values
from foldwise.plans.experiments import predictions, searches

FORBIDDEN_PLAN_PATTERNS = (
    "SinglePartition",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
)


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        (steps.step_reward_scoring, "In(light", "received_at"),
        (values.action_values, "LessThanOrEqual(reward", "deadline"),
        (trials.agent_grades, "EqualTo(testing,true)", "received_at"),
        (predictions.classifier_roc_auc, "EqualTo(task,response)", None),
        (searches.best_candidates, "GreaterThanOrEqual(fold,1)", "error_curve"),
        (searches.early_stopping_rounds, "IsNotNull(error_curve)", "params"),
    ],
)
def test_physical_plan_prunes_scans_and_avoids_forbidden_operators(
    spark, tiny, capsys, query, pushed, unread
):
    query(spark, tiny).explain("formatted")
    plan = capsys.readouterr().out
    assert [operator for operator in FORBIDDEN_PLAN_PATTERNS if operator in plan] == []
    assert pushed in " ".join(re.findall("PushedFilters: .*", plan))
    assert unread not in re.findall(
        r"\w+", " ".join(re.findall("ReadSchema: .*", plan))
    )
