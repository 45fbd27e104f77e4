"""DuckDB SQL equivalents of the experiment log queries."""

_PREDICTIONS_SUBQUERY = (
    "(SELECT DISTINCT * FROM prediction_log WHERE isfinite(predicted))"
)
_LABELLED_RESPONSE_PREDICTIONS = (
    f"{_PREDICTIONS_SUBQUERY} WHERE task = 'response' AND actual IN (0, 1)"
)
_LABELLED_COST_PREDICTIONS = (
    f"{_PREDICTIONS_SUBQUERY} WHERE task = 'cost' AND isfinite(actual)"
)
_FOLD_SCORES_SUBQUERY = "(SELECT DISTINCT * REPLACE (if(isfinite(score), score, NULL) AS score) FROM fold_scores)"

CLASSIFIER_METRICS = f"""
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS label_auc
FROM (
    SELECT eval_id,
        count(*) FILTER (actual = 1 AND predicted > 0.5) AS tp,
        count(*) FILTER (actual = 0 AND predicted > 0.5) AS fp,
        count(*) FILTER (actual = 1 AND predicted <= 0.5) AS fn,
        count(*) FILTER (actual = 0 AND predicted <= 0.5) AS tn
    FROM {_LABELLED_RESPONSE_PREDICTIONS} GROUP BY eval_id)"""

CLASSIFIER_ROC_AUC = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY eval_id ORDER BY predicted)
        + (count(*) OVER (PARTITION BY eval_id, predicted) - 1) / 2 AS mid_rank
    FROM {_LABELLED_RESPONSE_PREDICTIONS})
SELECT eval_id, count(*) FILTER (actual = 1) AS positives, count(*) FILTER (actual = 0) AS negatives,
    (sum(mid_rank * actual) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS auc
FROM ranked GROUP BY eval_id"""

REGRESSION_METRICS = f"""
SELECT eval_id, fold, count(*) AS cases, avg(abs(exp(predicted) - exp(actual))) AS mae,
    if(min(actual) < max(actual), 1 - avg((predicted - actual) ** 2) / var_pop(actual), NULL) AS r2
FROM {_LABELLED_COST_PREDICTIONS} GROUP BY ALL"""

FAIR_LOSS_DERIVATIVES = f"""
SELECT eval_id, fold, case_id, predicted - actual AS residual,
    0.7 * residual / (abs(residual) + 0.7) AS gradient, 0.49 / (abs(residual) + 0.7) ** 2 AS hessian
FROM {_LABELLED_COST_PREDICTIONS}"""

FOLD_AVERAGED_PREDICTIONS = f"""
SELECT eval_id, case_id, count(*) AS folds, avg(exp(predicted) - 200) AS predicted_loss
FROM {_PREDICTIONS_SUBQUERY} WHERE task = 'cost' AND coalesce(isnan(actual), true) GROUP BY ALL"""

FOLD_SCORE_SUMMARY = f"""
SELECT search_id, model, candidate, count(score) AS folds, count(*) - count(score) AS failed,
    avg(score) AS mean_score, stddev_pop(score) AS std_score,
    min(score) AS min_score, max(score) AS max_score,
    coalesce(sum(fit_seconds) FILTER (isfinite(fit_seconds)), 0) AS total_seconds
FROM {_FOLD_SCORES_SUBQUERY} WHERE fold >= 1 GROUP BY ALL"""

FOLD_SCORE_BOXES = f"""
WITH boxed AS (
    SELECT *, quantile_cont(score, 0.25) OVER box AS q1, median(score) OVER box AS median,
        quantile_cont(score, 0.75) OVER box AS q3,
        score < q1 - 1.5 * (q3 - q1) - 1e-9 AS below, score > q3 + 1.5 * (q3 - q1) + 1e-9 AS above
    FROM {_FOLD_SCORES_SUBQUERY} WHERE fold >= 1 AND score IS NOT NULL WINDOW box AS (PARTITION BY search_id, model, candidate))
SELECT search_id, model, candidate, count(*) AS folds, q1, median, q3,
    min(score) FILTER (NOT below) AS low_whisker, max(score) FILTER (NOT above) AS high_whisker,
    count(*) FILTER (below) AS low_outliers, count(*) FILTER (above) AS high_outliers
FROM boxed GROUP BY ALL"""

FOLD_SCORE_SHEET = f"""
SELECT search_id, model, candidate,
    {", ".join(f"max(score) FILTER (fold = {fold}) AS fold_{fold}" for fold in range(1, 11))},
    max(score) FILTER (fold = 0) AS test_score
FROM {_FOLD_SCORES_SUBQUERY} GROUP BY ALL"""

BEST_CANDIDATES = f"""
WITH means AS (
    SELECT search_id, model, candidate, first(params ORDER BY fold) AS params,
        round(avg(score), 9) AS mean_score
    FROM {_FOLD_SCORES_SUBQUERY} WHERE fold >= 1 AND score IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY search_id, model) AS candidates FROM means
QUALIFY row_number() OVER (PARTITION BY search_id, model ORDER BY mean_score DESC, candidate) = 1"""

EARLY_STOPPING_ROUNDS = f"""
WITH entries AS (
    SELECT search_id, model, candidate, fold, unnest(error_curve) AS entry,
        generate_subscripts(error_curve, 1) AS round_no
    FROM {_FOLD_SCORES_SUBQUERY} WHERE fold >= 1),
usable AS (
    FROM entries QUALIFY bool_and(coalesce(isfinite(entry), false))
        OVER (PARTITION BY search_id, model, candidate, fold ORDER BY round_no)),
means AS (
    SELECT search_id, model, candidate, round_no, count(*) AS folds, round(avg(entry), 6) AS mean
    FROM usable GROUP BY ALL),
running AS (
    SELECT *, min([mean, round_no]) OVER (search ORDER BY round_no) AS best FROM means
    WINDOW search AS (PARTITION BY search_id, model, candidate)
    QUALIFY folds = max(folds) OVER search)
SELECT search_id, model, candidate, folds, best[2]::INTEGER AS best_round,
    round_no::INTEGER AS stop_round, best[1] AS best_error
FROM running WINDOW search AS (PARTITION BY search_id, model, candidate)
QUALIFY round_no = coalesce(
    min(round_no) FILTER (round_no = best[2] + 100) OVER search, max(round_no) OVER search)"""
