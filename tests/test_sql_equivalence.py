"""Check that each deterministic query returns the same rows as its reference SQL in DuckDB."""

import pytest

from foldwise.operators import encoding
from foldwise.plans.campaign import features as campaign_features
from foldwise.plans.campaign import similarity as campaign_similarity
from foldwise.plans.campaign import sql as campaign_sql
from foldwise.plans.claims import features as claim_features
from foldwise.plans.claims import profile as claim_profile
from foldwise.plans.claims import sql as claims_sql
from foldwise.plans.deliveries import loads
from foldwise.plans.deliveries import sql as deliveries_sql
from foldwise.plans.distributions import curves
from foldwise.plans.distributions import sql as distributions_sql
from foldwise.plans.driving import sql as driving_sql
from foldwise.plans.driving import steps, trials, values
from foldwise.plans.experiments import predictions, searches
from foldwise.plans.experiments import sql as experiments_sql
from foldwise.plans.segments import spend
from foldwise.plans.segments import sql as segments_sql
from tests.helpers import assert_same_rows, run_sql

REFERENCE_SQL = {
    spend.spend_clean_table: segments_sql.SPEND_CLEAN_TABLE,
    spend.spend_outlier_flags: segments_sql.SPEND_OUTLIER_FLAGS,
    spend.spend_profile: segments_sql.SPEND_PROFILE,
    spend.typical_spend: segments_sql.TYPICAL_SPEND,
    spend.spend_pair_density: segments_sql.SPEND_PAIR_DENSITY,
    spend.spend_kernel_density: segments_sql.SPEND_KERNEL_DENSITY,
    curves.raw_density_curves: distributions_sql.RAW_DENSITY_CURVES,
    steps.step_violation_audit: driving_sql.STEP_VIOLATION_AUDIT,
    steps.step_reward_scoring: driving_sql.STEP_REWARD_SCORING,
    steps.junction_traffic: driving_sql.JUNCTION_TRAFFIC,
    steps.trial_log_export: driving_sql.TRIAL_LOG,
    steps.stream_trial_totals: driving_sql.TRIAL_TOTALS,
    values.action_values: driving_sql.ACTION_VALUES,
    values.greedy_policy: driving_sql.GREEDY_POLICY,
    values.policy_safety_audit: driving_sql.POLICY_SAFETY_AUDIT,
    values.action_value_report: driving_sql.ACTION_VALUE_REPORT,
    values.action_value_upsert: driving_sql.ACTION_VALUE_UPSERT,
    values.stream_action_values: driving_sql.ACTION_VALUES,
    trials.trial_log_expansion: driving_sql.TRIAL_LOG_EXPANSION,
    trials.agent_grades: driving_sql.AGENT_GRADES,
    trials.learning_setting_comparison: driving_sql.LEARNING_SETTING_COMPARISON,
    trials.trial_progress_report: driving_sql.TRIAL_PROGRESS,
    predictions.classifier_metrics: experiments_sql.CLASSIFIER_METRICS,
    predictions.classifier_roc_auc: experiments_sql.CLASSIFIER_ROC_AUC,
    predictions.regression_metrics: experiments_sql.REGRESSION_METRICS,
    predictions.fair_loss_derivatives: experiments_sql.FAIR_LOSS_DERIVATIVES,
    predictions.fold_averaged_predictions: experiments_sql.FOLD_AVERAGED_PREDICTIONS,
    searches.fold_score_summary: experiments_sql.FOLD_SCORE_SUMMARY,
    searches.fold_score_boxes: experiments_sql.FOLD_SCORE_BOXES,
    searches.fold_score_sheet: experiments_sql.FOLD_SCORE_SHEET,
    searches.best_candidates: experiments_sql.BEST_CANDIDATES,
    searches.early_stopping_rounds: experiments_sql.EARLY_STOPPING_ROUNDS,
    loads.campaign_file_load: deliveries_sql.CAMPAIGN_RECORDS,
    loads.spend_file_load: deliveries_sql.SPEND_RECORDS,
    loads.trial_file_load: deliveries_sql.TRIAL_RECORDS,
    loads.csv_schema_inference: deliveries_sql.INFERRED_SCHEMAS,
    loads.csv_typed_load: deliveries_sql.TYPED_CELLS,
    claim_profile.claim_preview: claims_sql.CLAIM_PREVIEW,
    claim_profile.claim_column_overview: claims_sql.CLAIM_COLUMN_OVERVIEW,
    claim_profile.claim_numeric_profile: claims_sql.CLAIM_NUMERIC_PROFILE,
    claim_profile.claim_correlations: claims_sql.CLAIM_CORRELATIONS,
    claim_profile.claim_correlated_pruning: claims_sql.CLAIM_CORRELATED_PRUNING,
    claim_profile.claim_histograms: claims_sql.CLAIM_HISTOGRAMS,
    claim_profile.claim_pair_density: claims_sql.CLAIM_PAIR_DENSITY,
    claim_profile.claim_box_summary: claims_sql.CLAIM_BOX_SUMMARY,
    claim_profile.claim_level_frequencies: claims_sql.CLAIM_LEVEL_FREQUENCIES,
    claim_profile.claim_level_mismatch: claims_sql.CLAIM_LEVEL_MISMATCH,
    claim_features.claim_feature_matrix: claims_sql.CLAIM_FEATURE_MATRIX,
    claim_features.claim_folds: claims_sql.CLAIM_FOLDS,
    campaign_features.campaign_split: campaign_sql.CAMPAIGN_SPLIT,
    campaign_features.campaign_folds: campaign_sql.CAMPAIGN_FOLDS,
    campaign_features.campaign_class_weights: campaign_sql.CAMPAIGN_CLASS_WEIGHTS,
    campaign_features.campaign_feature_matrix: campaign_sql.CAMPAIGN_FEATURE_MATRIX,
    campaign_similarity.campaign_neighbours: campaign_sql.CAMPAIGN_NEIGHBOURS,
    campaign_similarity.campaign_boundary_links: campaign_sql.CAMPAIGN_BOUNDARY_LINKS,
}


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(query(spark, data_dir), run_sql(REFERENCE_SQL[query], data_dir))


@pytest.mark.parametrize("query", [campaign_features.campaign_feature_matrix])
def test_feature_matrix_matches_sql_when_levels_exceed_broadcast_threshold(
    spark, odd, monkeypatch, query
):
    monkeypatch.setattr(encoding, "BROADCAST_LEVELS", 3)
    assert_same_rows(query(spark, odd), run_sql(REFERENCE_SQL[query], odd))
