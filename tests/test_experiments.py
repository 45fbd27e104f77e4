"""Test hyperparameter search queries on the fold score log against hand-computed results."""

from foldwise.plans.experiments.searches import best_candidates, early_stopping_rounds
from foldwise.sources.schemas import FOLD_SCORES
from foldwise.storage import create_inline_table


def write_fold_scores(spark, output_dir, fits: list[tuple]) -> str:
    """Write one search from (candidate, fold, score, error curve) tuples, duplicating every row."""
    rows = [
        (1, "m", candidate, fold, f"p{candidate}", score, 1.0, curve)
        for candidate, fold, score, curve in fits
    ]
    create_inline_table(spark, rows * 2, FOLD_SCORES.schema).write.parquet(
        f"{output_dir}/fold_scores.parquet"
    )
    return str(output_dir)


def test_selects_first_tied_candidate_and_ignores_test_fold(spark, tmp_path):
    scores = {1: [1.0, 0.25, 0.25], 2: [0.0, 0.25, 0.75], 3: [0.9, 0.5, None]}
    fits = [
        (candidate, fold, score, None)
        for candidate, folds in scores.items()
        for fold, score in enumerate(folds)
    ]
    assert best_candidates(
        spark, write_fold_scores(spark, tmp_path, fits)
    ).collect() == [(1, "m", 2, "p2", 0.5, 3)]


def test_early_stopping_patience_is_100_rounds(spark, tmp_path):
    curves = {
        1: [[5.0] * 100 + [1.0, 2.0]],
        2: [[5.0] * 101 + [1.0]],
        3: [[4.0, 1.0, 9.0, 0.0], [4.0, 3.0, 1.0]],
    }
    fits = [
        (candidate, fold, 0.0, curve)
        for candidate, folds in curves.items()
        for fold, curve in enumerate(folds, 1)
    ]
    actual = early_stopping_rounds(
        spark, write_fold_scores(spark, tmp_path, fits)
    ).drop("search_id", "model")
    assert sorted(actual.collect()) == [
        (1, 1, 101, 102, 1.0),
        (2, 1, 1, 101, 5.0),
        (3, 2, 2, 3, 2.0),
    ]
