"""Command-line entry point: run ``python -m foldwise JOB INPUT OUTPUT`` or pass this file to ``spark-submit``."""

import argparse
import logging
import sys
from collections.abc import Sequence

from foldwise.plans.campaign.job import (
    campaign_default_comparison,
    campaign_model_evaluation,
)
from foldwise.plans.campaign.ranking import campaign_call_ranking
from foldwise.plans.claims.job import claim_cost_prediction, claim_tuned_scoring
from foldwise.plans.deliveries.loads import (
    campaign_file_load,
    csv_typed_load,
    spend_file_load,
)
from foldwise.plans.driving.steps import trial_log_export
from foldwise.plans.driving.trials import trial_progress_report
from foldwise.plans.driving.values import action_value_report
from foldwise.plans.experiments.searches import fold_score_sheet
from foldwise.plans.segments.segmentation import buyer_segmentation
from foldwise.plans.students.models import student_pass_prediction
from foldwise.session import session_builder
from foldwise.sources.tables import InputError

JOBS = {
    "claims": claim_cost_prediction,
    "claims-tuned": claim_tuned_scoring,
    "campaign": campaign_model_evaluation,
    "campaign-defaults": campaign_default_comparison,
    "campaign-ranking": campaign_call_ranking,
    "segments": buyer_segmentation,
    "students": student_pass_prediction,
    "trial-report": trial_progress_report,
    "trial-logs": trial_log_export,
    "value-reports": action_value_report,
    "score-sheet": fold_score_sheet,
    "load-calls": campaign_file_load,
    "load-spend": spend_file_load,
    "load-any": csv_typed_load,
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="foldwise", description="Run one job from end to end."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        job_parser.add_argument(
            "input", help="folder with the tables, as NAME.parquet or NAME.csv"
        )
        job_parser.add_argument("output", help="folder for the results")
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("foldwise").setLevel(logging.INFO)
    spark = session_builder(f"foldwise {args.job}").getOrCreate()
    try:
        JOBS[args.job](spark, args.input, args.output)
    except InputError as error:
        print(f"foldwise: {error}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
