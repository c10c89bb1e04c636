"""Command-line interface with one subcommand per batch or streaming job. Arguments come from the job's signature."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from gustline.errors import ConfigurationError, DataError
from gustline.plans import (
    checks,
    deliveries,
    modelling,
    preparation,
    reports,
    stages,
    updates,
)
from gustline.plans.result import JobResult
from gustline.session import get_session
from gustline.settings import serialize_settings, load_settings
from gustline.streaming.features import SeriesFeatures
from gustline.streaming.forecasts import FreshestForecasts, LivePredictions, MergedData
from gustline.streaming.job import StreamJob
from gustline.streaming.uploads import BacktestUploads, DailyUploadErrors, ScoreUploads

COMMANDS: dict[str, Callable[..., JobResult | StreamJob]] = {
    "run": stages.raw_to_predictions,
    "prepare": preparation.raw_to_train_predict,
    "prepare-in-stages": stages.prepare_in_stages,
    "load-files": deliveries.load_site_files,
    "quarantine": deliveries.quarantine_lines,
    "check": checks.data_quality_report,
    "merge": preparation.merge_data,
    "reduce": preparation.aggregate_weather,
    "clip": preparation.clip_outliers,
    "attach": preparation.attach_predictions,
    "features": preparation.create_features,
    "split": preparation.split_train_predict,
    "split-by-order": preparation.split_by_forecast_order,
    "enlarge": preparation.augment_train_table,
    "upsert": updates.upsert_forecasts,
    "refresh": updates.refresh_sites,
    "explore": reports.exploratory_report,
    "importance": reports.importance_report,
    "forest": reports.evaluate_forest_baseline,
    "to-csv": reports.export_as_csv,
    "train": modelling.train_model,
    "learning-curve": modelling.compute_learning_curve,
    "backtest": modelling.backtest_model,
    "promote": modelling.promote_model,
    "predict": modelling.predict_power,
    "train-per-site": modelling.train_site_models,
    "predict-per-site": modelling.predict_per_site,
    "export": modelling.export_predictions,
    "deliver-history": preparation.export_power_history,
    "score-files": modelling.score_files,
    "validate-uploads": modelling.validate_uploads,
    "stream-freshest": FreshestForecasts,
    "stream-merge": MergedData,
    "stream-features": SeriesFeatures,
    "stream-predict": LivePredictions,
    "stream-score-uploads": ScoreUploads,
    "stream-test-uploads": BacktestUploads,
    "stream-upload-errors": DailyUploadErrors,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Required job parameters become positional arguments, and those with defaults become options."""
    parser = argparse.ArgumentParser(
        prog="gustline", description="Wind power forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _session, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.default is inspect.Parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                help_text = (
                    "a TOML file"
                    if parameter.name == "settings"
                    else f"default: {parameter.default}"
                )
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    help=help_text,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code. Batch jobs print their metrics and output directories as JSON."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gustline").setLevel(logging.INFO)
    try:
        if "settings" in arguments:
            arguments["settings"] = load_settings(arguments["settings"])
        result = COMMANDS[command](get_session(f"gustline {command}"), **arguments)
        if isinstance(result, StreamJob):
            result.start().awaitTermination()
        else:
            print(
                json.dumps(
                    serialize_settings(result.facts) | {"folders": result.folders},
                    indent=2,
                )
            )
    except (ConfigurationError, DataError) as error:
        print(f"gustline {command}: {error}", file=sys.stderr)
        return 2
    return 0
