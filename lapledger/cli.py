"""Command-line interface with one subcommand per batch job and one for the predefined queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lapledger import study
from lapledger.jobs import (
    audit,
    clean,
    dashboard,
    deliveries,
    exploration,
    features,
    hypotheses,
    stages,
    strategy,
    training,
)
from lapledger.operators.checks import DataQualityError
from lapledger.queries.catalog import QUERIES
from lapledger.runtime.session import build_session
from lapledger.streaming.catalog import STREAMS, run_stream

logger = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 100

_CHOICES = {"query": sorted(QUERIES), "stream": sorted(STREAMS)}

_OPTIONS = {
    "--first-season": {"type": int, "default": study.FIRST_SEASON},
    "--last-season": {"type": int, "default": study.LAST_SEASON},
    "--strict": {
        "action": "store_true",
        "help": "stop on problems that are otherwise only logged",
    },
    "--only": {"choices": list(stages.STAGES), "help": "run just this stage"},
    "--force": {"action": "store_true", "help": "rebuild stages that are up to date"},
    "--compression": {
        "choices": ["gzip"],
        "help": "compress the CSV files of the layers",
    },
    "--seasons": {"type": int, "nargs": "+", "help": "republish just these years"},
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "--files-per-batch": {"type": int},
    "--model-folder": {"help": "the saved model that model_scoring applies"},
    "--save": {
        "help": "write the result as Parquet to this new folder instead of showing it"
    },
    "--output": {
        "help": "the folder for the model, list or table that the query delivers besides its result"
    },
    "--driver-id": {"type": int},
    "--constructor-id": {"type": int},
}


def run_query(
    spark: SparkSession,
    query: str,
    data_dir: str,
    save: str | None = None,
    output: str | None = None,
) -> DataFrame | None:
    """Run a predefined query against a folder of raw Parquet tables."""
    writes_artifacts = "output" in inspect.signature(QUERIES[query]).parameters
    if output and not writes_artifacts:
        raise DataQualityError(
            f"{query} delivers nothing besides its result; use --save to keep that"
        )
    if writes_artifacts and not output:
        logger.warning(
            "without --output, the files that %s delivers are removed at the end", query
        )
    result = QUERIES[query](spark, data_dir, **({"output": output} if output else {}))
    if save is None:
        return result
    result.write.parquet(save)
    return None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lapledger")
    parser.add_argument(
        "--master", help="Spark master URL; by default the one Spark is configured with"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, job: Callable, *options: str) -> None:
        """Register a subcommand. The job's required parameters after the session become positional arguments."""
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                arg_type = int if parameter.annotation == "int" else str
                subparser.add_argument(
                    parameter.name, type=arg_type, choices=_CHOICES.get(parameter.name)
                )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(job=job)

    season_options = ("--first-season", "--last-season")
    add_command(
        "run",
        stages.run_stages,
        *season_options,
        "--only",
        "--force",
        "--strict",
        "--compression",
    )
    add_command(
        "clean", clean.build_clean_layer, *season_options, "--strict", "--compression"
    )
    add_command("features", features.build_processed_layer, "--strict", "--compression")
    add_command("explore", exploration.build_exploration_report)
    add_command("hypotheses", hypotheses.build_hypothesis_report)
    add_command("train", training.train_models, "--strict")
    add_command("nulls", audit.audit_processed_nulls)
    add_command("season", audit.look_up_season, "--driver-id", "--constructor-id")
    add_command("strategy", strategy.build_strategy_table, "--strict")
    add_command("ingest", deliveries.ingest_folder)
    add_command("merge", deliveries.merge_deliveries)
    add_command("publish", dashboard.publish_dashboard, "--seasons")
    add_command(
        "stream", run_stream, "--interval", "--files-per-batch", "--model-folder"
    )
    add_command("query", run_query, "--save", "--output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and show its report. Return exit status 1 if a data quality check fails."""
    job_kwargs = vars(_build_parser().parse_args(argv))
    job = job_kwargs.pop("job")
    master = job_kwargs.pop("master")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lapledger").setLevel(logging.INFO)
    try:
        report = job(build_session(master), **job_kwargs)
    except DataQualityError as error:
        logger.error("%s", error)
        return 1
    if isinstance(report, DataFrame):
        report.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0
