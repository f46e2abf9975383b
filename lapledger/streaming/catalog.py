"""Registry of streaming jobs, and an entry point to run them against input and output folders."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lapledger.plans.archive import RawDataset
from lapledger.runtime.scratch import materialize
from lapledger.streaming import deliveries, pit_stops, results
from lapledger.streaming.runner import RunningJob, StreamTarget, read_feed


class StreamSpec(NamedTuple):
    """A job's start function and its raw input tables, both streaming (``feeds``) and static (``fixed``)."""

    start: Callable[..., RunningJob]
    feeds: tuple[str, ...]
    fixed: tuple[str, ...] = ()


STREAMS = {
    "enriched_results": StreamSpec(
        results.enrich_results, ("race_results",), ("races",)
    ),
    "driver_season_rates": StreamSpec(
        results.track_driver_seasons, ("race_results",), ("races",)
    ),
    "teammate_gap": StreamSpec(
        results.track_teammate_gaps, ("race_results",), ("races",)
    ),
    "grid_finish_correlation": StreamSpec(
        results.track_grid_finish_correlation, ("race_results",), ("races",)
    ),
    "model_scoring": StreamSpec(results.score_results, ("race_results",), ("races",)),
    "team_pit_average": StreamSpec(
        pit_stops.track_team_averages, ("pit_stops",), ("race_results", "races")
    ),
    "stops_to_results": StreamSpec(
        pit_stops.match_stops_to_results, ("pit_stops", "race_results")
    ),
    "stoppage_monitor": StreamSpec(pit_stops.monitor_stoppages, ("pit_stops",)),
    "result_files_upsert": StreamSpec(
        deliveries.upsert_result_files, ("result_files",)
    ),
}


def run_stream(
    spark: SparkSession,
    stream: str,
    feed_folder: str,
    data_dir: str,
    target_folder: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Run a streaming job on the files that arrive in ``<feed_folder>/<table>``, resuming from its checkpoint.

    Static tables are read from the raw Parquet folder ``data_dir``. Returns the output table once the job stops.
    """
    spec = STREAMS[stream]
    dataset = RawDataset(spark, data_dir)
    inputs = [
        read_feed(spark, f"{feed_folder}/{table}", table, files_per_batch)
        for table in spec.feeds
    ]
    inputs += dataset.raw_tables(*spec.fixed).values()
    if spec.start is results.score_results:
        if model_folder is None:
            raise ValueError("scoring needs the folder of a saved model")
        inputs += [materialize(dataset.pit_averages), model_folder]
    return spec.start(*inputs, StreamTarget(target_folder, interval)).wait()
