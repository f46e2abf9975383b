"""Streaming jobs that process raw results. ``races`` is always the static raw table of all races."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.functions.statistics import fisher_interval
from lapledger.modeling.model import Model
from lapledger.operators.joins import lookup
from lapledger.plans import cleaning, frames, results
from lapledger.plans.exploration import grid_finish_corr
from lapledger.plans.results import DRIVER_SEASON_KEY, TEAM_SEASON_KEY
from lapledger.sources.schemas import DOUBLE, LONG, PROCESSED_SCHEMAS, TEXT, schema
from lapledger.sources.versioned import PARENT_ID_PARTITIONER, AppendTable, KeyedTable
from lapledger.streaming import runner
from lapledger.streaming.runner import RunningJob, StreamTarget
from lapledger.streaming.state import aggregate_running_event_totals

ENRICHED_SCHEMA = schema(*schema(result_id=LONG), *PROCESSED_SCHEMAS["results"])
SCORES_SCHEMA = schema(
    result_id=LONG, year=LONG, position=LONG, prediction=DOUBLE, residual=DOUBLE
)


def _enrich_feed(feed: DataFrame, races: DataFrame) -> DataFrame:
    clean_df = cleaning.clean_table("race_results", feed, "result_id")
    return results.enrich(clean_df, races.filter(cleaning.in_seasons()), "circuit_id")


def enrich_results(
    feed: DataFrame, races: DataFrame, target: StreamTarget
) -> RunningJob:
    """Append cleaned and enriched results. Results for unknown races are quarantined in their raw form."""
    table = AppendTable(feed.sparkSession, target.path("table"), ENRICHED_SCHEMA)
    quarantine = AppendTable(
        feed.sparkSession, target.path("quarantine"), schema(*feed.schema, reason=TEXT)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unmatched_df = lookup(
            batch_df, races.select("race_id"), ["race_id"], "left_anti"
        )
        quarantine.append(
            unmatched_df.withColumn("reason", F.lit("unknown_race")), batch_id
        )
        table.append(_enrich_feed(batch_df, races), batch_id)

    return RunningJob(runner.start(feed, target, process_batch), table, quarantine)


def track_driver_seasons(
    feed: DataFrame, races: DataFrame, target: StreamTarget
) -> RunningJob:
    """Maintain points per race by driver and season. A repeated entry adds to the points but not the race count."""
    starts_df = _enrich_feed(feed, races).filter(results.is_start())
    totals_df = aggregate_running_event_totals(
        starts_df, DRIVER_SEASON_KEY, "race_id", "points"
    )
    return runner.update_table(
        results.compute_season_rates(totals_df), DRIVER_SEASON_KEY, target
    )


def track_teammate_gaps(
    feed: DataFrame, races: DataFrame, target: StreamTarget
) -> RunningJob:
    """Maintain the teammate gap per team and season.

    Totals are also stored for all of a team's drivers, because any of them may later move into the top two.
    """
    team_driver_key = [*TEAM_SEASON_KEY, "driver_id"]
    totals_df = aggregate_running_event_totals(
        _enrich_feed(feed, races).filter(results.is_start()),
        team_driver_key,
        "race_id",
        "points",
    )
    totals_table = KeyedTable(
        feed.sparkSession,
        target.path("seats"),
        totals_df.schema,
        team_driver_key,
        PARENT_ID_PARTITIONER,
    )
    gaps_table = KeyedTable(
        feed.sparkSession,
        target.path("table"),
        PROCESSED_SCHEMAS["team_season"],
        TEAM_SEASON_KEY,
        PARENT_ID_PARTITIONER,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        runner.store(totals_table, batch_df, batch_id)
        affected_teams_df = totals_table.read(
            matching=totals_table.last_written().select(*TEAM_SEASON_KEY)
        )
        gaps_table.upsert(
            results.compute_teammate_gaps(affected_teams_df), version=batch_id
        )

    return RunningJob(
        runner.start(totals_df, target, process_batch, "update"), gaps_table
    )


def track_grid_finish_correlation(
    feed: DataFrame, races: DataFrame, target: StreamTarget
) -> RunningJob:
    """Maintain each season's grid-to-finish correlation and confidence interval from running statistical moments."""
    finishers_df = _enrich_feed(feed, races).filter(results.is_finisher())
    season_stats_df = finishers_df.groupBy("year").agg(
        F.count("*").alias("n"),
        F.avg("position_change").alias("mean_position_change"),
        grid_finish_corr().alias("pearson_r"),
    )
    return runner.update_table(
        season_stats_df.select("*", *fisher_interval(F.col("pearson_r"), F.col("n"))),
        ["year"],
        target,
    )


def score_results(
    feed: DataFrame,
    races: DataFrame,
    pit_averages: DataFrame,
    model_folder: str,
    target: StreamTarget,
) -> RunningJob:
    """Score incoming finishers with a saved model. A negative ``residual`` means a better finish than predicted."""
    model = Model.load(feed.sparkSession, model_folder)
    table = AppendTable(feed.sparkSession, target.path("table"), SCORES_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        features_df = frames.drop_incomplete_rows(
            frames.build_frame_candidates(_enrich_feed(batch_df, races), pit_averages)
        )
        table.append(
            model.predict(features_df).withColumn(
                "residual", F.col("position") - F.col("prediction")
            ),
            batch_id,
        )

    return RunningJob(runner.start(feed, target, process_batch), table)
