"""Streaming jobs that process raw pit stops."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.checks import DataQualityError, all_not_null
from lapledger.operators.joins import PackedLookupTable, lookup
from lapledger.plans import cleaning, pit_stops
from lapledger.plans.pit_stops import ENTRY_KEY
from lapledger.plans.results import TEAM_SEASON_KEY
from lapledger.runtime.scratch import materialize, new_scratch_path, scratch_scope
from lapledger.runtime.session import SHUFFLE_CLEANUP_SETTINGS
from lapledger.sources.schemas import DOUBLE, LONG, PROCESSED_SCHEMAS, TEXT, schema
from lapledger.sources.versioned import PARENT_ID_PARTITIONER, AppendTable, KeyedTable
from lapledger.streaming import runner
from lapledger.streaming.runner import RunningJob, StreamTarget
from lapledger.streaming.state import deduplicate_stream

STOP_KEY = (*ENTRY_KEY, "stop")
RUNNING_AVERAGES_SCHEMA = schema(
    *PROCESSED_SCHEMAS["avg_pit_stop"], service_stops=LONG, service_ms=DOUBLE
)
MATCHES_SCHEMA = schema(
    result_id=LONG,
    stop=LONG,
    race_id=LONG,
    driver_id=LONG,
    constructor_id=LONG,
    lap=LONG,
    duration_seconds=DOUBLE,
)

_SKEWED_RACE_THRESHOLD = 100


def track_team_averages(
    feed: DataFrame, results: DataFrame, races: DataFrame, target: StreamTarget
) -> RunningJob:
    """Maintain the average pit stop duration per team and season. Stops with no team or duration are quarantined.

    Exact totals are stored with each average, so a batch is applied incrementally without rereading earlier stops.
    """
    table = KeyedTable(
        feed.sparkSession,
        target.path("table"),
        RUNNING_AVERAGES_SCHEMA,
        TEAM_SEASON_KEY,
        PARENT_ID_PARTITIONER,
    )
    quarantine = AppendTable(
        feed.sparkSession, target.path("quarantine"), schema(*feed.schema, reason=TEXT)
    )
    entry_teams_df = lookup(
        pit_stops.build_entry_team_lookup(results),
        races.select("race_id", "year"),
        ["race_id"],
        "left",
    )
    entries_table = KeyedTable(
        feed.sparkSession,
        new_scratch_path(feed.sparkSession, "entries"),
        entry_teams_df.schema,
        ENTRY_KEY,
        PARENT_ID_PARTITIONER,
    )
    entries_table.replace(entry_teams_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejection_reason = F.when(~all_not_null("constructor_id"), "no_team").when(
            ~all_not_null("milliseconds"), "untimed"
        )
        joined_df = lookup(
            batch_df,
            entries_table.read(matching=batch_df.select("race_id")),
            ENTRY_KEY,
            "left",
        )
        with runner.cached(
            joined_df.withColumn("reason", rejection_reason)
        ) as stops_df:
            quarantine.append(stops_df.filter(all_not_null("reason")), batch_id)
            service_stops_df = stops_df.filter(
                cleaning.in_seasons() & pit_stops.is_service_stop()
            ).select(
                *TEAM_SEASON_KEY,
                F.lit(1).alias("service_stops"),
                F.col("milliseconds").alias("service_ms"),
            )
            stored_totals_df = table.read(
                matching=service_stops_df.select(*TEAM_SEASON_KEY)
            ).select(*service_stops_df.columns)
            table.upsert(
                _aggregate_running_averages(
                    stored_totals_df.unionByName(service_stops_df)
                ),
                version=batch_id,
            )

    return RunningJob(runner.start(feed, target, process_batch), table, quarantine)


def _aggregate_running_averages(totals_df: DataFrame) -> DataFrame:
    stop_count = F.sum("service_stops")
    total_ms = F.sum("service_ms")
    return totals_df.groupBy(*TEAM_SEASON_KEY).agg(
        pit_stops.mean_seconds(total_ms, stop_count).alias("avg_pit_stop_duration"),
        stop_count.alias("service_stops"),
        total_ms.alias("service_ms"),
    )


def match_stops_to_results(
    stop_feed: DataFrame, result_feed: DataFrame, target: StreamTarget, salts: int = 8
) -> RunningJob:
    """Join each distinct stop to every result for the same race entry, regardless of arrival order.

    There is no watermark, so all rows must be retained. Each is stored once in the Parquet table ``seen``,
    which uses far less disk than stream-stream join state. A batch is joined only to rows from the
    same races. Results of a skewed race are salted into ``salts`` buckets per entry.
    """
    stops_df = stop_feed.select(
        *STOP_KEY, "lap", "milliseconds", F.lit(True).alias("is_stop")
    )
    results_df = result_feed.select(
        *ENTRY_KEY, "result_id", "constructor_id", F.lit(False).alias("is_stop")
    )
    events_df = stops_df.unionByName(results_df, allowMissingColumns=True).filter(
        all_not_null(*ENTRY_KEY)
    )
    table_schemas = {
        "seen": schema(*events_df.schema, batch=LONG),
        "table": MATCHES_SCHEMA,
    }

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_table, table = (
            AppendTable(batch_df.sparkSession, target.path(name), table_schemas[name])
            for name in table_schemas
        )
        if not seen_table.has(batch_id - 1):
            raise DataQualityError(
                f"{seen_table.folder} lacks the rows of earlier batches; start afresh in a new folder"
            )
        race_ids_df = materialize(
            batch_df.select("race_id", F.lit(True).alias("is_touched")).distinct()
        )
        in_race_id_range = F.col("race_id").between(
            *race_ids_df.agg(F.min("race_id"), F.max("race_id")).first()
        )
        batch_races = PackedLookupTable(race_ids_df, "race_id")

        def read_seen_rows() -> DataFrame:
            return (
                batch_races.lookup(seen_table.read().filter(in_race_id_range))
                .filter("is_touched")
                .drop("is_touched")
            )

        seen_table.append(
            _deduplicate_batch(batch_df, read_seen_rows(), batch_id), batch_id
        )
        if not table.has(batch_id):
            table.append(_find_new_matches(read_seen_rows(), batch_id, salts), batch_id)

    query = runner.start(
        events_df,
        replace(target, settings={**SHUFFLE_CLEANUP_SETTINGS, **target.settings}),
        process_batch,
    )
    return RunningJob(
        query, AppendTable(events_df.sparkSession, target.path("table"), MATCHES_SCHEMA)
    )


def _deduplicate_batch(
    batch_df: DataFrame, seen_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the batch's results and one row per previously unseen stop, tagged with the batch id."""
    incoming_df = batch_df.withColumn("batch", F.lit(batch_id).cast("long"))
    grouped_stops = (
        incoming_df.unionByName(seen_df).filter("is_stop").groupBy(*STOP_KEY, "is_stop")
    )
    stops_df = grouped_stops.agg(
        F.min("batch").alias("batch"),
        *(F.first(name).alias(name) for name in ("lap", "milliseconds")),
    )
    return incoming_df.filter("NOT is_stop").unionByName(
        stops_df.filter(F.col("batch") == batch_id), allowMissingColumns=True
    )


def _find_new_matches(seen_df: DataFrame, batch_id: int, salts: int) -> DataFrame:
    """Return the stop-result pairs whose later row arrived in batch ``batch_id``."""
    result_counts_df = seen_df.filter("NOT is_stop").groupBy("race_id").count()
    skewed_races_df = result_counts_df.filter(
        F.col("count") >= _SKEWED_RACE_THRESHOLD
    ).select("race_id", F.lit(salts).alias("salts"))
    events_df = lookup(
        seen_df, materialize(skewed_races_df), ["race_id"], "left"
    ).fillna({"salts": 1})
    is_new = F.col("batch") == batch_id
    exploded_salt = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    hashed_salt = F.pmod(F.hash("result_id"), "salts")
    stops_df = events_df.filter("is_stop").select(
        *STOP_KEY,
        "lap",
        "milliseconds",
        is_new.alias("is_new_stop"),
        exploded_salt.alias("salt"),
    )
    results_df = events_df.filter("NOT is_stop").select(
        *ENTRY_KEY,
        "result_id",
        "constructor_id",
        is_new.alias("is_new_result"),
        hashed_salt.alias("salt"),
    )
    join_keys = [*ENTRY_KEY, "salt"]
    num_partitions = int(seen_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined_df = results_df.repartition(num_partitions, *join_keys).join(
        stops_df.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return joined_df.filter("is_new_stop OR is_new_result").withColumn(
        "duration_seconds", cleaning.stop_duration_seconds()
    )


def monitor_stoppages(feed: DataFrame, target: StreamTarget) -> RunningJob:
    """Monitor each race for long stops (parked cars), missing durations and duplicate rows."""
    is_long_stop = ~pit_stops.is_service_stop()
    received_df = feed.select("race_id", "milliseconds", F.lit("row").alias("kind"))
    stops_df = deduplicate_stream(
        feed.select(*STOP_KEY, "milliseconds"), STOP_KEY
    ).withColumn("kind", F.lit("stop"))
    parked_df = deduplicate_stream(
        feed.filter(is_long_stop).select(*ENTRY_KEY), ENTRY_KEY
    ).withColumn("kind", F.lit("parked"))
    events_df = received_df.unionByName(stops_df, allowMissingColumns=True).unionByName(
        parked_df, allowMissingColumns=True
    )

    event_type = F.col("kind")
    race_metrics_df = events_df.groupBy("race_id").agg(
        F.count_if(event_type == "row").alias("received_rows"),
        F.count_if(event_type == "stop").alias("distinct_stops"),
        F.count_if((event_type == "stop") & ~all_not_null("milliseconds")).alias(
            "untimed_stops"
        ),
        F.count_if((event_type == "stop") & is_long_stop).alias("long_stops"),
        F.count_if(event_type == "parked").alias("parked_drivers"),
        F.max(cleaning.stop_duration_seconds()).alias("longest_seconds"),
    )
    return runner.update_table(race_metrics_df, ["race_id"], target)
