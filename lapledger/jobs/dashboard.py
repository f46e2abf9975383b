"""Publish a denormalized, typed results table for SQL and dashboard users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lapledger import study
from lapledger.operators.joins import lookup
from lapledger.plans import pit_stops
from lapledger.plans.archive import RawDataset
from lapledger.plans.results import era
from lapledger.runtime import files


def denormalize_results(dataset: RawDataset, races: DataFrame) -> DataFrame:
    """Join names and pit stop metrics to the results of ``races``. Rows with unmatched ids are kept with null names."""

    def build_name_lookup(entity: str) -> DataFrame:
        name = (
            F.concat("forename", F.lit(" "), "surname")
            if entity == "driver"
            else F.col("name")
        )
        return dataset.raw(f"{entity}s").select(
            f"{entity}_id", name.alias(f"{entity}_name")
        )

    service_stops = dataset.raw("pit_stops").filter(pit_stops.is_service_stop())
    mean = pit_stops.mean_seconds(
        F.sum(F.col("milliseconds").cast("double")), F.count("*")
    )
    pit_stats = service_stops.groupBy(*pit_stops.ENTRY_KEY).agg(
        F.count("*").alias("service_stops"), mean.alias("mean_pit_seconds")
    )
    race_lookup = races.select(
        "race_id", "year", "circuit_id", F.col("name").alias("race_name")
    )

    # Run the largest join first, while the rows are still narrow.
    denormalized = lookup(dataset.typed_results, pit_stats, pit_stops.ENTRY_KEY, "left")
    denormalized = lookup(denormalized, race_lookup, ["race_id"])
    for entity in ("driver", "constructor", "circuit"):
        denormalized = lookup(
            denormalized, build_name_lookup(entity), [f"{entity}_id"], "left"
        )
    return denormalized.select(
        "result_id",
        "year",
        era(),
        "race_name",
        "circuit_name",
        "driver_name",
        "constructor_name",
        "grid",
        "position",
        "points",
        F.zeroifnull("service_stops").alias("service_stops"),
        "mean_pit_seconds",
    )


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_folder: str,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Publish ``<output_folder>/results``, partitioned by year, and return the stored table.

    Each published season's partition is overwritten, even if it now has no rows. If ``seasons`` is
    given, only those partitions are overwritten.
    """
    dataset = RawDataset(spark, data_dir)
    races = (
        dataset.races.filter(F.col("year").isin(*seasons)) if seasons else dataset.races
    )
    denormalized = denormalize_results(dataset, races)
    path = f"{output_folder}/results"
    write_metrics = Observation()
    rebalanced = denormalized.hint("rebalance", "year").observe(
        write_metrics, F.collect_set("year").alias("years")
    )
    rebalanced.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy="year"
    )
    for year in set(seasons or range(study.FIRST_SEASON, study.LAST_SEASON + 1)) - set(
        write_metrics.get["years"]
    ):
        if files.exists(spark, f"{path}/year={year}"):
            denormalized.drop("year").limit(0).write.parquet(
                f"{path}/year={year}", mode="overwrite"
            )
    return (
        spark.read.schema(denormalized.schema)
        .parquet(path)
        .select(*denormalized.columns)
    )
