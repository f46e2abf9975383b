"""Build and write the pit strategy table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapledger.operators.checks import enforce_checks, require_rows, require_schema
from lapledger.plans import cleaning, strategy
from lapledger.plans.archive import RawDataset
from lapledger.runtime.scratch import materialize_all, scratch_scope


def build_validated_strategy(
    dataset: RawDataset, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return race entries and their pit strategies. Stops with no matching entry are logged, or raise if ``strict``."""
    entries, stops = materialize_all(
        {
            "entries": strategy.get_latest_entries(
                dataset.typed_results, dataset.races
            ),
            "stops": strategy.deduplicate_stops(
                cleaning.filter_by_races(dataset.raw("pit_stops"), dataset.races)
            ),
        }
    ).values()
    enforce_checks(strategy.check_stops_have_entries(stops, entries), strict=strict)
    return entries, strategy.build_pit_strategy(entries, stops)


@scratch_scope()
def build_strategy_table(
    spark: SparkSession, data_dir: str, output_folder: str, strict: bool = False
) -> DataFrame:
    """Overwrite ``<output_folder>/pit_strategy`` with each car's stops, start and finish; return the stored table."""
    entries, strategies = build_validated_strategy(RawDataset(spark, data_dir), strict)
    path = f"{output_folder}/pit_strategy"
    strategies.write.parquet(path, mode="overwrite")
    stored = spark.read.parquet(path)
    require_schema(path, stored, strategies.schema)
    return require_rows(path, stored, expected=entries.count())
