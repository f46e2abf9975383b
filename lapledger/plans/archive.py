"""Analysis tables built directly from a raw Parquet folder, without writing intermediate layers."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lapledger.operators.joins import PackedLookupTable, semi_join, lookup
from lapledger.plans import cleaning, frames, pit_stops, results
from lapledger.sources.raw import read_raw_parquet


class RawDataset:
    """Lazy views of the raw tables in ``folder``. Column pruning limits reads to the columns a query uses."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def raw(self, table: str) -> DataFrame:
        return read_raw_parquet(self.spark, self.folder, table)

    def raw_tables(self, *tables: str) -> dict[str, DataFrame]:
        return {table: self.raw(table) for table in tables}

    @cached_property
    def races(self) -> DataFrame:
        """Raw races filtered to the study seasons."""
        return self.raw("races").filter(cleaning.in_seasons())

    @cached_property
    def races_held(self) -> DataFrame:
        """Races with at least one result. Results are reduced to their race ids before the shuffle."""
        return semi_join(self.races, self.raw("race_results"), ["race_id"])

    @cached_property
    def typed_results(self) -> DataFrame:
        """Cleaned results for all years, keyed by ``result_id``."""
        return cleaning.clean_table(
            "race_results", self.raw("race_results"), "result_id"
        )

    @cached_property
    def results(self) -> DataFrame:
        """Enriched results for the study seasons, with ``result_id`` and ``circuit_id``."""
        return results.enrich(self.typed_results, self.races, "circuit_id")

    @cached_property
    def stops(self) -> DataFrame:
        """Cleaned pit stops for the study seasons, with ``year`` and ``circuit_id``."""
        stops = cleaning.clean_table("pit_stops", self.raw("pit_stops"))
        return lookup(
            stops, self.races.select("race_id", "year", "circuit_id"), ["race_id"]
        )

    @cached_property
    def team_season(self) -> DataFrame:
        return results.team_season(self.results)

    @cached_property
    def entry_pit_totals(self) -> DataFrame:
        return pit_stops.aggregate_entry_totals(
            self.raw("pit_stops"), self.raw("race_results")
        )

    @cached_property
    def team_pit_totals(self) -> DataFrame:
        return pit_stops.aggregate_team_totals(self.entry_pit_totals, self.races)

    @cached_property
    def pit_averages(self) -> DataFrame:
        return pit_stops.compute_team_averages(self.team_pit_totals)

    @cached_property
    def model_inputs(self) -> tuple[DataFrame, DataFrame]:
        """The same rows as ``results`` and ``pit_averages``, using a packed race lookup to avoid shuffling the facts."""
        race_lookup = PackedLookupTable(
            self.races.select("race_id", "year", "circuit_id"), "race_id"
        )
        enriched = results.with_row_features(
            race_lookup.lookup(self.typed_results).dropna(subset=["year"])
        )
        entry_totals = race_lookup.lookup(
            pit_stops.aggregate_entry_totals(self.raw("pit_stops"), enriched)
        ).dropna(subset=["year"])
        return enriched, pit_stops.compute_team_averages(
            pit_stops.aggregate_season_totals(entry_totals)
        )

    @cached_property
    def frame(self) -> DataFrame:
        """Training data for the models."""
        return frames.drop_incomplete_rows(
            frames.build_frame_candidates(*self.model_inputs)
        )
