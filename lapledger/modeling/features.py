"""Feature set definitions and target leakage checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from lapledger.operators.checks import DataQualityError, require_columns
from lapledger.sources.schemas import ROW_KEY

# Columns that are derived from the race result (target leakage) or are only identifiers.
BANNED_FEATURES = (
    "position",
    "position_change",
    "position_text",
    "points",
    "result_id",
    "race_id",
    "driver_id",
    "status_id",
    "year",
    "teammate_gap",
)


@dataclass(frozen=True)
class FeatureSet:
    """A model's features and label. Features that leak the target are rejected because they produce misleading scores."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    label: str = "position"
    key: str = ROW_KEY
    banned: tuple[str, ...] = BANNED_FEATURES

    def __post_init__(self) -> None:
        if banned_cols := [
            name
            for name in self.columns
            if name in (*self.banned, self.label, self.key)
        ]:
            raise DataQualityError(f"{banned_cols} must not be used as features")

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)

    @property
    def titles(self) -> tuple[str, ...]:
        """Feature display names for reports."""
        return tuple(name.removesuffix("_id") for name in self.columns)

    def require(self, df: DataFrame) -> None:
        """Raise ``DataQualityError`` if ``df`` is missing a feature or a numeric feature has a non-numeric type."""
        require_columns("the modelling frame", df.columns, self.columns)
        if non_numeric_cols := [
            name
            for name in self.numeric
            if not isinstance(df.schema[name].dataType, NumericType)
        ]:
            raise DataQualityError(f"the features {non_numeric_cols} are not numeric")


SIMPLE_FEATURES = FeatureSet(numeric=("grid", "avg_pit_stop_duration"))
FULL_FEATURES = FeatureSet(
    numeric=SIMPLE_FEATURES.numeric, categorical=("constructor_id", "circuit_id", "era")
)
FORECAST_FEATURES = FeatureSet(
    ("grid", "previous_pit_seconds"),
    categorical=("constructor_id", "circuit_id"),
    key="result_id",
)
