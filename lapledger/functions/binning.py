"""Labelled, right-closed bins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bins:
    """Bin ``i`` covers ``(edges[i], edges[i + 1]]``. Out-of-range values are not assigned a bin."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("bins need one more edge than labels")
        if any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError("bin edges must rise")

    def label(self, value: Column) -> Column:
        """Return the value's bin label, or null if it is out of range."""
        return self._choose(value, self.labels)

    def number(self, value: Column) -> Column:
        """Return the 1-based bin index, a sort key for labels that do not sort lexicographically."""
        return self._choose(value, range(1, len(self.labels) + 1)).cast("long")

    def _choose(self, value: Column, bin_values: Sequence) -> Column:
        case_expr = F.when(value <= self.edges[0], None)
        for upper, bin_value in zip(self.edges[1:], bin_values):
            case_expr = case_expr.when(value <= upper, bin_value)
        return case_expr
