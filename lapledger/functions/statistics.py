"""Statistical aggregates and test formulas. Undefined results are null, never an error or NaN."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapledger.functions.distributions import (
    normal_two_sided_p_value,
    student_t_two_sided_p_value,
)

# Critical z-value for a 95% confidence interval, rounded to the conventional two decimals.
Z_95 = 1.96

_PERFECT_CORRELATION_THRESHOLD = 1 - 1e-14
_PAIR_SUM_FIELDS = ("n", "x", "y", "xx", "xy", "yy")


def has_multiple_values(value: Column) -> Column:
    """Aggregate: whether a group has at least two distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def _correlation(sxy: Column, sxx: Column, syy: Column) -> Column:
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when(F.abs(r) > _PERFECT_CORRELATION_THRESHOLD, F.signum(r)).otherwise(r)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: Pearson's r over complete pairs, or null if either column is constant.

    The built-in ``corr`` raises on a constant column under ANSI mode.
    """
    is_defined = has_multiple_values(F.when(y.isNotNull(), x)) & has_multiple_values(
        F.when(x.isNotNull(), y)
    )
    return F.when(
        is_defined, _correlation(F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x))
    )


def pair_sums(x: Column, y: Column, weight: Column | None = None) -> Column:
    """Aggregate: a struct of sums and min/max bounds of complete pairs, with ``weight`` as a frequency weight.

    The sums can be merged across groups and are exact for integers. Centre the values first if their
    mean is much larger than their spread.
    """
    weight = F.lit(1.0) if weight is None else weight.cast("double")
    terms = (
        weight,
        weight * x,
        weight * y,
        weight * x * x,
        weight * x * y,
        weight * y * y,
    )
    return _aggregate_sums_and_bounds(
        dict(zip(_PAIR_SUM_FIELDS, terms)), {"x": (x, x), "y": (y, y)}
    )


def merge_pair_sums(sums: Column) -> Column:
    """Aggregate: the merged :func:`pair_sums` of several groups."""
    bounds = {axis: (sums[f"min_{axis}"], sums[f"max_{axis}"]) for axis in "xy"}
    return _aggregate_sums_and_bounds(
        {name: sums[name] for name in _PAIR_SUM_FIELDS}, bounds
    )


def _aggregate_sums_and_bounds(
    terms: Mapping[str, Column], bounds: Mapping[str, tuple[Column, Column]]
) -> Column:
    return F.struct(
        *(F.sum(term).alias(name) for name, term in terms.items()),
        *(F.min(low).alias(f"min_{axis}") for axis, (low, _) in bounds.items()),
        *(F.max(high).alias(f"max_{axis}") for axis, (_, high) in bounds.items()),
    )


def pearson_from_sums(sums: Column) -> Column:
    """Return Pearson's r from :func:`pair_sums`, or null if either variable is constant."""
    co_moments = (
        sums[a + b] - sums[a] * sums[b] / sums["n"] for a, b in ("xy", "xx", "yy")
    )
    return F.when(
        (sums["min_x"] < sums["max_x"]) & (sums["min_y"] < sums["max_y"]),
        _correlation(*co_moments),
    )


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided p-value of a correlation over ``n`` pairs, or zero for a perfect correlation."""
    t = r * F.sqrt(F.try_divide(n - 2, (1 - r) * (1 + r)))
    return F.when(F.abs(r) == 1, 0.0).otherwise(student_t_two_sided_p_value(t, n - 2))


def fisher_interval(r: Column, n: Column, z: float = Z_95) -> tuple[Column, Column]:
    """Return a correlation's ``ci_low`` and ``ci_high`` using Fisher's z-transform; null if ``n < 4``."""

    def compute_bound(signed_z: float) -> Column:
        bound = F.tanh(F.atanh(r) + F.try_divide(F.lit(signed_z), F.sqrt(n - 3)))
        return F.when(n > 3, F.when(F.abs(r) == 1, r).otherwise(bound))

    return compute_bound(-z).alias("ci_low"), compute_bound(z).alias("ci_high")


def welch_t_statistic(a: Column, b: Column) -> tuple[Column, Column]:
    """Return Welch's ``t_stat`` and ``welch_df`` from two structs with ``n``, ``mean`` and sample ``variance``."""
    se_sq_a, se_sq_b = (
        F.try_divide(sample["variance"], sample["n"]) for sample in (a, b)
    )
    t = F.try_divide(a["mean"] - b["mean"], F.sqrt(se_sq_a + se_sq_b))
    dof_denominator = F.try_divide(F.pow(se_sq_a, 2), a["n"] - 1) + F.try_divide(
        F.pow(se_sq_b, 2), b["n"] - 1
    )
    return t.alias("t_stat"), F.try_divide(
        F.pow(se_sq_a + se_sq_b, 2), dof_denominator
    ).alias("welch_df")


def mann_whitney_p_value(
    u: Column, n_a: Column, n_b: Column, tie_term: Column
) -> Column:
    """Return the two-sided p-value of U using the normal approximation with tie and continuity corrections.

    ``tie_term`` is the sum of ``t**3 - t`` over all groups of ``t`` tied values.
    """
    n_pairs = n_a.cast("double") * n_b
    n = (n_a + n_b).cast("double")
    variance = n_pairs / 12 * (n + 1 - F.try_divide(tie_term, n * (n - 1)))
    deviation = F.greatest(F.abs(u - n_pairs / 2) - 0.5, F.lit(0.0))
    return normal_two_sided_p_value(
        F.when(variance > 0, F.try_divide(deviation, F.sqrt(variance)))
    )


def bonferroni(p: Column, n_comparisons: int) -> Column:
    """Return the Bonferroni-adjusted p-value, capped at 1."""
    return F.when(p * n_comparisons > 1, 1.0).otherwise(p * n_comparisons)
