"""Tail probabilities computed with the Commons Math special functions bundled with Spark.

Intended for aggregated rows. Each tail is computed directly rather than as ``1 - CDF``,
so very small p-values do not lose precision.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this many degrees of freedom, df / (df + t^2) is too close to 1 for double precision.
_NORMAL_APPROX_MIN_DF = 1e7


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    all_non_null = reduce(operator.and_, (arg.isNotNull() for arg in args))
    double_args = (arg.cast("double") for arg in args)
    result = F.java_method(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method),
        *double_args,
    )
    return F.when(all_non_null, result.cast("double"))


def normal_two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square ``statistic`` with ``dof`` degrees of freedom."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def student_t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t-distribution.

    Very large samples use Hill's (1970) normal approximation, whose error decreases with the square of ``dof``.
    """
    ratio = F.try_divide(F.pow(t, 2), dof)
    exact_p = _call_special_function(
        "Beta", "regularizedBeta", 1 / (1 + ratio), dof / 2, F.lit(0.5)
    )
    approx_p = normal_two_sided_p_value(F.sqrt((dof - 0.5) * F.log1p(ratio)))
    return F.when(dof > _NORMAL_APPROX_MIN_DF, approx_p).when(dof > 0, exact_p)
