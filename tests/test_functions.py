import csv
import io
import math
import re
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapledger import study
from lapledger.functions import distributions, numeric, statistics, text
from lapledger.functions.binning import Bins
from tests import brute_force

few_examples = settings(max_examples=5, deadline=None, database=None)


def apply_column_function(spark, function, values, data_type="string"):
    column = F.explode(F.lit(values).cast(f"array<{data_type}>")).alias("value")
    return [
        row[0]
        for row in spark.range(1)
        .select(column)
        .select(function(F.col("value")))
        .collect()
    ]


def test_whole_number_parses_integers_exactly_and_returns_null_otherwise(spark):
    valid = {
        "3": 3,
        " 3 ": 3,
        "3.00": 3,
        "+7": 7,
        "-0": 0,
        "007": 7,
        "9223372036854775807.0": 2**63 - 1,
    }
    invalid = [
        "3.5",
        "3.",
        ".0",
        "3=",
        "R",
        "",
        "\\N",
        None,
        "1e3",
        "3\n",
        "\t3",
        "٣",
        "9223372036854775808",
    ]
    assert apply_column_function(spark, text.whole_number, [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


@few_examples
@given(st.lists(st.text(" +-.019e", max_size=6), min_size=40, max_size=60))
def test_number_parsers_match_exact_arithmetic(spark, cells):
    values = [
        Fraction(cell) if re.fullmatch(r" *[+-]?\d+(\.\d+)? *", cell) else None
        for cell in cells
    ]
    assert apply_column_function(spark, text.decimal_number, cells) == [
        None if value is None else float(value) for value in values
    ]
    integers = [
        value if value is not None and value.denominator == 1 else None
        for value in values
    ]
    assert apply_column_function(spark, text.whole_number, cells) == integers


def test_null_placeholder_must_match_entire_value(spark):
    assert apply_column_function(
        spark, text.without_placeholder, ["\\N", "a\\Nb", "", None]
    ) == [None, "a\\Nb", "", None]


@few_examples
@given(
    st.lists(
        st.lists(st.text('a,"\\ é', max_size=5), min_size=2, max_size=5),
        min_size=20,
        max_size=30,
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert (
        apply_column_function(
            spark,
            lambda line: F.transform(text.split_csv_line(line), text.unquote),
            lines,
        )
        == records
    )


def test_long_quoted_field_does_not_overflow_stack(spark):
    line = F.concat(F.lit('1,"'), F.repeat(F.lit('ab"",'), 200_000), F.lit('",2'))
    assert spark.range(1).select(F.size(text.split_csv_line(line))).first()[0] == 3


def test_era_boundaries_are_inclusive(spark):
    years = [2009, 2010, 2013, 2014, 2020, 2021, 2022, 2024, 2025, None]
    assert apply_column_function(spark, study.ERAS.number, years, "long") == [
        None,
        1,
        1,
        2,
        2,
        3,
        4,
        4,
        None,
        None,
    ]
    assert apply_column_function(spark, study.ERAS.label, [2013, 2021], "long") == [
        "2010-2013",
        "2021",
    ]


@pytest.mark.parametrize(
    ("edges", "labels"), [((1, 2), ("a", "b")), ((1, 1, 2), ("a", "b"))]
)
def test_invalid_bins_raise_value_error(edges, labels):
    with pytest.raises(ValueError):
        Bins(edges, labels)


def test_rounds_half_to_even(spark):
    assert apply_column_function(
        spark, lambda x: numeric.round_half_even(x, 1), [0.25, 0.75, -0.25], "double"
    ) == [0.2, 0.8, -0.2]
    assert apply_column_function(
        spark, lambda x: numeric.percentage(x, F.lit(2000), 1), [1, 3, 287], "long"
    ) == [0.0, 0.2, 14.4]


@pytest.mark.parametrize("df", [1.0, 6.97, 300.0])
def test_student_t_p_value_matches_numerical_integration(spark, df):
    values = [0.0, 0.5, -2.0, 12.0]
    actual = apply_column_function(
        spark,
        lambda t: distributions.student_t_two_sided_p_value(t, F.lit(df)),
        values,
        "double",
    )
    assert actual == pytest.approx(
        [brute_force.student_two_sided(t, df) for t in values], rel=1e-6, abs=0
    )


@pytest.mark.parametrize("df", [9e6, 2e7, 1e13])
def test_student_t_p_value_matches_normal_for_large_samples(spark, df):
    actual = apply_column_function(
        spark,
        lambda t: distributions.student_t_two_sided_p_value(t, F.lit(df)),
        [0.01, 2.0, 1e6, None],
        "double",
    )
    assert actual[:2] == pytest.approx(
        [math.erfc(t / math.sqrt(2)) for t in (0.01, 2.0)], rel=1e-5
    )
    assert actual[2:] == [0.0, None]


def test_chi_square_p_value_is_accurate_for_small_probabilities(spark):
    values = [0.0, 7.0, 900.0, 1e12]
    actual = apply_column_function(
        spark, lambda x: distributions.chi_square_p_value(x, F.lit(3)), values, "double"
    )
    assert actual == pytest.approx(
        [brute_force.chi_square_upper_tail(x, 3) for x in values], rel=1e-9, abs=0
    )


def test_bonferroni_caps_at_one_and_preserves_nulls(spark):
    assert apply_column_function(
        spark, lambda p: statistics.bonferroni(p, 6), [0.125, 0.5, None], "double"
    ) == [0.75, 1.0, None]
