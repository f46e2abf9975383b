"""A battery of randomness tests for short tokens, as built-in column expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapledger.llm.spans import let, total


class Encoding(NamedTuple):
    """An alphabet of even size, and the chance that two symbols of a token that is not random are equal."""

    name: str
    alphabet: str
    coincidence: float


# From the smallest alphabet to the largest. The rate for letters of one case is that of English;
# the others are rough figures for dates and padded counters, and for words mixed with digits or capitals.
ENCODINGS = (
    Encoding("decimal", digits, 0.18),
    Encoding("hex", digits + "abcdef", 0.125),
    Encoding("hex_upper", digits + "ABCDEF", 0.125),
    Encoding("lower", ascii_lowercase, 0.0655),
    Encoding("upper", ascii_uppercase, 0.0655),
    Encoding("base32", ascii_uppercase + "234567", 0.06),
    Encoding("base36", digits + ascii_lowercase, 0.06),
    Encoding("base36_upper", digits + ascii_uppercase, 0.06),
    Encoding("letters", ascii_uppercase + ascii_lowercase, 0.05),
    Encoding("base62", digits + ascii_uppercase + ascii_lowercase, 0.05),
    Encoding("base64", "+/" + digits + ascii_uppercase + ascii_lowercase, 0.05),
    Encoding("base64url", "-_" + digits + ascii_uppercase + ascii_lowercase, 0.05),
)

# Abramowitz and Stegun's formula 26.2.17 for the normal tail: its scale and its coefficients, lowest power first.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = 0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429
_NORMAL_PDF_AT_ZERO = 0.3989422804014327


def run_randomness_tests(token: Column) -> Column:
    """Test a token of two or more symbols in the smallest ``encoding`` that holds it.

    ``p_uniform`` (chi-squared over the symbols, and over the two halves of the alphabet, which is
    sharper on short tokens), ``p_runs`` (changes between those halves) and ``p_serial`` (correlation
    of neighbours) are small if the token is not random. ``p_ordinary`` asks the opposite question: it
    is the chance that a token of this length that is not random scores this well, and it falls as
    random tokens get longer.
    """
    encoding = F.coalesce(
        *(
            F.when(
                token.rlike(f"^[{choice.alphabet}]++$"),
                F.struct(
                    *(
                        F.lit(value).alias(field)
                        for field, value in choice._asdict().items()
                    )
                ),
            )
            for choice in ENCODINGS
        )
    )

    def tested(inferred: Column) -> Column:
        return let(
            _compute_test_statistics(token, inferred["alphabet"]),
            lambda found: _compute_p_values(found, inferred),
        )

    return let(encoding, tested)


def _compute_test_statistics(token: Column, alphabet: Column) -> Column:
    """Chi-squared, and three scores that are standard normal for independent, uniform symbols."""
    size = F.octet_length(alphabet)

    def of(centred: Column) -> Column:
        n = F.size(centred)
        counts = F.transform(
            F.split(alphabet, ""),
            lambda symbol: n - F.octet_length(F.replace(token, symbol)),
        )
        products = F.zip_with(
            F.slice(centred, 1, n - 1), F.slice(centred, 2, n - 1), lambda a, b: a * b
        )
        return F.struct(
            n.alias("n"),
            (
                size / n * total(F.transform(counts, lambda count: F.pow(count, 2))) - n
            ).alias("chi_squared"),
            (
                total(F.transform(centred, lambda value: F.sign(value))) / F.sqrt(n)
            ).alias("halves"),
            (
                total(F.transform(products, lambda value: F.sign(value)))
                / F.sqrt(n - 1)
            ).alias("runs"),
            (total(products) / ((size * size - 1) / 12) / F.sqrt(n - 1)).alias(
                "serial"
            ),
        )

    return let(
        F.transform(
            F.split(token, ""),
            lambda symbol: F.position(symbol, alphabet) - (size + 1) / 2,
        ),
        of,
    )


def _compute_p_values(found: Column, encoding: Column) -> Column:
    """The sum of the squared scores of an ordinary token is non-central chi-squared, here matched by two moments."""
    size = F.octet_length(encoding["alphabet"])
    shift = (found["n"] - 1) * (size * encoding["coincidence"] - 1)
    mean = size + 1 + shift
    half_variance = size + 1 + 2 * shift
    combined = (
        found["chi_squared"] + F.pow(found["runs"], 2) + F.pow(found["serial"], 2)
    )
    by_symbol = _normal_upper_tail(
        _chi_square_to_z_score(found["chi_squared"] / (size - 1), size - 1)
    )
    return F.struct(
        encoding["name"].alias("encoding"),
        F.least(
            2 * by_symbol, 4 * _normal_upper_tail(F.abs(found["halves"])), F.lit(1.0)
        ).alias("p_uniform"),
        (2 * _normal_upper_tail(F.abs(found["runs"]))).alias("p_runs"),
        (2 * _normal_upper_tail(F.abs(found["serial"]))).alias("p_serial"),
        _normal_upper_tail(
            -_chi_square_to_z_score(combined / mean, mean * mean / half_variance)
        ).alias("p_ordinary"),
    )


def _chi_square_to_z_score(share_of_mean: Column, freedom: Column) -> Column:
    """Wilson and Hilferty's cube-root transform of a chi-squared value."""
    return let(
        2 / (9 * freedom),
        lambda variance: (F.cbrt(share_of_mean) - 1 + variance) / F.sqrt(variance),
    )


def _normal_upper_tail(score: Column) -> Column:
    def of(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        highest_first = F.lit(list(reversed(_TAIL_COEFFICIENTS)))
        series = F.aggregate(
            highest_first,
            F.lit(0.0),
            lambda so_far, coefficient: (so_far + coefficient) * t,
        )
        return F.abs(
            (z < 0).cast("int") - _NORMAL_PDF_AT_ZERO * F.exp(-z * z / 2) * series
        )

    return let(score, of)
