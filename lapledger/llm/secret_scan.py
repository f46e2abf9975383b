"""Find credentials in text by their known shapes and by their randomness, with built-in functions only.

Three rules find assignments to a secret-like name (``assign``), cloud access keys (``access``) and
long hexadecimal strings (``hex``). Beyond those, every long run of base-64 symbols is a candidate.
It goes through the tests of ``randomness.battery`` in its inferred encoding. Candidates that fail
a test are out. Among the others, the Benjamini-Hochberg procedure picks those reported as
``random``. It runs over the whole corpus, but apart for each encoding and each doubling of length,
so a flood of long words cannot hide keys, and many real keys cannot carry short words along.

The corpus is read twice and only a small histogram is shuffled.

Odd input: a null text is empty and has no spans. Every row is answered on its own, so repeated
rows and null ids come back as they went in. No rows give no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.llm.randomness import run_randomness_tests
from lapledger.llm.spans import (
    find_labeled_spans,
    let,
    drop_nested_spans,
    placeholder,
    replace_spans,
)
from lapledger.llm.tables import text_or_empty

RULE_KINDS = "assign", "access", "hex"
RANDOM_KIND = "random"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
_CANDIDATE_CHARSETS = "A-Za-z0-9+/", "A-Za-z0-9_-"

# P-values are counted on a grid with four steps to each halving, and rounded up to it.
_STEPS_PER_HALVING = 4
_MIN_P_VALUE = 2.0**-64


@dataclass(frozen=True)
class SecretScanConfig:
    """The shortest candidate, the p-value below which one test rules it out, and the tolerated share of false finds."""

    min_length: int = 20
    test_level: float = 0.001
    false_discovery_rate: float = 0.05


def scan_secrets(
    docs: DataFrame, strictness: SecretScanConfig = SecretScanConfig()
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its ``spans`` and the ``redacted`` text.

    A span has ``start``, ``end``, ``value`` and ``kind``; that of an assignment includes the name.
    They are ordered by start, then by kind as introduced above, and may overlap.
    """
    text = text_or_empty()
    cutoffs = _compute_fdr_cutoffs(docs, strictness)
    discoveries = F.filter(
        _score_candidates(text, strictness),
        lambda found: found["step"] >= F.try_element_at(cutoffs, found["stratum"]),
    )
    spans = F.concat(
        find_labeled_spans(
            text,
            "assign",
            _ASSIGNMENT_PATTERN,
            lambda value: F.length(F.regexp_extract(value, _ASSIGNMENT_PATTERN, 2))
            >= 6,
        ),
        find_labeled_spans(text, "access", "AKIA[A-Z0-9]{16,}"),
        find_labeled_spans(text, "hex", "[0-9a-f]{24,}"),
        drop_nested_spans(discoveries["span"]),
    )
    # The sort is stable, so spans that start together stay in the order of their kinds.
    in_order = F.array_sort(spans, lambda a, b: a["start"] - b["start"])
    found = docs.select("doc_id", text.alias("text"), in_order.alias("spans"))
    return found.select(
        "doc_id",
        "spans",
        replace_spans(F.col("text"), F.col("spans"), placeholder).alias("redacted"),
    )


def _score_candidates(text: Column, strictness: SecretScanConfig) -> Column:
    """Each candidate's ``span``, its ``stratum``, and the ``step`` of its p-value: 0 for 1, higher for smaller ones."""

    def graded(span: Column, tests: Column) -> Column:
        passes = (
            F.least(tests["p_uniform"], tests["p_runs"], tests["p_serial"])
            >= strictness.test_level
        )
        step = F.floor(
            -_STEPS_PER_HALVING
            * F.log2(F.greatest(tests["p_ordinary"], F.lit(_MIN_P_VALUE)))
        )
        stratum = F.concat_ws(
            "/", tests["encoding"], F.length(F.bin(span["end"] - span["start"]))
        )
        return F.struct(
            span.alias("span"),
            stratum.alias("stratum"),
            F.when(passes, step).otherwise(0).alias("step"),
        )

    long_enough = f"{{{strictness.min_length},}}"
    runs = F.concat(
        *(
            find_labeled_spans(text, RANDOM_KIND, f"[{symbols}]{long_enough}")
            for symbols in _CANDIDATE_CHARSETS
        )
    )
    has_runs = text.rlike(f"[+/{_CANDIDATE_CHARSETS[1]}]{long_enough}")
    candidates = let(
        F.sort_array(F.when(has_runs, runs).otherwise(F.array())),
        lambda ordered: F.filter(
            ordered, lambda span, place: ~span.eqNullSafe(F.get(ordered, place - 1))
        ),
    )
    return F.transform(
        candidates,
        lambda span: let(
            run_randomness_tests(span["value"]), lambda tests: graded(span, tests)
        ),
    )


def _compute_fdr_cutoffs(docs: DataFrame, strictness: SecretScanConfig) -> Column:
    """A map from each stratum with discoveries to the lowest step reported; at most 31 entries per encoding."""
    candidates = docs.select(F.inline(_score_candidates(text_or_empty(), strictness)))
    stratum = Window.partitionBy("stratum")
    share_this_small = F.sum("count").over(stratum.orderBy(F.desc("step"))) / F.sum(
        "count"
    ).over(stratum)
    p_value = F.pow(2, -F.col("step") / _STEPS_PER_HALVING)
    lowest = (
        candidates.groupBy("stratum", "step")
        .count()
        .withColumn("bound", strictness.false_discovery_rate * share_this_small)
        .filter(p_value <= F.col("bound"))
        .groupBy("stratum")
        .agg(F.min("step"))
    )
    return F.create_map(
        *(F.lit(value) for row in lowest.collect() for value in row)
    ).cast("map<string, long>")
