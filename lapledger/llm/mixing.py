"""Mix corpus sources to target weights using Efraimidis-Spirakis sampling.

Each source is allocated a word budget, which is first filled with full epochs (one copy of every
document per epoch). To fill the remainder, each document is assigned an exponential sampling key
divided by its quality weight, and documents are selected in key order until their cumulative size
is closest to the remaining budget. This is weighted sampling without replacement. Keys are derived
from hashes, so results are deterministic across reruns and task retries.

Only sizes and keys are shuffled. Sampling produces one cutoff key per source, which each document
is compared against within its own partition.

Edge cases: a null source is treated as a separate source and sorts last. Null and empty texts have
size 0 and are included in their source's full epochs. A null, negative or NaN quality is clamped
to near zero. Rows with the same id and text get the same key and are selected or dropped together.
Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.llm.tables import temp_column_name, uniform, text_or_empty
from lapledger.operators.joins import lookup
from lapledger.operators.ranking import with_row_numbers, with_running_totals
from lapledger.runtime.scratch import materialize, scratch_scope

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_QUALITY_RANGE = 1e-9, 1e9


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for source mixing.

    ``weight`` maps a source's name and its zero-based index in name order to its weight; null and
    negative weights are treated as 0. The total word budget, ``budget`` times the corpus word
    count, is split across sources by weight. Each source is capped at ``max_epochs`` times its own
    size, and the excess is redistributed to the others. ``quality`` is the per-document sampling
    weight and defaults to lexical diversity.
    """

    weight: Callable[[Column, Column], Column]
    budget: float = 1.0
    max_epochs: int = 3
    quality: Column | None = None
    seed: int = 0


def cyclic_weights(weights: Sequence[float]) -> Callable[[Column, Column], Column]:
    """Return a function that assigns ``weights`` to sources round-robin, in name order."""
    return lambda _, index: F.get(
        F.lit([float(weight) for weight in weights]), (index % len(weights)).cast("int")
    )


def build_mixture_report(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` for each row."""
    keyed = materialize(
        _with_sampling_key(docs, "draw", config).select("doc_id", "source", "draw.*")
    )
    copies = _count_copies(F.col("key"), F.col("epochs"), F.col("cutoff"))
    allocated = lookup(keyed, _compute_source_allocations(keyed, config), ["pool"])
    report = allocated.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )
    return report.withColumn("taken", F.col("copies") * F.col("size"))


def mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the mixed corpus, with each row of ``docs`` repeated as many times as it was sampled."""
    sampling_col, pool_col, allocation_col, copy_col = (
        temp_column_name() for _ in range(4)
    )
    keyed = _with_sampling_key(docs, sampling_col, config)
    with scratch_scope() as scope:
        allocations = scope.keep(
            _compute_source_allocations(
                materialize(keyed.select(f"{sampling_col}.*")), config
            )
        )
    packed = allocations.select(
        F.col("pool").alias(pool_col),
        F.struct("epochs", "cutoff").alias(allocation_col),
    )
    copies = _count_copies(
        F.col(sampling_col)["key"],
        F.col(allocation_col)["epochs"],
        F.col(allocation_col)["cutoff"],
    )
    allocated = lookup(
        keyed.withColumn(pool_col, F.col(sampling_col)["pool"]), packed, [pool_col]
    )
    repeated = allocated.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), copies.cast("int")))
    )
    return repeated.drop(sampling_col, pool_col, allocation_col, copy_col)


def _with_sampling_key(
    docs: DataFrame, output_col: str, config: MixtureConfig
) -> DataFrame:
    """Add a struct column of ``pool`` (the source, encoded so that null sorts last), ``size`` and ``key``."""
    words_col = temp_column_name()
    size = F.size(words_col).cast("long")
    quality = (
        _lexical_diversity(F.col(words_col))
        if config.quality is None
        else F.nanvl(config.quality.cast("double"), F.lit(0.0))
    )
    weight = F.least(
        F.greatest(quality, F.lit(_QUALITY_RANGE[0])), F.lit(_QUALITY_RANGE[1])
    )
    key = -F.log(uniform(F.lit(config.seed), "doc_id", text_or_empty())) / weight
    pool = F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))
    sampling_struct = F.struct(pool.alias("pool"), size.alias("size"), key.alias("key"))
    tokenized = docs.withColumn(
        words_col, F.regexp_extract_all(text_or_empty(), F.lit(_WORD_PATTERN), 0)
    )
    return tokenized.withColumn(output_col, sampling_struct).drop(words_col)


def _lexical_diversity(words: Column) -> Column:
    """Compute Herdan's C, which unlike the plain type-token ratio does not decrease with text length."""
    return F.log(F.size(F.array_distinct(words)) + 2.0) / F.log(F.size(words) + 2.0)


def _count_copies(key: Column, epochs: Column, cutoff: Column) -> Column:
    return epochs + F.when(key <= cutoff, 1).otherwise(0)


def _compute_source_allocations(keyed: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each pool's ``source_size``, ``target``, full ``epochs`` and ``cutoff`` (max key for an extra copy)."""
    with scratch_scope() as scope:
        targets = materialize(_compute_source_targets(keyed, config))
        size_by_key = (
            keyed.filter(F.col("size") > 0)
            .groupBy("pool", "key")
            .agg(F.sum("size").alias("size"))
        )
        candidates = lookup(
            size_by_key,
            targets.filter(F.col("remainder") > 0).select("pool", "rows", "remainder"),
            ["pool"],
        )
        # The density of log(key) is at most 1/e regardless of the weights, so a source with n
        # documents splits into about sqrt(n) buckets of fewer than sqrt(n) documents each.
        bucket = F.floor(F.log("key") * F.sqrt("rows") / 2)
        running_totals = with_running_totals(
            candidates, ["key"], ["size"], ["pool"], bucket
        )
        selected = running_totals.filter(
            F.col("size_before") + F.col("size") / 2 <= F.col("remainder")
        )
        cutoffs = selected.groupBy("pool").agg(F.max("key").alias("cutoff"))
        return scope.keep(
            targets.drop("rows", "remainder").join(cutoffs, "pool", "left")
        )


def _compute_source_targets(keyed: DataFrame, config: MixtureConfig) -> DataFrame:
    pool = F.col("pool")
    size = F.col("source_size")
    weight = F.col("weight")
    target = F.col("target")
    sources = keyed.groupBy("pool").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    source_name = F.when(pool != "1", F.substr(pool, F.lit(2)))
    source_weight = F.greatest(
        config.weight(source_name, F.col("row_no")).cast("double"), F.lit(0.0)
    )
    weighted = materialize(
        with_row_numbers(sources, ["pool"]).select(
            *sources.columns, source_weight.alias("weight")
        )
    )

    cap = size * config.max_epochs
    epochs = F.zeroifnull(F.floor(F.try_divide(target, size)))
    return weighted.withColumn(
        "target", F.least(weight * _words_per_weight(weighted, cap, config.budget), cap)
    ).select(
        *sources.columns,
        target,
        epochs.alias("epochs"),
        (target - epochs * size).alias("remainder"),
    )


def _words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Compute words per unit weight by water-filling: redistribute excess budget until no source exceeds its cap."""
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (budget * total_words - capped_words) / uncapped_weight)
            <= rate
        ):
            return rate
        rate = next_rate
