"""Remove personal data from text, along with the terms that would give it away (Sanchez and Batet, 2016).

The protected entities are the e-mail addresses, IP addresses, card numbers and phone numbers in
the corpus, and any listed phrases. Each is replaced by its kind. A surname or street that nearly
always comes with one of them identifies it just as well, so the corpus is asked how much:

    information of an entity     IC(c)     = -log2 p(c)
    what a term tells about it   PMI(c; t) = log2 p(c, t) / (p(c) p(t))

Probabilities are shares of all documents, and c and t occur together in those that hold both. A term
with ``PMI >= IC / alpha`` is revealing. It is replaced by its narrowest generalisation that is too
common to carry that much information, or removed if there is none. Only documents that hold a
protected entity are changed. Everything is done by built-in functions.

Odd input: a null text is empty. Every row comes back, repeated rows and null ids included.
Identical texts count as separate documents but as one piece of evidence. No rows give no rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.llm.spans import (
    find_all,
    find_labeled_spans,
    let,
    drop_nested_spans,
    placeholder,
    replace_spans,
    total,
)
from lapledger.llm.tables import materialize_to_scratch, text_or_empty
from lapledger.operators.joins import lookup
from lapledger.runtime.scratch import materialize, scratch_scope

IDENTIFIER_KINDS = "email", "ip", "card", "phone"
LISTED, TERM = "listed", "term"
REMOVED_PLACEHOLDER = "[removed]"

# The look-behinds and possessive repeats change no match. They keep the time linear and the stack flat on long runs.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"

_TERM_CHARS = r"\p{L}\p{M}\p{N}"
_TERM_PATTERN = rf"[{_TERM_CHARS}]{{3,}}"
_STEM_LENGTHS = 1, 2


@dataclass(frozen=True)
class SanitizationPolicy:
    """What is protected and how strictly.

    A larger ``alpha`` treats more terms. As every rare word would seem revealing by chance, an
    entity and a term must occur together in ``min_texts`` different texts, and the pair's
    information, added up over its documents, must suffice to single out one document
    of the corpus. ``taxonomy`` has a row of lower-case ``term`` and ``broader`` for each of a
    term's generalisations; without one, terms generalise to their first letters, such as ``sm*``.
    """

    phrases: Sequence[str] = ()
    alpha: float = 1.25
    min_texts: int = 2
    taxonomy: DataFrame | None = None


def find_identifiers(text: Column, phrases: Sequence[str] = ()) -> Column:
    """The spans of protected entities, by kind and then by start: ``start``, ``end``, ``value`` and ``kind``."""

    def only_if(condition: Column, *spans: Column) -> Column:
        return F.when(condition, F.concat(*spans)).otherwise(F.array())

    found = [
        only_if(text.contains("@"), find_labeled_spans(text, "email", _EMAIL_PATTERN)),
        only_if(
            text.rlike("[0-9]"),
            find_labeled_spans(text, "ip", _IP_PATTERN, _is_ip_address),
            find_labeled_spans(
                text,
                "card",
                _CARD_PATTERN,
                lambda value: let(_extract_digits(value), _is_card_number),
            ),
            find_labeled_spans(
                text,
                "phone",
                _PHONE_PATTERN,
                lambda value: F.length(_extract_digits(value)).between(9, 15),
            ),
        ),
    ]
    if listed := "|".join(
        map(re.escape, sorted(filter(None, phrases), key=len, reverse=True))
    ):
        found.append(
            find_labeled_spans(
                text,
                LISTED,
                rf"(?iu)(?<![{_TERM_CHARS}])(?:{listed})(?![{_TERM_CHARS}])",
            )
        )
    return F.concat(*found)


def sanitize(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the treated ``spans`` and the ``sanitized`` text.

    A span has ``start``, ``end``, ``kind`` and ``replacement``. Entities come first, as in
    ``identifiers``, followed by the revealing terms outside them, whose kind is ``term``.
    """
    text = F.col("text")
    entities = F.col("entities")
    spans = F.col("spans")
    rows = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "entities", find_identifiers(text, policy.phrases)
    )
    with scratch_scope() as scope:
        holders = materialize_to_scratch(
            rows.filter(F.size(entities) > 0).withColumn(
                "row_no", F.monotonically_increasing_id()
            )
        ).rows
        words = holders.select(
            "row_no", F.inline(find_all(text, _TERM_PATTERN))
        ).withColumn("term", F.lower("value"))
        revealing = lookup(
            words.drop("value"),
            materialize(_build_term_replacements(rows, holders, policy)),
            ["term"],
        )
        term_span = F.struct("start", "end", F.lit(TERM).alias("kind"), "replacement")
        per_holder = revealing.groupBy("row_no").agg(
            F.collect_list(term_span).alias("terms")
        )

        direct = F.transform(entities, _with_placeholder)
        indirect = F.filter(
            drop_nested_spans(F.concat(direct, "terms")),
            lambda span: span["kind"] == TERM,
        )
        treated = holders.join(per_holder, "row_no", "left").select(
            "doc_id",
            text,
            F.concat(direct, F.coalesce(indirect, F.array())).alias("spans"),
        )
        sanitized = replace_spans(text, spans, lambda span: span["replacement"])
        changed = scope.keep(
            treated.select("doc_id", spans, sanitized.alias("sanitized"))
        )
    unchanged = rows.filter(F.size(entities) == 0).select(
        "doc_id", F.array().alias("spans"), text.alias("sanitized")
    )
    return changed.unionByName(unchanged)


def _with_placeholder(span: Column) -> Column:
    return span.dropFields("value").withField("replacement", placeholder(span))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)


def _is_card_number(digits: Column) -> Column:
    """Whether there are 13 to 19 digits that pass the Luhn check."""

    def contribution(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (1 + place % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    checksum = total(F.transform(F.split(F.reverse(digits), ""), contribution))
    return F.length(digits).between(13, 19) & (checksum % 10 == 0)


def _normalize_entity(span: Column) -> Column:
    """One name for the different ways of writing an entity."""
    value = F.when(
        span["kind"].isin("card", "phone"), _extract_digits(span["value"])
    ).otherwise(F.lower(span["value"]))
    return F.xxhash64(span["kind"], value)


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
    )


def _build_term_replacements(
    rows: DataFrame, holders: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Each revealing ``term`` with its ``replacement``."""
    documents = max(1, rows.count())
    uses = rows.select(F.explode(_extract_terms(F.col("text"))).alias("term"))
    with_term = materialize_to_scratch(
        uses.groupBy("term").agg(F.count("*").alias("with_term"))
    ).rows

    together = F.col("together")
    pairs = _count_cooccurrences(holders, policy.min_texts)
    information = F.log2(documents / F.col("with_entity"))
    disclosure = information + F.log2(together / F.col("with_term"))
    revealing = materialize(
        lookup(pairs, with_term, ["term"])
        .filter(
            (disclosure >= information / policy.alpha)
            & (together * disclosure >= math.log2(documents))
        )
        .groupBy("term")
        .agg(F.min(information / policy.alpha).alias("allowed"))
    )

    # A generalisation occurs at least as often as its commonest term, which bounds what it can disclose.
    taxonomy = (
        _explode_stems(with_term)
        if policy.taxonomy is None
        else lookup(policy.taxonomy, with_term, ["term"])
    )
    bounds = taxonomy.groupBy("broader").agg(
        F.log2(documents / F.max("with_term")).alias("at_most")
    )
    options = lookup(
        revealing.join(taxonomy.select("term", "broader"), "term", "left"),
        bounds,
        ["broader"],
        "left",
    )
    narrowness = F.when(
        F.col("at_most") < F.col("allowed"),
        F.struct("at_most", F.length("broader"), "broader"),
    )
    return options.groupBy("term").agg(
        F.coalesce(F.max(narrowness)["broader"], F.lit(REMOVED_PLACEHOLDER)).alias(
            "replacement"
        )
    )


def _count_cooccurrences(holders: DataFrame, min_texts: int) -> DataFrame:
    """The documents that hold an entity and a term ``together``, for pairs seen in enough different texts.

    One row stands for all copies of a text, and a text is moved once however many entities it holds.
    """
    texts = F.count("*").alias("texts")
    is_attested = F.col("texts") >= min_texts
    versions = holders.groupBy(F.xxhash64("text")).agg(
        F.min("row_no").alias("row_no"), F.count("*").alias("copies")
    )
    named = holders.select(
        "row_no",
        F.explode(F.array_distinct(F.transform("entities", _normalize_entity))).alias(
            "entity"
        ),
    )
    mentions = materialize(
        lookup(named, versions.select("row_no", "copies"), ["row_no"])
    )
    entities = (
        mentions.groupBy("entity")
        .agg(F.sum("copies").alias("with_entity"), texts)
        .filter(is_attested)
    )
    per_text = (
        lookup(mentions, materialize(entities), ["entity"])
        .groupBy("row_no", "copies")
        .agg(F.collect_list(F.struct("entity", "with_entity")).alias("recurring"))
    )
    pairs = (
        lookup(holders.select("row_no", "text"), materialize(per_text), ["row_no"])
        .select(
            "copies",
            "recurring",
            F.explode(_extract_terms(F.col("text"))).alias("term"),
        )
        .select("copies", "term", F.inline("recurring"))
    )
    counts = pairs.groupBy("entity", "with_entity", "term").agg(
        F.sum("copies").alias("together"), texts
    )
    return counts.filter(is_attested)


def _explode_stems(with_term: DataFrame) -> DataFrame:
    stems = F.array(
        *(
            F.concat(F.substring("term", 1, length), F.lit("*"))
            for length in _STEM_LENGTHS
        )
    )
    return with_term.withColumn("broader", F.explode(stems))
