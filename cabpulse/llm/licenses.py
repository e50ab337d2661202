"""License detection by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalized and replaced by the IDs of the known license sentences
they contain. Ordered rules are then matched against that ID sequence. This distinguishes licenses that share
most of their wording, and ignores line breaks, comment markers and punctuation.

The scan uses only row-wise DataFrame functions, so it requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_like,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from cabpulse.llm.license_rules import (
    LICENSE_CATEGORIES,
    KEYWORD_PATTERN,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from cabpulse.llm.texts import evaluate_once, select_id_and_text

# Split on terminal punctuation (except "v." for "version") and on lines with no alphanumeric characters.
SENTENCE_END_PATTERN = r"[.!?](?<!\b[vV]\.)[\"')]*+\s|\n[^\n\p{L}\p{N}]*+\n"
UNKNOWN_SENTENCE_ID = "?"

# Maximum number of unknown sentences allowed between consecutive sentences of a rule.
MAX_SENTENCE_GAP = 1


def scan_licenses(
    docs_df: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
    keyword_pattern: str = KEYWORD_PATTERN,
) -> DataFrame:
    """Return ``doc_id`` and the licenses detected in the full text of every row.

    - ``licenses``: the sorted names of all detected licenses.
    - ``license`` and ``category``: the most restrictive one, with ties broken by name, or ``none`` if there is none.
    - ``sentence_ids``: the IDs of the known sentences, in document order.
    - ``unmatched_ids``: the IDs that no rule consumed, which suggest a modified or partial license.

    Null and empty texts have no license. Rows with duplicate or null IDs are scanned like any other, and other
    columns are dropped. Only sentences matching ``keyword_pattern`` are checked against ``sentence_patterns``.
    """

    def to_sentence_ids(sentence: Column) -> Column:
        matched_ids = when(
            sentence.rlike(f"(?i){keyword_pattern}"),
            _match_sentence_ids(sentence, sentence_patterns),
        )
        return coalesce(matched_ids, lit(UNKNOWN_SENTENCE_ID))

    sentences = F.filter(
        split("text", SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(r"\p{L}\p{L}"),
    )
    sequence = concat(array_join(transform(sentences, to_sentence_ids), " "), lit(" "))
    sequence = when(col("text").rlike(f"(?i){keyword_pattern}"), sequence)
    sequences_df = select_id_and_text(docs_df).select(
        "doc_id", evaluate_once(sequence).alias("sequence")
    )
    matched_df = sequences_df.select(
        "*", evaluate_once(_apply_rules(col("sequence"), rules)).alias("outcome")
    )

    most_restrictive = array_min("outcome.found")
    return matched_df.select(
        "doc_id",
        coalesce(most_restrictive["license"], lit("none")).alias("license"),
        coalesce(most_restrictive["category"], lit("none")).alias("category"),
        array_sort(array_distinct("outcome.found.license")).alias("licenses"),
        _extract_sentence_ids(col("sequence")).alias("sentence_ids"),
        _extract_sentence_ids(col("outcome.rest")).alias("unmatched_ids"),
    )


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the IDs of all matching patterns by position. Notices often omit periods, so several may match."""

    def match_patterns(normalized: Column) -> Column:
        positions = [
            regexp_instr(normalized, lit(rf"\b(?:{pattern})\b"))
            for pattern in sentence_patterns.values()
        ]
        matches = arrays_zip(array(*positions), lit(list(sentence_patterns))).cast(
            "array<struct<place int, id string>>"
        )
        ids = array_join(
            sort_array(F.filter(matches, lambda match: match["place"] > 0))["id"], " "
        )
        return regexp_replace(ids, "^$", UNKNOWN_SENTENCE_ID)

    words = regexp_replace(lower(sentence), r"[^\p{L}\p{N}]+", " ")
    return transform(
        array(trim(regexp_replace(words, "licenc", "licens"))), match_patterns
    )[0]


def _apply_rules(sequence: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order and return a struct of matched rules (``found``) and unconsumed IDs (``rest``)."""
    entries = [
        (
            LICENSE_CATEGORIES.index(rule.category),
            rule.license,
            rule.category,
            _build_rule_pattern(rule),
        )
        for rule in rules
    ]
    rules_type = (
        "array<struct<rank int, license string, category string, pattern string>>"
    )
    rules_array = array(*[struct(*map(lit, entry)) for entry in entries]).cast(
        rules_type
    )

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = regexp_replace(state["rest"], rule["pattern"], lit("| "))
        next_state = struct(
            remaining.alias("rest"), array_append(state["found"], rule).alias("found")
        )
        return when(regexp_like(state["rest"], rule["pattern"]), next_state).otherwise(
            state
        )

    initial_state = struct(
        sequence.alias("rest"), array().cast(rules_type).alias("found")
    )
    return when(
        sequence.rlike(r"\w"), aggregate(rules_array, initial_state, apply_rule)
    ).otherwise(initial_state)


def _build_rule_pattern(rule: LicenseRule) -> str:
    """Convert a rule to a regex over a sequence of space-terminated sentence IDs."""
    gap = rf"(?:\{UNKNOWN_SENTENCE_ID} ){{0,{MAX_SENTENCE_GAP}}}"
    parts = [
        f"(?:{sentence_id.rstrip('?')} {gap}){'?' * sentence_id.endswith('?')}"
        for sentence_id in rule.sentences.split()
    ]
    return r"\b" + "".join(parts)


def _extract_sentence_ids(sequence: Column) -> Column:
    return regexp_extract_all(coalesce(sequence, lit("")), lit(r"\w+"), 0)
