"""PII detection by bootstrapping context patterns from high-confidence seeds (Brin, 1998; Agichtein, 2000).

The seeds are well-formed e-mail addresses, IP addresses, card numbers and phone numbers. The words around each
identifier-like string (an instance) form its context patterns, such as ``call me _``. On the bipartite graph of
patterns and instances, a pattern that mostly matches known instances of one kind becomes trusted. Its other
instances then become known and support further patterns, until no new instances are found.

Detection scans each text once and never shuffles it. Materialized mentions store a hash of each instance rather
than the raw string. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    desc,
    element_at,
    encode,
    explode,
    get,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    min_by,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from cabpulse.llm.sieve import prefiltered_left_join
from cabpulse.llm.texts import document_key, sanitized_text
from cabpulse.operators.skew import find_hot_keys, salted_join
from cabpulse.session import materialize_lookup

CONTEXT_CHARACTERS = 48


class PiiScanner(NamedTuple):
    """A regex ``pattern``, a cheaper ``trigger`` regex to prefilter texts, and a validator for each match."""

    pattern: str
    trigger: str
    accepts: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    weighted_digits = transform(
        regexp_extract_all(reverse(value), lit("[0-9]"), 0), weight_digit
    )
    return aggregate(weighted_digits, lit(0), lambda acc, digit: acc + digit) % 10 == 0


IPV4_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
DATE = r"^(?:[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4})\b"

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows, even on very long runs.
SEED_SCANNERS = {
    "email": PiiScanner(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
    ),
    "ip": PiiScanner(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        r"\.[0-9]",
        lambda value: value.rlike(
            rf"^{IPV4_OCTET_PATTERN}(?:\.{IPV4_OCTET_PATTERN}){{3}}$"
        ),
    ),
    "card": PiiScanner(
        r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
        "[0-9]",
        _passes_luhn,
    ),
    "phone": PiiScanner(
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}
PII_KINDS = tuple(SEED_SCANNERS)

# Strings that may be PII depending on context: obfuscated e-mail addresses, alphanumeric codes, or 7+ digits.
CANDIDATE_SCANNER = PiiScanner(
    r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
    r"|(?<!\w)(?:(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{6,}+|\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+)",
    r"[0-9]|[\[(]at[\])]",
    lambda value: ~value.rlike(DATE),
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that determine when a context pattern is trusted.

    A pattern's confidence for a kind is the summed confidence of its known instances of that kind, divided by its
    distinct instance count plus the smoothing term ``doubt``. Seeds have confidence 1 and a discovered instance
    inherits that of its best pattern, so confidence decays with each hop from the seeds and the search terminates.
    """

    min_confidence: float = 0.6
    doubt: float = 3.0


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` found in the full text of each row.

    A span has ``kind``, ``start`` and ``end`` (code point offsets, end exclusive), ``is_seed`` and ``confidence``.
    Spans are sorted by start and then in ``PII_KINDS`` order. Seeds are the leftmost matches of each kind, so
    seeds of different kinds may overlap; a discovered span never overlaps another span.

    Null and empty texts have no spans. Duplicate rows get the same spans and count once as evidence. Different
    texts with the same id are treated as separate documents. Other columns are dropped.
    """
    joined_df = docs.select(document_key().alias("key")).join(
        _find_spans(docs, config), "key", "left"
    )
    fields = ("kind", "start", "end", "is_seed", "confidence")
    spans = transform(
        "spans", lambda span: struct(*[span[name].alias(name) for name in fields])
    )
    return joined_df.select("key.doc_id", coalesce(spans, array()).alias("spans"))


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return all rows and columns of ``docs``, replacing each PII span in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged and tagged with the kind of the first. Texts without spans are unchanged.
    """
    joined_df = prefiltered_left_join(
        docs.select(document_key().alias("key"), struct("*").alias("row")),
        _find_spans(docs, config),
        "key",
    )
    redacted = when(
        col("spans").isNotNull(),
        _redact_spans(make_valid_utf8("row.text"), col("spans")),
    )
    row = col("row").withField("text", redacted.otherwise(col("row.text")))
    return joined_df.select(row.alias("row")).select("row.*")


def _find_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the sorted spans for each document ``key`` that has at least one."""
    mentions_df = materialize_lookup(_extract_mentions(docs))
    seeds_df = mentions_df.where("is_seed").withColumn("confidence", lit(1.0))
    known_df = _bootstrap_instances(mentions_df, seeds_df, config)
    discovered_df = salted_join(
        mentions_df.where(~col("is_seed")).drop("rank"), known_df, ["instance"]
    )

    kind = get(lit(list(PII_KINDS)), col("rank")).alias("kind")
    span = struct("start", "rank", kind, "end", "reach", "is_seed", "confidence")
    return materialize_lookup(
        seeds_df.unionByName(discovered_df)
        .groupBy("key")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )


def _bootstrap_instances(
    mentions_df: DataFrame, seeds_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return each seed or discovered ``instance`` with its ``rank`` (index into ``PII_KINDS``) and ``confidence``."""
    edges_df = materialize_lookup(
        mentions_df.select(explode("patterns").alias("pattern"), "instance").distinct()
    )
    hot_instances = find_hot_keys(edges_df, ["instance"])
    hot_patterns = find_hot_keys(edges_df, ["pattern"])
    known_df = materialize_lookup(_select_highest_confidence(seeds_df))
    while True:
        confidence_sums = [
            F.sum(when(col("rank") == rank, col("confidence")))
            for rank in range(len(PII_KINDS))
        ]
        confidences = array(
            *[total / (count("*") + config.doubt) for total in confidence_sums]
        )
        scored_df = salted_join(edges_df, known_df, hot_instances, "left").groupBy(
            "pattern"
        )
        scored_df = scored_df.agg(
            confidences.alias("shares"),
            (count("rank") < count("*")).alias("has_unknown"),
        )
        scored_df = scored_df.where("has_unknown").select(
            "pattern", posexplode("shares").alias("rank", "confidence")
        )
        # Round so that floating-point summation order cannot flip a comparison at the threshold.
        scored_df = scored_df.withColumn("confidence", F.round("confidence", 9))
        trusted_df = materialize_lookup(
            scored_df.where(col("confidence") >= config.min_confidence)
        )
        if trusted_df.isEmpty():
            return known_df
        discovered_df = _select_highest_confidence(
            salted_join(edges_df, trusted_df, hot_patterns)
        ).join(known_df, "instance", "left_anti")
        known_df = known_df.unionByName(materialize_lookup(discovered_df))


def _select_highest_confidence(candidates_df: DataFrame) -> DataFrame:
    """Keep the highest-confidence kind for each instance, breaking ties by lowest ``rank``."""
    rank = min_by("rank", struct(-col("confidence"), "rank"))
    return candidates_df.groupBy("instance").agg(
        rank.alias("rank"), F.max("confidence").alias("confidence")
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return seeds and candidates that overlap no seed. ``reach`` is the max end of a mention and preceding seeds."""
    cumulative_window = Window.partitionBy("key", "rank").orderBy("number")
    matches_df = _find_scanner_matches(docs).distinct().repartition("key")
    spans_df = matches_df.withColumn(
        "end", F.sum(col("gap") + col("length")).over(cumulative_window)
    ).where("accepted")
    spans_df = spans_df.withColumns(
        {"start": col("end") - col("length"), "is_seed": col("rank") < len(PII_KINDS)}
    )

    forward_window = Window.partitionBy("key").orderBy("start", "rank")
    backward_window = Window.partitionBy("key").orderBy(desc("start"))
    spans_df = spans_df.withColumns(
        {
            "seeds_end": F.max(when(col("is_seed"), col("end"))).over(forward_window),
            "next_seed": F.min(when(col("is_seed"), col("start"))).over(
                backward_window
            ),
        }
    )
    overlaps_seed = (col("seeds_end") > col("start")) | (col("next_seed") < col("end"))
    mentions_df = spans_df.where(col("is_seed") | ~coalesce(overlaps_seed, lit(False)))
    max_end = greatest("end", "seeds_end").alias("reach")
    return mentions_df.select(
        "key", "rank", "start", "end", max_end, "is_seed", "instance", "patterns"
    )


def _find_scanner_matches(docs: DataFrame) -> DataFrame:
    """Return each scanner's numbered matches with the length of the preceding ``gap``, used to derive offsets."""
    scanners = [*SEED_SCANNERS.values(), CANDIDATE_SCANNER]
    text = col("text")

    def dispatch_by_scanner(build_expr: Callable[[PiiScanner], Column]) -> Column:
        return coalesce(
            *[
                when(col("rank") == rank, build_expr(scanner))
                for rank, scanner in enumerate(scanners)
            ]
        )

    match_arrays = [
        when(
            text.rlike(scanner.trigger),
            regexp_extract_all(text, lit(scanner.pattern), 0),
        )
        for scanner in scanners
    ]
    scans_df = docs.select(document_key().alias("key"), sanitized_text())
    scans_df = scans_df.select(
        "*", posexplode(array(*match_arrays)).alias("rank", "value")
    ).where(size("value") > 0)
    scans_df = scans_df.select(
        "key",
        "rank",
        "value",
        dispatch_by_scanner(lambda scanner: split(text, scanner.pattern)).alias("gaps"),
    )

    before, after = (F.slice("gaps", start, size("value")) for start in (1, 2))
    triples = arrays_zip(before, "value", after).cast(
        "array<struct<before string, value string, after string>>"
    )
    matches_df = scans_df.select(
        "key", "rank", posexplode(triples).alias("number", "match")
    )
    return matches_df.select(
        "key",
        "rank",
        "number",
        length("match.before").alias("gap"),
        length("match.value").alias("length"),
        dispatch_by_scanner(lambda scanner: scanner.accepts(col("match.value"))).alias(
            "accepted"
        ),
        xxhash64(lower("match.value")).alias("instance"),
        _build_context_patterns(col("match.before"), col("match.after")).alias(
            "patterns"
        ),
    )


def _build_context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's context patterns: one word before, two before, one on each side, and two after."""
    separator = r"[^\p{L}\p{N}]{1,4}"
    left = lower(F.right(before, lit(CONTEXT_CHARACTERS)))
    right = lower(F.left(after, lit(CONTEXT_CHARACTERS)))
    left_regex = rf"(?<!\p{{L}})(?:(\p{{L}}++){separator})?(\p{{L}}++){separator}\z"
    right_regex = rf"^{separator}(\p{{L}}+)(?:{separator}(\p{{L}}+))?"
    far_left, near_left, near_right, far_right = (
        nullif(regexp_extract(context, regex, group), lit(""))
        for context, regex in ((left, left_regex), (right, right_regex))
        for group in (1, 2)
    )
    space = lit(" ")
    patterns = array(
        concat(near_left, lit(" _")),
        concat(far_left, space, near_left, lit(" _")),
        concat(near_left, lit(" _ "), near_right),
        concat(lit("_ "), near_right, space, far_right),
    )
    return array_compact(patterns)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags. Fixed-width UTF-32 allows slicing by offset without scanning from the start."""

    def redact(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # Prepend a BOM: the decoder strips one leading BOM and would otherwise drop one that is part of the text.
            slice_bytes = substring(
                utf32_bytes,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

        def render_segment(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(spans, index - 1)["reach"], lit(0))
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= previous_end,
                concat(decode_slice(previous_end, span["start"]), tag),
            )

        tail = decode_slice(
            element_at(spans, -1)["reach"], shiftright(length(utf32_bytes), 2)
        )
        return concat(array_join(transform(spans, render_segment), ""), tail)

    return transform(array(encode(text, "UTF-32")), redact)[0]
