"""Benchmark contamination detection using spaced seeds, tolerant of word substitutions.

Texts are compared as sequences of lowercase alphanumeric words. By default, a document overlaps a benchmark
item if at least 10 of 13 consecutive aligned words match. A spaced seed hashes only the words at the ``#``
positions of a mask, so a substitution at a ``-`` position does not change it. Documents and items are joined
on their seeds, and each hit is verified by comparing the surrounding words.

Only seeds and texts that pass a Bloom filter are shuffled. The module uses only built-in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cabpulse.llm.sieve import prefiltered_left_join, split_by_possible_match
from cabpulse.llm.texts import evaluate_once, document_key, hashed_words, sanitized_text
from cabpulse.operators.skew import salted_join
from cabpulse.session import materialize_lookup


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria and seed masks. At least one mask must match under any allowed set of substitutions.

    Items shorter than the required number of matching words must match in full. Items with fewer than
    ``min_item_words`` words are ignored, as such phrases are too common to indicate contamination.
    """

    window: int = 13
    substitutions: int = 3
    min_item_words: int = 7
    masks: tuple[str, ...] = (
        "###-###",
        "##-##-##",
        "###----###",
        "###----#-##",
        "##-#----###",
    )

    def __post_init__(self) -> None:
        seeds = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(replaced) for seed in seeds):
                raise ValueError(
                    f"No mask finds a window whose words {replaced} are replaced."
                )
        if any(mask != mask.strip("-") for mask in self.masks):
            raise ValueError("A mask must start and end with #.")
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError("No mask fits into the shortest items.")


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping document, benchmark item and alignment.

    Columns: ``doc_id``, ``item_id``, the zero-based document span [``first_word``, ``end_word``), the number of
    ``matched_words`` in that span, and ``item_share``, the fraction of the item matched. Items with identical words
    are reported under the lowest ``item_id``. Null and empty texts never match, and duplicate rows count once.
    """
    overlaps = _compute_overlaps(docs, benchmark, rule)
    return overlaps.select("key.doc_id", *overlaps.drop("key").columns)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the sorted ``item_ids`` and the largest overlap for every row.

    The overlap is reported as ``matched_words`` and ``item_share``, both 0 for a clean document. Texts sharing an
    id are evaluated separately. Null texts are clean, as are all documents if the benchmark is empty.
    """
    doc_overlaps = _compute_overlaps(docs, benchmark, rule).groupBy("key")
    doc_overlaps = doc_overlaps.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("matched_words").cast("bigint").alias("matched_words"),
        F.max("item_share").alias("item_share"),
    )
    return (
        docs.select(document_key().alias("key"))
        .join(doc_overlaps, "key", "left")
        .select(
            "key.doc_id",
            col("item_ids").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("matched_words", lit(0)).alias("matched_words"),
            coalesce("item_share", lit(0.0)).alias("item_share"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows of ``docs`` that overlap a benchmark item and return the rest unchanged."""
    contaminated_keys = materialize_lookup(
        _compute_overlaps(docs, benchmark, rule)
        .select("key", lit(True).alias("leaks"))
        .distinct()
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return (
        prefiltered_left_join(keyed_docs, contaminated_keys, "key")
        .where(col("leaks").isNull())
        .select("row.*")
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = benchmark.select("item_id", hashed_words().alias("words")).where(
        size("words") >= rule.min_item_words
    )
    items = items.groupBy("words").agg(F.min("item_id").alias("item_id"))
    items = materialize_lookup(items.withColumn("item", monotonically_increasing_id()))
    item_seeds = materialize_lookup(
        _extract_seeds(items, "item", rule).withColumnRenamed(
            "position", "item_position"
        )
    )

    texts = docs.select(document_key().alias("key"), sanitized_text())
    doc_seeds, _ = split_by_possible_match(
        _extract_seeds(texts.select("key", hashed_words().alias("words")), "key", rule),
        item_seeds,
        "seed",
    )
    hits = salted_join(materialize_lookup(doc_seeds), item_seeds, ["seed"])
    alignments = hits.groupBy(
        "key", "item", (col("position") - col("item_position")).alias("shift")
    )
    alignments = materialize_lookup(
        alignments.agg(
            F.min("item_position").alias("low"), F.max("item_position").alias("high")
        )
    )

    candidates, _ = split_by_possible_match(texts, alignments, "key")
    candidates = candidates.dropDuplicates(["key"]).select(
        "key", hashed_words().alias("words")
    )
    return _verify_alignments(alignments.join(candidates, "key"), items, rule)


def _verify_alignments(
    alignments: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Verify each alignment by comparing words from one window before its first hit to one window after its last."""
    start = greatest(col("low") - rule.window, -col("shift"), lit(0))
    length = col("high") + rule.window - start
    passages = alignments.select(
        "key",
        "item",
        start.alias("item_start"),
        (start + col("shift")).alias("start"),
        F.slice("words", start + col("shift") + 1, length).alias("passage"),
    )
    item_passage = F.slice("words", col("item_start") + 1, size("passage"))
    match_flags = zip_with(
        "passage", item_passage, lambda doc_word, item_word: doc_word == item_word
    )
    compared = passages.join(items, "item").select(
        "key",
        "item_id",
        "start",
        size("words").alias("item_words"),
        array_compact(
            transform(match_flags, lambda is_match, pos: when(is_match, pos))
        ).alias("equal"),
    )

    # A window qualifies if it spans ``min_matches`` consecutive entries of ``equal``. Those are the matched words.
    min_matches = least(lit(rule.window - rule.substitutions), "item_words")

    def get_window_matches(pos: Column, index: Column) -> Column:
        return when(
            get("equal", index + min_matches - 1) - pos < rule.window,
            F.slice("equal", index + 1, min_matches),
        )

    matched_positions = array_distinct(
        flatten(array_compact(transform("equal", get_window_matches)))
    )
    return (
        compared.withColumn("matched", evaluate_once(matched_positions))
        .where(size("matched") > 0)
        .select(
            "key",
            "item_id",
            (col("start") + array_min("matched")).alias("first_word"),
            (col("start") + array_max("matched") + 1).alias("end_word"),
            size("matched").alias("matched_words"),
            (size("matched") / col("item_words")).alias("item_share"),
        )
    )


def _extract_seeds(df: DataFrame, id_col: str, rule: OverlapRule) -> DataFrame:
    """Compute a ``seed`` hash for each mask at every valid ``position`` in ``words``."""
    masks = df.select(
        id_col,
        "words",
        posexplode(lit([len(mask) for mask in rule.masks])).alias("mask", "span"),
    )
    max_start = size("words") - col("span")
    positions = masks.select(
        id_col,
        "words",
        "mask",
        explode(when(max_start >= 0, sequence(lit(0), max_start))).alias("at"),
    )
    hashes = [
        when(
            col("mask") == mask_idx,
            xxhash64(
                "mask", *[get("words", positions.at + i) for i in _mask_offsets(mask)]
            ),
        )
        for mask_idx, mask in enumerate(rule.masks)
    ]
    return positions.select(
        id_col, positions.at.alias("position"), coalesce(*hashes).alias("seed")
    )
