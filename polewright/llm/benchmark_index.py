"""Inverted index of token windows (n-grams), used to search a corpus for benchmark items.

Each item yields up to two patterns: its literal words and its template. Patterns are deduplicated across items.
A window is distinctive if it is rare in the benchmark, both as words and as a template, and is not mostly slots.
A pattern's distinctive tokens (the ``own`` column) are those covered only by distinctive windows. Only windows that
overlap these tokens are indexed, so boilerplate shared by many items, such as an instruction, yields no candidates.
A pattern with no distinctive tokens must match in full: it is located by its rarest window and verified by its hash.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.llm.skew import with_group_summary
from polewright.llm.templates import (
    NUMBER,
    template_or_words,
    hash_tokens,
    is_slot,
    length_in_words,
    with_words_and_template,
    windows,
)
from polewright.relational.salting import salted_lookup
from polewright.runtime.scratch import materialize

log = logging.getLogger(__name__)

# Upper bound on the size of one posting in a broadcast table.
POSTING_BYTES = 128


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching an item in a document. Lengths are in words, scaled down for scripts without spaces.

    An item matches if it appears in full. It also matches if identical windows of ``window`` tokens cover
    ``min_words`` of its words, including ``min_own_words`` distinctive ones. Either threshold is also met by
    covering ``min_share`` of the corresponding total. A window is not distinctive if it occurs more than
    ``max_uses`` times in the benchmark, or in most items of a benchmark with at least three.

    A template matches only if at least ``min_literal_words`` of the covered words are not slots. An item shorter
    than both ``min_item_words`` words and ``min_item_letters`` letters would cause false positives in ordinary
    prose, so it matches only as a standalone sentence, line or quotation.

    An index of up to ``broadcast_bytes`` is broadcast. A larger one uses a salted shuffle join, after a bitmap of
    its hashes has filtered out most corpus windows. Both strategies give the same result.
    """

    window: int = 8
    min_words: int = 13
    min_own_words: int = 5
    min_share: float = 0.7
    max_uses: int = 8
    min_literal_words: int = 6
    min_item_words: int = 4
    min_item_letters: int = 20
    broadcast_bytes: int = 64 << 20


@dataclass(frozen=True)
class BenchmarkIndex:
    """Tokenized benchmark ``items``, their distinct ``patterns``, and a short posting list per window ``hash``.

    Each posting in ``leads`` holds a ``pattern``, its ``length`` and the window's ``start`` position within it.
    A null pattern represents all patterns that must match in full and have this window at that position.
    """

    matching: MatchConfig
    items: DataFrame
    patterns: DataFrame
    leads: DataFrame

    @classmethod
    def of(
        cls, benchmark: DataFrame, config: MatchConfig = MatchConfig()
    ) -> BenchmarkIndex:
        """Build an index from ``item_id`` and ``text``. Only items with no tokens are skipped, with a warning."""
        items = materialize(
            with_words_and_template(benchmark.select("item_id", "text")).drop("text")
        )
        has_tokens = F.size("words") > 0
        distinct_count = F.count_distinct(F.when(has_tokens, F.xxhash64("words")))
        num_distinct, num_skipped = items.agg(
            distinct_count, F.count_if(~has_tokens)
        ).first()
        if num_skipped:
            log.warning(
                "%d benchmark items hold no word or number, and are not searched for",
                num_skipped,
            )

        variants = materialize(_build_pattern_variants(items.where(has_tokens), config))
        max_frequency = min(config.max_uses, max(2, num_distinct // 2))
        summaries = materialize(
            _summarize_windows(variants, config.window, max_frequency)
        )
        patterns = materialize(_with_distinctive_tokens(variants, summaries))
        return cls(config, items, patterns, materialize(_build_postings(patterns)))

    def report(self) -> DataFrame:
        """Return each item's total and distinctive token counts, its search strategy and the id it is reported under.

        ``search`` is ``windows``, ``whole`` (full match only), ``alone`` (standalone match only) or ``none``.
        """
        items = self.items.withColumn("pattern", hash_tokens("words", F.lit(False)))
        patterns = self.patterns.select(
            "pattern", "own", "brief", F.col("item_id").alias("reported_as")
        )
        strategy = (
            F.when(F.isnull("own"), "none")
            .when(F.col("brief"), "alone")
            .when(F.size("own") == 0, "whole")
        )
        return salted_lookup(items, patterns, ["pattern"]).select(
            "item_id",
            F.size("words").alias("item_tokens"),
            F.zeroifnull(F.array_size("own")).alias("own_tokens"),
            strategy.otherwise("windows").alias("search"),
            "reported_as",
        )


def _build_pattern_variants(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per distinct pattern and slot binding (which slots share a variable)."""
    items = items.withColumn(
        "tokens_per_word", F.size("words") / length_in_words("words")
    )
    num_literals = F.size(F.filter("template", lambda token: ~is_slot(token)))
    has_template = num_literals.between(
        config.min_literal_words * F.col("tokens_per_word"), F.size("words") - 1
    )
    views = items.withColumn("is_template", F.explode(F.lit([False, True]))).where(
        has_template | ~F.col("is_template")
    )

    has_few_words = F.size("words") < config.min_item_words * F.col("tokens_per_word")
    is_short = has_few_words & (
        F.length(F.array_join("words", "")) < config.min_item_letters
    )
    views = views.withColumn("view", template_or_words()).withColumn(
        "variables", F.transform("view", _slot_variable)
    )
    binding = F.transform(
        "variables", lambda name: F.array_position("variables", name).cast("int")
    )
    views = views.withColumns(
        {"pattern": hash_tokens("view"), "binding": binding, "brief": is_short}
    )
    return views.groupBy(
        "pattern", "is_template", "view", "binding", "brief", "tokens_per_word"
    ).agg(
        F.min("item_id").alias("item_id"),
        F.min_by("words", F.struct(F.isnull("item_id"), "item_id", "words")).alias(
            "words"
        ),
    )


def _slot_variable(token: Column, index: Column) -> Column:
    """Return the variable bound to a slot. Equal numbers share a variable only if followed by the same word."""
    word = F.get("words", index)
    return F.when(
        token == NUMBER, F.concat_ws(" ", word, F.get("words", index + 1))
    ).when(is_slot(token), word)


def _summarize_windows(
    variants: DataFrame, window_size: int, max_frequency: int
) -> DataFrame:
    """Return each pattern's window ``hashes``, ``rarest`` window start and distinctive token positions (``own``)."""
    patterns = variants.select("pattern", "is_template", "view").distinct()
    patterns = patterns.withColumns(
        {"length": F.size("view"), "width": F.least(F.size("view"), F.lit(window_size))}
    )
    # A window that is mostly slots would match any table of numbers or list of names.
    is_mostly_slots = 2 * F.size(F.filter("tokens", is_slot)) > F.col("width") + 2
    ngrams = windows(patterns).select(
        "pattern", "length", "width", "start", "hash", is_mostly_slots.alias("vague")
    )
    ngrams = with_group_summary(
        ngrams, "hash", {"uses": F.count("*")}, salt_by="pattern"
    )

    positions = F.sequence("start", F.col("start") + F.col("width") - 1)
    common_positions = F.flatten(
        F.collect_list(
            F.when(F.col("vague") | (F.col("uses") > max_frequency), positions)
        )
    )
    return ngrams.groupBy("pattern", "length", "width").agg(
        F.sort_array(F.collect_list(F.struct("start", "hash")))["hash"].alias("hashes"),
        F.min_by("start", F.struct("vague", "uses", "start")).alias("rarest"),
        F.array_except(F.sequence(F.lit(1), "length"), common_positions).alias("own"),
    )


def _with_distinctive_tokens(variants: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join variants to their window summaries, keeping only positions that are also distinctive as literal words.

    Many items can share a template, and wording common to all of them must not count as distinctive for it.
    """
    literal_summaries = summaries.select(
        F.col("pattern").alias("wording"), F.col("own").alias("own_words")
    )
    patterns = variants.join(summaries, "pattern").withColumn(
        "wording", hash_tokens("words", F.lit(False))
    )
    patterns = patterns.join(literal_summaries, "wording").withColumn(
        "own", F.array_intersect("own", "own_words")
    )
    return patterns.drop("wording", "own_words")


def _build_postings(patterns: DataFrame) -> DataFrame:
    def get_window_starts(position: Column) -> Column:
        return F.sequence(
            F.greatest(position - F.col("width") + 1, F.lit(1)),
            F.least(position, F.size("hashes")),
        )

    has_distinctive_tokens = F.size("own") > 0
    starts = F.when(
        has_distinctive_tokens,
        F.array_distinct(F.flatten(F.transform("own", get_window_starts))),
    )
    indexed_windows = patterns.withColumn(
        "start", F.explode(F.coalesce(starts, F.array("rarest")))
    )
    posting = F.struct(
        "start",
        "length",
        "brief",
        F.when(has_distinctive_tokens, F.col("pattern")).alias("pattern"),
    )
    by_hash = indexed_windows.groupBy(
        F.element_at("hashes", F.col("start")).alias("hash"), "is_template", "width"
    )
    return by_hash.agg(F.collect_set(posting).alias("leads"))
