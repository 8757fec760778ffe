"""Detect benchmark contamination in documents, including copies with changed numbers, names or units.

1. Generate candidates. Windows of each document's words and template are hash-joined to the benchmark index. Each
   hit is a candidate alignment of an item with the document. The number of hits per window is bounded, regardless
   of how many items share it.
2. Verify candidates. Only documents with a candidate are re-read, and each candidate span is compared with its item
   token by token. A template match requires consistent slot bindings: each name or unit in the item must map to a
   single value in the document, and distinct names must stay distinct. An inconsistent number invalidates only its
   own position.
3. Aggregate. All alignments of an item with a document are merged, since each inserted or deleted word starts a new
   alignment.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.llm.benchmark_index import POSTING_BYTES, BenchmarkIndex, MatchConfig
from polewright.llm.selection import prefilter_by_key, exclude_by_ids
from polewright.llm.templates import (
    NAME,
    NUMBER,
    TOKEN_PATTERN,
    UNIT,
    template_or_words,
    hash_tokens,
    is_slot,
    with_words_and_template,
    windows,
)
from polewright.relational.joins import lookup
from polewright.relational.salting import salted_lookup
from polewright.runtime.scratch import materialize

# Characters that delimit a line, sentence or quotation.
_BOUNDARY_PATTERN = '[\\n\\r.!?:"“”«»。！？：「」]'


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching (document, item) pair: ``doc_id``, ``item_id``, ``item_tokens``, ``matched_tokens``
    and ``reparameterised``, which is true if a matched slot's value differs from the item's.

    Items with identical words or templates are reported under their smallest id. Matching ignores case, punctuation
    and whitespace. Texts are never truncated, and null or empty texts on either side never match. Duplicate rows
    count once, documents with a null id are dropped, and other columns are ignored.
    The result is empty if either input is empty.
    """
    index = BenchmarkIndex.of(benchmark, config)
    texts = documents.where(F.isnotnull("doc_id")).select("doc_id", "text")
    spans = materialize(
        _extract_candidate_spans(texts, materialize(proposals(texts, index)))
    )
    return _aggregate_matches(
        _compare_spans(salted_lookup(spans, index.patterns, ["pattern"], "inner")),
        config,
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the matched ``item_ids`` for each row of ``documents``."""
    matches = find_benchmark_matches(documents, benchmark, config).groupBy("doc_id")
    matches = matches.agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return lookup(documents.select("doc_id"), matches, ["doc_id"]).select(
        "doc_id",
        F.isnotnull("item_ids").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving the remaining rows unchanged."""
    contaminated_ids = materialize(
        find_benchmark_matches(documents, benchmark, config).select("doc_id").distinct()
    )
    return exclude_by_ids(documents, contaminated_ids)


def proposals(texts: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return the candidate alignments (``proposals``) for each document that has any.

    Each candidate is a posting plus ``shift``, the token offset of the item's start in the document.
    """
    specs = F.array_sort(F.collect_set(F.struct("is_template", "width")))
    specs, num_postings = index.leads.agg(
        specs, F.zeroifnull(F.sum(F.size("leads")))
    ).first()
    spec_array = F.array(
        *(F.struct(F.lit(spec.is_template), F.lit(spec.width)) for spec in specs)
    )
    views = with_words_and_template(texts).select(
        "*", F.inline(spec_array.cast("array<struct<is_template boolean, width int>>"))
    )
    doc_windows = windows(views.withColumn("view", template_or_words())).selectExpr(
        "doc_id", "is_template", "hash", "start AS at"
    )

    postings = index.leads.select("hash", "leads")
    if num_postings * POSTING_BYTES <= index.matching.broadcast_bytes:
        hits = doc_windows.join(F.broadcast(postings), "hash")
    else:
        hits = salted_lookup(
            materialize(prefilter_by_key(doc_windows, postings, "hash")),
            postings,
            ["hash"],
            "inner",
        )
    candidate = F.struct(
        (F.col("at") - F.col("start")).alias("shift"),
        "length",
        "is_template",
        "brief",
        "pattern",
    )
    return (
        hits.select("*", F.inline("leads"))
        .groupBy("doc_id")
        .agg(F.collect_set(candidate).alias("proposals"))
    )


def _extract_candidate_spans(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate's ``pattern`` and the aligned document span (``found_words`` and ``found_view``)."""
    df = with_words_and_template(
        prefilter_by_key(texts, candidates, "doc_id")
        .dropDuplicates(["doc_id"])
        .join(candidates, "doc_id")
    )
    separators = F.split(F.concat(F.lit("\n"), "text", F.lit("\n")), TOKEN_PATTERN)
    df = df.withColumn(
        "gaps", F.when(F.array_contains("proposals.brief", True), separators)
    )
    df = df.select("doc_id", "words", "template", "gaps", F.inline("proposals"))

    offset, length = F.col("shift"), F.col("length")
    is_standalone = F.get("gaps", offset).rlike(_BOUNDARY_PATTERN) & F.get(
        "gaps", offset + length
    ).rlike(_BOUNDARY_PATTERN)

    def slice_span(tokens: Column) -> Column:
        pad_length = F.greatest(-offset, F.lit(0))
        left_padding = F.array_repeat(F.lit(None).cast("string"), pad_length)
        return F.concat(
            left_padding, F.slice(tokens, offset + pad_length + 1, length - pad_length)
        )

    df = df.where(~F.col("brief") | is_standalone)
    df = df.withColumns(
        {
            "found_words": slice_span(F.col("words")),
            "found_view": slice_span(template_or_words()),
        }
    )
    pattern = F.coalesce("pattern", hash_tokens("found_view")).alias("pattern")
    return df.select("doc_id", pattern, "found_words", "found_view").distinct()


def _compare_spans(pairs: DataFrame) -> DataFrame:
    """Compare each span with its pattern and add the ``matched`` item positions (1-based).

    No positions match if the slot bindings are inconsistent, or if a partial match covers no distinctive tokens.
    """
    get_at = F.try_element_at
    mismatches = F.filter(
        F.sequence(F.lit(1), F.size("view") + 1),
        lambda p: ~_tokens_equal(get_at("view", p), get_at("found_view", p)),
    )
    pairs = pairs.withColumn("breaks", mismatches)

    def get_matching_run(prev_mismatch: Column, next_mismatch: Column) -> Column:
        return F.when(
            next_mismatch - prev_mismatch > F.col("width"),
            F.sequence(prev_mismatch + 1, next_mismatch - 1),
        )

    runs = F.zip_with(F.array_prepend("breaks", 0), "breaks", get_matching_run)
    pairs = pairs.withColumn("covered", F.flatten(F.array_compact(runs)))

    def count_distinct(slot_types: list[str], *columns: str) -> Column:
        slots = F.filter("covered", lambda p: get_at("view", p).isin(slot_types))
        values = F.transform(
            slots,
            lambda p: F.concat_ws(
                " ", *(get_at(col, p).cast("string") for col in columns)
            ),
        )
        return F.size(F.array_distinct(values))

    def is_inconsistent_number(p: Column) -> Column:
        first_pos = get_at("binding", p)
        both_numbers = (get_at("view", p) == NUMBER) & _tokens_equal(
            get_at("found_view", first_pos), F.lit(NUMBER)
        )
        return both_numbers & (
            get_at("found_words", p) != get_at("found_words", first_pos)
        )

    bindings_consistent = count_distinct([NAME, UNIT], "binding") == count_distinct(
        [NAME, UNIT], "binding", "found_words"
    )
    names_distinct = count_distinct([NAME], "binding") == count_distinct(
        [NAME], "found_words"
    )
    is_full_match = F.size("covered") == F.size("view")
    is_valid = (
        bindings_consistent
        & names_distinct
        & (is_full_match | F.arrays_overlap("covered", "own"))
    )
    pairs = pairs.withColumn(
        "covered", F.when(is_valid, F.col("covered")).otherwise(F.array())
    )
    return pairs.withColumns(
        {
            "matched": F.filter("covered", lambda p: ~is_inconsistent_number(p)),
            "whole": is_full_match,
            "changed": F.exists(
                "covered", lambda p: get_at("found_words", p) != get_at("words", p)
            ),
        }
    )


def _aggregate_matches(spans: DataFrame, config: MatchConfig) -> DataFrame:
    def count_positions(selector: Callable[[Column], Column]) -> Column:
        return F.size(
            F.array_distinct(F.flatten(F.collect_set(selector(F.col("matched")))))
        )

    def meets_threshold(count_col: str, min_words: int, total_col: str) -> Column:
        return F.col(count_col) >= F.least(
            min_words * F.col("tokens_per_word"), config.min_share * F.col(total_col)
        )

    token_counts = F.size("view").alias("item_tokens"), F.size("own").alias(
        "own_tokens"
    )
    pattern_stats = spans.groupBy(
        "doc_id", "item_id", "pattern", "is_template", "tokens_per_word", *token_counts
    ).agg(
        count_positions(lambda matched: matched).alias("matched_tokens"),
        count_positions(lambda matched: F.array_intersect(matched, "own")).alias(
            "matched_own"
        ),
        count_positions(
            lambda matched: F.filter(
                matched, lambda p: ~is_slot(F.element_at("view", p))
            )
        ).alias("literal"),
        F.bool_or("whole").alias("whole"),
        F.bool_or("changed").alias("changed"),
    )
    is_partial_match = (
        meets_threshold("matched_tokens", config.min_words, "item_tokens")
        & meets_threshold("matched_own", config.min_own_words, "own_tokens")
        & (
            ~F.col("is_template")
            | (F.col("literal") >= config.min_literal_words * F.col("tokens_per_word"))
        )
    )
    return (
        pattern_stats.where(F.col("whole") | is_partial_match)
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("item_tokens").alias("item_tokens"),
            F.max("matched_tokens").alias("matched_tokens"),
            F.bool_or("changed").alias("reparameterised"),
        )
    )


def _tokens_equal(left: Column, right: Column) -> Column:
    """Return true if both tokens are non-null and equal, and false otherwise."""
    return F.coalesce(left == right, F.lit(False))
