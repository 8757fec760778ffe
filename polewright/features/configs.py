"""Batch processing of submitted configs using joins against the config table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polewright.columns import GAP_COLUMNS, PRACTICE_SESSIONS, WEEKEND_KEYS
from polewright.features.entrants import target_rows
from polewright.features.matrices import HistorySummary
from polewright.features.statistics import FeatureStatistics, compute_driver_totals
from polewright.operators.sessions import (
    error_reason,
    get_event_status,
    find_failed_sessions,
    is_session,
    get_distinct_series,
    filter_qualifying,
    select_history,
    select_qualifying,
    find_skipped_history,
)
from polewright.relational.joins import union_by_name, semi_join, lookup
from polewright.relational.ranking import standing, with_ranks
from polewright.runtime.scratch import materialize
from polewright.settings import (
    BOOSTED_TREES,
    METRICS,
    FeatureSettings,
    get_practice_flag_name,
)
from polewright.sources.tables import TimingTables

STATUS_OK = "ok"


def _explode_history_seasons(configs: DataFrame, *columns: str) -> DataFrame:
    """Return one row per config and distinct history season."""
    seasons = F.array_distinct(F.array_compact("history_seasons"))
    return configs.select("config_id", F.explode(seasons).alias("season"), *columns)


def _with_target_weekend(configs: DataFrame) -> DataFrame:
    return configs.withColumns(
        {"season": F.col("target_season"), "round": F.col("target_round")}
    )


def check_configs(configs: DataFrame, tables: TimingTables) -> DataFrame:
    """Validate each config against the stored sessions and report the first failed check, if any."""
    weekend_counts = (
        get_event_status(tables.schedule, tables.loads)
        .where("q_loaded")
        .groupBy(*WEEKEND_KEYS)
        .agg(F.count("*").alias("loaded"), F.count_if("scheduled").alias("usable"))
    )
    history_counts = (
        weekend_counts.join(_explode_history_seasons(configs), "season")
        .groupBy("config_id")
        .agg(F.sum("usable").alias("history_events"))
    )
    config_counts = _with_target_weekend(configs).join(
        weekend_counts, list(WEEKEND_KEYS), "left"
    )
    config_counts = config_counts.join(history_counts, "config_id", "left")

    target_sessions = F.zeroifnull("loaded")
    history_events = F.zeroifnull("history_events")
    status = (
        F.when(target_sessions == 0, "no_target")
        .when(history_events == 0, "no_history")
        .when(F.col("model_type") == BOOSTED_TREES, STATUS_OK)
        .otherwise("unknown_model")
    )
    trains_on_target = (F.col("usable") > 0) & F.array_contains(
        "history_seasons", F.col("target_season")
    )
    metrics = [
        F.when(F.array_contains("metrics", metric), metric) for metric in METRICS
    ]
    return config_counts.select(
        "config_id",
        target_sessions.alias("target_sessions"),
        history_events.alias("history_events"),
        status.alias("status"),
        F.coalesce(trains_on_target, F.lit(False)).alias("trains_on_target"),
        F.concat_ws(",", *metrics).alias("metrics_used"),
    )


def diagnose_configs(configs: DataFrame, tables: TimingTables) -> DataFrame:
    """Count skipped ``items`` and ``attempts`` by config, item type and first line of the latest error.

    ``reason_rank`` ranks each config's rows by descending item count. Items are aggregated once for all configs,
    so the table joined to the configs is bounded by the calendar size and the number of distinct reasons.
    """
    (seasons,) = _explode_history_seasons(configs).agg(F.collect_set("season")).first()
    skipped = find_skipped_history(
        tables,
        FeatureSettings(tuple(seasons), target_season=0, practice=PRACTICE_SESSIONS),
    )
    skip_counts = _count_by_error_reason(skipped, "skipped", "season", "session_type")
    flags = {
        session_type: get_practice_flag_name(session_type)
        for session_type in PRACTICE_SESSIONS
    }
    is_enabled = F.greatest(
        *(
            is_session(session_type) & F.col(flag)
            for session_type, flag in flags.items()
        )
    )
    history = skip_counts.join(
        _explode_history_seasons(configs, *flags.values()), "season"
    )
    history = history.where((F.col("skipped") != "practice") | is_enabled)

    reasons = union_by_name(
        history, _summarize_missing_targets(configs, tables)
    ).groupBy("config_id", "skipped", "reason")
    reasons = reasons.agg(
        F.sum("items").alias("items"), F.sum("attempts").alias("attempts")
    ).where(F.col("items") > 0)
    ranked = with_ranks(
        reasons.withColumn("rarity", -F.col("items")),
        ["config_id"],
        {"order": ["rarity"]},
    )
    return lookup(
        ranked,
        check_configs(configs, tables).select("config_id", "status"),
        ["config_id"],
    ).select(
        "config_id",
        "status",
        "skipped",
        "reason",
        "items",
        "attempts",
        standing("order").alias("reason_rank"),
    )


def _count_by_error_reason(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys, error_reason()).agg(
        F.count("*").alias("items"), F.sum("attempts").alias("attempts")
    )


def _summarize_missing_targets(configs: DataFrame, tables: TimingTables) -> DataFrame:
    """Count failed target sessions by reason, plus unattempted ones (total series minus attempted series)."""
    targets = _with_target_weekend(configs).select("config_id", *WEEKEND_KEYS)
    loads = filter_qualifying(tables.loads)
    failed = targets.join(
        _count_by_error_reason(find_failed_sessions(loads), *WEEKEND_KEYS),
        list(WEEKEND_KEYS),
    )
    attempted = loads.groupBy(*WEEKEND_KEYS).agg(
        F.count_distinct("series_id").alias("tried")
    )
    series_count = get_distinct_series(tables).agg(F.count("*")).scalar()
    unattempted = targets.join(attempted, list(WEEKEND_KEYS), "left").select(
        "config_id",
        (series_count - F.zeroifnull("tried")).alias("items"),
        F.lit(0).alias("attempts"),
    )
    return union_by_name(failed, unattempted).withColumn("skipped", F.lit("target"))


def build_shared_inputs(
    configs: DataFrame, tables: TimingTables
) -> tuple[HistorySummary, DataFrame]:
    """Build one history summary and one set of target rows covering all configs.

    Laps are scanned only for these two outputs, regardless of the number of configs. The sets
    collected to filter the scans are bounded by the calendar size.
    """
    exploded_configs = configs.withColumn(
        "history_season", F.explode_outer("history_seasons")
    )
    history_seasons, seasons, rounds = exploded_configs.agg(
        *map(F.collect_set, ("history_season", "target_season", "target_round"))
    ).first()
    targets = select_qualifying(tables).where(
        F.col("season").isin(seasons) & F.col("round").isin(rounds)
    )
    return HistorySummary.of(
        select_history(tables, history_seasons, PRACTICE_SESSIONS)
    ), target_rows(targets)


def build_config_target_matrices(configs: DataFrame, tables: TimingTables) -> DataFrame:
    """Build the target matrix for each config that has training rows, using per-config statistics.

    Totals are pre-aggregated by season, then summed over each config's history seasons.
    """
    summary, targets = build_shared_inputs(configs, tables)
    flags = [get_practice_flag_name(session_type) for session_type in PRACTICE_SESSIONS]

    season_totals = compute_driver_totals(summary.rows, ["season"])
    measures = season_totals.drop("season", "driver").columns
    masked_gaps = {
        f"{gap}_millis": F.when(F.col(flag), F.col(f"{gap}_millis"))
        for gap, flag in zip(GAP_COLUMNS, flags)
    }
    by_driver = materialize(
        season_totals.join(_explode_history_seasons(configs, *flags), "season")
        .withColumns(masked_gaps)
        .groupBy("config_id", "driver")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )
    by_team = summary.team_totals.join(
        _explode_history_seasons(configs, "target_season"), "season"
    )
    statistics = FeatureStatistics.fit(
        by_driver, by_team, F.col("target_season"), ["config_id"]
    )

    trainable_configs = semi_join(
        configs, by_driver.select("config_id").distinct(), ["config_id"]
    )
    target_weekends = _with_target_weekend(trainable_configs).select(
        "config_id", *WEEKEND_KEYS
    )
    return statistics.target_matrix(targets.join(target_weekends, list(WEEKEND_KEYS)))
