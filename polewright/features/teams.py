"""Team strength: the recency-weighted mean qualifying position (lower is stronger).

Results are aggregated once into a count and sum per team and season. All strengths, fallbacks and
backfills are derived from these totals, which can be updated incrementally as new results arrive.
``scope`` lists extra grouping columns for computing statistics per series or per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.columns import EVENT_KEYS
from polewright.functions.recency import recency_weight
from polewright.functions.values import deterministic_sum
from polewright.operators.results import filter_valid_positions
from polewright.relational.components import connected_components
from polewright.relational.joins import union_by_name, semi_join, lookup
from polewright.runtime.scratch import materialize

# Midpoint of a typical grid, used for all teams when no prior season has results.
DEFAULT_STRENGTH = 10.0


def team_totals(
    results: DataFrame, events: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Count and sum the valid positions at the given events, per team and season.

    Duplicates and rows with a null driver are included. Rows with a null team form a separate
    group, which gets no strength but contributes to the fallback.
    """
    event_totals = (
        filter_valid_positions(results)
        .groupBy(*EVENT_KEYS, F.col("team_name").alias("constructor"))
        .agg(F.count("*").alias("entries"), F.sum("position").alias("position_sum"))
    )
    return sum_team_totals(semi_join(event_totals, events, EVENT_KEYS), scope)


def sum_team_totals(totals: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sum partial totals by team and season."""
    return totals.groupBy(*scope, "constructor", "season").agg(
        F.sum("entries").alias("entries"), F.sum("position_sum").alias("position_sum")
    )


def filter_prior_seasons(df: DataFrame, target_season: Column | int) -> DataFrame:
    """Keep rows from seasons strictly before the target. Only these may contribute to team strength."""
    return df.where(F.col("season") < target_season)


def compute_season_means(
    totals: DataFrame, target_season: Column | int, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute each team's mean position per prior season, along with the season's recency weight."""
    return (
        filter_prior_seasons(totals, target_season)
        .where(F.isnotnull("constructor"))
        .select(
            *scope,
            "constructor",
            "season",
            "entries",
            (F.col("position_sum") / F.col("entries")).alias("mean_position"),
            recency_weight(F.col("season"), target_season).alias("weight"),
        )
    )


def team_strengths(
    totals: DataFrame, target_season: Column | int, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the recency-weighted mean of each team's season means. Season length does not affect the weights."""
    weight = F.col("weight")
    strength = deterministic_sum(weight * F.col("mean_position")) / deterministic_sum(
        weight
    )
    return (
        compute_season_means(totals, target_season, scope)
        .groupBy(*scope, "constructor")
        .agg(
            F.sum("entries").alias("entries"),
            F.count("*").alias("seasons"),
            strength.alias("constructor_strength"),
        )
    )


def pooled_mean_position() -> Column:
    """Aggregate totals into the unweighted mean of all positions, the fallback strength for unseen teams."""
    mean = F.sum("position_sum") / F.sum("entries")
    return F.coalesce(mean, F.lit(DEFAULT_STRENGTH)).alias("constructor_fallback")


def backfill_team_strengths(totals: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute team strengths and the fallback as of the start of each scheduled season.

    Each total is replicated once per later season, so fan-out is bounded by the number of seasons.
    ``totals`` is read twice and should be materialized.
    """
    seasons = schedule.agg(F.collect_set("season")).scalar()
    target_season = F.col("target_season")
    scope = ["target_season"]
    history = totals.withColumn("seasons", seasons)
    history = filter_prior_seasons(
        history.withColumn("target_season", F.explode("seasons")), target_season
    )
    fallbacks = history.groupBy(*scope).agg(pooled_mean_position())
    return lookup(
        team_strengths(history, target_season, scope).drop("entries"), fallbacks, scope
    )


def compute_lineage_strengths(
    totals: DataFrame, renames: DataFrame, target_season: int
) -> DataFrame:
    """Compute the pooled strength of each team name's lineage (its connected component in the rename graph).

    A lineage is identified by its lexicographically smallest name. Its strength is null if no member has results.
    """
    totals = materialize(
        filter_prior_seasons(totals, target_season).where(F.isnotnull("constructor"))
    )
    components = connected_components(renames, "old_name", "new_name").toDF(
        "constructor", "lineage"
    )
    singletons = totals.select("constructor", F.col("constructor").alias("lineage"))
    members = (
        union_by_name(components, singletons)
        .groupBy("constructor")
        .agg(F.min("lineage").alias("lineage"))
    )
    members = materialize(members)

    lineage_totals = sum_team_totals(
        lookup(totals, members, ["constructor"]).withColumn(
            "constructor", F.col("lineage")
        )
    )
    strengths = team_strengths(lineage_totals, target_season).select(
        F.col("constructor").alias("lineage"),
        F.col("constructor_strength").alias("lineage_strength"),
    )
    lineages = (
        members.groupBy("lineage")
        .agg(F.count("*").alias("names"))
        .join(strengths, "lineage", "left")
    )
    return lookup(members, lineages, ["lineage"]).withColumnRenamed(
        "constructor", "team_name"
    )
