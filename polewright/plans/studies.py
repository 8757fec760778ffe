"""Variants of the prediction job. Those that fit several models aggregate the laps only once."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polewright.columns import GAP_COLUMNS, LABEL_COLUMN, PRACTICE_SESSIONS
from polewright.errors import MissingDataError
from polewright.features.entrants import target_rows
from polewright.features.matrices import FeatureSet, HistorySummary, derive_features
from polewright.features.point_in_time import (
    PRE_QUALIFYING_FEATURES,
    build_pre_qualifying_features,
)
from polewright.models.boosted import TrainingSet, fit_trees, mae_by_tree_count, score
from polewright.models.grouped import predict_per_group, count_rows_by_split
from polewright.models.parameters import TreeParameters
from polewright.operators.intervals import with_prediction_intervals
from polewright.operators.metrics import compute_mae
from polewright.operators.sessions import (
    filter_seasons,
    is_target,
    load_history,
    load_target,
    select_history,
    select_qualifying,
)
from polewright.plans.predict import baseline_error, fit_and_score
from polewright.relational.joins import union_by_name
from polewright.runtime.scratch import materialize
from polewright.runtime.session import run_concurrently, records_to_dataframe
from polewright.settings import FeatureSettings
from polewright.sources.csv_files import write_csv
from polewright.sources.tables import TimingTables

log = logging.getLogger(__name__)

PRACTICE_VARIANTS = {
    "none": (),
    **{session_type.lower(): (session_type,) for session_type in PRACTICE_SESSIONS},
    "all": PRACTICE_SESSIONS,
}


def compute_boosting_curve(
    features: FeatureSet, parameters: TreeParameters, step: int = 10
) -> DataFrame:
    """Compute one model's training and validation MAE after every ``step`` trees.

    The target split is the validation set. ``best`` flags the lowest validation MAE, with fewer trees breaking ties.
    """
    spark = features.training_rows.sparkSession
    training, validation = run_concurrently(
        spark, materialize, [features.training, features.target]
    )
    row_counts = {
        "training_rows": training.count(),
        "validation_rows": _count_validation_rows(validation),
    }
    model = fit_trees(training, parameters)
    train_mae = mae_by_tree_count(model, training, row_counts["training_rows"])
    validation_mae = mae_by_tree_count(model, validation, row_counts["validation_rows"])

    tree_counts = [*range(step, len(train_mae), step), len(train_mae)]
    best_count = min(tree_counts, key=lambda n: validation_mae[n - 1])
    points = [
        {
            "trees": n,
            "train_mae": train_mae[n - 1],
            "validation_mae": validation_mae[n - 1],
            "best": n == best_count,
        }
        for n in tree_counts
    ]
    schema = """
        trees int, training_rows bigint, validation_rows bigint,
        train_mae double, validation_mae double, best boolean"""
    return records_to_dataframe(spark, (point | row_counts for point in points), schema)


def tune_hyperparameters(
    features: FeatureSet,
    parameters: TreeParameters,
    depths: Sequence[int],
    rates: Sequence[float],
) -> DataFrame:
    """Run a grid search over tree depth and learning rate, measuring MAE on the target split.

    ``chosen`` flags the lowest MAE; ties are broken by lower depth, then lower learning rate.
    """
    spark = features.training_rows.sparkSession
    validation = materialize(features.target)
    common_fields = {"validation_rows": _count_validation_rows(validation)}
    training = TrainingSet.of(features.training)
    common_fields["baseline_mae"] = validation.agg(
        baseline_error(training, LABEL_COLUMN)
    ).first()[0]

    def run_trial(overrides: Mapping[str, float]) -> dict:
        model = training.fit(replace(parameters, **overrides))
        return {
            **overrides,
            **common_fields,
            "mae": compute_mae(score(model, validation)),
        }

    param_grid = [
        {"max_depth": depth, "learning_rate": rate}
        for depth, rate in sorted(product(depths, rates))
    ]
    trials = run_concurrently(spark, run_trial, param_grid)
    best_trial = min(trials, key=lambda trial: trial["mae"])
    schema = """
        max_depth int, learning_rate double, validation_rows bigint,
        baseline_mae double, mae double, chosen boolean"""
    return records_to_dataframe(
        spark, (trial | {"chosen": trial is best_trial} for trial in trials), schema
    )


def run_walk_forward_backtest(
    tables: TimingTables,
    test_seasons: Sequence[int],
    parameters: TreeParameters,
    output_dir: str,
    history_length: int = 3,
    practice: tuple[str, ...] = PRACTICE_SESSIONS,
) -> DataFrame:
    """Backtest the job on whole past seasons, training each fold on the immediately preceding seasons.

    Predictions are written to ``<output_dir>/test_season=<season>`` as CSV. Seasons with an empty
    training or test split are skipped.
    """
    folds = [
        FeatureSettings(
            tuple(range(season - history_length, season)), season, practice=practice
        )
        for season in test_seasons
    ]
    history_seasons = [season for fold in folds for season in fold.history_seasons]
    history = HistorySummary.of(select_history(tables, history_seasons, practice))
    targets = materialize(
        target_rows(
            select_qualifying(tables).where(F.col("season").isin(*test_seasons))
        )
    )

    def evaluate_fold(fold: FeatureSettings) -> dict | None:
        features = history.narrowed(fold).features(
            fold.target_season, targets.where(is_target(fold))
        )
        if features.training_rows.isEmpty() or features.target_rows.isEmpty():
            log.warning(
                "Season %d is not replayed: it lacks training or test rows",
                fold.target_season,
            )
            return None
        run = fit_and_score(features, parameters)
        write_csv(run.predictions, f"{output_dir}/test_season={fold.target_season}")
        return asdict(run.scores) | {
            "test_season": fold.target_season,
            "test_rows": run.scores.target_rows,
        }

    schema = """
        test_season int, training_rows bigint, test_rows bigint,
        baseline_mae double, mae double, spearman double"""
    return records_to_dataframe(
        tables.spark,
        filter(None, run_concurrently(tables.spark, evaluate_fold, folds)),
        schema,
    )


def run_practice_ablation(
    tables: TimingTables,
    settings: FeatureSettings,
    parameters: TreeParameters,
    variants: Mapping[str, tuple[str, ...]] = PRACTICE_VARIANTS,
) -> DataFrame:
    """Refit with each variant's practice sessions enabled, holding all other settings fixed."""
    targets = materialize(target_rows(load_target(tables, settings)))
    history = HistorySummary.of(
        load_history(tables, replace(settings, practice=PRACTICE_SESSIONS))
    )

    def evaluate_variant(variant: str) -> dict:
        variant_history = history.narrowed(
            replace(settings, practice=variants[variant])
        )
        features = variant_history.features(settings.target_season, targets)
        run = fit_and_score(features, parameters)
        return asdict(run.scores) | {
            "variant": variant,
            "observed_gaps": sum(
                variant_history.rows.agg(*map(F.count, GAP_COLUMNS)).first()
            ),
            "train_mae": compute_mae(score(run.model, run.training)),
        }

    schema = """
        variant string, training_rows bigint, target_rows bigint, observed_gaps bigint,
        train_mae double, mae double, spearman double"""
    return records_to_dataframe(
        tables.spark, run_concurrently(tables.spark, evaluate_variant, variants), schema
    )


def forecast_from_form(
    tables: TimingTables, settings: FeatureSettings, parameters: TreeParameters
) -> DataFrame:
    """Predict the target from practice and past form alone, with a model fitted on the history seasons."""
    features = materialize(build_pre_qualifying_features(tables, settings.practice))
    model = fit_trees(
        filter_seasons(features, settings.history_seasons),
        parameters,
        PRE_QUALIFYING_FEATURES,
    )
    return score(model, features.where(is_target(settings)))


def predict_with_intervals(
    tables: TimingTables,
    settings: FeatureSettings,
    parameters: TreeParameters,
    coverage: float = 0.8,
) -> DataFrame:
    """Predict one round with per-driver prediction intervals, calibrated on the season's earlier rounds."""
    features = derive_features(tables, settings.whole_season())
    model, target = TrainingSet.of(features.training).fit_beside(
        parameters, features.target
    )
    season_predictions = materialize(score(model, target, target.count()))
    calibration_set = season_predictions.where(F.col("round") < settings.target_round)
    return with_prediction_intervals(
        season_predictions.where(is_target(settings)), calibration_set, coverage
    )


def predict_per_series(
    tables: TimingTables,
    settings: FeatureSettings,
    parameters: TreeParameters,
    skipped_path: str,
) -> DataFrame:
    """Run the job independently for each series, with its own statistics and model.

    Series without training or target rows are skipped and written to ``skipped_path`` as CSV.
    """
    matrix = materialize(
        derive_features(tables, settings, scope=["series_id"]).both_sides()
    )
    all_series = union_by_name(
        matrix, tables.schedule.select("series_id"), tables.loads.select("series_id")
    )
    skipped = materialize(
        count_rows_by_split(all_series, "series_id").where(
            F.least("training_rows", "target_rows") == 0
        )
    )
    write_csv(skipped, skipped_path)
    if count := skipped.count():
        log.warning(
            "Skipped %d series without training or target rows; see %s",
            count,
            skipped_path,
        )
    return predict_per_group(matrix, "series_id", parameters)


def _count_validation_rows(df: DataFrame) -> int:
    if count := df.count():
        return count
    raise MissingDataError("There are no validation rows to compare models on")
