"""Default settings for the built-in queries."""

from polewright.columns import PRACTICE_SESSIONS
from polewright.models.parameters import ABSOLUTE_ERROR
from polewright.settings import FeatureSettings, ModelSettings

# Predict the last qualifying of 2025 from the previous three seasons, with all practice sessions enabled.
FINALE = FeatureSettings(
    (2022, 2023, 2024), target_season=2025, target_round=24, practice=PRACTICE_SESSIONS
)
WHOLE_SEASON = FINALE.whole_season()

# Model selection runs a season earlier, so 2025 is held out as the test set.
VALIDATION = FeatureSettings(
    (2021, 2022, 2023), target_season=2024, practice=PRACTICE_SESSIONS
)

# Enough history to use every recency weight, with FP3 disabled.
LONG_HISTORY = FeatureSettings(
    tuple(range(2018, 2025)),
    target_season=2025,
    target_round=24,
    practice=("FP1", "FP2"),
)

# Hyperparameters of the standard model.
FULL_MODEL = ModelSettings(
    params={
        "n_estimators": 200,
        "max_depth": 4,
        "learning_rate": 0.05,
        "min_child_weight": 3,
        "subsample": 0.8,
        "colsample_bytree": 0.8,
        "reg_alpha": 0.1,
        "reg_lambda": 1.0,
        "random_state": 42,
    }
)

# Absolute error loss makes the model less sensitive to outliers.
ROBUST_MODEL = FULL_MODEL.with_params(objective=ABSOLUTE_ERROR, max_bin=64)

# Fewer trees, for jobs that fit many models or must start quickly.
QUICK_MODEL = FULL_MODEL.with_params(n_estimators=20)
