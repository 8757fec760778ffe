"""Tests that the practice ablation does not recompute work already done during model fitting."""

from polewright.models.parameters import TreeParameters
from polewright.plans.studies import run_practice_ablation
from polewright.queries.defaults import FINALE
from tests.support import executed_plans


def test_training_error_reuses_materialized_feature_matrix(spark, tables):
    with executed_plans(spark) as plans:
        run_practice_ablation(
            tables,
            FINALE,
            TreeParameters(n_estimators=1, max_depth=1),
            {"fp1": ("FP1",)},
        )
    (plan,) = (plan for plan in plans if "UDF" in plan and "partial_avg(abs" in plan)
    assert "Join" not in plan
