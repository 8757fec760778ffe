"""Tests that solver iterations for driver and team effects keep their data on the executors."""

from polewright.models.effects import fit_driver_team_effects
from tests.support import executed_plans, make_dataframe


def test_solver_iterations_do_not_broadcast(spark):
    rows = [("A", "Red", 1), ("A", "Blue", 4), ("B", "Blue", 7), ("C", "Red", 2)]
    with executed_plans(spark) as plans:
        fit_driver_team_effects(
            make_dataframe(
                spark, rows, "driver string, constructor string, qual_position int"
            )
        )
    iteration_plans = [plan for plan in plans if "coupling" in plan]
    assert len(iteration_plans) > 1 and not any(
        "Broadcast" in plan for plan in iteration_plans
    )
