"""Separating driver skill from car strength: ridge regression with one effect per driver and team.

There are as many unknowns as drivers and teams, so they are kept in tables and never collected.
Given the team effects, each driver's effect has a closed form. Substituting it leaves a sparse
linear system over the teams, in which only drivers who changed teams link one team to another.
That system is solved by preconditioned conjugate gradients, in the form of Chronopoulos and Gear
(1989), which needs one pass over the links and one set of sums per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polewright.columns import LABEL_COLUMN
from polewright.relational.joins import union_by_name, lookup
from polewright.runtime.scratch import IterationCheckpointer, materialize

MAX_ITERATIONS = 1000


def fit_driver_team_effects(
    rows: DataFrame, penalty: float = 5.0, tolerance: float = 1e-8
) -> DataFrame:
    """Per ``kind`` and ``name``: its ``entries`` and the mean position plus its effect.

    The effects minimise the squared errors of ``position = mean + driver effect + team effect``
    plus ``penalty`` times their own squares. Each is within ``tolerance`` of the exact minimum.
    """
    pairs = materialize(
        rows.groupBy("driver", "constructor").agg(
            F.count("*").alias("n"), F.sum(LABEL_COLUMN).alias("label_sum")
        )
    )
    mean = pairs.agg(F.sum("label_sum") / F.sum("n")).first()[0] or 0.0
    pairs = pairs.withColumn("excess", F.col("label_sum") - F.col("n") * mean)
    drivers = pairs.groupBy("driver").agg(
        F.count("*").alias("teams"),
        (F.sum("n") + penalty).alias("driver_weight"),
        F.sum("excess").alias("driver_excess"),
    )
    pairs = materialize(lookup(pairs, drivers, ["driver"]))

    teams = _solve_team_effects(pairs, penalty, tolerance)
    unexplained = F.sum(F.col("excess") - F.col("n") * F.col("effect"))
    drivers = (
        lookup(pairs, teams.drop("entries"), ["constructor"])
        .groupBy("driver")
        .agg(
            F.sum("n").alias("entries"),
            (unexplained / (F.sum("n") + penalty)).alias("effect"),
        )
    )

    def named(effects: DataFrame, kind: str) -> DataFrame:
        adjusted = (F.col("effect") + mean).alias("adjusted_position")
        return effects.select(
            F.lit(kind).alias("kind"), F.col(kind).alias("name"), "entries", adjusted
        )

    return union_by_name(named(drivers, "driver"), named(teams, "constructor"))


def _solve_team_effects(
    pairs: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve the teams' system. Each vector of the method is a column of one table with a row per team.

    ``effect`` is the solution so far, ``residual`` what it leaves unsolved, and ``trial`` the residual
    over the matrix's ``diagonal``. Each step moves along ``direction``. An image is the matrix times a vector.
    """
    n, residual = F.col("n"), F.col("residual")
    share = n / F.col("driver_weight")
    teams = pairs.groupBy("constructor").agg(
        F.sum(n).alias("entries"),
        (penalty + F.sum(n * (1 - share))).alias("diagonal"),
        (penalty * (1 + F.sum(share))).alias("row_sum"),
        F.sum(F.col("excess") - share * F.col("driver_excess")).alias("residual"),
        *(
            F.lit(0.0).alias(vector)
            for vector in ("effect", "direction", "direction_image")
        ),
    )
    links = pairs.where(F.col("teams") > 1).select(
        "driver", "constructor", "n", share.alias("share")
    )

    progress = length = None
    steps = IterationCheckpointer(pairs.sparkSession)
    for _ in range(MAX_ITERATIONS):
        teams = steps.next(
            _with_matrix_vector_product(
                teams.withColumn("trial", residual / F.col("diagonal")), links
            )
        )
        last_progress = progress
        # The matrix is diagonally dominant, so a residual over its row's sum bounds the error.
        progress, curvature, error = teams.agg(
            F.sum(residual * F.col("trial")),
            F.sum(F.col("image") * F.col("trial")),
            F.max(F.abs(residual) / F.col("row_sum")),
        ).first()
        if error is None or error <= tolerance:
            return teams.select("constructor", "entries", "effect")

        carry = progress / last_progress if last_progress else 0.0
        length = progress / (curvature - (carry * progress / length if carry else 0.0))
        direction = F.col("trial") + carry * F.col("direction")
        direction_image = F.col("image") + carry * F.col("direction_image")
        teams = teams.select(
            "constructor",
            "entries",
            "diagonal",
            "row_sum",
            (residual - length * direction_image).alias("residual"),
            (F.col("effect") + length * direction).alias("effect"),
            direction.alias("direction"),
            direction_image.alias("direction_image"),
        )
    raise ArithmeticError(f"The effects did not converge in {MAX_ITERATIONS} steps")


def _with_matrix_vector_product(teams: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``image``: the system's matrix times the vector ``trial``.

    These joins run in every step, so none may broadcast: that would gather their tables in one place again and again.
    """
    n = F.col("n")
    share = F.col("share")
    trial = F.col("trial")
    links = lookup(
        links, teams.select("constructor", "trial").hint("merge"), ["constructor"]
    )
    drivers = links.groupBy("driver").agg(F.sum(share * trial).alias("all_teams"))
    coupling = (
        lookup(links, drivers.hint("merge"), ["driver"])
        .groupBy("constructor")
        .agg(F.sum(n * (F.col("all_teams") - share * trial)).alias("coupling"))
    )
    image = F.col("diagonal") * trial - F.zeroifnull("coupling")
    return (
        teams.join(coupling.hint("merge"), "constructor", "left")
        .withColumn("image", image)
        .drop("coupling")
    )
