"""Season recency weights used to compute team strength."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights for seasons one to four years before the target. Earlier seasons use OLDER_WEIGHT.
RECENT_WEIGHTS = (1.0, 0.8, 0.6, 0.4)
OLDER_WEIGHT = 0.2


def recency_weight(
    season: Column,
    target_season: Column | int,
    recent: Sequence[float] = RECENT_WEIGHTS,
    older: float = OLDER_WEIGHT,
) -> Column:
    """Return the recency weight for a season before the target season."""
    years_back = F.lit(target_season).cast("long") - season
    return F.coalesce(
        F.get(F.lit(list(recent)), (years_back - 1).try_cast("int")), F.lit(older)
    )
