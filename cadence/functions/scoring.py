"""Preference score of a player action."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Preference weight of each player action, matched on exact, case-sensitive
# text; every other action (including null and the empty text) scores 0.
ACTION_WEIGHTS = {"like": 3, "play": 1, "skip": -1, "dislike": -3}


def action_score(action: Column, weights: dict[str, int] | None = None) -> Column:
    """Integer score of ``action`` under ``weights`` (default ``ACTION_WEIGHTS``)."""
    weights = ACTION_WEIGHTS if weights is None else weights
    expr = None
    for name, weight in weights.items():
        cond = action == F.lit(name)
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    if expr is None:
        return F.lit(0)
    return expr.otherwise(F.lit(0)).cast("int")
