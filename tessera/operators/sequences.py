"""Steps from one event to the next of the same user, without one task per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_steps(events: DataFrame, user: str, seconds: str, what: str, within: int, slice_seconds: int = 6 * 3600) -> DataFrame:
    """``(user, what, next_what)`` for each event and the user's next one less than ``within`` seconds later.

    Events are the distinct rows of ``(user, seconds, what)``; a user's events are ordered by time, then by
    ``what``. Timelines are cut into slices, so that a very active user is shared by many tasks. The events of
    a slice's last ``within`` seconds also stand at the head of the next slice, where they can only lead to an
    event of that slice: every step is found once. ``within`` must not exceed ``slice_seconds``."""
    if within > slice_seconds:
        raise ValueError("a step must fit into a slice")
    t = F.col(seconds)
    own = F.floor(t / slice_seconds)
    slices = F.array_compact(F.array(own, F.when(F.floor((t + within) / slice_seconds) > own, own + 1)))
    copied = events.select(F.col(user).alias("user"), t.alias("t"), F.col(what).alias("what"), F.explode(slices).alias("slice"))
    # One shuffle serves both the distinct rows and the ordering.
    placed = copied.repartition("user", "slice").distinct()
    order = Window.partitionBy("user", "slice").orderBy("t", "what")
    following = placed.select("user", "slice", "t", "what", F.lead("t").over(order).alias("next_t"), F.lead("what").over(order).alias("next_what"))
    steps = following.where((F.col("next_t") - F.col("t") < within) & (F.floor(F.col("next_t") / slice_seconds) == F.col("slice")))
    return steps.select(F.col("user").alias(user), F.col("what").alias(what), F.col("next_what").alias(f"next_{what}"))
