"""Broadcasting small join sides only within a known size.

Two cases:

* a side bounded by construction (a ``limit``, one row per task partition, the requested series,
  the months of a calendar range) is broadcast directly with :func:`broadcast_bounded`, which
  states the bound;
* a side whose size depends on the data is materialised once with ``checkpoint()`` and counted;
  it is broadcast only when it has at most ``max_rows`` rows, otherwise the planner picks a
  shuffle join. The side is computed once either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandgrid.session import checkpoint_root, checkpointed

# Largest row count a data-dependent side may have to be broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_bounded(df: DataFrame, bound: str) -> DataFrame:
    """Broadcast a side whose row count is bounded by construction; ``bound`` says by what."""
    if not bound:
        raise ValueError("state the bound of the broadcast side")
    return F.broadcast(df)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` materialised once and marked for broadcast when it has at most ``max_rows`` rows."""
    checkpoint_root(df.sparkSession)
    materialised = df.transform(checkpointed)
    rows = materialised.count()
    return F.broadcast(materialised) if rows <= max_rows else materialised
