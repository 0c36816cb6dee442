"""Attach one-row aggregates (scalars such as a count or a quantile) to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Append the columns of the one-row frame ``scalars`` to each row of ``df``.

    ``scalars`` must be a global aggregate (exactly one row), so this is a
    broadcast of one row and never multiplies rows.
    """
    return df.join(F.broadcast(scalars), how="cross")
