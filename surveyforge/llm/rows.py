"""Keeps the columns of a caller's table apart from those that a job works with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(rows: DataFrame, *more: Column) -> DataFrame:
    """``rows`` with all their columns in one struct ``row``, beside the working columns ``more``; ``select("row.*")`` unpacks them."""
    return rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), *more)
