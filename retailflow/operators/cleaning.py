"""Generic cleaning steps shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fill_nulls(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls column by column, e.g. ``{"days_since_prior_order": 0.0}``."""
    return df.fillna(values)


def fill_unknown(df: DataFrame, columns: list[str], value: str = "Unknown") -> DataFrame:
    """Replace nulls in text ``columns`` with ``value``; other text stays as stored."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit(value)).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is present: not null, and not NaN for floating point."""
    cond = F.col(column).isNotNull()
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        cond = cond & ~F.isnan(column)
    return df.where(cond)


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows of a result; ordered first when ``order_by`` is given, so the
    preview is repeatable.  Taken per partition before one small final sort."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
