"""Customer dimension operators: deduplication, label encoding, age cleaning.

Deduplication picks the smallest row per customer with ``min(struct(...))``,
a partial aggregate, so the copies of one customer are never gathered in one
task.  The median age comes from a histogram of ages, which has at most one
row per distinct age, and enters the plan as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.columns import (
    AGE_BANDS,
    age_band,
    club_status_code,
    news_frequency_code,
    normalize_label,
    null_outside,
)
from retailflow.sources.sinks import checkpointed

# Copies of one customer are ordered by these columns, ascending, nulls first.
DEDUPE_ORDER = ["FN", "Active", "club_member_status", "fashion_news_frequency", "age", "postal_code"]

AGE_MIN, AGE_MAX = 15, 100


def dedupe_by_key(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """One whole input row per ``key``: the first when ordered by ``order_by``
    ascending with nulls first (strings by code point).

    Columns not in ``order_by`` break remaining ties, so the survivor is the
    same on every run.
    """
    rest = [c for c in df.columns if c != key and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest])
    return (
        df.groupBy(key)
        .agg(F.min(packed).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in order_by + rest])
        .select(*df.columns)
    )


def dedupe_customers(customers: DataFrame) -> DataFrame:
    """One raw customer record per ``customer_id``, chosen repeatably."""
    return dedupe_by_key(customers, "customer_id", DEDUPE_ORDER)


def keep_purchasers(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Customers whose id occurs in ``transactions``.

    The transaction side is reduced to its distinct ids first (a partial
    aggregate), so a very active customer costs one row in the join.
    """
    buyers = transactions.select("customer_id").distinct()
    return customers.join(buyers, "customer_id", "left_semi")


def label_codes(customers: DataFrame) -> DataFrame:
    """``field, raw_value, normalized, code, n_rows`` for both label columns."""
    out = None
    for field, coder in (
        ("club_member_status", club_status_code),
        ("fashion_news_frequency", news_frequency_code),
    ):
        part = (
            customers.groupBy(F.col(field).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(
                F.lit(field).alias("field"),
                F.col("raw_value"),
                normalize_label("raw_value").alias("normalized"),
                coder(normalize_label("raw_value")).alias("code"),
                F.col("n_rows"),
            )
        )
        out = part if out is None else out.unionByName(part)
    return out


def purchasing_customer_ages(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Deduplicated purchasing customers with out-of-range ages nulled."""
    kept = keep_purchasers(dedupe_customers(customers), transactions)
    return kept.withColumn("age", null_outside(F.col("age").cast("int"), AGE_MIN, AGE_MAX))


def lower_median(df: DataFrame, column: str) -> DataFrame:
    """One row, ``median``: the smallest value with at least half of the
    non-null values at or below it; null when there are none.

    Exact.  The values are first counted per distinct value (a partial
    aggregate), and the running total runs over that histogram, whose size is
    the number of distinct values (at most 86 for clamped ages).
    """
    hist = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    w_all = Window.partitionBy()
    w_cum = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(
        F.col(column),
        F.sum("_n").over(w_cum).alias("_cum"),
        F.sum("_n").over(w_all).alias("_total"),
    )
    return ranked.where(F.col("_cum") * 2 >= F.col("_total")).agg(F.min(column).alias("median"))


def approx_median(df: DataFrame, column: str, relative_error: float = 0.01) -> DataFrame:
    """One row, ``median_<column>, n_<column>s``: an approximate median whose
    rank is within ``relative_error * n`` of the exact one (a mergeable
    quantile sketch, built per task and merged), and the non-null count."""
    accuracy = int(round(1.0 / relative_error))
    return df.agg(
        F.percentile_approx(column, 0.5, accuracy).alias(f"median_{column}"),
        F.count(column).alias(f"n_{column}s"),
    )


def prepare_customers(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """One cleaned, encoded row per purchasing customer.

    ``customer_id, age, FN, Active, club_status_index, news_freq_index``.
    Missing flags become 0.0; labels are normalised and coded; ages outside
    15 to 100 are nulled, then nulls take the lower median of the kept ages.
    """
    # The median and the output both read the kept customers; the checkpoint
    # computes the deduplication and purchaser filter once.
    kept = checkpointed(purchasing_customer_ages(customers, transactions))
    median = lower_median(kept, "age").scalar()
    return kept.select(
        F.col("customer_id"),
        F.coalesce(F.col("age"), median).cast("int").alias("age"),
        F.coalesce(F.col("FN"), F.lit(0.0)).alias("FN"),
        F.coalesce(F.col("Active"), F.lit(0.0)).alias("Active"),
        club_status_code(normalize_label("club_member_status")).alias("club_status_index"),
        news_frequency_code(normalize_label("fashion_news_frequency")).alias("news_freq_index"),
    )


def age_cohorts(prepared: DataFrame, bands=AGE_BANDS) -> DataFrame:
    """``customer_id, age, age_band`` for prepared customers."""
    return prepared.select("customer_id", "age", age_band("age", bands).alias("age_band"))
