"""Fashion transaction operators: normalisation, baskets, validation and sales views.

Transactions are the largest table and activity is skewed (one bestseller
holds about a tenth of all rows, one customer may hold far more).  Every
aggregate below is a ``groupBy`` with partial aggregation before the shuffle,
and distinct counts use Spark's two-level distinct aggregation, so a hot key
is combined inside each task instead of gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.columns import pad_article_id, parse_day, week_start
from retailflow.operators.indexing import group_by_short


def normalize_transactions(raw: DataFrame) -> DataFrame:
    """``t_dat_date, customer_id, article_id, price``, one row per input row.

    ``t_dat`` is read strictly as ``yyyy-MM-dd`` (anything else gives null)
    and article ids are padded to ten characters.  Nothing is filtered.
    """
    return raw.select(
        parse_day("t_dat").alias("t_dat_date"),
        F.col("customer_id"),
        pad_article_id("article_id").alias("article_id"),
        F.col("price"),
    )


def dated_sales(raw: DataFrame) -> DataFrame:
    """Rows with a valid day as ``day, customer_id, article_id, price``."""
    return (
        raw.select(
            parse_day("t_dat").alias("day"),
            F.col("customer_id"),
            pad_article_id("article_id").alias("article_id"),
            F.col("price"),
        )
        .where(F.col("day").isNotNull())
    )


def build_baskets(
    clean: DataFrame,
    keys=("customer_id", "t_dat_date"),
    item: str = "article_id",
    min_items: int = 2,
) -> DataFrame:
    """One sorted ``items`` array per group of ``keys``, repeats kept.

    Groups with fewer than ``min_items`` rows are dropped, so ``[a, a]`` is a
    basket.  Rows with a null day form one group per customer.
    """
    baskets = group_by_short(clean, keys, F.array_sort(F.collect_list(item)).alias("items"))
    return baskets.where(F.size("items") >= min_items)


def sold_article_ids(clean: DataFrame) -> DataFrame:
    """Distinct normalised article ids of every transaction row."""
    return clean.select("article_id").where(F.col("article_id").isNotNull()).distinct()


def validate_transactions(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows failing a check, with sorted distinct ``reasons``.

    Checks: ``bad_date`` (null or not a valid ``yyyy-MM-dd`` day),
    ``bad_article`` (not one to ten ASCII digits), ``bad_price`` (null, NaN or
    not above 0) and ``unknown_customer`` (id absent from the customer table).
    """
    return check_transactions(raw, customers).where(F.size("reasons") > 0)


def check_transactions(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Every row with its ``reasons`` (empty when it passes every check).

    The customer side is reduced to distinct ids before the join; adaptive
    execution broadcasts it when small and splits a hot customer otherwise.
    """
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    cols = raw.columns
    price = F.col("price")
    checks = F.array(
        F.when(parse_day("t_dat").isNull(), F.lit("bad_date")),
        F.when(~F.coalesce(F.col("article_id").rlike(r"^[0-9]{1,10}\z"), F.lit(False)), F.lit("bad_article")),
        F.when(price.isNull() | F.isnan(price) | (price <= 0), F.lit("bad_price")),
        F.when(F.col("_known").isNull(), F.lit("unknown_customer")),
    )
    return (
        raw.join(known, "customer_id", "left")
        .withColumn("reasons", F.array_sort(F.array_distinct(F.filter(checks, lambda x: x.isNotNull()))))
        .select(*cols, "reasons")
    )


def reason_counts(checked: DataFrame) -> DataFrame:
    """``reason, n_rows`` over a quarantine table."""
    return (
        checked.select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def _sales_aggs():
    return [
        F.count(F.lit(1)).alias("units"),
        F.count_distinct("customer_id").alias("buyers"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
    ]


def daily_sales_totals(raw: DataFrame) -> DataFrame:
    """``day, units, buyers, revenue`` per valid day; late rows count on their own day."""
    return dated_sales(raw).groupBy("day").agg(*_sales_aggs())


def article_sales_summary(raw: DataFrame) -> DataFrame:
    """``article_id, units, buyers, revenue, first_day, last_day`` per padded id."""
    return (
        dated_sales(raw)
        .groupBy("article_id")
        .agg(*_sales_aggs(), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )


def basket_size_distribution(raw: DataFrame) -> DataFrame:
    """``basket_size, n_baskets``: customer-day baskets by number of rows."""
    sizes = dated_sales(raw).groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("basket_size"))
    return sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("n_baskets"))


def weekly_top_articles(raw: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` best-selling articles per Monday-based week.

    Ranked by units descending, ties by article id.  The rank filter is a
    window group limit, so each task keeps only its ``k`` best rows per week
    before the window shuffle.
    """
    weekly = (
        dated_sales(raw)
        .withColumn("week_start", week_start("day"))
        .groupBy("week_start", "article_id")
        .agg(F.count(F.lit(1)).alias("units"), F.count_distinct("customer_id").alias("buyers"))
    )
    w = Window.partitionBy("week_start").orderBy(F.desc("units"), F.asc("article_id"))
    return (
        weekly.withColumn("week_rank", F.row_number().over(w))
        .where(F.col("week_rank") <= k)
        .select("week_start", "week_rank", "article_id", "units", "buyers")
    )


def article_id_issues(raw: DataFrame, source: str) -> DataFrame:
    """Raw article ids that are not exactly ten ASCII digits, per ``source``.

    ``issue`` is ``non_digit``, ``long`` or ``short``; ``padded_article_id``
    is what padding turns the raw value into.
    """
    raw_id = F.col("article_id")
    odd = raw.select("article_id").where(~F.coalesce(raw_id.rlike(r"^[0-9]{10}\z"), F.lit(False)))
    return (
        odd.groupBy("article_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            F.lit(source).alias("source"),
            raw_id.alias("raw_article_id"),
            pad_article_id(raw_id).alias("padded_article_id"),
            F.when(raw_id.rlike(r"[^0-9]"), F.lit("non_digit"))
            .when(F.length(raw_id) > 10, F.lit("long"))
            .otherwise(F.lit("short"))
            .alias("issue"),
            F.col("n_rows"),
        )
    )


def first_attribute_per_article(articles: DataFrame, column: str, default: str = "Unknown") -> DataFrame:
    """``article_id, <column>``: the smallest non-null value among the article
    records sharing a padded id (``default`` when all are null).

    Article records are not deduplicated and one article may be stored under
    two spellings; this gives exactly one value per padded id.
    """
    return (
        articles.select(pad_article_id("article_id").alias("article_id"), F.col(column))
        .groupBy("article_id")
        .agg(F.coalesce(F.min(column), F.lit(default)).alias(column))
    )


def sales_by_attribute(
    raw: DataFrame,
    articles: DataFrame,
    column: str,
    period: str,
    period_name: str,
) -> DataFrame:
    """Units and revenue per ``period`` (``month`` or ``week``) and article attribute.

    Transactions of unknown articles fall under ``Unknown``.  The article
    attribute table has one row per article, so it is small next to the
    transactions and the optimiser may broadcast it.
    """
    attr = first_attribute_per_article(articles, column)
    sales = dated_sales(raw)
    if period == "month":
        bucket = F.trunc("day", "month")
    elif period == "week":
        bucket = week_start("day")
    else:
        raise ValueError(f"unknown period {period!r}")
    return (
        sales.join(attr, "article_id", "left")
        .select(
            bucket.alias(period_name),
            F.coalesce(F.col(column), F.lit("Unknown")).alias(column),
            F.col("price"),
        )
        .groupBy(period_name, column)
        .agg(F.count(F.lit(1)).alias("units"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"))
    )


def purchase_intervals(raw: DataFrame) -> DataFrame:
    """``customer_id, n_days, mean_gap_days, max_gap_days`` per customer with a
    valid day: distinct purchase days and the gaps between consecutive ones
    (null for a single day).

    The window runs over distinct (customer, day) pairs, so a customer has at
    most one row per calendar day however many units they buy.
    """
    days = dated_sales(raw).select("customer_id", "day").distinct()
    order = Window.partitionBy("customer_id").orderBy("day")
    gaps = days.withColumn("_gap", F.datediff("day", F.lag("day").over(order)))
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("_gap").alias("mean_gap_days"),
        F.max("_gap").alias("max_gap_days"),
    )


def channel_sales_mix(raw: DataFrame) -> DataFrame:
    """``month, sales_channel_id, units, revenue`` over rows with a valid day."""
    sales = raw.select(
        F.trunc(parse_day("t_dat"), "month").alias("month"), "sales_channel_id", "price"
    ).where(F.col("month").isNotNull())
    return sales.groupBy("month", "sales_channel_id").agg(
        F.count(F.lit(1)).alias("units"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue")
    )


def cohort_retention(raw: DataFrame) -> DataFrame:
    """``cohort_month, months_since, n_customers, n_active, retention``.

    A customer's cohort is the month of their first purchase.  Every cohort has
    a row for each month up to the latest of the whole table, also for months in
    which none of them buys.
    """
    active = dated_sales(raw).select("customer_id", F.trunc("day", "month").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    months = F.months_between("month", "cohort_month").cast("int")
    counts = (
        active.join(first, "customer_id")
        .groupBy("cohort_month", months.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    # A row for each cohort and month of business at most from here on.
    last = F.max(F.add_months("cohort_month", F.col("months_since"))).over(Window.partitionBy())
    span = F.months_between("_last", "cohort_month").cast("int")
    grid = (
        counts.withColumn("_last", last)
        .where("months_since = 0")
        .select("cohort_month", F.col("n_active").alias("n_customers"), F.explode(F.sequence(F.lit(0), span)).alias("months_since"))
    )
    active_n = F.coalesce("n_active", F.lit(0))
    return grid.join(counts, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "n_customers", active_n.alias("n_active"), (active_n / F.col("n_customers")).alias("retention")
    )


def article_markdowns(raw: DataFrame) -> DataFrame:
    """``article_id, regular_price, units, markdown_units, discount_value,
    deepest_discount``: what each article sold below its regular price.

    The regular price is the one charged on most distinct days, the higher one
    on a tie.  Rows without a valid day or a finite price above 0 don't count.
    After the first aggregate only one row per article and price is left, so a
    bestseller is as cheap as any other article.
    """
    # NaN counts as larger than infinity in comparisons.
    priced = dated_sales(raw).where((F.col("price") > 0) & (F.col("price") < float("inf")) & F.col("article_id").isNotNull())
    prices = priced.groupBy("article_id", "price").agg(
        F.count(F.lit(1)).alias("units"), F.count_distinct("day").alias("n_days")
    )
    regular = prices.groupBy("article_id").agg(F.max(F.struct("n_days", "price"))["price"].alias("regular_price"))
    below = F.col("price") < F.col("regular_price")
    return (
        prices.join(regular, "article_id")
        .groupBy("article_id", "regular_price")
        .agg(
            F.sum("units").alias("units"),
            F.sum(F.when(below, F.col("units")).otherwise(0)).alias("markdown_units"),
            F.sum(F.when(below, F.col("units") * (F.col("regular_price") - F.col("price"))).otherwise(0.0)).alias("discount_value"),
            F.max(F.when(below, 1 - F.col("price") / F.col("regular_price")).otherwise(0.0)).alias("deepest_discount"),
        )
    )
