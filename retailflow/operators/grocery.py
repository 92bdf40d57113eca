"""Grocery order-log operators: cleaning, validation and descriptive summaries.

Every aggregate here is a ``groupBy`` with map-side partial aggregation, so a
hot product or order is combined inside each task before the shuffle.  Large
fact tables (order lines) are reduced to per-product counts before they meet
the product dimension, so the joins only ever see one row per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]


def union_order_lines(prior: DataFrame, train: DataFrame, with_source: bool = False) -> DataFrame:
    """All rows of the prior and train order-line tables (UNION ALL by name).

    ``with_source`` adds a ``source`` column (``prior`` / ``train``).
    """
    p = prior.select(*LINE_COLUMNS)
    t = train.select(*LINE_COLUMNS)
    if with_source:
        p = p.withColumn("source", F.lit("prior"))
        t = t.withColumn("source", F.lit("train"))
    return p.unionByName(t)


def count_by(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per value of ``key``; null keys are a group of their own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def lines_per_order(lines: DataFrame) -> DataFrame:
    """``order_id, num_items``: the number of lines of every order with a line."""
    return count_by(lines, "order_id", "num_items")


def keep_multi_item_orders(lines: DataFrame, min_items: int = 2) -> DataFrame:
    """Lines of orders that have at least ``min_items`` lines.

    Lines are counted before any join, so an order may later lose lines whose
    product is unknown.  The count is a partial aggregate and the filter a
    semi join, so no order's lines are ever gathered in one place.
    """
    big = lines_per_order(lines).where(F.col("num_items") >= min_items).select("order_id")
    return lines.join(big, "order_id", "left_semi")


def enrich_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the order's user and time and the product's name.

    Inner joins on ``order_id`` then ``product_id``: orphan lines drop out and
    a repeated order row repeats the line.
    """
    o = orders.select("order_id", "user_id", "order_dow", "order_hour_of_day")
    p = products.select("product_id", "product_name")
    return (
        lines.join(o, "order_id", "inner")
        .join(p, "product_id", "inner")
        .select("order_id", "user_id", "product_name", "order_dow", "order_hour_of_day")
    )


def clean_order_lines(
    orders: DataFrame, products: DataFrame, prior: DataFrame, train: DataFrame, min_items: int = 2
) -> DataFrame:
    """Order lines of multi-line orders with user, time and product name."""
    lines = union_order_lines(prior, train)
    return enrich_order_lines(keep_multi_item_orders(lines, min_items), orders, products)


def top_products(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent products, ties by lower id, then named.

    The limit comes before the name lookup, so an unknown product id in the
    top ``k`` leaves fewer than ``k`` rows.  The top-k is taken per partition
    first (``TakeOrderedAndProject``), so only ``k`` rows per task move.
    """
    top = (
        count_by(lines, "product_id", "n_lines")
        .orderBy(F.desc("n_lines"), F.asc("product_id"))
        .limit(k)
    )
    names = products.select("product_id", "product_name")
    return (
        names.join(F.broadcast(top), "product_id", "inner")
        .select("product_id", "n_lines", "product_name")
    )


def orders_by(orders: DataFrame, column: str) -> DataFrame:
    """Orders per value of ``column``; null values are left out, empty values get no row."""
    return (
        orders.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )


def orders_by_hour(orders: DataFrame) -> DataFrame:
    """``order_hour_of_day, n_orders``."""
    return orders_by(orders, "order_hour_of_day")


def orders_by_dow(orders: DataFrame) -> DataFrame:
    """``order_dow, n_orders``; 0 is Sunday, as stored."""
    return orders_by(orders, "order_dow")


def reorder_gap_distribution(orders: DataFrame, n: int | None = 30) -> DataFrame:
    """Orders per day gap for the ``n`` smallest gaps (not the most frequent).

    ``n=None`` keeps every gap.
    """
    counts = orders_by(orders, "days_since_prior_order")
    ordered = counts.orderBy("days_since_prior_order")
    return ordered.limit(n) if n is not None else ordered


def top_aisles(lines: DataFrame, products: DataFrame, pool: int | None = 100, k: int = 10) -> DataFrame:
    """Aisles ranked by the lines of only the ``pool`` most ordered products.

    ``pool=None`` counts every product.  Ties are broken by the lower id.
    """
    counts = count_by(lines, "product_id", "n_lines")
    if pool is not None:
        counts = F.broadcast(counts.orderBy(F.desc("n_lines"), F.asc("product_id")).limit(pool))
    aisles = products.select("product_id", "aisle_id").where(F.col("aisle_id").isNotNull())
    return (
        aisles.join(counts, "product_id", "inner")
        .groupBy("aisle_id")
        .agg(F.sum("n_lines").alias("n_lines"))
        .orderBy(F.desc("n_lines"), F.asc("aisle_id"))
        .limit(k)
    )


def lines_per_dimension(
    lines: DataFrame, products: DataFrame, key: str, names: DataFrame, name_col: str
) -> DataFrame:
    """Line counts per product attribute ``key`` (aisle or department), named.

    Lines are first reduced to one count per product, so the join with the
    product table sees one row per product however large the line tables are.
    Lines of unknown products or with a null attribute are left out; an
    attribute missing from ``names`` keeps a null name.
    """
    per_product = count_by(lines, "product_id", "n")
    attr = products.select("product_id", key).where(F.col(key).isNotNull())
    per_key = (
        per_product.join(attr, "product_id", "inner")
        .groupBy(key)
        .agg(F.sum("n").alias("n_lines"))
    )
    return per_key.join(names.select(key, name_col), key, "left").select(key, name_col, "n_lines")


def aisle_totals(lines: DataFrame, products: DataFrame, aisles: DataFrame) -> DataFrame:
    """``aisle_id, aisle, n_lines`` over every product."""
    return lines_per_dimension(lines, products, "aisle_id", aisles, "aisle")


def department_line_share(lines: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """``department_id, department, n_lines, pct``; ``pct`` sums to 100.

    The share is taken over the already aggregated table, which has one row
    per department, so the global window is tiny.
    """
    per_dept = lines_per_dimension(lines, products, "department_id", departments, "department")
    total = F.sum("n_lines").over(Window.partitionBy())
    return per_dept.withColumn("pct", F.lit(100.0) * F.col("n_lines") / total)


def reorder_ratio(lines: DataFrame) -> DataFrame:
    """Exactly two rows, ``reordered`` 0 and 1, with counts and percentages.

    Other values and nulls are ignored; an absent class counts 0, and the
    percentages are null when neither class occurs.
    """
    counts = lines.agg(
        F.count_if(F.col("reordered") == 0).alias("n0"),
        F.count_if(F.col("reordered") == 1).alias("n1"),
    )
    long = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("reordered"), F.col("n0").alias("n_lines")),
                F.struct(F.lit(1).alias("reordered"), F.col("n1").alias("n_lines")),
            )
        ).alias("r"),
        (F.col("n0") + F.col("n1")).alias("total"),
    )
    return long.select(
        F.col("r.reordered").cast("int").alias("reordered"),
        F.col("r.n_lines").alias("n_lines"),
        F.try_divide(F.lit(100.0) * F.col("r.n_lines"), F.col("total")).alias("pct"),
    )


def order_baskets(lines: DataFrame, min_items: int = 2) -> DataFrame:
    """``order_id, items``: distinct product ids per order, sorted, for orders
    with at least ``min_items`` distinct products.

    Repeated lines are removed by a distinct on (order, product) before the
    lists are built, which is a partial aggregate.
    """
    pairs = lines.select("order_id", "product_id").where(F.col("product_id").isNotNull()).distinct()
    return (
        pairs.groupBy("order_id")
        .agg(F.array_sort(F.collect_list("product_id")).alias("items"))
        .where(F.size("items") >= min_items)
    )


def quarantine_order_lines(lines_with_source: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines that fail a check, with ``reasons`` sorted ascending.

    Checks: ``unknown_order``, ``unknown_product``, ``no_cart_position``
    (null cart position), ``bad_reordered`` (not 0 or 1) and ``repeated``
    (an identical row of the same source appears earlier; every copy after
    the first is flagged).

    The first copy of a repeated row is found without gathering the copies:
    each row gets a unique id, the smallest id per repeated row is a partial
    aggregate, and only those few are joined back.  A group of copies of any
    size therefore never has to fit in one task.  The ids follow the order of
    the input, which must not change between two reads of it.
    """
    keys = ["source"] + LINE_COLUMNS
    with_id = lines_with_source.withColumn("_row", F.monotonically_increasing_id())
    first = with_id.groupBy(*keys).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    first = first.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_first")
    order_ids = orders.select("order_id").distinct().withColumn("_known_order", F.lit(True))
    product_ids = products.select("product_id").distinct().withColumn("_known_product", F.lit(True))
    joined = (
        with_id.join(first, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys], "left")
        .select(*keys, "_row", "_first")
        .join(order_ids, "order_id", "left")
        .join(product_ids, "product_id", "left")
    )
    checks = F.array(
        F.when(F.col("_known_order").isNull(), F.lit("unknown_order")),
        F.when(F.col("_known_product").isNull(), F.lit("unknown_product")),
        F.when(F.col("add_to_cart_order").isNull(), F.lit("no_cart_position")),
        F.when(~F.coalesce(F.col("reordered").isin(0, 1), F.lit(False)), F.lit("bad_reordered")),
        F.when(F.col("_row") != F.col("_first"), F.lit("repeated")),
    )
    reasons = F.array_sort(F.filter(checks, lambda x: x.isNotNull()))
    return (
        joined.withColumn("reasons", reasons)
        .where(F.size("reasons") > 0)
        .select("source", *LINE_COLUMNS, "reasons")
    )


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """``reason, n_rows``: quarantined rows per failed check."""
    return (
        quarantined.select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def reorder_rates_by_department(lines: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """``department_id, department, n_lines, n_reordered, reorder_rate``.

    Lines are reduced to per-product counts first, then summed per department
    of known products; ``reorder_rate`` is the share of lines with
    ``reordered = 1``.
    """
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("reordered") == 1).alias("r")
    )
    dept = products.select("product_id", "department_id").where(F.col("department_id").isNotNull())
    per_dept = (
        per_product.join(dept, "product_id", "inner")
        .groupBy("department_id")
        .agg(F.sum("n").alias("n_lines"), F.sum("r").alias("n_reordered"))
    )
    return per_dept.join(departments.select("department_id", "department"), "department_id", "left").select(
        "department_id",
        "department",
        "n_lines",
        "n_reordered",
        (F.col("n_reordered") / F.col("n_lines")).alias("reorder_rate"),
    )
