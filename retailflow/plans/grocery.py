"""Grocery jobs: the cleaning export, its validation step and the descriptive
summaries of the order log.

The DuckDB SQL next to each job states its result over the raw tables
(registered as views under their own names) in DuckDB's dialect; the tests
compare each job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.operators import grocery as g
from retailflow.plans.common import report, tables
from retailflow.sources.sinks import job_dir, read_csv, write_csv, write_parquet

_LINES_SQL = """
lines AS (
  SELECT order_id, product_id, add_to_cart_order, reordered FROM order_lines_prior
  UNION ALL
  SELECT order_id, product_id, add_to_cart_order, reordered FROM order_lines_train
)"""

CLEAN_ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("order_dow", T.IntegerType()),
        T.StructField("order_hour_of_day", T.IntegerType()),
    ]
)


def _grocery(spark: SparkSession, tables_dir: str):
    return tables(
        spark, tables_dir, "grocery_orders", "grocery_products", "order_lines_prior", "order_lines_train"
    )


def _lines(spark: SparkSession, tables_dir: str, with_source: bool = False) -> DataFrame:
    prior, train = tables(spark, tables_dir, "order_lines_prior", "order_lines_train")
    return g.union_order_lines(prior, train, with_source)


CLEAN_GROCERY_ORDER_LINES_SQL = f"""
WITH {_LINES_SQL},
big AS (SELECT order_id FROM lines GROUP BY order_id HAVING count(*) >= 2)
SELECT l.order_id, o.user_id, p.product_name, o.order_dow, o.order_hour_of_day
FROM lines l
JOIN big b ON l.order_id = b.order_id
JOIN grocery_orders o ON l.order_id = o.order_id
JOIN grocery_products p ON l.product_id = p.product_id
"""


def clean_grocery_order_lines(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, single_file: bool = False
) -> DataFrame:
    """Cleaning export: lines of multi-line orders with user, time and product
    name, written as a UTF-8 CSV folder (headers, doubled quotes, empty nulls).
    ``single_file`` writes one file, in one task, for exports that fit a machine.

    The export is read back with its declared schema and returned.
    """
    orders, products, prior, train = _grocery(spark, tables_dir)
    clean = g.clean_order_lines(orders, products, prior, train)
    out = out_dir or job_dir(spark, "clean_grocery_order_lines")
    write_csv(clean, out, single_file=single_file)
    return read_csv(spark, out, CLEAN_ORDER_LINES_SCHEMA, multiline=True)


QUARANTINE_GROCERY_LINES_SQL = """
WITH lines AS (
  SELECT 'prior' AS source, order_id, product_id, add_to_cart_order, reordered FROM order_lines_prior
  UNION ALL
  SELECT 'train', order_id, product_id, add_to_cart_order, reordered FROM order_lines_train
),
flagged AS (
  SELECT l.*,
    list_sort(list_filter([
      CASE WHEN NOT EXISTS (SELECT 1 FROM grocery_orders o WHERE o.order_id = l.order_id) THEN 'unknown_order' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM grocery_products p WHERE p.product_id = l.product_id) THEN 'unknown_product' END,
      CASE WHEN l.add_to_cart_order IS NULL THEN 'no_cart_position' END,
      CASE WHEN l.reordered IS NULL OR l.reordered NOT IN (0, 1) THEN 'bad_reordered' END,
      CASE WHEN row_number() OVER (
        PARTITION BY l.source, l.order_id, l.product_id, l.add_to_cart_order, l.reordered) > 1
        THEN 'repeated' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM lines l
)
SELECT source, order_id, product_id, add_to_cart_order, reordered, reasons
FROM flagged WHERE len(reasons) > 0
"""


def quarantine_grocery_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validation step of the cleaning job: order lines that cannot be joined or
    are malformed, with their reasons.  Writes the quarantine table and logs
    the number of rows per reason."""
    orders, products = tables(spark, tables_dir, "grocery_orders", "grocery_products")
    bad = g.quarantine_order_lines(_lines(spark, tables_dir, with_source=True), orders, products)
    out = out_dir or job_dir(spark, "quarantine_grocery_lines")
    write_parquet(bad, f"{out}/quarantine")
    written = spark.read.parquet(f"{out}/quarantine")
    for row in g.reason_counts(written).collect():
        report("quarantine_grocery_lines", row["reason"], row["n_rows"])
    return written


LINES_PER_ORDER_SQL = f"""
WITH {_LINES_SQL}
SELECT order_id, count(*) AS num_items FROM lines GROUP BY order_id
"""


def lines_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``order_id, num_items`` over both line tables."""
    return g.lines_per_order(_lines(spark, tables_dir))


TOP_PRODUCTS_SQL = f"""
WITH {_LINES_SQL},
c AS (SELECT product_id, count(*) AS n_lines FROM lines GROUP BY product_id
      ORDER BY n_lines DESC, product_id ASC LIMIT 10)
SELECT c.product_id, c.n_lines, p.product_name FROM c JOIN grocery_products p ON c.product_id = p.product_id
"""


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most ordered products with their line counts and names."""
    (products,) = tables(spark, tables_dir, "grocery_products")
    return g.top_products(_lines(spark, tables_dir), products, k=10)


ORDERS_BY_HOUR_SQL = """
SELECT order_hour_of_day, count(*) AS n_orders FROM grocery_orders
WHERE order_hour_of_day IS NOT NULL GROUP BY order_hour_of_day
"""


def orders_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per hour of the day."""
    (orders,) = tables(spark, tables_dir, "grocery_orders")
    return g.orders_by_hour(orders)


ORDERS_BY_DOW_SQL = """
SELECT order_dow, count(*) AS n_orders FROM grocery_orders
WHERE order_dow IS NOT NULL GROUP BY order_dow
"""


def orders_by_dow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per weekday, 0 being Sunday."""
    (orders,) = tables(spark, tables_dir, "grocery_orders")
    return g.orders_by_dow(orders)


REORDER_GAP_DISTRIBUTION_SQL = """
SELECT days_since_prior_order, count(*) AS n_orders FROM grocery_orders
WHERE days_since_prior_order IS NOT NULL
GROUP BY days_since_prior_order ORDER BY days_since_prior_order LIMIT 30
"""


def reorder_gap_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per day gap, for the thirty smallest gaps."""
    (orders,) = tables(spark, tables_dir, "grocery_orders")
    return g.reorder_gap_distribution(orders, n=30)


TOP_AISLES_SQL = f"""
WITH {_LINES_SQL},
c AS (SELECT product_id, count(*) AS n FROM lines GROUP BY product_id
      ORDER BY n DESC, product_id ASC LIMIT 100)
SELECT p.aisle_id, sum(c.n)::BIGINT AS n_lines
FROM c JOIN grocery_products p ON c.product_id = p.product_id
WHERE p.aisle_id IS NOT NULL
GROUP BY p.aisle_id ORDER BY n_lines DESC, p.aisle_id ASC LIMIT 10
"""


def top_aisles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten aisles with most lines among the hundred most ordered products."""
    (products,) = tables(spark, tables_dir, "grocery_products")
    return g.top_aisles(_lines(spark, tables_dir), products, pool=100, k=10)


AISLE_TOTALS_ALL_PRODUCTS_SQL = f"""
WITH {_LINES_SQL}
SELECT p.aisle_id, a.aisle, count(*) AS n_lines
FROM lines l JOIN grocery_products p ON l.product_id = p.product_id
LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
WHERE p.aisle_id IS NOT NULL
GROUP BY p.aisle_id, a.aisle
"""


def aisle_totals_all_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts for every aisle over all products, with aisle names."""
    products, aisles = tables(spark, tables_dir, "grocery_products", "aisles")
    return g.aisle_totals(_lines(spark, tables_dir), products, aisles)


DEPARTMENT_LINE_SHARE_SQL = f"""
WITH {_LINES_SQL},
c AS (
  SELECT p.department_id, d.department, count(*) AS n_lines
  FROM lines l JOIN grocery_products p ON l.product_id = p.product_id
  LEFT JOIN departments d ON p.department_id = d.department_id
  WHERE p.department_id IS NOT NULL
  GROUP BY p.department_id, d.department
)
SELECT department_id, department, n_lines, 100.0 * n_lines / sum(n_lines) OVER () AS pct FROM c
"""


def department_line_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per department with names and share of all lines."""
    products, departments = tables(spark, tables_dir, "grocery_products", "departments")
    return g.department_line_share(_lines(spark, tables_dir), products, departments)


REORDER_RATIO_SQL = f"""
WITH {_LINES_SQL},
c AS (SELECT count(*) FILTER (WHERE reordered = 0) AS n0, count(*) FILTER (WHERE reordered = 1) AS n1 FROM lines)
SELECT 0 AS reordered, n0 AS n_lines, CASE WHEN n0 + n1 > 0 THEN 100.0 * n0 / (n0 + n1) END AS pct FROM c
UNION ALL
SELECT 1, n1, CASE WHEN n0 + n1 > 0 THEN 100.0 * n1 / (n0 + n1) END FROM c
"""


def reorder_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First purchases and reorders among order lines, with percentages."""
    return g.reorder_ratio(_lines(spark, tables_dir))


GROCERY_ORDER_BASKETS_SQL = f"""
WITH {_LINES_SQL}
SELECT order_id, list_sort(list(DISTINCT product_id)) AS items
FROM lines WHERE product_id IS NOT NULL
GROUP BY order_id HAVING count(DISTINCT product_id) >= 2
"""


def grocery_order_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders as sorted baskets of distinct products (two or more)."""
    return g.order_baskets(_lines(spark, tables_dir))


def grocery_order_summaries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summary job: top products, orders by hour and weekday, day gaps, top
    aisles and the reorder ratio on the raw tables.

    Each table is written as its own Parquet folder under the job folder; the
    returned long table holds them all as
    ``summary, key, label, n, pct`` (``key`` as text, ``label`` a name when
    the summary has one, ``pct`` only for the reorder ratio).
    """
    orders, products = tables(spark, tables_dir, "grocery_orders", "grocery_products")
    lines = _lines(spark, tables_dir)
    parts = {
        "top_products": g.top_products(lines, products).select(
            F.col("product_id").cast("string").alias("key"),
            F.col("product_name").alias("label"),
            F.col("n_lines").alias("n"),
        ),
        "orders_by_hour": g.orders_by_hour(orders).select(
            F.col("order_hour_of_day").cast("string").alias("key"), F.col("n_orders").alias("n")
        ),
        "orders_by_dow": g.orders_by_dow(orders).select(
            F.col("order_dow").cast("string").alias("key"), F.col("n_orders").alias("n")
        ),
        "reorder_gap_distribution": g.reorder_gap_distribution(orders).select(
            F.col("days_since_prior_order").cast("string").alias("key"), F.col("n_orders").alias("n")
        ),
        "top_aisles": g.top_aisles(lines, products).select(
            F.col("aisle_id").cast("string").alias("key"), F.col("n_lines").alias("n")
        ),
        "reorder_ratio": g.reorder_ratio(lines).select(
            F.col("reordered").cast("string").alias("key"), F.col("n_lines").alias("n"), "pct"
        ),
    }
    out = out_dir or job_dir(spark, "grocery_order_summaries")
    result = None
    for name, part in parts.items():
        full = part
        for col, dtype in (("label", "string"), ("pct", "double")):
            if col not in full.columns:
                full = full.withColumn(col, F.lit(None).cast(dtype))
        full = full.select(F.lit(name).alias("summary"), "key", "label", "n", "pct")
        write_parquet(full, f"{out}/{name}")
        written = spark.read.parquet(f"{out}/{name}")
        result = written if result is None else result.unionByName(written)
    return result


TABLE_ROW_COUNTS_SQL = """
SELECT 'grocery_orders' AS table_name, count(*) AS n_rows FROM grocery_orders
UNION ALL SELECT 'order_lines_prior', count(*) FROM order_lines_prior
UNION ALL SELECT 'order_lines_train', count(*) FROM order_lines_train
UNION ALL SELECT 'grocery_products', count(*) FROM grocery_products
UNION ALL SELECT 'aisles', count(*) FROM aisles
UNION ALL SELECT 'departments', count(*) FROM departments
UNION ALL SELECT 'fashion_transactions', count(*) FROM fashion_transactions
UNION ALL SELECT 'fashion_customers', count(*) FROM fashion_customers
UNION ALL SELECT 'fashion_articles', count(*) FROM fashion_articles
UNION ALL SELECT 'article_images', count(*) FROM article_images
"""

# The raw input tables of all jobs, in the order they are reported.
INPUT_TABLES = [
    "grocery_orders",
    "order_lines_prior",
    "order_lines_train",
    "grocery_products",
    "aisles",
    "departments",
    "fashion_transactions",
    "fashion_customers",
    "fashion_articles",
    "article_images",
]


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``table_name, n_rows`` for every raw input table.

    Each count reads no column data (Parquet answers from row-group
    metadata), and the ten one-row counts are unioned.
    """
    result = None
    for name in INPUT_TABLES:
        (df,) = tables(spark, tables_dir, name)
        one = df.select(F.lit(1).alias("_one")).agg(F.count(F.lit(1)).alias("n_rows"))
        one = one.select(F.lit(name).alias("table_name"), "n_rows")
        result = one if result is None else result.unionByName(one)
    return result


DEPARTMENT_REORDER_RATES_SQL = f"""
WITH {_LINES_SQL}
SELECT p.department_id, d.department, count(*) AS n_lines,
       count(*) FILTER (WHERE l.reordered = 1) AS n_reordered,
       (count(*) FILTER (WHERE l.reordered = 1))::DOUBLE / count(*) AS reorder_rate
FROM lines l JOIN grocery_products p ON l.product_id = p.product_id
LEFT JOIN departments d ON p.department_id = d.department_id
WHERE p.department_id IS NOT NULL
GROUP BY p.department_id, d.department
"""


def department_reorder_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of reordered lines per grocery department, for the reorder view
    the summary job lacks."""
    products, departments = tables(spark, tables_dir, "grocery_products", "departments")
    return g.reorder_rates_by_department(_lines(spark, tables_dir), products, departments)
