"""Fashion jobs: transaction, customer and article preparation, validation
and sales views.

The transaction job writes three outputs - the clean table, the customer-day
basket table and the sold-article id list - which the customer, article and
mining jobs read back instead of recomputing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.functions.columns import age_band
from retailflow.operators import articles as a
from retailflow.operators import customers as c
from retailflow.operators import transactions as t
from retailflow.plans.common import report, tables
from retailflow.sources.sinks import job_dir, read_csv, write_csv, write_parquet, write_parts
from retailflow.sources.tables import require_path

SOLD_ARTICLES_SCHEMA = T.StructType([T.StructField("article_id", T.StringType())])

# DuckDB forms of the column functions used by the result SQL below.
_DAY = (
    "CASE WHEN regexp_full_match(t_dat, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(t_dat AS DATE) END"
)
_PAD = "lpad(article_id, 10, '0')"
_SALES_SQL = f"""
sales AS (
  SELECT {_DAY} AS day, customer_id, {_PAD} AS article_id, price
  FROM fashion_transactions WHERE {_DAY} IS NOT NULL
)"""
_CLEAN_SQL = f"""
clean AS (
  SELECT {_DAY} AS t_dat_date, customer_id, {_PAD} AS article_id, price FROM fashion_transactions
)"""


def _raw_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    (raw,) = tables(spark, tables_dir, "fashion_transactions")
    return raw


def write_transaction_outputs(spark: SparkSession, raw: DataFrame, out: str) -> dict[str, str]:
    """Write the clean transactions, then build the basket table and the
    sold-article list from the written clean table (header CSV folder).

    Returns the three output paths and logs the clean row count.
    """
    paths = {"clean": f"{out}/transactions", "baskets": f"{out}/baskets", "sold": f"{out}/sold_articles"}
    write_parquet(t.normalize_transactions(raw), paths["clean"])
    clean = spark.read.parquet(paths["clean"])
    write_parquet(t.build_baskets(clean), paths["baskets"])
    write_csv(t.sold_article_ids(clean), paths["sold"])
    report("prepare_fashion_transactions", "rows", clean.count())
    return paths


PREPARE_FASHION_TRANSACTIONS_SQL = f"""
WITH {_CLEAN_SQL}
SELECT t_dat_date, customer_id, article_id, price FROM clean
"""


def prepare_fashion_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Transaction job: typed, normalised transactions, one per input row, plus
    the basket table and sold-article list written beside them."""
    out = out_dir or job_dir(spark, "prepare_fashion_transactions")
    paths = write_transaction_outputs(spark, _raw_transactions(spark, tables_dir), out)
    return spark.read.parquet(paths["clean"])


CUSTOMER_DAY_BASKETS_SQL = f"""
WITH {_CLEAN_SQL}
SELECT customer_id, t_dat_date, list_sort(list(article_id)) AS items
FROM clean GROUP BY customer_id, t_dat_date HAVING count(*) >= 2
"""


def customer_day_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles one customer bought on one day, for groups of two or more rows."""
    return t.build_baskets(t.normalize_transactions(_raw_transactions(spark, tables_dir)))


SOLD_ARTICLE_IDS_SQL = f"SELECT DISTINCT {_PAD} AS article_id FROM fashion_transactions"


def sold_article_ids(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct normalised article ids of all transactions, written as a header
    CSV folder and read back."""
    out = out_dir or job_dir(spark, "sold_article_ids")
    clean = t.normalize_transactions(_raw_transactions(spark, tables_dir))
    write_csv(t.sold_article_ids(clean), out)
    return read_csv(spark, out, SOLD_ARTICLES_SCHEMA, multiline=True)


VALIDATE_FASHION_TRANSACTIONS_SQL = f"""
WITH checked AS (
  SELECT x.*, list_sort(list_distinct(list_filter([
    CASE WHEN ({_DAY}) IS NULL THEN 'bad_date' END,
    CASE WHEN NOT coalesce(regexp_full_match(article_id, '[0-9]{{1,10}}'), false) THEN 'bad_article' END,
    CASE WHEN price IS NULL OR isnan(price) OR price <= 0 THEN 'bad_price' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM fashion_customers c WHERE c.customer_id = x.customer_id)
      THEN 'unknown_customer' END
  ], lambda r: r IS NOT NULL))) AS reasons
  FROM fashion_transactions x
)
SELECT t_dat, customer_id, article_id, price, sales_channel_id, reasons FROM checked WHERE len(reasons) > 0
"""


def validate_fashion_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of transaction rows failing basic checks, with reasons.

    Writes the quarantine table and the passing rows as separate tables
    (``checked/outcome=quarantine`` and ``checked/outcome=passing``, from one
    pass over the input) and logs the number of rows per reason.
    """
    raw, customers = tables(spark, tables_dir, "fashion_transactions", "fashion_customers")
    out = out_dir or job_dir(spark, "validate_fashion_transactions")
    checked = t.check_transactions(raw, customers).withColumn(
        "outcome", F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("passing"))
    )
    # One pass writes both tables, as the two partitions of the checked table.
    write_parts(checked, f"{out}/checked", "outcome", ["quarantine", "passing"])
    quarantined = spark.read.parquet(f"{out}/checked/outcome=quarantine")
    for row in t.reason_counts(quarantined).collect():
        report("validate_fashion_transactions", row["reason"], row["n_rows"])
    return quarantined


DAILY_SALES_TOTALS_SQL = f"""
WITH {_SALES_SQL}
SELECT day, count(*) AS units, count(DISTINCT customer_id) AS buyers, coalesce(sum(price), 0.0) AS revenue
FROM sales GROUP BY day
"""


def daily_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, buyers and revenue per purchase day."""
    return t.daily_sales_totals(_raw_transactions(spark, tables_dir))


ARTICLE_SALES_SUMMARY_SQL = f"""
WITH {_SALES_SQL}
SELECT article_id, count(*) AS units, count(DISTINCT customer_id) AS buyers,
       coalesce(sum(price), 0.0) AS revenue, min(day) AS first_day, max(day) AS last_day
FROM sales GROUP BY article_id
"""


def article_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sold article: units, buyers, revenue, first and last sale day."""
    return t.article_sales_summary(_raw_transactions(spark, tables_dir))


BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {_SALES_SQL},
b AS (SELECT customer_id, day, count(*) AS basket_size FROM sales GROUP BY customer_id, day)
SELECT basket_size, count(*) AS n_baskets FROM b GROUP BY basket_size
"""


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-day baskets per number of units."""
    return t.basket_size_distribution(_raw_transactions(spark, tables_dir))


WEEKLY_TOP_ARTICLES_SQL = f"""
WITH {_SALES_SQL},
w AS (SELECT date_trunc('week', day)::DATE AS week_start, article_id, count(*) AS units,
             count(DISTINCT customer_id) AS buyers FROM sales GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY units DESC, article_id ASC) AS week_rank FROM w)
SELECT week_start, week_rank::INTEGER AS week_rank, article_id, units, buyers FROM r WHERE week_rank <= 12
"""


def weekly_top_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve best-selling articles of each Monday-based week."""
    return t.weekly_top_articles(_raw_transactions(spark, tables_dir), k=12)


ARTICLE_ID_PADDING_CONFLICTS_SQL = f"""
WITH ids AS (
  SELECT 'transactions' AS source, article_id FROM fashion_transactions
  UNION ALL SELECT 'articles', article_id FROM fashion_articles
)
SELECT source, article_id AS raw_article_id, {_PAD} AS padded_article_id,
  CASE WHEN regexp_matches(article_id, '[^0-9]') THEN 'non_digit'
       WHEN length(article_id) > 10 THEN 'long' ELSE 'short' END AS issue,
  count(*) AS n_rows
FROM ids WHERE NOT coalesce(regexp_full_match(article_id, '[0-9]{{10}}'), false)
GROUP BY source, article_id
"""


def article_id_padding_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw article ids of transactions and articles that are not ten plain
    digits, with what padding makes of them."""
    raw, articles = tables(spark, tables_dir, "fashion_transactions", "fashion_articles")
    return t.article_id_issues(raw, "transactions").unionByName(t.article_id_issues(articles, "articles"))


_DEDUPED_SQL = """
deduped AS (
  SELECT customer_id, FN, Active, club_member_status, fashion_news_frequency, age, postal_code FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
      FN ASC NULLS FIRST, Active ASC NULLS FIRST, club_member_status ASC NULLS FIRST,
      fashion_news_frequency ASC NULLS FIRST, age ASC NULLS FIRST, postal_code ASC NULLS FIRST) AS rn
    FROM fashion_customers) WHERE rn = 1
)"""

DEDUPE_CUSTOMERS_SQL = f"WITH {_DEDUPED_SQL} SELECT * FROM deduped"


def dedupe_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw customer record per id, with a repeatable choice among copies."""
    (customers,) = tables(spark, tables_dir, "fashion_customers")
    return c.dedupe_customers(customers)


_CLUB_CODE = (
    "CASE upper(trim({x}, ' ')) WHEN 'ACTIVE' THEN 0 WHEN 'PRE-CREATE' THEN 1 "
    "WHEN 'LEFT CLUB' THEN 2 ELSE -1 END::INTEGER"
)
_NEWS_CODE = (
    "CASE upper(trim({x}, ' ')) WHEN 'NONE' THEN 0 WHEN 'NO' THEN 0 WHEN 'MONTHLY' THEN 1 "
    "WHEN 'REGULARLY' THEN 2 ELSE 0 END::INTEGER"
)

ENCODE_MEMBERSHIP_LABELS_SQL = f"""
SELECT 'club_member_status' AS field, club_member_status AS raw_value,
       upper(trim(club_member_status, ' ')) AS normalized,
       {_CLUB_CODE.format(x='club_member_status')} AS code, count(*) AS n_rows
FROM fashion_customers GROUP BY club_member_status
UNION ALL
SELECT 'fashion_news_frequency', fashion_news_frequency, upper(trim(fashion_news_frequency, ' ')),
       {_NEWS_CODE.format(x='fashion_news_frequency')}, count(*)
FROM fashion_customers GROUP BY fashion_news_frequency
"""


def encode_membership_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each raw club status and newsletter label normalises and its code."""
    (customers,) = tables(spark, tables_dir, "fashion_customers")
    return c.label_codes(customers)


def approx_median_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median age of purchasing customers (1% rank error) and the
    number of known ages."""
    customers, raw = tables(spark, tables_dir, "fashion_customers", "fashion_transactions")
    ages = c.purchasing_customer_ages(customers, raw)
    return c.approx_median(ages, "age", 0.01).select(
        F.col("median_age").cast("int").alias("median_age"), F.col("n_ages").cast("long").alias("n_ages")
    )


_PREPARED_SQL = f"""
{_DEDUPED_SQL},
kept AS (
  SELECT d.*, CASE WHEN age BETWEEN 15 AND 100 THEN age END AS age_kept FROM deduped d
  WHERE customer_id IN (SELECT customer_id FROM fashion_transactions)
),
hist AS (
  SELECT age_kept, sum(count(*)) OVER (ORDER BY age_kept) AS cum, sum(count(*)) OVER () AS tot
  FROM kept WHERE age_kept IS NOT NULL GROUP BY age_kept
),
med AS (SELECT min(age_kept) AS m FROM hist WHERE cum * 2 >= tot),
prepared AS (
  SELECT customer_id, coalesce(age_kept, (SELECT m FROM med))::INTEGER AS age,
         coalesce(FN, 0.0) AS FN, coalesce(Active, 0.0) AS Active,
         {_CLUB_CODE.format(x='club_member_status')} AS club_status_index,
         {_NEWS_CODE.format(x='fashion_news_frequency')} AS news_freq_index
  FROM kept
)"""

PREPARE_FASHION_CUSTOMERS_SQL = f"WITH {_PREPARED_SQL} SELECT * FROM prepared"


def prepare_fashion_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer job: one cleaned, encoded row per purchasing customer, missing
    and out-of-range ages filled with the lower median.  Writes the table."""
    customers, raw = tables(spark, tables_dir, "fashion_customers", "fashion_transactions")
    out = out_dir or job_dir(spark, "prepare_fashion_customers")
    write_parquet(c.prepare_customers(customers, raw), out)
    return spark.read.parquet(out)


_BAND_SQL = (
    "CASE WHEN {x} BETWEEN 15 AND 24 THEN '15-24' WHEN {x} BETWEEN 25 AND 34 THEN '25-34' "
    "WHEN {x} BETWEEN 35 AND 44 THEN '35-44' WHEN {x} BETWEEN 45 AND 54 THEN '45-54' "
    "WHEN {x} BETWEEN 55 AND 64 THEN '55-64' WHEN {x} BETWEEN 65 AND 100 THEN '65-100' END"
)

CUSTOMER_AGE_COHORTS_SQL = f"""
WITH {_PREPARED_SQL}
SELECT customer_id, age, {_BAND_SQL.format(x='age')} AS age_band FROM prepared
"""


def customer_age_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prepared customer with an age band."""
    customers, raw = tables(spark, tables_dir, "fashion_customers", "fashion_transactions")
    return c.age_cohorts(c.prepare_customers(customers, raw))


AGE_BAND_SALES_MIX_SQL = f"""
WITH {_PREPARED_SQL},
{_SALES_SQL},
grp AS (SELECT {_PAD} AS article_id, min(product_group_name) AS product_group_name
        FROM fashion_articles GROUP BY 1),
bands AS (SELECT customer_id, {_BAND_SQL.format(x='age')} AS age_band FROM prepared)
SELECT coalesce(b.age_band, 'Unknown') AS age_band,
       coalesce(g.product_group_name, 'Unknown') AS product_group_name,
       count(*) AS units, coalesce(sum(s.price), 0.0) AS revenue
FROM sales s LEFT JOIN bands b ON s.customer_id = b.customer_id
LEFT JOIN grp g ON s.article_id = g.article_id
GROUP BY 1, 2
"""


def age_band_sales_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per customer age band and article product group.

    Sales are first combined per (customer, product group) after the small
    article lookup, so a very active customer is one row when the customer
    bands are joined.
    """
    raw, customers, articles = tables(
        spark, tables_dir, "fashion_transactions", "fashion_customers", "fashion_articles"
    )
    groups = t.first_attribute_per_article(articles, "product_group_name")
    per_customer = (
        t.dated_sales(raw)
        .join(groups, "article_id", "left")
        .select(
            "customer_id",
            F.coalesce(F.col("product_group_name"), F.lit("Unknown")).alias("product_group_name"),
            "price",
        )
        .groupBy("customer_id", "product_group_name")
        .agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue"))
    )
    bands = c.prepare_customers(customers, raw).select("customer_id", age_band("age").alias("age_band"))
    return (
        per_customer.join(bands, "customer_id", "left")
        .select(
            F.coalesce(F.col("age_band"), F.lit("Unknown")).alias("age_band"),
            "product_group_name",
            "units",
            "revenue",
        )
        .groupBy("age_band", "product_group_name")
        .agg(F.sum("units").alias("units"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    )


PREPARE_FASHION_ARTICLES_SQL = f"""
SELECT {_PAD} AS article_id,
  coalesce(prod_name, 'Unknown') AS prod_name,
  coalesce(product_type_name, 'Unknown') AS product_type_name,
  coalesce(product_group_name, 'Unknown') AS product_group_name,
  coalesce(colour_group_name, 'Unknown') AS colour_group_name,
  coalesce(detail_desc, 'Unknown') AS detail_desc
FROM fashion_articles
WHERE {_PAD} IN (SELECT {_PAD} FROM fashion_transactions)
"""


def prepare_articles_from_list(spark: SparkSession, articles: DataFrame, sold_path: str, out: str) -> DataFrame:
    """Article step: read the sold-article list (it must exist), keep sold
    articles, fill text gaps and write the article table."""
    require_path(spark, sold_path, "sold-article list")
    sold = read_csv(spark, sold_path, SOLD_ARTICLES_SCHEMA, multiline=True)
    write_parquet(a.prepare_articles(articles, sold), out)
    return spark.read.parquet(out)


def prepare_fashion_articles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Article job: sold articles with normalised ids and ``Unknown`` text gaps.

    The sold-article list comes from the transaction job's output.
    """
    raw, articles = tables(spark, tables_dir, "fashion_transactions", "fashion_articles")
    out = out_dir or job_dir(spark, "prepare_fashion_articles")
    sold_path = f"{out}/sold_articles"
    write_csv(t.sold_article_ids(t.normalize_transactions(raw)), sold_path)
    return prepare_articles_from_list(spark, articles, sold_path, f"{out}/articles")


def _trend_sql(column: str, bucket: str, name: str) -> str:
    return f"""
WITH {_SALES_SQL},
attr AS (SELECT {_PAD} AS article_id, min({column}) AS {column} FROM fashion_articles GROUP BY 1)
SELECT {bucket} AS {name}, coalesce(attr.{column}, 'Unknown') AS {column},
       count(*) AS units, coalesce(sum(price), 0.0) AS revenue
FROM sales LEFT JOIN attr ON sales.article_id = attr.article_id
GROUP BY 1, 2
"""


SALES_TREND_BY_COLOUR_SQL = _trend_sql("colour_group_name", "date_trunc('month', day)::DATE", "month")


def sales_trend_by_colour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly units and revenue per article colour group."""
    raw, articles = tables(spark, tables_dir, "fashion_transactions", "fashion_articles")
    return t.sales_by_attribute(raw, articles, "colour_group_name", "month", "month")


SALES_TREND_BY_PRODUCT_GROUP_SQL = _trend_sql(
    "product_group_name", "date_trunc('week', day)::DATE", "week_start"
)


def sales_trend_by_product_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units and revenue per article product group."""
    raw, articles = tables(spark, tables_dir, "fashion_transactions", "fashion_articles")
    return t.sales_by_attribute(raw, articles, "product_group_name", "week", "week_start")


CUSTOMER_PURCHASE_INTERVALS_SQL = f"""
WITH {_SALES_SQL},
days AS (SELECT DISTINCT customer_id, day FROM sales),
gaps AS (SELECT customer_id, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM days)
SELECT customer_id, count(*) AS n_days, avg(gap) AS mean_gap_days, max(gap)::INTEGER AS max_gap_days
FROM gaps GROUP BY customer_id
"""


def customer_purchase_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between each customer's consecutive purchase days, to size the
    validation hold-out and spot dormant customers."""
    return t.purchase_intervals(_raw_transactions(spark, tables_dir))


CHANNEL_SALES_MIX_SQL = f"""
WITH days AS (SELECT {_DAY} AS day, sales_channel_id, price FROM fashion_transactions)
SELECT date_trunc('month', day)::DATE AS month, sales_channel_id, count(*) AS units,
       coalesce(sum(price), 0.0) AS revenue
FROM days WHERE day IS NOT NULL GROUP BY 1, 2
"""


def channel_sales_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly units and revenue per sales channel (1 store, 2 online)."""
    return t.channel_sales_mix(_raw_transactions(spark, tables_dir))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {_SALES_SQL},
active AS (SELECT DISTINCT customer_id, date_trunc('month', day)::DATE AS month FROM sales),
joined AS (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM active),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS n_customers FROM joined GROUP BY 1),
grid AS (
  SELECT c.*, m.i::INTEGER AS months_since
  FROM cohorts c, range(0, 100000) m(i) WHERE m.i <= datediff('month', c.cohort_month, (SELECT max(month) FROM active))
)
SELECT g.cohort_month, g.months_since, g.n_customers, count(j.customer_id) AS n_active,
       count(j.customer_id)::DOUBLE / g.n_customers AS retention
FROM grid g LEFT JOIN joined j
  ON j.cohort_month = g.cohort_month AND datediff('month', j.cohort_month, j.month) = g.months_since
GROUP BY g.cohort_month, g.months_since, g.n_customers
"""


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers who buy again in each month after their first purchase."""
    return t.cohort_retention(_raw_transactions(spark, tables_dir))


ARTICLE_MARKDOWNS_SQL = """
WITH sales AS (
  SELECT CASE WHEN regexp_full_match(t_dat, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t_dat AS DATE) END AS day,
         lpad(article_id, 10, '0') AS article_id, price
  FROM fashion_transactions WHERE price > 0 AND isfinite(price)
),
regular AS (
  SELECT article_id, price AS regular_price FROM sales WHERE day IS NOT NULL GROUP BY article_id, price
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY count(DISTINCT day) DESC, price DESC) = 1
)
SELECT article_id, regular_price, count(*) AS units, count(*) FILTER (price < regular_price) AS markdown_units,
       coalesce(sum(regular_price - price) FILTER (price < regular_price), 0.0) AS discount_value,
       coalesce(max(1 - price / regular_price) FILTER (price < regular_price), 0.0) AS deepest_discount
FROM sales JOIN regular USING (article_id) WHERE day IS NOT NULL GROUP BY article_id, regular_price
"""


def article_markdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article's regular price, and how much was sold below it at what cost."""
    return t.article_markdowns(_raw_transactions(spark, tables_dir))
