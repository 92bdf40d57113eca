"""Customer segmentation jobs: RFM features, k-means segments and profiles."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators import segments as s
from retailflow.plans.common import tables
from retailflow.sources.sinks import job_dir, write_parquet
from retailflow.sources.tables import is_complete

SEGMENTS = 5
SEED = 42
MAX_ROUNDS = 20

CUSTOMER_RFM_FEATURES_SQL = """
WITH sales AS (
  SELECT CASE WHEN regexp_full_match(t_dat, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t_dat AS DATE) END AS day,
         customer_id, price
  FROM fashion_transactions
),
valid AS (SELECT * FROM sales WHERE day IS NOT NULL)
SELECT customer_id,
       datediff('day', max(day), (SELECT max(day) FROM valid))::INTEGER AS recency_days,
       count(DISTINCT day) AS frequency,
       coalesce(sum(price), 0.0) AS monetary
FROM valid GROUP BY customer_id
"""


def customer_rfm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spend per purchasing customer."""
    (raw,) = tables(spark, tables_dir, "fashion_transactions")
    return s.rfm_features(raw)


def _segmented(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Fit and save the segments in ``out``; without customers there is no model."""
    (raw,) = tables(spark, tables_dir, "fashion_transactions")
    write_parquet(s.rfm_features(raw), f"{out}/features")
    features = spark.read.parquet(f"{out}/features")
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    model = s.fit_segments(features, k=SEGMENTS, seed=SEED, max_iter=MAX_ROUNDS)
    model.write().overwrite().save(f"{out}/model")
    segmented = s.assign_segments(PipelineModel.load(f"{out}/model"), features)
    write_parquet(segmented, f"{out}/segments")
    return spark.read.parquet(f"{out}/segments")


def customer_segments_kmeans(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five k-means segments of purchasing customers on scaled RFM features;
    model and segments are saved in ``out_dir`` for other jobs."""
    return _segmented(spark, tables_dir, out_dir or job_dir(spark, "customer_segments_kmeans"))


def segment_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Size and mean recency, frequency and spend of each segment; segments
    that an earlier job saved in ``out_dir`` are used as they are."""
    out = out_dir or job_dir(spark, "segment_profiles")
    saved = is_complete(spark, f"{out}/segments")
    return s.segment_profiles(spark.read.parquet(f"{out}/segments") if saved else _segmented(spark, tables_dir, out))
