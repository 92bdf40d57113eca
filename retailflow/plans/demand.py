"""Demand job: weekly units that each fashion article is expected to sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators import demand
from retailflow.plans.common import report, tables
from retailflow.sources.sinks import checkpointed, job_dir, write_parquet


def forecast_article_demand(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Expected units of every article for the next four weeks, and for the last
    four known weeks as proof; written as a table.  The log tells the error over
    the known weeks, and that of giving each row their mean."""
    (raw,) = tables(spark, tables_dir, "fashion_transactions")
    out = f"{out_dir or job_dir(spark, 'forecast_article_demand')}/demand"
    write_parquet(demand.forecast_demand(checkpointed(demand.weekly_units(raw))), out)
    table = spark.read.parquet(out)
    error = F.avg(F.pow(F.col("units") - F.col("forecast_units"), 2))
    found = table.where("units IS NOT NULL").agg(error.alias("forecast"), F.var_pop("units").alias("mean")).first()
    report("forecast_article_demand", "mean squared error of the forecasts", found.forecast)
    report("forecast_article_demand", "mean squared error of one mean for all", found.mean)
    return table
