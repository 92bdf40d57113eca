"""Weekly demand of articles, forecast from their own past.

Sales are first reduced to one row per article and week, counted back from the
latest day.  Everything after that works on those counts.  A *cut* is a point in
time that splits them into a past and the four weeks to forecast.  Earlier cuts,
of which both sides are known, teach a linear model how the past leads to the
next weeks; the model never sees anything after the cut it forecasts from.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.transactions import dated_sales

#: Weeks forecast from one cut.
HORIZON = 4
#: Earlier cuts, ``HORIZON`` weeks apart, that a model learns from.
LEARNED_CUTS = 6
#: Spans of past weeks whose mean demand the model uses.
SPANS = (1, 4, 13, 52)

FEATURES = [f"mean_{n}" for n in SPANS] + ["last_year", "before_last_year"]


def weekly_units(raw: DataFrame) -> DataFrame:
    """``article_id, week, units, latest``; week 0 ends on ``latest``, the latest valid day."""
    daily = dated_sales(raw).groupBy("article_id", "day").agg(F.count(F.lit(1)).alias("units"))
    latest = daily.agg(F.max("day")).scalar()
    week = F.floor(F.datediff(latest, "day") / 7).cast("int")
    return daily.groupBy("article_id", week.alias("week")).agg(F.sum("units").alias("units"), F.first(latest).alias("latest"))


def demand_examples(weekly: DataFrame, cuts: list[int]) -> DataFrame:
    """``article_id, latest, cut, ahead, units`` and the features of the past.

    One row for each article sold before a cut and each week ahead of it.  A cut
    ``c`` lies ``c`` weeks before the latest day.  ``units`` is the demand of that
    week, 0 if none.  ``last_year`` is the demand 52 weeks before it, and
    ``before_last_year`` the weekly mean of the four weeks up to last year's cut.
    """
    age, units = F.col("week") - F.col("cut"), F.col("units")

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, units)), F.lit(0)).cast("double")

    ahead = range(1, HORIZON + 1)
    past = (
        weekly.withColumn("cut", F.explode(F.array(*[F.lit(c) for c in cuts])))
        .groupBy("article_id", "latest", "cut")
        .agg(
            F.max(age).alias("_oldest"),
            *[(total((age >= 0) & (age < n)) / n).alias(f"mean_{n}") for n in SPANS],
            (total((age >= 52) & (age < 56)) / 4).alias("before_last_year"),
            F.array(*[F.struct(F.lit(h).alias("ahead"), total(age == -h).alias("units"), total(age == 52 - h).alias("last_year")) for h in ahead]).alias("_weeks"),
        )
        .where("_oldest >= 0")
    )
    return past.select("*", F.inline("_weeks")).drop("_weeks", "_oldest")


def forecast_from(weekly: DataFrame, cut: int) -> DataFrame:
    """:func:`demand_examples` of one cut with ``forecast_units``, never below 0.

    Without earlier weeks to learn from, it is the mean of the last four weeks.
    """
    target = demand_examples(weekly, [cut])
    known = demand_examples(weekly, [cut + HORIZON * i for i in range(1, LEARNED_CUTS + 1)]).persist()
    if known.isEmpty():
        return target.withColumn("forecast_units", F.col("mean_4"))
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LinearRegression(labelCol="units", regParam=0.01)]
    model = Pipeline(stages=steps).fit(known)
    known.unpersist()
    return model.transform(target).withColumn("forecast_units", F.greatest("prediction", F.lit(0.0))).drop("features", "prediction")


def forecast_demand(weekly: DataFrame) -> DataFrame:
    """``article_id, week_start, units, forecast_units``: the last four known
    weeks, forecast from what came before them, and the next four."""
    past, coming = forecast_from(weekly, HORIZON), forecast_from(weekly, 0)
    rows = past.unionByName(coming.withColumn("units", F.lit(None).cast("double")))
    first_day = F.date_sub("latest", 7 * (F.col("cut") - F.col("ahead")) + 6)
    return rows.select("article_id", first_day.alias("week_start"), F.col("units").cast("long").alias("units"), "forecast_units")
