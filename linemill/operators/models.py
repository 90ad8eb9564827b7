"""Learned models over traffic aggregates, fitted with Spark ML."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import RFormula, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.traffic import HOUR_MS
from linemill.session import shared_dir


def _signed_log(col: str):
    c = F.col(col).cast("double")
    return F.signum(c) * F.log1p(F.abs(c))


def usage_clusters(totals: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Phones grouped by k-means on log-scaled, standardised upload and download.

    Clusters are renumbered 0..k-1 by ascending centre of total traffic, so the
    labels read from light to heavy users. Returns the totals plus ``cluster``. The
    totals are saved first, as every step of the fit reads them.
    """
    shared_dir(totals.sparkSession)
    totals = totals.checkpoint(eager=True)
    feats = totals.select(
        "phone", "up_flow", "down_flow", "sum_flow",
        _signed_log("up_flow").alias("_lu"), _signed_log("down_flow").alias("_ld"),
    )
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["_lu", "_ld"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=40),
    ]).fit(feats)
    scored = model.transform(feats)
    centres = model.stages[-1].clusterCenters()
    order = sorted(range(len(centres)), key=lambda i: float(centres[i][0] + centres[i][1]))
    relabel = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    return scored.select(
        "phone", "up_flow", "down_flow", "sum_flow", relabel[F.col("_cluster")].cast("int").alias("cluster")
    )


def hourly_province_traffic(timed: DataFrame) -> DataFrame:
    """``province_id, hour_ms, sum_flow`` from timed, province-tagged lines."""
    hour_ms = (F.floor(F.col("event_ms") / HOUR_MS) * HOUR_MS).cast("bigint")
    return timed.groupBy("province_id", hour_ms.alias("hour_ms")).agg(
        F.sum(F.col("up_flow") + F.col("down_flow")).alias("sum_flow"))


def next_day_forecast(hourly: DataFrame) -> DataFrame:
    """Forecast the total traffic of the day after the history, per province.

    One linear model is fitted on the hourly totals with a level, a daily trend and
    an hour-of-day profile for each province (RFormula interactions). A day weighs by
    the fourth power of its total against the median day's, one at most: days before
    the log's span or still filling hold only late lines and would bend the trend. The
    predictions for the 24 hours of the next UTC day are summed.

    The hourly totals are saved first, as every step of the fit reads them.
    """
    shared_dir(hourly.sparkSession)
    hourly = hourly.checkpoint(eager=True)
    day_ms = 24 * HOUR_MS
    day = F.floor(F.col("hour_ms") / day_ms)
    last_day = hourly.select(F.max(day)).scalar()
    day_totals = hourly.groupBy(day.alias("_day")).agg(F.sum("sum_flow").alias("_total"))
    median_day = day_totals.select(F.percentile_approx("_total", 0.5)).scalar()
    share = F.least(F.greatest(F.col("_total") / median_day, F.lit(1e-3)), F.lit(1.0))
    weights = day_totals.select("_day", F.coalesce(F.pow(share, F.lit(4)), F.lit(1.0)).alias("weight"))
    history = hourly.withColumn("_day", day).join(weights, "_day").drop("_day")
    start = history.select(F.min("hour_ms")).scalar()

    def features(df):
        return df.select(
            "*",
            F.col("province_id").cast("string").alias("prov"),
            ((F.col("hour_ms") - start) / day_ms).alias("t"),
            F.format_string("h%02d", F.floor((F.col("hour_ms") % day_ms) / HOUR_MS).cast("int")).alias("hod"),
        )

    train = features(history).withColumn("y", F.col("sum_flow").cast("double"))
    formula = RFormula(formula="y ~ prov + prov:t + prov:hod", featuresCol="features", labelCol="label")
    model = Pipeline(stages=[formula, LinearRegression(regParam=1e-3, elasticNetParam=0.0, weightCol="weight")]).fit(train)

    provinces = history.select("province_id").distinct()
    future = provinces.select("province_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h"))
    future = future.select(
        "province_id", ((last_day + 1) * day_ms + F.col("_h") * HOUR_MS).cast("bigint").alias("hour_ms"))
    future = features(future).withColumn("y", F.lit(0.0)).withColumn("sum_flow", F.lit(0).cast("bigint"))
    pred = model.transform(future)
    return pred.groupBy("province_id").agg(
        F.date_from_unix_date((F.first(F.floor(F.col("hour_ms") / day_ms))).cast("int")).alias("forecast_day"),
        F.sum("prediction").alias("forecast_sum_flow"),
    )
