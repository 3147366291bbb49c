"""Demand and tip models trained with Spark MLlib on warehouse facts.

Both train on the quarter's days up to a cut-off and predict the days after
it; test and baseline (training mean) mean absolute errors are returned with
the predictions.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.plans import conform as cf
from urbanmove.plans.jobs import QUARTER_LAST, Feeds
from urbanmove.plans.reports import hourly_trips_with_weather, quarter_facts
from urbanmove.sources.feeds import WEATHER_MEASURES
from urbanmove.workspace import materialize

log = logging.getLogger(__name__)

TRAIN_LAST = dt.date(2017, 3, 17)
MISSING = -999.0


@dataclass
class ModelResult:
    predictions: DataFrame
    test_mae: float
    baseline_mae: float


def _fit_predict(rows: DataFrame, features: list[str], label: str, train_last, test_last,
                 group: str | None, seed: int = 7) -> tuple[DataFrame, float, float]:
    # Written once: the rows are read for training, for scoring and for the predictions, and
    # read back in as few parts as their size needs, which each of the many passes of training visits.
    filled = materialize(rows.fillna(MISSING, subset=features), "model-rows")
    # Rows without a label can be predicted, but teach and score nothing.
    train = filled.where(F.col(label).isNotNull()
                         & (F.col("date_id") <= F.lit(str(train_last)).cast("date"))).cache()
    test = filled.where((F.col("date_id") > F.lit(str(train_last)).cast("date"))
                        & (F.col("date_id") <= F.lit(str(test_last)).cast("date")))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol=label, maxIter=40, maxDepth=5,
                     stepSize=0.1, seed=seed),
    ]).fit(train)
    pred = model.transform(test).withColumn(
        "predicted", F.greatest(F.col("prediction"), F.lit(0.0)))
    keys = [group] if group else []
    means = train.groupBy(*keys).agg(F.avg(label).alias("baseline"))
    scored = pred.join(means, keys) if keys else pred.crossJoin(means)
    m = scored.agg(F.avg(F.abs(F.col("predicted") - F.col(label))).alias("mae"),
                   F.avg(F.abs(F.col("baseline") - F.col(label))).alias("base")).first()
    train.unpersist()
    log.warning("%s: test error %.4f, error of the training mean %.4f", label, m["mae"] or 0.0, m["base"] or 0.0)
    return pred, float(m["mae"] or 0.0), float(m["base"] or 0.0)


def hourly_demand(hourly: DataFrame, weather: DataFrame, train_last=TRAIN_LAST,
                  test_last=QUARTER_LAST) -> ModelResult:
    """Gradient-boosted trees predicting bike trips per city-hour from hour,
    weekday and the hour's weather."""
    keys = ["city_id", "date_id", "hour_id"]
    w = weather.groupBy(*keys).agg(*[F.max(m).cast("double").alias(m) for m in WEATHER_MEASURES])
    rows = (hourly.drop(*WEATHER_MEASURES).join(w, keys, "left")
            .withColumn("day_of_week", F.weekday("date_id"))
            .withColumn("bike_trips", F.col("bike_trips").cast("double"))
            .withColumn("city", F.col("city_id").cast("double"))
            .withColumn("hour", F.col("hour_id").cast("double")))
    feats = ["city", "hour", "day_of_week", *WEATHER_MEASURES]
    pred, mae, base = _fit_predict(rows, feats, "bike_trips", train_last, test_last, "city_id")
    return ModelResult(pred.select(*keys, "predicted"), mae, base)


def taxi_tips(ny_trips: DataFrame, train_last=TRAIN_LAST, test_last=QUARTER_LAST) -> ModelResult:
    """Gradient-boosted trees predicting the tip of card-paid NY taxi trips."""
    rows = ny_trips.select(
        "date_id", "staging_record_id",
        *[F.col(c).cast("double").alias(c) for c in
          ("trip_cost_fare", "trip_distance", "trip_duration", "trip_passengers", "hour_id")],
        F.weekday("date_id").cast("double").alias("day_of_week"),
        F.col("trip_cost_tip").cast("double").alias("tip"))
    feats = ["trip_cost_fare", "trip_distance", "trip_duration", "trip_passengers", "hour_id",
             "day_of_week"]
    pred, mae, base = _fit_predict(rows, feats, "tip", train_last, test_last, None)
    return ModelResult(pred.select("staging_record_id",
                                   F.col("prediction").alias("predicted_tip")), mae, base)


def card_paid_ny_trips(ny_taxi: DataFrame, first, last) -> DataFrame:
    """Conformed NY taxi trips of the range paid by card (payment type '1')."""
    return cf.conform_ny_taxi(ny_taxi.where(F.col("payment_type") == "1"), first, last)


def hourly_demand_model(spark: SparkSession, source_dir: str) -> DataFrame:
    q = quarter_facts(spark, source_dir)
    hourly = hourly_trips_with_weather(q.taxi, q.bike, q.weather, q.first, q.last)
    return hourly_demand(hourly, q.weather).predictions


def taxi_tip_model(spark: SparkSession, source_dir: str) -> DataFrame:
    from urbanmove.plans.jobs import QUARTER_FIRST
    ny = Feeds.from_folder(spark, source_dir)["ny_taxi"]
    return taxi_tips(card_paid_ny_trips(ny, QUARTER_FIRST, QUARTER_LAST)).predictions
