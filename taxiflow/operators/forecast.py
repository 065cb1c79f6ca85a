"""Forecasting trip durations from what is known at departure, and pickup demand from earlier days."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.config import DEFAULT_CONFIG, WarehouseConfig
from taxiflow.functions.columns import haversine_sql

#: How many days of the usual pattern weigh as much as a cell's own count in an hour.
PRIOR_DAYS = 4
#: Beams longer than this come from bad positions; they say no more than a long trip does.
MAX_DIRECT_KM = 60


def usable_trips(trips: DataFrame) -> DataFrame:
    """Valid trips of `trip_rows` with a duration and both endpoints."""
    return trips.where(
        "is_valid_trip AND trip_duration_min > 0 AND pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL"
        " AND dropoff_lon IS NOT NULL AND dropoff_lat IS NOT NULL"
    ).select("trip_id", "stat_date", "trip_duration_min", "biz_start_hour", "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat")


def fit_durations(trips: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> PipelineModel:
    """Linear regression of the logarithm of a trip's duration on its direct distance and start hour.

    Errors of logarithms weigh ratios, so the prediction is near the median of
    comparable trips and a few very long trips don't lift all others.
    """
    km = haversine_sql("pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat", cfg.earth_radius_km)
    angle = "2 * pi() * coalesce(biz_start_hour, 12) / 24"
    features = SQLTransformer(
        statement=f"""SELECT *, far * far AS far2, far * far * far AS far3, sin({angle}) AS east, cos({angle}) AS north
                      FROM (SELECT *, ln(least({km}, {MAX_DIRECT_KM}) + 0.2) AS far, ln(trip_duration_min) AS log_min FROM __THIS__)"""
    )
    inputs = VectorAssembler(inputCols=["far", "far2", "far3", "east", "north"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="log_min", predictionCol="log_predicted", regParam=1e-4)
    return Pipeline(stages=[features, inputs, model]).fit(trips)


def predict_durations(trips: DataFrame, model: PipelineModel, shortest: float, longest: float) -> DataFrame:
    """(trip_id, stat_date, actual_duration_min, predicted_duration_min), kept between the training durations."""
    predicted = F.greatest(F.lit(shortest), F.least(F.lit(longest), F.exp("log_predicted")))
    return model.transform(trips).select(
        "trip_id", "stat_date", F.col("trip_duration_min").alias("actual_duration_min"), predicted.alias("predicted_duration_min")
    )


def forecast_last_day(trips: DataFrame, model_path: str, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Durations of the latest day's trips, predicted from all earlier days; the model is saved at `model_path`.

    Without an earlier day there is nothing to learn from and no row.
    """
    last = trips.agg(F.max("stat_date")).first()[0]
    earlier = trips.where(F.col("stat_date") < F.lit(last))
    shortest, longest = earlier.agg(F.min("trip_duration_min"), F.max("trip_duration_min")).first()
    if shortest is None:
        return trips.limit(0).selectExpr("trip_id", "stat_date", "trip_duration_min AS actual_duration_min", "0D AS predicted_duration_min")
    model = fit_durations(earlier, cfg)
    model.write().overwrite().save(model_path)
    return predict_durations(trips.where(F.col("stat_date") == F.lit(last)), model, shortest, longest)


def learn_pickups(pickups: DataFrame) -> DataFrame:
    """(grid_id, biz_hour, predicted_trip_cnt): expected pickups a day of every cell and hour of `pickups` (stat_date, grid_id, biz_hour).

    A cell's own mean for an hour is drawn towards its daily mean spread over
    the hours as in all cells together, since most cells have few trips.
    """
    counts = pickups.groupBy("grid_id", "biz_hour").agg(F.count("*").alias("n"))
    days = pickups.agg(F.count_distinct("stat_date")).first()[0]
    # 24 rows, whatever the input.
    hours = dict(counts.groupBy("biz_hour").agg(F.sum("n")).collect())
    shares = F.array(*[F.lit(hours.get(h, 0) / (sum(hours.values()) or 1)) for h in range(24)])
    slots = counts.groupBy("grid_id").agg(F.sum("n").alias("in_cell")).select("*", F.explode(F.expr("sequence(0, 23)")).alias("biz_hour"))
    usual = F.col("in_cell") * F.get(shares, "biz_hour") * (PRIOR_DAYS / max(days, 1))
    return slots.join(counts, ["grid_id", "biz_hour"], "left").select(
        "grid_id", "biz_hour", ((F.coalesce("n", F.lit(0)) + usual) / (days + PRIOR_DAYS)).alias("predicted_trip_cnt")
    )


def forecast_last_day_pickups(pickups: DataFrame, model_path: str) -> DataFrame:
    """Pickups of the latest day per known cell and hour, beside those predicted from all earlier days.

    The predictions are saved at `model_path` for later days.  Without an
    earlier day there is no row.
    """
    last = F.lit(pickups.agg(F.max("stat_date")).first()[0]).cast("date")
    learn_pickups(pickups.where(F.col("stat_date") < last)).write.mode("overwrite").parquet(model_path)
    model = pickups.sparkSession.read.schema("grid_id string, biz_hour int, predicted_trip_cnt double").parquet(model_path)
    actual = pickups.where(F.col("stat_date") == last).groupBy("grid_id", "biz_hour").agg(F.count("*").alias("n"))
    return model.join(actual, ["grid_id", "biz_hour"], "left").select(
        last.alias("stat_date"), "grid_id", "biz_hour", F.coalesce("n", F.lit(0)).cast("long").alias("actual_trip_cnt"), "predicted_trip_cnt"
    )
