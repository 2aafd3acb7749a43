"""Subscriber segmentation and traffic forecasting, based on one aggregated row per phone."""

from __future__ import annotations

from collections.abc import Sequence
from operator import mul

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, floor_div, sum_or_zero
from tallymill.functions.times import to_day
from tallymill.functions.traffic import billable_bytes, billable_volume
from tallymill.plans.lineage import materialize_with_stats

_SEGMENT_METRICS = ("up_flow", "down_flow", "record_count")
_FORECAST_METRICS = ("bytes", "records")
_RIDGE_PENALTY = 10.0
# ln(1 + x) of the largest 64-bit volume.
_MAX_LOG_VOLUME = 43.7


def segment_subscribers(records: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Cluster phones into `k` segments using k-means on standardized, log-transformed usage.

    Returns `(phone, up_flow, down_flow, record_count, segment)`.
    """
    log_metrics = [F.log1p(metric) for metric in _SEGMENT_METRICS]
    phones = materialize_with_stats(
        records.filter(F.col("phone").isNotNull())
        .groupBy("phone")
        .agg(
            F.sum(billable_bytes("up_flow")).alias("up_flow"),
            F.sum(billable_bytes("down_flow")).alias("down_flow"),
            F.count("*").alias("record_count"),
        ),
        means=F.array(*map(F.avg, log_metrics)),
        deviations=F.array(*map(F.stddev_pop, log_metrics)),
    )
    if not phones.rows:
        return phones.frame.withColumn("segment", F.lit(0))
    z_scores = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in zip(
            log_metrics, phones.totals.means, phones.totals.deviations
        )
    ]
    features = phones.frame.withColumn("features", array_to_vector(F.array(*z_scores)))
    # MLlib's block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(
        k=k, seed=seed, maxIter=100, tol=5e-3, solver="row", predictionCol="segment"
    )
    return k_means.fit(features).transform(features).drop("features")


def forecast_usage(records: DataFrame) -> DataFrame:
    """Forecast each phone's volume for the latest seven days from all preceding weeks.

    Returns `(phone, last_week, actual, forecast)`. A log-scale ridge regression is trained to
    predict the second-latest week from earlier weeks, then applied one week later. It is
    regularized towards the geometric mean of those weeks, so it can be fitted on any number
    of phones.
    """
    latest_day = records.agg(to_day(F.max("received_at"))).scalar()
    weeks_ago = F.col("weeks_ago")
    history_aggs = [
        sum_or_zero(F.when(in_span, F.log1p(metric))).alias(f"{metric}_{span}_{week}")
        for metric in _FORECAST_METRICS
        for week in (1, 2)
        for span, in_span in {
            "in": weeks_ago == week,
            "through": weeks_ago >= week,
        }.items()
    ]
    week_offsets = {"actual": 0, "last_week": 1}
    phones = materialize_with_stats(
        records.filter(F.col("phone").isNotNull())
        .withColumn(
            "weeks_ago", floor_div(F.datediff(latest_day, to_day("received_at")), 7)
        )
        .groupBy("phone", "weeks_ago")
        .agg(F.sum(billable_volume()).alias("bytes"), F.count("*").alias("records"))
        .groupBy("phone")
        .agg(
            F.max(weeks_ago).alias("age"),
            *(
                _sum_for_week(week, "bytes").alias(name)
                for name, week in week_offsets.items()
            ),
            *history_aggs,
        )
        .filter(F.col("age") >= 1),
        oldest=F.max("age"),
    )
    oldest_week = phones.totals.oldest or 1
    training_data = phones.frame.filter(F.col("age") >= 2)
    weights = _fit_ridge_weights(
        training_data, _history_features(2, oldest_week), F.log1p("last_week")
    )
    log_forecast = sum(map(mul, _history_features(1, oldest_week), weights))
    clipped = F.least(F.greatest(log_forecast, F.lit(0.0)), F.lit(_MAX_LOG_VOLUME))
    return phones.frame.select(
        "phone", "last_week", "actual", F.expm1(clipped).alias("forecast")
    )


def _sum_for_week(week: int, metric: str) -> Column:
    return sum_or_zero(F.when(F.col("weeks_ago") == week, F.col(metric)))


def _history_features(week: int, oldest_week: int) -> list[Column]:
    """Build features as of `week`: each metric's mean and latest log value, and an intercept."""
    num_weeks = max(oldest_week - week + 1, 1)
    means = [
        F.col(f"{metric}_through_{week}") / num_weeks for metric in _FORECAST_METRICS
    ]
    return [
        *means,
        *(F.col(f"{metric}_in_{week}") for metric in _FORECAST_METRICS),
        F.lit(1.0),
    ]


def _fit_ridge_weights(
    training_data: DataFrame, features: Sequence[Column], label: Column
) -> list[float]:
    """Fit a ridge regression, regularized towards predicting the first feature unchanged.

    Collects a single row of sums to the driver.
    """
    columns = [*features, label - features[0]]
    sums = training_data.agg(
        *(sum_or_zero(row * column) for row in features for column in columns)
    )
    moments = np.reshape(sums.first(), (len(features), len(columns)))
    identity = np.eye(len(features))
    return (
        identity[0]
        + np.linalg.solve(moments[:, :-1] + _RIDGE_PENALTY * identity, moments[:, -1])
    ).tolist()


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the RMSLE of the model and of a baseline that repeats last week."""

    def rmsle(prediction: ColumnOrName) -> Column:
        return F.sqrt(F.avg((F.log1p(prediction) - F.log1p("actual")) ** 2))

    return forecasts.agg(
        F.count("*").alias("phones"),
        rmsle("forecast").alias("model_error"),
        rmsle("last_week").alias("last_week_error"),
    )
