"""Logistic regression model that predicts critical air quality per city six hours ahead."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_if,
    exp,
    lit,
    pmod,
    sin,
    zeroifnull,
)

from airshed.functions.times import HOUR, timestamp_literal, shifted, slot_start
from airshed.models.history import HORIZON_HOURS
from airshed.operators.cities import compute_hourly_means
from airshed.schemas import DOUBLE, build_schema
from airshed.sources.tables import Table
from airshed.sources.warehouse import Warehouse

CRITICAL_AQI = 300
FEATURES = (
    "now",
    "last_3h",
    "last_day",
    "last_week",
    "change_yesterday",
    "clock_x",
    "clock_y",
)

_REGULARISATION = 1e-3


def build_training_examples(silver_df: DataFrame) -> DataFrame:
    """Build the features and ``critical`` label for each city-hour with readings.

    Features use only data up to the end of the hour. The label is null if the city has no
    readings six hours later, so the latest rows can still be scored for live warnings.
    """
    city_window = Window.partitionBy("city").orderBy("hour")

    def rolling_mean(start: int, end: int) -> Column:
        return avg("mean_aqi").over(city_window.rangeBetween(start, end))

    horizon = HORIZON_HOURS
    hour_angle = pmod("hour", lit(24)) * (math.tau / 24)
    return compute_hourly_means(silver_df).select(
        "city",
        slot_start(col("hour"), HOUR).alias("hour_start"),
        (F.round(rolling_mean(horizon, horizon), 6) > CRITICAL_AQI).alias("critical"),
        col("mean_aqi").alias("now"),
        rolling_mean(-2, 0).alias("last_3h"),
        rolling_mean(-23, 0).alias("last_day"),
        rolling_mean(-167, 0).alias("last_week"),
        zeroifnull(
            rolling_mean(horizon - 25, horizon - 23) - rolling_mean(-25, -23)
        ).alias("change_yesterday"),
        cos(hour_angle).alias("clock_x"),
        sin(hour_angle).alias("clock_y"),
    )


@dataclass(frozen=True)
class WarningModel:
    """Linear model of the log-odds of critical air quality."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, examples_df: DataFrame, before: datetime) -> WarningModel:
        """Fit on rows from :func:`build_training_examples` whose label hour ended by ``before``.

        Falls back to the smoothed base rate unless both classes are present.
        """
        is_label_known = shifted(
            "hour_start", HOUR * (HORIZON_HOURS + 1)
        ) <= timestamp_literal(before)
        train_df = examples_df.filter(is_label_known & col("critical").isNotNull())
        critical_count, total_count = train_df.agg(
            count_if("critical"), count("*")
        ).first()
        if critical_count in (0, total_count):
            odds = (critical_count + 1) / (total_count - critical_count + 1)
            return cls(math.log(odds), dict.fromkeys(FEATURES, 0.0))
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        labelled_df = assembler.transform(train_df).withColumn(
            "label", col("critical").cast("int")
        )
        model = LogisticRegression(regParam=_REGULARISATION).fit(labelled_df)
        # Round off floating-point noise that varies with task completion order.
        weights = [round(float(weight), 8) for weight in model.coefficients]
        return cls(round(model.intercept, 6), dict(zip(FEATURES, weights)))

    @classmethod
    def load(cls, warehouse: Warehouse) -> WarningModel:
        weights = _table(warehouse).read().first().asDict()
        return cls(weights.pop("intercept"), weights)

    def save(self, warehouse: Warehouse) -> None:
        coefficients = {"intercept": self.intercept, **self.weights}
        model_df = warehouse.spark.range(1).withColumns(
            {name: lit(value) for name, value in coefficients.items()}
        )
        _table(warehouse).overwrite(model_df)

    def score(self, examples_df: DataFrame) -> DataFrame:
        """Predict the ``probability`` of critical AQI for rows from :func:`build_training_examples`."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        probability = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        return examples_df.select(
            "city", "hour_start", probability.alias("probability"), "critical"
        )


def _table(warehouse: Warehouse) -> Table:
    schema = build_schema(intercept=DOUBLE, **dict.fromkeys(FEATURES, DOUBLE))
    return warehouse.table("warning_model", schema)
