"""Next-day forecasts, each using one model for all symbols and a date-based train/test split.

Models are saved and reloaded before scoring, so the evaluation reflects the persisted model.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom import files
from barloom.operators.daily import daily_returns, daily_volumes, symbol_day_window
from barloom.sinks.table import StoredTable
from barloom.workspace import materialize

MIN_HISTORY_DAYS = 5
VOLUME_HORIZONS = (2, 5, 20, 60)

CLIP_PERCENT = 10.0
# Spark halves regParam, so the L2 penalty is 0.005 times the sum of the squared weights.
DIRECTION_PENALTY = 0.01


def _save_and_reload(spark: SparkSession, model: Model, root: str) -> Model:
    """Save a model as the next version under ``<root>/models`` and reload it."""
    versions = files.list_names(spark, f"{root}/models")
    model_path = f"{root}/models/{max(map(int, versions), default=0) + 1:06d}"
    model.save(staging_path := files.make_staging_path(model_path))
    files.commit_staged_path(spark, staging_path, model_path)
    return type(model).load(model_path)


def build_volume_examples(bars: DataFrame) -> DataFrame:
    """Build daily log-volume examples. Features are trailing means minus the previous day's value.

    Features and label are log differences, so one model fits symbols at any volume scale.
    """
    window = symbol_day_window()
    actual = F.col("actual")
    naive = F.lag("actual").over(window)
    features = [
        F.avg(actual).over(window.rowsBetween(-n, -1)) - naive for n in VOLUME_HORIZONS
    ]
    examples = (
        daily_volumes(bars)
        .select("symbol", "trade_date", F.log("day_volume").alias("actual"))
        .withColumns({"naive": naive, "inputs": F.array(*features)})
        .withColumn("day_no", F.row_number().over(window))
    )
    return examples.filter(F.col("day_no") > MIN_HISTORY_DAYS).drop("day_no")


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the model and of the naive previous-day baseline."""

    def rmse(name: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(name) - F.col("actual"), 2))).alias(
            f"{name}_rmse"
        )

    return forecast.agg(
        F.count("*").alias("test_rows"), rmse("predicted"), rmse("naive")
    )


def forecast_volume(bars: DataFrame, cutoff: date, root: str) -> DataFrame:
    """Predict log volume from ``cutoff`` onward, saving the model and metrics under ``root``.

    Falls back to the longest-horizon trailing mean if the training set is empty.
    """
    examples = materialize(build_volume_examples(bars)).withColumns(
        {
            "features": array_to_vector(F.col("inputs")),
            "label": F.col("actual") - F.col("naive"),
        }
    )
    is_train = F.col("trade_date") < cutoff
    train_df = examples.filter(is_train)
    test_df = examples.filter(~is_train)
    if train_df.isEmpty():
        scored = test_df.withColumn("prediction", F.element_at("inputs", -1))
    else:
        model = LinearRegression(solver="normal", regParam=1e-4).fit(train_df)
        scored = _save_and_reload(bars.sparkSession, model, root).transform(test_df)
    predicted = (F.col("naive") + F.col("prediction")).alias("predicted")
    forecast = scored.select("symbol", "trade_date", "actual", "naive", predicted)
    StoredTable(bars.sparkSession, f"{root}/errors").replace(
        compute_forecast_errors(forecast)
    )
    return forecast


def build_direction_examples(bars: DataFrame) -> DataFrame:
    """Build up/down examples. Features are the two previous returns as clipped percentages."""
    lags = {
        f"back_{lag}": F.lag("daily_return", lag).over(symbol_day_window())
        for lag in (1, 2)
    }
    clipped = [
        F.least(
            F.greatest(F.col(name) * 100, F.lit(-CLIP_PERCENT)), F.lit(CLIP_PERCENT)
        )
        for name in lags
    ]
    examples = daily_returns(bars).withColumns(lags).filter(F.col("back_2").isNotNull())
    label = (F.col("daily_return") > 0).alias("went_up")
    return examples.select(
        "symbol", "trade_date", label, F.array(*clipped).alias("inputs")
    )


def forecast_direction(bars: DataFrame, cutoff: date, root: str) -> DataFrame:
    """Predict the probability of a higher close for each day from ``cutoff`` onward.

    Saves the model under ``root``. Returns no rows unless the training set contains both classes.
    """
    examples = materialize(build_direction_examples(bars)).withColumns(
        {
            "features": array_to_vector(F.col("inputs")),
            "label": F.col("went_up").cast("double"),
        }
    )
    is_train = F.col("trade_date") < cutoff
    train_df = examples.filter(is_train)
    test_df = examples.filter(~is_train)
    columns = ("symbol", "trade_date", "went_up")
    if train_df.select("went_up").distinct().count() < 2:
        return test_df.select(
            *columns, F.lit(None).cast("double").alias("up_probability")
        ).limit(0)

    estimator = LogisticRegression(
        regParam=DIRECTION_PENALTY, standardization=False, tol=1e-12
    )
    scored = _save_and_reload(
        bars.sparkSession, estimator.fit(train_df), root
    ).transform(test_df)
    return scored.select(
        *columns, vector_to_array(F.col("probability"))[1].alias("up_probability")
    )
