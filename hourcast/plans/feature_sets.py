"""Which features are worth keeping: the monthly model of every series, fitted to several sets of them.

All sets are fitted and scored on the same days, so their errors can be compared.
"""

from __future__ import annotations

import datetime as dt
import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.transforms import floor_count, inv_boxcox
from hourcast.models.booster import ObliviousBooster
from hourcast.models.forecaster import LEARNING_RATE, TARGETS, spread
from hourcast.operators import metrics
from hourcast.operators.features import FEATURES, HORIZON, calendar_columns
from hourcast.plans.modelling import CURRENT_AS_OF, DEFAULT_DEPTH, MIN_TRAIN_ORIGINS, long_actuals, monthly_frame

log = logging.getLogger(__name__)

WEEK_HOURS = 168
WEEK = [f"lag_{i}" for i in range(1, WEEK_HOURS + 1)]
#: The columns of each set, and which of them are unordered categories.
FEATURE_SETS: dict[str, tuple[list[str], tuple[str, ...]]] = {
    "base": (FEATURES, ()),
    "calendar": ([*FEATURES, "quarter", "week"], ()),
    "categorical": (FEATURES, ("month", "weekday", "weekend")),
    "rolling": ([*FEATURES, "rolling_mean", "rolling_std"], ()),
    "week": ([*FEATURES, *WEEK[24:]], ()),
}
PREDICTIONS = "series_id string, feature_set string, origin timestamp, h int, yhat double"


def _forecast(rows: pd.DataFrame, depth: int, iterations: int) -> pd.DataFrame:
    """Fit one series' model to one set of features and forecast its test days; no rows if the fit fails."""
    rows = rows.sort_values("origin", kind="stable")
    series, name = rows["series_id"].iloc[0], rows["feature_set"].iloc[0]
    features, categories = FEATURE_SETS[name]
    week = rows[WEEK].to_numpy(dtype=np.float64)
    rows = rows.assign(rolling_mean=np.nanmean(week, axis=1), rolling_std=np.nanstd(week, axis=1, ddof=1))
    train, test = (rows[rows["split"] == part] for part in ("train", "test"))
    model = ObliviousBooster(depth, iterations, LEARNING_RATE)
    try:
        model.fit(train[features].to_numpy(dtype=np.float64), train[TARGETS].to_numpy(dtype=np.float64), tuple(features.index(c) for c in categories))
    except (ValueError, ArithmeticError, np.linalg.LinAlgError) as error:
        log.warning("fit of %s with %s features failed: %s", series, name, error)
        return pd.DataFrame(columns=[field.split()[0] for field in PREDICTIONS.split(", ")])
    forecast = model.predict(test[features].to_numpy(dtype=np.float64))
    return pd.DataFrame({"series_id": series, "feature_set": name, "origin": np.repeat(test["origin"].to_numpy(), HORIZON),
                         "h": np.tile(np.arange(HORIZON, dtype=np.int32), len(test)), "yhat": forecast.ravel()})


def feature_set_comparison(spark: SparkSession, data_dir: str, as_of: dt.datetime = CURRENT_AS_OF,
                           depth: int = DEFAULT_DEPTH, iterations: int = 100) -> DataFrame:
    """Hold-out errors of every series' monthly model with each set of features.

    A lag before the last 24 hours may be missing: it is an unknown value to the model, and no day is left out for it.
    """
    frame = monthly_frame(spark, data_dir, as_of, n_lags=WEEK_HOURS)
    rows = frame["rows"]
    days = rows.groupBy("series_id").agg(F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test"))
    days = days.filter((F.col("n_train") >= MIN_TRAIN_ORIGINS) & (F.col("n_test") >= 1))
    inputs = (rows.join(days.select("series_id"), "series_id").drop(*[c for c in rows.columns if c.startswith("actual_")])
              .select("*", *calendar_columns("origin", ("quarter", "week")), F.explode(F.array(*map(F.lit, FEATURE_SETS))).alias("feature_set")))
    forecast = spread(inputs, "series_id", "feature_set").groupBy("series_id", "feature_set").applyInPandas(lambda group: _forecast(group, depth, iterations), PREDICTIONS)
    scored = (forecast.join(frame["params"].select("series_id", "const", "best_lambda"), "series_id")
              .withColumn("p", floor_count(inv_boxcox("yhat", "const", "best_lambda")))
              .join(long_actuals(rows), ["series_id", "origin", "h"])).checkpoint()
    errors = metrics.overall(scored, ["feature_set"]).select("series_id", "feature_set", *[F.col(m).alias(f"{m}_test") for m in ("rmse", "mae", "mape", "r2")])
    return errors.join(days, "series_id").select("series_id", "feature_set", "n_train", "n_test", "rmse_test", "mae_test", "mape_test", "r2_test")
