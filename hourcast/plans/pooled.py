"""A day-ahead forecast for every series from one model, also for series that are too young for their own.

Series differ by orders of magnitude, so the model sees each day relative to the day
before: lags are divided by their mean, and it predicts the change from the same hour a day earlier, in that unit.
What it learns from long series then holds for a series that has a single day of history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import session
from hourcast.functions.calendar import with_nonwork_flag
from hourcast.functions.periods import periods
from hourcast.functions.transforms import floor_count
from hourcast.models.booster import ObliviousBooster
from hourcast.models.pooled import fit_pooled
from hourcast.operators import metrics
from hourcast.operators.dense import dense_series
from hourcast.operators.features import CALENDAR, HORIZON, LAGS, TARGETS, feature_table
from hourcast.plans import store as st
from hourcast.plans.cleaning import artifact_root
from hourcast.plans.modelling import CURRENT_AS_OF, model_inputs

RATIOS = [f"ratio_{i}" for i in range(1, len(LAGS) + 1)]
CHANGES = [f"change_{h}" for h in range(HORIZON)]
FEATURES = [*CALENDAR, "weekend_before", *RATIOS]


def _before(h: int) -> str:
    """The fact 24 hours before hour ``h`` of the forecast."""
    return f"lag_{len(LAGS) - h}"


def relative_rows(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Feature rows with lags as shares of their mean, and targets (if there are any) as changes in the same unit."""
    unit = sum(F.col(lag) for lag in LAGS) / len(LAGS) + 1
    rows = rows.withColumn("unit", unit).withColumn("day_before", F.date_sub("date_start", 1))
    rows = with_nonwork_flag(rows, calendar, ts="day_before", name="weekend_before")
    ratios = [(F.col(lag) / F.col("unit")).alias(r) for lag, r in zip(LAGS, RATIOS)]
    changes = [((F.col(t) - F.col(_before(h))) / F.col("unit")).alias(CHANGES[h]) for h, t in enumerate(TARGETS) if t in rows.columns]
    return rows.select("*", *ratios, *changes)


def forecast(rows: DataFrame, models: DataFrame) -> DataFrame:
    """24 hourly forecasts, whole numbers of at least 0, for every row of ``relative_rows`` from the one model in ``models``."""
    saved = models.select("model").first()
    if saved is None:
        return rows.sparkSession.createDataFrame([], "series_id string, origin timestamp, h int, p double")
    sent = rows.sparkSession.sparkContext.broadcast(bytes(saved["model"]))
    last_day = [_before(h) for h in range(HORIZON)]

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = ObliviousBooster.from_bytes(sent.value)
        for part in parts:
            change = model.predict(part[FEATURES].to_numpy(dtype=np.float64))
            level = part[last_day].to_numpy(dtype=np.float64) + change * part[["unit"]].to_numpy()
            yield pd.DataFrame({"series_id": np.repeat(part["series_id"].to_numpy(), HORIZON), "origin": np.repeat(part["date_start"].to_numpy(), HORIZON),
                                "h": np.tile(np.arange(HORIZON, dtype=np.int32), len(part)), "p": level.ravel()})

    columns = ["series_id", "date_start", "unit", *dict.fromkeys([*FEATURES, *last_day])]
    return rows.select(*columns).mapInPandas(score, "series_id string, origin timestamp, h int, p double").withColumn("p", floor_count(F.col("p")))


def pooled_forecaster(spark: SparkSession, data_dir: str, as_of: dt.datetime = CURRENT_AS_OF, current: bool = False) -> DataFrame:
    """Fit one model to all series before the last full month, save it, and score it on that month per series.

    Series without any training origin are scored too.  ``naive_mape`` is the error of repeating the day before.
    """
    session.work_dir(spark)
    p = periods(as_of)
    facts, calendar = model_inputs(spark, data_dir, current)
    table = feature_table(dense_series(facts.filter(F.col("date_start") < F.lit(p["end"]))), calendar)
    rows = relative_rows(table, calendar).checkpoint()
    train, test = rows.filter(F.col("date_start") < F.lit(p["split"])), rows.filter(F.col("date_start") >= F.lit(p["split"]))
    path, version = artifact_root(spark, data_dir, "model_pooled"), p["end"].date()
    model = fit_pooled(train, FEATURES, CHANGES)
    fitted = [("pooled", version, model.to_bytes())] if model else []
    saved = spark.createDataFrame(fitted, "model_name string, version date, model binary")
    st.save_artifact(saved, path, key=("model_name",))
    actual = test.select("series_id", F.col("date_start").alias("origin"), F.posexplode(F.array(*[F.struct(F.col(t).alias("y"), F.col(_before(h)).alias("naive")) for h, t in enumerate(TARGETS)])).alias("h", "day"))
    scored = forecast(test, saved).join(actual.select("series_id", "origin", "h", "day.*"), ["series_id", "origin", "h"]).checkpoint()
    errors = metrics.overall(scored, rounded=False).select("series_id", F.col("n_origins").alias("n_test"), "mae", "mape", "rmse")
    naive = scored.groupBy("series_id").agg(F.avg(F.try_divide(F.abs(F.col("y") - F.col("naive")), F.col("y") + 1)).alias("naive_mape"))
    seen = train.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_train"))
    return errors.join(naive, "series_id").join(seen, "series_id", "left").select(
        "series_id", F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"), "n_test", "mae", "mape", "rmse", "naive_mape")
