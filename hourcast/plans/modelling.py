"""Monthly model jobs and daily forecasting.

Monthly run for the model of month ``end`` (month start of ``as_of``): history
before ``end`` is cleaned against its seasonal profile, Box-Cox transformed,
and turned into feature rows at midnight origins (24 lags, 24 targets).
Origins before ``split = end - 1 month`` train the model; origins in
``[split, end - 24 h]`` test it.  Predictions are inverted, negatives set to 0
and floored; actuals are the cleaned facts.

Artifacts -- profile, Box-Cox parameters and models -- are tables partitioned
by version (the model month) in the work folder, so the daily jobs load them
with partition pruning.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import session
from hourcast.functions.calendar import weekday, with_nonwork_flag
from hourcast.functions.periods import month_start, periods
from hourcast.functions.transforms import boxcox, floor_count, inv_boxcox
from hourcast.models.forecaster import TARGETS, fit_models, predict_staged
from hourcast.operators import boxcox as bc, metrics, profile as pf, trials
from hourcast.operators.dense import dense_series
from hourcast.operators.features import HORIZON, LAGS, block_rows
from hourcast.plans import store as st
from hourcast.plans.cleaning import artifact_root
from hourcast.sources import series as sr, tables

log = logging.getLogger(__name__)

CURRENT_AS_OF = dt.datetime(2025, 3, 25)
DEFAULT_DEPTH = 6        # used when no tuned parameters exist for a series
DEFAULT_ITERATIONS = 400
GRID_DEPTHS = [2, 4, 6]
GRID_ITERATIONS = [200, 400, 600, 800, 1000, 1200]
ACTUALS = [f"actual_{h}" for h in range(HORIZON)]
MIN_TRAIN_ORIGINS = 2


def model_inputs(spark: SparkSession, data_dir: str, current: bool = False):
    store = st.input_table(spark, data_dir, "series_store", current)
    config = tables.read(spark, data_dir, "series_config").select("series_id")
    cal = sr.load_calendar(tables.read(spark, data_dir, "nonwork_days"))
    return sr.input_series(store).join(config, "series_id", "left_semi"), cal


def origin_rows(values: DataFrame, cal: DataFrame, with_targets: bool = True, n_lags: int = len(LAGS)) -> DataFrame:
    """Feature rows at midnight origins from ``(series_id, date_start, y, clean)``.

    Lags and targets are transformed values ``y``; ``actual_h`` are the cleaned
    facts.  Only rows with 24 lags and all targets are kept; lags before these are null where unknown.
    """
    hourly = dense_series(values.select("series_id", "date_start", "y", "clean"), values=("y", "clean"))
    names = {"y": "target", "clean": "actual"} if with_targets else {"y": "target"}
    blocks = block_rows(hourly, names, 0, n_lags, lag_col="y")
    earlier = [f"lag_{i}" for i in range(len(LAGS) + 1, n_lags + 1)]
    keep = LAGS + (TARGETS + ACTUALS if with_targets else [])
    rows = blocks.select("series_id", "origin", *keep, *earlier).dropna(subset=keep)
    rows = with_nonwork_flag(rows, cal, ts="origin")
    return rows.select("series_id", "origin", "weekend", F.month("origin").cast("int").alias("month"),
                       weekday("origin").alias("weekday"), F.hour("origin").cast("int").alias("hour"),
                       *LAGS, *earlier, *((TARGETS + ACTUALS) if with_targets else []))


def monthly_frame(spark: SparkSession, data_dir: str, as_of: dt.datetime, n_period: int = 1,
                  fit_scope: str = "history", current: bool = False, n_lags: int = len(LAGS)) -> dict:
    """Cleaned, transformed feature rows of the monthly model, with its fitted artifacts.

    ``fit_scope`` chooses the hours the profile and Box-Cox λ are fitted on:
    ``"history"`` (all hours before the model month) or ``"train"`` (hours
    before the split only, so nothing of the test month leaks into them).
    ``current`` reads the store as the jobs have updated it, not as delivered.
    """
    session.work_dir(spark)
    p = periods(as_of, n_period)
    hist, cal = model_inputs(spark, data_dir, current)
    hist = hist.filter(F.col("date_start") < F.lit(p["end"]))
    fit_hours = hist if fit_scope == "history" else hist.filter(F.col("date_start") < F.lit(p["split"]))
    if fit_scope == "history":
        cleaned = pf.replace_outliers(hist, cal)
    else:
        cleaned = pf.replace_with_profile(hist, pf.seasonal_profile(fit_hours, cal), cal)
    # kept, as the fit of λ and the feature rows read it several times
    cleaned = cleaned.select("series_id", "date_start", F.col("fact_clean").alias("clean")).checkpoint()
    fit_clean = cleaned if fit_scope == "history" else cleaned.filter(F.col("date_start") < F.lit(p["split"]))
    params = bc.boxcox_fit(fit_clean.withColumnRenamed("clean", "fact")).checkpoint()
    values = (cleaned.join(params, "series_id")
              .withColumn("y", boxcox("clean", "const", "best_lambda")))
    rows = origin_rows(values, cal, n_lags=n_lags)
    split = F.when(F.col("origin") < F.lit(p["split"]), "train").otherwise("test")
    rows = rows.withColumn("split", split).checkpoint()
    first = hist.groupBy("series_id").agg(F.min("date_start").alias("date_start_train"))
    return {"periods": p, "rows": rows, "params": params, "first": first,
            "profile": pf.seasonal_profile(fit_hours, cal), "calendar": cal}


def long_actuals(rows: DataFrame) -> DataFrame:
    arr = F.array(*[F.col(a) for a in ACTUALS])
    return rows.select("series_id", "origin", "split", F.posexplode(arr).alias("h", "y"))


def scored(pred: DataFrame, rows: DataFrame, params: DataFrame) -> DataFrame:
    """Predictions on the count scale next to cleaned actuals."""
    p = (pred.join(params.select("series_id", "const", "best_lambda"), "series_id")
         .withColumn("p", floor_count(inv_boxcox("yhat", "const", "best_lambda"))))
    return p.join(long_actuals(rows), ["series_id", "origin", "h"]).select(
        "series_id", "depth", "iter", "origin", "h", "split", "y", "p")


def _metric_table(scores: DataFrame, frame: dict) -> DataFrame:
    m = metrics.overall(scores, ["depth", "iter", "split"])
    cols = []
    for part in ("train", "test"):
        for name in ("rmse", "mae", "mape", "r2"):
            cols.append(F.max(F.when(F.col("split") == part, F.col(name))).alias(f"{name}_{part}"))
    n = [F.max(F.when(F.col("split") == part, F.col("n_origins"))).alias(f"n_{part}") for part in ("train", "test")]
    wide = (m.groupBy("series_id", "depth", "iter").agg(*cols, *n)
            .filter((F.col("n_train") >= MIN_TRAIN_ORIGINS) & (F.col("n_test") >= 1)))
    p = frame["periods"]
    return (wide.join(frame["first"], "series_id")
            .select(trials.model_name(F.col("series_id"), p["end"]).alias("model_name"),
                    F.col("series_id").alias("techn_proc"), "date_start_train",
                    F.lit(p["date_end_train"]).alias("date_end_train"),
                    F.lit(p["date_start_test"]).alias("date_start_test"),
                    F.lit(p["date_end_test"]).alias("date_end_test"),
                    "depth", "iter", *[c for part in ("train", "test")
                                       for c in (f"rmse_{part}", f"mae_{part}", f"mape_{part}", f"r2_{part}")]))


def evaluate(spark: SparkSession, data_dir: str, as_of: dt.datetime, depth, iterations,
             counts: list[int] | None = None, fit_scope: str = "history", current: bool = False,
             frame: dict | None = None) -> tuple[dict, DataFrame, DataFrame]:
    frame = frame or monthly_frame(spark, data_dir, as_of, fit_scope=fit_scope, current=current)
    train = frame["rows"].filter(F.col("split") == "train")
    models = fit_models(train, depth, iterations).checkpoint()
    pred = predict_staged(frame["rows"], models, counts)
    # scored once: several aggregates read it
    return frame, models, scored(pred, frame["rows"], frame["params"]).checkpoint()


def _save_artifacts(spark: SparkSession, data_dir: str, frame: dict, models: DataFrame, kind: str = "") -> None:
    """Save each fitted series' model with the profile and Box-Cox parameters it was fitted on."""
    version = F.lit(frame["periods"]["end"].date())
    fitted = models.select("series_id").distinct()
    frame = frame | {k: frame[k].join(fitted, "series_id", "left_semi") for k in ("profile", "params")}
    st.save_artifact(frame["profile"].withColumn("version", version), artifact_root(spark, data_dir, "profile" + kind))
    st.save_artifact(frame["params"].select("series_id", "n", "const", "best_lambda").withColumn("version", version),
                     artifact_root(spark, data_dir, "boxcox" + kind))
    st.save_artifact(models.select("series_id", "depth", "iterations", "n_train", "model").withColumn("version", version),
                     artifact_root(spark, data_dir, "model" + kind))


def train_evaluate(spark: SparkSession, data_dir: str, as_of: dt.datetime = CURRENT_AS_OF,
                   depth: int = DEFAULT_DEPTH, iterations: int = DEFAULT_ITERATIONS,
                   fit_scope: str = "history") -> DataFrame:
    """Monthly hold-out run per series: train and test metrics of one parameter set.

    The profile, Box-Cox parameters and model are saved keyed by series and
    month.  ``fit_scope="train"`` fits profile and λ on training hours only.
    """
    frame, models, scores = evaluate(spark, data_dir, as_of, depth, iterations, fit_scope=fit_scope)
    _save_artifacts(spark, data_dir, frame, models, "_holdout")
    out = _metric_table(scores, frame)
    return out.drop("depth", "iter")


def predict(spark: SparkSession, data_dir: str, as_of: dt.datetime = CURRENT_AS_OF,
            depth: int = DEFAULT_DEPTH, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Train and test origin predictions of the monthly model, per horizon hour."""
    _, _, scores = evaluate(spark, data_dir, as_of, depth, iterations)
    n = {part: F.count_distinct(F.when(F.col("split") == part, F.col("origin"))) for part in ("train", "test")}
    enough = scores.groupBy("series_id").agg(n["train"].alias("a"), n["test"].alias("b")).filter((F.col("a") >= MIN_TRAIN_ORIGINS) & (F.col("b") >= 1))
    return scores.join(enough, "series_id", "left_semi").select("series_id", "origin", F.col("h").cast("int"), "split",
                         F.timestamp_add("HOUR", F.col("h"), F.col("origin")).alias("date_start"),
                         F.col("y").alias("actual"), F.col("p").alias("predicted"))


def fit_forecaster(spark: SparkSession, data_dir: str, as_of: dt.datetime = CURRENT_AS_OF,
                   depth: int = DEFAULT_DEPTH, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Fit one multi-output model per series on its training origins; one row per model."""
    frame = monthly_frame(spark, data_dir, as_of)
    models = fit_models(frame["rows"].filter(F.col("split") == "train"), depth, iterations)
    return models.select("series_id", trials.model_name(F.col("series_id"), frame["periods"]["end"]).alias("model_name"),
                         "depth", "iterations", "n_train", "fit_seconds",
                         F.length("model").alias("model_bytes"))


def monthly_tuning(spark: SparkSession, data_dir: str, as_of: dt.datetime = CURRENT_AS_OF,
                   depths: list[int] = GRID_DEPTHS, iterations: list[int] = GRID_ITERATIONS,
                   current: bool = False, frame: dict | None = None) -> DataFrame:
    """Grid search over depth and iterations per series, time split only.

    One fit per series and depth with the largest iteration count; smaller
    counts are prefixes of it, scored from staged predictions.  ``time`` is the
    whole seconds the fit took to reach that many trees.  Trials are written to
    tuning_trials (keyed by model_name, depth, iter) and each tuned model's
    winner replaces its rows in best_trials.  ``frame`` is the month's ``monthly_frame`` if the caller has it.
    """
    frame, models, scores = evaluate(spark, data_dir, as_of, list(depths), max(iterations), list(iterations), current=current, frame=frame)
    out = _metric_table(scores, frame)
    elapsed = models.select("series_id", "depth", F.posexplode("elapsed").alias("i", "secs"))
    elapsed = elapsed.select("series_id", "depth", (F.col("i") + 1).alias("iter"),
                             F.floor("secs").cast("int").alias("time"))
    res = (out.join(elapsed.withColumnRenamed("series_id", "techn_proc"), ["techn_proc", "depth", "iter"])
           .select(*trials.TRIAL_COLUMNS)).checkpoint()
    work = session.dataset_dir(spark, data_dir)
    tuning_t = st.trials_table(spark, work, data_dir, "tuning_trials")
    best_t = st.trials_table(spark, work, data_dir, "best_trials")
    tuning_t.write(trials.upsert_trials(tuning_t.read(), res))
    new_trials = tuning_t.read()
    names = res.select("model_name").distinct()
    kept = best_t.read().join(names, "model_name", "left_anti")
    winners = trials.best_trial(new_trials.join(names, "model_name", "left_semi"))
    best_t.write(kept.unionByName(winners))
    return res


def publish(spark: SparkSession, data_dir: str, as_of: dt.datetime, params: DataFrame,
            holdout: bool = True, current: bool = False, frame: dict | None = None) -> DataFrame | None:
    """Hold-out scores per horizon hour with per-series parameters, then refit on all history and save.

    ``params`` holds ``series_id, depth, iter``.  Returns the hold-out score
    rows; ``holdout=False`` only refits and saves (returns None).  ``frame`` is as in ``monthly_tuning``.
    """
    frame = frame or monthly_frame(spark, data_dir, as_of, current=current)
    p = frame["periods"]
    prm = params.select("series_id", F.col("depth").cast("int"), F.col("iter").cast("int").alias("iterations"))
    rows = frame["rows"].join(prm, "series_id")
    if not holdout:
        _save_artifacts(spark, data_dir, frame, fit_models(rows).checkpoint())
        return None
    hold = fit_models(rows.filter(F.col("split") == "train")).checkpoint()
    sc = scored(predict_staged(frame["rows"], hold), frame["rows"], frame["params"]).checkpoint()
    bounds = [F.col("date_start_train"), F.lit(p["date_end_train"]).alias("date_end_train"),
              F.lit(p["date_start_test"]).alias("date_start_test"), F.lit(p["date_end_test"]).alias("date_end_test")]
    by_h = metrics.by_horizon(sc.filter(F.col("split") == "test"))
    holdout = (by_h.join(frame["first"], "series_id")
               .select(trials.model_name(F.col("series_id"), p["end"]).alias("model_name"),
                       F.col("series_id").alias("techn_proc"), *bounds, "hour", "rmse", "mae", "mape", "r2")
               ).checkpoint()
    work = session.dataset_dir(spark, data_dir)
    st.save_artifact(holdout.withColumn("version", F.lit(p["end"].date())), f"{work}/scores_holdout", key=("model_name", "hour"))
    # refit on every origin before the model month and save the artifacts the daily jobs use
    full = fit_models(rows).checkpoint()
    _save_artifacts(spark, data_dir, frame, full)
    fit_sc = scored(predict_staged(frame["rows"], full), frame["rows"], frame["params"]).checkpoint()
    refit = (metrics.by_horizon(fit_sc).join(frame["first"], "series_id")
             .select(trials.model_name(F.col("series_id"), p["end"]).alias("model_name"),
                     F.col("series_id").alias("techn_proc"), F.col("date_start_train").alias("date_start"),
                     F.lit(p["date_end_test"]).alias("date_end"), F.lit(p["date_start_plan"]).alias("date_start_plan"),
                     F.lit(p["date_end_plan"]).alias("date_end_plan"), "hour", "rmse", "mae", "mape", "r2"))
    st.save_artifact(refit.withColumn("version", F.lit(p["end"].date())), f"{work}/scores_refit", key=("model_name", "hour"))
    failed = prm.join(full.select("series_id"), "series_id", "left_anti").select("series_id")
    st.save_artifact(failed.withColumn("version", F.lit(p["end"].date())), f"{work}/refit_failures")
    n_failed = failed.count()
    if n_failed:
        log.warning("refit for %s failed for %d series (see refit_failures)", p["end"].date(), n_failed)
    return holdout


def refit_publish(spark: SparkSession, data_dir: str, as_of: dt.datetime = CURRENT_AS_OF, current: bool = False) -> DataFrame:
    """Monthly publish with the tuned parameters found in best_trials for this month's models.

    ``current`` takes facts and winners as earlier jobs have written them.
    """
    p = periods(as_of)
    session.work_dir(spark)
    best = st.input_table(spark, data_dir, "best_trials", current)
    config = tables.read(spark, data_dir, "series_config")
    params = trials.best_params(config, best, p["end"]).checkpoint()
    if params.isEmpty():
        return publish_empty(spark)
    return publish(spark, data_dir, as_of, params, current=current)


def publish_empty(spark: SparkSession) -> DataFrame:
    schema = ("model_name string, techn_proc string, date_start_train timestamp, date_end_train timestamp, "
              "date_start_test timestamp, date_end_test timestamp, hour int, rmse double, mae double, "
              "mape double, r2 double")
    return spark.createDataFrame([], schema)


def _saved(spark: SparkSession, data_dir: str, kind: str, month: dt.datetime) -> DataFrame | None:
    path = artifact_root(spark, data_dir, kind)
    return st.load_artifact(spark, path, month.date()) if st.exists(spark, path) else None


def ensure_artifacts(spark: SparkSession, data_dir: str, as_of: dt.datetime, current: bool = False) -> dict:
    """Saved artifacts of ``as_of``'s month; series without a saved model are refitted first.

    Tuned parameters come from best_trials when present, else the defaults.
    """
    month = month_start(as_of)
    config = tables.read(spark, data_dir, "series_config").select("series_id")
    models = _saved(spark, data_dir, "model", month)
    missing = config if models is None else config.join(models.select("series_id"), "series_id", "left_anti")
    if not missing.isEmpty():
        best = trials.best_params(tables.read(spark, data_dir, "series_config"),
                                  st.input_table(spark, data_dir, "best_trials", current), month)
        params = (missing.join(best.select("series_id", "depth", "iter"), "series_id", "left")
                  .select("series_id", F.coalesce("depth", F.lit(DEFAULT_DEPTH)).alias("depth"),
                          F.coalesce("iter", F.lit(DEFAULT_ITERATIONS)).alias("iter")))
        publish(spark, data_dir, as_of, params, holdout=False, current=current)
    return {k: _saved(spark, data_dir, k, month) for k in ("model", "profile", "boxcox")}


def _transformed(values: DataFrame, art: dict, cal: DataFrame) -> DataFrame:
    prof = art["profile"]
    clean = pf.replace_with_profile(values, prof, cal).select("series_id", "date_start",
                                                              F.col("fact_clean").alias("clean"))
    return (clean.join(art["boxcox"].select("series_id", "const", "best_lambda"), "series_id")
            .withColumn("y", boxcox("clean", "const", "best_lambda")))


def backcast(spark: SparkSession, data_dir: str, as_of: dt.datetime = CURRENT_AS_OF, current: bool = False) -> DataFrame:
    """Predict every complete day of ``as_of``'s month so far with the saved monthly model."""
    art = ensure_artifacts(spark, data_dir, as_of, current)
    month = month_start(as_of)
    hist, cal = model_inputs(spark, data_dir, current)
    recent = hist.filter((F.col("date_start") >= F.lit(month - dt.timedelta(hours=24)))
                         & (F.col("date_start") < F.lit(as_of)))
    values = _transformed(recent, art, cal)
    rows = origin_rows(values, cal).filter(
        (F.col("origin") >= F.lit(month)) & (F.col("origin") <= F.lit(as_of - dt.timedelta(hours=24))))
    rows = rows.withColumn("split", F.lit("backcast"))
    models = art["model"].select("series_id", "depth", "model")
    sc = scored(predict_staged(rows, models), rows, values.select("series_id", "const", "best_lambda").distinct())
    sc = sc.checkpoint()
    st.save_artifact(metrics.overall(sc).withColumn("version", F.lit(month.date())),
                     f"{session.dataset_dir(spark, data_dir)}/scores_backcast")
    return sc.select("series_id", F.timestamp_add("HOUR", F.col("h"), F.col("origin")).alias("date_start"),
                     F.col("y").alias("fact"), F.col("p").alias("predict"))


def forecast_next_day(spark: SparkSession, data_dir: str, as_of: dt.datetime = CURRENT_AS_OF,
                      write: bool = True, current: bool = False) -> DataFrame:
    """The 24 hourly values after ``as_of``'s day start, written into the store's ``predict``.

    ``current`` takes the last day's facts from the store as the fact jobs have
    refreshed it, not as delivered.
    """
    art = ensure_artifacts(spark, data_dir, as_of, current)
    d = dt.datetime(as_of.year, as_of.month, as_of.day)
    hist, cal = model_inputs(spark, data_dir, current)
    recent = hist.filter((F.col("date_start") >= F.lit(d - dt.timedelta(hours=24))) & (F.col("date_start") < F.lit(d)))
    values = _transformed(recent, art, cal)
    lags = [F.max(F.when(F.col("date_start") == F.lit(d - dt.timedelta(hours=i)), F.col("y"))).alias(f"lag_{i}")
            for i in range(1, 25)]
    feats = (values.groupBy("series_id").agg(F.count("y").alias("_n"), *lags)
             .filter(F.col("_n") == 24).drop("_n").withColumn("origin", F.lit(d)))
    feats = with_nonwork_flag(feats, cal, ts="origin").select(
        "series_id", "origin", "weekend", F.month("origin").cast("int").alias("month"),
        weekday("origin").alias("weekday"), F.hour("origin").cast("int").alias("hour"), *LAGS)
    models = art["model"].select("series_id", "depth", "model")
    pred = (predict_staged(feats, models)
            .join(art["boxcox"].select("series_id", "const", "best_lambda"), "series_id")
            .select("series_id", F.timestamp_add("HOUR", F.col("h"), F.col("origin")).alias("date_start"),
                    floor_count(inv_boxcox("yhat", "const", "best_lambda")).alias("predict"))).checkpoint()
    day = (F.col("date_start") >= F.lit(d)) & (F.col("date_start") < F.lit(d + dt.timedelta(hours=24)))
    stored = st.input_table(spark, data_dir, "series_store", current).filter(day).groupBy("series_id", "date_start").agg(F.max("fact").alias("fact"))
    out = pred.join(stored, ["series_id", "date_start"], "left").select("series_id", "date_start", "fact", "predict")
    if write:
        store_t = st.store_table(spark, session.dataset_dir(spark, data_dir), data_dir)
        store_t.update(pred, ["series_id", "date_start"], ["predict"], insert=True)
    return out
