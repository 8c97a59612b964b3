"""Model-ready feature rows at daily forecast origins.

A feature row of origin ``D`` holds the non-working flag, month, weekday and
hour of ``D``, the 24 facts before it (``lag_1`` .. ``lag_24``) and, for
training, the 24 facts from ``D`` on (``fact_0`` .. ``fact_23``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.calendar import calendar_parts, with_nonwork_flag

N_LAGS = 24
HORIZON = 24
LAGS = [f"lag_{i}" for i in range(1, N_LAGS + 1)]
TARGETS = [f"fact_{h}" for h in range(HORIZON)]
CALENDAR = ["weekend", "month", "weekday", "hour"]
FEATURES = CALENDAR + LAGS


def calendar_columns(ts: str = "date_start", parts: tuple[str, ...] = ("month", "weekday", "hour")) -> list:
    """Calendar attributes of ``ts``: any of those in ``calendar_parts``."""
    found = calendar_parts(ts)
    return [found[part].alias(part) for part in parts]


def block_rows(hourly: DataFrame, cols: dict[str, str], target_hour: int = 0, n_lags: int = N_LAGS,
               horizon: int = HORIZON, lag_col: str | None = None) -> DataFrame:
    """Origin rows from 24-hour blocks starting at ``target_hour``.

    Each series' hours are grouped into blocks ``[origin, origin + 24 h)``; one
    aggregate gives every block's values by position, named
    ``{cols[col]}_{h}`` (NULL where the hour is missing).  Lags of ``lag_col``
    come from earlier blocks and targets beyond 24 hours from later ones,
    through frames over the block index.  Work is one pass over the hours plus one window over
    blocks (one row per series and day); the series partitioning of ``hourly``
    is reused, so nothing is shuffled again.  Returns ``series_id, origin,
    lag_1..lag_n`` and the values of hours ``0..horizon-1``.
    """
    lag_col = lag_col or next(iter(cols))
    rel = F.floor(F.unix_seconds("date_start") / 3600) - target_hour
    placed = (hourly.select("series_id", rel.alias("_rel"), *cols)
              .select("series_id", F.floor(F.col("_rel") / 24).alias("_b"),
                      F.pmod(F.col("_rel"), F.lit(24)).cast("int").alias("_pos"), *cols))
    aggs = [F.max(F.when(F.col("_pos") == h, F.col(c))).alias(f"{p}_{h}") for c, p in cols.items() for h in range(24)]
    blocks = placed.groupBy("series_id", "_b").agg(*aggs)
    by_block = Window.partitionBy("series_id").orderBy("_b")

    def hour(name: str, h: int):
        """The value ``h`` hours after the origin (before it if negative)."""
        block, at = divmod(h, 24)
        value = F.col(f"{name}_{at}")
        return F.max(value).over(by_block.rangeBetween(block, block)) if block else value

    lags = [hour(cols[lag_col], -i).alias(f"lag_{i}") for i in range(1, n_lags + 1)]
    origin = F.timestamp_seconds((F.col("_b") * 24 + target_hour) * 3600)
    targets = [hour(name, h).alias(f"{name}_{h}") for name in cols.values() for h in range(horizon)]
    return blocks.select("series_id", origin.alias("origin"), *lags, *targets)


def feature_table(dense: DataFrame, calendar: DataFrame, target_hour: int = 0,
                  n_lags: int = N_LAGS, horizon: int = HORIZON, rolling: int | None = None,
                  parts: tuple[str, ...] = ("month", "weekday", "hour")) -> DataFrame:
    """Complete feature rows at hour ``target_hour`` of every day.

    A row exists only when all lags and targets are known facts; lags and
    targets come from 24-hour blocks (``block_rows``), then the calendar lookup
    (broadcast, one row per day) follows.  ``rolling`` adds ``rolling_mean`` and
    ``rolling_std`` (sample deviation) of so many hours before the origin, which
    must all be known too.  ``parts`` are the calendar attributes, for example ``quarter`` and ``week`` besides the usual ones.
    """
    if rolling is not None and rolling <= 1:
        raise ValueError("rolling window needs more than one hour")
    before = [f"lag_{i}" for i in range(1, max(n_lags, rolling or 0) + 1)]
    lags, targets = before[:n_lags], [f"fact_{h}" for h in range(horizon)]
    rows = (block_rows(dense, {"fact": "fact"}, target_hour, len(before), horizon)
            .dropna(subset=before + targets).withColumnRenamed("origin", "date_start"))
    extra = []
    if rolling:
        window = F.array(*before[:rolling])
        rows = rows.withColumn("rolling_mean", F.aggregate(window, F.lit(0.0), lambda total, x: total + x) / rolling)
        squares = F.aggregate(window, F.lit(0.0), lambda total, x: total + (x - F.col("rolling_mean")) * (x - F.col("rolling_mean")))
        rows = rows.withColumn("rolling_std", F.sqrt(squares / (rolling - 1)))
        extra = ["rolling_mean", "rolling_std"]
    rows = with_nonwork_flag(rows, calendar)
    return rows.select("series_id", "date_start", "weekend", *calendar_columns(parts=parts), *lags, *extra, *targets)


def append_origin(series: DataFrame, calendar: DataFrame, as_of: dt.datetime,
                  n_lags: int = N_LAGS) -> DataFrame:
    """Feature row of the next origin ``D`` (``as_of`` truncated to the day), no targets.

    Only the last ``n_lags`` hours are read (the filter reaches the scan) and
    folded per series with conditional aggregates; a series missing any of
    those hours gives no row.
    """
    d = dt.datetime(as_of.year, as_of.month, as_of.day)
    lo = d - dt.timedelta(hours=n_lags)
    recent = series.filter((F.col("date_start") >= F.lit(lo)) & (F.col("date_start") < F.lit(d)))
    aggs = [F.max(F.when(F.col("date_start") == F.lit(d - dt.timedelta(hours=i)), F.col("fact")))
            .alias(f"lag_{i}") for i in range(1, n_lags + 1)]
    rows = (recent.groupBy("series_id").agg(F.count("fact").alias("_n"), *aggs)
            .filter(F.col("_n") == n_lags).drop("_n")
            .withColumn("origin", F.lit(d)))
    rows = with_nonwork_flag(rows, calendar, ts="origin")
    return rows.select("series_id", "origin", "weekend", *calendar_columns("origin"),
                       *[f"lag_{i}" for i in range(1, n_lags + 1)])


def flatten_forecast(matrix: DataFrame, prefix: str = "fact_", horizon: int = HORIZON,
                     origin: str = "date_start") -> DataFrame:
    """Origin x horizon matrix back to hourly rows: ``date_start = origin + h hours``."""
    arr = F.array(*[F.col(f"{prefix}{h}") for h in range(horizon)])
    return (matrix.select("series_id", F.col(origin).alias("origin"), F.posexplode(arr).alias("h", "value"))
            .select("series_id", "origin", F.col("h").cast("int").alias("h"),
                    F.timestamp_add("HOUR", F.col("h"), F.col("origin")).alias("date_start"), "value"))


def time_split_summary(features: DataFrame, split: dt.datetime) -> DataFrame:
    """Origins per series in the train part (``<= split - 1 h``) and the test part, with shares."""
    part = F.when(F.col("date_start") <= F.lit(split - dt.timedelta(hours=1)), "train").otherwise("test")
    counts = features.groupBy("series_id", part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("series_id"))
    return counts.select("series_id", "part", "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))
