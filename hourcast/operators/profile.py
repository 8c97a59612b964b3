"""Calendar-aware seasonal profiles and outlier replacement.

A profile groups each series' hourly facts by (non-working flag, month, hour)
-- or any other calendar grouping -- and keeps the count, mean, median and the
1, 2, 25, 75, 98 and 99 % quantiles (linear interpolation ``a + (b - a)·frac``
between the exact order statistics around position ``(n - 1)·p``).

Outliers lie strictly outside ``[q25 - k·IQR, q75 + k·IQR]`` of their group and
are replaced by the group median rounded half-to-even.  When the profile is
fitted on the same hours it cleans, the statistics are computed as window
aggregates over the group, so the data is shuffled once and never joined back.
Groups hold one series' hours of one calendar cell: bounded by the history
span, never by raw volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.calendar import weekday, with_nonwork_flag

# Profile statistics in stored column order, with their quantile level.
QUANTILES = [("fact_median", 0.5), ("fact_q25", 0.25), ("fact_q75", 0.75), ("fact_q2", 0.02),
             ("fact_q98", 0.98), ("fact_q1", 0.01), ("fact_q99", 0.99)]
STATS = ["fact_count", "fact_mean"] + [name for name, _ in QUANTILES]
DEFAULT_GROUPS = ["weekend", "month", "hour"]
K_DEFAULT = 1.5


def with_groups(series: DataFrame, calendar: DataFrame | None, groups: list[str]) -> DataFrame:
    """Add the calendar grouping columns named in ``groups`` derived from ``date_start``."""
    out = series
    if "weekend" in groups:
        out = with_nonwork_flag(out, calendar)
    parts = {"year": F.year, "quarter": F.quarter, "month": F.month, "week": F.weekofyear,
             "hour": F.hour}
    for g in groups:
        if g == "weekday":
            out = out.withColumn(g, weekday("date_start"))
        elif g in parts:
            out = out.withColumn(g, parts[g]("date_start").cast("int"))
    return out


def _ranked(keyed: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Rows of each group with their 1-based rank by value and the group size."""
    w = Window.partitionBy(*keys).orderBy(F.col(col))
    return (keyed.filter(F.col(col).isNotNull())
            .withColumn("_rn", F.row_number().over(w))
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))))


def _quantile_parts(p: float) -> tuple[Column, Column, Column]:
    """Ranks of the two order statistics around position ``(n - 1)·p`` and the fraction between."""
    pos = (F.col("_n") - 1) * F.lit(p)
    lo = F.floor(pos)
    return lo + 1, F.least(lo + 2, F.col("_n")), pos - lo


def _exact_stat_aggs(col: str) -> list[Column]:
    """Profile statistics over ranked rows: ``a + (b - a)·frac`` from exact order statistics."""
    out = [F.count(col).cast("long").alias("fact_count"), F.avg(col).alias("fact_mean")]
    for name, p in QUANTILES:
        r_lo, r_hi, frac = _quantile_parts(p)
        a = F.max(F.when(F.col("_rn") == r_lo, F.col(col)))
        b = F.max(F.when(F.col("_rn") == r_hi, F.col(col)))
        out.append((a + (b - a) * F.first(frac)).alias(name))
    return out


def seasonal_profile(series: DataFrame, calendar: DataFrame | None = None,
                     groups: list[str] = DEFAULT_GROUPS, exact: bool = True,
                     accuracy: int = 10000, col: str = "fact") -> DataFrame:
    """Profile rows ``(series_id, *groups, fact_count, fact_mean, ...)``.

    Exact quantiles interpolate between exact order statistics found by a rank
    window over the group (a sort that spills, not an in-memory buffer); the
    aggregate reuses the window's partitioning, so there is one shuffle.
    ``exact=False`` uses ``percentile_approx`` (rank error at most
    ``1/accuracy`` of the group) in one partial aggregate, for very many series.
    """
    keyed = with_groups(series, calendar, groups)
    keys = ["series_id", *groups]
    if exact:
        return _ranked(keyed, keys, col).groupBy(*keys).agg(*_exact_stat_aggs(col))
    levels = [p for _, p in QUANTILES]
    agg = keyed.groupBy(*keys).agg(F.count(col).alias("_n"), F.avg(col).alias("_m"),
                                   F.percentile_approx(F.col(col), levels, accuracy).alias("_q"))
    return agg.select(*keys, F.col("_n").cast("long").alias("fact_count"), F.col("_m").alias("fact_mean"),
                      *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(QUANTILES)])


def with_profile(series: DataFrame, calendar: DataFrame | None, groups: list[str] = DEFAULT_GROUPS) -> DataFrame:
    """Attach each hour's own group statistics as window aggregates (no join back)."""
    keys = ["series_id", *groups]
    ranked = _ranked(with_groups(series, calendar, groups), keys, "fact")
    w = Window.partitionBy(*keys)
    cols = [F.count("fact").over(w).cast("long").alias("fact_count"), F.avg("fact").over(w).alias("fact_mean")]
    for name, p in QUANTILES:
        r_lo, r_hi, frac = _quantile_parts(p)
        a = F.max(F.when(F.col("_rn") == r_lo, F.col("fact"))).over(w)
        b = F.max(F.when(F.col("_rn") == r_hi, F.col("fact"))).over(w)
        cols.append((a + (b - a) * frac).alias(name))
    return ranked.select(*[c for c in ranked.columns if c not in ("_rn", "_n")], *cols)


def outlier_flag(k: float = K_DEFAULT, col: str = "fact") -> Column:
    """Strictly outside the IQR fences; NULL fences (unseen group) never flag."""
    iqr = F.col("fact_q75") - F.col("fact_q25")
    below = F.col(col) < F.col("fact_q25") - F.lit(k) * iqr
    above = F.col(col) > F.col("fact_q75") + F.lit(k) * iqr
    return F.coalesce(below | above, F.lit(False))


def replace_expr(k: float = K_DEFAULT, stat: str = "fact_median", col: str = "fact",
                 exempt: Column | None = None) -> tuple[Column, Column]:
    """``(fact_clean, replaced)``: outliers take the group statistic rounded half-to-even."""
    flag = outlier_flag(k, col)
    if exempt is not None:
        flag = flag & ~exempt
    return F.when(flag, F.bround(F.col(stat), 0)).otherwise(F.col(col)), flag


def replace_outliers(series: DataFrame, calendar: DataFrame, k: float = K_DEFAULT,
                     groups: list[str] = DEFAULT_GROUPS, stat: str = "fact_median",
                     keep_year_of: dt.datetime | None = None, activate: bool = True) -> DataFrame:
    """Clean every hour against the profile of all hours of its series.

    ``keep_year_of``: hours in that date's year are never replaced (the
    current year is left as it is).  ``activate=False`` passes facts through.
    """
    prof = with_profile(series, calendar, groups)
    exempt = (F.year("date_start") == F.lit(keep_year_of.year)) if keep_year_of is not None else None
    clean, flag = replace_expr(k, stat, exempt=exempt)
    if not activate:
        clean, flag = F.col("fact"), F.lit(False)
    return prof.select("series_id", "date_start", "fact", clean.alias("fact_clean"), flag.alias("replaced"))


def replace_with_profile(series: DataFrame, profile: DataFrame, calendar: DataFrame,
                         k: float = K_DEFAULT, groups: list[str] = DEFAULT_GROUPS,
                         stat: str = "fact_median") -> DataFrame:
    """Clean hours with a profile fitted elsewhere; hours of unseen groups stay unchanged.

    The profile grows with the number of series, so the join is left to the
    planner (AQE broadcasts it at runtime when it is small).
    """
    keyed = with_groups(series, calendar, groups)
    joined = keyed.join(profile.select("series_id", *groups, *STATS), ["series_id", *groups], "left")
    clean, flag = replace_expr(k, stat)
    return joined.select("series_id", "date_start", "fact", clean.alias("fact_clean"), flag.alias("replaced"))


def group_size_histogram(series: DataFrame, calendar: DataFrame,
                         groups: list[str] = DEFAULT_GROUPS) -> DataFrame:
    """Rows falling into groups of each size: ``n_rows`` sums group sizes, not groups."""
    sizes = with_groups(series, calendar, groups).groupBy("series_id", *groups).agg(
        F.count(F.lit(1)).alias("group_size"))
    return sizes.groupBy("series_id", "group_size").agg(F.sum("group_size").cast("long").alias("n_rows"))


def outlier_report(series: DataFrame, calendar: DataFrame, groups: list[str] = DEFAULT_GROUPS) -> DataFrame:
    """Per series count and percent of facts outside four kinds of seasonal fences."""
    prof = with_profile(series, calendar, groups)
    f = F.col("fact")
    iqr = F.col("fact_q75") - F.col("fact_q25")
    conds = {
        "iqr15": (f < F.col("fact_q25") - 1.5 * iqr) | (f > F.col("fact_q75") + 1.5 * iqr),
        "iqr12": (f < F.col("fact_q25") - 1.2 * iqr) | (f > F.col("fact_q75") + 1.2 * iqr),
        "q1_q99": (f < F.col("fact_q1")) | (f > F.col("fact_q99")),
        "q2_q98": (f < F.col("fact_q2")) | (f > F.col("fact_q98")),
    }
    agg = prof.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"),
                                        *[F.count_if(c).alias(f"out_{k}") for k, c in conds.items()])
    cols = ["series_id", "n"]
    for k in conds:
        cols += [F.col(f"out_{k}"), (F.lit(100.0) * F.col(f"out_{k}") / F.col("n")).alias(f"pct_{k}")]
    return agg.select(*cols)
