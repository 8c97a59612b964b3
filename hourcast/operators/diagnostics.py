"""Series diagnostics as tables: decomposition, unit-root statistics, histograms, densities."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.operators.dense import by_series, lag_hours, lead_hours



def seasonal_decompose(dense: DataFrame, period: int = 24) -> DataFrame:
    """Additive decomposition with a centred moving-average trend (even period).

    trend(t) = (f(t - p/2) + f(t + p/2)) / 2p + Σ_{|k| < p/2} f(t + k) / p, NULL
    when any of the ``p + 1`` hours is missing.  seasonal = per-phase mean of
    ``fact - trend`` centred on zero; resid = the rest.  Phase statistics are
    window aggregates over the series partitioning, so nothing is joined back.
    """
    half = period // 2
    inner = by_series().rangeBetween(-(half - 1), half - 1)
    ends = lag_hours("fact", half) + lead_hours("fact", half)
    trend = F.when(F.count("fact").over(inner) == period - 1,
                   ends / (2.0 * period) + F.sum("fact").over(inner) / float(period))
    t = dense.select("series_id", "date_start", "fact", "known", trend.alias("trend"),
                     (F.hour("date_start") if period == 24 else
                      (F.floor(F.unix_seconds("date_start") / 3600) % period)).cast("int").alias("phase"))
    t = t.filter("known")
    phase_mean = F.avg(F.col("fact") - F.col("trend")).over(Window.partitionBy("series_id", "phase"))
    t = t.withColumn("_pm", phase_mean)
    phases = F.collect_set(F.when(F.col("_pm").isNotNull(), F.struct("phase", "_pm"))).over(Window.partitionBy("series_id"))
    t = t.withColumn("_ps", phases)
    centre = F.aggregate("_ps", F.lit(0.0), lambda acc, s: acc + s["_pm"]) / F.size("_ps")
    seasonal = F.col("_pm") - centre
    return t.select("series_id", "date_start", "fact", "trend", seasonal.alias("seasonal"),
                    (F.col("fact") - F.col("trend") - seasonal).alias("resid"))


def dickey_fuller(dense: DataFrame) -> DataFrame:
    """Dickey-Fuller regression ``Δf(t) = a + b·f(t-1h)`` per series, no lagged differences.

    Uses stable centred moments (``var_pop``, ``covar_pop``); ``stat = b / se(b)``.
    """
    x = lag_hours("fact", 1)
    pairs = (dense.select("series_id", x.alias("x"), (F.col("fact") - x).alias("d"))
             .filter(F.col("x").isNotNull() & F.col("d").isNotNull()))
    m = pairs.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("vx"),
                                       F.var_pop("d").alias("vd"), F.covar_pop("x", "d").alias("cxd"))
    n = F.col("n")
    sxx, sdd, sxd = n * F.col("vx"), n * F.col("vd"), n * F.col("cxd")
    b = sxd / sxx
    rss = F.greatest(sdd - sxd * sxd / sxx, F.lit(0.0))
    s2 = rss / (n - 2)
    zero = rss <= F.lit(1e-12) * sdd
    stat = F.when(zero, F.lit(None).cast("double")).otherwise(b / F.sqrt(s2 / sxx))
    return (m.filter((n >= 3) & (F.col("vx") > 0))
            .select("series_id", n.cast("long").alias("n_pairs"), b.alias("b"), stat.alias("stat")))


def histogram(values: DataFrame, col: str = "fact", nbins: int = 20) -> DataFrame:
    """Equal-width histogram per series over ``[min, max]``; the maximum joins the last bin.

    Empty bins are included (a bin spine is unioned in, no join); a constant
    series gives one bin with ``lower = upper = min``.
    """
    stats = values.groupBy("series_id").agg(F.min(col).alias("lo"), F.max(col).alias("hi"),
                                           F.count(col).alias("n_all"))
    width = (F.col("hi") - F.col("lo")) / nbins
    joined = values.select("series_id", col).join(stats, "series_id")
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col(col) - F.col("lo")) / width), F.lit(nbins - 1))).cast("int")
    counts = (joined.filter(F.col(col).isNotNull())
              .groupBy("series_id", b.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    spine = stats.select("series_id", F.explode(
        F.when(F.col("hi") == F.col("lo"), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(nbins - 1)))
    ).alias("bin"), F.lit(0).cast("long").alias("n"))
    merged = counts.unionByName(spine).groupBy("series_id", "bin").agg(F.sum("n").alias("n"))
    out = merged.join(stats, "series_id")
    lower = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("bin") * width)
    upper = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(lower + width)
    return out.select("series_id", F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
                      F.col("n").cast("long"))


def kde(values: DataFrame, col: str = "fact", points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points per series, bandwidth ``s·n^(-1/5)``.

    Hourly values repeat a lot, so each series is first reduced to its distinct
    values with their counts; the grid is then exploded per distinct value and
    summed with map-side partial aggregation (the shuffle carries at most
    ``points`` rows per series and task).  The result equals the sum over all
    values.
    """
    stats = (values.groupBy("series_id").agg(F.count(col).alias("n"), F.stddev_samp(col).alias("s"),
                                             F.min(col).alias("lo"), F.max(col).alias("hi"))
             .filter((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("bw", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    distinct = (values.filter(F.col(col).isNotNull())
                .groupBy("series_id", F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_w")))
    step = (F.col("hi") - F.col("lo")) / float(points - 1)
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    rows = (distinct.join(stats, "series_id")
            .select("series_id", "_v", "_w", "lo", "bw", "n", step.alias("step"), F.explode(grid).alias("j")))
    x = F.col("lo") + F.col("j") * F.col("step")
    u = (x - F.col("_v")) / F.col("bw")
    phi = F.col("_w") * F.exp(-0.5 * u * u) / math.sqrt(2 * math.pi)
    dens = rows.groupBy("series_id", "j").agg(F.sum(phi).alias("_s"), F.first("lo").alias("lo"),
                                              F.first("step").alias("step"), F.first("bw").alias("bw"),
                                              F.first("n").alias("n"))
    return dens.select("series_id", F.col("j").cast("int"), (F.col("lo") + F.col("j") * F.col("step")).alias("x"),
                       (F.col("_s") / (F.col("n") * F.col("bw"))).alias("density"))
