"""Seasonal profiles that are kept up month by month, from mergeable quantile sketches.

The hours of a month are read once and become one small row per series and
calendar group: a count, a sum and a KLL sketch of the facts.  The profile as it
stood at any month start is a merge of the rows of the months before it, so a
new or corrected month never makes the hours of other months be read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.operators.profile import DEFAULT_GROUPS, QUANTILES, STATS, with_groups

#: Size of a sketch.  Up to about this many facts it is exact, beyond it ranks are off by some 0.3 % of the group.
SKETCH_SIZE = 1024


def month_sketches(series: DataFrame, calendar: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One row per series, month (``lot``, its first day) and calendar group with a fact."""
    keyed = with_groups(series.filter(F.col("fact").isNotNull()), calendar, DEFAULT_GROUPS)
    return (keyed.groupBy("series_id", *DEFAULT_GROUPS, F.trunc("date_start", "month").alias("lot"))
            .agg(F.count("fact").alias("fact_count"), F.sum("fact").alias("fact_sum"), F.kll_sketch_agg_double("fact", F.lit(size)).alias("sketch")))


def profile_versions(sketches: DataFrame, last: dt.date, after: dt.date | None = None, size: int = SKETCH_SIZE) -> DataFrame:
    """The profile of every series at each month start after its first fact, up to ``last``.

    A group changes only when a month brings facts for it, once a year as a
    rule.  So the sketches are merged once per change, and the result is repeated for the
    versions until the next change.  ``after`` leaves out that version and older ones.
    """
    lots = Window.partitionBy("series_id", *DEFAULT_GROUPS).orderBy("lot")
    so_far = lots.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = F.add_months("lot", 1)
    if after is not None:
        since = F.greatest(since, F.add_months(F.lit(after), 1))
    until = F.least(F.coalesce(F.lead("lot").over(lots), F.lit(last)), F.lit(last))
    merged = sketches.select(
        "series_id", *DEFAULT_GROUPS, F.sum("fact_count").over(so_far).alias("fact_count"), F.sum("fact_sum").over(so_far).alias("total"),
        F.kll_merge_agg_double("sketch", F.lit(size)).over(so_far).alias("sketch"), since.alias("since"), until.alias("until"))
    levels = F.array(*[F.lit(p) for _, p in QUANTILES])
    found = (merged.filter("since <= until")
             .withColumn("levels", F.kll_sketch_get_quantile_double("sketch", levels))
             .withColumn("fact_mean", F.col("total") / F.col("fact_count"))
             .select("series_id", F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias("version"), *DEFAULT_GROUPS, "fact_count", "fact_mean",
                     *[F.col("levels")[i].alias(name) for i, (name, _) in enumerate(QUANTILES)]))
    return found.select("series_id", "version", *DEFAULT_GROUPS, *STATS)
