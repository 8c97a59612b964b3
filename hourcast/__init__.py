"""hourcast: day-ahead forecasting of hourly business-process volumes on Spark.

Raw operation logs and monitoring samples become gap-free hourly series, which
are cleaned against calendar-aware seasonal profiles, Box-Cox transformed,
turned into lag/target feature rows and fitted with per-series multi-output
gradient-boosted trees.  Every step is a DataFrame -> DataFrame function over
one long table keyed by ``series_id``, so all series are processed together.
"""

__all__ = ["session"]
