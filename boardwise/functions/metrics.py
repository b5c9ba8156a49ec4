"""Metric aggregates, each defined once and reused by every view and report.

Conventions: a cancelled departure has NULL on-time flags, so it leaves the
punctuality denominators; mean delay is over non-cancelled departures unless a
report says otherwise; percentages are ``100 * part / whole`` rounded half
away from zero, NULL on an empty denominator.

Most reports aggregate in two levels: a first ``groupBy`` reduces departures to
small additive cells (counts and sums, with map-side partial aggregation), and
the report is computed from those cells.  Distinct-day counts then come from
the cell keys instead of a ``countDistinct`` over the fact table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boardwise.functions.columns import pct, round_ratio


def not_cancelled_delay() -> Column:
    return F.when(~F.col("is_canceled"), F.col("delay_seconds"))


def additive_cells() -> list[Column]:
    """Additive per-cell counts and sums every punctuality metric is built from."""
    live = not_cancelled_delay()
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_canceled")).alias("n_cancelled"),
        F.count_if(F.col("platform_is_normal") == F.lit(False)).alias("n_changes"),
        F.count(F.col("is_on_time_6min")).alias("n_measured"),
        F.count_if(F.col("is_on_time_6min")).alias("n_on6"),
        F.count(F.col("is_on_time_2min")).alias("n_measured2"),
        F.count_if(F.col("is_on_time_2min")).alias("n_on2"),
        F.count(live).alias("n_live"),
        F.sum(live).alias("delay_live_sum"),
        F.max(live).alias("delay_live_max"),
        F.count_if(F.col("is_extra")).alias("n_extra"),
    ]


def merge_cells() -> list[Column]:
    """Re-aggregate cells produced by :func:`additive_cells`."""
    return [
        F.sum("n").alias("n"),
        F.sum("n_cancelled").alias("n_cancelled"),
        F.sum("n_changes").alias("n_changes"),
        F.sum("n_measured").alias("n_measured"),
        F.sum("n_on6").alias("n_on6"),
        F.sum("n_measured2").alias("n_measured2"),
        F.sum("n_on2").alias("n_on2"),
        F.sum("n_live").alias("n_live"),
        F.sum("delay_live_sum").alias("delay_live_sum"),
        F.max("delay_live_max").alias("delay_live_max"),
        F.sum("n_extra").alias("n_extra"),
    ]


def mean_delay() -> Column:
    """Unrounded mean delay of non-cancelled departures (double), NULL if none."""
    return (F.col("delay_live_sum") / F.col("n_live")).cast("double")


def mean_delay_rounded(digits: int = 1) -> Column:
    return round_ratio("delay_live_sum", "n_live", digits)


def pct_on_time_6() -> Column:
    return pct("n_on6", "n_measured")


def pct_on_time_2() -> Column:
    return pct("n_on2", "n_measured2")


def pct_cancelled() -> Column:
    return pct("n_cancelled", "n")


def total_delay() -> Column:
    return F.coalesce(F.col("delay_live_sum"), F.lit(0)).cast("bigint")
