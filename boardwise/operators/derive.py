"""Derived punctuality columns and the calendar dimensions.

The derived columns are plain projections over the folded departures and are
written with them, so every metric reads a stored value instead of recomputing
local time.  All times are zone-less (``TIMESTAMP_NTZ``) and local time was
fixed at shredding, so nothing here depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwise import schemas

# On-time thresholds in seconds (strictly below is on time).
ON_TIME_2MIN_S = 120
ON_TIME_6MIN_S = 360

# Delay buckets: label, order, and the exclusive upper bound in seconds.  A
# cancelled departure is its own bucket, tested first.
DELAY_BUCKETS = [
    ("on time", 1, 60),
    ("1-5 min", 2, 300),
    ("5-15 min", 3, 900),
    ("15-30 min", 4, 1800),
    ("30+ min", 5, None),
]
CANCELLED_BUCKET = ("cancelled", 6)

# Peak windows by local hour (inclusive ranges), with their sort order.
PEAK_WINDOWS = [
    ("morning peak", 1, 6, 8),
    ("off-peak day", 2, 9, 15),
    ("evening peak", 3, 16, 18),
]
OFF_PEAK_NIGHT = ("off-peak night", 4)

# Local hours the default poll schedule samples (inclusive ranges).
SAMPLED_HOURS = [(6, 9), (16, 19)]


def day_type(dow: Column) -> Column:
    """'weekend' for ISO days 6 and 7, else 'weekday'."""
    return F.when(dow.isin(6, 7), F.lit("weekend")).otherwise(F.lit("weekday"))


def peak_window(hour: Column) -> Column:
    expr = None
    for label, _, lo, hi in PEAK_WINDOWS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OFF_PEAK_NIGHT[0]))


def window_sort(hour: Column) -> Column:
    expr = None
    for _, order, lo, hi in PEAK_WINDOWS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return expr.otherwise(F.lit(OFF_PEAK_NIGHT[1]))


def delay_bucket(delay: Column, cancelled: Column) -> tuple[Column, Column]:
    label = F.when(cancelled, F.lit(CANCELLED_BUCKET[0]))
    order = F.when(cancelled, F.lit(CANCELLED_BUCKET[1]))
    for name, rank, upper in DELAY_BUCKETS:
        if upper is None:
            label = label.otherwise(F.lit(name))
            order = order.otherwise(F.lit(rank))
        else:
            label = label.when(delay < upper, F.lit(name))
            order = order.when(delay < upper, F.lit(rank))
    return label, order


def derive_punctuality(records: DataFrame) -> DataFrame:
    """Add local calendar fields, actual time, delay minutes and growth, flags and bucket."""
    local = F.col("scheduled_departure_local")
    delay = F.col("delay_seconds")
    cancelled = F.col("is_canceled")
    bucket, bucket_order = delay_bucket(delay, cancelled)
    return records.select(
        *schemas.FOLDED_COLUMNS,
        local.cast("date").alias("departure_date_local"),
        F.hour(local).alias("departure_hour_local"),
        (F.weekday(local) + 1).alias("departure_dow_local"),
        F.timestamp_add("SECOND", delay, F.col("scheduled_departure_utc")).alias("actual_departure_utc"),
        F.round(delay.cast("decimal(12,0)") / F.lit(60), 2).cast("decimal(8,2)").alias("delay_minutes"),
        (delay - F.col("delay_first_seen_s")).alias("delay_growth_s"),
        F.when(~cancelled, delay < ON_TIME_2MIN_S).alias("is_on_time_2min"),
        F.when(~cancelled, delay < ON_TIME_6MIN_S).alias("is_on_time_6min"),
        bucket.alias("delay_bucket"),
        bucket_order.alias("delay_bucket_order"),
    )


def date_dimension(spark: SparkSession, start: str | _dt.date = "2026-01-01",
                   end: str | _dt.date = "2027-12-31") -> DataFrame:
    """Gap-free calendar from ``start`` to ``end`` inclusive, one row per day."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("d"))
    d = F.col("d")
    dow = F.weekday(d) + 1
    return days.select(
        d.alias("date_key"),
        F.year(d).alias("year_number"),
        F.quarter(d).alias("quarter_number"),
        F.month(d).alias("month_number"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week_iso"),
        F.weekofyear(d).alias("iso_week"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "EEE").alias("day_short"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        (F.year(d) * 100 + F.month(d)).alias("year_month_sort"),
        dow.isin(6, 7).alias("is_weekend"),
        (~dow.isin(6, 7)).alias("is_capture_day"),
    )


def hour_dimension(spark: SparkSession) -> DataFrame:
    """The 24 local hours with label, peak window, its sort order and sampling flag."""
    h = F.col("id").cast("int")
    sampled = None
    for lo, hi in SAMPLED_HOURS:
        cond = h.between(lo, hi)
        sampled = cond if sampled is None else sampled | cond
    return spark.range(24).select(
        h.alias("hour_of_day"),
        F.concat(F.lpad(h.cast("string"), 2, "0"), F.lit(":00")).alias("hour_label"),
        peak_window(h).alias("peak_window"),
        window_sort(h).alias("window_sort"),
        sampled.alias("is_sampled"),
    )
