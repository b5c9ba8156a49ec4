"""Reporting measures evaluated under any grouping and filter.

Rates here are unrounded ratios between 0 and 1 (the views publish rounded
percentages).  Each measure is an aggregate over additive cells, so a grouping
by any columns costs one partial aggregation of the flat departures plus a
small merge; distinct days come from the cell keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwise.functions.columns import DEFAULT_TIMEZONE, utc_to_local

MEASURE_NAMES = [
    "departures", "cancellations", "trains_measured", "on_time_6min_rate", "on_time_2min_rate",
    "mean_delay_s", "mean_delay_min", "delay_minutes", "share_of_delay", "cancelled_rate",
    "platform_changes", "reliability_score", "days_observed", "departures_per_day",
    "delay_growth_s", "deteriorated_5min",
]

# Growth in delay (seconds) above which a departure counts as deteriorated.
DETERIORATED_S = 300


def _filtered(wide: DataFrame, where: Column | str | None) -> DataFrame:
    if where is None:
        return wide
    return wide.where(F.expr(where) if isinstance(where, str) else where)


def _cells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    live = F.when(~F.col("is_canceled"), F.col("delay_seconds"))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_canceled").alias("n_cancelled"),
        F.count("is_on_time_6min").alias("n_measured"),
        F.count_if("is_on_time_6min").alias("n_on6"),
        F.count("is_on_time_2min").alias("n_measured2"),
        F.count_if("is_on_time_2min").alias("n_on2"),
        F.count(live).alias("n_live"),
        F.sum(live).alias("live_sum"),
        F.count_if(F.col("platform_is_normal") == F.lit(False)).alias("n_changes"),
        F.sum("delay_growth_s").alias("growth_sum"),
        F.count("delay_growth_s").alias("growth_n"),
        F.count_if(F.col("delay_growth_s") > DETERIORATED_S).alias("n_deteriorated"),
    )


def _total_delay_minutes(wide: DataFrame) -> DataFrame:
    """Delay minutes of the whole unfiltered table, as a one-row frame."""
    live = F.when(~F.col("is_canceled"), F.col("delay_seconds"))
    return wide.agg((F.coalesce(F.sum(live), F.lit(0)) / F.lit(60.0)).alias("_total_minutes"))


def measures(wide: DataFrame, by: Sequence[str] = ("station_id", "vehicle_type_code"),
             where: Column | str | None = None,
             names: Sequence[str] | None = None) -> DataFrame:
    """The reporting measures per ``by`` group of the rows that pass ``where``.

    ``share_of_delay`` divides by the delay minutes of the whole table before
    the filter, so shares under a filter need not sum to one.
    """
    by = list(by)
    cells = _cells(_filtered(wide, where), by + ["date_key"])
    merged = cells.groupBy(*by).agg(
        *[F.sum(c).alias(c) for c in ("n", "n_cancelled", "n_measured", "n_on6", "n_measured2",
                                      "n_on2", "n_live", "live_sum", "n_changes", "growth_sum",
                                      "growth_n", "n_deteriorated")],
        F.count(F.lit(1)).alias("days"),
    )
    # A global aggregate has exactly one row: joining it on a constant is a broadcast of one row.
    total = _total_delay_minutes(wide).withColumn("_k", F.lit(1))
    merged = merged.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").drop("_k")
    delay_minutes = F.coalesce(F.col("live_sum"), F.lit(0)).cast("double") / F.lit(60.0)
    mean_s = F.try_divide(F.col("live_sum").cast("double"), F.col("n_live"))
    cols = {
        "departures": F.col("n").cast("bigint"),
        "cancellations": F.col("n_cancelled").cast("bigint"),
        "trains_measured": F.col("n_measured").cast("bigint"),
        "on_time_6min_rate": F.try_divide(F.col("n_on6").cast("double"), F.col("n_measured")),
        "on_time_2min_rate": F.try_divide(F.col("n_on2").cast("double"), F.col("n_measured2")),
        "mean_delay_s": mean_s,
        "mean_delay_min": mean_s / F.lit(60.0),
        "delay_minutes": delay_minutes,
        "share_of_delay": F.when(F.col("_total_minutes") != 0,
                                 delay_minutes / F.col("_total_minutes")),
        "cancelled_rate": F.try_divide(F.col("n_cancelled").cast("double"), F.col("n")),
        "platform_changes": F.col("n_changes").cast("bigint"),
        "reliability_score": F.try_divide((F.col("n_on6") - F.col("n_cancelled")).cast("double"),
                                          F.col("n_measured")),
        "days_observed": F.col("days").cast("bigint"),
        "departures_per_day": F.try_divide(F.col("n").cast("double"), F.col("days")),
        "delay_growth_s": F.try_divide(F.col("growth_sum").cast("double"), F.col("growth_n")),
        "deteriorated_5min": F.col("n_deteriorated").cast("bigint"),
    }
    wanted = list(names) if names else MEASURE_NAMES
    return merged.select(*by, *[cols[m].alias(m) for m in wanted])


def delay_share(wide: DataFrame, by: Sequence[str] = ("station_id",),
                where: Column | str | None = "day_type = 'weekday'") -> DataFrame:
    """Each group's delay minutes as a share of the whole unfiltered table's."""
    return measures(wide, by, where, ["delay_minutes", "share_of_delay"])


def measures_on_calendar(wide: DataFrame, dates: DataFrame) -> DataFrame:
    """Measures per calendar day with every day of the calendar on the axis."""
    cells = _cells(wide, ["date_key"])
    d = dates.select("date_key", "year_month", "day_name").join(cells, "date_key", "left")
    return d.select(
        "date_key", "year_month", "day_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("departures"),
        F.coalesce("n_cancelled", F.lit(0)).cast("bigint").alias("cancellations"),
        F.try_divide(F.col("live_sum").cast("double"), F.col("n_live")).alias("mean_delay_s"),
        F.try_divide(F.col("n_on6").cast("double"), F.col("n_measured")).alias("on_time_6min_rate"),
    )


def departures_ytd(wide: DataFrame, dates: DataFrame) -> DataFrame:
    """Departures per calendar day and their year-to-date running sum."""
    daily = wide.groupBy("date_key").agg(F.count(F.lit(1)).alias("_n"))
    d = dates.select("date_key", "year_number").join(daily, "date_key", "left") \
        .withColumn("departures", F.coalesce("_n", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("year_number").orderBy("date_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return d.select("date_key", "departures",
                    F.sum("departures").over(w).cast("bigint").alias("departures_ytd"))


def measures_on_hours(wide: DataFrame, hours: DataFrame) -> DataFrame:
    """Measures per hour of the day with all hours on the axis, so that hours without trains and hours never polled show."""
    cells = _cells(wide, ["hour_of_day", "date_key"]).groupBy("hour_of_day").agg(
        *[F.sum(c).alias(c) for c in ("n", "n_cancelled", "n_measured", "n_on6", "n_live", "live_sum")], F.count(F.lit(1)).alias("days"))
    count = [F.coalesce(c, F.lit(0)).cast("bigint").alias(name)
             for c, name in (("n", "departures"), ("n_cancelled", "cancellations"), ("days", "days_observed"))]
    return hours.join(cells, "hour_of_day", "left").select(
        *hours.columns, *count,
        F.try_divide(F.col("n").cast("double"), F.col("days")).alias("departures_per_day"),
        F.try_divide(F.col("live_sum").cast("double"), F.col("n_live")).alias("mean_delay_s"),
        F.try_divide(F.col("n_on6").cast("double"), F.col("n_measured")).alias("on_time_6min_rate"))


def capture_calendar(polls: DataFrame, dates: DataFrame, tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """The calendar, with the polls of each local day, and whether boards were captured on the days they should have been.

    ``polls`` are parsed polls. A day is missed if it is a capture day without an accepted
    poll, between the first and the last day with any poll.
    """
    run, station = F.col("run_id"), F.col("origin")["station_id"]
    days = polls.groupBy(utc_to_local("seen_utc", tz).cast("date").alias("date_key")).agg(
        F.countDistinct(run).alias("polls"), F.countDistinct(F.when(F.col("accepted"), run)).alias("polls_accepted"),
        F.countDistinct(F.when(F.col("accepted"), station)).alias("stations_polled"))
    span = days.agg(F.min("date_key").alias("first_day"), F.max("date_key").alias("last_day"))
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("polls", "polls_accepted", "stations_polled")}
    missed = F.col("is_capture_day") & (F.col("polls_accepted") == 0) & F.col("date_key").between(F.col("first_day"), F.col("last_day"))
    return (
        dates.join(days, "date_key", "left").withColumns(counts).join(F.broadcast(span), how="cross")  # one row
        .withColumn("is_missed", F.coalesce(missed, F.lit(False))).drop("first_day", "last_day"))
