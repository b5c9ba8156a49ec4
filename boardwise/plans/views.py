"""The metric views: each metric is defined here once and reused by the reports.

Every view aggregates the departures to small additive cells first and joins
dimension attributes afterwards, so joins touch aggregated rows, not facts.
Dimension joins are left to the optimizer: a dimension small enough by its
measured size is broadcast, anything larger is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwise.functions.columns import pct, round_ratio
from boardwise.functions.metrics import (
    additive_cells,
    mean_delay,
    merge_cells,
    pct_cancelled,
    pct_on_time_2,
    pct_on_time_6,
    total_delay,
)
from boardwise.operators.derive import day_type, peak_window


def _station_names(stations: DataFrame) -> DataFrame:
    return stations.select("station_id", F.col("name").alias("station_name"),
                           F.col("is_hub").alias("station_is_hub"))


def departures_wide(departures: DataFrame, stations: DataFrame, vehicles: DataFrame,
                    vehicle_types: DataFrame) -> DataFrame:
    """One flat row per departure with origin, terminus, vehicle and class attributes."""
    origin = stations.select(
        "station_id", F.col("name").alias("station_name"),
        F.col("standard_name").alias("station_standard_name"),
        F.col("country_code").alias("station_country"),
        F.col("latitude").alias("station_latitude"), F.col("longitude").alias("station_longitude"),
        F.col("is_hub").alias("station_is_hub"))
    dest = stations.select(
        F.col("station_id").alias("destination_station_id"),
        F.col("name").alias("destination_name"), F.col("country_code").alias("destination_country"))
    veh = vehicles.select(
        "vehicle_id", F.col("short_name").alias("vehicle_name"), "vehicle_number",
        F.col("type_code").alias("vehicle_type_code"), "service_line")
    types = vehicle_types.select(F.col("type_code").alias("vehicle_type_code"),
                                 F.col("label").alias("vehicle_type"))
    d = (departures.join(origin, "station_id", "left")
         .join(dest, "destination_station_id", "left")
         .join(veh, "vehicle_id", "left")
         .join(types, "vehicle_type_code", "left"))
    dow = F.col("departure_dow_local")
    return d.select(
        "station_id", "vehicle_id", "scheduled_departure_utc", "station_name",
        "station_standard_name", "station_country", "station_latitude", "station_longitude",
        "station_is_hub", "destination_station_id", "destination_name", "destination_country",
        F.when(F.col("destination_country").isNotNull(),
               F.col("destination_country") != "BE").alias("is_international"),
        "platform_code",
        F.coalesce("platform_code", F.lit("unknown")).alias("platform_label"),
        "platform_is_normal", "vehicle_name", "vehicle_number", "vehicle_type_code",
        "vehicle_type", "service_line", "scheduled_departure_local", "actual_departure_utc",
        "departure_date_local", "departure_hour_local", "departure_dow_local",
        day_type(dow).alias("day_type"),
        peak_window(F.col("departure_hour_local")).alias("peak_window"),
        "delay_seconds", "delay_minutes", "delay_bucket", "delay_bucket_order",
        "is_on_time_2min", "is_on_time_6min", "is_canceled", "has_left", "is_extra",
        "occupancy", "first_seen_utc", "last_seen_utc", "observation_count",
        "delay_first_seen_s", "delay_growth_s", "first_seen_run_id", "last_seen_run_id",
        F.col("departure_date_local").alias("date_key"),
        F.col("departure_hour_local").alias("hour_of_day"),
    )


def station_punctuality(departures: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and local date: volume, cancellations, changes, delay and punctuality."""
    g = departures.groupBy("station_id", "departure_date_local").agg(*additive_cells())
    g = g.join(_station_names(stations), "station_id", "left")
    return g.select(
        "station_id", "station_name", "station_is_hub", "departure_date_local",
        F.col("n").alias("departures_observed"),
        F.col("n_cancelled").alias("cancellations"),
        F.col("n_changes").alias("platform_changes"),
        F.col("n_measured").alias("trains_measured"),
        mean_delay().alias("avg_delay_seconds"),
        F.col("delay_live_max").cast("int").alias("max_delay_seconds"),
        total_delay().alias("total_delay_seconds"),
        pct_on_time_2().alias("pct_on_time_2min"),
        pct_on_time_6().alias("pct_on_time_6min"),
        pct_cancelled().alias("pct_cancelled"),
    )


def hourly_pressure(departures: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station, local hour and day type: departures per observed day and punctuality."""
    cells = departures.withColumn("day_type", day_type(F.col("departure_dow_local"))).groupBy(
        "station_id", "departure_hour_local", "day_type", "departure_date_local",
    ).agg(*additive_cells())
    g = cells.groupBy("station_id", "departure_hour_local", "day_type").agg(
        *merge_cells(), F.count(F.lit(1)).alias("days"))
    g = g.join(_station_names(stations), "station_id", "left")
    return g.select(
        "station_id", "station_name", "departure_hour_local", "day_type",
        F.col("n").alias("departures"),
        F.col("days").alias("days_covered"),
        round_ratio("n", "days", 2).alias("departures_per_day"),
        mean_delay().alias("avg_delay_seconds"),
        pct_on_time_6().alias("pct_on_time_6min"),
        F.col("n_cancelled").alias("cancellations"),
    )


def platform_pressure(departures: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and platform ('unknown' included): load, punctuality and busiest hour."""
    d = departures.withColumn("platform_label", F.coalesce("platform_code", F.lit("unknown")))
    cells = d.groupBy("station_id", "platform_label", "departure_date_local",
                      "departure_hour_local").agg(*additive_cells())
    g = cells.groupBy("station_id", "platform_label").agg(
        *merge_cells(), F.max("n").alias("peak"), F.countDistinct("departure_date_local").alias("days"))
    vehicles = d.groupBy("station_id", "platform_label").agg(
        F.countDistinct("vehicle_id").alias("distinct_vehicles"))
    g = (g.join(vehicles, ["station_id", "platform_label"])
         .join(_station_names(stations), "station_id", "left"))
    return g.select(
        "station_id", "station_name", "platform_label",
        F.col("n").alias("departures"),
        F.col("days").alias("days_covered"),
        "distinct_vehicles",
        mean_delay().alias("avg_delay_seconds"),
        pct_on_time_6().alias("pct_on_time_6min"),
        F.col("n_cancelled").alias("cancellations"),
        F.col("n_changes").alias("platform_changes"),
        F.col("peak").alias("peak_hour_departures"),
    )


def delay_distribution(departures: DataFrame, stations: DataFrame) -> DataFrame:
    """Delay-bucket histogram per station with each bucket's share of the station."""
    g = departures.groupBy("station_id", "delay_bucket", "delay_bucket_order").agg(
        F.count(F.lit(1)).alias("departures"))
    total = F.sum("departures").over(Window.partitionBy("station_id"))
    g = g.withColumn("_total", total).join(_station_names(stations), "station_id", "left")
    return g.select(
        "station_id", "station_name", "delay_bucket", "delay_bucket_order", "departures",
        pct("departures", "_total").alias("pct_of_station"),
    )


def vehicle_type_performance(departures: DataFrame, vehicles: DataFrame,
                             vehicle_types: DataFrame, min_departures: int = 0) -> DataFrame:
    """Per service class: volume, distinct vehicles, delay, punctuality, documented flag."""
    per_vehicle = departures.groupBy("vehicle_id").agg(*additive_cells())
    v = per_vehicle.join(vehicles.select("vehicle_id", "type_code"), "vehicle_id", "left")
    g = v.groupBy("type_code").agg(*merge_cells(), F.count(F.lit(1)).alias("vehicles"))
    g = g.join(vehicle_types.select("type_code", "label", "is_seeded"), "type_code", "left")
    return g.where(F.col("n") >= min_departures).select(
        "type_code",
        F.col("label").alias("vehicle_type"),
        F.col("is_seeded").alias("type_is_documented"),
        F.col("n").alias("departures"),
        F.col("vehicles").alias("distinct_vehicles"),
        mean_delay().alias("avg_delay_seconds"),
        pct_on_time_6().alias("pct_on_time_6min"),
        pct_cancelled().alias("pct_cancelled"),
    )


def minute_boundaries(start: F.Column, end: F.Column) -> F.Column:
    """Minute boundaries crossed from ``start`` to ``end`` (both floored to the minute)."""
    def floor_minute(c: F.Column) -> F.Column:
        return F.date_trunc("MINUTE", c)
    return F.timestamp_diff("MINUTE", floor_minute(start), floor_minute(end)).cast("bigint")


def ingestion_health(ledger: DataFrame, stations: DataFrame, as_of=None,
                     stale_after_min: int = 60) -> DataFrame:
    """Per polled station: its latest run, minutes since it, staleness, last-day counts.

    ``as_of`` defaults to the newest ``started_utc`` in the ledger, a single
    scalar read before the report is planned.
    """
    if as_of is None:
        as_of = ledger.agg(F.max("started_utc")).first()[0]
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    since = F.timestamp_add("DAY", F.lit(-1), as_of_col)
    recent = F.col("started_utc") > since
    runs = ledger.where(F.col("station_id").isNotNull())
    g = runs.groupBy("station_id").agg(
        F.max_by(F.struct("run_id", "started_utc", "status", "departures_returned",
                          "rows_inserted", "rows_updated", "duration_ms"),
                 F.struct("started_utc", "run_id")).alias("last"),
        F.count_if(recent).alias("runs_last_24h"),
        F.count_if(recent & (F.col("status") == "failed")).alias("failures_last_24h"),
    )
    last = F.col("last")
    minutes = minute_boundaries(last["started_utc"], as_of_col)
    g = g.join(_station_names(stations), "station_id", "left").select(
        "station_id", "station_name", F.col("station_is_hub").alias("is_hub"),
        last["run_id"].alias("last_run_id"),
        last["started_utc"].alias("last_run_started_utc"),
        last["status"].alias("last_run_status"),
        last["departures_returned"].alias("last_run_departures"),
        last["rows_inserted"].alias("last_run_inserted"),
        last["rows_updated"].alias("last_run_updated"),
        last["duration_ms"].alias("last_run_duration_ms"),
        minutes.alias("minutes_since_last_run"),
        (minutes > stale_after_min).alias("is_stale"),
        "failures_last_24h", "runs_last_24h",
    )
    # One row per polled station: the global flag is a window over that small result.
    any_stale = F.max(F.col("is_stale").cast("int")).over(Window.partitionBy())
    return g.withColumn(
        "overall_status", F.when(any_stale == 1, F.lit("degraded")).otherwise(F.lit("ok")))


def data_quality(departures: DataFrame) -> DataFrame:
    """One row stating what is missing in the departures."""
    n = F.count(F.lit(1))
    occ_unknown = F.col("occupancy").isNull() | (F.col("occupancy") == "unknown")
    g = departures.agg(
        n.alias("row_count"),
        F.min("scheduled_departure_local").alias("earliest_departure_local"),
        F.max("scheduled_departure_local").alias("latest_departure_local"),
        F.countDistinct("departure_date_local").alias("distinct_dates"),
        F.countDistinct("station_id").alias("distinct_stations"),
        F.count_if(F.col("platform_code").isNull()).alias("platform_unknown"),
        F.count_if(F.col("destination_station_id").isNull()).alias("destination_missing"),
        F.count_if(occ_unknown).alias("occupancy_unknown"),
        F.count_if(F.col("observation_count") == 1).alias("observed_once"),
        F.sum("observation_count").alias("_obs"),
        F.count_if(F.col("has_left")).alias("confirmed_departed"),
    )
    return g.select(
        F.lit("departures").alias("table_name"), "row_count", "earliest_departure_local",
        "latest_departure_local", "distinct_dates", "distinct_stations", "platform_unknown",
        pct("platform_unknown", "row_count").alias("pct_platform_unknown"),
        "destination_missing", "occupancy_unknown",
        pct("occupancy_unknown", "row_count").alias("pct_occupancy_unknown"),
        "observed_once",
        round_ratio("_obs", "row_count", 2).alias("avg_observations"),
        "confirmed_departed",
    )


def register_views(spark: SparkSession, views: dict[str, DataFrame]) -> None:
    """Register DataFrames as temporary views for SQL users."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
