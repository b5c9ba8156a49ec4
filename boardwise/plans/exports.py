"""Writing results out: the reporting snapshot and single results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwise.plans.state import StoredTable

# Columns and types of the reporting snapshot's tables.
BI_DEPARTURE_TYPES = {
    "record_id": "string", "station_id": "string", "station_name": "string",
    "station_is_hub": "boolean", "destination_name": "string", "destination_country": "string",
    "is_international": "boolean", "platform_label": "string", "vehicle_name": "string",
    "vehicle_type_code": "string", "vehicle_type": "string", "scheduled_departure_local": "timestamp_ntz",
    "date_key": "date", "hour_of_day": "int", "day_type": "string", "peak_window": "string",
    "delay_seconds": "int", "delay_minutes": "decimal(8,2)", "delay_bucket": "string",
    "delay_bucket_order": "int", "is_on_time_2min": "boolean", "is_on_time_6min": "boolean",
    "is_canceled": "boolean", "platform_is_normal": "boolean", "is_extra": "boolean",
    "occupancy": "string", "observation_count": "int", "delay_growth_s": "int",
    "station_latitude": "decimal(9,6)", "station_longitude": "decimal(9,6)", "service_line": "string",
    "has_left": "boolean", "delay_first_seen_s": "int",
}
BI_TYPES = {
    "departures": BI_DEPARTURE_TYPES,
    "dates": {
        "date_key": "date", "year_number": "int", "quarter_number": "int", "month_number": "int",
        "day_of_month": "int", "day_of_week_iso": "int", "iso_week": "int", "month_name": "string",
        "month_short": "string", "day_name": "string", "day_short": "string", "year_month": "string",
        "year_month_sort": "int", "is_weekend": "boolean", "is_capture_day": "boolean",
    },
    "hours": {
        "hour_of_day": "int", "hour_label": "string", "peak_window": "string", "window_sort": "int",
        "is_sampled": "boolean",
    },
    "health": {
        "station_id": "string", "station_name": "string", "is_hub": "boolean", "last_run_id": "bigint",
        "last_run_started_utc": "timestamp_ntz", "last_run_status": "string", "last_run_departures": "int",
        "last_run_inserted": "int", "last_run_updated": "int", "last_run_duration_ms": "int",
        "minutes_since_last_run": "bigint", "is_stale": "boolean", "failures_last_24h": "bigint",
        "runs_last_24h": "bigint", "overall_status": "string",
    },
    "quality": {
        "table_name": "string", "row_count": "bigint", "earliest_departure_local": "timestamp_ntz",
        "latest_departure_local": "timestamp_ntz", "distinct_dates": "bigint", "distinct_stations": "bigint",
        "platform_unknown": "bigint", "pct_platform_unknown": "double", "destination_missing": "bigint",
        "occupancy_unknown": "bigint", "pct_occupancy_unknown": "double", "observed_once": "bigint",
        "avg_observations": "double", "confirmed_departed": "bigint",
    },
}


def record_id() -> F.Column:
    """Stable identifier of a departure: a hash of its natural key."""
    return F.md5(F.concat_ws("|", F.col("station_id"), F.col("vehicle_id"),
                             F.date_format("scheduled_departure_utc", "yyyy-MM-dd HH:mm:ss")))


def export_bi_snapshot(tables: dict[str, DataFrame], path: str) -> dict[str, str]:
    """Write the reporting tables under ``path``, replacing the previous snapshot.

    ``tables`` maps ``departures`` (the flat departures), ``dates``, ``hours``,
    ``health`` and ``quality`` to DataFrames.  Each is written with an explicit
    column list and types, so a change upstream cannot silently change the
    snapshot's contract.
    """
    out = {}
    for name, df in tables.items():
        if name == "departures":
            df = df.withColumn("record_id", record_id())
        frame = df.select(*[F.col(c).cast(t).alias(c) for c, t in BI_TYPES[name].items()])
        target = f"{path.rstrip('/')}/{name}"
        frame.write.mode("overwrite").parquet(target)
        out[name] = target
    return out


def export_result(df: DataFrame, path: str, fmt: str = "csv") -> str:
    """Write one result as CSV with a header row, or as JSON lines with ISO-8601 times."""
    if fmt == "csv":
        df.write.mode("overwrite").option("header", True) \
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss").csv(path)
    elif fmt == "json":
        df.write.mode("overwrite").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss") \
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ssXXX").json(path)
    else:
        raise ValueError(f"unknown format {fmt!r}; use 'csv' or 'json'")
    return path


# The reporting tables that dashboards read, with the type of every column. Whole numbers, decimals
# and times have one type each, so that a reporting tool maps them alike in all tables.
PUBLISHED = {
    "departures": (
        "record_id string, station_name string, station_country string, station_latitude double, station_longitude double, "
        "destination_name string, destination_country string, is_international boolean, platform_label string, platform_is_normal boolean, "
        "vehicle_name string, vehicle_type string, service_line string, scheduled_departure_local timestamp_ntz, day_type string, "
        "peak_window string, delay_seconds bigint, delay_minutes double, delay_bucket string, delay_bucket_order bigint, "
        "is_on_time_2min boolean, is_on_time_6min boolean, is_canceled boolean, has_left boolean, occupancy string, "
        "observation_count bigint, delay_first_seen_s bigint, delay_growth_s bigint, date_key timestamp_ntz, hour_of_day bigint"),
    "dim_date": (
        "date_key timestamp_ntz, year_number bigint, quarter_number bigint, month_number bigint, day_of_month bigint, day_of_week_iso bigint, "
        "iso_week bigint, month_name string, month_short string, day_name string, day_short string, year_month string, "
        "year_month_sort bigint, is_weekend boolean, is_capture_day boolean"),
    "dim_hour": "hour_of_day bigint, hour_label string, peak_window string, window_sort bigint, is_sampled boolean",
    "pipeline_health": (
        "station_name string, last_run_status string, last_run_departures bigint, last_run_inserted bigint, last_run_updated bigint, "
        "minutes_since_last_run bigint, is_stale boolean, failures_last_24h bigint, runs_last_24h bigint"),
    "data_quality": (
        "row_count bigint, distinct_dates bigint, distinct_stations bigint, platform_unknown bigint, pct_platform_unknown double, "
        "occupancy_unknown bigint, pct_occupancy_unknown double, observed_once bigint, avg_observations double, confirmed_departed bigint"),
}


def publish_tables(tables: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Replace the published reporting tables under ``path`` by new ones; returns them as stored.

    ``tables`` has a DataFrame for each name in ``PUBLISHED``; ``departures`` is the flat view.
    Readers see the old table until the new one is complete.
    """
    stored = {}
    for name, columns in PUBLISHED.items():
        rows = tables[name].withColumn("record_id", record_id()) if name == "departures" else tables[name]
        table = StoredTable(rows.sparkSession, f"{path.rstrip('/')}/{name}")
        table.replace(rows.select(*[F.col(c).cast(kind).alias(c) for c, kind in (column.split() for column in columns.split(", "))]))
        stored[name] = table.read()
    return stored


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: its type, the table's rows and the column's nulls, from one pass over each table."""
    found = None
    for name, table in tables.items():
        nulls = table.agg(F.count("*").alias("row_count"), F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("column_type"), F.count_if(F.col(c).isNull()).alias("null_count"))
            for c, kind in table.dtypes]).alias("columns"))
        rows = nulls.select(F.lit(name).alias("table_name"), "row_count", F.inline("columns")).select(
            "table_name", "column_name", "column_type", "row_count", "null_count")
        found = rows if found is None else found.unionByName(rows)
    return found
