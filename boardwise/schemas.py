"""Fixed schemas: the landed inputs, the JSON documents inside them, and the
warehouse tables.  Nothing is inferred, so a malformed file cannot change a
column's type.
"""

from __future__ import annotations

BOARD_POLLS = (
    "run_id BIGINT, trigger_source STRING, invocation_id STRING, requested_station STRING, "
    "seen_utc TIMESTAMP_NTZ, finished_utc TIMESTAMP_NTZ, duration_ms INT, api_status_code INT, "
    "api_url STRING, payload STRING, landed_utc TIMESTAMP_NTZ"
)

STATION_LISTS = (
    "fetch_id BIGINT, seen_utc TIMESTAMP_NTZ, api_status_code INT, payload STRING"
)

TIMETABLE_CALLS = (
    "station_id STRING, service_id STRING, departure_secs INT, platform_code STRING, "
    "trip_short_name STRING, route_short_name STRING, trip_headsign STRING, trip_id STRING"
)

SERVICE_CALENDAR = (
    "service_id STRING, service_date DATE, exception_type INT"
)

FEED_VERSIONS = (
    "feed_version STRING, feed_start_date DATE, feed_end_date DATE, feed_publisher_name STRING"
)

VEHICLE_CLASSES = (
    "type_code STRING, label STRING, description STRING")

# A station object as the feed sends it; every scalar is a string.
STATION_JSON = "struct<`@id`:string,id:string,name:string,standardname:string,locationX:string,locationY:string>"

# The top of a board response.  Nested values the parser must inspect before
# trusting their shape are read as raw JSON text.
BOARD_JSON = (
    "struct<timestamp:string,station:string,stationinfo:string,departures:string,"
    "_corrupt_record:string>"
)
DEPARTURES_JSON = "struct<number:string,departure:string>"

# One departure entry.  ``occupancy`` and ``alerts`` take several shapes and are
# kept as raw text; the rest are objects of strings.
ENTRY_JSON = (
    "struct<time:string,delay:string,canceled:string,left:string,isExtra:string,"
    "vehicle:string,vehicleinfo:struct<name:string,shortname:string,number:string,"
    "type:string,`@id`:string>,platform:string,platforminfo:struct<name:string,normal:string>,"
    f"stationinfo:{STATION_JSON},occupancy:string,departureConnection:string,alerts:string>"
)

CATALOGUE_JSON = "struct<version:string,timestamp:string,station:string,_corrupt_record:string>"

# Warehouse tables ---------------------------------------------------------

SIGHTING_COLUMNS = [
    "run_id", "pos", "station_id", "vehicle_id", "scheduled_departure_utc",
    "scheduled_departure_local", "destination_station_id", "platform_code",
    "platform_is_normal", "delay_seconds", "is_canceled", "has_left", "is_extra",
    "occupancy", "departure_connection", "seen_utc",
]

DEPARTURE_KEY = ["station_id", "vehicle_id", "scheduled_departure_utc"]

FOLDED_COLUMNS = [
    "station_id", "vehicle_id", "scheduled_departure_utc", "scheduled_departure_local",
    "destination_station_id", "platform_code", "platform_is_normal", "delay_seconds",
    "is_canceled", "has_left", "is_extra", "occupancy", "departure_connection",
    "first_seen_utc", "last_seen_utc", "observation_count", "delay_first_seen_s",
    "first_seen_run_id", "last_seen_run_id",
]

DERIVED_COLUMNS = [
    "departure_date_local", "departure_hour_local", "departure_dow_local",
    "actual_departure_utc", "delay_minutes", "delay_growth_s", "is_on_time_2min",
    "is_on_time_6min", "delay_bucket", "delay_bucket_order",
]

DEPARTURE_COLUMNS = FOLDED_COLUMNS + DERIVED_COLUMNS

STATION_COLUMNS = [
    "station_id", "uic_code", "country_code", "name", "standard_name", "latitude",
    "longitude", "source_url", "is_hub", "first_seen_utc", "last_seen_utc",
]

VEHICLE_COLUMNS = [
    "vehicle_id", "short_name", "vehicle_number", "type_raw", "type_code", "service_line",
    "source_url", "first_seen_utc", "last_seen_utc",
]

VEHICLE_TYPE_COLUMNS = ["type_code", "label", "description", "is_seeded"]

PLATFORM_COLUMNS = ["station_id", "platform_code", "first_seen_utc", "last_seen_utc"]

LEDGER_COLUMNS = [
    "run_id", "trigger_source", "invocation_id", "requested_station", "station_id",
    "api_status_code", "api_url", "feed_timestamp_utc", "departures_returned",
    "rows_inserted", "rows_updated", "rows_skipped", "stations_upserted",
    "vehicles_upserted", "started_utc", "finished_utc", "duration_ms", "status",
    "error_message",
]

SCHEDULE_COLUMNS = [
    "station_id", "gtfs_station_id", "service_date", "scheduled_departure_local",
    "train_number", "route_short_name", "trip_headsign", "planned_platform",
    "gtfs_trip_id", "feed_version",
]

# Accepted delay range of a stored departure, in seconds.
MIN_DELAY_S = -3600
MAX_DELAY_S = 172800
