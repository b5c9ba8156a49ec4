"""Shredding landed board polls into typed rows.

A landed poll carries one JSON board.  Everything that depends on a single
board (entry parsing, the in-board de-duplication, the accounting counts, the
stations, vehicles and platforms a board mentions) is computed in place on the
poll's own row with array functions.  That keeps the whole stage narrow: once the
polls are spread over the tasks, no shuffle happens until rows from different polls
have to meet, in the fold.

Repeated landings of the same poll are not removed here.  Every consumer is
either keyed by ``run_id`` or idempotent under exact copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwise import schemas
from boardwise.functions.columns import (
    DEFAULT_TIMEZONE,
    clean_text,
    country_from_uic,
    epoch_to_utc,
    once,
    parse_coordinate,
    parse_flag,
    parse_int_clamped,
    uic_from_station_id,
    utc_to_local,
)
from boardwise.sources.boards import STRICT_JSON, first_char, is_one_json_value, spread_polls

ENVELOPE_COLUMNS = [
    "run_id", "trigger_source", "invocation_id", "requested_station", "seen_utc",
    "finished_utc", "duration_ms", "api_status_code", "api_url", "payload",
]

# Width limits of the stored text columns.
WIDTH = {
    "station_id": 24, "vehicle_id": 40, "platform_code": 8, "occupancy": 10,
    "departure_connection": 200, "name": 120, "source_url": 200, "short_name": 40,
    "vehicle_number": 12, "type_raw": 12, "type_code": 8, "service_line": 8,
}

# Class code used when a vehicle has no published type.
FALLBACK_TYPE_CODE = "TRN"


def classify_polls(polls: DataFrame) -> DataFrame:
    """Flag each landed poll as an HTTP error, a non-JSON body or non-object JSON.

    Adds ``error_kind`` (NULL for a clean poll) and ``_board``, the parsed top of
    the board for clean polls.  Narrow: one output row per input row.  Each JSON
    parse is its own projected column, so it runs once per row.
    """
    payload = F.col("payload")
    status = F.col("api_status_code")
    http_error = status.isNull() | (status != 200)
    wrapped = F.concat(F.lit('{"v":'), payload, F.lit("}"))
    c = polls.withColumn("_head", first_char(payload)).withColumn("_single", is_one_json_value(payload))
    c = c.withColumn("_board", F.when(
        ~http_error & (F.col("_head") == "{"),
        F.from_json(payload, schemas.BOARD_JSON, {"columnNameOfCorruptRecord": "_corrupt_record", **STRICT_JSON}),
    ))
    # Wrapping the body as a value decides whether non-object text is valid JSON;
    # only bodies that do not start an object need it.
    c = c.withColumn("_valid", F.when(
        ~http_error & payload.isNotNull() & (F.col("_head") != "{") & (F.col("_head") != ""),
        F.from_json(wrapped, "struct<v:string,_c:string>", {"columnNameOfCorruptRecord": "_c", **STRICT_JSON})["_c"].isNull(),
    ))
    head = F.col("_head")
    error_kind = (
        F.when(http_error, F.lit("http_error"))
        .when(payload.isNull() | (head == "") | ~F.col("_single"), F.lit("not_json"))
        .when(head == "{", F.when(F.col("_board")["_corrupt_record"].isNotNull(), F.lit("not_json")))
        .when(F.col("_valid"), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )
    return c.withColumn("error_kind", error_kind).drop("_head", "_valid", "_single")


# What read_boards returns, restated in DuckDB SQL over the landed polls; the
# tests compare the Spark operator with it.
READ_BOARDS_SQL = """
SELECT run_id, trigger_source, invocation_id, requested_station, seen_utc, finished_utc,
       duration_ms, api_status_code, api_url, payload,
       CASE WHEN api_status_code IS NULL OR api_status_code <> 200 THEN 'http_error'
            WHEN payload IS NULL OR NOT json_valid(payload) THEN 'not_json'
            WHEN json_type(payload::JSON) <> 'OBJECT' THEN 'not_object'
       END AS error_kind
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY landed_utc) AS landing
      FROM board_polls)
WHERE landing = 1
"""


def read_boards(polls: DataFrame) -> DataFrame:
    """One row per poll with its envelope and ``error_kind``.

    Repeated landings of a ``run_id`` are one poll; the duplicate removal keeps a
    map-side partial aggregate, so a poll landed many times costs one row per
    task in the shuffle.
    """
    unique = polls.select(*ENVELOPE_COLUMNS).dropDuplicates(["run_id"])
    return classify_polls(unique).select(*ENVELOPE_COLUMNS, "error_kind")


def station_row(info: Column) -> Column:
    """A station struct from a feed ``stationinfo`` object (NULL id if absent)."""
    def row(sid: Column, uic: Column) -> Column:
        return F.struct(
            sid.alias("station_id"),
            uic.alias("uic_code"),
            country_from_uic(uic).alias("country_code"),
            F.coalesce(
                clean_text(info["name"], WIDTH["name"]),
                clean_text(info["standardname"], WIDTH["name"]),
                sid,
            ).alias("name"),
            clean_text(info["standardname"], WIDTH["name"]).alias("standard_name"),
            parse_coordinate(info["locationY"]).alias("latitude"),
            parse_coordinate(info["locationX"]).alias("longitude"),
            clean_text(info["@id"], WIDTH["source_url"]).alias("source_url"),
        )

    return once(clean_text(info["id"], WIDTH["station_id"]),
                lambda sid: once(uic_from_station_id(sid), lambda uic: row(sid, uic)))


def _fallback(primary: Column, secondary: Column) -> Column:
    """``primary`` unless it is absent or empty (tested before stripping)."""
    return F.when(primary.isNull() | (primary == ""), secondary).otherwise(primary)


def split_vehicle_type(type_raw: Column) -> tuple[Column, Column]:
    """('S32' -> 'S', '32'), ('IC' -> 'IC', NULL), (blank -> 'TRN', NULL)."""
    t = F.upper(F.coalesce(type_raw, F.lit("")))
    s_line = t.rlike("^S[0-9]+$")
    code = (F.when(t == "", F.lit(FALLBACK_TYPE_CODE))
            .when(s_line, F.lit("S"))
            .otherwise(F.substring(t, 1, WIDTH["type_code"])))
    line = F.when(s_line, F.substring(t, 2, WIDTH["service_line"]))
    return code, line


def _entry(x: Column) -> Column:
    """Typed fields of one raw entry; ``x`` has ``pos``, ``is_obj`` and parsed ``p``."""
    p = x["p"]
    vi = p["vehicleinfo"]
    pi = p["platforminfo"]
    vehicle_id = clean_text(_fallback(vi["name"], p["vehicle"]), WIDTH["vehicle_id"])
    platform = clean_text(_fallback(pi["name"], p["platform"]), WIDTH["platform_code"])
    occ_raw = p["occupancy"]
    occ_text = F.when(
        first_char(occ_raw) == "{",
        F.from_json(occ_raw, "struct<name:string>")["name"],
    ).otherwise(occ_raw)
    alerts = p["alerts"]

    def row(key: Column) -> Column:
        return F.struct(
            key["vehicle_id"].alias("vehicle_id"),
            key["scheduled"].alias("scheduled_departure_utc"),
            x["pos"].alias("pos"),
            (x["is_obj"] & key["scheduled"].isNotNull() & key["vehicle_id"].isNotNull()).alias("usable"),
            (x["is_obj"] & alerts.isNotNull() & ~alerts.isin("", "[]", "{}")).alias("has_alerts"),
            station_row(p["stationinfo"]).alias("dest"),
            once(platform, lambda code: F.when(code != "?", code)).alias("platform_code"),
            parse_flag(pi["normal"], None).alias("platform_is_normal"),
            F.coalesce(parse_int_clamped(p["delay"]), F.lit(0)).alias("delay_seconds"),
            parse_flag(p["canceled"], False).alias("is_canceled"),
            parse_flag(p["left"], False).alias("has_left"),
            parse_flag(p["isExtra"], False).alias("is_extra"),
            F.lower(clean_text(occ_text, WIDTH["occupancy"])).alias("occupancy"),
            clean_text(p["departureConnection"], WIDTH["departure_connection"]).alias("departure_connection"),
            clean_text(vi["shortname"], WIDTH["short_name"]).alias("short_name"),
            clean_text(vi["number"], WIDTH["vehicle_number"]).alias("vehicle_number"),
            clean_text(vi["type"], WIDTH["type_raw"]).alias("type_raw"),
            clean_text(vi["@id"], WIDTH["source_url"]).alias("vehicle_url"),
        )

    return once(F.struct(vehicle_id.alias("vehicle_id"), epoch_to_utc(p["time"]).alias("scheduled")), row)


def _last_per(sorted_arr: str, field: str) -> Column:
    """Elements of a sorted array whose ``field`` differs from the next element's."""
    arr = F.col(sorted_arr)
    return F.filter(
        arr,
        lambda x, i: (i + 1 >= F.size(arr))
        | (F.element_at(arr, i + 2)[field] != x[field]),
    )


def _first_per(sorted_arr: str, field: str) -> Column:
    """Elements of a sorted array whose ``field`` differs from the previous element's."""
    arr = F.col(sorted_arr)
    return F.filter(arr, lambda x, i: (i == 0) | (F.element_at(arr, i)[field] != x[field]))


def parse_boards(polls: DataFrame) -> DataFrame:
    """Parse every landed poll into per-board arrays and counts, in place.

    Output: the envelope, ``error_kind``, ``origin`` (station struct, NULL
    without an id), ``feed_timestamp_utc``, the arrays ``usable`` (typed entries),
    ``kept`` (one per departure key, the last entry wins), ``board_vehicles`` (last
    entry per vehicle), ``termini`` (first entry per terminus other than the origin)
    and ``board_platforms``, the accounting counts, and ``accepted``. The payload
    itself is left out, so that a cached parse doesn't hold it a second time. The polls are
    spread over the tasks first, however few files they landed in.
    """
    c = classify_polls(spread_polls(polls))
    board = F.col("_board")
    clean = F.col("error_kind").isNull()
    c = c.withColumn("_oinfo", F.when(
        clean & (first_char(board["stationinfo"]) == "{"),
        F.from_json(board["stationinfo"], schemas.STATION_JSON),
    ))
    c = c.withColumn("_origin", F.when(F.col("_oinfo").isNotNull(), station_row(F.col("_oinfo"))))
    has_origin = F.col("_origin")["station_id"].isNotNull()
    c = c.withColumn("_dep_text", F.when(
        has_origin & (first_char(board["departures"]) == "{"),
        F.from_json(board["departures"], schemas.DEPARTURES_JSON)["departure"],
    ))
    c = c.withColumn("_dep_head", first_char(F.col("_dep_text")))
    dep_text = F.col("_dep_text")
    h = F.col("_dep_head")
    c = c.withColumn("_elems", F.when(h == "[", F.from_json(dep_text, "array<string>"))
                     .when(h == "{", F.array(dep_text))
                     .otherwise(F.array().cast("array<string>")))
    c = c.select(
        *ENVELOPE_COLUMNS, "error_kind",
        F.when(has_origin, F.col("_origin")).alias("origin"),
        F.when(clean, epoch_to_utc(board["timestamp"])).alias("feed_timestamp_utc"),
        F.transform(
            F.coalesce(F.col("_elems"), F.array().cast("array<string>")),
            lambda e, i: F.struct(
                i.alias("pos"),
                (first_char(e) == "{").alias("is_obj"),
                F.when(first_char(e) == "{", F.from_json(e, schemas.ENTRY_JSON)).alias("p"),
            ),
        ).alias("_raw"),
    )
    c = c.withColumn("entries", F.transform("_raw", _entry)).drop("_raw")
    c = c.withColumn("usable", F.filter("entries", lambda x: x["usable"]))
    origin_id = F.col("origin")["station_id"]
    c = c.select(
        "*",
        F.array_sort("usable").alias("_by_key"),
        F.array_sort(F.transform("usable", lambda x: F.struct(
            x["vehicle_id"].alias("vehicle_id"), x["pos"].alias("pos"),
            x["short_name"].alias("short_name"), x["vehicle_number"].alias("vehicle_number"),
            x["type_raw"].alias("type_raw"), x["vehicle_url"].alias("source_url"),
        ))).alias("_by_vehicle"),
        F.array_sort(F.transform(
            F.filter("usable", lambda x: x["dest"]["station_id"].isNotNull()
                     & (x["dest"]["station_id"] != origin_id)),
            lambda x: F.struct(x["dest"]["station_id"].alias("station_id"),
                               x["pos"].alias("pos"), x["dest"].alias("dest")),
        )).alias("_by_terminus"),
    )
    key_arr = F.col("_by_key")
    kept = F.filter(
        key_arr,
        lambda x, i: (i + 1 >= F.size(key_arr))
        | ~((F.element_at(key_arr, i + 2)["vehicle_id"] == x["vehicle_id"])
            & (F.element_at(key_arr, i + 2)["scheduled_departure_utc"]
               == x["scheduled_departure_utc"])),
    )
    c = c.select(
        *[x for x in c.columns if not x.startswith("_")],
        kept.alias("kept"),
        _last_per("_by_vehicle", "vehicle_id").alias("board_vehicles"),
        F.transform(_first_per("_by_terminus", "station_id"), lambda x: x["dest"]).alias("termini"),
        F.array_distinct(F.transform(
            F.filter("usable", lambda x: x["platform_code"].isNotNull()),
            lambda x: x["platform_code"],
        )).alias("board_platforms"),
    )
    returned = F.size("entries")
    kept_n = F.size("kept")
    unusable = returned - F.size("usable")
    dups = F.size("usable") - kept_n
    in_range = F.forall(
        "kept", lambda x: x["delay_seconds"].between(schemas.MIN_DELAY_S, schemas.MAX_DELAY_S))
    return c.select(
        "*",
        returned.alias("departures_returned"),
        kept_n.alias("rows_kept"),
        dups.alias("duplicates_dropped"),
        unusable.alias("unusable_dropped"),
        F.size(F.filter("entries", lambda x: x["has_alerts"])).alias("alerts_seen"),
        (dups + unusable).alias("rows_skipped"),
        (F.col("error_kind").isNull() & origin_id.isNotNull()
         & F.col("finished_utc").isNotNull() & in_range).alias("accepted"),
    ).drop("payload", "entries")


def _sighting_rows(parsed: DataFrame, array_col: str, tz: str) -> DataFrame:
    rows = parsed.where(F.col("origin").isNotNull()).select(
        "run_id", "seen_utc", F.col("origin")["station_id"].alias("station_id"),
        F.explode(array_col).alias("e"),
    )
    e = F.col("e")
    return rows.select(
        "run_id",
        e["pos"].alias("pos"),
        "station_id",
        e["vehicle_id"].alias("vehicle_id"),
        e["scheduled_departure_utc"].alias("scheduled_departure_utc"),
        utc_to_local(e["scheduled_departure_utc"], tz).alias("scheduled_departure_local"),
        e["dest"]["station_id"].alias("destination_station_id"),
        e["platform_code"].alias("platform_code"),
        e["platform_is_normal"].alias("platform_is_normal"),
        e["delay_seconds"].alias("delay_seconds"),
        e["is_canceled"].alias("is_canceled"),
        e["has_left"].alias("has_left"),
        e["is_extra"].alias("is_extra"),
        e["occupancy"].alias("occupancy"),
        e["departure_connection"].alias("departure_connection"),
        "seen_utc",
    )


def shred_departures(parsed: DataFrame, tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """One typed sighting per usable entry of every clean poll with an origin."""
    return _sighting_rows(parsed, "usable", tz)


def dedupe_sightings(parsed: DataFrame, tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """One sighting per departure key within each payload; the last entry wins."""
    return _sighting_rows(parsed, "kept", tz)


def payload_accounting(parsed: DataFrame) -> DataFrame:
    """Per clean poll: entries returned, kept, duplicate and unusable, alerts, feed time."""
    return parsed.where(F.col("error_kind").isNull()).select(
        "run_id",
        F.col("origin")["station_id"].alias("station_id"),
        "feed_timestamp_utc",
        "departures_returned", "rows_kept", "duplicates_dropped", "unusable_dropped",
        "alerts_seen", "rows_skipped",
    )


def extract_stations(parsed: DataFrame) -> DataFrame:
    """Per poll with an origin: the origin (a hub) and the termini of usable entries."""
    base = parsed.where(F.col("origin").isNotNull())
    origin = base.select("run_id", "seen_utc", F.col("origin").alias("s"), F.lit(True).alias("is_hub"))
    termini = base.select("run_id", "seen_utc", F.explode("termini").alias("s"),
                          F.lit(False).alias("is_hub"))
    rows = origin.unionByName(termini)
    s = F.col("s")
    return rows.select(
        "run_id", s["station_id"].alias("station_id"), s["uic_code"].alias("uic_code"),
        s["country_code"].alias("country_code"), s["name"].alias("name"),
        s["standard_name"].alias("standard_name"), s["latitude"].alias("latitude"),
        s["longitude"].alias("longitude"), s["source_url"].alias("source_url"),
        "is_hub", "seen_utc",
    )


def extract_vehicles(parsed: DataFrame) -> DataFrame:
    """Per poll with an origin: one row per vehicle id, the last entry wins."""
    rows = parsed.where(F.col("origin").isNotNull()).select(
        "run_id", "seen_utc", F.explode("board_vehicles").alias("v"))
    v = F.col("v")
    code, line = split_vehicle_type(v["type_raw"])
    return rows.select(
        "run_id", v["vehicle_id"].alias("vehicle_id"), v["short_name"].alias("short_name"),
        v["vehicle_number"].alias("vehicle_number"), v["type_raw"].alias("type_raw"),
        code.alias("type_code"), line.alias("service_line"), v["source_url"].alias("source_url"),
        "seen_utc",
    )


def extract_platforms(parsed: DataFrame) -> DataFrame:
    """Per poll with an origin: distinct known (station, platform) pairs in use."""
    return parsed.where(F.col("origin").isNotNull()).select(
        "run_id", F.col("origin")["station_id"].alias("station_id"),
        F.explode("board_platforms").alias("platform_code"), "seen_utc",
    )
