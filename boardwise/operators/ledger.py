"""The run ledger, invocation summaries, and the vehicle-class dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwise import schemas

# Widths of the ledger's text columns.
LEDGER_WIDTH = {"trigger_source": 10, "invocation_id": 64, "requested_station": 120,
                "api_url": 400, "error_message": 1000}


def run_facts(parsed: DataFrame) -> DataFrame:
    """Small per-run facts from parsed polls, one row per ``run_id``.

    Repeated landings of a poll are identical here, so the duplicate removal is
    a cheap keyed aggregate over narrow rows, never over payloads.
    """
    return parsed.select(
        "run_id", "trigger_source", "invocation_id", "requested_station", "seen_utc",
        "finished_utc", "duration_ms", "api_status_code", "api_url", "error_kind",
        F.col("origin")["station_id"].alias("station_id"), "feed_timestamp_utc",
        "departures_returned", "rows_kept", "rows_skipped", "accepted",
        F.when(F.col("origin").isNotNull(), F.size("termini") + 1).otherwise(0).alias("stations_seen"),
        F.size("board_vehicles").alias("vehicles_seen"),
        F.when(F.col("origin").isNotNull() & ~F.forall(
            "kept", lambda x: x["delay_seconds"].between(schemas.MIN_DELAY_S, schemas.MAX_DELAY_S)),
            F.lit(True)).otherwise(F.lit(False)).alias("delay_out_of_range"),
    ).dropDuplicates(["run_id"])


def _error_message(status: F.Column) -> F.Column:
    code = F.col("api_status_code")
    msg = (F.when(F.col("error_kind") == "http_error",
                  F.concat(F.lit("HTTP error: status "), F.coalesce(code.cast("string"), F.lit("none"))))
           .when(F.col("error_kind") == "not_json", F.lit("response body is not JSON"))
           .when(F.col("error_kind") == "not_object", F.lit("response JSON is not an object"))
           .when(F.col("station_id").isNull(), F.lit("no station identity in the board"))
           .when(F.col("delay_out_of_range"),
                 F.lit(f"a departure delay is outside [{schemas.MIN_DELAY_S}, {schemas.MAX_DELAY_S}] seconds"))
           .otherwise(F.lit("poll rejected")))
    return F.when(status == "failed", F.substring(msg, 1, LEDGER_WIDTH["error_message"]))


def run_ledger(facts: DataFrame, actions: DataFrame) -> DataFrame:
    """One audit row per poll: status, counts, timing and error text.

    ``facts`` comes from :func:`run_facts`; ``actions`` from ``merge_actions``.
    """
    f = facts.join(actions, "run_id", "left")
    running = F.col("finished_utc").isNull()
    status = (F.when(running, F.lit("running"))
              .when(F.col("accepted"), F.lit("success"))
              .otherwise(F.lit("failed")))
    clean = F.col("error_kind").isNull()

    def by_status(value: F.Column) -> F.Column:
        return (F.when(status == "success", value.cast("int"))
                .when(status == "failed", F.lit(0))
                .otherwise(F.lit(None).cast("int")))

    out = f.select(
        "run_id",
        F.substring("trigger_source", 1, LEDGER_WIDTH["trigger_source"]).alias("trigger_source"),
        F.substring("invocation_id", 1, LEDGER_WIDTH["invocation_id"]).alias("invocation_id"),
        F.substring("requested_station", 1, LEDGER_WIDTH["requested_station"]).alias("requested_station"),
        "station_id",
        "api_status_code",
        F.substring("api_url", 1, LEDGER_WIDTH["api_url"]).alias("api_url"),
        F.when(clean, F.col("feed_timestamp_utc")).alias("feed_timestamp_utc"),
        F.when(clean, F.col("departures_returned")).cast("int").alias("departures_returned"),
        by_status(F.coalesce("rows_inserted", F.lit(0))).alias("rows_inserted"),
        by_status(F.coalesce("rows_updated", F.lit(0))).alias("rows_updated"),
        F.when(clean, F.col("rows_skipped")).cast("int").alias("rows_skipped"),
        by_status(F.col("stations_seen")).alias("stations_upserted"),
        by_status(F.col("vehicles_seen")).alias("vehicles_upserted"),
        F.col("seen_utc").alias("started_utc"),
        "finished_utc",
        "duration_ms",
        status.alias("status"),
        _error_message(status).alias("error_message"),
    )
    return out.select(*schemas.LEDGER_COLUMNS)


def invocation_summary(ledger: DataFrame) -> DataFrame:
    """Per invocation: stations polled, succeeded and failed, summed rows and time."""
    ok = F.col("status") == "success"
    g = ledger.where(F.col("invocation_id").isNotNull()).groupBy("invocation_id", "trigger_source").agg(
        F.min("started_utc").alias("started_utc"),
        F.count(F.lit(1)).alias("stations_polled"),
        F.count_if(ok).alias("stations_succeeded"),
        F.count_if(~ok).alias("stations_failed"),
        F.sum(F.coalesce("departures_returned", F.lit(0))).cast("bigint").alias("departures_returned"),
        F.sum(F.coalesce("rows_inserted", F.lit(0))).cast("bigint").alias("rows_inserted"),
        F.sum(F.coalesce("rows_updated", F.lit(0))).cast("bigint").alias("rows_updated"),
        F.sum(F.coalesce("duration_ms", F.lit(0))).cast("bigint").alias("duration_ms"),
    )
    return g.withColumn(
        "status", F.when(F.col("stations_failed") == 0, F.lit("ok")).otherwise(F.lit("partial")))


def extend_vehicle_types(classes: DataFrame, vehicle_rows: DataFrame) -> DataFrame:
    """Documented classes plus every class code met in the feed, labelled with itself."""
    documented = classes.select("type_code", "label", "description", F.lit(True).alias("is_seeded"))
    discovered = vehicle_rows.select("type_code").where(F.col("type_code").isNotNull()).distinct()
    new = discovered.join(documented.select("type_code"), "type_code", "left_anti").select(
        "type_code", F.col("type_code").alias("label"),
        F.lit(None).cast("string").alias("description"), F.lit(False).alias("is_seeded"))
    return documented.unionByName(new)


def seed_vehicle_types(existing: DataFrame, seed: DataFrame) -> DataFrame:
    """Upsert documented classes; a discovered code that is now documented is promoted."""
    e = existing.alias("e")
    s = seed.select("type_code", "label", "description").alias("s")
    j = e.join(s, "type_code", "full_outer")
    seeded = F.col("s.label").isNotNull()
    return j.select(
        "type_code",
        F.when(seeded, F.col("s.label")).otherwise(F.col("e.label")).alias("label"),
        F.when(seeded, F.col("s.description")).otherwise(F.col("e.description")).alias("description"),
        F.when(seeded, F.lit(True)).otherwise(F.col("e.is_seeded")).alias("is_seeded"),
    )
