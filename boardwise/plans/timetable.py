"""Timetable expansion and reconciliation with the observed departures.

The timetable is expanded over active service dates with an equi-join on
``service_id`` (skewed services are split by adaptive skew-join handling),
mapped onto polled hubs by UIC code, and matched to observations with an
equi-join on (station, local minute): the candidate set is bounded by the
trains sharing one station-minute, so the match never fans out beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwise import schemas
from boardwise.functions.columns import clean_text, pct

# Text widths of the scheduled-departures table.
SCHEDULE_WIDTH = {"train_number": 12, "route_short_name": 60, "trip_headsign": 120,
                  "planned_platform": 8, "gtfs_trip_id": 80}
# A stop id needs at least this many digits to be a UIC station code.
MIN_UIC_DIGITS = 6


def _stop_uic(stop_id: F.Column) -> tuple[F.Column, F.Column]:
    digits = F.regexp_replace(F.coalesce(stop_id, F.lit("")), "[^0-9]", "")
    long_enough = F.length(digits) >= MIN_UIC_DIGITS
    return long_enough, F.lpad(digits, 9, "0")


def _expanded_calls(calls: DataFrame, calendar: DataFrame, dates: DataFrame) -> DataFrame:
    active = calendar.where(F.col("exception_type") == 1).select("service_id", "service_date") \
        .join(dates.select(F.col("service_date")).distinct(), "service_date", "left_semi").distinct()
    return calls.join(active, "service_id")


def _hub_uic(stations: DataFrame) -> DataFrame:
    return stations.where(F.col("is_hub")).groupBy("uic_code").agg(
        F.min("station_id").alias("hub_station_id"))


def expand_timetable(calls: DataFrame, calendar: DataFrame, feed_versions: DataFrame,
                     stations: DataFrame, dates: DataFrame) -> DataFrame:
    """Timetable calls expanded over active dates onto hub stations, de-duplicated.

    ``dates`` has a ``service_date`` column; ``stations`` is the station
    dimension (hubs carry ``is_hub``).  Times past 24:00 roll into the next
    day while ``service_date`` stays; the key is (station, local time, train
    number) with NULL train numbers equal, and a repeat keeps the greatest
    (service_date, trip id).
    """
    ok, uic = _stop_uic(F.col("station_id"))
    at_hubs = calls.where(ok).withColumn("uic_code", uic).join(_hub_uic(stations), "uic_code")
    x = _expanded_calls(at_hubs, calendar, dates)
    version = feed_versions.agg(F.max("feed_version").alias("feed_version"))
    rows = x.select(
        F.col("hub_station_id").alias("station_id"),
        F.col("station_id").alias("gtfs_station_id"),
        "service_date",
        F.timestamp_add("SECOND", F.col("departure_secs"),
                        F.col("service_date").cast("timestamp_ntz")).alias("scheduled_departure_local"),
        clean_text("trip_short_name", SCHEDULE_WIDTH["train_number"]).alias("train_number"),
        clean_text("route_short_name", SCHEDULE_WIDTH["route_short_name"]).alias("route_short_name"),
        clean_text("trip_headsign", SCHEDULE_WIDTH["trip_headsign"]).alias("trip_headsign"),
        clean_text("platform_code", SCHEDULE_WIDTH["planned_platform"]).alias("planned_platform"),
        clean_text("trip_id", SCHEDULE_WIDTH["gtfs_trip_id"]).alias("gtfs_trip_id"),
    )
    key = ["station_id", "scheduled_departure_local", "train_number"]
    best = rows.groupBy(*key).agg(F.max_by(
        F.struct("gtfs_station_id", "service_date", "route_short_name", "trip_headsign",
                 "planned_platform", "gtfs_trip_id"),
        F.struct("service_date", "gtfs_trip_id")).alias("r"))
    r = F.col("r")
    out = best.select(
        "station_id", r["gtfs_station_id"].alias("gtfs_station_id"),
        r["service_date"].alias("service_date"), "scheduled_departure_local", "train_number",
        r["route_short_name"].alias("route_short_name"), r["trip_headsign"].alias("trip_headsign"),
        r["planned_platform"].alias("planned_platform"), r["gtfs_trip_id"].alias("gtfs_trip_id"),
    )
    # The feed table holds one version row; a one-row aggregate joined on a constant.
    out = out.withColumn("_k", F.lit(1)).join(
        F.broadcast(version.withColumn("_k", F.lit(1))), "_k", "left").drop("_k")
    return out.select(*schemas.SCHEDULE_COLUMNS)


def timetable_skips(calls: DataFrame, calendar: DataFrame, stations: DataFrame,
                    dates: DataFrame) -> DataFrame:
    """Counts of expanded calls skipped for a short stop id and for a non-hub stop."""
    x = _expanded_calls(calls, calendar, dates)
    ok, uic = _stop_uic(F.col("station_id"))
    x = x.withColumn("_ok", ok).withColumn("_uic", uic)
    hubs = _hub_uic(stations).select(F.col("uic_code").alias("_uic"), F.lit(True).alias("_hub"))
    x = x.join(hubs, "_uic", "left")
    return x.agg(
        F.count(F.lit(1)).alias("calls_expanded"),
        F.count_if(~F.col("_ok")).alias("skipped_short_stop_id"),
        F.count_if(F.col("_ok") & F.col("_hub").isNull()).alias("skipped_not_hub"),
    )


def schedule_id(key_cols=("station_id", "scheduled_departure_local", "train_number")) -> F.Column:
    """A stable identifier of a scheduled call: a hash of its key."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in key_cols]
    return F.md5(F.concat_ws("|", *parts))


def replace_timetable_dates(existing: DataFrame, new_rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Existing rows of dates not requested, plus every new row.

    A requested date with no new rows ends up empty.
    """
    requested = dates.select("service_date").distinct()
    kept = existing.join(requested, "service_date", "left_anti")
    return kept.unionByName(new_rows.select(*existing.columns))


def schedule_vs_observed(schedule: DataFrame, departures: DataFrame, vehicles: DataFrame,
                         stations: DataFrame) -> DataFrame:
    """Exactly one row per scheduled call with its best observed departure."""
    obs = departures.select(
        "station_id", "scheduled_departure_local", "vehicle_id", "first_seen_utc",
        "first_seen_run_id", "delay_seconds", "is_canceled", "platform_code",
        "observation_count",
    ).join(vehicles.select("vehicle_id", "vehicle_number"), "vehicle_id", "left")
    s = schedule.select(*schemas.SCHEDULE_COLUMNS)
    j = s.join(obs, ["station_id", "scheduled_departure_local"], "left")
    same_train = (F.col("train_number").isNotNull()
                  & (F.upper("vehicle_number") == F.upper("train_number")))
    w = Window.partitionBy("station_id", "scheduled_departure_local", "train_number").orderBy(
        F.when(same_train, 0).otherwise(1), F.col("first_seen_utc").asc_nulls_last(),
        F.col("first_seen_run_id").asc_nulls_last(), F.col("vehicle_id").asc_nulls_last())
    best = j.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    sampled = departures.select(
        "station_id", F.col("departure_date_local").alias("service_date"),
        F.col("departure_hour_local").alias("scheduled_hour_local"),
    ).distinct().withColumn("hour_was_sampled", F.lit(True))
    best = best.withColumn("scheduled_hour_local", F.hour("scheduled_departure_local"))
    best = best.join(sampled, ["station_id", "service_date", "scheduled_hour_local"], "left")
    names = stations.select("station_id", F.col("name").alias("station_name"))
    best = best.join(names, "station_id", "left")
    seen = F.col("vehicle_id").isNotNull()
    quality = (F.when(~seen, F.lit("not observed"))
               .when(same_train, F.lit("time + train number"))
               .otherwise(F.lit("time only")))
    plan, actual = F.col("planned_platform"), F.col("platform_code")
    different = F.when(seen & plan.isNotNull() & actual.isNotNull(), F.upper(plan) != F.upper(actual))
    return best.select(
        "station_id", "station_name", "service_date", "scheduled_departure_local",
        "scheduled_hour_local", "train_number", "route_short_name", "trip_headsign",
        "planned_platform", "vehicle_id", "delay_seconds", "is_canceled",
        F.col("platform_code").alias("observed_platform"), "observation_count",
        seen.alias("was_observed"), (~seen).alias("unobserved"),
        F.coalesce("hour_was_sampled", F.lit(False)).alias("hour_was_sampled"),
        quality.alias("match_quality"),
        different.alias("departed_from_different_platform"),
    )


def schedule_coverage(matched: DataFrame) -> DataFrame:
    """Per station, service date and hour: scheduled, observed, unseen and coverage."""
    g = matched.groupBy("station_id", "station_name", "service_date", "scheduled_hour_local").agg(
        F.bool_or("hour_was_sampled").alias("hour_was_sampled"),
        F.count(F.lit(1)).alias("scheduled"),
        F.count_if("was_observed").alias("observed"),
        F.count_if("unobserved").alias("not_observed"),
        F.count_if(F.col("was_observed") & F.col("is_canceled")).alias("cancelled_observed"),
        F.count_if(F.col("unobserved") & F.col("hour_was_sampled")).alias("silent_cancellation_candidates"),
    )
    return g.select(
        "station_id", "station_name", "service_date", "scheduled_hour_local", "hour_was_sampled",
        "scheduled", "observed", "not_observed", pct("observed", "scheduled").alias("coverage_pct"),
        "cancelled_observed", "silent_cancellation_candidates")


def coverage_kpi(coverage: DataFrame, station: str | None = None) -> DataFrame:
    """Headline coverage: totals, days, coverage overall and in sampled hours."""
    c = coverage if station is None else coverage.where(F.col("station_id") == station)
    sampled = F.col("hour_was_sampled")
    g = c.agg(
        F.sum("scheduled").alias("scheduled"), F.sum("observed").alias("observed"),
        F.countDistinct("service_date").alias("days_covered"),
        F.sum(F.when(sampled, F.col("scheduled")).otherwise(0)).alias("scheduled_sampled"),
        F.sum(F.when(sampled, F.col("observed")).otherwise(0)).alias("observed_sampled"),
        F.sum(F.when(~sampled, F.col("scheduled")).otherwise(0)).alias("scheduled_unsampled"),
        F.sum("silent_cancellation_candidates").alias("silent_candidates"),
    )
    return g.select(
        F.col("scheduled").cast("bigint").alias("scheduled"),
        F.col("observed").cast("bigint").alias("observed"), "days_covered",
        pct("observed", "scheduled").alias("coverage_pct"),
        F.col("scheduled_sampled").cast("bigint").alias("scheduled_sampled"),
        F.col("observed_sampled").cast("bigint").alias("observed_sampled"),
        pct("observed_sampled", "scheduled_sampled").alias("coverage_sampled_pct"),
        F.col("scheduled_unsampled").cast("bigint").alias("scheduled_unsampled"),
        F.col("silent_candidates").cast("bigint").alias("silent_candidates"),
    )


def coverage_by_hour(coverage: DataFrame, station: str | None = None) -> DataFrame:
    """Scheduled against observed calls per local hour, marking sampled hours."""
    c = coverage if station is None else coverage.where(F.col("station_id") == station)
    g = c.groupBy(F.col("scheduled_hour_local").alias("hour_local")).agg(
        F.bool_or("hour_was_sampled").alias("hour_was_sampled"),
        F.sum("scheduled").alias("scheduled"), F.sum("observed").alias("observed"))
    return g.select("hour_local", "hour_was_sampled",
                    F.col("scheduled").cast("bigint").alias("scheduled"),
                    F.col("observed").cast("bigint").alias("observed"),
                    pct("observed", "scheduled").alias("coverage_pct"))


def coverage_by_station(coverage: DataFrame) -> DataFrame:
    """Coverage and unseen-train count per station name, sampled hours only."""
    g = coverage.where(F.col("hour_was_sampled")).groupBy("station_name").agg(
        F.sum("scheduled").alias("scheduled"), F.sum("observed").alias("observed"),
        F.sum("silent_cancellation_candidates").alias("unseen_while_watching"))
    return g.select("station_name", F.col("scheduled").cast("bigint").alias("scheduled"),
                    F.col("observed").cast("bigint").alias("observed"),
                    pct("observed", "scheduled").alias("coverage_pct"),
                    F.col("unseen_while_watching").cast("bigint").alias("unseen_while_watching"))


def match_quality_mix(matched: DataFrame) -> DataFrame:
    """Count and share of each match quality."""
    g = matched.groupBy("match_quality").agg(F.count(F.lit(1)).alias("departures"))
    total = F.sum("departures").over(Window.partitionBy(F.lit(1)))
    return g.select("match_quality", "departures", pct(F.col("departures"), total).alias("pct_of_all"))


def _latest(rows: DataFrame, n: int) -> DataFrame:
    return rows.orderBy(F.col("scheduled_departure_local").desc(), F.col("station_id").asc(),
                        F.col("train_number").asc_nulls_first()).limit(n)


def platform_plan_vs_actual(matched: DataFrame, n: int = 25, station: str | None = None) -> DataFrame:
    """Latest scheduled calls that left from another platform than planned."""
    m = matched.where(F.col("departed_from_different_platform"))
    if station is not None:
        m = m.where(F.col("station_id") == station)
    return _latest(m, n).select(
        "station_id", "station_name", "scheduled_departure_local", "train_number", "trip_headsign",
        "planned_platform", "observed_platform", "delay_seconds", "is_canceled")


def unseen_while_watching(matched: DataFrame, n: int = 25, station: str | None = None) -> DataFrame:
    """Latest scheduled calls never seen although their station and hour were polled."""
    m = matched.where(F.col("unobserved") & F.col("hour_was_sampled"))
    if station is not None:
        m = m.where(F.col("station_id") == station)
    return _latest(m, n).select(
        "station_id", "station_name", "scheduled_departure_local", "train_number",
        "route_short_name", "trip_headsign", "planned_platform")


def timetable_load_report(calls: DataFrame, calendar: DataFrame, stations: DataFrame, dates: DataFrame, loaded: DataFrame) -> DataFrame:
    """What became of every timetable call that runs on a requested date: skipped, merged into another one, or loaded.

    ``loaded`` are the scheduled departures that the load stored. The four outcomes add up to
    the running calls of each date; a date without any has zeros.
    """
    ok, uic = _stop_uic(F.col("station_id"))
    hubs = _hub_uic(stations).select(F.col("uic_code").alias("_uic"), F.lit(True).alias("_hub"))
    # counted per service and stop before the dates multiply them
    stops = calls.select("service_id", ok.alias("_ok"), uic.alias("_uic")).join(hubs, "_uic", "left").groupBy("service_id").agg(
        F.count("*").alias("running_calls"), F.count_if(~F.col("_ok")).alias("skipped_short_id"),
        F.count_if(F.col("_ok") & F.col("_hub").isNull()).alias("skipped_not_hub"))
    counts = ["running_calls", "skipped_short_id", "skipped_not_hub"]
    running = _expanded_calls(stops, calendar, dates).groupBy("service_date").agg(*[F.sum(c).alias(c) for c in counts])
    kept = loaded.groupBy("service_date").agg(F.count("*").alias("loaded"))
    report = dates.select("service_date").distinct().join(running, "service_date", "left").join(kept, "service_date", "left").fillna(0)
    merged = F.col("running_calls") - F.col("skipped_short_id") - F.col("skipped_not_hub") - F.col("loaded")
    return report.select("service_date", *counts, merged.alias("merged"), "loaded")


def planned_platform_change_rate(matched: DataFrame) -> DataFrame:
    """Per station, the share of observed timetable calls that left from another platform than planned."""
    changed = F.col("departed_from_different_platform")
    return matched.where("was_observed").groupBy("station_id").agg(
        F.first("station_name").alias("station_name"), F.count("*").alias("matched_calls"), F.count(changed).alias("compared_calls"),
        F.count_if(changed).alias("changed_calls")).withColumn("pct_changed", pct("changed_calls", "compared_calls"))


def silent_cancellation_trains(matched: DataFrame, departures: DataFrame) -> DataFrame:
    """Per train number, how often its planned calls went unseen although its station was watched in that hour of that day."""
    watched = departures.select("station_id", F.col("departure_date_local").alias("_day"), F.col("departure_hour_local").alias("_hour")).distinct()
    local, unseen = F.col("scheduled_departure_local"), F.col("unobserved")
    calls = matched.where("train_number is not null").withColumns({"_day": local.cast("date"), "_hour": F.hour(local)}).join(
        watched, ["station_id", "_day", "_hour"], "left_semi")
    return calls.groupBy("train_number").agg(
        F.count("*").alias("watched_calls"), F.count_if(unseen).alias("unseen_calls"),
        F.countDistinct(F.when(unseen, F.col("service_date"))).alias("unseen_days"), F.max(F.when(unseen, local)).alias("last_unseen_local"),
    ).select("train_number", "watched_calls", "unseen_calls", pct("unseen_calls", "watched_calls").alias("pct_unseen"), "unseen_days", "last_unseen_local")
