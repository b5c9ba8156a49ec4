"""How departures, trains, stations and polling develop over time.

These analyses need the order of events, which the current-state tables don't keep.
``sightings`` are de-duplicated sightings of accepted polls, ``departures`` the current
state. Sightings of the same departure meet by its full key, so a busy station is spread
over all tasks. Windows only span what is small by nature: the service days of one train number,
the departures of one vehicle, the polls of one station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwise import schemas
from boardwise.functions.columns import DEFAULT_TIMEZONE, pct, utc_to_local

KEY = schemas.DEPARTURE_KEY
LEAD_STEP_MIN = 15
LEG_HOURS = 12
# Local hours in which boards are polled on weekdays, first and last.
POLLED_HOURS = [(6, 9), (16, 19)]


def _seconds_between(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def _minutes_between(start: str, end: str) -> Column:
    """Minute boundaries between two times."""
    minute = [F.date_trunc("minute", c).cast("timestamp_ntz") for c in (start, end)]
    return F.timestamp_diff("MINUTE", *minute)


def announced_delay_error(sightings: DataFrame, departures: DataFrame) -> DataFrame:
    """By time left before departure: how far the announced delay was from the last one announced.

    The last sighting of a departure has nothing to be compared with, and cancelled
    sightings and departures announce no delay; these are left out. ``lead_minutes`` steps
    down by quarters of an hour and is negative after the scheduled time.
    """
    final = departures.where("not is_canceled").select(*KEY, F.col("last_seen_run_id").alias("last_run"), F.col("delay_seconds").alias("final_s"))
    seen = sightings.where("not is_canceled").select("run_id", "seen_utc", "delay_seconds", *KEY).distinct().join(final, KEY).where("run_id <> last_run")
    lead = F.floor(_seconds_between("seen_utc", "scheduled_departure_utc") / (60 * LEAD_STEP_MIN)) * LEAD_STEP_MIN
    error = F.col("final_s") - F.col("delay_seconds")
    return seen.groupBy(lead.cast("long").alias("lead_minutes")).agg(
        F.count("*").alias("sightings"), F.avg(error).alias("mean_error_s"), F.avg(F.abs(error)).alias("mean_abs_error_s"))


def reinstated_departures(sightings: DataFrame, departures: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures that were announced as cancelled and ran after all."""
    place = F.struct("seen_utc", "run_id")
    seen = sightings.select("run_id", "seen_utc", "is_canceled", *KEY)
    cancelled = seen.where("is_canceled").groupBy(*KEY).agg(
        F.min("seen_utc").alias("first_cancelled_utc"), F.max(place).alias("last_cancelled"), F.countDistinct("run_id").alias("cancelled_sightings"))
    running = departures.where("not is_canceled").select(*KEY, "scheduled_departure_local", "delay_seconds").join(cancelled, KEY)
    back = seen.join(running.select(*KEY, "last_cancelled"), KEY).where(place > F.col("last_cancelled")).groupBy(*KEY).agg(
        F.min("seen_utc").alias("reinstated_utc"))
    names = stations.select("station_id", F.col("name").alias("station_name"))
    return running.join(back, KEY).join(names, "station_id", "left").select(
        *KEY, "station_name", "scheduled_departure_local", "first_cancelled_utc", "reinstated_utc", "cancelled_sightings", "delay_seconds")


def cancellation_streaks(departures: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Runs of successive service days on which a train number was cancelled altogether.

    Calendar days on which the number isn't due don't break a streak.
    """
    numbers = vehicles.where("vehicle_number is not null").select("vehicle_id", "vehicle_number")
    days = departures.join(numbers, "vehicle_id").groupBy("vehicle_number", F.col("departure_date_local").alias("day")).agg(
        F.bool_and("is_canceled").alias("cancelled"))
    number = Window.partitionBy("vehicle_number")
    ran_before = F.count_if(~F.col("cancelled")).over(number.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    days = days.withColumns({"streak": ran_before, "service_days": F.count("*").over(number), "last_day": F.max("day").over(number)})
    return days.where("cancelled").groupBy("vehicle_number", "streak").agg(
        F.min("day").alias("streak_start"), F.max("day").alias("streak_end"), F.count("*").alias("cancelled_days"),
        F.first("service_days").alias("service_days"), (F.first("last_day") > F.max("day")).alias("resumed")).drop("streak")


def delay_between_stations(departures: DataFrame, stations: DataFrame) -> DataFrame:
    """Between which successive polled stations the delay of the same train grows or shrinks."""
    ahead = Window.partitionBy("vehicle_id").orderBy("scheduled_departure_utc", "station_id")
    legs = departures.where("not is_canceled").select(
        F.col("station_id").alias("from_station_id"), F.lead("station_id").over(ahead).alias("to_station_id"),
        _seconds_between("scheduled_departure_utc", F.lead("scheduled_departure_utc").over(ahead)).alias("apart"),
        (F.lead("delay_seconds").over(ahead) - F.col("delay_seconds")).alias("change"),
    ).where((F.col("from_station_id") != F.col("to_station_id")) & (F.col("apart") < LEG_HOURS * 3600))
    found = legs.groupBy("from_station_id", "to_station_id").agg(
        F.count("*").alias("legs"), F.avg("change").alias("avg_delay_change_s"), F.count_if(F.col("change") > 60).alias("worsened"))
    for end in ("from", "to"):
        found = found.join(stations.select(F.col("station_id").alias(f"{end}_station_id"), F.col("name").alias(f"{end}_station_name")),
                           f"{end}_station_id", "left")
    return found.select("from_station_id", "to_station_id", "from_station_name", "to_station_name", "legs", "avg_delay_change_s",
                        pct("worsened", "legs").alias("pct_worsened"))


def _polls_due_before(local: Column, interval: int) -> Column:
    """How many scheduled polls lie before a local time, counted from a Monday long ago.

    Polls are due every ``interval`` minutes from each full hour of the polled hours, on weekdays.
    Clocks change on Sundays at night, when none is due, so local times can be compared directly.
    """
    day = F.datediff(local.cast("date"), F.lit("1970-01-05"))
    weekday = F.pmod(day, F.lit(7))
    hours = [h for first, last in POLLED_HOURS for h in range(first, last + 1)]
    per_hour = -(-60 // interval)
    earlier = sum((F.hour(local) > h).cast("long") for h in hours) * per_hour
    now = F.when(F.hour(local).isin(hours), F.ceil(F.minute(local) / interval)).otherwise(0)
    return ((day - weekday) / 7 * 5 + F.least(weekday, F.lit(5))).cast("long") * per_hour * len(hours) + F.when(weekday < 5, earlier + now).otherwise(0)


def poll_gaps(ledger: DataFrame, stations: DataFrame, interval_minutes: int = 15, tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Gaps between successive successful polls of a hub that are longer than the poll interval, with the polls missed."""
    after = Window.partitionBy("station_id").orderBy("started_utc", "run_id")
    gaps = ledger.where("status = 'success'").select(
        "station_id", F.col("started_utc").alias("gap_start_utc"), F.lead("started_utc").over(after).alias("gap_end_utc"))
    gaps = gaps.withColumn("gap_minutes", _minutes_between("gap_start_utc", "gap_end_utc")).where(F.col("gap_minutes") > interval_minutes)
    next_minute = F.timestamp_add("MINUTE", F.lit(1), F.col("gap_start_utc"))
    missed = _polls_due_before(utc_to_local("gap_end_utc", tz), interval_minutes) - _polls_due_before(utc_to_local(next_minute, tz), interval_minutes)
    return gaps.join(stations.select("station_id", F.col("name").alias("station_name")), "station_id", "left").select(
        "station_id", "station_name", "gap_start_utc", "gap_end_utc", "gap_minutes", missed.alias("missed_polls"))


def station_history(rows: DataFrame) -> DataFrame:
    """Every name a station has carried, with the time it was valid.

    ``rows`` are those that the station dimension is folded from, with their order
    ``(seen_utc, seq)``. A busy station has a row for every board that names it, so rows are
    first reduced to stretches of one name within each day, and only these are put in order per station.
    """
    place = F.struct("seen_utc", "seq", "name")

    def stretches(of: DataFrame, by: list[str]) -> DataFrame:
        """Successive rows with the same name, as one: with its first place and all its sightings."""
        order = Window.partitionBy(*by).orderBy("place")
        before = F.lag("name").over(order)
        return (
            of.withColumn("new", before.isNull() | (before != F.col("name")))
            .withColumn("stretch", F.count_if("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*by, "stretch").agg(F.first("name").alias("name"), F.min("place").alias("place"), F.sum("sightings").alias("sightings")))

    daily = rows.select("station_id", "seen_utc", "seq", "name", F.col("seen_utc").cast("date").alias("day")).select(
        "station_id", "day", "name", place.alias("place"), F.lit(1).cast("long").alias("sightings"))
    versions = stretches(stretches(daily, ["station_id", "day"]).drop("stretch"), ["station_id"])
    order = Window.partitionBy("station_id").orderBy("stretch")
    until = F.lead("place").over(order)["seen_utc"]
    return versions.select(
        "station_id", F.col("stretch").cast("int").alias("version_no"), "name", F.col("place")["seen_utc"].alias("valid_from"),
        until.alias("valid_to"), until.isNull().alias("is_current"), "sightings")


def departure_changes(sightings: DataFrame) -> DataFrame:
    """Every change of delay, platform or cancellation that boards announced, with the notice that passengers had.

    The delays of cancelled sightings and unknown platforms are passed over. Changes are found in
    the sightings of one departure at a time, which are as many as its polls.
    """
    seen = sightings.select("run_id", "seen_utc", *KEY, "delay_seconds", "platform_code", "is_canceled").distinct()
    fields = {"delay": F.when(~F.col("is_canceled"), F.col("delay_seconds").cast("string")), "platform": F.col("platform_code"),
              "canceled": F.col("is_canceled").cast("string")}
    values = seen.select("run_id", F.col("seen_utc").alias("changed_utc"), *KEY, F.inline(F.array(*[
        F.struct(F.lit(name).alias("field"), value.alias("new_value")) for name, value in fields.items()]))).where("new_value is not null")
    before = F.lag("new_value").over(Window.partitionBy(*KEY, "field").orderBy("changed_utc", "run_id"))
    return values.withColumn("old_value", before).where("old_value <> new_value").select(
        *KEY, "field", "run_id", "changed_utc", "old_value", "new_value",
        _minutes_between("changed_utc", "scheduled_departure_utc").alias("minutes_of_notice"))


def delay_growth_by_hour(departures: DataFrame) -> DataFrame:
    """Per local hour, how delays grew between the first and the last sighting of departures seen again."""
    means = {"avg_first_delay_s": "delay_first_seen_s", "avg_final_delay_s": "delay_seconds", "avg_delay_growth_s": "delay_growth_s"}
    return departures.where("observation_count > 1").groupBy("departure_hour_local").agg(
        F.count("*").alias("departures"), *[F.avg(c).alias(name) for name, c in means.items()])


def station_hour_delay_grid(departures: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures and mean delay per station and local hour, for a heat map; cancelled ones have no delay."""
    cells = departures.groupBy("station_id", "departure_hour_local").agg(
        F.count("*").alias("departures"), F.avg(F.when(~F.col("is_canceled"), F.col("delay_seconds"))).alias("avg_delay_seconds"))
    return cells.join(stations.select("station_id", F.col("name").alias("station_name")), "station_id", "left").select(
        "station_id", "station_name", "departure_hour_local", "departures", "avg_delay_seconds")
