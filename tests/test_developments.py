"""Analyses of how departures, trains, stations and polling develop, with literal rows. All trains and stations are made up."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from boardwise.operators.derive import date_dimension, hour_dimension
from boardwise.plans import developments as dev
from boardwise.plans import forecast, measures, timetable

NOON = datetime(2026, 10, 6, 12)
SIGHTINGS = ("run_id long, seen_utc timestamp_ntz, station_id string, vehicle_id string, scheduled_departure_utc timestamp_ntz, "
             "delay_seconds int, platform_code string, is_canceled boolean")
NAMES = "station_id string, name string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def sighting(run, minutes_before, delay, platform="1", cancelled=False, train="T1"):
    return run, NOON - timedelta(minutes=minutes_before), "A", train, NOON, delay, platform, cancelled


@pytest.fixture(scope="module")
def seen(spark):
    told = [sighting(1, 40, 60), sighting(2, 20, 60, None, True), sighting(3, 10, 120, "2"), sighting(4, -1, 300, "2"),
            sighting(5, 30, 0, train="T2"), sighting(6, 5, 0, cancelled=True, train="T2")]
    return spark.createDataFrame([*told[::-1], told[0]], SIGHTINGS)  # out of order, and one landed twice


@pytest.fixture(scope="module")
def final(spark):
    return spark.createDataFrame([("A", "T1", NOON, 4, 300, False, NOON), ("A", "T2", NOON, 6, 0, True, NOON)],
                                 "station_id string, vehicle_id string, scheduled_departure_utc timestamp_ntz, last_seen_run_id long, "
                                 "delay_seconds int, is_canceled boolean, scheduled_departure_local timestamp_ntz")


def test_announced_delays_are_compared_with_the_last_one(seen, final):
    # the last sighting, the cancelled one and the cancelled train are left out
    assert rows(dev.announced_delay_error(seen, final)) == [(0, 1, 180.0, 180.0), (30, 1, 240.0, 240.0)]


def test_a_reinstated_departure(spark, seen, final):
    row, = dev.reinstated_departures(seen, final, spark.createDataFrame([("A", "Alpha")], NAMES)).collect()
    assert (row.vehicle_id, row.station_name, row.cancelled_sightings, row.delay_seconds) == ("T1", "Alpha", 1, 300)
    assert (row.first_cancelled_utc, row.reinstated_utc) == (NOON - timedelta(minutes=20), NOON - timedelta(minutes=10))


def test_changes_skip_unknown_platforms_and_delays_of_cancelled_trains(seen):
    changes = dev.departure_changes(seen).select("vehicle_id", "field", "run_id", "old_value", "new_value", "minutes_of_notice")
    assert rows(changes) == [
        ("T1", "canceled", 2, "false", "true", 20), ("T1", "canceled", 3, "true", "false", 10), ("T1", "delay", 3, "60", "120", 10),
        ("T1", "delay", 4, "120", "300", -1), ("T1", "platform", 3, "1", "2", 10), ("T2", "canceled", 6, "false", "true", 5)]


def test_streaks_of_cancelled_service_days(spark):
    # train 7 doesn't run on the 3rd; on the 5th only one of its two departures is cancelled
    days = [(1, False), (2, True), (4, True), (5, True), (5, False), (6, True)]
    departures = spark.createDataFrame([("T7", date(2026, 10, d), c) for d, c in days] + [("T?", date(2026, 10, 1), True)],
                                       "vehicle_id string, departure_date_local date, is_canceled boolean")
    vehicles = spark.createDataFrame([("T7", "7"), ("T?", None)], "vehicle_id string, vehicle_number string")
    assert rows(dev.cancellation_streaks(departures, vehicles)) == [
        ("7", date(2026, 10, 2), date(2026, 10, 4), 2, 5, True), ("7", date(2026, 10, 6), date(2026, 10, 6), 1, 5, False)]


def test_delay_between_stations_joins_neither_the_next_day_nor_cancelled_stops(spark):
    midnight = datetime(2026, 10, 24, 23, 50)
    stops = [("A", 0, 60, False), ("B", 20, 180, False), ("C", 40, 0, True), ("D", 60, 180, False), ("A", 24 * 60, 0, False)]
    departures = spark.createDataFrame([(s, "T1", midnight + timedelta(minutes=m), d, c) for s, m, d, c in stops],
                                       "station_id string, vehicle_id string, scheduled_departure_utc timestamp_ntz, delay_seconds int, is_canceled boolean")
    stations = spark.createDataFrame([("A", "Alpha"), ("B", "Beta")], NAMES)
    assert rows(dev.delay_between_stations(departures, stations)) == [
        ("A", "B", "Alpha", "Beta", 1, 120.0, 100.0), ("B", "D", "Beta", None, 1, 0.0, 0.0)]


@pytest.mark.parametrize("interval", [15, 20, 7])
def test_missed_polls_equal_counting_every_due_minute(spark, interval):
    start = datetime(2026, 3, 26, 5, 7, 30)  # both clock changes lie between these polls
    polls = [start + timedelta(minutes=m) for m in (0, 8, 113, 114, 2000, 9000, 9060, 310_000, 312_345)]
    ledger = spark.createDataFrame([("A", t, i, "success") for i, t in enumerate(polls)] + [("A", polls[3] + timedelta(minutes=60), 99, "failed")],
                                   "station_id string, started_utc timestamp_ntz, run_id long, status string")
    expected = []
    for a, b in zip(polls, polls[1:]):
        first, last = a.replace(second=0), b.replace(second=0)
        minutes = int((last - first).total_seconds()) // 60
        due = 0
        for m in range(1, minutes):
            local = (first + timedelta(minutes=m)).replace(tzinfo=ZoneInfo("UTC")).astimezone(ZoneInfo("Europe/Brussels"))
            due += local.weekday() < 5 and local.hour in (6, 7, 8, 9, 16, 17, 18, 19) and local.minute % interval == 0
        if minutes > interval:
            expected.append((a, minutes, due))
    got = dev.poll_gaps(ledger, spark.createDataFrame([], NAMES), interval).select("gap_start_utc", "gap_minutes", "missed_polls")
    assert rows(got) == sorted(expected, key=str)


def test_every_name_of_a_station_has_its_time(spark):
    day = datetime(2026, 10, 6)
    told = [(0, 1, "Old"), (1, 2, "Old"), (30, 3, "Old"), (31, 4, "New"), (32, 5, "new"), (60, 6, "new"), (61, 7, "Old")]
    named = spark.createDataFrame([("A", day + timedelta(hours=h), seq, name) for h, seq, name in told[::-1]],
                                  "station_id string, seen_utc timestamp_ntz, seq long, name string")
    at = [day + timedelta(hours=h) for h in (0, 31, 32, 61)]
    assert rows(dev.station_history(named)) == [
        ("A", 1, "Old", at[0], at[1], False, 3), ("A", 2, "New", at[1], at[2], False, 1),
        ("A", 3, "new", at[2], at[3], False, 2), ("A", 4, "Old", at[3], None, True, 1)]


def known(spark, growths, first_day):
    return spark.createDataFrame(
        [("A", f"T{i}", t := NOON + timedelta(days=first_day + i % 3), t - timedelta(minutes=20), t, 60, 60 + g, 2, False) for i, g in enumerate(growths)],
        "station_id string, vehicle_id string, scheduled_departure_utc timestamp_ntz, first_seen_utc timestamp_ntz, last_seen_utc timestamp_ntz, "
        "delay_first_seen_s int, delay_seconds int, observation_count int, is_canceled boolean")


def test_forecast_learns_growth_from_the_past_only(spark):
    past, new = known(spark, [240] * 90, 0), known(spark, [240, 300, 180] * 5, 20)
    found = forecast.delay_forecast(past.unionByName(new))
    assert found.count() == 15
    assert {round(r.predicted_delay_s, 6) for r in found.collect()} == {300.0}
    error = forecast.forecast_error(found).first()
    assert error.forecast_error_s < error.announced_error_s
    assert {r.predicted_delay_s for r in forecast.delay_forecast(new).collect()} == {60.0}  # nothing to learn from


def test_hours_and_days_without_trains_stay_on_the_axis(spark):
    wide = spark.createDataFrame(
        [(7, date(2026, 10, 6), 60, False, True, True, 0), (7, date(2026, 10, 7), 0, True, None, None, 0)],
        "hour_of_day int, date_key date, delay_seconds int, is_canceled boolean, is_on_time_6min boolean, is_on_time_2min boolean, delay_growth_s int"
    ).selectExpr("*", "true platform_is_normal")
    hours = {r.hour_of_day: r for r in measures.measures_on_hours(wide, hour_dimension(spark)).collect()}
    assert len(hours) == 24 and (hours[3].departures, hours[3].days_observed, hours[3].mean_delay_s) == (0, 0, None)
    assert (hours[7].departures, hours[7].cancellations, hours[7].departures_per_day, hours[7].mean_delay_s) == (2, 1, 1.0, 60.0)


def test_missed_days_lie_between_polls(spark):
    # 22:30 UTC is the next day in Brussels; the 9th has a rejected poll only, the 10th and 11th are a weekend
    polls = spark.createDataFrame(
        [(1, datetime(2026, 10, 6, 22, 30), True), (1, datetime(2026, 10, 6, 22, 30), True), (2, datetime(2026, 10, 9, 9), False), (3, datetime(2026, 10, 12, 9), True)],
        "run_id long, seen_utc timestamp_ntz, accepted boolean").selectExpr("*", "named_struct('station_id', 'A') origin")
    days = {r.date_key.day: r for r in measures.capture_calendar(polls, date_dimension(spark, "2026-10-01", "2026-10-31")).collect()}
    assert len(days) == 31 and sorted(d for d, r in days.items() if r.is_missed) == [8, 9]
    assert (days[7].polls, days[7].polls_accepted, days[9].polls, days[9].polls_accepted) == (1, 1, 1, 0)


def test_trains_that_vanish_are_judged_by_the_day_they_run_on(spark):
    # the call after midnight belongs to the service of the 6th, but only the 7th was watched at that hour
    local = datetime(2026, 10, 7, 0, 10)
    matched = spark.createDataFrame([("A", date(2026, 10, 6), local, "9", True), ("A", date(2026, 10, 6), local - timedelta(hours=2), "9", True)],
                                    "station_id string, service_date date, scheduled_departure_local timestamp_ntz, train_number string, unobserved boolean")
    watched = spark.createDataFrame([("A", date(2026, 10, 7), 0)], "station_id string, departure_date_local date, departure_hour_local int")
    assert rows(timetable.silent_cancellation_trains(matched, watched)) == [("9", 1, 1, 100.0, 1, local)]
