"""Reports over current departures, with literal rows. All trains and stations are made up."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from boardwise.plans import analyses as an

COLUMNS = ("station_id string, vehicle_id string, scheduled_departure_local timestamp_ntz, delay_first_seen_s int, delay_seconds int, "
           "observation_count int, is_canceled boolean, platform_is_normal boolean, occupancy string")


def rows(df):
    return sorted((tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def departures(spark):
    # two on Tuesday, two on Wednesday, of which one is cancelled, and one on Saturday
    told = [("T1", 6, 8, 0, 0, 1, False, True, "low"), ("T2", 6, 8, 0, 600, 3, False, False, "high"), ("T3", 7, 8, 200, 60, 2, False, True, None),
            ("T4", 7, 9, 300, 300, 2, True, None, None), ("T5", 10, 8, 60, 180, 2, False, True, "low")]
    return spark.createDataFrame([("A", train, datetime(2026, 10, day, hour), *rest) for train, day, hour, *rest in told], COLUMNS).selectExpr(
        "*", "to_date(scheduled_departure_local) departure_date_local", "hour(scheduled_departure_local) departure_hour_local",
        "weekday(scheduled_departure_local) + 1 departure_dow_local", "delay_seconds - delay_first_seen_s delay_growth_s", "false is_extra",
        "if(is_canceled, null, delay_seconds < 360) is_on_time_6min", "if(is_canceled, null, delay_seconds < 120) is_on_time_2min")


def test_peak_hours_count_per_observed_day_and_leave_cancelled_trains_out_of_delays(departures):
    assert rows(an.peak_hours(departures)) == [
        (8, "weekday", 3, 2, 1.5, 220.0, 0, 66.67, 1), (8, "weekend", 1, 1, 1.0, 180.0, 0, 100.0, 1), (9, "weekday", 1, 1, 1.0, None, 1, None, 2)]


def test_busiest_and_worst_hour_look_at_weekdays_only(departures):
    assert rows(an.busiest_vs_worst_hour(departures, min_departures=1)) == [
        ("busiest hour", 8, 3, 1.5, 220.0), ("worst-delay hour", 8, 3, 1.5, 220.0)]


def test_delay_trajectory_has_each_class(departures):
    assert rows(an.delay_trajectory(departures)) == [
        ("deteriorated by 1-5 min", 1, 20.0, 60.0, 180.0, 2.0), ("deteriorated by 5+ min", 1, 20.0, 0.0, 600.0, 3.0),
        ("held steady", 1, 20.0, 300.0, 300.0, 2.0), ("recovered", 1, 20.0, 200.0, 60.0, 2.0),
        ("seen once (no revision possible)", 1, 20.0, 0.0, 0.0, 1.0)]


def test_occupancy_counts_the_delay_of_cancelled_trains(departures):
    assert rows(an.occupancy_vs_delay(departures)) == [
        ("high", 1, 20.0, 600.0, 0.0), ("low", 2, 40.0, 90.0, 100.0), ("not reported", 2, 40.0, 180.0, 100.0)]


def test_network_kpis(departures):
    assert rows(an.network_kpis(departures)) == [
        (5, 1, 5, 3, 210.0, 75.0, 50.0, 1, 1, datetime(2026, 10, 6, 8), datetime(2026, 10, 10, 8))]


def test_hub_leaderboard_charges_a_cancellation_like_a_late_train(spark, departures):
    stations = spark.createDataFrame([("A", "Alpha", True), ("B", "Beta", True)], "station_id string, name string, is_hub boolean")
    assert rows(an.hub_leaderboard(departures, stations, min_measured=1)) == [
        ("A", "Alpha", 5, 3, 75.0, 50.0, 210.0, 120.0, 474.0, 600, 1, 20.0, 1, 50.0, 1)]
    assert rows(an.hub_leaderboard(departures, stations, min_measured=5)) == []
