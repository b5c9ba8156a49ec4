"""The integrity audit on small tables, made up for the test, that break every rule once."""

from __future__ import annotations

from datetime import datetime

from boardwise.operators.integrity import check_constraints

NOON, ONE = datetime(2026, 10, 5, 12), datetime(2026, 10, 5, 13)


def departure(vehicle="v1", **changes):
    row = {"station_id": "a", "vehicle_id": vehicle, "scheduled_departure_utc": NOON, "destination_station_id": "b",
           "platform_code": "1", "delay_seconds": 0, "observation_count": 1, "first_seen_run_id": 1,
           "last_seen_run_id": 1, "first_seen_utc": NOON, "last_seen_utc": ONE}
    return tuple((row | changes).values())


def tables(spark, departures):
    seen = "first_seen_utc timestamp_ntz, last_seen_utc timestamp_ntz"
    make = spark.createDataFrame
    return {
        "departures": make(departures, "station_id string, vehicle_id string, scheduled_departure_utc timestamp_ntz, "
                           "destination_station_id string, platform_code string, delay_seconds int, "
                           f"observation_count int, first_seen_run_id long, last_seen_run_id long, {seen}"),
        "stations": make([("a", NOON, ONE), ("b", NOON, NOON)], f"station_id string, {seen}"),
        "vehicles": make([(f"v{i}", "IC", NOON, ONE) for i in range(1, 9)], f"vehicle_id string, type_code string, {seen}"),
        "vehicle_types": make([("IC",)], "type_code string"),
        "platforms": make([("a", "1", NOON, ONE)], f"station_id string, platform_code string, {seen}"),
        "ingestion_runs": make([(1, "success", "timer")], "run_id long, status string, trigger_source string"),
    }


def broken(found):
    return sorted((r.table_name, r.rule, r.row_key) for r in found.collect())


def test_sound_tables_have_no_violation(spark):
    unknown = departure("v2", destination_station_id=None, platform_code=None)
    assert broken(check_constraints(tables(spark, [departure(), unknown]))) == []


def test_each_departure_rule(spark):
    rows = [departure("v1", delay_seconds=180_000), departure("v2", observation_count=0), departure("v3", last_seen_utc=datetime(2026, 10, 5)),
            departure("v4", destination_station_id="x"), departure("v5", platform_code="9"), departure("v6", last_seen_run_id=7),
            departure("v7"), departure("v7"), departure("v9"), departure(None)]
    rules = {"v1": "delay_range", "v2": "count_positive", "v3": "seen_order", "v4": "fk_station", "v5": "fk_platform",
             "v6": "fk_run", "v7": "key_duplicate", "v9": "fk_vehicle", "": "key_null"}
    assert broken(check_constraints(tables(spark, rows))) == sorted(
        ("departures", rule, f"a|{vehicle}|2026-10-05 12:00:00") for vehicle, rule in rules.items())


def test_rules_of_the_other_tables(spark):
    found = tables(spark, [])
    found["vehicles"] = spark.createDataFrame([("v1", "ZZ", ONE, NOON)], found["vehicles"].schema)
    found["platforms"] = spark.createDataFrame([("x", "1", NOON, ONE)], found["platforms"].schema)
    found["ingestion_runs"] = spark.createDataFrame([(1, "lost", "timer"), (2, "failed", None)], found["ingestion_runs"].schema)
    found["scheduled_departures"] = spark.createDataFrame(
        [("x", NOON, None)], "station_id string, scheduled_departure_local timestamp_ntz, train_number string")
    assert broken(check_constraints(found)) == [
        ("ingestion_runs", "status_domain", "1"), ("ingestion_runs", "trigger_domain", "2"),
        ("platforms", "fk_station", "x|1"), ("scheduled_departures", "fk_station", "x|2026-10-05 12:00:00|"),
        ("vehicles", "fk_type", "v1"), ("vehicles", "seen_order", "v1")]
