"""Load jobs: boards in batches, rejected polls, the station catalogue, the timetable and published tables. All fetches, trips and stations are made up for the tests."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import udf

from boardwise import schemas
from boardwise.operators.catalogue import catalogue_runs
from boardwise.operators.derive import date_dimension, hour_dimension
from boardwise.plans import exports, jobs, timetable, views
from boardwise.plans.warehouse import build_warehouse
from boardwise.sources.boards import NoTables
from tests.boards import BRUSSELS, GHENT, board, entry, polls

DAY, NEXT = date(2026, 10, 6), date(2026, 10, 7)


def load_catalogue(spark, root):
    listed = json.dumps({"station": [BRUSSELS, GHENT, "scalar"]})
    fetches = [(1, datetime(2026, 10, 6, 9), 200, listed), (2, datetime(2026, 10, 6, 10), 503, listed)]
    return jobs.load_station_catalogue(
        spark, spark.createDataFrame(fetches, schemas.STATION_LISTS), root,
        hubs=spark.createDataFrame([(BRUSSELS["id"],)], "station_id string"))


def test_catalogue_flags_hubs_and_records_failed_fetches(spark, tmp_path):
    stations = load_catalogue(spark, str(tmp_path))
    assert {(r["station_id"], r["is_hub"]) for r in stations.collect()} == {(BRUSSELS["id"], True), (GHENT["id"], False)}
    assert {r["last_seen_utc"] for r in stations.collect()} == {datetime(2026, 10, 6, 9)}
    assert spark.read.parquet(f"{tmp_path}/log/catalogue_runs").count() == 2


def test_timetable_replaces_requested_dates_and_counts_skipped_calls(spark, tmp_path):
    stations = load_catalogue(spark, f"{tmp_path}/warehouse")
    calls = spark.createDataFrame(
        [(stop, "weekday", 90_000, "4", train, "IC", "Ghent", f"trip-{train}")
         for stop, train in (("8814001", "1"), ("8892007", "2"), ("881", "3"))], schemas.TIMETABLE_CALLS)
    feed = spark.createDataFrame([("v1", DAY, NEXT, "made up")], schemas.FEED_VERSIONS)
    table = f"{tmp_path}/timetable"

    def load(running, requested):
        calendar = spark.createDataFrame([("weekday", d, 1) for d in running], schemas.SERVICE_CALENDAR)
        days = spark.createDataFrame([(d,) for d in requested], "service_date date")
        return jobs.load_timetable(spark, calls, calendar, feed, stations, days, table).first().asDict()

    def stored():
        return {(r["station_id"], r["service_date"], r["scheduled_departure_local"])
                for r in jobs.read_timetable(spark, table).collect()}

    def report():
        days = spark.createDataFrame([(d,) for d in (DAY, NEXT)], "service_date date")
        calendar = spark.createDataFrame([("weekday", DAY, 1), ("weekday", NEXT, 2)], schemas.SERVICE_CALENDAR)
        found = timetable.timetable_load_report(calls.unionByName(calls.limit(1)), calendar, stations, days, jobs.read_timetable(spark, table))
        return sorted(map(tuple, found.collect()))

    first, second = ((BRUSSELS["id"], DAY, datetime(2026, 10, 7, 1)), (BRUSSELS["id"], NEXT, datetime(2026, 10, 8, 1)))
    assert load([DAY, NEXT], [DAY, NEXT]) == {"calls_expanded": 6, "skipped_short_stop_id": 2, "skipped_not_hub": 2}
    assert stored() == {first, second}
    load([DAY], [DAY, NEXT])
    assert report() == [(DAY, 4, 1, 1, 1, 1), (NEXT, 0, 0, 0, 0, 0)]  # one call is listed twice
    load([DAY, NEXT], [NEXT])
    load([NEXT], [DAY])
    assert stored() == {second}
    assert jobs.read_timetable_skips(spark, table).count() == 4


def sightings_of_a_day():
    """Six polls of two trains whose delay, platform and occupancy come and go."""
    told = [("60", "1", "low"), ("0", "?", "unknown"), ("120", "2", "unknown"), ("180", "?", "high"), ("240", "?", "unknown"), ("60", "3", "unknown")]
    return [board(entry(delay=d, platforminfo={"name": p}, occupancy={"name": o}, canceled=str(int(i == 3))), *([entry("BE.NMBS.L2")] * (i % 2)))
            for i, (d, p, o) in enumerate(told)]


def test_interleaved_batches_equal_one_load(spark, tmp_path):
    bodies = sightings_of_a_day()
    every = polls(spark, *bodies)
    whole = build_warehouse(NoTables(spark), persist=False).core_tables()
    jobs.ingest_boards(spark, every, f"{tmp_path}/whole")
    for batch, runs in (("a", (2, 5)), ("b", (1, 4, 6)), ("b", (1, 3, 4, 5, 6))):  # a batch is repeated with more runs, one of them replayed
        jobs.ingest_boards(spark, every.where(every.run_id.isin(*runs)), f"{tmp_path}/parts", batch_id=batch)
    one, many = (jobs.read_warehouse(spark, f"{tmp_path}/{name}").core_tables() for name in ("whole", "parts"))
    for name in whole:
        columns = one[name].columns
        assert sorted(map(str, one[name].collect())) == sorted(map(str, many[name].select(columns).collect())), name
    ic, = one["departures"].where("vehicle_id = 'BE.NMBS.IC1'").collect()
    assert (ic.delay_seconds, ic.platform_code, ic.occupancy, ic.observation_count, ic.delay_first_seen_s) == (60, "3", "high", 6, 60)


def test_a_load_that_dies_midway_can_run_again(spark, tmp_path, monkeypatch):
    landed, root = polls(spark, *sightings_of_a_day()), str(tmp_path)
    with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
        broken.setattr(jobs, "_merge_vehicles", lambda *_: 1 / 0)
        jobs.ingest_boards(spark, landed, root)
    assert jobs.ingest_boards(spark, landed, root)["accepted"] == 6
    stored = jobs.read_warehouse(spark, root)
    assert {r.vehicle_id for r in stored.vehicles.collect()} == {"BE.NMBS.IC1", "BE.NMBS.L2"}
    assert {(r.vehicle_id, r.observation_count) for r in stored.departures.collect()} == {("BE.NMBS.IC1", 6), ("BE.NMBS.L2", 3)}


def test_a_later_batch_is_parsed_once(spark, tmp_path):
    every = polls(spark, *[board(entry())] * 20)
    jobs.ingest_boards(spark, every.where("run_id <= 10"), str(tmp_path))
    read = spark.sparkContext.accumulator(0)

    @udf("string")
    def counted(payload):
        read.add(1)
        return payload

    jobs.ingest_boards(spark, every.where("run_id > 10").withColumn("payload", counted("payload")), str(tmp_path))
    assert read.value <= 10


def test_rejected_polls_are_set_aside_until_repaired(spark, tmp_path):
    long = "9" * 20
    bodies = [board(entry()), "", "[]", board(stationinfo={}), board(entry(delay=long), entry("BE.NMBS.L2", delay="3000000000"), entry("BE.NMBS.L3", delay="-" + long))]
    landed = polls(spark, *bodies)
    root = str(tmp_path)
    for _ in range(2):
        jobs.ingest_boards(spark, landed.unionByName(landed), root)
    aside = {r.run_id: (r.reason, r.bad_entries, r.payload) for r in jobs.read_quarantine(spark, root).collect()}
    assert aside == {2: ("not_json", None, ""), 3: ("not_object", None, "[]"), 4: ("no_station", None, bodies[3]), 5: ("delay_out_of_range", 3, bodies[4])}
    assert jobs.read_quarantine(spark, root).count() == 4
    jobs.ingest_boards(spark, polls(spark, board(entry(delay="300")), first=5), root)
    assert {r.run_id for r in jobs.read_quarantine(spark, root).collect()} == {2, 3, 4}
    stored = jobs.read_warehouse(spark, root)
    assert {(r.run_id, r.status) for r in stored.ledger.collect()} == {(1, "success"), (2, "failed"), (3, "failed"), (4, "failed"), (5, "success")}
    assert stored.departures.first().delay_seconds == 300


def test_only_strict_json_counts_as_a_catalogue(spark):
    bodies = ['{"station": []}', "{'station': []}", '{"station": []} more', '{"station": []}{"station": []}']
    fetches = spark.createDataFrame([(i, datetime(2026, 10, 6, 9), 200, b) for i, b in enumerate(bodies)], schemas.STATION_LISTS)
    assert {r.fetch_id for r in catalogue_runs(fetches).where("status = 'success'").collect()} == {0}


def test_published_tables_are_replaced_and_keep_their_columns(spark, tmp_path):
    empty = build_warehouse(NoTables(spark), persist=False)
    tables = {"departures": views.departures_wide(empty.departures, empty.stations, empty.vehicles, empty.vehicle_types), "dim_date": date_dimension(spark),
              "dim_hour": hour_dimension(spark), "pipeline_health": views.ingestion_health(empty.ledger, empty.stations),
              "data_quality": views.data_quality(empty.departures)}
    for days in (3, 2):
        tables["dim_date"] = date_dimension(spark, "2026-10-01", f"2026-10-0{days}")
        stored = exports.publish_tables(tables, str(tmp_path))
    profile = {(r.table_name, r.column_name): (r.column_type, r.row_count, r.null_count) for r in exports.column_profile(stored).collect()}
    assert profile["departures", "station_country"] == ("string", 0, 0)
    assert profile["dim_date", "date_key"] == ("timestamp_ntz", 2, 0) and profile["dim_hour", "window_sort"] == ("bigint", 24, 0)
