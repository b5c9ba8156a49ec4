"""The board operators and load jobs on small polls, with the rows that their rules ask for."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boardwise.functions.columns import clean_text, country_from_uic, epoch_to_utc, uic_from_station_id
from boardwise.operators.fold import fold_departures, gather_sightings, upsert_departures
from boardwise.operators.shred import dedupe_sightings, parse_boards, read_boards
from boardwise.plans import jobs
from boardwise.plans.warehouse import build_warehouse
from boardwise.sources.boards import NoTables, spread_polls
from tests.boards import BRUSSELS, NOON, board, entry, polls


@pytest.mark.parametrize("body, kind", [
    (board(), None), ("{}", None), ("", "not_json"), (None, "not_json"), ("{'a':1}", "not_json"), ('{"a":1} trailing', "not_json"),
    ('{"a":1}{"b":2}', "not_json"), ('{"a":NaN}', "not_json"), ('[1],"x":2', "not_json"), ("[]", "not_object"),
    ("null", "not_object"), ('"busy"', "not_object"), ("12", "not_object"), ('{"a":', "not_json"),
])
def test_error_kind(spark, body, kind):
    assert read_boards(polls(spark, body)).first()["error_kind"] == kind


def test_http_error_comes_first(spark):
    assert read_boards(polls(spark, board(), status=500)).first()["error_kind"] == "http_error"


def sightings(spark, *bodies, first=1):
    return dedupe_sightings(parse_boards(polls(spark, *bodies, first=first)))


def test_last_entry_of_a_payload_wins(spark):
    row, = sightings(spark, board(entry(delay="60"), entry(delay="120", platform="?", platforminfo={"name": "?"}))).collect()
    assert (row["pos"], row["delay_seconds"], row["platform_code"]) == (1, 120, None)


def test_more_sightings_are_folded_in_more_tasks(spark):
    trains = [f"BE.NMBS.IC{n}" for n in range(40)]
    seen = gather_sightings(sightings(spark, *[board(*map(entry, trains))] * 5), per_task=10)
    places = seen.select("vehicle_id", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(places) == len(trains) and seen.rdd.getNumPartitions() == 20


def test_unusable_entries_are_left_out(spark):
    bodies = board("scalar", entry(time="soon"), entry(vehicleinfo={}, vehicle=""), entry("kept"))
    assert [r["vehicle_id"] for r in sightings(spark, bodies).collect()] == ["kept"]


DELAYS = ("0", "180", "540", "240")


def revisions():
    occupied = ("high", "unknown", "unknown", "unknown")
    return [board(entry(delay=d, occupancy={"name": o}, canceled=str(int(i == 1)))) for i, (d, o) in enumerate(zip(DELAYS, occupied))]


class Landed(NoTables):
    """Only made-up polls have landed."""

    def board_polls(self):
        return polls(self.spark, *revisions())


def test_warehouse_reads_the_parse_from_files_and_not_from_memory(spark):
    wh = build_warehouse(Landed(spark))
    assert not wh.parsed.is_cached and len(wh.parsed.inputFiles()) > 0
    assert (wh.parsed.count(), wh.departures.count()) == (4, 1)


def test_fold_keeps_the_first_and_the_latest(spark):
    row, = fold_departures(sightings(spark, *revisions())).collect()
    assert (row["delay_first_seen_s"], row["delay_seconds"], row["observation_count"]) == (0, 240, 4)
    assert (row["occupancy"], row["is_canceled"], row["first_seen_run_id"], row["last_seen_run_id"]) == ("high", False, 1, 4)


@pytest.mark.parametrize("late", [False, True])
def test_upsert_in_either_order_gives_the_fold(spark, late):
    bodies = revisions()
    parts = [sightings(spark, *bodies[:2]), sightings(spark, *bodies[2:], first=3)]
    state, batch = parts[::-1] if late else parts
    assert upsert_departures(fold_departures(state), batch).collect() == fold_departures(parts[0].unionByName(parts[1])).collect()


def test_load_without_an_accepted_poll(spark, tmp_path):
    jobs.ingest_boards(spark, polls(spark, "{'a':1}"), str(tmp_path))
    tables = jobs.read_warehouse(spark, str(tmp_path))
    assert tables.departures.count() == tables.stations.count() == 0
    assert tables.ledger.first()["status"] == "failed"


def test_load_in_batches_and_replayed(spark, tmp_path):
    bodies = revisions()
    for batch, rows in (("a", polls(spark, *bodies[:3])), ("b", polls(spark, bodies[3], first=4)), ("c", polls(spark, *bodies))):
        jobs.ingest_boards(spark, rows, str(tmp_path), batch_id=batch)
    row, = jobs.read_warehouse(spark, str(tmp_path)).departures.collect()
    assert (row["delay_seconds"], row["observation_count"], row["station_id"]) == (240, 4, BRUSSELS["id"])
    assert NOON == int(row["scheduled_departure_utc"].timestamp())


def test_polls_of_one_file_are_parsed_by_several_tasks(spark):
    one_file = polls(spark, *[board(entry(time=NOON + 60 * i)) for i in range(12)]).coalesce(1)
    per_task = parse_boards(one_file).groupBy(F.spark_partition_id()).count()
    assert per_task.count() > 1 and per_task.agg(F.sum("count")).first()[0] == 12
    assert spread_polls(one_file, per_task=1).rdd.getNumPartitions() == 12


def test_cleaned_values_are_computed_once(spark):
    assert str(clean_text("name", 5)).count("btrim") == 1
    assert str(country_from_uic(uic_from_station_id(clean_text("id", 24)))).count("btrim") == 3
    assert str(epoch_to_utc("time")).count("btrim") == 1
