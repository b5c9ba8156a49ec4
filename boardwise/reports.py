"""Every report and job as a function of ``(spark, root)``.

``root`` is a folder holding the landed tables (``board_polls``,
``station_lists``, ``timetable_calls``, ``service_calendar``,
``feed_versions`` and ``vehicle_classes``, one Parquet file or folder each).
Reports share one cached warehouse per session and folder
(:func:`boardwise.plans.warehouse.warehouse_for`), so the polls are parsed and
folded once however many reports run.  Jobs that write (loads, exports, the
stream) write under a fresh folder of the session's checkpoint root and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwise import schemas
from boardwise.operators import catalogue as cat
from boardwise.operators import integrity, ledger, shred
from boardwise.operators.derive import date_dimension, hour_dimension
from boardwise.plans import analyses as an
from boardwise.plans import developments as dev
from boardwise.plans import exports, jobs
from boardwise.plans import forecast as fc
from boardwise.plans import measures as me
from boardwise.plans import timetable as tt
from boardwise.plans import views as vw
from boardwise.plans.warehouse import Warehouse, build_warehouse, warehouse_for
from boardwise.session import scratch_folder
from boardwise.sources.boards import RawTables


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return warehouse_for(spark, root)


def _wide(wh: Warehouse) -> DataFrame:
    return vw.departures_wide(wh.departures, wh.stations, wh.vehicles, wh.vehicle_types)


def _daily(wh: Warehouse) -> DataFrame:
    return vw.station_punctuality(wh.departures, wh.stations)


def _hourly(wh: Warehouse) -> DataFrame:
    return vw.hourly_pressure(wh.departures, wh.stations)


def _platforms(wh: Warehouse) -> DataFrame:
    return vw.platform_pressure(wh.departures, wh.stations)


def _schedule(wh: Warehouse, dates: DataFrame | None = None) -> DataFrame:
    raw = wh.raw
    if dates is None:
        dates = wh.departures.select(F.col("departure_date_local").alias("service_date")).distinct()
    return tt.expand_timetable(raw.timetable_calls(), raw.service_calendar(), raw.feed_versions(),
                               wh.stations, dates)


def _matched(wh: Warehouse) -> DataFrame:
    return tt.schedule_vs_observed(_schedule(wh), wh.departures, wh.vehicles, wh.stations)


def _coverage(wh: Warehouse) -> DataFrame:
    return tt.schedule_coverage(_matched(wh))


# Shredding and sources ----------------------------------------------------

def read_boards(spark: SparkSession, root: str) -> DataFrame:
    """Landed polls, one per run, flagged as HTTP error, non-JSON or non-object JSON."""
    return shred.read_boards(RawTables(spark, root).board_polls())


def shred_departures(spark: SparkSession, root: str) -> DataFrame:
    """One typed sighting per usable entry of every clean poll."""
    return shred.shred_departures(_wh(spark, root).parsed).dropDuplicates(["run_id", "pos"])


def dedupe_sightings(spark: SparkSession, root: str) -> DataFrame:
    """One sighting per departure key within each payload, the last entry winning."""
    return shred.dedupe_sightings(_wh(spark, root).parsed).dropDuplicates(
        ["run_id", *schemas.DEPARTURE_KEY])


def payload_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Per clean payload: returned, kept, duplicate and unusable entries, alerts, feed time."""
    return shred.payload_accounting(_wh(spark, root).parsed).dropDuplicates(["run_id"])


def extract_stations(spark: SparkSession, root: str) -> DataFrame:
    """Per payload: origin and termini with UIC code, country, names and coordinates."""
    return shred.extract_stations(_wh(spark, root).parsed).dropDuplicates(["run_id", "station_id"])


def extract_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Per payload: one vehicle per train id with the class split from its type."""
    return shred.extract_vehicles(_wh(spark, root).parsed).dropDuplicates(["run_id", "vehicle_id"])


def extract_platforms(spark: SparkSession, root: str) -> DataFrame:
    """Per payload: distinct known (station, platform) pairs in use."""
    return shred.extract_platforms(_wh(spark, root).parsed).dropDuplicates(
        ["run_id", "station_id", "platform_code"])


def parse_station_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Station rows per catalogue fetch, hubs flagged, last duplicate kept."""
    wh = _wh(spark, root)
    return cat.parse_station_catalogue(wh.raw.station_lists(), wh.hubs())


def resolve_stations(spark: SparkSession, root: str) -> DataFrame:
    """Requested station tokens mapped to station ids (id, UIC code, folded name)."""
    wh = _wh(spark, root)
    tokens = wh.raw.board_polls().select(F.col("requested_station").alias("token")).distinct()
    known = cat.load_station_catalogue(wh.raw.station_lists(), wh.hubs())
    return cat.resolve_stations(tokens, known)


# Fold, dimensions and ledger ----------------------------------------------

def fold_departures(spark: SparkSession, root: str) -> DataFrame:
    """Current state per departure folded from all accepted sightings."""
    return _wh(spark, root).departures.select(*schemas.FOLDED_COLUMNS)


def merge_actions(spark: SparkSession, root: str) -> DataFrame:
    """Departures inserted and revised by each accepted run."""
    return _wh(spark, root).ledger.where(F.col("status") == "success").select(
        "run_id", F.col("rows_inserted").cast("bigint").alias("rows_inserted"),
        F.col("rows_updated").cast("bigint").alias("rows_updated"))


def upsert_stations(spark: SparkSession, root: str) -> DataFrame:
    """Station dimension from board sightings and catalogue fetches."""
    return _wh(spark, root).stations


def upsert_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle dimension: class from the latest sighting, other attributes last known."""
    return _wh(spark, root).vehicles


def upsert_platforms(spark: SparkSession, root: str) -> DataFrame:
    """Platforms discovered from use with first and last time seen."""
    return _wh(spark, root).platforms


def extend_vehicle_types(spark: SparkSession, root: str) -> DataFrame:
    """Documented classes plus every class code met in the feed."""
    return _wh(spark, root).vehicle_types


def run_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per poll."""
    return _wh(spark, root).ledger


def invocation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per invocation: polled, succeeded, failed, rows and duration, ok or partial."""
    return ledger.invocation_summary(_wh(spark, root).ledger)


def derive_punctuality_report(spark: SparkSession, root: str) -> DataFrame:
    """Current departures with local calendar fields, flags and delay bucket."""
    return _wh(spark, root).departures


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations in the tables a load would write if nothing were rejected."""
    loaded = _wh(spark, root)
    wh = build_warehouse(loaded.raw, accept_all_parsed=True, parsed=loaded.parsed)
    tables = dict(wh.core_tables())
    tables["scheduled_departures"] = _schedule(wh)
    return integrity.check_constraints(tables)


# Views ----------------------------------------------------------------------

def departures_wide(spark: SparkSession, root: str) -> DataFrame:
    return _wide(_wh(spark, root))


def station_punctuality(spark: SparkSession, root: str) -> DataFrame:
    return _daily(_wh(spark, root))


def hourly_pressure(spark: SparkSession, root: str) -> DataFrame:
    return _hourly(_wh(spark, root))


def platform_pressure(spark: SparkSession, root: str) -> DataFrame:
    return _platforms(_wh(spark, root))


def delay_distribution(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return vw.delay_distribution(wh.departures, wh.stations)


def vehicle_type_performance(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return vw.vehicle_type_performance(wh.departures, wh.vehicles, wh.vehicle_types)


def ingestion_health(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return vw.ingestion_health(wh.ledger, wh.stations)


def data_quality(spark: SparkSession, root: str) -> DataFrame:
    return vw.data_quality(_wh(spark, root).departures)


# Timetable ------------------------------------------------------------------

def expand_timetable(spark: SparkSession, root: str) -> DataFrame:
    return _schedule(_wh(spark, root))


def schedule_vs_observed(spark: SparkSession, root: str) -> DataFrame:
    return _matched(_wh(spark, root))


def schedule_coverage(spark: SparkSession, root: str) -> DataFrame:
    return _coverage(_wh(spark, root))


def coverage_kpi(spark: SparkSession, root: str) -> DataFrame:
    return tt.coverage_kpi(_coverage(_wh(spark, root)))


def coverage_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return tt.coverage_by_hour(_coverage(_wh(spark, root)))


def coverage_by_station(spark: SparkSession, root: str) -> DataFrame:
    return tt.coverage_by_station(_coverage(_wh(spark, root)))


def match_quality_mix(spark: SparkSession, root: str) -> DataFrame:
    return tt.match_quality_mix(_matched(_wh(spark, root)))


def platform_plan_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    return tt.platform_plan_vs_actual(_matched(_wh(spark, root)))


def unseen_while_watching(spark: SparkSession, root: str) -> DataFrame:
    return tt.unseen_while_watching(_matched(_wh(spark, root)))


# Analyses -------------------------------------------------------------------

def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    return an.peak_hours(_wh(spark, root).departures)


def station_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    return an.station_peak_hour(_hourly(_wh(spark, root)))


def busiest_vs_worst_hour(spark: SparkSession, root: str) -> DataFrame:
    return an.busiest_vs_worst_hour(_wh(spark, root).departures)


def platform_load(spark: SparkSession, root: str) -> DataFrame:
    return an.platform_load(_platforms(_wh(spark, root)))


def compare_station_pressure(spark: SparkSession, root: str) -> DataFrame:
    return an.compare_station_pressure(_platforms(_wh(spark, root)))


def load_delay_divergence(spark: SparkSession, root: str) -> DataFrame:
    return an.load_delay_divergence(_platforms(_wh(spark, root)))


def platform_hour_grid(spark: SparkSession, root: str) -> DataFrame:
    return an.platform_hour_grid(_wh(spark, root).departures)


def top_destinations(spark: SparkSession, root: str) -> DataFrame:
    return an.top_destinations(_wide(_wh(spark, root)))


def morning_afternoon_ratio(spark: SparkSession, root: str) -> DataFrame:
    return an.morning_afternoon_ratio(_wide(_wh(spark, root)))


def hub_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return an.hub_leaderboard(wh.departures, wh.stations)


def hub_leaderboard_rollup(spark: SparkSession, root: str) -> DataFrame:
    return an.hub_leaderboard_rollup(_daily(_wh(spark, root)))


def station_summary(spark: SparkSession, root: str) -> DataFrame:
    return an.station_summary(_daily(_wh(spark, root)))


def hub_trend(spark: SparkSession, root: str) -> DataFrame:
    return an.hub_trend(_daily(_wh(spark, root)))


def delay_trajectory(spark: SparkSession, root: str) -> DataFrame:
    return an.delay_trajectory(_wh(spark, root).departures)


def worst_deteriorations(spark: SparkSession, root: str) -> DataFrame:
    return an.worst_deteriorations(_wide(_wh(spark, root)))


def daily_disruptions(spark: SparkSession, root: str) -> DataFrame:
    return an.daily_disruptions(_wide(_wh(spark, root)))


def repeat_offenders(spark: SparkSession, root: str) -> DataFrame:
    return an.repeat_offenders(_wide(_wh(spark, root)))


def occupancy_vs_delay(spark: SparkSession, root: str) -> DataFrame:
    return an.occupancy_vs_delay(_wh(spark, root).departures)


def network_kpis(spark: SparkSession, root: str) -> DataFrame:
    return an.network_kpis(_wh(spark, root).departures)


def overview_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return an.overview_by_hour(_hourly(_wh(spark, root)))


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return an.hourly_profile(_hourly(_wh(spark, root)))


def delay_buckets(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return an.delay_buckets(vw.delay_distribution(wh.departures, wh.stations))


def latest_departures(spark: SparkSession, root: str) -> DataFrame:
    return an.latest_departures(_wide(_wh(spark, root)))


def origin_stations(spark: SparkSession, root: str) -> DataFrame:
    return an.origin_stations(_wide(_wh(spark, root)))


def station_locations(spark: SparkSession, root: str) -> DataFrame:
    return an.station_locations(_wh(spark, root).stations)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return an.table_counts({
        "stations": wh.stations, "platforms": wh.platforms, "vehicles": wh.vehicles,
        "vehicle_types": wh.vehicle_types, "departures": wh.departures,
        "ingestion_runs": wh.ledger})


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    return an.recent_runs(_wh(spark, root).ledger)


def run_totals_by_trigger(spark: SparkSession, root: str) -> DataFrame:
    return an.run_totals_by_trigger(_wh(spark, root).ledger)


# Measures -------------------------------------------------------------------

def measures(spark: SparkSession, root: str) -> DataFrame:
    return me.measures(_wide(_wh(spark, root)))


def delay_share(spark: SparkSession, root: str) -> DataFrame:
    return me.delay_share(_wide(_wh(spark, root)))


def measures_on_calendar(spark: SparkSession, root: str) -> DataFrame:
    return me.measures_on_calendar(_wide(_wh(spark, root)), date_dimension(spark))


def departures_ytd(spark: SparkSession, root: str) -> DataFrame:
    return me.departures_ytd(_wide(_wh(spark, root)), date_dimension(spark))


# End to end and jobs ----------------------------------------------------------

def hub_reliability_from_raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw polls straight to the hub leaderboard, with no stored warehouse.

    Nothing stays in the executors' memory afterwards.
    """
    wh = build_warehouse(RawTables(spark, root), persist=False)
    return an.hub_leaderboard(wh.departures, wh.stations)


def ingest_boards(spark: SparkSession, root: str) -> DataFrame:
    """Run the load job over all landed polls into a fresh warehouse; return its departures."""
    raw = RawTables(spark, root)
    target = scratch_folder(spark, "warehouse")
    jobs.ingest_boards(spark, raw.board_polls(), target, vehicle_classes=raw.vehicle_classes(),
                       station_lists=raw.station_lists(), batch_id="full")
    return jobs.read_warehouse(spark, target).departures


def load_station_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Load all catalogue fetches into a fresh warehouse, hubs flagged from accepted polls; return its stations."""
    wh = _wh(spark, root)
    target = scratch_folder(spark, "warehouse")
    return jobs.load_station_catalogue(spark, wh.raw.station_lists(), target, hubs=wh.hubs())


def load_timetable(spark: SparkSession, root: str) -> DataFrame:
    """Expand the timetable for the observed dates, replace them in a table, read it back."""
    wh = _wh(spark, root)
    raw = wh.raw
    dates = wh.departures.select(F.col("departure_date_local").alias("service_date")).distinct()
    target = scratch_folder(spark, "scheduled_departures")
    jobs.load_timetable(spark, raw.timetable_calls(), raw.service_calendar(), raw.feed_versions(),
                        wh.stations, dates, target)
    return jobs.read_timetable(spark, target)


def export_bi_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the five reporting tables; return the departures table as written."""
    wh = _wh(spark, root)
    target = scratch_folder(spark, "bi_snapshot")
    written = exports.export_bi_snapshot({
        "departures": _wide(wh),
        "dates": date_dimension(spark),
        "hours": hour_dimension(spark),
        "health": vw.ingestion_health(wh.ledger, wh.stations),
        "quality": vw.data_quality(wh.departures),
    }, target)
    return spark.read.parquet(written["departures"])


def export_result(spark: SparkSession, root: str) -> DataFrame:
    """Write the hub leaderboard as CSV with a header; return it read back."""
    result = hub_leaderboard(spark, root)
    target = scratch_folder(spark, "export") + "/hub_leaderboard.csv"
    exports.export_result(result, target, "csv")
    return spark.read.option("header", True).schema(result.schema).csv(target)



# Developments over time ---------------------------------------------------------

def quarantine_polls(spark: SparkSession, root: str) -> DataFrame:
    """Write the landed polls that a load rejects to a quarantine table; return it, with reasons and payloads."""
    raw = RawTables(spark, root)
    target = scratch_folder(spark, "warehouse")
    jobs.quarantine_polls(spark, raw.board_polls(), target)
    return jobs.read_quarantine(spark, target)


def announced_delay_error(spark: SparkSession, root: str) -> DataFrame:
    """How far announced delays were from the last one announced, by time left before departure."""
    wh = _wh(spark, root)
    return dev.announced_delay_error(wh.sightings(), wh.departures)


def reinstated_departures(spark: SparkSession, root: str) -> DataFrame:
    """Departures announced as cancelled that ran after all."""
    wh = _wh(spark, root)
    return dev.reinstated_departures(wh.sightings(), wh.departures, wh.stations)


def cancellation_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Successive service days on which a train number was cancelled."""
    wh = _wh(spark, root)
    return dev.cancellation_streaks(wh.departures, wh.vehicles)


def delay_between_stations(spark: SparkSession, root: str) -> DataFrame:
    """Between which polled stations trains lose or make up time."""
    wh = _wh(spark, root)
    return dev.delay_between_stations(wh.departures, wh.stations)


def poll_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in the successful polls of each hub, with the scheduled polls missed."""
    wh = _wh(spark, root)
    return dev.poll_gaps(wh.ledger, wh.stations)


def station_history(spark: SparkSession, root: str) -> DataFrame:
    """Every name a station has carried, with the time it was valid."""
    wh = _wh(spark, root)
    boards = shred.extract_stations(wh.accepted()).dropDuplicates(["run_id", "station_id"])
    return dev.station_history(cat.station_rows_for_fold(boards, cat.parse_station_catalogue(wh.raw.station_lists(), wh.hubs())))


def delay_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The final delay of newer departures, forecast from their first sighting."""
    return fc.delay_forecast(_wh(spark, root).departures)


def delay_forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """The error of the delay forecast beside that of the announced delay."""
    return fc.forecast_error(delay_forecast(spark, root))


def departure_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every announced change of delay, platform or cancellation."""
    return dev.departure_changes(_wh(spark, root).sightings())


def delay_growth_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """At which hours delays build up."""
    return dev.delay_growth_by_hour(_wh(spark, root).departures)


def station_hour_delay_grid(spark: SparkSession, root: str) -> DataFrame:
    """Mean delay per station and hour."""
    wh = _wh(spark, root)
    return dev.station_hour_delay_grid(wh.departures, wh.stations)


def planned_platform_change_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often trains leave from another platform than planned, per station."""
    return tt.planned_platform_change_rate(_matched(_wh(spark, root)))


def silent_cancellation_trains(spark: SparkSession, root: str) -> DataFrame:
    """Trains whose planned calls keep vanishing from watched boards."""
    wh = _wh(spark, root)
    return tt.silent_cancellation_trains(_matched(wh), wh.departures)


def capture_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The reporting calendar with the polls of each day and the days missed."""
    return me.capture_calendar(_wh(spark, root).parsed, date_dimension(spark))


def measures_on_hours(spark: SparkSession, root: str) -> DataFrame:
    """Measures for all 24 hours of the day."""
    return me.measures_on_hours(_wide(_wh(spark, root)), hour_dimension(spark))


def timetable_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Load the timetable for the observed dates and account for every call."""
    wh = _wh(spark, root)
    calls, calendar = wh.raw.timetable_calls(), wh.raw.service_calendar()
    dates = wh.departures.select(F.col("departure_date_local").alias("service_date")).distinct()
    target = scratch_folder(spark, "scheduled_departures")
    jobs.load_timetable(spark, calls, calendar, wh.raw.feed_versions(), wh.stations, dates, target)
    return tt.timetable_load_report(calls, calendar, wh.stations, dates, jobs.read_timetable(spark, target))


def publish_bi_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish the five reporting tables; return the type and nulls of every stored column."""
    wh = _wh(spark, root)
    return exports.column_profile(exports.publish_tables({
        "departures": _wide(wh), "dim_date": date_dimension(spark), "dim_hour": hour_dimension(spark),
        "pipeline_health": vw.ingestion_health(wh.ledger, wh.stations), "data_quality": vw.data_quality(wh.departures),
    }, scratch_folder(spark, "published")))
