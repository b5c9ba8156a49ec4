"""The warehouse as a set of lazily composed DataFrames over landed inputs.

:func:`build_warehouse` wires the operators together exactly as the load job
does: polls are parsed once, the accepted polls' sightings are folded to current
state, and the dimensions are folded from their own rows.  The parse feeds all
of these, so it is written to the shared scratch folder, from which each table
reads only its own columns.  :func:`warehouse_for` keeps one built warehouse per
input folder and session so a series of reports reuses the same cached tables.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwise.functions.columns import DEFAULT_TIMEZONE
from boardwise.operators.catalogue import parse_station_catalogue, station_rows_for_fold
from boardwise.operators.derive import derive_punctuality
from boardwise.operators.fold import (
    fold_departures,
    merge_actions,
    upsert_platforms,
    upsert_stations,
    upsert_vehicles,
)
from boardwise.operators.ledger import extend_vehicle_types, run_facts, run_ledger
from boardwise.operators.shred import (
    dedupe_sightings,
    extract_platforms,
    extract_stations,
    extract_vehicles,
    parse_boards,
)
from boardwise.session import scratch_folder
from boardwise.sources.boards import RawTables, table_path


@dataclass
class Warehouse:
    """The warehouse tables.  ``departures`` carries the derived columns."""

    departures: DataFrame
    stations: DataFrame
    vehicles: DataFrame
    vehicle_types: DataFrame
    platforms: DataFrame
    ledger: DataFrame
    parsed: DataFrame
    raw: RawTables
    tz: str = DEFAULT_TIMEZONE

    def accepted(self) -> DataFrame:
        return self.parsed.where("accepted")

    def hubs(self) -> DataFrame:
        """Origin stations of accepted polls: the polled hubs."""
        return self.accepted().select(F.col("origin")["station_id"].alias("station_id")).distinct()

    def sightings(self) -> DataFrame:
        """De-duplicated sightings of the accepted polls."""
        return dedupe_sightings(self.accepted(), self.tz)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def core_tables(self) -> dict[str, DataFrame]:
        return {
            "departures": self.departures, "stations": self.stations, "vehicles": self.vehicles,
            "vehicle_types": self.vehicle_types, "platforms": self.platforms,
            "ingestion_runs": self.ledger,
        }


def stored_parse(raw: RawTables) -> DataFrame:
    """The parsed polls, written once to a new folder under the shared checkpoint root and read back."""
    parsed = parse_boards(raw.board_polls())
    target = scratch_folder(raw.spark, "parsed_boards")
    parsed.write.parquet(target)
    return raw.spark.read.schema(parsed.schema).parquet(target)


def build_warehouse(raw: RawTables, tz: str = DEFAULT_TIMEZONE, persist: bool = True,
                    accept_all_parsed: bool = False, parsed: DataFrame | None = None) -> Warehouse:
    """Compose the warehouse tables from landed inputs.

    ``accept_all_parsed`` keeps every clean poll with an origin, including polls
    the load would reject, which is what an integrity audit inspects.  ``parsed``
    reuses polls already parsed from ``raw`` (for instance another warehouse's
    parse) instead of parsing them again.
    """
    if parsed is None:
        parsed = stored_parse(raw)
    if accept_all_parsed:
        parsed = parsed.withColumn(
            "accepted", F.col("error_kind").isNull() & F.col("origin").isNotNull())
    accepted = parsed.where("accepted")
    departures = derive_punctuality(fold_departures(dedupe_sightings(accepted, tz)))
    hubs = accepted.select(F.col("origin")["station_id"].alias("station_id")).distinct()
    station_rows = station_rows_for_fold(
        extract_stations(accepted), parse_station_catalogue(raw.station_lists(), hubs))
    stations = upsert_stations(station_rows)
    vehicle_rows = extract_vehicles(accepted)
    vehicles = upsert_vehicles(vehicle_rows)
    vehicle_types = extend_vehicle_types(raw.vehicle_classes(), vehicle_rows)
    platforms = upsert_platforms(extract_platforms(accepted))
    facts = run_facts(parsed)
    if persist:
        departures = departures.persist(StorageLevel.MEMORY_AND_DISK)
        facts = facts.persist(StorageLevel.MEMORY_AND_DISK)
    actions = merge_actions(departures, facts.where("accepted").select("run_id", "rows_kept"))
    ledger = run_ledger(facts, actions)
    tables = [stations, vehicles, vehicle_types, platforms, ledger]
    if persist:
        tables = [t.persist(StorageLevel.MEMORY_AND_DISK) for t in tables]
    stations, vehicles, vehicle_types, platforms, ledger = tables
    return Warehouse(departures, stations, vehicles, vehicle_types, platforms, ledger,
                     parsed, raw, tz)


_CACHE: dict[tuple, tuple[list, Warehouse]] = {}
_LOCK = threading.Lock()
_INPUTS = ("board_polls", "station_lists", "vehicle_classes")


def _landed_files(spark: SparkSession, root: str) -> list:
    """Names, sizes and times of the input files, on any storage that Spark reads; their content stays unread."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [table_path(root, name) for name in _INPUTS])
    return sorted(files.select("path", "length", "modificationTime").collect())


def warehouse_for(spark: SparkSession, root: str, tz: str = DEFAULT_TIMEZONE) -> Warehouse:
    """The warehouse built from the landed tables under ``root``, cached per session.

    When files have landed or changed since, it is built anew and the old one's
    cached tables are released.
    """
    key = (spark.sparkContext.applicationId, root.rstrip("/"), tz)
    with _LOCK:
        files = _landed_files(spark, root)
        known, wh = _CACHE.get(key, (None, None))
        if known != files:
            if wh is not None:
                for table in wh.core_tables().values():
                    table.unpersist()
            wh = build_warehouse(RawTables(spark, root), tz)
            _CACHE[key] = files, wh
    return wh
