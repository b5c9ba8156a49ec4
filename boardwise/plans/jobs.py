"""Load jobs that write the warehouse: boards, station catalogue and timetable.

Storage is plain Parquet, so upserts are done by merging states:

* ``<root>/state`` keeps, for each departure, station, vehicle and platform, every value
  with the time and run it came from. A batch is folded by itself and merged in, whatever its
  age and however often it is merged, so the work of a batch depends on the batch and on the
  days that it touches, never on the whole history;
* the tables that readers use are written from the merged states;
* runs already accepted are skipped, so a replayed or re-landed poll changes nothing;
* rejected polls are kept with reason and payload in ``<root>/quarantine``. When a repaired
  poll lands under the same run id, it is loaded and leaves the quarantine;
* the ledger is the per-run facts log joined with per-date insert counts that
  are rewritten with the departures, so its counts always match the table.

The job never deletes anything; it only writes partitions of its own tables.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwise import schemas
from boardwise.functions.columns import DEFAULT_TIMEZONE
from boardwise.operators.catalogue import catalogue_runs, parse_station_catalogue, station_rows_for_fold
from boardwise.operators.derive import derive_punctuality
from boardwise.operators.fold import (
    DEPARTURE_ORDER,
    DEPARTURE_RULES,
    PLATFORM_KEY,
    PLATFORM_RULES,
    STATION_KEY,
    STATION_ORDER,
    STATION_RULES,
    VEHICLE_KEY,
    VEHICLE_RULES,
    Rules,
    fold_state,
    gather_sightings,
    merge_states,
    smallest,
    state_values,
)
from boardwise.operators.ledger import extend_vehicle_types, run_facts, run_ledger
from boardwise.operators.quarantine import QUARANTINE_COLUMNS, rejected_polls
from boardwise.operators.shred import dedupe_sightings, extract_platforms, extract_stations, extract_vehicles, parse_boards
from boardwise.plans.state import StoredTable, read_or_none
from boardwise.plans.timetable import expand_timetable, schedule_id, timetable_skips
from boardwise.plans.warehouse import build_warehouse
from boardwise.sources.boards import NoTables

DATE = "departure_date_local"


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def _write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    # rebalanced, a small day becomes one file and a large one several of a good size
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


@dataclass
class StoredWarehouse:
    """The tables of a written warehouse."""

    departures: DataFrame
    stations: DataFrame
    vehicles: DataFrame
    vehicle_types: DataFrame
    platforms: DataFrame
    ledger: DataFrame

    def core_tables(self) -> dict[str, DataFrame]:
        return {
            "departures": self.departures, "stations": self.stations, "vehicles": self.vehicles,
            "vehicle_types": self.vehicle_types, "platforms": self.platforms,
            "ingestion_runs": self.ledger,
        }


def read_ledger(spark: SparkSession, root: str) -> DataFrame | None:
    facts = read_or_none(spark, _path(root, "log", "run_facts"))
    if facts is None:
        return None
    # a run that was rejected and later repaired has two rows
    facts = facts.groupBy("run_id").agg(F.max_by(F.struct(*facts.columns), F.struct("accepted", "batch")).alias("f")).select("f.*").drop("batch")
    inserts = read_or_none(spark, _path(root, "log", "run_inserts"))
    if inserts is None:
        actions = facts.where("accepted").select(
            "run_id", F.lit(0).cast("bigint").alias("rows_inserted"),
            F.col("rows_kept").cast("bigint").alias("rows_updated"))
    else:
        per_run = inserts.groupBy("run_id").agg(F.sum("rows_inserted").alias("rows_inserted"))
        actions = facts.where("accepted").select("run_id", "rows_kept").join(per_run, "run_id", "left") \
            .select("run_id",
                    F.coalesce("rows_inserted", F.lit(0)).cast("bigint").alias("rows_inserted"),
                    (F.col("rows_kept") - F.coalesce("rows_inserted", F.lit(0))).cast("bigint")
                    .alias("rows_updated"))
    return run_ledger(facts, actions)


def read_warehouse(spark: SparkSession, root: str) -> StoredWarehouse:
    """Open a warehouse written by :func:`ingest_boards`."""
    def table(name: str) -> DataFrame:
        """The stored table, or an empty one while no load has had rows for it."""
        found = read_or_none(spark, _path(root, name))
        if found is not None:
            return found
        raw = NoTables(spark)
        empty = build_warehouse(raw, persist=False, parsed=parse_boards(raw.board_polls()))
        return spark.createDataFrame([], empty.table(name).schema)

    dep = table("departures").select(*schemas.DEPARTURE_COLUMNS)
    return StoredWarehouse(
        departures=dep,
        stations=table("stations"),
        vehicles=table("vehicles"),
        vehicle_types=table("vehicle_types"),
        platforms=table("platforms"),
        ledger=read_ledger(spark, root),
    )


def _set_aside(polls: DataFrame, parsed: DataFrame, root: str, batch: str) -> None:
    rejected = parsed.where("not accepted").persist()
    rejected.count()  # once their size is known, a few rejected polls go to the payloads instead of all payloads to them
    _write_partitions(rejected_polls(polls, rejected).withColumn("batch", F.lit(batch)), _path(root, "quarantine"), ["batch"])
    rejected.unpersist()


def quarantine_polls(spark: SparkSession, polls: DataFrame, root: str, batch_id: str | int | None = None) -> None:
    """Set aside the polls that a load would reject, without loading the others; polls already set aside are skipped."""
    known = read_or_none(spark, _path(root, "quarantine"))
    if known is not None:
        polls = polls.join(known.select("run_id"), "run_id", "left_anti")
    parsed = parse_boards(polls).persist()  # without this, each filter would parse the boards again
    _set_aside(polls, parsed, root, str(batch_id if batch_id is not None else uuid.uuid4().hex))
    parsed.unpersist()


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The polls that loads into the warehouse at ``root`` rejected and that haven't been repaired, one row per run."""
    rejected = read_or_none(spark, _path(root, "quarantine"))
    if rejected is None:
        return rejected_polls(NoTables(spark).board_polls(), parse_boards(NoTables(spark).board_polls()))
    rejected = rejected.dropDuplicates(["run_id"]).select(*QUARANTINE_COLUMNS)
    facts = read_or_none(spark, _path(root, "log", "run_facts"))
    return rejected if facts is None else rejected.join(facts.where("accepted"), "run_id", "left_anti")


def ingest_boards(spark: SparkSession, polls: DataFrame, root: str,
                  vehicle_classes: DataFrame | None = None,
                  station_lists: DataFrame | None = None,
                  batch_id: str | int | None = None, tz: str = DEFAULT_TIMEZONE) -> dict:
    """Load landed polls into the warehouse at ``root``; returns the batch's counts.

    Polls whose ``run_id`` has been accepted before are skipped.  A rejected
    poll adds only its ledger row and its payload in the quarantine.  ``batch_id`` names the batch's log
    partitions; re-running a batch with the same id is a no-op on the result.
    """
    batch = str(batch_id if batch_id is not None else uuid.uuid4().hex)
    known = read_or_none(spark, _path(root, "log", "run_facts"))
    if known is not None:
        known = known.where((F.col("batch") != batch) & F.col("accepted")).select("run_id").distinct()
        polls = polls.join(known, "run_id", "left_anti")
    parsed = parse_boards(polls)
    # The same parse may already be cached by a warehouse in this session; only a
    # cache made here is released at the end, or the other holder would lose it.
    owns_cache = parsed.storageLevel == StorageLevel.NONE
    parsed = parsed.persist()
    try:
        accepted = parsed.where("accepted")
        _set_aside(polls, parsed, root, batch)
        dates = _merge_departures(spark, root, dedupe_sightings(accepted, tz))
        station_rows = extract_stations(accepted)
        catalogue = None
        loaded = read_or_none(spark, _path(root, "log", "catalogue_runs"))
        if station_lists is not None and loaded is not None:
            loaded = loaded.where(F.col("batch") != batch).select("fetch_id").distinct()
            station_lists = station_lists.join(loaded, "fetch_id", "left_anti")
        if station_lists is not None:
            catalogue = parse_station_catalogue(station_lists, spark.createDataFrame([], "station_id string"))
        _merge_stations(spark, root, station_rows_for_fold(station_rows, catalogue))
        if station_lists is not None:
            _write_partitions(catalogue_runs(station_lists).withColumn("batch", F.lit(batch)),
                              _path(root, "log", "catalogue_runs"), ["batch"])
        _merge_vehicles(spark, root, extract_vehicles(accepted), vehicle_classes)
        platforms = _merge(spark, root, "platforms", extract_platforms(accepted), PLATFORM_KEY, DEPARTURE_ORDER, PLATFORM_RULES)
        platforms.write.mode("overwrite").parquet(_path(root, "platforms"))
        counts = parsed.agg(F.count(F.lit(1)).alias("polls"),
                            F.count_if("accepted").alias("accepted")).first()
        # Last, as only runs named here are skipped later: a load that dies midway can run again under any id.
        # Spark also drops a cached table when files that it was read from change, and the parse depends on this log.
        _write_partitions(run_facts(parsed).withColumn("batch", F.lit(batch)), _path(root, "log", "run_facts"), ["batch"])
        return {"batch": batch, "polls": counts["polls"], "accepted": counts["accepted"],
                "dates": [str(d) for d in dates]}
    finally:
        if owns_cache:
            parsed.unpersist()


def _merge_departures(spark: SparkSession, root: str, sightings: DataFrame) -> list:
    """Merge sightings into the departures of the local dates that they touch; returns these dates."""
    key = [DATE, *schemas.DEPARTURE_KEY]
    batch = fold_state(gather_sightings(sightings).withColumn(DATE, F.col("scheduled_departure_local").cast("date")), key, DEPARTURE_ORDER, DEPARTURE_RULES)
    batch = batch.persist()
    # one value per local day, a small list in the driver
    dates = [r[0] for r in batch.select(DATE).distinct().collect()]
    if dates:
        stored = StoredTable(spark, _path(root, "state", "departures"), DATE)
        stored.replace(merge_states(stored.read(dates), batch, key, DEPARTURE_RULES), dates)
        merged = state_values(stored.read(dates), schemas.DEPARTURE_KEY, DEPARTURE_RULES)
        departures = derive_punctuality(merged.select(*schemas.FOLDED_COLUMNS)).persist()
        _write_partitions(departures, _path(root, "departures"), [DATE])
        inserts = departures.groupBy(DATE, F.col("first_seen_run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("rows_inserted"))
        _write_partitions(inserts, _path(root, "log", "run_inserts"), [DATE])
        departures.unpersist()
    batch.unpersist()
    return dates


def _merge(spark: SparkSession, root: str, name: str, rows: DataFrame, key: list[str], order: list[str], rules: Rules) -> DataFrame:
    """Merge rows into the state of a dimension; returns its current values."""
    stored = StoredTable(spark, _path(root, "state", name))
    stored.replace(merge_states(stored.read(), fold_state(rows, key, order, rules), key, rules))
    return state_values(stored.read(), key, rules)


def _merge_stations(spark: SparkSession, root: str, rows: DataFrame) -> None:
    stations = _merge(spark, root, "stations", rows, STATION_KEY, STATION_ORDER, STATION_RULES)
    stations.select(*schemas.STATION_COLUMNS).write.mode("overwrite").parquet(_path(root, "stations"))


def _merge_vehicles(spark: SparkSession, root: str, rows: DataFrame, vehicle_classes: DataFrame | None) -> None:
    vehicles = _merge(spark, root, "vehicles", rows, VEHICLE_KEY, DEPARTURE_ORDER, VEHICLE_RULES)
    vehicles.select(*schemas.VEHICLE_COLUMNS).write.mode("overwrite").parquet(_path(root, "vehicles"))
    documented = _path(root, "log", "vehicle_classes")
    if vehicle_classes is not None:
        vehicle_classes.write.mode("overwrite").parquet(documented)
    classes = read_or_none(spark, documented)  # a load without classes keeps those of earlier ones
    if classes is None:
        classes = spark.createDataFrame([], schemas.VEHICLE_CLASSES)
    met = _merge(spark, root, "vehicle_types", rows.where("type_code is not null"), ["type_code"], DEPARTURE_ORDER,
                 {"first_seen_utc": ("seen_utc", smallest())})  # a class stays known when all its vehicles have changed to others
    extend_vehicle_types(classes, met).write.mode("overwrite").parquet(_path(root, "vehicle_types"))


def load_station_catalogue(spark: SparkSession, fetches: DataFrame, root: str,
                           hubs: DataFrame | None = None,
                           batch_id: str | int | None = None) -> DataFrame:
    """Load catalogue fetches into the station dimension of the warehouse at ``root``.

    Failed fetches are recorded in the catalogue run log and add no rows.
    ``hubs`` lists the polled stations in ``station_id``; without it, hub flags come
    from the board loads' origin rows alone.
    """
    batch = str(batch_id if batch_id is not None else uuid.uuid4().hex)
    if hubs is None:
        hubs = spark.createDataFrame([], "station_id string")
    cat = parse_station_catalogue(fetches, hubs)
    _merge_stations(spark, root, station_rows_for_fold(None, cat))
    _write_partitions(catalogue_runs(fetches).withColumn("batch", F.lit(batch)),
                      _path(root, "log", "catalogue_runs"), ["batch"])
    return spark.read.parquet(_path(root, "stations"))


# Marks a requested service date that has no rows, so the date's partition is
# replaced even when nothing is scheduled on it.
PLACEHOLDER = "_empty_date"


def load_timetable(spark: SparkSession, calls: DataFrame, calendar: DataFrame,
                   feed_versions: DataFrame, stations: DataFrame, dates: DataFrame,
                   path: str) -> DataFrame:
    """Replace the requested service dates of the scheduled-departures table at ``path``.

    Each requested date's partition is overwritten with exactly its new rows;
    a date with no rows gets a placeholder row that readers drop, so it ends up
    empty.  Dates not requested keep their rows.  Returns the load's counts of
    skipped calls, which it also adds to the log that :func:`read_timetable_skips` reads.
    """
    rows = expand_timetable(calls, calendar, feed_versions, stations, dates)
    rows = rows.select(schedule_id().alias("schedule_id"), *schemas.SCHEDULE_COLUMNS,
                       F.lit(False).alias(PLACEHOLDER))
    requested = dates.select("service_date").distinct()
    empty = requested.join(rows.select("service_date").distinct(), "service_date", "left_anti")
    filler = empty.select(
        *[F.lit(None).cast("string").alias(c) for c in ["schedule_id", "station_id", "gtfs_station_id"]],
        "service_date",
        F.lit(None).cast("timestamp_ntz").alias("scheduled_departure_local"),
        *[F.lit(None).cast("string").alias(c) for c in
          ["train_number", "route_short_name", "trip_headsign", "planned_platform",
           "gtfs_trip_id", "feed_version"]],
        F.lit(True).alias(PLACEHOLDER))
    _write_partitions(rows.unionByName(filler), path, ["service_date"])
    counts = timetable_skips(calls, calendar, stations, dates)
    counts = spark.createDataFrame([counts.first()], counts.schema)
    counts.withColumn("loaded_utc", F.current_timestamp()).write.mode("append").parquet(_skips_path(path))
    return counts


def _skips_path(path: str) -> str:
    return f"{path.rstrip('/')}_skips"


def read_timetable_skips(spark: SparkSession, path: str) -> DataFrame:
    """The counts of skipped calls of each load into the scheduled-departures table at ``path``."""
    return spark.read.parquet(_skips_path(path))


def read_timetable(spark: SparkSession, path: str) -> DataFrame:
    """The scheduled-departures table written by :func:`load_timetable`."""
    t = spark.read.parquet(path)
    return t.where(~F.col(PLACEHOLDER)).select("schedule_id", *schemas.SCHEDULE_COLUMNS)
