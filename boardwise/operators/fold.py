"""Current state from a log of sightings, under per-column precedence rules.

One public fold serves the departures, stations, vehicles and platforms: it
groups by a key and applies one rule per column, each rule an ordinary
aggregate over an ordering struct ``o``. What it keeps on the way is a state that
later batches can be merged into, in any order.  Every rule is insensitive to exact
duplicate rows, so a poll that landed twice folds to the same state as one that
landed once; the observation count counts distinct runs for the same reason.

Sightings of a departure meet by its full natural key, never by a hot station alone,
in tasks whose number grows with that of the sightings. What is kept of a row is several
times as large as the row, so plain sightings are moved and states only arise where they
have met. The dimensions have far fewer keys than rows; they are aggregated before they move.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwise import schemas
from boardwise.sources.boards import task_count


@dataclass(frozen=True)
class Rule:
    """How a column's current value follows from the rows of its key.

    ``keep`` says what a row adds, given its value and its place in the order; ``merge``
    puts together what rows, or earlier states, have added; ``value`` reads the result.
    As merging may be done in any order and again, states of any batches give the value
    that all their rows give at once.
    """

    keep: Callable[[Column, Column], Column]
    merge: Callable[[Column], Column]
    value: Callable[[Column], Column] = lambda kept: kept


def _placed(x: Column, o: Column) -> Column:
    return F.struct(o.alias("o"), x.alias("x"))


def first() -> Rule:
    """Value of the earliest row."""
    return Rule(_placed, F.min, lambda kept: kept["x"])


def last() -> Rule:
    """Value of the latest row, NULL included."""
    return Rule(_placed, F.max, lambda kept: kept["x"])


def last_non_null() -> Rule:
    """Latest non-NULL value, NULL if every row is NULL."""
    return Rule(lambda x, o: F.when(x.isNotNull(), _placed(x, o)), F.max, lambda kept: kept["x"])


def any_true() -> Rule:
    """Sticky flag: true once any row says so."""
    return Rule(lambda x, o: x, F.bool_or)


def smallest() -> Rule:
    return Rule(lambda x, o: x, F.min)


def largest() -> Rule:
    return Rule(lambda x, o: x, F.max)


def distinct_count() -> Rule:
    """Number of distinct values (e.g. runs), robust to repeated rows and batches: the values themselves are kept."""
    return Rule(lambda x, o: F.array(x), lambda kept: F.array_distinct(F.flatten(F.collect_list(kept))), F.size)


def last_real(unknown: str = "unknown") -> Rule:
    """Latest value that is neither NULL nor ``unknown``."""
    return Rule(lambda x, o: F.when(x.isNotNull() & (x != unknown), _placed(x, o)), F.max, lambda kept: kept["x"])


def last_real_else_first(unknown: str = "unknown") -> Rule:
    """Latest value that is neither NULL nor ``unknown``; else the first row's value."""
    real, start = last_real(unknown), first()
    return Rule(
        lambda x, o: F.struct(real.keep(x, o).alias("real"), start.keep(x, o).alias("first")),
        lambda kept: F.struct(F.max(kept["real"]).alias("real"), F.min(kept["first"]).alias("first")),
        lambda kept: F.coalesce(kept["real"]["x"], kept["first"]["x"]))


Rules = dict[str, tuple[str, Rule]]


def fold_state(rows: DataFrame, key: Sequence[str], order: Sequence[str], rules: Rules) -> DataFrame:
    """One state row per ``key``: for each output column what its rule keeps, with the time it comes from.

    ``rules`` maps an output name to ``(input column, rule)``; ``order`` names the
    columns of the ordering struct, compared left to right.
    """
    o = F.struct(*[F.col(c) for c in order])
    kept = rows.select(*key, *[rule.keep(F.col(src), o).alias(f"_{name}") for name, (src, rule) in rules.items()])
    return kept.groupBy(*key).agg(*[rule.merge(F.col(f"_{name}")).alias(name) for name, (_, rule) in rules.items()])


def merge_states(older: DataFrame | None, newer: DataFrame, key: Sequence[str], rules: Rules) -> DataFrame:
    """The state of two sets of rows that were folded apart; they may overlap and interleave in time."""
    if older is None:
        return newer
    both = older.select(newer.columns).unionByName(newer)
    return both.groupBy(*key).agg(*[rule.merge(F.col(name)).alias(name) for name, (_, rule) in rules.items()])


def state_values(state: DataFrame, key: Sequence[str], rules: Rules) -> DataFrame:
    """The current value of each column from a state."""
    return state.select(*key, *[rule.value(F.col(name)).alias(name) for name, (_, rule) in rules.items()])


def fold(rows: DataFrame, key: Sequence[str], order: Sequence[str], rules: Rules) -> DataFrame:
    """Group ``rows`` by ``key`` and compute each output column by its rule."""
    return state_values(fold_state(rows, key, order, rules), key, rules)


# Departures ---------------------------------------------------------------

DEPARTURE_ORDER = ["seen_utc", "run_id"]

DEPARTURE_RULES: Rules = {
    "scheduled_departure_local": ("scheduled_departure_local", first()),
    "destination_station_id": ("destination_station_id", last_non_null()),
    "platform_code": ("platform_code", last_non_null()),
    "platform_is_normal": ("platform_is_normal", last_non_null()),
    "delay_seconds": ("delay_seconds", last()),
    "is_canceled": ("is_canceled", last()),
    "has_left": ("has_left", any_true()),
    "is_extra": ("is_extra", last()),
    "occupancy": ("occupancy", last_real_else_first()),
    "departure_connection": ("departure_connection", last_non_null()),
    "first_seen_utc": ("seen_utc", first()),
    "last_seen_utc": ("seen_utc", last()),
    "observation_count": ("run_id", distinct_count()),
    "delay_first_seen_s": ("delay_seconds", first()),
    "first_seen_run_id": ("run_id", first()),
    "last_seen_run_id": ("run_id", last()),
}


def gather_sightings(sightings: DataFrame, per_task: int = 200_000) -> DataFrame:
    """The same sightings, all of one departure in one partition, none of which holds many more than ``per_task``."""
    used = {src for src, _ in DEPARTURE_RULES.values()} | {*schemas.DEPARTURE_KEY, *DEPARTURE_ORDER}
    rows = sightings.select(*[c for c in sightings.columns if c in used])
    return rows.repartition(task_count(rows, per_task), *schemas.DEPARTURE_KEY)


def fold_departures(sightings: DataFrame) -> DataFrame:
    """One current-state row per departure key from its de-duplicated sightings."""
    return fold(gather_sightings(sightings), schemas.DEPARTURE_KEY, DEPARTURE_ORDER, DEPARTURE_RULES).select(*schemas.FOLDED_COLUMNS)


def upsert_departures(current: DataFrame, sightings: DataFrame,
                      loaded_runs: DataFrame | None = None) -> DataFrame:
    """Apply a batch of sightings to current-state departures.

    Runs listed in ``loaded_runs`` (a ``run_id`` column, normally the ledger's
    successful runs) are skipped, so replaying a run changes nothing.  The batch
    is folded on its own and merged with one full outer join on the key. The batch
    may be older than the state: first and last values come from the side that was
    seen first and last. Where the runs of both interleave, a column that keeps its
    last known value takes that of the side seen last; only a fold of all sightings
    can tell more.
    """
    batch = sightings
    if loaded_runs is not None:
        batch = batch.join(loaded_runs.select("run_id").distinct(), "run_id", "left_anti")
    rules = dict(DEPARTURE_RULES)
    rules["_occupancy_real"] = ("occupancy", last_real())
    b = fold(gather_sightings(batch), schemas.DEPARTURE_KEY, DEPARTURE_ORDER, rules)
    s = current.alias("s")
    b = b.alias("b")
    joined = s.join(b, schemas.DEPARTURE_KEY, "full_outer")
    in_s = F.col("s.first_seen_run_id").isNotNull()
    in_b = F.col("b.first_seen_run_id").isNotNull()

    def seen(side: str, which: str) -> Column:
        return F.struct(F.col(f"{side}.{which}_seen_utc"), F.col(f"{side}.{which}_seen_run_id"))

    state_begins = in_s & (~in_b | (seen("s", "first") <= seen("b", "first")))
    batch_ends = in_b & (~in_s | (seen("b", "last") >= seen("s", "last")))

    def state_first(c: str) -> Column:
        return F.when(state_begins, F.col(f"s.{c}")).otherwise(F.col(f"b.{c}"))

    def batch_last(c: str) -> Column:
        return F.when(batch_ends, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}"))

    def coalesce_last(c: str) -> Column:
        return F.when(batch_ends, F.coalesce(F.col(f"b.{c}"), F.col(f"s.{c}"))).otherwise(
            F.coalesce(F.col(f"s.{c}"), F.col(f"b.{c}")))

    real_in_state = F.when(F.col("s.occupancy") != "unknown", F.col("s.occupancy"))
    occupancy = F.coalesce(
        F.when(batch_ends, F.coalesce("b._occupancy_real", real_in_state)).otherwise(
            F.coalesce(real_in_state, "b._occupancy_real")),
        state_first("occupancy"))
    out = joined.select(
        *schemas.DEPARTURE_KEY,
        state_first("scheduled_departure_local").alias("scheduled_departure_local"),
        coalesce_last("destination_station_id").alias("destination_station_id"),
        coalesce_last("platform_code").alias("platform_code"),
        coalesce_last("platform_is_normal").alias("platform_is_normal"),
        batch_last("delay_seconds").alias("delay_seconds"),
        batch_last("is_canceled").alias("is_canceled"),
        (F.coalesce(F.col("s.has_left"), F.lit(False))
         | F.coalesce(F.col("b.has_left"), F.lit(False))).alias("has_left"),
        batch_last("is_extra").alias("is_extra"),
        occupancy.alias("occupancy"),
        coalesce_last("departure_connection").alias("departure_connection"),
        state_first("first_seen_utc").alias("first_seen_utc"),
        batch_last("last_seen_utc").alias("last_seen_utc"),
        (F.coalesce(F.col("s.observation_count"), F.lit(0))
         + F.coalesce(F.col("b.observation_count"), F.lit(0))).cast("int").alias("observation_count"),
        state_first("delay_first_seen_s").alias("delay_first_seen_s"),
        state_first("first_seen_run_id").alias("first_seen_run_id"),
        batch_last("last_seen_run_id").alias("last_seen_run_id"),
    )
    return out.select(*schemas.FOLDED_COLUMNS)


def merge_actions(departures: DataFrame, accounting: DataFrame) -> DataFrame:
    """Per loaded run: departures it inserted and departures it revised.

    A run inserted the keys whose first sighting it is; the rest of its kept
    rows were revisions.  ``accounting`` has one row per run with ``rows_kept``.
    """
    inserted = departures.groupBy(F.col("first_seen_run_id").alias("run_id")).agg(
        F.count(F.lit(1)).alias("rows_inserted"))
    runs = accounting.select("run_id", "rows_kept")
    return runs.join(inserted, "run_id", "left").select(
        "run_id",
        F.coalesce("rows_inserted", F.lit(0)).cast("bigint").alias("rows_inserted"),
        (F.col("rows_kept") - F.coalesce("rows_inserted", F.lit(0))).cast("bigint").alias("rows_updated"),
    )


# Dimensions ---------------------------------------------------------------

STATION_KEY, STATION_ORDER = ["station_id"], ["seen_utc", "seq"]

STATION_RULES: Rules = {
    "uic_code": ("uic_code", last()),
    "country_code": ("country_code", last()),
    "name": ("name", last()),
    "standard_name": ("standard_name", last_non_null()),
    "latitude": ("latitude", last_non_null()),
    "longitude": ("longitude", last_non_null()),
    "source_url": ("source_url", last_non_null()),
    "is_hub": ("is_hub", any_true()),
    "first_seen_utc": ("seen_utc", smallest()),
    "last_seen_utc": ("seen_utc", largest()),
}


def upsert_stations(rows: DataFrame) -> DataFrame:
    """Station dimension from station rows ordered by ``(seen_utc, seq)``.

    Names follow the latest row, optional attributes keep their last known
    value, and the hub flag is sticky.
    """
    out = fold(rows, STATION_KEY, STATION_ORDER, STATION_RULES)
    return out.select(*schemas.STATION_COLUMNS)


VEHICLE_KEY = ["vehicle_id"]

VEHICLE_RULES: Rules = {
    "short_name": ("short_name", last_non_null()),
    "vehicle_number": ("vehicle_number", last_non_null()),
    "type_raw": ("type_raw", last_non_null()),
    "type_code": ("type_code", last()),
    "service_line": ("service_line", last_non_null()),
    "source_url": ("source_url", last_non_null()),
    "first_seen_utc": ("seen_utc", smallest()),
    "last_seen_utc": ("seen_utc", largest()),
}


def upsert_vehicles(rows: DataFrame) -> DataFrame:
    """Vehicle dimension: the class follows the latest sighting, the rest stay known."""
    out = fold(rows, VEHICLE_KEY, DEPARTURE_ORDER, VEHICLE_RULES)
    return out.select(*schemas.VEHICLE_COLUMNS)


PLATFORM_KEY = ["station_id", "platform_code"]

PLATFORM_RULES: Rules = {"first_seen_utc": ("seen_utc", smallest()), "last_seen_utc": ("seen_utc", largest())}


def upsert_platforms(rows: DataFrame) -> DataFrame:
    """Platform dimension discovered from use, with first and last time seen."""
    return fold(rows, PLATFORM_KEY, DEPARTURE_ORDER, PLATFORM_RULES)
