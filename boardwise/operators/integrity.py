"""Integrity audit: key, foreign-key, range and domain violations, one row each.

Each table is read once for all rules on its rows, after a join for each table it
refers to, and once for repeated keys, so the audit is as distributed as its tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwise import schemas

TABLE_KEYS = {
    "departures": schemas.DEPARTURE_KEY,
    "stations": ["station_id"],
    "vehicles": ["vehicle_id"],
    "vehicle_types": ["type_code"],
    "platforms": ["station_id", "platform_code"],
    "ingestion_runs": ["run_id"],
    "scheduled_departures": ["station_id", "scheduled_departure_local", "train_number"],
}

RUN_STATUSES = ("running", "success", "failed")
TRIGGER_SOURCES = ("timer", "http", "local")


def row_key(cols: Sequence[str]) -> F.Column:
    """Key values joined by '|': timestamps as 'yyyy-MM-dd HH:mm:ss', NULL as empty."""
    parts = []
    for c in cols:
        col = F.col(c)
        text = F.coalesce(
            F.when(F.col(c).isNotNull(), F.date_format(col, "yyyy-MM-dd HH:mm:ss"))
            if c.endswith("_utc") or c.endswith("_local") else col.cast("string"),
            F.lit(""))
        parts.append(text)
    return F.concat_ws("|", *parts)


# Columns of a table, the table they refer to, and its columns that must hold them.
REFERENCES = {
    "departures": [
        ("fk_station", ["station_id"], "stations", ["station_id"]),
        ("fk_station", ["destination_station_id"], "stations", ["station_id"]),
        ("fk_vehicle", ["vehicle_id"], "vehicles", ["vehicle_id"]),
        ("fk_run", ["first_seen_run_id"], "ingestion_runs", ["run_id"]),
        ("fk_run", ["last_seen_run_id"], "ingestion_runs", ["run_id"]),
        ("fk_platform", ["station_id", "platform_code"], "platforms", ["station_id", "platform_code"]),
    ],
    "platforms": [("fk_station", ["station_id"], "stations", ["station_id"])],
    "vehicles": [("fk_type", ["type_code"], "vehicle_types", ["type_code"])],
    "scheduled_departures": [("fk_station", ["station_id"], "stations", ["station_id"])],
}


def _outside(c: str, domain: Sequence[str]) -> F.Column:
    return F.col(c).isNull() | ~F.col(c).isin(*domain)


def _row_rules(table: str) -> list[tuple[str, F.Column]]:
    """The rules that a row breaks by its own values."""
    rules = [("key_null", F.col(c).isNull()) for c in TABLE_KEYS[table]
             if (table, c) != ("scheduled_departures", "train_number")]
    if table == "departures":
        rules += [("delay_range", ~F.col("delay_seconds").between(schemas.MIN_DELAY_S, schemas.MAX_DELAY_S)),
                  ("count_positive", F.col("observation_count") < 1)]
    if table == "ingestion_runs":
        rules += [("status_domain", _outside("status", RUN_STATUSES)),
                  ("trigger_domain", _outside("trigger_source", TRIGGER_SOURCES))]
    if table in ("departures", "stations", "vehicles", "platforms"):
        rules.append(("seen_order", F.col("last_seen_utc") < F.col("first_seen_utc")))
    return rules


def _broken(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """The broken rules of each row, from one pass over the table and a join for each reference."""
    rows, rules = tables[table], _row_rules(table)
    for i, (rule, cols, parent, parent_cols) in enumerate(REFERENCES.get(table, [])):
        names = [f"_{i}_{c}" for c in parent_cols]
        parents = tables[parent].select(*[F.col(c).alias(n) for c, n in zip(parent_cols, names)]).distinct()
        rows = rows.join(parents, [F.col(c) == F.col(n) for c, n in zip(cols, names)], "left")
        given = F.lit(True)
        for c in cols:
            given = given & F.col(c).isNotNull()
        rules.append((rule, given & F.col(names[0]).isNull()))
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules]))
    return rows.select(F.lit(table).alias("table_name"), F.explode(broken).alias("rule"),
                       row_key(TABLE_KEYS[table]).alias("row_key"))


def _repeated(rows: DataFrame, table: str) -> DataFrame:
    key = TABLE_KEYS[table]
    return rows.groupBy(*key).count().where("count > 1").select(
        F.lit(table).alias("table_name"), F.lit("key_duplicate").alias("rule"), row_key(key).alias("row_key"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """All violations across the warehouse tables; a clean warehouse gives no rows.

    ``tables`` holds the tables of ``TABLE_KEYS`` by name; ``scheduled_departures`` may be absent.
    """
    out = None
    for table in TABLE_KEYS:
        if table in tables:
            found = _broken(tables, table).unionByName(_repeated(tables[table], table))
            out = found if out is None else out.unionByName(found)
    return out.distinct()
