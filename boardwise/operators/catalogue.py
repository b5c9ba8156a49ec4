"""Station catalogue fetches and station-token resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwise import schemas
from boardwise.functions.columns import strip
from boardwise.operators.fold import upsert_stations
from boardwise.operators.shred import station_row
from boardwise.sources.boards import STRICT_JSON, first_char, is_one_json_value


def _catalogue_docs(fetches: DataFrame) -> DataFrame:
    payload = F.col("payload")
    doc = F.when(
        (F.col("api_status_code") == 200) & (first_char(payload) == "{") & is_one_json_value(payload),
        F.from_json(payload, schemas.CATALOGUE_JSON, {"columnNameOfCorruptRecord": "_corrupt_record", **STRICT_JSON}),
    )
    ok = doc.isNotNull() & doc["_corrupt_record"].isNull() & (first_char(doc["station"]) == "[")
    return fetches.select(
        "fetch_id", "seen_utc", "api_status_code", ok.alias("succeeded"),
        F.when(ok, F.from_json(doc["station"], "array<string>")).alias("elements"),
    )


def catalogue_runs(fetches: DataFrame) -> DataFrame:
    """One ledger row per catalogue fetch: success with its element count, or failed."""
    d = _catalogue_docs(fetches)
    return d.select(
        "fetch_id", "seen_utc", "api_status_code",
        F.when(F.col("succeeded"), F.lit("success")).otherwise(F.lit("failed")).alias("status"),
        F.when(F.col("succeeded"), F.size("elements")).otherwise(F.lit(0)).alias("elements_listed"),
    ).dropDuplicates(["fetch_id"])


def parse_station_catalogue(fetches: DataFrame, hubs: DataFrame) -> DataFrame:
    """Station rows of every successful fetch; the last duplicate in a fetch wins.

    The element array is exploded before parsing, so a large catalogue spreads
    over many tasks; the last duplicate is picked by a keyed aggregate.
    ``hubs`` has one ``station_id`` column: the polled origin stations.
    """
    d = _catalogue_docs(fetches).where("succeeded")
    elems = d.select("fetch_id", "seen_utc", F.posexplode("elements").alias("pos", "e"))
    elems = elems.where(first_char(F.col("e")) == "{").select(
        "fetch_id", "seen_utc", "pos", station_row(F.from_json("e", schemas.STATION_JSON)).alias("s"))
    elems = elems.where(F.col("s")["station_id"].isNotNull())
    last = elems.groupBy("fetch_id", F.col("s")["station_id"].alias("station_id")).agg(
        F.max_by(F.struct("seen_utc", "s"), F.col("pos")).alias("x"))
    s = F.col("x")["s"]
    rows = last.select(
        "fetch_id", "station_id", s["uic_code"].alias("uic_code"),
        s["country_code"].alias("country_code"), s["name"].alias("name"),
        s["standard_name"].alias("standard_name"), s["latitude"].alias("latitude"),
        s["longitude"].alias("longitude"), s["source_url"].alias("source_url"),
        F.col("x")["seen_utc"].alias("seen_utc"),
    )
    hub_ids = hubs.select("station_id").distinct().withColumn("_hub", F.lit(True))
    return rows.join(hub_ids, "station_id", "left").select(
        "fetch_id", "station_id", "uic_code", "country_code", "name", "standard_name",
        "latitude", "longitude", "source_url",
        F.coalesce("_hub", F.lit(False)).alias("is_hub"), "seen_utc",
    )


def station_rows_for_fold(board_rows: DataFrame | None, catalogue_rows: DataFrame | None) -> DataFrame:
    """Board and catalogue station rows in one frame with an ordering ``seq``."""
    cols = ["station_id", "uic_code", "country_code", "name", "standard_name", "latitude",
            "longitude", "source_url", "is_hub", "seen_utc"]
    parts = []
    if board_rows is not None:
        parts.append(board_rows.select(*cols, F.col("run_id").alias("seq")))
    if catalogue_rows is not None:
        parts.append(catalogue_rows.select(*cols, F.col("fetch_id").alias("seq")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_station_catalogue(fetches: DataFrame, hubs: DataFrame) -> DataFrame:
    """Station dimension from catalogue fetches alone, combined in fetch order."""
    return upsert_stations(station_rows_for_fold(None, parse_station_catalogue(fetches, hubs)))


def casefold(c) -> F.Column:
    """Case folding for name matching ('ß' and 'SS' fold alike)."""
    return F.lower(F.upper(c))


def resolve_stations(tokens: DataFrame, stations: DataFrame) -> DataFrame:
    """Map requested tokens to station ids: by id, then UIC code, then folded name.

    ``tokens`` has a ``token`` column.  Implemented as one equi-join between
    each token's three candidate keys and the stations' three aliases, then the
    best match per token; unknown tokens pass through stripped.
    """
    t = tokens.select("token").distinct().withColumn("_s", strip("token"))
    t = t.withColumn("_s", F.when(F.col("_s") != "", F.col("_s")))
    keys = t.select(
        "token", "_s",
        F.explode(F.array(
            F.struct(F.col("_s").alias("k"), F.lit(1).alias("priority")),
            F.struct(F.col("_s").alias("k"), F.lit(2).alias("priority")),
            F.struct(casefold(F.col("_s")).alias("k"), F.lit(3).alias("priority")),
        )).alias("c"),
    ).select("token", "_s", F.col("c")["k"].alias("k"), F.col("c")["priority"].alias("priority"))
    aliases = stations.select(
        "station_id",
        F.explode(F.array(
            F.struct(F.col("station_id").alias("k"), F.lit(1).alias("priority")),
            F.struct(F.col("uic_code").alias("k"), F.lit(2).alias("priority")),
            F.struct(casefold(F.col("name")).alias("k"), F.lit(3).alias("priority")),
        )).alias("a"),
    ).select("station_id", F.col("a")["k"].alias("k"), F.col("a")["priority"].alias("priority"))
    aliases = aliases.where(F.col("k").isNotNull() & (F.col("k") != ""))
    matched = keys.join(aliases, ["k", "priority"], "left")
    best = matched.groupBy("token", "_s").agg(
        F.min_by(F.struct("station_id", "priority"),
                 F.when(F.col("station_id").isNotNull(), F.struct("priority", "station_id"))).alias("m"))
    labels = F.create_map(F.lit(1), F.lit("id"), F.lit(2), F.lit("uic"), F.lit(3), F.lit("label"))
    return best.select(
        "token",
        F.coalesce(F.col("m")["station_id"], F.col("_s")).alias("station_id"),
        F.coalesce(F.element_at(labels, F.col("m")["priority"]), F.lit("none")).alias("matched_by"),
    )

