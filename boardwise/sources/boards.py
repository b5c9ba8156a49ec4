"""Readers for the landed inputs.

Every reader applies a fixed schema, so a file with a missing or retyped column
fails loudly instead of silently changing the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwise import schemas


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def table_path(root: str, name: str) -> str:
    """Where the landed table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_board_polls(spark: SparkSession, path: str) -> DataFrame:
    """Landed polls of station departure boards, one row per landed file."""
    return _read(spark, path, schemas.BOARD_POLLS)


def task_count(rows: DataFrame, per_task: int) -> int:
    """How many tasks to deal ``rows`` to, so that each gets about ``per_task`` at most and no core is idle."""
    count = rows.count()
    return max(-(-count // per_task), min(count, rows.sparkSession.sparkContext.defaultParallelism), 1)


def spread_polls(polls: DataFrame, per_task: int = 1000) -> DataFrame:
    """The same polls, over enough partitions that none holds many more than ``per_task``.

    Boards compress to a small part of their size, so a file of moderate size can hold more of them
    than one task should parse. Landings of one run may lie in different partitions.
    """
    return polls.repartition(task_count(polls, per_task), "run_id", "landed_utc")


def read_station_lists(spark: SparkSession, path: str) -> DataFrame:
    """Landed fetches of the full station catalogue."""
    return _read(spark, path, schemas.STATION_LISTS)


def read_timetable_calls(spark: SparkSession, path: str) -> DataFrame:
    """Boardable calls of the published timetable (GTFS form)."""
    return _read(spark, path, schemas.TIMETABLE_CALLS)


def read_service_calendar(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.SERVICE_CALENDAR)


def read_feed_versions(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.FEED_VERSIONS)


def read_vehicle_classes(spark: SparkSession, path: str) -> DataFrame:
    """The documented train classes that seed the class dimension."""
    return _read(spark, path, schemas.VEHICLE_CLASSES)


class RawTables:
    """The six landed input tables found side by side under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def board_polls(self) -> DataFrame:
        return read_board_polls(self.spark, table_path(self.root, "board_polls"))

    def station_lists(self) -> DataFrame:
        return read_station_lists(self.spark, table_path(self.root, "station_lists"))

    def timetable_calls(self) -> DataFrame:
        return read_timetable_calls(self.spark, table_path(self.root, "timetable_calls"))

    def service_calendar(self) -> DataFrame:
        return read_service_calendar(self.spark, table_path(self.root, "service_calendar"))

    def feed_versions(self) -> DataFrame:
        return read_feed_versions(self.spark, table_path(self.root, "feed_versions"))

    def vehicle_classes(self) -> DataFrame:
        return read_vehicle_classes(self.spark, table_path(self.root, "vehicle_classes"))


class NoTables(RawTables):
    """The input tables before anything has landed."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, "")

    def board_polls(self) -> DataFrame:
        return self.spark.createDataFrame([], schemas.BOARD_POLLS)

    def station_lists(self) -> DataFrame:
        return self.spark.createDataFrame([], schemas.STATION_LISTS)

    def vehicle_classes(self) -> DataFrame:
        return self.spark.createDataFrame([], schemas.VEHICLE_CLASSES)


def first_char(c) -> F.Column:
    """First character after JSON white space, '' when there is none."""
    return F.regexp_extract(F.coalesce(c, F.lit("")), r"^[ \t\r\n]*(.)", 1)


# Reader options under which Spark takes only what the JSON standard allows.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_json_value(payload: F.Column) -> F.Column:
    """Whether a text is a single JSON value: inside an object, anything after the first value is an error or a second key."""
    wrapped = F.concat(F.lit('{"v":'), payload, F.lit("}"))
    return F.coalesce(F.size(F.json_object_keys(wrapped)) == 1, F.lit(False))
