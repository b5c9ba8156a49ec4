"""Readers for landed board polls, station catalogues and the timetable."""

from boardwise.sources.boards import (
    RawTables,
    read_board_polls,
    read_feed_versions,
    read_service_calendar,
    read_station_lists,
    read_timetable_calls,
    read_vehicle_classes,
    table_path,
)

__all__ = [
    "RawTables",
    "read_board_polls",
    "read_feed_versions",
    "read_service_calendar",
    "read_station_lists",
    "read_timetable_calls",
    "read_vehicle_classes",
    "table_path",
]
