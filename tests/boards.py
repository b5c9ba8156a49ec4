"""Small hand-written board polls. All stations, trains and times in them are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from boardwise import schemas

BRUSSELS = {"id": "BE.NMBS.008814001", "name": "Brussels-South", "standardname": "Brussel-Zuid",
            "locationX": "4.336531", "locationY": "50.835707"}
GHENT = {"id": "BE.NMBS.008892007", "name": "Ghent", "standardname": "Gent", "locationX": "3.710675", "locationY": "51.035896"}
NOON = int(datetime(2026, 10, 6, 10).timestamp())  # 12:00 in Brussels; the tests run in UTC


def entry(train="BE.NMBS.IC1", time=NOON, **fields):
    return {"time": str(time), "delay": "0", "canceled": "0", "left": "0", "isExtra": "0", "stationinfo": GHENT,
            "vehicleinfo": {"name": train, "shortname": "IC 1", "number": "1", "type": "IC"},
            "platforminfo": {"name": "4", "normal": "1"}, "occupancy": {"name": "low"}, **fields}


def board(*entries, **fields):
    return json.dumps({"station": "Brussels-South", "timestamp": str(NOON - 600), "stationinfo": BRUSSELS,
                       "departures": {"number": str(len(entries)), "departure": list(entries)}, **fields})


def polls(spark, *payloads, status=200, first=1):
    """One poll a minute with these bodies; run ids count from ``first``."""
    rows = []
    for run, body in enumerate(payloads, first):
        seen = datetime(2026, 10, 6, 9) + timedelta(minutes=run)
        rows.append({"run_id": run, "trigger_source": "timer", "invocation_id": "a", "requested_station": "Brussels-South",
                     "seen_utc": seen, "finished_utc": seen + timedelta(seconds=1), "duration_ms": 1000, "api_status_code": status,
                     "api_url": "https://example.com", "payload": body, "landed_utc": seen})
    return spark.createDataFrame(rows, schemas.BOARD_POLLS)
