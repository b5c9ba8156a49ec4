"""Forecasting the final delay of a departure from what its first sighting shows.

Boards announce delays late: how much a delay still grows depends on how long before
departure it is announced and how large it is by then. The forecast adds the growth that
earlier departures in the same situation had. All sums are of whole seconds, so the same
departures always give the same forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwise import schemas

# Announced delays up to these many seconds are one group each.
DELAY_STEPS_S = [0, 60, 180, 300, 600, 1200]
LEAD_STEP_S = 900
MOST_LEAD_STEPS = 12
# A situation counts as much as the average of all departures once this many are known.
SHRINKAGE = 30


def _situation() -> list[F.Column]:
    delay = sum((F.col("delay_first_seen_s") > step).cast("int") for step in DELAY_STEPS_S)
    lead = F.floor(F.timestamp_diff("SECOND", "first_seen_utc", "scheduled_departure_utc") / LEAD_STEP_S)
    return [delay.alias("delay_step"), F.greatest(F.least(lead, F.lit(MOST_LEAD_STEPS)), F.lit(-1)).alias("lead_step")]


def delay_forecast(departures: DataFrame, test_days: int = 7) -> DataFrame:
    """Forecasts for the departures first seen in the last ``test_days`` days, learned from those last seen before.

    Only departures seen more than once and not cancelled count. With nothing to learn from,
    the forecast is the announced delay.
    """
    seen = departures.where("observation_count > 1 and not is_canceled").select(
        *schemas.DEPARTURE_KEY, "first_seen_utc", "last_seen_utc", "delay_first_seen_s", "delay_seconds", *_situation())
    split = seen.agg(F.timestamp_add("DAY", F.lit(-test_days), F.max("first_seen_utc")).alias("split"))
    seen = seen.join(F.broadcast(split), how="cross")  # one row
    growth = F.col("delay_seconds").cast("long") - F.col("delay_first_seen_s")
    past = seen.where("last_seen_utc < split").groupBy("delay_step", "lead_step").agg(F.sum(growth).alias("growth"), F.count("*").alias("n"))
    overall = past.agg((F.sum("growth") / F.sum("n")).alias("mean_growth"))
    expected = (F.coalesce("growth", F.lit(0)) + SHRINKAGE * F.coalesce("mean_growth", F.lit(0.0))) / (F.coalesce("n", F.lit(0)) + SHRINKAGE)
    return (
        seen.where("first_seen_utc >= split").join(past, ["delay_step", "lead_step"], "left").join(F.broadcast(overall), how="cross")  # one row
        .select(*schemas.DEPARTURE_KEY, "first_seen_utc", F.col("delay_first_seen_s").alias("announced_delay_s"),
                F.col("delay_seconds").alias("final_delay_s"), (F.col("delay_first_seen_s") + expected).alias("predicted_delay_s")))


def forecast_error(forecast: DataFrame) -> DataFrame:
    """One row: how many departures were forecast, and the root mean square error of the forecast and of the announced delay."""
    def error(guess: str) -> F.Column:
        return F.sqrt(F.avg(F.pow(F.col(guess) - F.col("final_delay_s"), F.lit(2))))

    return forecast.agg(F.count("*").alias("departures"), error("predicted_delay_s").alias("forecast_error_s"),
                        error("announced_delay_s").alias("announced_error_s"))
