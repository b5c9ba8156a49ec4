"""Analyses and dashboard reports over the departures and the metric views.

Reports that rank or cut the whole network work on aggregated rows (hours,
stations, platforms, classes), so their windows and sorts see at most a few
thousand rows; only the top-k reports sort departures, and those plan as a
distributed top-k (``TakeOrderedAndProject``), never a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwise.functions.columns import pct, round_half_up, round_ratio
from boardwise.functions.metrics import (
    additive_cells,
    mean_delay,
    merge_cells,
    pct_cancelled,
    pct_on_time_2,
    pct_on_time_6,
)
from boardwise.operators.derive import day_type
from boardwise.plans.views import minute_boundaries

# The busiest hub, the default station of the single-station reports.
DEFAULT_STATION = "BE.NMBS.008810000"
DEFAULT_COMPARED_STATIONS = ("BE.NMBS.008810000", "BE.NMBS.008810017", "BE.NMBS.008810034")


def _clamp(n: int, lo: int = 1, hi: int = 200) -> int:
    return max(lo, min(hi, int(n)))


def _with_day_type(departures: DataFrame) -> DataFrame:
    return departures.withColumn("day_type", day_type(F.col("departure_dow_local")))


def _hour_cells(departures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cells per ``keys`` and local date, then merged per ``keys`` with a day count."""
    cells = departures.groupBy(*keys, "departure_date_local").agg(*additive_cells())
    return cells.groupBy(*keys).agg(*merge_cells(), F.count(F.lit(1)).alias("days"))


def peak_hours(departures: DataFrame) -> DataFrame:
    """Network peak hours per day type, ranked on departures per observed day."""
    g = _hour_cells(_with_day_type(departures), ["departure_hour_local", "day_type"])
    rate = F.col("n") / F.col("days")
    w = Window.partitionBy("day_type").orderBy(rate.desc())
    return g.select(
        F.col("departure_hour_local").alias("hour_local"), "day_type",
        F.col("n").alias("departures"), F.col("days").alias("days_observed"),
        round_ratio("n", "days", 2).alias("departures_per_day"),
        mean_delay().alias("avg_delay_s"),
        F.col("n_cancelled").alias("cancellations"),
        pct_on_time_6().alias("pct_on_time_6min"),
        F.rank().over(w).alias("rank_in_day_type"),
    )


def station_peak_hour(hourly: DataFrame) -> DataFrame:
    """Each station's busiest weekday hour by (rounded) departures per day; ties kept."""
    wk = hourly.where(F.col("day_type") == "weekday")
    best = F.max("departures_per_day").over(Window.partitionBy("station_id"))
    return wk.withColumn("_best", best).where(F.col("departures_per_day") == F.col("_best")).select(
        "station_id", "station_name", F.col("departure_hour_local").alias("hour_local"),
        "departures", "departures_per_day", "avg_delay_seconds", "pct_on_time_6min")


def busiest_vs_worst_hour(departures: DataFrame, min_departures: int = 10) -> DataFrame:
    """The busiest weekday hour and the weekday hour with the worst mean delay."""
    wk = departures.where(F.col("departure_dow_local").between(1, 5))
    g = _hour_cells(wk, ["departure_hour_local"]).select(
        F.col("departure_hour_local").alias("hour_local"),
        F.col("n").alias("departures"),
        round_ratio("n", "days", 2).alias("departures_per_day"),
        mean_delay().alias("avg_delay_s"),
    )
    busiest = g.orderBy(F.col("departures_per_day").desc(), F.col("hour_local").asc()).limit(1) \
        .select(F.lit("busiest hour").alias("metric"), "*")
    worst = g.where((F.col("departures") >= min_departures) & F.col("avg_delay_s").isNotNull()) \
        .orderBy(F.col("avg_delay_s").desc(), F.col("hour_local").asc()).limit(1) \
        .select(F.lit("worst-delay hour").alias("metric"), "*")
    return busiest.unionByName(worst)


def platform_load(platforms: DataFrame, station: str = DEFAULT_STATION) -> DataFrame:
    """One station's platforms with per-day load, share of the station and load rank."""
    p = platforms.where(F.col("station_id") == station)
    total = F.sum("departures").over(Window.partitionBy("station_id"))
    rank = F.rank().over(Window.partitionBy("station_id").orderBy(F.col("departures").desc()))
    return p.select(
        "platform_label", "departures", "days_covered",
        round_ratio("departures", "days_covered", 2).alias("departures_per_day"),
        "peak_hour_departures", "distinct_vehicles", "avg_delay_seconds", "pct_on_time_6min",
        "cancellations", "platform_changes",
        pct(F.col("departures"), total).alias("pct_of_station"),
        rank.alias("load_rank"),
    )


def compare_station_pressure(platforms: DataFrame,
                             station_ids: Sequence[str] = DEFAULT_COMPARED_STATIONS) -> DataFrame:
    """Platform pressure compared across stations (known platforms only)."""
    p = platforms.where(F.col("station_id").isin(list(station_ids))
                        & (F.col("platform_label") != "unknown"))
    g = p.groupBy("station_name").agg(
        F.count(F.lit(1)).alias("platforms_in_use"),
        F.sum("departures").alias("departures"),
        F.max("peak_hour_departures").alias("busiest_platform_hour"),
        F.avg("avg_delay_seconds").alias("_avg"),
        F.sum("platform_changes").alias("platform_changes"),
    )
    return g.select(
        "station_name", "platforms_in_use", F.col("departures").cast("bigint").alias("departures"),
        round_ratio("departures", "platforms_in_use", 2).alias("departures_per_platform"),
        "busiest_platform_hour",
        round_half_up("_avg", 1).alias("avg_delay_seconds"),
        F.col("platform_changes").cast("bigint").alias("platform_changes"),
    )


def load_delay_divergence(platforms: DataFrame, station: str = DEFAULT_STATION,
                          min_departures: int = 5) -> DataFrame:
    """Load rank minus delay rank per known platform of one station."""
    p = platforms.where((F.col("station_id") == station) & (F.col("platform_label") != "unknown")
                        & (F.col("departures") >= min_departures))
    w = Window.partitionBy("station_id")
    load_rank = F.rank().over(w.orderBy(F.col("departures").desc()))
    delay_rank = F.rank().over(w.orderBy(F.col("avg_delay_seconds").desc_nulls_last()))
    out = p.select("platform_label", "departures", load_rank.alias("load_rank"),
                   "avg_delay_seconds", delay_rank.alias("delay_rank"))
    return out.withColumn("rank_divergence", F.col("load_rank") - F.col("delay_rank"))


def platform_hour_grid(departures: DataFrame, station: str = DEFAULT_STATION) -> DataFrame:
    """Departures and mean delay per platform and local hour for one station."""
    d = departures.where(F.col("station_id") == station).withColumn(
        "platform_label", F.coalesce("platform_code", F.lit("unknown")))
    g = d.groupBy("platform_label", "departure_hour_local").agg(*additive_cells())
    return g.select("platform_label", F.col("departure_hour_local").alias("hour_local"),
                    F.col("n").alias("departures"), mean_delay().alias("avg_delay_s"))


def top_destinations(wide: DataFrame, n: int = 15, morning_only: bool = False) -> DataFrame:
    """The most frequent termini by name and country."""
    w = wide.where(F.col("destination_station_id").isNotNull())
    if morning_only:
        w = w.where(F.col("departure_hour_local") < 12)
    keys = ["destination_name", "destination_country"]
    g = w.groupBy(*keys).agg(
        *additive_cells(), F.countDistinct("station_id").alias("served_from_hubs"),
        F.countDistinct("vehicle_id").alias("distinct_services"))
    out = g.select(
        *keys, F.col("n").alias("departures"), "served_from_hubs", "distinct_services",
        round_ratio("delay_live_sum", "n_live", 1).alias("avg_delay_seconds"),
        pct_on_time_6().alias("pct_on_time_6min"),
        F.col("n_cancelled").alias("cancellations"),
    )
    return out.orderBy(F.col("departures").desc(), F.col("destination_name").asc_nulls_first(),
                       F.col("destination_country").asc_nulls_first()).limit(n)


def morning_afternoon_ratio(wide: DataFrame, min_departures: int = 20) -> DataFrame:
    """Per terminus: departures before and after noon and their ratio."""
    w = wide.where(F.col("destination_station_id").isNotNull())
    morning = F.col("departure_hour_local") < 12
    g = w.groupBy("destination_name").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(morning).alias("morning"),
        F.count_if(~morning).alias("afternoon"))
    return g.where(F.col("_n") >= min_departures).select(
        "destination_name", "morning", "afternoon",
        round_ratio("morning", "afternoon", 2).alias("morning_ratio"))


def hub_leaderboard(departures: DataFrame, stations: DataFrame, min_measured: int = 30) -> DataFrame:
    """Hubs ranked by a reliability score charging each cancellation like a late train.

    Median and 90th percentile are exact continuous percentiles; the aggregate
    keeps a value-count map, bounded by the few distinct delay values.
    """
    hubs = stations.where(F.col("is_hub")).select("station_id", F.col("name").alias("station_name"))
    d = departures.join(hubs, "station_id", "left_semi")
    live = F.when(~F.col("is_canceled"), F.col("delay_seconds"))
    g = d.groupBy("station_id").agg(
        *additive_cells(),
        F.countDistinct("departure_date_local").alias("days"),
        F.percentile(live, [0.5, 0.9]).alias("_p"),
    )
    g = g.where(F.col("n_measured") >= min_measured).join(hubs, "station_id", "left")
    score = (F.col("n_on6") - F.col("n_cancelled")) / F.col("n_measured")
    out = g.select(
        "station_id", "station_name", F.col("n").alias("departures"),
        F.col("days").alias("days_covered"),
        pct_on_time_6().alias("pct_on_time_6min"), pct_on_time_2().alias("pct_on_time_2min"),
        mean_delay().alias("avg_delay_s"),
        round_half_up(F.col("_p")[0], 1).alias("median_delay_s"),
        round_half_up(F.col("_p")[1], 1).alias("p90_delay_s"),
        F.col("delay_live_max").cast("int").alias("worst_delay_s"),
        F.col("n_cancelled").alias("cancellations"),
        pct_cancelled().alias("pct_cancelled"),
        F.col("n_changes").alias("platform_changes"),
        round_ratio(F.col("n_on6") - F.col("n_cancelled"), "n_measured", 2, factor=100)
        .alias("reliability_score"),
        score.alias("_score"),
    )
    rank = F.rank().over(Window.partitionBy(F.lit(1)).orderBy(F.col("_score").desc()))
    return out.withColumn("reliability_rank", rank).drop("_score")


def _hundredths(c: str) -> F.Column:
    """A percentage rounded to 2 decimals as an exact integer number of hundredths."""
    return F.round(F.col(c) * 100).cast("bigint")


def hub_leaderboard_rollup(daily: DataFrame) -> DataFrame:
    """Leaderboard rebuilt from daily station punctuality (rounded daily percentages)."""
    hubs = daily.where(F.col("station_is_hub"))
    m = F.col("trains_measured")
    g = hubs.groupBy("station_id", "station_name").agg(
        F.sum("departures_observed").alias("departures"),
        F.countDistinct("departure_date_local").alias("days_covered"),
        F.sum("total_delay_seconds").alias("_total"),
        F.max("max_delay_seconds").alias("worst_delay_seconds"),
        F.sum(m).alias("_m"),
        F.sum(F.when(F.col("pct_on_time_6min").isNotNull(), m * _hundredths("pct_on_time_6min")))
        .alias("_n6"),
        F.sum(F.when(F.col("pct_on_time_2min").isNotNull(), m * _hundredths("pct_on_time_2min")))
        .alias("_n2"),
        F.sum("cancellations").alias("cancellations"),
        F.sum("platform_changes").alias("platform_changes"),
    )
    den = F.col("_m") * 100
    return g.select(
        "station_id", "station_name", F.col("departures").cast("bigint").alias("departures"),
        "days_covered",
        round_ratio("_total", "_m", 1).alias("avg_delay_seconds"),
        "worst_delay_seconds",
        round_ratio(F.coalesce("_n6", F.lit(0)), den, 2).alias("pct_on_time_6min"),
        round_ratio(F.coalesce("_n2", F.lit(0)), den, 2).alias("pct_on_time_2min"),
        F.col("cancellations").cast("bigint").alias("cancellations"),
        F.col("platform_changes").cast("bigint").alias("platform_changes"),
        round_ratio(F.coalesce("_n6", F.lit(0)) - F.col("cancellations") * 10000, den, 2)
        .alias("reliability_score"),
    )


def station_summary(daily: DataFrame, n: int = 25) -> DataFrame:
    """Top stations by volume, grouped by name."""
    m = F.col("trains_measured")
    g = daily.groupBy("station_name").agg(
        F.sum("departures_observed").alias("departures"),
        F.sum("cancellations").alias("cancellations"),
        F.avg("avg_delay_seconds").alias("_avg"),
        F.sum(F.when(F.col("pct_on_time_6min").isNotNull(), m * _hundredths("pct_on_time_6min")))
        .alias("_n6"),
        F.sum(F.when(F.col("pct_on_time_6min").isNotNull(), m)).alias("_m"),
        F.countDistinct("departure_date_local").alias("days_covered"),
    )
    out = g.select(
        "station_name", F.col("departures").cast("bigint").alias("departures"),
        F.col("cancellations").cast("bigint").alias("cancellations"),
        round_half_up("_avg", 1).alias("avg_delay_seconds"),
        round_ratio(F.coalesce("_n6", F.lit(0)), F.col("_m") * 100, 2).alias("pct_on_time_6min"),
        "days_covered",
    )
    return out.orderBy(F.col("departures").desc(), F.col("station_name").asc_nulls_first()) \
        .limit(_clamp(n))


def hub_trend(daily: DataFrame) -> DataFrame:
    """Daily punctuality series per hub."""
    return daily.where(F.col("station_is_hub")).select(
        "station_id", "station_name", "departure_date_local", "departures_observed",
        "pct_on_time_6min", "avg_delay_seconds")


def delay_trajectory(departures: DataFrame) -> DataFrame:
    """Departures per delay-trajectory class, cancelled ones included."""
    growth = F.col("delay_growth_s")
    cls = (
        F.when(F.col("observation_count") == 1, "seen once (no revision possible)")
        .when(growth > 300, "deteriorated by 5+ min")
        .when(growth > 60, "deteriorated by 1-5 min")
        .when(growth < -60, "recovered")
        .otherwise("held steady")
    )
    g = departures.groupBy(cls.alias("trajectory")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.sum("delay_first_seen_s").alias("_first"),
        F.sum("delay_seconds").alias("_final"),
        F.sum("observation_count").alias("_obs"),
    )
    total = F.sum("departures").over(Window.partitionBy(F.lit(1)))
    return g.select(
        "trajectory", "departures", pct(F.col("departures"), total).alias("pct_of_all"),
        round_ratio("_first", "departures", 1).alias("avg_first_delay_s"),
        round_ratio("_final", "departures", 1).alias("avg_final_delay_s"),
        round_ratio("_obs", "departures", 2).alias("avg_observations"),
    )


def worst_deteriorations(wide: DataFrame, n: int = 25, min_growth_s: int = 60) -> DataFrame:
    """Re-seen departures whose delay grew the most."""
    w = wide.where((F.col("observation_count") > 1) & (F.col("delay_growth_s") > min_growth_s))
    top = w.orderBy(F.col("delay_growth_s").desc(), "station_id", "vehicle_id",
                    "scheduled_departure_utc").limit(n)
    return top.select(
        "station_id", "vehicle_id", "scheduled_departure_utc", "station_name", "vehicle_name",
        "destination_name", "scheduled_departure_local",
        round_ratio("delay_first_seen_s", F.lit(60), 1).alias("first_reported_min"),
        F.col("delay_minutes").alias("final_delay_min"),
        round_ratio("delay_growth_s", F.lit(60), 1).alias("growth_min"),
        "observation_count",
        minute_boundaries(F.col("first_seen_utc"), F.col("scheduled_departure_utc"))
        .alias("minutes_of_notice"),
        "is_canceled",
    )


def daily_disruptions(wide: DataFrame) -> DataFrame:
    """Station-days with at least one cancellation or platform change."""
    g = wide.groupBy("station_name", "departure_date_local").agg(*additive_cells())
    return g.where(F.col("n_cancelled") + F.col("n_changes") > 0).select(
        "station_name", "departure_date_local", F.col("n").alias("departures"),
        F.col("n_cancelled").alias("cancellations"), F.col("n_changes").alias("platform_changes"),
        F.col("n_extra").alias("extra_services"), pct_cancelled().alias("pct_cancelled"))


def repeat_offenders(wide: DataFrame, n: int = 20, min_rows: int = 2, min_days: int = 1) -> DataFrame:
    """Worst mean delay per train, class, origin and terminus, cancelled included."""
    keys = ["vehicle_name", "vehicle_type", "station_name", "destination_name"]
    g = wide.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("observations"),
        F.countDistinct("departure_date_local").alias("days_seen"),
        F.sum("delay_seconds").alias("_sum"),
        F.max("delay_seconds").alias("worst_delay_s"),
        F.count_if(F.col("is_canceled")).alias("times_cancelled"),
        F.count("is_on_time_6min").alias("n_measured"),
        F.count_if(F.col("is_on_time_6min")).alias("n_on6"),
    )
    g = g.where((F.col("observations") >= min_rows) & (F.col("days_seen") >= min_days))
    out = g.select(*keys, "observations", "days_seen",
                   round_ratio("_sum", "observations", 1).alias("avg_delay_s"),
                   "worst_delay_s", "times_cancelled", pct_on_time_6().alias("pct_on_time_6min"))
    return out.orderBy(F.col("avg_delay_s").desc(), *[F.col(k).asc_nulls_first() for k in keys]) \
        .limit(n)


def occupancy_vs_delay(departures: DataFrame) -> DataFrame:
    """Per reported occupancy level: departures, share, mean delay and punctuality."""
    g = departures.groupBy(F.coalesce("occupancy", F.lit("not reported")).alias("occupancy")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.sum("delay_seconds").alias("_sum"),
        F.count("is_on_time_6min").alias("n_measured"),
        F.count_if(F.col("is_on_time_6min")).alias("n_on6"),
    )
    total = F.sum("departures").over(Window.partitionBy(F.lit(1)))
    return g.select("occupancy", "departures", pct(F.col("departures"), total).alias("pct_of_all"),
                    round_ratio("_sum", "departures", 1).alias("avg_delay_s"),
                    pct_on_time_6().alias("pct_on_time_6min"))


def network_kpis(departures: DataFrame) -> DataFrame:
    """One headline row for the whole network."""
    g = departures.agg(
        *additive_cells(),
        F.countDistinct("station_id").alias("stations_covered"),
        F.countDistinct("vehicle_id").alias("distinct_vehicles"),
        F.countDistinct("departure_date_local").alias("days_covered"),
        F.min("scheduled_departure_local").alias("earliest_local"),
        F.max("scheduled_departure_local").alias("latest_local"),
    )
    return g.select(
        F.col("n").alias("departures"), "stations_covered", "distinct_vehicles", "days_covered",
        round_ratio("delay_live_sum", "n_live", 1).alias("avg_delay_seconds"),
        pct_on_time_6().alias("pct_on_time_6min"), pct_on_time_2().alias("pct_on_time_2min"),
        F.col("n_cancelled").alias("cancellations"), F.col("n_changes").alias("platform_changes"),
        "earliest_local", "latest_local",
    )


def overview_by_hour(hourly: DataFrame) -> DataFrame:
    """Per local hour: total departures and unweighted means of the stations' rates."""
    g = hourly.groupBy(F.col("departure_hour_local").alias("hour_local")).agg(
        F.sum("departures").alias("departures"),
        F.avg("departures_per_day").alias("_rate"),
        F.avg("avg_delay_seconds").alias("_delay"))
    return g.select("hour_local", F.col("departures").cast("bigint").alias("departures"),
                    round_half_up("_rate", 2).alias("departures_per_day"),
                    round_half_up("_delay", 1).alias("avg_delay_seconds"))


def hourly_profile(hourly: DataFrame, station: str | None = None) -> DataFrame:
    """Hourly profile per day type for one station or the whole network."""
    h = hourly if station is None else hourly.where(F.col("station_id") == station)
    g = h.groupBy(F.col("departure_hour_local").alias("hour_local"), "day_type").agg(
        F.sum("departures").alias("departures"),
        F.max("days_covered").alias("days_observed"),
        F.avg("avg_delay_seconds").alias("_delay"),
        F.avg("pct_on_time_6min").alias("_pct"),
        F.sum("cancellations").alias("cancellations"),
    )
    return g.select(
        "hour_local", "day_type", F.col("departures").cast("bigint").alias("departures"),
        "days_observed", round_ratio("departures", "days_observed", 2).alias("departures_per_day"),
        round_half_up("_delay", 1).alias("avg_delay_seconds"),
        round_half_up("_pct", 2).alias("pct_on_time_6min"),
        F.col("cancellations").cast("bigint").alias("cancellations"),
    )


def delay_buckets(distribution: DataFrame) -> DataFrame:
    """Network delay histogram in severity order."""
    return distribution.groupBy("delay_bucket", "delay_bucket_order").agg(
        F.sum("departures").cast("bigint").alias("departures")).orderBy("delay_bucket_order")


def latest_departures(wide: DataFrame, n: int = 200, station: str | None = None,
                      cancelled_only: bool = False, late_only: bool = False,
                      late_threshold_s: int = 360) -> DataFrame:
    """The newest departures under optional filters."""
    w = wide
    if station is not None:
        w = w.where(F.col("station_id") == station)
    if cancelled_only:
        w = w.where(F.col("is_canceled"))
    if late_only:
        w = w.where(F.col("delay_seconds") >= late_threshold_s)
    top = w.orderBy(F.col("scheduled_departure_local").desc(), "station_id", "vehicle_id",
                    "scheduled_departure_utc").limit(n)
    return top.select(
        "station_id", "vehicle_id", "scheduled_departure_utc", "scheduled_departure_local",
        "station_name", "destination_name", "platform_label", "vehicle_name", "vehicle_type",
        "delay_minutes", "delay_bucket", "is_canceled", "platform_is_normal", "occupancy",
        "observation_count", "delay_growth_s", "last_seen_utc")


def origin_stations(wide: DataFrame) -> DataFrame:
    """Distinct stations that appear as the origin of some departure."""
    return wide.select("station_id", "station_name").distinct()


def station_locations(stations: DataFrame, hubs_only: bool = False) -> DataFrame:
    """Stations with both coordinates known, optionally hubs only."""
    s = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if hubs_only:
        s = s.where(F.col("is_hub"))
    return s.select("station_id", F.col("name").alias("station_name"), "country_code",
                    "latitude", "longitude", "is_hub")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the core warehouse tables, one row per table."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def recent_runs(ledger: DataFrame, n: int = 20) -> DataFrame:
    """The newest ledger rows by run id."""
    return ledger.orderBy(F.col("run_id").desc()).limit(_clamp(n)).select(
        "run_id", "trigger_source", "requested_station", "station_id", "status",
        "api_status_code", "departures_returned", "rows_inserted", "rows_updated",
        "rows_skipped", "duration_ms", "started_utc", "finished_utc", "error_message")


def run_totals_by_trigger(ledger: DataFrame) -> DataFrame:
    """Per trigger source: runs, rows inserted, revised and skipped, failures, duration."""
    g = ledger.groupBy("trigger_source").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("rows_inserted").alias("rows_inserted"),
        F.sum("rows_updated").alias("rows_updated"),
        F.sum("rows_skipped").alias("rows_skipped"),
        F.count_if(F.col("status") == "failed").alias("failed_runs"),
        F.sum("duration_ms").alias("_dur"),
        F.count("duration_ms").alias("_n"),
    )
    return g.select(
        "trigger_source", "runs",
        *[F.col(c).cast("bigint").alias(c) for c in ("rows_inserted", "rows_updated", "rows_skipped")],
        "failed_runs", round_ratio("_dur", "_n", 1).alias("avg_duration_ms"))
