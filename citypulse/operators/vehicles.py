"""Per-vehicle analytics: trips, sessions, zone flows, latest state, fleet dimension and more.

Order-dependent work (consecutive readings) goes through `operators.sequences`, which splits a
vehicle's history by UTC hour so that a vehicle holding a large share of all rows is still
spread over many tasks. Everything else is a hash aggregation with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.geo import haversine_km, positioned_rows, with_position, with_zone
from citypulse.functions.time import utc_date, utc_hour
from citypulse.operators.sequences import running_aggregate, with_previous
from citypulse.operators.skew import attach_per_key
from citypulse.reference_sql import date_sql, lat_sql, lon_sql, utc_sql, zone_sql


def reading_order() -> list[Column]:
    """Sequence order of readings: by time, then id, NULL id last."""
    return [F.col("timestamp"), F.col("id").isNull(), F.col("id")]


def _usable(vehicle: DataFrame) -> DataFrame:
    return vehicle.where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())


def trip_paths(vehicle: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: first and last time, points, and the ordered path of positions.

    The path is assembled in two levels: each (vehicle, day, hour) sorts its own points, then
    the day concatenates its hour chunks in hour order. No task ever sorts more than one hour of
    one vehicle, and the final array is bounded by one vehicle-day.
    """
    rows = positioned_rows(_usable(vehicle).select("vehicle_id", "timestamp", "id", "location")) \
        .withColumn("trip_date", utc_date(F.col("timestamp"))) \
        .withColumn("hour", utc_hour(F.col("timestamp")))
    point = F.struct(F.col("timestamp").alias("t"), F.col("id").isNull().alias("n"), F.col("id").alias("i"),
                     F.col("lat").alias("lat"), F.col("lon").alias("lon"))
    hourly = (rows.groupBy("vehicle_id", "trip_date", "hour")
              .agg(F.sort_array(F.collect_list(point)).alias("pts"), F.min("timestamp").alias("t0"),
                   F.max("timestamp").alias("t1"), F.count(F.lit(1)).alias("n")))
    daily = (hourly.groupBy("vehicle_id", "trip_date")
             .agg(F.sort_array(F.collect_list(F.struct("hour", "pts"))).alias("chunks"),
                  F.min("t0").alias("start_time"), F.max("t1").alias("end_time"),
                  F.sum("n").alias("n_points")))
    path = F.transform(F.flatten(F.transform("chunks", lambda c: c["pts"])),
                       lambda p: F.struct(p["lat"].alias("lat"), p["lon"].alias("lon")))
    return daily.select("vehicle_id", "trip_date", "start_time", "end_time",
                        F.col("n_points").cast("bigint").alias("n_points"), path.alias("path"))


def trip_summary(vehicle: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: time span, readings, mean speed and haversine distance driven."""
    rows = _usable(vehicle).select("id", "vehicle_id", "timestamp", "location", "speed") \
        .withColumn("trip_date", utc_date(F.col("timestamp")))
    totals = rows.groupBy("vehicle_id", "trip_date").agg(
        F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("n_points"), F.avg("speed").alias("avg_speed"))
    pos = positioned_rows(rows)
    pairs = with_previous(pos, ["vehicle_id", "trip_date"], reading_order(), ["lat", "lon"],
                          utc_hour(F.col("timestamp")))
    dist = (pairs.withColumn("d", haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon")))
            .groupBy("vehicle_id", "trip_date").agg(F.sum("d").alias("distance_km")))
    return (totals.join(dist, ["vehicle_id", "trip_date"], "left")
            .select("vehicle_id", "trip_date", "start_time", "end_time", "n_points", "avg_speed",
                    F.coalesce(F.col("distance_km"), F.lit(0.0)).alias("distance_km")))


def vehicle_sessions(vehicle: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Driving sessions: a vehicle's readings split wherever the gap exceeds `gap_minutes`."""
    rows = _usable(vehicle).select("id", "vehicle_id", "timestamp", "speed")
    chunk = utc_hour(F.col("timestamp"))
    pairs = with_previous(rows, ["vehicle_id"], reading_order(), ["timestamp"], chunk)
    gap = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    starts = pairs.withColumn(
        "start", F.when(F.col("prev_timestamp").isNull() | (gap > gap_minutes * 60 * 1_000_000),
                        F.col("timestamp")))
    # A reading belongs to the latest session start at or before its time; copies of a reading
    # share its time, so they always fall into the same session.
    sessions = running_aggregate(starts, ["vehicle_id"], [F.col("timestamp")], {"session_start": F.col("start")},
                                 chunk, how="max", peers=True)
    return (sessions.groupBy("vehicle_id", "session_start")
            .agg(F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("n_readings"),
                 F.avg("speed").alias("avg_speed")))


def fleet_utilisation_daily(vehicle: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Per vehicle and UTC day of a session's start: driving sessions, minutes driven (first to
    last reading of each session), readings, and the share of the day spent driving."""
    sessions = vehicle_sessions(vehicle, gap_minutes)
    minutes = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(60_000_000.0)
    return (sessions.withColumn("day", utc_date(F.col("session_start"))).withColumn("minutes", minutes)
            .groupBy("vehicle_id", "day")
            .agg(F.count(F.lit(1)).alias("n_sessions"), F.sum("minutes").alias("driving_minutes"),
                 F.sum("n_readings").cast("bigint").alias("n_readings"))
            .withColumn("utilisation", F.col("driving_minutes") / F.lit(1440.0)))


def zone_transition_flows(vehicle: DataFrame, cell_deg: float = 0.1) -> DataFrame:
    """Origin-destination counts between zones over consecutive positioned readings."""
    rows = with_zone(positioned_rows(_usable(vehicle).select("id", "vehicle_id", "timestamp", "location")),
                     cell_deg=cell_deg)
    pairs = with_previous(rows, ["vehicle_id"], reading_order(), ["zone_lat", "zone_lon"],
                          utc_hour(F.col("timestamp")))
    moves = pairs.where(F.col("prev_zone_lat").isNotNull() & (
        (F.col("prev_zone_lat") != F.col("zone_lat")) | (F.col("prev_zone_lon") != F.col("zone_lon"))))
    return (moves.groupBy(F.col("prev_zone_lat").alias("from_zone_lat"), F.col("prev_zone_lon").alias("from_zone_lon"),
                          F.col("zone_lat").alias("to_zone_lat"), F.col("zone_lon").alias("to_zone_lon"))
            .agg(F.count(F.lit(1)).alias("n_transitions"), F.countDistinct("vehicle_id").alias("n_vehicles")))


def latest_reading(vehicle: DataFrame) -> DataFrame:
    """Per vehicle: the reading with the greatest timestamp (ties: greatest id, NULL lowest)
    and the number of usable readings, as columns `vehicle_id, latest, n_readings`."""
    latest = F.max(F.struct(F.col("timestamp").alias("timestamp"), F.col("id").alias("id"), "speed",
                            "direction", "location")).alias("latest")
    return _usable(vehicle).groupBy("vehicle_id").agg(latest, F.count(F.lit(1)).alias("n_readings"))


def vehicle_latest_state(vehicle: DataFrame) -> DataFrame:
    """One current-state row per vehicle: latest reading, its position and the reading count."""
    state = latest_reading(vehicle)
    return state_rows(state)


def state_rows(state: DataFrame) -> DataFrame:
    """Flattens `latest_reading` output into the state table's columns."""
    flat = state.select("vehicle_id", "latest.timestamp", "latest.id", "latest.speed", "latest.direction",
                        "latest.location", "n_readings")
    return with_position(flat).select("vehicle_id", "timestamp", "id", "speed", "direction", "lat", "lon",
                                      "n_readings")


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Combines a stored `latest_reading` state with a new batch's: a late, older reading never
    replaces a newer one, and counts add up."""
    both = current.unionByName(batch)
    return both.groupBy("vehicle_id").agg(F.max("latest").alias("latest"),
                                          F.sum("n_readings").alias("n_readings"))


def _mode(col: str) -> Column:
    return F.mode(F.col(col), deterministic=True)


def fleet_dimension(vehicle: DataFrame, gps: DataFrame) -> DataFrame:
    """One row per vehicle: most frequent attributes (ties by smallest value) and activity span."""
    v = (vehicle.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id")
         .agg(_mode("make").alias("make"), _mode("model").alias("model"), _mode("year").alias("year"),
              _mode("fuelType").alias("fuelType"), F.min("timestamp").alias("v_first"),
              F.max("timestamp").alias("v_last")))
    g = (gps.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id")
         .agg(_mode("vehicleType").alias("vehicleType"), F.min("timestamp").alias("g_first"),
              F.max("timestamp").alias("g_last")))
    return (v.join(g, "vehicle_id", "full")
            .select("vehicle_id", "make", "model", "year", "fuelType", "vehicleType",
                    F.least("v_first", "g_first").alias("first_seen"),
                    F.greatest("v_last", "g_last").alias("last_seen")))


def top_speed_vehicles(vehicle: DataFrame, k: int = 10, min_readings: int = 20) -> DataFrame:
    """The `k` vehicles with the highest mean speed among those with `min_readings` speeds.

    Per-vehicle means are one aggregation; the top k is taken per partition and merged, so only
    k rows ever meet in one task.
    """
    per_vehicle = (vehicle.where(F.col("vehicle_id").isNotNull() & F.col("speed").isNotNull())
                   .groupBy("vehicle_id")
                   .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("speed").alias("avg_speed"))
                   .where(F.col("n_readings") >= min_readings))
    top = per_vehicle.orderBy(F.desc("avg_speed"), F.asc("vehicle_id")).limit(k)
    w = Window.orderBy(F.desc("avg_speed"), F.asc("vehicle_id"))
    return top.select(F.row_number().over(w).alias("rank"), "vehicle_id", "n_readings", "avg_speed")


def speed_outliers(vehicle: DataFrame, z: float = 3.0) -> DataFrame:
    """Readings more than `z` population standard deviations from their vehicle's mean speed.

    Statistics are one aggregation per vehicle (combined map-side), attached back to the rows
    with a salted join so a vehicle holding a large share of the rows is spread over many tasks.
    """
    rows = vehicle.where(F.col("vehicle_id").isNotNull() & F.col("speed").isNotNull()) \
        .select("id", "vehicle_id", "timestamp", "speed")
    stats = rows.groupBy("vehicle_id").agg(F.avg("speed").alias("vehicle_mean"),
                                           F.stddev_pop("speed").alias("vehicle_sd"))
    return (attach_per_key(rows, stats, ["vehicle_id"])
            .where((F.col("vehicle_sd") > 0)
                   & (F.abs(F.col("speed") - F.col("vehicle_mean")) > z * F.col("vehicle_sd")))
            .select("id", "vehicle_id", "timestamp", "speed", "vehicle_mean", "vehicle_sd",
                    ((F.col("speed") - F.col("vehicle_mean")) / F.col("vehicle_sd")).alias("z_score")))


def fleet_mix_cube(vehicle: DataFrame) -> DataFrame:
    """Readings, vehicles and mean speed for every subset of (make, fuelType, year)."""
    return (vehicle.where(F.col("vehicle_id").isNotNull())
            .cube("make", "fuelType", "year")
            .agg(F.grouping_id().cast("int").alias("grouped_mask"), F.count(F.lit(1)).alias("n_readings"),
                 F.countDistinct("vehicle_id").alias("n_vehicles"), F.avg("speed").alias("avg_speed"))
            .select("make", "fuelType", "year", "grouped_mask", "n_readings", "n_vehicles", "avg_speed"))


def approx_distinct_vehicles_hourly(vehicle: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings per UTC hour (exact) and distinct vehicles (HyperLogLog++ estimate, error `rsd`)."""
    return (vehicle.where(F.col("timestamp").isNotNull())
            .select(utc_hour(F.col("timestamp")).alias("hour"), "vehicle_id")
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.approx_count_distinct("vehicle_id", rsd).alias("approx_vehicles")))


# The analyst's question answered through the catalog: when each vehicle was last seen.
VEHICLE_LAST_SEEN_SQL = """
SELECT vehicle_id,
       count(*) AS n_readings,
       min(timestamp) AS first_seen,
       max(timestamp) AS last_seen,
       max_by(speed, named_struct('t', timestamp, 'i', id)) AS last_speed
FROM {table}
WHERE vehicle_id IS NOT NULL
GROUP BY vehicle_id
"""


# Reference SQL (DuckDB) of the per-vehicle queries.
_ORDER = "ORDER BY timestamp, id ASC NULLS LAST"
_USABLE = "vehicle_id IS NOT NULL AND timestamp IS NOT NULL"

TRIP_PATHS_SQL = f"""
SELECT vehicle_id, trip_date, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS n_points,
       list({{'lat': lat, 'lon': lon}} {_ORDER}) AS path
FROM (SELECT vehicle_id, timestamp, id, {date_sql("timestamp")} AS trip_date,
             {lat_sql("location")} AS lat, {lon_sql("location")} AS lon FROM vehicle WHERE {_USABLE})
WHERE lat IS NOT NULL
GROUP BY 1, 2
"""

TRIP_SUMMARY_SQL = f"""
WITH u AS (SELECT *, {date_sql("timestamp")} AS trip_date, {lat_sql("location")} AS lat,
                  {lon_sql("location")} AS lon FROM vehicle WHERE {_USABLE}),
t AS (SELECT vehicle_id, trip_date, min(timestamp) AS start_time, max(timestamp) AS end_time,
             count(*) AS n_points, avg(speed) AS avg_speed FROM u GROUP BY 1, 2),
p AS (SELECT vehicle_id, trip_date, lat, lon, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
      FROM u WHERE lat IS NOT NULL
      WINDOW w AS (PARTITION BY vehicle_id, trip_date {_ORDER})),
d AS (SELECT vehicle_id, trip_date,
             sum(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(lat) - radians(plat)) / 2), 2)
                 + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2)))))
             AS dist FROM p GROUP BY 1, 2)
SELECT t.vehicle_id, t.trip_date, t.start_time, t.end_time, t.n_points, t.avg_speed,
       coalesce(d.dist, 0.0) AS distance_km
FROM t LEFT JOIN d USING (vehicle_id, trip_date)
"""

VEHICLE_SESSIONS_SQL = f"""
WITH u AS (SELECT vehicle_id, timestamp, id, speed FROM vehicle WHERE {_USABLE}),
g AS (SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL
                      OR timestamp - lag(timestamp) OVER w > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS s
      FROM u WINDOW w AS (PARTITION BY vehicle_id {_ORDER})),
n AS (SELECT *, sum(s) OVER (PARTITION BY vehicle_id {_ORDER}
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT vehicle_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS n_readings,
       avg(speed) AS avg_speed
FROM n GROUP BY vehicle_id, sid
"""

ZONE_TRANSITION_FLOWS_SQL = f"""
WITH p AS (SELECT vehicle_id, timestamp, id, {zone_sql("lat")} AS zl, {zone_sql("lon")} AS zo
           FROM (SELECT *, {lat_sql("location")} AS lat, {lon_sql("location")} AS lon FROM vehicle
                 WHERE {_USABLE}) WHERE lat IS NOT NULL),
q AS (SELECT *, lag(zl) OVER w AS pl, lag(zo) OVER w AS po FROM p WINDOW w AS (PARTITION BY vehicle_id {_ORDER}))
SELECT pl AS from_zone_lat, po AS from_zone_lon, zl AS to_zone_lat, zo AS to_zone_lon,
       count(*) AS n_transitions, count(DISTINCT vehicle_id) AS n_vehicles
FROM q WHERE pl IS NOT NULL AND (pl <> zl OR po <> zo)
GROUP BY 1, 2, 3, 4
"""


def _mode_sql(table: str, col: str) -> str:
    return (f"(SELECT vehicle_id, {col} FROM (SELECT vehicle_id, {col}, row_number() OVER "
            f"(PARTITION BY vehicle_id ORDER BY count(*) DESC, {col}) AS rn FROM {table} "
            f"WHERE vehicle_id IS NOT NULL AND {col} IS NOT NULL GROUP BY 1, 2) WHERE rn = 1)")


FLEET_DIMENSION_SQL = f"""
WITH ids AS (SELECT vehicle_id FROM vehicle WHERE vehicle_id IS NOT NULL
             UNION SELECT vehicle_id FROM gps WHERE vehicle_id IS NOT NULL),
span AS (SELECT vehicle_id, min(timestamp) AS first_seen, max(timestamp) AS last_seen FROM (
           SELECT vehicle_id, timestamp FROM vehicle UNION ALL SELECT vehicle_id, timestamp FROM gps)
         WHERE vehicle_id IS NOT NULL GROUP BY 1)
SELECT ids.vehicle_id, mk.make, md.model, yr.year, ft.fuelType, vt.vehicleType, span.first_seen, span.last_seen
FROM ids LEFT JOIN {_mode_sql("vehicle", "make")} mk USING (vehicle_id)
LEFT JOIN {_mode_sql("vehicle", "model")} md USING (vehicle_id)
LEFT JOIN {_mode_sql("vehicle", "year")} yr USING (vehicle_id)
LEFT JOIN {_mode_sql("vehicle", "fuelType")} ft USING (vehicle_id)
LEFT JOIN {_mode_sql("gps", "vehicleType")} vt USING (vehicle_id)
LEFT JOIN span USING (vehicle_id)
"""

FLEET_UTILISATION_DAILY_SQL = f"""
SELECT vehicle_id, CAST(session_start AS DATE) AS day, count(*) AS n_sessions,
       sum((epoch_us(session_end) - epoch_us(session_start)) / 60000000.0) AS driving_minutes,
       CAST(sum(n_readings) AS BIGINT) AS n_readings,
       sum((epoch_us(session_end) - epoch_us(session_start)) / 60000000.0) / 1440.0 AS utilisation
FROM (SELECT vehicle_id, {utc_sql("session_start")} AS session_start, {utc_sql("session_end")} AS session_end,
             n_readings FROM ({VEHICLE_SESSIONS_SQL}))
GROUP BY 1, 2
"""

TOP_SPEED_VEHICLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_speed DESC, vehicle_id) AS INTEGER) AS rank, vehicle_id,
       n_readings, avg_speed
FROM (SELECT vehicle_id, count(*) AS n_readings, avg(speed) AS avg_speed FROM vehicle
      WHERE vehicle_id IS NOT NULL AND speed IS NOT NULL GROUP BY 1 HAVING count(*) >= 20)
QUALIFY rank <= 10
"""

SPEED_OUTLIERS_SQL = """
WITH r AS (SELECT id, vehicle_id, timestamp, speed FROM vehicle WHERE vehicle_id IS NOT NULL AND speed IS NOT NULL),
s AS (SELECT vehicle_id, avg(speed) AS vehicle_mean, stddev_pop(speed) AS vehicle_sd FROM r GROUP BY 1)
SELECT r.id, r.vehicle_id, r.timestamp, r.speed, s.vehicle_mean, s.vehicle_sd,
       (r.speed - s.vehicle_mean) / s.vehicle_sd AS z_score
FROM r JOIN s USING (vehicle_id)
WHERE s.vehicle_sd > 0 AND abs(r.speed - s.vehicle_mean) > 3 * s.vehicle_sd
"""

FLEET_MIX_CUBE_SQL = """
SELECT make, fuelType, year, CAST(grouping(make, fuelType, year) AS INTEGER) AS grouped_mask,
       count(*) AS n_readings, count(DISTINCT vehicle_id) AS n_vehicles, avg(speed) AS avg_speed
FROM vehicle WHERE vehicle_id IS NOT NULL
GROUP BY CUBE (make, fuelType, year)
"""

VEHICLE_LAST_SEEN_REFERENCE_SQL = """
SELECT vehicle_id, count(*) AS n_readings, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       max(CASE WHEN rn = 1 THEN speed END) AS last_speed
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id
                                   ORDER BY timestamp DESC NULLS LAST, id DESC NULLS LAST) AS rn FROM vehicle)
WHERE vehicle_id IS NOT NULL
GROUP BY 1
"""

VEHICLE_LATEST_STATE_SQL = f"""
SELECT vehicle_id, timestamp, id, speed, direction, {lat_sql("location")} AS lat, {lon_sql("location")} AS lon,
       n_readings
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp DESC, id DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY vehicle_id) AS n_readings
      FROM vehicle WHERE {_USABLE})
WHERE rn = 1
"""
