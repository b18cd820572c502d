"""Camera sightings: hourly and sliding density, daily roll-up, snapshot audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.functions.text import is_wellformed_base64
from citypulse.functions.time import utc_date, utc_hour
from citypulse.reference_sql import date_sql, hour_sql, lat_sql, lon_sql, utc_sql, zone_sql


def _sightings(traffic: DataFrame) -> DataFrame:
    return traffic.where(F.col("timestamp").isNotNull() & F.col("camera_id").isNotNull())


def traffic_density_hourly(traffic: DataFrame) -> DataFrame:
    """Sightings and distinct vehicles per UTC hour and camera."""
    return (_sightings(traffic).select(utc_hour(F.col("timestamp")).alias("hour"), "camera_id", "vehicle_id")
            .groupBy("hour", "camera_id")
            .agg(F.count(F.lit(1)).alias("n_sightings"), F.countDistinct("vehicle_id").alias("n_vehicles")))


def traffic_density_sliding(traffic: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Sightings and distinct vehicles per camera in windows of `length` starting every `slide`."""
    return (_sightings(traffic)
            .groupBy(F.window("timestamp", length, slide).alias("w"), "camera_id")
            .agg(F.count(F.lit(1)).alias("n_sightings"), F.countDistinct("vehicle_id").alias("n_vehicles"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "camera_id", "n_sightings", "n_vehicles"))


def traffic_density_rollup(traffic: DataFrame) -> DataFrame:
    """Daily sightings per camera, per day and overall, in one grouping-sets aggregation."""
    rows = _sightings(traffic).select(utc_date(F.col("timestamp")).alias("day"), "camera_id", "vehicle_id")
    level = (F.when(F.grouping_id() == 0, "day_camera").when(F.grouping_id() == 1, "day").otherwise("all"))
    return (rows.rollup("day", "camera_id")
            .agg(F.count(F.lit(1)).alias("n_sightings"), F.countDistinct("vehicle_id").alias("n_vehicles"),
                 level.alias("level"))
            .select("level", "day", "camera_id", "n_sightings", "n_vehicles"))


def camera_snapshot_audit(traffic: DataFrame, oversize_chars: int = 4096) -> DataFrame:
    """Per camera: sightings, missing snapshots, malformed base64, longest and oversized ones."""
    snap = F.col("snapshot")
    present = snap.isNotNull() & (F.length(snap) > 0)
    return (traffic.where(F.col("camera_id").isNotNull()).select("camera_id", "snapshot")
            .groupBy("camera_id")
            .agg(F.count(F.lit(1)).alias("n_sightings"),
                 F.count_if(~present).alias("n_missing"),
                 F.count_if(present & ~is_wellformed_base64(snap)).alias("n_invalid"),
                 F.max(F.length(snap)).alias("max_length"),
                 F.count_if(F.length(snap) > oversize_chars).alias("n_over_4k")))


def camera_coverage_gaps(vehicle: DataFrame, traffic: DataFrame, cell_deg: float = 0.1) -> DataFrame:
    """Zone-hours that vehicles drove through without a single camera sighting there.

    Both sides are reduced to (zone, UTC hour) first, with map-side combining, so the anti join
    compares aggregates, not readings. Output: zone, hour, readings and distinct vehicles.
    """
    from citypulse.operators.zones import positioned

    def zone_hours(df: DataFrame, cols: list[str]) -> DataFrame:
        rows = positioned(df.where(F.col("timestamp").isNotNull()), ["timestamp", *cols], cell_deg)
        return rows.withColumn("hour", utc_hour(F.col("timestamp")))

    driven = (zone_hours(vehicle, ["vehicle_id"]).groupBy("zone_lat", "zone_lon", "hour")
              .agg(F.count(F.lit(1)).alias("n_readings"), F.countDistinct("vehicle_id").alias("n_vehicles")))
    seen = zone_hours(traffic.where(F.col("camera_id").isNotNull()), []).select(
        "zone_lat", "zone_lon", "hour").distinct()
    return driven.join(seen, ["zone_lat", "zone_lon", "hour"], "left_anti")


# Reference SQL (DuckDB) of the camera queries.
TRAFFIC_DENSITY_HOURLY_SQL = f"""
SELECT {hour_sql("timestamp")} AS hour, camera_id, count(*) AS n_sightings, count(DISTINCT vehicle_id) AS n_vehicles
FROM traffic WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL GROUP BY 1, 2
"""

# Hours closed by the 2-minute watermark once every row has been read.
TRAFFIC_DENSITY_STREAM_SQL = f"""
SELECT * FROM ({TRAFFIC_DENSITY_HOURLY_SQL})
WHERE hour + INTERVAL 1 HOUR <= (SELECT {utc_sql("max(timestamp)")} FROM traffic) - INTERVAL 2 MINUTE
"""

TRAFFIC_DENSITY_SLIDING_SQL = f"""
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, camera_id, count(*) AS n_sightings,
       count(DISTINCT vehicle_id) AS n_vehicles
FROM (SELECT camera_id, vehicle_id,
             time_bucket(INTERVAL 15 MINUTE, {utc_sql("timestamp")}) - k * INTERVAL 15 MINUTE AS ws
      FROM traffic CROSS JOIN range(4) r(k) WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL)
GROUP BY 1, 2, 3
"""

TRAFFIC_DENSITY_ROLLUP_SQL = f"""
SELECT CASE grouping(day, camera_id) WHEN 0 THEN 'day_camera' WHEN 1 THEN 'day' ELSE 'all' END AS level,
       day, camera_id, count(*) AS n_sightings, count(DISTINCT vehicle_id) AS n_vehicles
FROM (SELECT {date_sql("timestamp")} AS day, camera_id, vehicle_id FROM traffic
      WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL)
GROUP BY ROLLUP (day, camera_id)
"""

CAMERA_SNAPSHOT_AUDIT_SQL = """
SELECT camera_id, count(*) AS n_sightings,
       count(*) FILTER (WHERE snapshot IS NULL OR length(snapshot) = 0) AS n_missing,
       count(*) FILTER (WHERE length(snapshot) > 0 AND NOT (length(snapshot) % 4 = 0
                        AND regexp_full_match(snapshot, '[A-Za-z0-9+/]*={0,2}'))) AS n_invalid,
       CAST(max(length(snapshot)) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE length(snapshot) > 4096) AS n_over_4k
FROM traffic WHERE camera_id IS NOT NULL GROUP BY 1
"""

CAMERA_COVERAGE_GAPS_SQL = f"""
WITH v AS (SELECT {zone_sql("lat")} AS zone_lat, {zone_sql("lon")} AS zone_lon, {hour_sql("timestamp")} AS hour,
                  vehicle_id
           FROM (SELECT *, {lat_sql("location")} AS lat, {lon_sql("location")} AS lon FROM vehicle)
           WHERE lat IS NOT NULL AND timestamp IS NOT NULL),
t AS (SELECT DISTINCT {zone_sql("lat")} AS zone_lat, {zone_sql("lon")} AS zone_lon, {hour_sql("timestamp")} AS hour
      FROM (SELECT *, {lat_sql("location")} AS lat, {lon_sql("location")} AS lon FROM traffic)
      WHERE lat IS NOT NULL AND timestamp IS NOT NULL AND camera_id IS NOT NULL)
SELECT zone_lat, zone_lon, hour, count(*) AS n_readings, count(DISTINCT vehicle_id) AS n_vehicles
FROM v WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.zone_lat = v.zone_lat AND t.zone_lon = v.zone_lon
                                        AND t.hour = v.hour)
GROUP BY 1, 2, 3
"""
