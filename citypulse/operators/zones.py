"""Grid-zone marts: speed by zone, speed percentiles, hourly weather and incident hot spots.

A zone is a 0.1-degree cell of `functions.geo.zone_index`. Every mart is one hash aggregation,
with map-side partial aggregation, so a hot zone or a hot vehicle is combined inside each task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.geo import positioned_rows, with_zone
from citypulse.functions.text import is_real_incident, strip_whitespace
from citypulse.functions.time import utc_hour
from citypulse.reference_sql import hour_sql, label_sql, lat_sql, lon_sql, real_incident_sql, zone_sql


def positioned(df: DataFrame, cols: list[str], cell_deg: float = 0.1) -> DataFrame:
    """Rows of `df` that have a position, with `lat`, `lon`, `zone_lat`, `zone_lon` added.

    Rows that already carry parsed `lat` and `lon` (a cleaned table) are used as they are, so
    a mart built on such a table does not parse the location text again.
    """
    if {"lat", "lon"} <= set(df.columns):
        rows = df.select(*cols, "lat", "lon").where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        return with_zone(rows, cell_deg=cell_deg)
    return with_zone(positioned_rows(df.select(*cols, "location")), cell_deg=cell_deg)


def avg_speed_by_zone(vehicle: DataFrame, cell_deg: float = 0.1) -> DataFrame:
    """Average speed per zone: readings (repeats counted), distinct vehicles, mean speed."""
    return (positioned(vehicle, ["vehicle_id", "speed"], cell_deg)
            .groupBy("zone_lat", "zone_lon")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.countDistinct("vehicle_id").alias("n_vehicles"),
                 F.avg("speed").alias("avg_speed")))


def vehicle_speeds_by_zone(vehicle: DataFrame, cell_deg: float = 0.1) -> DataFrame:
    """Readings and speed sums per zone and vehicle. Those of several batches of readings can be
    put together: `avg_speed_from_vehicles` derives the speed-by-zone mart from all of them."""
    return (positioned(vehicle, ["vehicle_id", "speed"], cell_deg)
            .groupBy("zone_lat", "zone_lon", "vehicle_id")
            .agg(F.count(F.lit(1)).alias("n_readings"), F.sum("speed").alias("sum_speed"),
                 F.count("speed").alias("n_speeds")))


def avg_speed_from_vehicles(parts: DataFrame) -> DataFrame:
    """The same mart as `avg_speed_by_zone`, from the rows of `vehicle_speeds_by_zone`."""
    return parts.groupBy("zone_lat", "zone_lon").agg(
        F.sum("n_readings").alias("n_readings"), F.countDistinct("vehicle_id").alias("n_vehicles"),
        F.try_divide(F.sum("sum_speed"), F.sum("n_speeds")).alias("avg_speed"))


def speed_percentiles_by_zone(vehicle: DataFrame, cell_deg: float = 0.1,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of speed per zone (rank error <= n / accuracy),
    from a mergeable quantile sketch; the count is exact."""
    rows = positioned(vehicle, ["speed"], cell_deg).where(F.col("speed").isNotNull())
    q = F.percentile_approx("speed", [0.5, 0.9], accuracy)
    return (rows.groupBy("zone_lat", "zone_lon")
            .agg(F.count(F.lit(1)).alias("n_readings"), q.alias("__q"))
            .select("zone_lat", "zone_lon", "n_readings",
                    F.col("__q")[0].alias("p50_speed"), F.col("__q")[1].alias("p90_speed")))


def weather_hourly_by_zone(weather: DataFrame, cell_deg: float = 0.1) -> DataFrame:
    """Hourly weather per zone from the weather readings that carry a position."""
    cond = F.lower(strip_whitespace(F.col("weatherCondition")))
    rows = positioned(weather.where(F.col("timestamp").isNotNull()),
                      ["timestamp", "temperature", "precipitation", "airQualityIndex", "windSpeed",
                       "weatherCondition"], cell_deg)
    return (rows.withColumn("hour", utc_hour(F.col("timestamp")))
            .groupBy("zone_lat", "zone_lon", "hour")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.avg("temperature").alias("avg_temperature"),
                 F.avg("precipitation").alias("avg_precipitation"),
                 F.avg("airQualityIndex").alias("avg_aqi"),
                 F.max("windSpeed").alias("max_wind_speed"),
                 F.count_if(cond.isin("rain", "snow")).alias("n_wet")))


def incident_hotspots_topk(emergency: DataFrame, k: int = 5, cell_deg: float = 0.1) -> DataFrame:
    """Per incident type, the `k` zones with the most reports (ties by zone), ranked 1..k.

    The ranking window runs on per-(type, zone) counts, at most one row per zone and type.
    """
    rows = positioned(emergency.where(is_real_incident(F.col("type"))), ["type"], cell_deg)
    counts = rows.groupBy("type", "zone_lat", "zone_lon").agg(F.count(F.lit(1)).alias("n_incidents"))
    w = Window.partitionBy("type").orderBy(F.desc("n_incidents"), "zone_lat", "zone_lon")
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("type", "rank", "zone_lat", "zone_lon", "n_incidents"))


# Reference SQL (DuckDB) of the zone marts.
AVG_SPEED_BY_ZONE_SQL = f"""
SELECT {zone_sql("lat")} AS zone_lat, {zone_sql("lon")} AS zone_lon,
       count(*) AS n_readings, count(DISTINCT vehicle_id) AS n_vehicles, avg(speed) AS avg_speed
FROM (SELECT vehicle_id, speed, {lat_sql("location")} AS lat, {lon_sql("location")} AS lon FROM vehicle)
WHERE lat IS NOT NULL
GROUP BY 1, 2
"""

WEATHER_HOURLY_BY_ZONE_SQL = f"""
SELECT {zone_sql("lat")} AS zone_lat, {zone_sql("lon")} AS zone_lon, {hour_sql("timestamp")} AS hour,
       count(*) AS n_readings, avg(temperature) AS avg_temperature, avg(precipitation) AS avg_precipitation,
       avg(airQualityIndex) AS avg_aqi, max(windSpeed) AS max_wind_speed,
       count(*) FILTER (WHERE lower({label_sql("weatherCondition")}) IN ('rain', 'snow')) AS n_wet
FROM (SELECT *, {lat_sql("location")} AS lat, {lon_sql("location")} AS lon FROM weather)
WHERE lat IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2, 3
"""

INCIDENT_HOTSPOTS_TOPK_SQL = f"""
SELECT type, CAST(rank AS INTEGER) AS rank, zone_lat, zone_lon, n_incidents FROM (
  SELECT *, row_number() OVER (PARTITION BY type ORDER BY n_incidents DESC, zone_lat, zone_lon) AS rank
  FROM (SELECT type, {zone_sql("lat")} AS zone_lat, {zone_sql("lon")} AS zone_lon, count(*) AS n_incidents
        FROM (SELECT type, {lat_sql("location")} AS lat, {lon_sql("location")} AS lon FROM emergency
              WHERE {real_incident_sql("type")})
        WHERE lat IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 5
"""
