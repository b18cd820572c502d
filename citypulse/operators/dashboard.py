"""The city-wide hourly gold row: traffic volume, speed, incidents and prevailing weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.functions.text import condition_label, is_real_incident
from citypulse.functions.time import utc_hour
from citypulse.reference_sql import hour_sql, label_sql, real_incident_sql


def _hourly(df: DataFrame) -> DataFrame:
    return df.where(F.col("timestamp").isNotNull()).withColumn("hour", utc_hour(F.col("timestamp")))


def city_hourly_dashboard(vehicle: DataFrame, traffic: DataFrame, weather: DataFrame,
                          emergency: DataFrame) -> DataFrame:
    """One row per UTC hour in which any feed has a row.

    Each feed is aggregated to hours on its own (partial aggregation per task), then the four
    hourly tables, one row per hour each, are outer-joined on the hour.
    """
    v = _hourly(vehicle).groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_readings"), F.countDistinct("vehicle_id").alias("n_vehicles"),
        F.avg("speed").alias("avg_speed"))
    t = _hourly(traffic).groupBy("hour").agg(F.count(F.lit(1)).alias("n_sightings"))
    e = _hourly(emergency).groupBy("hour").agg(F.count_if(is_real_incident(F.col("type"))).alias("n_incidents"))
    # Most frequent label, ties alphabetically first: count per (hour, label), then per hour the
    # minimum of (-count, label).
    # Hours with only blank conditions still count as hours with a weather row.
    labels = (_hourly(weather).withColumn("label", condition_label(F.col("weatherCondition")))
              .groupBy("hour", "label").agg(F.count(F.lit(1)).alias("c")))
    best = F.min(F.when(F.col("label").isNotNull(), F.struct((-F.col("c")).alias("nc"), F.col("label"))))
    w = (labels.groupBy("hour").agg(best.alias("best"))
         .select("hour", F.col("best.label").alias("prevailing_condition")))
    out = v.join(t, "hour", "full").join(e, "hour", "full").join(w, "hour", "full")
    return out.select(
        "hour",
        F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
        F.coalesce("n_vehicles", F.lit(0)).cast("bigint").alias("n_vehicles"),
        "avg_speed",
        F.coalesce("n_sightings", F.lit(0)).cast("bigint").alias("n_sightings"),
        F.coalesce("n_incidents", F.lit(0)).cast("bigint").alias("n_incidents"),
        "prevailing_condition")


# Reference SQL (DuckDB) of the hourly gold row.
CITY_HOURLY_DASHBOARD_SQL = f"""
WITH v AS (SELECT {hour_sql("timestamp")} AS hour, count(*) AS n_readings,
                  count(DISTINCT vehicle_id) AS n_vehicles, avg(speed) AS avg_speed
           FROM vehicle WHERE timestamp IS NOT NULL GROUP BY 1),
     t AS (SELECT {hour_sql("timestamp")} AS hour, count(*) AS n_sightings
           FROM traffic WHERE timestamp IS NOT NULL GROUP BY 1),
     e AS (SELECT {hour_sql("timestamp")} AS hour, count(*) FILTER (WHERE {real_incident_sql("type")}) AS n_incidents
           FROM emergency WHERE timestamp IS NOT NULL GROUP BY 1),
     wl AS (SELECT {hour_sql("timestamp")} AS hour, {label_sql("weatherCondition")} AS label, count(*) AS c
            FROM weather WHERE timestamp IS NOT NULL GROUP BY 1, 2),
     w AS (SELECT hour, max(CASE WHEN rn = 1 THEN label END) AS prevailing_condition FROM (
             SELECT *, row_number() OVER (PARTITION BY hour ORDER BY (label IS NULL), c DESC, label) AS rn FROM wl)
           GROUP BY hour),
     hs AS (SELECT hour FROM v UNION SELECT hour FROM t UNION SELECT hour FROM e UNION SELECT hour FROM w)
SELECT hs.hour, coalesce(v.n_readings, 0) AS n_readings, coalesce(v.n_vehicles, 0) AS n_vehicles, v.avg_speed,
       coalesce(t.n_sightings, 0) AS n_sightings, coalesce(e.n_incidents, 0) AS n_incidents, w.prevailing_condition
FROM hs LEFT JOIN v USING (hour) LEFT JOIN t USING (hour) LEFT JOIN e USING (hour) LEFT JOIN w USING (hour)
"""
