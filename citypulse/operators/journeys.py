"""Journeys recorded as delta-encoded steps: rebuild times and positions, cut at arrival, and fan
each step out into the five feed records a vehicle publishes for it.

Positions accumulate in integer microdegrees, so running sums are exact. Running sums use
`operators.sequences.running_aggregate` with blocks of steps as chunks, so one very long
journey is still summed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.feeds import FEEDS, FEED_ORDER
from citypulse.functions.geo import haversine_km
from citypulse.functions.time import seconds_between
from citypulse.operators.sequences import running_aggregate
from citypulse.operators.skew import attach_per_key
from citypulse.sinks.files import stored

# Route of the corridor: origin and destination in microdegrees (latitude, longitude).
ORIGIN_E6 = (51_507_400, -127_800)
DESTINATION_E6 = (52_486_200, -1_890_400)

STEP_BLOCK = 4096


def _step_chunk() -> Column:
    return F.floor(F.col("step") / F.lit(STEP_BLOCK))


def rebuild_steps(steps: DataFrame, origin_e6: tuple[int, int] = ORIGIN_E6) -> DataFrame:
    """Adds `event_time`, `lat_e6`, `lon_e6`, `lat`, `lon` to every step.

    event_time = departure + running sum of interval_s; position = origin + running sums of the
    displacements. The first step is already one interval and one displacement in.
    """
    order = [F.col("step")]
    out = running_aggregate(steps, ["vehicle_id"], order,
                            {"__secs": F.col("interval_s").cast("bigint"),
                             "__dlat": F.col("dlat_e6").cast("bigint"),
                             "__dlon": F.col("dlon_e6").cast("bigint")}, _step_chunk())
    return (out.withColumn("event_time", F.timestamp_micros(F.unix_micros("departure") + F.col("__secs") * 1_000_000))
            .withColumn("lat_e6", F.lit(origin_e6[0]).cast("bigint") + F.col("__dlat"))
            .withColumn("lon_e6", F.lit(origin_e6[1]).cast("bigint") + F.col("__dlon"))
            .withColumn("lat", F.col("lat_e6") / F.lit(1e6))
            .withColumn("lon", F.col("lon_e6") / F.lit(1e6))
            .drop("__secs", "__dlat", "__dlon"))


def event_time_from_intervals(steps: DataFrame) -> DataFrame:
    return rebuild_steps(steps).select("vehicle_id", "step", "event_time")


def position_from_steps(steps: DataFrame) -> DataFrame:
    return rebuild_steps(steps).select("vehicle_id", "step", "lat_e6", "lon_e6", "lat", "lon")


def arrived(lat_e6: Column, lon_e6: Column, origin_e6: tuple[int, int] = ORIGIN_E6,
            destination_e6: tuple[int, int] = DESTINATION_E6) -> Column:
    """At or past the destination on both axes, in the direction of travel from the origin."""
    lat_ok = lat_e6 >= destination_e6[0] if destination_e6[0] >= origin_e6[0] else lat_e6 <= destination_e6[0]
    lon_ok = lon_e6 >= destination_e6[1] if destination_e6[1] >= origin_e6[1] else lon_e6 <= destination_e6[1]
    return lat_ok & lon_ok


def trip_until_arrival(rebuilt: DataFrame) -> DataFrame:
    """Keeps each vehicle's steps strictly before its first arrived step.

    The first arrival is a per-vehicle minimum (one combinable aggregation), attached back to
    the steps with a salted join; steps are then kept by comparing with it, so later steps that
    fall short again stay dropped. The rebuilt steps are stored, so that both sides of that join
    share one rebuild.
    """
    rebuilt = stored(rebuilt, "rebuilt-steps")
    first = (rebuilt.where(arrived(F.col("lat_e6"), F.col("lon_e6")))
             .groupBy("vehicle_id").agg(F.min("step").alias("__arrival_step")))
    return (attach_per_key(rebuilt, first, ["vehicle_id"], "left", spread_by=["vehicle_id", "step"])
            .where(F.col("__arrival_step").isNull() | (F.col("step") < F.col("__arrival_step")))
            .drop("__arrival_step"))


def arrival_time_prediction(rebuilt: DataFrame) -> DataFrame:
    """Every step before arrival with the minutes that remained and those predicted.

    The prediction is a straight line over the distance left to the destination, fitted for each
    vehicle to all others: a vehicle's own sums are taken out of the totals, so one pass gives as
    many models as there are vehicles. It uses the step's own position only. It is NULL if no other
    vehicle arrives.
    """
    first = (rebuilt.where(arrived(F.col("lat_e6"), F.col("lon_e6"))).groupBy("vehicle_id")
             .agg(F.min(F.struct("step", "event_time")).alias("arrival")))
    to_go = haversine_km(F.col("lat"), F.col("lon"), *[F.lit(x / 1e6) for x in DESTINATION_E6])
    steps = (attach_per_key(rebuilt.select("vehicle_id", "step", "event_time", to_go.alias("x")), first, ["vehicle_id"],
                            "left", spread_by=["vehicle_id", "step"])
             .where(F.col("arrival").isNull() | (F.col("step") < F.col("arrival.step")))
             .withColumn("y", seconds_between(F.col("arrival.event_time"), F.col("event_time")) / 60).drop("arrival"))
    steps = stored(steps, "steps-to-arrival")
    sums = {"n": F.lit(1), "sx": F.col("x"), "sy": F.col("y"), "sxx": F.col("x") * F.col("x"), "sxy": F.col("x") * F.col("y")}
    own = steps.groupBy("vehicle_id").agg(*[F.coalesce(F.sum(F.when(F.col("y").isNotNull(), v)), F.lit(0)).alias(k)
                                            for k, v in sums.items()])
    total = own.select(F.struct(*[F.sum(k).alias(k) for k in sums])).scalar()
    n, sx, sy, sxx, sxy = (total[k] - F.col(k) for k in sums)
    spread = n * sxx - sx * sx
    slope = F.when(spread > 1e-9 * n * sxx, (n * sxy - sx * sy) / spread).otherwise(0.0)
    lines = own.select("vehicle_id", n.alias("others"), slope.alias("slope"), sx.alias("others_x"), sy.alias("others_y"))
    line = (F.col("others_y") - F.col("slope") * F.col("others_x")) / F.col("others") + F.col("slope") * F.col("x")
    return attach_per_key(steps, lines, ["vehicle_id"], spread_by=["vehicle_id", "step"]).select(
        "vehicle_id", "step", "event_time", F.col("y").alias("actual_minutes"),
        F.when(F.col("others") > 0, F.greatest(line, F.lit(0.0))).alias("predicted_minutes"))


def location_text(lat: Column, lon: Column) -> Column:
    """'[lat,lon]' with each number in its shortest round-trip decimal form (at least one
    fraction digit), the form a decoded `location` has."""
    return F.concat(F.lit("["), lat.cast("string"), F.lit(","), lon.cast("string"), F.lit("]"))


def record_id(topic: Column, vehicle_id: Column, departure: Column, step: Column) -> Column:
    """A UUID-shaped id derived from the record's identity, so reruns and retried tasks give the
    same id while no two records share one."""
    h = F.sha2(F.concat_ws("|", topic, vehicle_id, departure.cast("string"), step.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def feed_records(rebuilt: DataFrame, table: str) -> DataFrame:
    """The records of feed `table` for each rebuilt step, with that feed's schema plus `step`."""
    feed = FEEDS[table]
    loc = location_text(F.col("lat"), F.col("lon"))
    values: dict[str, Column] = {
        "id": record_id(F.lit(feed.topic), F.col("vehicle_id"), F.col("departure"), F.col("step")),
        "vehicle_id": F.col("vehicle_id"),
        "timestamp": F.col("event_time"),
        "location": loc,
    }
    if table == "vehicle":
        values |= {"speed": F.col("speed"), "direction": F.lit(None), "make": F.lit(None),
                   "model": F.lit(None), "year": F.lit(None), "fuelType": F.lit(None)}
    elif table == "gps":
        values |= {"speed": F.col("gps_speed"), "direction": F.lit(None), "vehicleType": F.lit(None)}
    elif table == "traffic":
        values |= {"camera_id": F.col("camera_id"), "snapshot": F.lit(None)}
    elif table == "weather":
        values |= {c: F.col(c) for c in ["temperature", "weatherCondition", "precipitation", "windSpeed",
                                         "humidity", "airQualityIndex"]}
    elif table == "emergency":
        values |= {"incidentId": F.lit(None), "type": F.col("incidentType"),
                   "status": F.col("incidentStatus"), "description": F.lit(None)}
    cols = [values[f.name].cast(f.dataType).alias(f.name) for f in feed.schema.fields]
    return rebuilt.select(*cols, F.col("step"))


def feed_fan_out(rebuilt: DataFrame) -> DataFrame:
    """All five feeds' records of each step in one long table:
    `topic, vehicle_id, step, timestamp, location, speed` (location NULL for gps, speed NULL for
    feeds other than vehicle and gps)."""
    parts = []
    for table in FEED_ORDER:
        recs = feed_records(rebuilt, table)
        parts.append(recs.select(
            F.lit(FEEDS[table].topic).alias("topic"), "vehicle_id", "step", "timestamp",
            (F.col("location") if "location" in recs.columns else F.lit(None).cast("string")).alias("location"),
            (F.col("speed") if "speed" in recs.columns else F.lit(None).cast("double")).alias("speed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) of the journey rebuild.
REBUILT_STEPS_SQL = """
SELECT vehicle_id, step,
       departure + to_seconds(CAST(sum(interval_s) OVER w AS BIGINT)) AS event_time,
       51507400 + CAST(sum(dlat_e6) OVER w AS BIGINT) AS lat_e6,
       -127800 + CAST(sum(dlon_e6) OVER w AS BIGINT) AS lon_e6
FROM journey_steps
WINDOW w AS (PARTITION BY vehicle_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

EVENT_TIME_FROM_INTERVALS_SQL = f"SELECT vehicle_id, step, event_time FROM ({REBUILT_STEPS_SQL})"

POSITION_FROM_STEPS_SQL = f"""
SELECT vehicle_id, step, lat_e6, lon_e6, lat_e6 / 1000000.0 AS lat, lon_e6 / 1000000.0 AS lon
FROM ({REBUILT_STEPS_SQL})
"""

TRIP_UNTIL_ARRIVAL_SQL = f"""
WITH r AS ({REBUILT_STEPS_SQL}),
a AS (SELECT vehicle_id, min(step) AS arrival FROM r WHERE lat_e6 >= 52486200 AND lon_e6 <= -1890400 GROUP BY 1)
SELECT r.vehicle_id, r.step, r.event_time, r.lat_e6 / 1000000.0 AS lat, r.lon_e6 / 1000000.0 AS lon
FROM r LEFT JOIN a USING (vehicle_id)
WHERE a.arrival IS NULL OR r.step < a.arrival
"""
