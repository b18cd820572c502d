"""Batch marts and reports over a folder of feed tables (`<tables_dir>/<table>.parquet`).

Each function reads only the tables it needs (Spark prunes columns to the ones used) and
returns the result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators import dashboard, incidents, journeys, mobility, models, quality, response, ticks, traffic
from citypulse.operators import vehicles, zones
from citypulse.feeds import feed_for_topic
from citypulse.functions.geo import with_position, with_zone
from citypulse.operators.messages import decode_by_topic
from citypulse.reference_sql import lat_sql, lon_sql, zone_sql
from citypulse.session import utc_job
from citypulse.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


@utc_job
def avg_speed_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average vehicle speed per 0.1-degree zone, with readings and distinct vehicles (speed-by-zone dashboard)."""
    return zones.avg_speed_by_zone(_t(spark, tables_dir, "vehicle"))


@utc_job
def speed_percentiles_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile speed per zone, with an exact reading count."""
    return zones.speed_percentiles_by_zone(_t(spark, tables_dir, "vehicle"))


@utc_job
def weather_hourly_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly weather per zone from positioned weather readings: means, peak wind and wet readings."""
    return zones.weather_hourly_by_zone(_t(spark, tables_dir, "weather"))


@utc_job
def incident_hotspots_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incident type, the five zones with the most real incident reports, ranked."""
    return zones.incident_hotspots_topk(_t(spark, tables_dir, "emergency"))


@utc_job
def trip_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and UTC day: first and last reading time, point count and the ordered path (trip map)."""
    return vehicles.trip_paths(_t(spark, tables_dir, "vehicle"))


@utc_job
def trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and UTC day: time on the road, readings, mean speed and haversine distance driven."""
    return vehicles.trip_summary(_t(spark, tables_dir, "vehicle"))


@utc_job
def vehicle_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driving sessions per vehicle, split wherever readings are more than ten minutes apart."""
    return vehicles.vehicle_sessions(_t(spark, tables_dir, "vehicle"))


@utc_job
def fleet_utilisation_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and UTC day: driving sessions, minutes driven, readings and share of the day."""
    return vehicles.fleet_utilisation_daily(_t(spark, tables_dir, "vehicle"))


@utc_job
def zone_transition_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination counts between zones over consecutive positioned readings of each vehicle."""
    return vehicles.zone_transition_flows(_t(spark, tables_dir, "vehicle"))


@utc_job
def fleet_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per vehicle: most frequent make, model, year, fuel and GPS type, and activity span."""
    return vehicles.fleet_dimension(_t(spark, tables_dir, "vehicle"), _t(spark, tables_dir, "gps"))


@utc_job
def top_speed_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vehicles with the highest mean speed among those with at least 20 speed readings."""
    return vehicles.top_speed_vehicles(_t(spark, tables_dir, "vehicle"))


@utc_job
def speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their vehicle's own mean speed."""
    return vehicles.speed_outliers(_t(spark, tables_dir, "vehicle"))


@utc_job
def fleet_mix_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, vehicles and mean speed for every subset of make, fuel type and model year."""
    return vehicles.fleet_mix_cube(_t(spark, tables_dir, "vehicle"))


@utc_job
def approx_distinct_vehicles_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per UTC hour and an approximate (HyperLogLog) count of distinct vehicles."""
    return vehicles.approx_distinct_vehicles_hourly(_t(spark, tables_dir, "vehicle"))


@utc_job
def vehicle_latest_state_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reading, position and reading count per vehicle, computed in one batch aggregation."""
    return vehicles.vehicle_latest_state(_t(spark, tables_dir, "vehicle"))


@utc_job
def incident_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incident reports that describe a real incident (type not NULL and not 'None')."""
    return incidents.incident_filter(_t(spark, tables_dir, "emergency"))


@utc_job
def incident_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per UTC hour and type, gap-filled, with change from the previous hour and running total."""
    return incidents.incident_trend(_t(spark, tables_dir, "emergency"))


@utc_job
def incident_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incident board: latest status, type and vehicle of each incident, with report times."""
    return incidents.incident_current_status(_t(spark, tables_dir, "emergency"))


@utc_job
def incident_resolution_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from each incident's first Active report to its first Resolved report after it."""
    return incidents.incident_resolution_time(_t(spark, tables_dir, "emergency"))


@utc_job
def incident_response_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolution times per zone and incident type: count, mean, approximate median, longest."""
    return incidents.incident_response_by_zone(_t(spark, tables_dir, "emergency"))


@utc_job
def feed_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five records of each vehicle tick side by side, one row per tick of the vehicle feed."""
    t = {n: _t(spark, tables_dir, n) for n in ["vehicle", "gps", "traffic", "weather", "emergency"]}
    return ticks.feed_join(t["vehicle"], gps=t["gps"], traffic=t["traffic"], weather=t["weather"],
                           emergency=t["emergency"])


@utc_job
def weather_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driving conditions per kind of weather: speed, weather means and incident count over vehicle ticks."""
    return ticks.weather_traffic_summary(_t(spark, tables_dir, "vehicle"), _t(spark, tables_dir, "weather"),
                                         _t(spark, tables_dir, "emergency"))


@utc_job
def tick_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: ticks, ticks with all five feed records, and ticks missing each feed."""
    return ticks.tick_completeness(*[_t(spark, tables_dir, n)
                                     for n in ["vehicle", "gps", "traffic", "weather", "emergency"]])


@utc_job
def gps_speed_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle-feed speed against GPS speed at the same tick, per GPS vehicle type."""
    return ticks.gps_speed_consistency(_t(spark, tables_dir, "vehicle"), _t(spark, tables_dir, "gps"))


@utc_job
def weather_asof_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle reading with the same vehicle's latest weather reading of the preceding ten minutes."""
    return ticks.weather_asof_join(_t(spark, tables_dir, "vehicle"), _t(spark, tables_dir, "weather"))


@utc_job
def traffic_density_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera sightings and distinct vehicles per UTC hour and camera (traffic density dashboard)."""
    return traffic.traffic_density_hourly(_t(spark, tables_dir, "traffic"))


@utc_job
def traffic_density_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera sightings and distinct vehicles in one-hour windows sliding every fifteen minutes."""
    return traffic.traffic_density_sliding(_t(spark, tables_dir, "traffic"))


@utc_job
def traffic_density_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily camera sightings per camera, per day and overall, in one grouping-sets result."""
    return traffic.traffic_density_rollup(_t(spark, tables_dir, "traffic"))


@utc_job
def camera_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-hours that vehicles drove through with no camera sighting, with readings and vehicles."""
    return traffic.camera_coverage_gaps(_t(spark, tables_dir, "vehicle"), _t(spark, tables_dir, "traffic"))


@utc_job
def camera_snapshot_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera: sightings, missing, malformed and oversized snapshot images."""
    return traffic.camera_snapshot_audit(_t(spark, tables_dir, "traffic"))


@utc_job
def city_hourly_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One gold row per UTC hour: readings, vehicles, speed, sightings, incidents, prevailing weather."""
    return dashboard.city_hourly_dashboard(_t(spark, tables_dir, "vehicle"), _t(spark, tables_dir, "traffic"),
                                           _t(spark, tables_dir, "weather"), _t(spark, tables_dir, "emergency"))


@utc_job
def delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and partition: messages, tombstones, NULL keys, offset and arrival ranges."""
    return quality.delivery_summary(_t(spark, tables_dir, "feed_messages"))


@utc_job
def message_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: messages, tombstones, undecodable payloads, missing id or event time, redeliveries."""
    return quality.message_quality_report(_t(spark, tables_dir, "feed_messages"))


@utc_job
def payload_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload fields a topic's fixed schema does not know, with how often and when they arrived."""
    return quality.payload_field_drift(_t(spark, tables_dir, "feed_messages"))


@utc_job
def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: arrival lag against the 2-minute watermark (late, early, max and mean lag)."""
    return quality.late_arrival_report(_t(spark, tables_dir, "feed_messages"))


@utc_job
def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: approximate median, 95th and 99th percentile arrival lag, to size watermarks."""
    return quality.arrival_lag_quantiles(_t(spark, tables_dir, "feed_messages"))


@utc_job
def raw_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw feed table: rows, distinct ids, redelivered rows, most copies and all-NULL rows."""
    return quality.raw_duplicate_audit({n: _t(spark, tables_dir, n)
                                        for n in ["vehicle", "gps", "traffic", "weather", "emergency"]})


@utc_job
def event_time_from_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each journey step's event time: departure plus the running sum of intervals."""
    return journeys.event_time_from_intervals(_t(spark, tables_dir, "journey_steps"))


@utc_job
def position_from_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each journey step's position: the origin plus the running sums of displacements."""
    return journeys.position_from_steps(_t(spark, tables_dir, "journey_steps"))


@utc_job
def trip_until_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journey steps strictly before each vehicle's first arrival at the destination."""
    kept = journeys.trip_until_arrival(journeys.rebuild_steps(_t(spark, tables_dir, "journey_steps")))
    return kept.select("vehicle_id", "step", "event_time", "lat", "lon")


@utc_job
def speed_weather_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients of speed on temperature, precipitation and wind speed."""
    return models.speed_weather_regression(_t(spark, tables_dir, "vehicle"), _t(spark, tables_dir, "weather"))


@utc_job
def zone_flow_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of zones over the vehicle transition graph between zones."""
    flows = vehicles.zone_transition_flows(_t(spark, tables_dir, "vehicle"))
    return models.zone_flow_pagerank(flows)


@utc_job
def incident_kmeans_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means hot spots of real incident positions for the incident map."""
    return models.incident_kmeans_hotspots(_t(spark, tables_dir, "emergency"))


@utc_job
def incident_risk_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic model of incident risk from speed and weather, with held-out metrics."""
    return models.incident_risk_classifier(_t(spark, tables_dir, "vehicle"), _t(spark, tables_dir, "weather"),
                                           _t(spark, tables_dir, "emergency"))


@utc_job
def vehicle_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle row with `lat` and `lon` parsed from `location` (NULL without a position)."""
    return with_position(_t(spark, tables_dir, "vehicle"))


@utc_job
def vehicle_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle row with its position and 0.1-degree grid zone (NULL without a position)."""
    return with_zone(with_position(_t(spark, tables_dir, "vehicle")))


@utc_job
def decode_topic(spark: SparkSession, tables_dir: str, topic: str = "vehicle_data") -> DataFrame:
    """Batch decode of one topic's messages with its feed schema: one row per message."""
    feed_for_topic(topic)
    messages = _t(spark, tables_dir, "feed_messages").where(F.col("topic") == topic)
    return decode_by_topic(messages, topic)


@utc_job
def incident_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents that several vehicles reported, merged into one event each."""
    return response.incident_events(_t(spark, tables_dir, "emergency"))


@utc_job
def incident_speed_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean traffic speed in each incident's zone in the half hours before and after it began."""
    return response.incident_speed_impact(_t(spark, tables_dir, "emergency"), _t(spark, tables_dir, "vehicle"))


@utc_job
def nearest_emergency_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The emergency vehicle closest to each newly reported incident at that moment."""
    return response.nearest_emergency_vehicle(*[_t(spark, tables_dir, n) for n in ["emergency", "vehicle", "gps"]])


@utc_job
def weather_speed_effect_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How temperature, precipitation and wind explain vehicle speed in each zone."""
    return models.weather_speed_effect_by_zone(_t(spark, tables_dir, "vehicle"), _t(spark, tables_dir, "weather"))


@utc_job
def arrival_time_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes until arrival at every journey step, as they were and as other journeys predict them."""
    return journeys.arrival_time_prediction(journeys.rebuild_steps(_t(spark, tables_dir, "journey_steps")))


@utc_job
def congestion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and where traffic moved at less than half its free-flow speed."""
    return mobility.congestion_episodes(_t(spark, tables_dir, "vehicle"))


@utc_job
def zone_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fastest way between any two zones, put together from past trips."""
    return mobility.zone_travel_times(_t(spark, tables_dir, "vehicle"))


@utc_job
def open_data_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between zones for publication: no figure rests on fewer than five vehicles."""
    return mobility.open_data_trips(_t(spark, tables_dir, "vehicle"))


@utc_job
def incident_rate_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per 1000 kilometres driven in each zone."""
    return mobility.incident_rate_by_zone(_t(spark, tables_dir, "vehicle"), _t(spark, tables_dir, "emergency"))


@utc_job
def traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles per zone and quarter-hour, and how many were expected 15 to 30 minutes ahead."""
    return mobility.traffic_forecast(_t(spark, tables_dir, "vehicle"))


# Reference SQL (DuckDB) of the position queries.
VEHICLE_POSITIONS_SQL = f"SELECT *, {lat_sql('location')} AS lat, {lon_sql('location')} AS lon FROM vehicle"

VEHICLE_ZONES_SQL = f"""
SELECT *, {zone_sql("lat")} AS zone_lat, {zone_sql("lon")} AS zone_lon FROM ({VEHICLE_POSITIONS_SQL})
"""
