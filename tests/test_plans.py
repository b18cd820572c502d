"""Physical plans: built-in expressions only, no shuffle in ingest, pruned scans."""

import pytest

from citypulse.feeds import FEEDS
from citypulse.plans import marts, streams
from citypulse.sources.tables import table_path
from citypulse.sources.topics import TopicSource
from citypulse.streaming.ingest import decode_topic_stream

BATCH = ["avg_speed_by_zone", "trip_paths", "incident_trend", "feed_join", "weather_traffic_summary",
         "traffic_density_hourly", "city_hourly_dashboard", "trip_summary", "vehicle_sessions",
         "zone_transition_flows", "weather_asof_join", "tick_completeness", "message_quality_report",
         "payload_field_drift", "trip_until_arrival", "fleet_dimension", "speed_outliers",
         "camera_coverage_gaps", "fleet_utilisation_daily", "incident_resolution_time",
         "incident_response_by_zone"]


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_in_plans(spark, sf_dir, name):
    plan = executed(getattr(marts, name)(spark, sf_dir))
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]:
        assert node not in plan


def test_ingest_decode_has_no_shuffle(spark, sf_dir):
    source = TopicSource(path=table_path(sf_dir, "feed_messages"))
    stream = decode_topic_stream(spark, source, FEEDS["vehicle"])
    assert stream.isStreaming
    plan = stream._jdf.queryExecution().logical().toString()
    assert "Aggregate" not in plan and "Join" not in plan and "Repartition" not in plan


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = executed(marts.avg_speed_by_zone(spark, sf_dir))
    assert "ReadSchema: struct<vehicle_id:string,location:string,speed:double>" in plan


def test_position_text_is_parsed_once_per_row(spark, sf_dir):
    plan = executed(marts.avg_speed_by_zone(spark, sf_dir))
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize("job, table", [(marts.incident_trend, "emergency"), (marts.trip_until_arrival, "journey_steps"),
                                        (streams.feed_fan_out, "journey_steps")])
def test_results_share_one_stored_computation(spark, small_dir, job, table):
    files = job(spark, small_dir).inputFiles()
    assert files and not any(f"{table}.parquet" in file for file in files)
