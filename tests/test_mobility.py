"""Trips between zones, travel times, forecasts and incident rates against plain versions."""

import datetime as dt
import math

import pytest
from citypulse.streaming import jobs

T0 = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)
VEHICLE = "id string, vehicle_id string, timestamp timestamp, location string, speed double"


def reading(n, vehicle, minute, lat, lon, speed=50.0):
    return str(n), vehicle, T0 + dt.timedelta(minutes=minute), f"[{lat}, {lon}]", speed


def test_an_incident_is_alerted_once_over_several_runs(spark, tmp_path):
    """Reports are made up for the test and arrive in three deliveries on one checkpoint."""
    schema = "id string, incidentId string, type string, status string, vehicle_id string, location string, timestamp timestamp"

    def deliver(*reports):
        rows = [(str(k), i, t, s, "v", "[1, 2]", T0 + dt.timedelta(minutes=m)) for k, (i, t, s, m) in enumerate(reports)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
        jobs.run_bounded(jobs.overdue_incident_alerts(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
        return sorted(r.incidentId for r in spark.read.parquet(f"{tmp_path}/out").collect())

    assert deliver(("late", "Fire", "Active", 0), ("solved", "Fire", "Active", 0), ("solved", "Fire", "Resolved", 5),
                   ("open", "Fire", "Active", 4), ("x", "None", "Active", 7)) == ["late"]  # the last row moves the watermark
    assert deliver(("late", "Fire", "Active", 8), ("late", "Fire", "Resolved", 8), ("open", "Fire", "Resolved", 8),
                   ("solved", "Fire", "Active", 9)) == ["late"]
    assert deliver(("x", "None", "Active", 60)) == ["late"]


def test_incidents_share_rows_of_state(spark, tmp_path):
    """Reports are made up for the test."""
    schema = "id string, incidentId string, type string, status string, vehicle_id string, location string, timestamp timestamp"
    rows = [(f"{k}{s}", f"i{k}", "Fire", s, "v", "[1, 2]", T0 + dt.timedelta(minutes=m)) for k in range(50)
            for s, m in (("Active", 0), ("Resolved", 3 + k % 5))]
    rows.append(("x", "x", "None", "Active", "v", "[1, 2]", T0 + dt.timedelta(minutes=30)))
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/in")
    jobs.run_bounded(jobs.overdue_incident_alerts(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"), f"{tmp_path}/out",
                                                  f"{tmp_path}/checkpoint", groups=4))
    assert sorted(r.incidentId for r in spark.read.parquet(f"{tmp_path}/out").collect()) == sorted(
        f"i{k}" for k in range(50) if 3 + k % 5 > 5)
    assert spark.read.format("statestore").load(f"{tmp_path}/checkpoint").count() <= 4
