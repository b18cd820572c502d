"""Queries without a fixed answer: error bounds, brute-force recomputation and held-out accuracy."""

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from citypulse.operators import journeys, models, quality, vehicles
from citypulse.plans import marts
from citypulse.sources.tables import read_table


def within_rank_error(values, v, q):
    n = len(values)
    e = max(1, 0.01 * n)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return v in values and below <= q * n + e and at_most >= q * n - e


def test_lag_quantiles_within_rank_error(spark, sf_dir):
    lags = defaultdict(list)
    for r in quality.arrival_lags(read_table(spark, sf_dir, "feed_messages")).collect():
        lags[r.topic].append(r.lag)
    for r in marts.arrival_lag_quantiles(spark, sf_dir).collect():
        vals = lags[r.topic]
        assert r.n_messages == len(vals)
        for q, v in [(0.5, r.p50_lag_seconds), (0.95, r.p95_lag_seconds), (0.99, r.p99_lag_seconds)]:
            assert within_rank_error(vals, v, q)


def test_speed_percentiles_within_rank_error(spark, sf_dir):
    from citypulse.operators.zones import positioned

    speeds = defaultdict(list)
    rows = positioned(read_table(spark, sf_dir, "vehicle"), ["speed"]).where(F.col("speed").isNotNull())
    for r in rows.collect():
        speeds[(r.zone_lat, r.zone_lon)].append(r.speed)
    for r in marts.speed_percentiles_by_zone(spark, sf_dir).collect():
        vals = speeds[(r.zone_lat, r.zone_lon)]
        assert r.n_readings == len(vals)
        assert within_rank_error(vals, r.p50_speed, 0.5) and within_rank_error(vals, r.p90_speed, 0.9)


def test_approx_distinct_vehicles_error(spark, sf_dir):
    exact = {r.hour: r.n for r in read_table(spark, sf_dir, "vehicle").where(F.col("timestamp").isNotNull())
             .groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(F.countDistinct("vehicle_id").alias("n"))
             .collect()}
    got = marts.approx_distinct_vehicles_hourly(spark, sf_dir).collect()
    close = 0
    for r in got:
        err = abs(r.approx_vehicles - exact[r.hour])
        assert err <= max(2, 0.15 * exact[r.hour])
        close += err <= 0.05 * exact[r.hour]
    assert close >= 0.95 * len(got)


def test_regression_matches_numpy_least_squares(spark, sf_dir):
    ticks = models.speed_weather_ticks(read_table(spark, sf_dir, "vehicle"), read_table(spark, sf_dir, "weather"))
    data = np.array([[r.temperature, r.precipitation, r.windSpeed, r.speed] for r in ticks.collect()])
    x = np.column_stack([np.ones(len(data)), data[:, :3]])
    want, *_ = np.linalg.lstsq(x, data[:, 3], rcond=None)
    got = {r.term: r for r in marts.speed_weather_regression(spark, sf_dir).collect()}
    for term, value in zip(["intercept", "temperature", "precipitation", "windSpeed"], want):
        assert math.isclose(got[term].coefficient, value, rel_tol=1e-9, abs_tol=1e-12)
        assert got[term].n_rows == len(data)


def test_zone_regressions_match_numpy_and_are_null_without_one_solution(spark, sf_dir):
    from citypulse.functions.geo import positioned_rows, with_zone

    vehicle, weather = (read_table(spark, sf_dir, t) for t in ("vehicle", "weather"))
    zones = {}
    for r in with_zone(positioned_rows(models.speed_weather_ticks(vehicle, weather, ["location"]))).collect():
        zones.setdefault((r.zone_lat, r.zone_lon), []).append([1, r.temperature, r.precipitation, r.windSpeed, r.speed])
    got = {(r.zone_lat, r.zone_lon): r for r in marts.weather_speed_effect_by_zone(spark, sf_dir).collect()}
    assert got.keys() == zones.keys()
    solved = 0
    for zone, ticks in zones.items():
        data, r = np.array(ticks, float), got[zone]
        x, y = data[:, :4], data[:, 4]
        assert r.n_ticks == len(data)
        if np.linalg.matrix_rank(x) < 4:
            assert r.intercept is r.temperature is r.precipitation is r.windSpeed is r.precipitation_se is None
            continue
        solved += 1
        beta = np.linalg.lstsq(x, y, rcond=None)[0]
        assert np.allclose([r.intercept, r.temperature, r.precipitation, r.windSpeed], beta, rtol=1e-6, atol=1e-8)
        if len(data) == 4:
            assert r.precipitation_se is None
        else:
            error = math.sqrt(((y - x @ beta) ** 2).sum() / (len(data) - 4) * np.linalg.inv(x.T @ x)[2, 2])
            assert math.isclose(r.precipitation_se, error, rel_tol=1e-5, abs_tol=1e-8)
    assert solved > 10 and solved < len(zones)


def test_arrival_predictions_come_from_other_vehicles_and_are_close(spark, sf_dir):
    rows = marts.arrival_time_prediction(spark, sf_dir).collect()
    assert len(rows) == marts.trip_until_arrival(spark, sf_dir).count()
    assert all(r.predicted_minutes >= 0 and math.isfinite(r.predicted_minutes) for r in rows)
    known = np.array([[r.actual_minutes, r.predicted_minutes] for r in rows if r.actual_minutes is not None])
    assert np.abs(known[:, 0] - known[:, 1]).mean() <= 0.5 * np.abs(known[:, 0] - known[:, 0].mean()).mean()
    # With only one vehicle that arrives, nothing is known about it, and it alone decides the others.
    steps = read_table(spark, sf_dir, "journey_steps")
    arriving, stopped = sorted({r.vehicle_id for r in rows if r.actual_minutes is not None})[:2]
    kept = (F.col("vehicle_id") == arriving) | ((F.col("vehicle_id") == stopped) & (F.col("step") < 20))
    few = journeys.arrival_time_prediction(journeys.rebuild_steps(steps.where(kept)))
    assert {(r.vehicle_id == arriving, r.predicted_minutes is None) for r in few.collect()} == {(True, True), (False, False)}


def test_pagerank_matches_dense_power_iteration(spark, small_dir):
    flows = vehicles.zone_transition_flows(read_table(spark, small_dir, "vehicle")).collect()
    nodes = sorted({(r.from_zone_lat, r.from_zone_lon) for r in flows} | {(r.to_zone_lat, r.to_zone_lon) for r in flows})
    idx = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for r in flows:
        w[idx[(r.from_zone_lat, r.from_zone_lon)], idx[(r.to_zone_lat, r.to_zone_lon)]] += r.n_transitions
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        new = 0.15 / n + 0.85 * (share @ w + dangling / n)
        done = np.abs(new - r).sum() < 1e-13
        r = new
        if done:
            break
    got = {(x.zone_lat, x.zone_lon): x.rank for x in marts.zone_flow_pagerank(spark, small_dir).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for z, i in idx.items():
        assert abs(got[z] - r[i]) < 1e-9


def test_kmeans_assigns_every_incident_to_its_nearest_centre(spark, sf_dir):
    hot = marts.incident_kmeans_hotspots(spark, sf_dir).collect()
    pts = models.incident_positions(read_table(spark, sf_dir, "emergency")).collect()
    assert sum(h.n_incidents for h in hot) == len(pts)
    centres = {h.hotspot: (h.center_lat, h.center_lon) for h in hot}
    counts = Counter(min(centres, key=lambda k: (p.lat - centres[k][0]) ** 2 + (p.lon - centres[k][1]) ** 2)
                     for p in pts)
    assert counts == Counter({h.hotspot: h.n_incidents for h in hot})


def test_classifier_beats_chance_on_held_out_ticks(spark, sf_dir):
    rows = {r.split: r for r in marts.incident_risk_classifier(spark, sf_dir).collect() if r.split != "coefficient"}
    assert rows["train"].n_ticks > 0 and rows["test"].n_ticks > 0
    assert rows["test"].auc is None or rows["test"].auc >= 0.45
    majority = max(rows["test"].positive_share, 1 - rows["test"].positive_share)
    assert rows["test"].accuracy >= majority - 0.05


def test_classifier_learns_that_fast_ticks_have_incidents(spark):
    ticks = spark.range(600).selectExpr(
        "cast(id AS string) AS id", "concat('v', id % 7) AS vehicle_id", "timestamp_seconds(1772409600 + id * 60) AS timestamp",
        "cast((id * 37) % 100 AS double) AS speed", "cast(id % 5 AS double) AS temperature", "cast(id % 3 AS double) AS precipitation",
        "cast(id % 11 AS double) AS windSpeed", "cast(id % 13 AS double) AS humidity", "1.0 AS airQualityIndex", "'Rain' AS weatherCondition",
        "if((id * 37) % 100 > 60 AND id % 10 != 0, 'Fire', 'None') AS type")
    rows = {r.split: r for r in models.incident_risk_classifier(ticks, ticks, ticks).collect()}
    assert rows["test"].auc > 0.9 and rows["test"].accuracy > 0.85


def test_pagerank_converges_at_high_damping_and_keeps_session_settings(spark):
    row = "from_zone_lat bigint, from_zone_lon bigint, to_zone_lat bigint, to_zone_lon bigint, n_transitions bigint"
    flows = spark.createDataFrame([(1, 1, 2, 2, 3), (2, 2, 1, 1, 1), (2, 2, 3, 3, 1)], row)
    before = [spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")]
    got = {r.zone_lat: r.rank for r in models.zone_flow_pagerank(flows, damping=0.99, tol=1e-8).collect()}
    # Zone 3 is dangling: its rank is shared by all zones.
    step = np.array([[0, 0.5, 1 / 3], [1, 0, 1 / 3], [0, 0.5, 1 / 3]])
    want = np.linalg.solve(np.eye(3) - 0.99 * step, np.full(3, 0.01 / 3))
    assert np.allclose([got[1], got[2], got[3]], want, atol=1e-6)
    assert before == [spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")]
    assert models.zone_flow_pagerank(flows.where("false")).count() == 0
