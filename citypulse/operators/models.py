"""Models over the feeds: weather-speed regression, zone-flow PageRank, incident hot-spot
clustering and an incident-risk classifier.

Fitting is distributed: the regression reduces to one aggregation of co-moments, PageRank is an
aggregation per step, and clustering and classification use Spark ML. The driver
only ever holds model-sized results (a 3x3 system, k centres, a coefficient vector).
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.functions.geo import positioned_rows, with_zone
from citypulse.functions.text import is_real_incident
from citypulse.operators.ticks import TICK, one_row_per_tick
from citypulse.session import new_run_dir
from citypulse.sinks.files import stored

log = logging.getLogger(__name__)

REGRESSORS = ["temperature", "precipitation", "windSpeed"]


def speed_weather_ticks(vehicle: DataFrame, weather: DataFrame, more: list[str] | None = None) -> DataFrame:
    """Ticks with vehicle speed and the three weather regressors, all non-NULL, and the columns
    `more` of the vehicle row."""
    columns = ["speed", *(more or [])]
    v = one_row_per_tick(vehicle, columns).select(*TICK, *columns)
    w = one_row_per_tick(weather, REGRESSORS).select(*TICK, *REGRESSORS)
    cond = F.col("speed").isNotNull()
    for c in REGRESSORS:
        cond = cond & F.col(c).isNotNull()
    return v.join(w, TICK, "inner").where(cond)


def speed_weather_regression(vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    """Ordinary least squares of speed on temperature, precipitation and wind speed, with
    intercept. Coefficients solve Cov(X) b = Cov(X, y), intercept = mean(y) - b . mean(X).

    All statistics come from one aggregation of means and population co-moments, which Spark
    merges stably across partitions; the 3x3 solve happens on the driver.
    """
    ticks = speed_weather_ticks(vehicle, weather)
    xs = REGRESSORS
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("speed").alias("my")]
    aggs += [F.avg(c).alias(f"m_{c}") for c in xs]
    aggs += [F.covar_pop(a, b).alias(f"c_{a}_{b}") for i, a in enumerate(xs) for b in xs[i:]]
    aggs += [F.covar_pop(a, "speed").alias(f"c_{a}_y") for a in xs]
    stats = ticks.agg(*aggs).first()
    n = int(stats["n"])
    coef = [None] * (len(xs) + 1)
    if n > len(xs):
        cov = np.array([[stats[f"c_{xs[min(i, j)]}_{xs[max(i, j)]}"] for j in range(len(xs))]
                        for i in range(len(xs))], dtype=float)
        cxy = np.array([stats[f"c_{a}_y"] for a in xs], dtype=float)
        beta, *_ = np.linalg.lstsq(cov, cxy, rcond=None)
        intercept = stats["my"] - float(np.dot(beta, [stats[f"m_{c}"] for c in xs]))
        coef = [float(intercept), *[float(b) for b in beta]]
    spark = vehicle.sparkSession
    rows = [(term, value, n) for term, value in zip(["intercept", *xs], coef)]
    return spark.createDataFrame(rows, "term string, coefficient double, n_rows bigint")


def weather_speed_effect_by_zone(vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    """The regression of speed on weather for every zone, with the precipitation's standard error.

    One aggregation gives each zone's co-moments; the 3x3 systems are solved as column expressions,
    by taking temperature, then wind, out of what is left. A regressor of which (almost) nothing is
    left does not have one best coefficient, and the zone's coefficients are NULL.
    """
    ticks = with_zone(positioned_rows(speed_weather_ticks(vehicle, weather, ["location"])))
    names = {"t": "temperature", "w": "windSpeed", "p": "precipitation", "y": "speed"}
    pairs = [a + b for i, a in enumerate(names) for b in list(names)[i:]]
    found = ticks.groupBy("zone_lat", "zone_lon").agg(
        F.count(F.lit(1)).alias("n_ticks"), *[F.avg(c).alias(f"mean_{k}") for k, c in names.items()],
        *[F.covar_pop(names[a], names[b]).alias(f"{a}{b}") for a, b in pairs])
    unique = F.col("n_ticks") >= 4
    for at, used in enumerate("twp"):
        unique = unique & (F.col(used * 2) > 1e-10 * F.col(f"all_{used}"))
        found = found.withColumns({f"all_{k}": F.col(k * 2) for k in "twp"} if at == 0 else {})
        left = list(names)[at + 1:]
        found = found.withColumns({f"{used}_{k}": F.try_divide(f"{used}{k}", used * 2) for k in left})
        found = found.withColumns({a + b: F.col(a + b) - F.col(f"{used}{a}") * F.col(f"{used}_{b}")
                                   for i, a in enumerate(left) for b in left[i:]})
    b_p = F.col("p_y")
    b_w = F.col("w_y") - F.col("w_p") * b_p
    b_t = F.col("t_y") - F.col("t_w") * b_w - F.col("t_p") * b_p
    intercept = F.col("mean_y") - b_t * F.col("mean_t") - b_w * F.col("mean_w") - b_p * F.col("mean_p")
    error = F.sqrt(F.greatest("yy", F.lit(0.0)) / (F.col("n_ticks") - 4) / F.col("pp"))
    return found.select("zone_lat", "zone_lon", "n_ticks", *[F.when(unique, c).alias(name) for name, c in {
        "intercept": intercept, "temperature": b_t, "precipitation": b_p, "windSpeed": b_w}.items()],
        F.when(unique & (F.col("n_ticks") > 4), error).alias("precipitation_se"))


def zone_flow_pagerank(flows: DataFrame, damping: float = 0.85, tol: float = 1e-10, check_every: int = 10,
                       edges_per_partition: int = 1_000_000) -> DataFrame:
    """PageRank of zones over the weighted transition graph `flows` (from `zone_transition_flows`).

    r(v) = (1 - d)/N + d * (sum_u r(u) w(u,v) / W(u) + sum over dangling u of r(u)/N), iterated
    until a step changes the ranks by less than `tol` in sum. The share of dangling zones only
    scales all ranks alike, so the steps leave it out and the result is scaled to a sum of 1.

    A step shrinks the change at least by the damping factor, so the loop ends for any damping
    under 1. Each zone's outgoing edges are an adjacency list (bounded by its neighbours) that
    travels with its rank, so a step is one shuffle without a join. `check_every` steps run as one
    job, whose result is stored in the shared working folder.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and under 1, not {damping}")
    root = new_run_dir(flows.sparkSession, "pagerank")
    zone_u = F.struct(F.col("from_zone_lat").alias("lat"), F.col("from_zone_lon").alias("lon"))
    zone_v = F.struct(F.col("to_zone_lat").alias("lat"), F.col("to_zone_lon").alias("lon"))
    edge = F.struct(zone_v.alias("v"), F.col("n_transitions").cast("double").alias("w"))
    ends = F.array(F.struct(zone_u.alias("z"), edge.alias("e")), F.struct(zone_v.alias("z"), F.lit(None).alias("e")))
    (flows.select(F.inline(ends)).groupBy("z").agg(F.collect_list("e").alias("out"), F.sum("e.w").alias("w"))
     .select("z", F.transform("out", lambda e: F.struct(e["v"].alias("v"), (e["w"] / F.col("w")).alias("p"))).alias("out"),
             F.lit(1.0).alias("r"))
     .write.parquet(f"{root}/0"))

    # Many small, equal steps: a session of their own sizes their shuffles by the number of edges
    # and plans each job once.
    spark = flows.sparkSession.newSession()
    ranks, step = spark.read.parquet(f"{root}/0"), 0
    n_edges = ranks.agg(F.sum(F.size("out"))).first()[0] or 0
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(max(1, math.ceil(n_edges / edges_per_partition))))
    while True:
        for _ in range(check_every):
            ranks = _next_ranks(ranks, damping)
        step += check_every
        ranks.write.parquet(f"{root}/{step}")
        ranks = spark.read.parquet(f"{root}/{step}")
        total, change = ranks.agg(F.sum("r"), F.sum(F.abs(F.col("r") - F.col("old")))).first()
        if not total or change < tol * total:
            break
    return flows.sparkSession.read.parquet(f"{root}/{step}").select(
        F.col("z.lat").alias("zone_lat"), F.col("z.lon").alias("zone_lon"), (F.col("r") / F.lit(total or 1.0)).alias("rank"))


def _next_ranks(ranks: DataFrame, damping: float) -> DataFrame:
    """One step: every zone sends its own row and a share of its rank along each outgoing edge."""
    no_edges = F.lit(None).cast(ranks.schema["out"].dataType)
    own = F.array(F.struct("z", F.lit(0.0).alias("c"), F.col("r").alias("old"), "out"))
    sent = F.transform("out", lambda e: F.struct(e["v"].alias("z"), (F.col("r") * e["p"]).alias("c"),
                                                 F.lit(None).cast("double").alias("old"), no_edges.alias("out")))
    return (ranks.select(F.inline(F.concat(own, sent))).groupBy("z")
            .agg(F.sum("c").alias("inflow"), F.max("old").alias("old"), F.first("out", ignorenulls=True).alias("out"))
            .select("z", "out", "old", (F.lit(1 - damping) + F.lit(damping) * F.col("inflow")).alias("r")))


def incident_positions(emergency: DataFrame) -> DataFrame:
    """Real incident reports with a position."""
    return positioned_rows(emergency.where(is_real_incident(F.col("type"))).select("id", "type", "vehicle_id",
                                                                                    "location"))


def incident_kmeans_hotspots(emergency: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """k incident hot spots by k-means (Spark ML, k-means|| start) on incident positions.

    One row per hot spot: its centre, how many reports and vehicles it gathers, its dominant
    incident type and the mean distance of its reports to the centre, in degrees.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = incident_positions(emergency)
    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="hotspot").fit(vec)
    if model.summary.numIter >= max_iter:
        log.warning("the hotspots still moved after %d iterations", max_iter)
    centres = vec.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "hotspot int, center_lat double, center_lon double")
    assigned = model.transform(vec).select("hotspot", "vehicle_id", "type", "lat", "lon")
    per_type = (assigned.groupBy("hotspot", "type").agg(F.count(F.lit(1)).alias("c"))
                .groupBy("hotspot").agg(F.min(F.struct((-F.col("c")).alias("nc"), "type")).alias("t"))
                .select("hotspot", F.col("t.type").alias("top_type")))
    return (assigned.join(F.broadcast(centres), "hotspot")
            .groupBy("hotspot", "center_lat", "center_lon")
            .agg(F.count(F.lit(1)).alias("n_incidents"), F.countDistinct("vehicle_id").alias("n_vehicles"),
                 F.avg(F.sqrt(F.pow(F.col("lat") - F.col("center_lat"), 2)
                              + F.pow(F.col("lon") - F.col("center_lon"), 2))).alias("mean_distance_deg"))
            .join(per_type, "hotspot", "left")
            .select("hotspot", "center_lat", "center_lon", "n_incidents", "n_vehicles", "top_type",
                    "mean_distance_deg"))


RISK_FEATURES = ["speed", "temperature", "precipitation", "windSpeed", "humidity", "airQualityIndex"]


def incident_risk_ticks(vehicle: DataFrame, weather: DataFrame, emergency: DataFrame) -> DataFrame:
    """Vehicle ticks with weather readings and a 0/1 label: the tick reports a real incident."""
    v = one_row_per_tick(vehicle, ["speed"]).select(*TICK, "speed")
    w = one_row_per_tick(weather, RISK_FEATURES[1:]).select(*TICK, *RISK_FEATURES[1:])
    e = one_row_per_tick(emergency, ["type"]).select(*TICK, "type")
    cond = F.lit(True)
    for c in RISK_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return (v.join(w, TICK, "inner").join(e, TICK, "inner").where(cond)
            .withColumn("label", is_real_incident(F.col("type")).cast("double")))


def incident_risk_classifier(vehicle: DataFrame, weather: DataFrame, emergency: DataFrame,
                             test_fraction: float = 0.25, seed: int = 11) -> DataFrame:
    """Logistic regression (Spark ML) predicting a real incident from speed and weather.

    Ticks are split into train and held-out test sets by a hash of the tick key, so the split
    is the same on every run and every cluster. Output: one row per split with its size,
    positive share, area under ROC and accuracy, plus the model's coefficients as rows.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    ticks = incident_risk_ticks(vehicle, weather, emergency)
    bucket = F.pmod(F.xxhash64("vehicle_id", "timestamp", F.lit(seed)), F.lit(1000)) / 1000.0
    # Stored once: fitting and every figure below read the ticks.
    ticks = stored(ticks.withColumn("split", F.when(bucket < test_fraction, "test").otherwise("train")), "risk-ticks")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.0),
    ])
    train = ticks.where(F.col("split") == "train")
    model = pipe.fit(train)
    scored = model.transform(ticks)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    spark = vehicle.sparkSession
    rows = []
    for split in ["train", "test"]:
        part = scored.where(F.col("split") == split)
        s = part.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("pos"),
                     F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
        auc = evaluator.evaluate(part) if s["n"] and 0 < (s["pos"] or 0) < 1 else None
        rows.append((split, int(s["n"] or 0), s["pos"], auc, s["acc"], None, None))
    lr = model.stages[-1]
    if lr.summary.totalIterations >= lr.getMaxIter():
        log.warning("the incident risk model stopped after %d iterations without converging", lr.getMaxIter())
    for name, value in zip(["intercept", *RISK_FEATURES], [lr.intercept, *lr.coefficients.toArray()]):
        rows.append(("coefficient", None, None, None, None, name, float(value)))
    return spark.createDataFrame(
        rows, "split string, n_ticks bigint, positive_share double, auc double, accuracy double, "
              "term string, coefficient double")
