"""Session defaults and the working folder that checkpoints and stored tables live under.

On a cluster the working folder is the shared folder named by `spark.checkpoint.dir`. Only when
that is unset (a laptop or a test) does the package create a private folder and set it as the
session's checkpoint folder, so later calls in the same session reuse it.
"""

from __future__ import annotations

import functools
import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_LOCAL_ROOTS: dict[int, str] = {}


def build_session(master: str = "local[*]", app_name: str = "citypulse",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.forceDeleteTempCheckpointLocation", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if value:
        return value
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    return current or None


def work_root(spark: SparkSession) -> str:
    """The folder for this session's checkpoints and stored tables.

    Reads `spark.checkpoint.dir`. Where none is configured, local mode gets a private folder; a
    cluster needs one that all its machines share, so there it is an error.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {master} share")
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        path = tempfile.mkdtemp(prefix="citypulse-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", path)
        spark.sparkContext.setCheckpointDir(path)
        _LOCAL_ROOTS[key] = path
    return _LOCAL_ROOTS[key]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the working root for one run of a job."""
    return f"{work_root(spark)}/citypulse-runs/{label}-{uuid.uuid4().hex[:12]}"


def utc_job(job):
    """Marks a job over a table folder: it runs with the session time zone set to UTC.

    Every bucket the jobs compute is taken in UTC from the instant itself; pinning the session
    zone as well makes timestamps read back, written as text and shown in UTC too.
    """
    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        return job(spark, *args, **kwargs)
    run.is_job = True
    return run
