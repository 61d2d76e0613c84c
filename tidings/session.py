"""Session construction and the shared work folder.

Jobs that materialise intermediate tables (stream sinks, checkpoints, saved
models, CSV exports) put them under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh temporary folder; a cluster session without it is an error, because a
machine-local folder is not visible to other executors and does not survive
their loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tidings", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and Arrow transfer on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for this application's materialised tables.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). A local session without one gets a new temporary folder, which is
    then also registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared, "
            "durable folder for its checkpoints and intermediate tables")
    local = tempfile.mkdtemp(prefix="tidings-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
