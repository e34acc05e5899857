"""Session settings and the shared work folder.

Every job takes an existing ``SparkSession``; :func:`build_session` is a
convenience for scripts and tests that need to make one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# partition counts at runtime and splits skewed join partitions; UTC keeps
# date and month labels independent of the machine's zone; fair scheduling
# lets the jobs that run side by side (mart tasks, report exports, tuning
# candidates) share executors instead of queueing behind the first one.
RECOMMENDED_CONF = {
    "spark.scheduler.mode": "FAIR",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "quarry",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running context (``setCheckpointDir``) or from the
    ``spark.checkpoint.dir`` setting. Jobs that write intermediate or output
    folders without an explicit path put them under it, so that every
    executor sees them and they survive the loss of any one machine. A
    local-mode session with no setting gets a fresh temporary folder, since
    there its one machine is the whole cluster; a cluster must name a shared
    folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No checkpoint folder is configured: set spark.checkpoint.dir to a "
        "folder that every executor can reach"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"
