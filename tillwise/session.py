"""Session construction and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every tillwise job relies on: UTC timestamps, ANSI semantics (casts
# that overflow raise instead of silently producing null) and adaptive query
# execution, which re-plans joins from runtime sizes and splits skewed partitions.
# The web UI stays off.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove this application's own checkpoint files once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tillwise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, staging areas or streaming checkpoints
    put them under this folder so that every executor can read them back after
    a failure.  On a cluster the folder must be set by whoever runs the job; a
    local-mode session without one gets a scratch folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not root and jdir.isDefined():
        root = jdir.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tillwise-checkpoints-")
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{checkpoint_root(spark)}/tillwise/{purpose}/{uuid.uuid4().hex}"


def reuse(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    For an intermediate that several branches of a plan read: without it each
    branch recomputes its whole lineage (scans and shuffles included), since
    branches that prune columns differently cannot share an exchange.  The
    checkpoint also cuts the lineage, so a lost executor does not restart the
    job from its sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
