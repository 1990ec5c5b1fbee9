"""Session defaults and the shared work folder.

Jobs that write (typed base tables, landing zones, load targets, stream
checkpoints) put their output under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so output
survives the loss of any one of them.  Only a local session may fall back to
a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC wall-clock times, ANSI errors on
# (bad input is handled with try_* functions instead), AQE for runtime
# re-planning of joins, skew and partition counts.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "quarry",
    shuffle_partitions: int | None = None,
    extra_conf: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh private folder, which is
    then recorded as its checkpoint directory.  A cluster session without the
    setting is an error: a machine-local folder would be lost with its host.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # RDD checkpoints live in a per-application subfolder; job output
            # goes next to it.
            root = root.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for their output"
            )
        root = tempfile.mkdtemp(prefix="quarry-")
        # Recorded as the context's checkpoint folder, so later calls (and
        # Dataset.checkpoint) find the same place.
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``Dataset.checkpoint`` has a shared folder to write to."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(f"{work_root(spark)}/checkpoints")
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, fresh: bool = True) -> str:
    """A folder for one job's output under :func:`work_root`.

    With ``fresh`` every call gets a new folder, so concurrent or repeated runs
    never see each other's files.
    """
    path = f"{work_root(spark)}/quarry-jobs/{job}"
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    return path


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply runtime SQL settings for the statements inside the block, then restore them."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
