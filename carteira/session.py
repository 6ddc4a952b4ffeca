"""Session settings and the shared work folder.

Jobs that write intermediate tables, checkpoints or streaming state put them
under the folder the cluster names in ``spark.checkpoint.dir`` (a shared,
fault-tolerant file system such as HDFS or an object store).  Each run takes
a fresh sub-folder, so a run never touches files it did not create.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings every job relies on: UTC calendar days, adaptive execution
# (runtime partition coalescing and skew-join splitting) and ANSI semantics.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def builder(master: str | None = None, app_name: str = "carteira", shuffle_partitions: int | None = None):
    """A SparkSession builder with the job settings applied.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (about 128-256 MB of shuffle data per partition); AQE coalesces the
    small ones at run time.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in JOB_SETTINGS.items():
        b = b.config(k, v)
    b = b.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job state, as the session names it in ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A local session (``local[...]``)
    with nothing configured gets a fresh folder of its own, set on the session
    so that later jobs and ``DataFrame.checkpoint()`` share it.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set: configure a shared folder for job state")
        path = tempfile.mkdtemp(prefix="carteira-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
