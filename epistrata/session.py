"""Spark session settings and the shared working folder.

Intermediate results that must survive a lost executor, report staging folders and streaming
checkpoints all go under the folder the cluster names in ``spark.checkpoint.dir``. It is read from
the session; only a local session without one gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the analyses are planned for. Adaptive execution re-plans joins and shuffle partition
# counts from runtime sizes and splits skewed join partitions. The joins on the person id feed
# aggregates that reuse their partitioning; forcing the skew split lets a person who holds a large
# share of the rows be spread over several tasks at the price of one extra shuffle, which is only
# added when such a person exists.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "epistrata", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`, overridden by ``conf`` (dots written as ``__``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update({k.replace("__", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder; any other session without
    it is an error, because a machine-local folder is not visible to other executors.
    """
    configured = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getConf().get("spark.checkpoint.dir")
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="epistrata-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, not yet existing folder under the shared folder, for one run's files."""
    return f"{shared_dir(spark)}/epistrata/{kind}/{uuid.uuid4().hex}"


# Input bytes per initial shuffle partition. The analyses read a few columns of each table and
# combine map-side, so shuffles carry far less than the input; adaptive execution then coalesces
# the partitions to its advisory size.
INPUT_BYTES_PER_PARTITION = 1 << 30


def size_shuffle_partitions(spark: SparkSession, path: str) -> int:
    """Raise the initial shuffle partition count to suit the input folder's size; returns it.

    Reads only file-system metadata. The count is never lowered, so small inputs keep the
    session's setting, while a 100 TB input starts from enough partitions that none outgrows an
    executor's memory before adaptive execution coalesces the small ones.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(root).getLength()
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    current = int(spark.conf.get(key, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = -(-size // INPUT_BYTES_PER_PARTITION)
    if wanted > current:
        spark.conf.set(key, str(wanted))
        return wanted
    return current
