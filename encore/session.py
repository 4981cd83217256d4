"""Session defaults and shared storage locations.

Jobs never pick a machine-local folder on a cluster: lineage cuts and written
tables go under the folder the cluster names in ``spark.checkpoint.dir``.  Only
a local-mode session (tests, a laptop) without that setting gets a fresh
temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job over the full log wants: adaptive execution re-plans joins at
# run time (broadcast when the measured side is small, split skewed partitions
# otherwise) and coalesces the many small shuffle partitions of small stages.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "encore",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets its own temporary folder;
    a cluster session without it is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="encore-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``encore.output.dir`` or a folder beside the checkpoints."""
    configured = spark.conf.get("encore.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/encore-tables"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
