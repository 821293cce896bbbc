"""Session helpers: the shared work folder and a local session for tests and tools."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "kerbside.work.dir"


def work_dir(spark: SparkSession) -> str:
    """Folder where jobs keep what they write (tables, models, stream checkpoints).

    Taken from ``kerbside.work.dir`` when set, else from a subfolder of the
    cluster's shared ``spark.checkpoint.dir`` named after the application, so
    one application never touches another's output.  When neither is set, a
    local session gets a fresh temporary folder; a cluster session must name
    a shared folder, since executors cannot see a machine-local one.
    """
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir (or kerbside.work.dir) to a folder shared by all executors"
            )
        base = tempfile.mkdtemp(prefix="kerbside-")
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
    path = f"{base.rstrip('/')}/kerbside/{spark.sparkContext.applicationId}"
    spark.conf.set(WORK_DIR_CONF, path)
    return path


def model_dir(spark: SparkSession) -> str:
    """Folder of trained models, which later applications find again.

    ``kerbside.model.dir`` if set, else a part of the shared checkpoint
    folder, else of this application's work folder.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or work_dir(spark)
    return spark.conf.get("kerbside.model.dir", f"{shared.rstrip('/')}/kerbside-models").rstrip("/")


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder for what job ``name`` stores about the tables in ``data_dir``.

    Two data folders never share one; the same job finds its own again.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{name}/{digest}"


def run_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """A new folder for one run of a job, so results of earlier runs stay readable."""
    return f"{output_dir(spark, data_dir, name)}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return
    spark.sparkContext.setCheckpointDir(f"{work_dir(spark)}/checkpoints")


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("kerbside")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
