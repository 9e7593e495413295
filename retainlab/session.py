"""Session settings and the shared folders that jobs write to.

Iterative jobs (model fits, streams) cut their lineage with reliable
checkpoints in the folder named by ``spark.checkpoint.dir``.  On a cluster that
setting must point at shared storage; only a local-mode session without it
gets a private scratch folder, so tests and single-machine runs work out of
the box.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_OUTPUT_CONF = "spark.retainlab.output.dir"


def build_session(app_name: str = "retainlab", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Return a session tuned for the retention jobs.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions (one load-test account can hold a tenth of all activity rows).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a fresh scratch folder is created and registered; a cluster
    session without the setting is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running retention jobs")
    folder = tempfile.mkdtemp(prefix="retainlab-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """A folder for a job's written tables.

    ``spark.retainlab.output.dir`` wins when set; otherwise outputs go under
    the shared checkpoint folder.  The same name and data folder give the same
    output folder, so a rerun overwrites its own earlier output and jobs over
    different data never meet.
    """
    root = spark.conf.get(_OUTPUT_CONF, None)
    if not root:
        root = os.path.join(_strip_scheme(checkpoint_dir(spark)), "outputs")
    return os.path.join(root, source_key(data_dir), name)


def source_key(data_dir: str) -> str:
    """A short folder name for the data folder that a job reads."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    Jobs that run Python on the executors (``mapInPandas``,
    ``applyInPandasWithState``) need ``retainlab`` there too.  The first call
    per application zips the package's source on the driver and registers it
    with ``addPyFile``, which is how ``--py-files`` distributes code: the
    driver serves the archive and each executor, including one that replaces
    a lost executor, fetches it before running a task.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="retainlab-code-"), "retainlab.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
