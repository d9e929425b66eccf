"""Session defaults and the shared work folder.

Jobs that cut lineage or keep streaming checkpoints write below the folder the
cluster names in ``spark.checkpoint.dir``. Only when that setting is missing (a
laptop or a test run) does :func:`work_dir` create a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Every micro-batch of the travel check writes a checkpoint; Spark removes those it no longer needs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerflow", **conf: str) -> SparkSession:
    """Return a session with UTC time and adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """All business times are UTC; the decoders rely on the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, created privately only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        current = tempfile.mkdtemp(prefix="ledgerflow-checkpoints-")
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "ledgerflow", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


_SHIPPED_APPS: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``ledgerflow`` importable in Python workers that run its pandas functions.

    Where the package is installed on every executor this is not needed; otherwise
    the package folder is zipped once per Spark application and added with
    ``addPyFile``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED_APPS:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    # The archive only carries code to the executors through Spark's file server,
    # so a folder on the machine that runs the Spark driver is the right place.
    target = tempfile.mkdtemp(prefix="ledgerflow-code-")
    archive = os.path.join(target, "ledgerflow.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED_APPS.add(app)
