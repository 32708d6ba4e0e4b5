"""Session helpers: recommended settings and the shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins from runtime sizes (broadcasting only
# sides measured below the threshold) and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Inferring constraints through the wide enriched projection (53 columns, one of them a long
    # text template) costs seconds per query and can exhaust the heap on self-joins; the jobs state
    # their NULL filters explicitly instead.
    "spark.sql.constraintPropagation.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "courtlens",
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Leave ``shuffle_partitions`` to the cluster's own setting, or size it so that a partition of the
    largest shuffle fits an executor's memory: adaptive execution merges partitions but adds none.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.driver.memory", driver_memory)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without one gets a
    fresh folder of its own; a cluster session without it is an error, because a machine-local
    folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    made = tempfile.mkdtemp(prefix="courtlens-")
    sc.setCheckpointDir(made)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/courtlens/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``courtlens`` importable in Python workers that run its pandas UDFs.

    On a cluster the package should be installed on the executors.  When the shared folder is
    local (a local session), the package is zipped into it once per application and added with
    ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    folder = shared_dir(spark)
    if not (folder.startswith("file:") or folder.startswith("/")):
        _SHIPPED.add(sc.applicationId)
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = local_path(run_dir(spark, "pyfiles"))
    os.makedirs(target, exist_ok=True)
    archive = os.path.join(target, "courtlens.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
