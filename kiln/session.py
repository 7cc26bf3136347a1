"""Session construction and shared storage locations.

Jobs that write intermediate or final tables put them under the folder named by
``spark.checkpoint.dir``: on a cluster that setting names storage every executor
can reach, so a lost executor never takes written state with it. Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "kiln", extra: dict | None = None,
                  driver_memory: str = "12g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    ``driver_memory`` only matters in local mode, where the driver JVM also runs
    the tasks.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session's application.

    Jobs run NumPy code inside tasks (Arrow batches, grouped maps), so the
    workers must import ``kiln``. The package is zipped once per application
    into the shared root and added with ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package)
    folder = f"{shared_root(spark)}/kiln-pyfiles/{uuid.uuid4().hex}"
    if "://" in folder and not folder.startswith("file:"):
        folder = tempfile.mkdtemp(prefix="kiln-pyfiles-")  # addPyFile uploads it from the driver
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "kiln.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def shared_root(spark: SparkSession) -> str:
    """Folder for checkpoints and job outputs, taken from ``spark.checkpoint.dir``.

    When the setting is absent, a local session gets a fresh temporary folder
    (and the setting is filled in); a cluster session is refused, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors")
    root = tempfile.mkdtemp(prefix="kiln-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


class state_partitions:
    """Start streaming queries with one state partition per core of the application.

    A stateful query fixes its number of state-store partitions from
    ``spark.sql.shuffle.partitions`` when it first starts, and its checkpoint
    keeps that number across restarts. Sizing it by the cluster's parallelism
    (instead of whatever the session uses for batch shuffles) keeps every
    micro-batch from touching hundreds of tiny state partitions. The session
    setting is restored afterwards.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.saved = None

    def __enter__(self):
        self.saved = self.spark.conf.get("spark.sql.shuffle.partitions")
        self.spark.conf.set("spark.sql.shuffle.partitions",
                            str(max(1, self.spark.sparkContext.defaultParallelism)))
        return self

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.shuffle.partitions", self.saved)
        return False


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/kiln-output/{job}/{uuid.uuid4().hex}"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def table_source(base_dir: str, name: str) -> str:
    """Pattern by which a stream reads table ``name``, be it one file or a folder of part files.

    Streams refuse the plain path of a single file.
    """
    return os.path.join(base_dir, f"{{{name}.parquet}}")
