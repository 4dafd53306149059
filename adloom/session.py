"""Spark session defaults and a shared scratch location for written tables."""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "adloom", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    The operators rely on a UTC session zone (dates of UTC timestamps) and on
    adaptive execution (runtime broadcast of small sides, skew-join splitting
    of hot campaign keys, coalescing of small shuffle partitions).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints and written intermediate tables go there, so that a lost
    executor's work can be recomputed from a shared copy. A cluster session
    must name it; only a ``local`` master without one (a single-machine run
    or a test) gets a fresh private folder, registered so that
    ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None) \
        or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        base = tempfile.mkdtemp(prefix="adloom-")
        sc.setCheckpointDir(base)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised to the shared folder with its lineage cut.

    Everything computed from the result sees the same rows, even where
    recomputing ``df`` could differ: a table the job then overwrites, a
    count followed by a write, or a range partitioning whose sampled
    boundaries depend on the order shuffled rows arrive in.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder, unique per call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path) if not path.startswith("/") else path


def ship_with_tasks(module_name: str) -> None:
    """Serialise the functions of ``module_name`` by value in Python tasks.

    Executors then need no installed copy of this package for the few
    operators that run Python on the workers (model training and text
    completion); everything else is plain Spark SQL.
    """
    from pyspark import cloudpickle
    module = sys.modules[module_name]
    if module_name not in cloudpickle.list_registry_pickle_by_value():
        cloudpickle.register_pickle_by_value(module)


_sent_to: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of all executors.

    Once per application the package's modules are zipped and handed to
    Spark, which gives every executor a copy. Functions are then sent by
    reference, so what a module caches lasts from task to task.
    """
    import shutil
    sc = spark.sparkContext
    if sc.applicationId in _sent_to:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    if os.path.isdir(package):  # else this copy is itself a sent one
        target = os.path.join(tempfile.mkdtemp(prefix="adloom-package-"), "adloom")
        sc.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(package), os.path.basename(package)))
    _sent_to.add(sc.applicationId)
