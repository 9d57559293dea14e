"""Spark session helpers.

Jobs never read the wall clock: every date cut-off is derived from an explicit
``as_of`` argument.  The session is pinned to UTC so that zone-less timestamps
(``TIMESTAMP_NTZ``) and dates behave the same on every executor.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ansi.enabled": "true",
}


def cluster_conf(executors: int, cores_per_executor: int = 4,
                 checkpoint_dir: str | None = None) -> dict[str, str]:
    """Settings for a large cluster run (tens of terabytes of call history).

    Shuffles start wide (about 3 tasks per core) and adaptive execution
    coalesces them to ~128 MB; input splits are 256 MB; skewed join partitions
    (a placeholder phone) are split; broadcasts stay under 64 MB of measured
    size, larger sides fall back to sort-merge joins.
    """
    conf = {
        "spark.sql.shuffle.partitions": str(max(200, executors * cores_per_executor * 3)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    return conf


def build_session(master: str | None = None, app_name: str = "leadline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage (iterative graph work, streaming state) write there.
    When the setting is absent, ``fallback`` is used; without one, a local-mode
    session (a single machine, as in tests) gets a fresh folder of its own.  On a
    cluster the setting must point at shared storage, so its absence is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if fallback is None:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
            fallback = tempfile.mkdtemp(prefix="leadline-checkpoints-")
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", fallback)
        path = fallback
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def saved_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the table read back.

    The result has no lineage beyond its files, so losing an executor later costs
    nothing that was computed before.  The files belong to the checkpoint folder
    and go with it.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a package importable by the Python workers of a local-mode session.

    Executor-side Python (file parsing, named writes, streaming state) refers to
    functions of this package by module name.  On a cluster the package is
    installed on every executor; a local session whose working directory does
    not hold it gets a zip of the package added to the context, once.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    key = (id(sc), package_dir)
    if key in _SHIPPED:
        return
    folder = tempfile.mkdtemp(prefix="leadline-pyfiles-")
    name = os.path.basename(package_dir)
    archive = shutil.make_archive(os.path.join(folder, name), "zip", root_dir=os.path.dirname(package_dir),
                                  base_dir=name)
    sc.addPyFile(archive)
    _SHIPPED.add(key)
