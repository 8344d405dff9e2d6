"""Spark session settings and shared storage folders.

Every job in the package runs inside an ordinary SparkSession. ``build_session``
gives the settings the jobs are tuned for (adaptive execution, UTC, Arrow) and is
what the tests and the command-line runner use; on a cluster, pass your own
session built by ``spark-submit`` instead.

Jobs that write tables or cut lineage need a folder every executor can reach.
They take it from the session: ``panelspark.store.dir`` when set, otherwise a
``panelspark-store`` folder under ``spark.checkpoint.dir``. Only a local session may
leave both unset; it gets a fresh temporary folder. Intermediate tables are removed
when the session's JVM ends.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "panelspark.store.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "panelspark", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("PANELSPARK_DRIVER_MEMORY", "8g"))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _local_folder(spark: SparkSession, prefix: str) -> str:
    """A new temporary folder, which only a session on one machine can share."""
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError(f"set spark.checkpoint.dir or {STORE_CONF} to storage that every executor reaches")
    return tempfile.mkdtemp(prefix=prefix)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only if unset."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = _local_folder(spark, "panelspark-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def store_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder for one job's tables under the session's shared store."""
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
        if ckpt:
            root = ckpt.rstrip("/") + "/panelspark-store"
    if not root:
        root = _local_folder(spark, "panelspark-store-")
        spark.conf.set(STORE_CONF, root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` once under the shared store and return it read back.

    Used where several branches of one plan consume the same intermediate result:
    the branches then scan a stored table instead of each recomputing its lineage,
    a lost executor re-reads files rather than replaying the upstream stages, and
    the planner sees the table's real size when it chooses a join strategy.
    """
    spark = df.sparkSession
    path = store_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    _remove_at_exit(spark, path)
    return spark.read.parquet(path)


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    """Let Hadoop's file system delete a table of this run when the JVM ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``panelspark`` importable in Python workers (pandas functions run there).

    The package is zipped once per process and added with ``addPyFile``, which Spark
    copies to every executor. Sessions launched with the package on
    ``--py-files`` or installed on the workers need nothing, but adding it again is
    harmless.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="panelspark-pyfiles-")
    archive = os.path.join(out_dir, "panelspark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
