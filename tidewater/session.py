"""Session helpers shared by the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI semantics, UTC wall-clock and adaptive
# execution so that skewed joins are split and tiny shuffles are coalesced.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # reliable checkpoints are removed once nothing references them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tidewater",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, root: str, name: str, spread_out: bool = False) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``;
    with ``spread_out`` it is spread over the cluster when its files split
    into too few tasks (for jobs whose per-row work is heavy)."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return spread(df) if spread_out else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks (default: the
    cluster's parallelism) when its source yields fewer, e.g. one large file
    holding a single row group. Inputs that already split well are returned
    unchanged, so large tables pay no extra shuffle."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a local checkpoint. The session must name such a folder: callers
    rely on rows that are not computed twice.
    """
    spark = df.sparkSession
    folder = _required_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def _required_checkpoint_dir(spark: SparkSession) -> str:
    folder = checkpoint_dir(spark)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return folder


def shared_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder for this run below the shared checkpoint folder."""
    return f"{_required_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it from there,
    so that losing executors later costs no recomputation and Spark knows its
    real size. ``options`` are those of the Parquet writer."""
    path = shared_folder(df.sparkSession, name)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context), as
    ``--py-files`` would: the package is zipped into the shared checkpoint
    folder (copied there when that folder is on a remote file system) and
    added with ``addPyFile``."""
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    name = f"tidewater-{uuid.uuid4().hex[:12]}.zip"
    folder = checkpoint_dir(spark)
    remote = bool(folder) and "://" in folder and not folder.startswith("file:")
    local_dir = folder.replace("file:", "") if folder and not remote else tempfile.mkdtemp(prefix="tw-pkg-")
    os.makedirs(local_dir, exist_ok=True)
    local = os.path.join(local_dir, name)
    with zipfile.ZipFile(local, "w") as zf:
        for dirpath, _, files in os.walk(pkg_dir):
            for fname in files:
                if fname.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, fname)
                    zf.write(full, os.path.relpath(full, root))
    target = local
    if remote:
        jvm = sc._jvm
        dst = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
        fs = dst.getFileSystem(sc._jsc.hadoopConfiguration())
        fs.copyFromLocalFile(jvm.org.apache.hadoop.fs.Path(local), dst)
        target = dst.toString()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
