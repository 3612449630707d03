"""Session helpers: building a session, shared scratch folders, file checks.

Jobs that cut lineage or keep streaming state need a folder every executor
can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``; jobs never fall back to a machine-local folder.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (running counts, open windows, latest document per id)
    # grows with the number of keys; RocksDB keeps it on local disk with
    # checkpointed changelogs instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "kbflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Catalogue timestamps are rendered and parsed in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A single-machine session (``local`` master) without one gets a fresh
    temporary folder.  On a cluster the job fails instead, so that no state
    lands in a folder only one machine can see.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder all executors share; "
                "jobs keep checkpoints and run output there")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kbflow-checkpoints-"))
        root = sc.getCheckpointDir()
    return qualified(spark, root.rstrip("/"))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, so that Python workers and Spark open the same place."""
    fs, jpath = _fs(spark, path)
    full = str(fs.makeQualified(jpath).toString())
    return "file://" + full[len("file:"):] if full.startswith("file:/") and not full.startswith("file://") else full


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder (see :func:`shared_root`)."""
    if not spark.sparkContext.getCheckpointDir():
        root = shared_root(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers Spark starts.

    The search-index writer and the pandas steps run in Python workers on
    executors; shipping the package once per application spares each
    deployment from installing it on every node.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="kbflow-package-"), "kbflow"),
                                  "zip", root_dir=os.path.dirname(package),
                                  base_dir=os.path.basename(package))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """Hand rows to Python workers in batches of about ``size`` bytes, unless the session names a size.

    By default a batch holds 10,000 rows, which for long texts are many
    megabytes, held several times over by every task.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, size)


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/runs/{label}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the cluster file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder another path; fails if there is something at ``target``."""
    fs, jsource = _fs(spark, source)
    jtarget = _fs(spark, target)[1]
    if fs.exists(jtarget):
        raise FileExistsError(target)
    if not fs.rename(jsource, jtarget):
        raise OSError(f"could not move {source} to {target}")


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a file that is either whole or not there; fails if ``path`` exists."""
    fs, jpath = _fs(spark, f"{os.path.dirname(path)}/.{os.path.basename(path)}-{uuid.uuid4().hex}")
    out = fs.create(jpath)
    out.write(bytearray(text.encode()))
    out.close()
    move_folder(spark, jpath.toString(), path)


def read_small_file(spark: SparkSession, path: str) -> str:
    """The text of a file."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if absent)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))
