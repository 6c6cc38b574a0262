"""Session construction and the shared folder that jobs write into.

Jobs that materialize tables, text output or streaming checkpoints write below the shared
folder named by ``spark.checkpoint.dir``.  On a cluster that setting must point at storage
every executor can reach; the library never invents a machine-local folder there.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "keyfold.output.dir"
# Bytes of one key that a task may hold; larger keys are split.
TASK_BYTES_CONF, TASK_BYTES = "keyfold.task.bytes", 256 * 1024 * 1024
_SUBFOLDER = "keyfold"


# Stored tables and streaming checkpoints live below a folder with this name.  Raise the number
# when a stored layout changes, so that stores of the old layout are not read.
OUTPUT_LAYOUT = "layout-3"


def build_session(
    app_name: str = "keyfold",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings the jobs assume.

    ANSI mode makes integer overflow fail instead of wrapping, UTC keeps timestamps stable,
    AQE coalesces small shuffle partitions, and RocksDB keeps streaming state off-heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, read from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop), a fresh
    folder is created and registered as the checkpoint folder.  On a cluster an absent
    setting is an error, because a local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="keyfold-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def task_bytes(spark: SparkSession) -> int:
    """How much of one key a task may hold: ``keyfold.task.bytes``, by default 256 MB."""
    return int(spark.conf.get(TASK_BYTES_CONF, str(TASK_BYTES)))


def output_root(spark: SparkSession) -> str:
    """Root for job outputs: ``keyfold.output.dir`` if set, else a subfolder of the shared dir."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{shared_dir(spark)}/{_SUBFOLDER}"


def job_output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Default output folder of one job over one input folder.

    The input folder is part of the name, so runs over different inputs never share
    output or streaming checkpoints, while reruns over the same input replace their output.
    So are size and time of every table stored as one file: when such a file is replaced,
    jobs start afresh.  Tables that are folders of part files may grow without that.
    """
    files = [data_dir.rstrip("/")]
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path):
        found = [s for s in fs.listStatus(hadoop_path) if s.isFile()]
        files += sorted(f"{s.getPath().getName()} {s.getLen()} {s.getModificationTime()}" for s in found)
    digest = hashlib.sha1("\n".join(files).encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{OUTPUT_LAYOUT}/{job}/{digest}"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name below the shared dir for one run's intermediate data."""
    return f"{output_root(spark)}/_scratch/{purpose}-{uuid.uuid4().hex}"


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder made by :func:`scratch_dir` in this run, on whatever file system holds it."""
    if "/_scratch/" not in path:
        raise ValueError(f"refusing to delete a folder this library did not create: {path}")
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def full_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark would use for it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hadoop_path).toString())


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def ensure_library_on_executors(spark: SparkSession) -> None:
    """Make this package importable by executor Python workers (once per application).

    User functions defined in the library are pickled by reference, so the workers must be
    able to import ``keyfold``.  The package is zipped into the shared folder and added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    marker = "keyfold.pyfiles.app"
    if sc.getLocalProperty(marker) == sc.applicationId or _SHIPPED.get(sc.applicationId):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    arc = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, arc)
    data = buf.getvalue()
    digest = hashlib.sha1(data).hexdigest()[:16]
    target = f"{output_root(spark)}/_pyfiles/{digest}/keyfold.zip"
    jvm = sc._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(target)
    fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(bytearray(data))
        finally:
            stream.close()
    sc.addPyFile(target)
    _SHIPPED[sc.applicationId] = True


_SHIPPED: dict[str, bool] = {}
