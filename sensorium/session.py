"""Session settings and the shared work folder.

Streaming checkpoints, sink tables and lineage cuts live under the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that setting must point
at shared storage; only a local session may fall back to a fresh folder of its
own, as tests do.
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings this package relies on; safe for any cluster size.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "sensorium",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a fresh folder is created and registered; a cluster session
    without the setting is refused, since a machine-local folder would not be
    visible to other executors.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running streaming jobs")
    root = tempfile.mkdtemp(prefix="sensorium-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (like ``--py-files``).

    Needed only by operators that run Python on executors (evaluators,
    lookup-service fetchers, stateful evaluators).  The package is zipped in
    memory once per session, written to the shared work folder (through
    Hadoop's file system API when that folder is remote) and added with
    ``addPyFile``.
    """
    import io
    import zipfile

    import sensorium

    sc = spark.sparkContext
    if getattr(sc, "_sensorium_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(sensorium.__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{new_work_dir(spark, 'pyfiles')}/sensorium.zip"
    if target.startswith("file:") or "://" not in target:
        with open(target[len("file:"):] if target.startswith("file:") else target, "wb") as out:
            out.write(buffer.getvalue())
    else:
        jvm = spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(target)
        stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
        try:
            stream.write(bytearray(buffer.getvalue()))
        finally:
            stream.close()
    sc.addPyFile(target)
    sc._sensorium_shipped = True


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Run a block with other session settings.

    A streaming query copies the settings when it starts, so this sets up one
    query without changing the caller's session afterwards.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession, partitions: int):
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``partitions``.

    A streaming query keeps its state partition count in the checkpoint, so this
    sizes a job's state.
    """
    return session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)})
