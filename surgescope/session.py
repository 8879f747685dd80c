"""Session set-up and the shared working folder for written tables.

Jobs that write tables, checkpoint streams or cut lineage put their files under
the folder the cluster names in ``spark.checkpoint.dir``, which must be shared
storage reachable from every executor. Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from surgescope.sources.storage import join, write_bytes

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: How streams keep their state. Counting the rows of the state would look up every row before it is written or removed.
STREAM_STATE = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "surgescope"
) -> SparkSession:
    """A session configured the way the jobs expect.

    UTC session time, adaptive query execution (coalescing and skew handling),
    Arrow transfer for the Python scan, RocksDB for streaming state, and no
    web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        **STREAM_STATE,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Read from the session's checkpoint directory (``spark.checkpoint.dir``).
    When it is unset and Spark runs in local mode, a fresh temporary folder is
    set as the checkpoint directory; on a cluster an unset value is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="surgescope-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under :func:`shared_dir` for one run of ``job``."""
    return join(shared_dir(spark), "surgescope", f"{job}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per SparkContext.

    The detector's scan, its stream processor and the sink fan-out run Python
    code on executors, which must import this package. When it is not
    installed there, the package is zipped in memory from where the driver
    loaded it, written to the shared folder and distributed with
    ``addPyFile``, Spark's own mechanism for shipping Python code to every
    executor. Spark's copy on the driver is also put on the path of the
    Python processes it starts there for streaming queries.
    """
    import io
    import zipfile

    from pyspark import SparkFiles

    sc = spark.sparkContext
    if getattr(sc, "_surgescope_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in sorted(files):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    archive = join(run_dir(spark, "package"), "surgescope.zip")
    write_bytes(spark, archive, buffer.getvalue())
    sc.addPyFile(archive)
    driver_copy = os.path.join(SparkFiles.getRootDirectory(), "surgescope.zip")
    paths = [driver_copy] + [p for p in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    sc.environment["PYTHONPATH"] = os.pathsep.join(paths)
    sc._surgescope_shipped = True
