"""Session settings and the shared work folder.

Jobs that write intermediate or final outputs put them under the folder the
cluster names in ``spark.checkpoint.dir``.  On a local session without that
setting a private folder is created once, so tests and single-machine runs
work without configuration; on a cluster the setting must be provided.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_local_root: dict[int, str] = {}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "hourlake", shuffle_partitions: int = 8) -> SparkSession:
    """A session configured the way the jobs expect: UTC zone, AQE, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint folder.

    When none is configured and the session is local, a private folder is
    made and registered as the checkpoint folder.  A cluster session without
    the setting is an error, because a machine-local folder would not be
    visible to executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _local_root:
        _local_root[key] = tempfile.mkdtemp(prefix="hourlake-")
        sc.setCheckpointDir(_local_root[key] + "/checkpoints")
    return _local_root[key]


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark removes the shuffle files of each action as soon as it ends.

    A job of many steps then needs disk for its largest step, not for all of
    them.  Frames made inside should be computed once only, as Spark would have
    to shuffle again for a second time."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if there is no such folder."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [found.getPath().getName() for found in files.listStatus(place)] if files.exists(place) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a file of a few lines, on whatever file system the path names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(place, True)
    stream.write(bytearray(content))
    stream.close()
