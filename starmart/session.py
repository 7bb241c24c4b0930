"""Session helpers: a tuned local session and the shared scratch folder.

Intermediate tables (surrogate-key staging, the materialized warehouse of a
report session) are written under the folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent, as in a local
test session, does the library pick a fresh local folder itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", app_name: str = "starmart") -> SparkSession:
    """A local session configured the way the library expects.

    Adaptive execution re-plans joins and coalesces partitions at run time,
    the session time zone is pinned to UTC so dates never shift, and the
    web UI stays off.
    """
    shuffle_partitions = os.cpu_count() if cores == "*" else int(cores)
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


#: Rows that one task sorts or groups at most, so that its memory doesn't grow with the tables.
ROWS_PER_TASK = 1 << 20


def tasks_for(spark: SparkSession, rows: int, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many partitions to deal ``rows`` out to: one for each core, more for a table that is too large for that."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_task))


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Reads ``spark.checkpoint.dir`` (or an already set checkpoint folder). If
    neither is set and the session is local, a fresh temporary folder is
    created and registered as the checkpoint folder; on a cluster an unset
    folder is an error, since a machine-local folder would be invisible to
    other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="starmart-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the scratch root for one intermediate table."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, folder: str):
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, wherever the path's file system is."""
    system, found = _file_system(spark, path)
    return system.exists(found)


def folder_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """The names in a folder that start with ``prefix``."""
    system, found = _file_system(spark, folder)
    return [name for entry in system.listStatus(found) if (name := entry.getPath().getName()).startswith(prefix)]


_copies: ContextVar[list[str] | None] = ContextVar("copies", default=None)


def copy_path(spark: SparkSession, purpose: str) -> str:
    """As ``scratch_path``, for a copy that ``deleting_copies`` deletes if the caller uses it."""
    path = scratch_path(spark, purpose)
    copies = _copies.get()
    if copies is not None:
        copies.append(path)
    return path


@contextmanager
def deleting_copies(spark: SparkSession) -> Iterator[None]:
    """Delete the copies made inside the block, by this thread, at its end. Results that read them must be written by then."""
    made: list[str] = []
    before = _copies.set(made)
    try:
        yield
    finally:
        _copies.reset(before)
        for copy in made:
            system, path = _file_system(spark, copy)
            system.delete(path, True)
