"""Spark session helpers and shared temporary storage for intermediate results.

Intermediate results are written to shared storage, never kept on executors, so jobs tolerate executor loss.
"""

import atexit
import os
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from wakeline import storage

Location = str | os.PathLike

_run_dirs: dict[str, storage.ManagedFolder] = {}
_run_dirs_lock = Lock()
_step_dir: ContextVar[str | None] = ContextVar("step_folder", default=None)


def build_session(
    app_name: str = "wakeline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the recommended config. The library also works with any other session."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.compress", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark config values within the context and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def qualify_path(spark: SparkSession, location: Location) -> str:
    """Return the fully qualified path, including scheme and authority, as Spark would resolve it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(location))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory (``spark.checkpoint.dir``), which may be unset only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="wakeline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return qualify_path(spark, shared_dir)


def _get_run_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _run_dirs_lock:
        if app_id not in _run_dirs:
            _run_dirs[app_id] = storage.ManagedFolder(get_shared_dir(spark), "wakeline")
            atexit.register(_run_dirs[app_id].remove)
    return _run_dirs[app_id].path


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path in the shared directory.

    Data written there is deleted at process exit, or when the enclosing :func:`temporary_work` context exits.
    """
    return f"{_step_dir.get() or _get_run_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """Delete the temporary tables created in this context on exit. Streaming jobs need this for each micro-batch."""
    with storage.ManagedFolder(_get_run_dir(spark), "step") as step_dir:
        token = _step_dir.set(step_dir)
        try:
            yield
        finally:
            _step_dir.reset(token)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a large result or iteration state to Parquet and read it back, to compute it once and allow scan pruning.

    To keep the table after a :func:`temporary_work` context exits, pass a :func:`new_temp_path` created before it.
    """
    path = path or new_temp_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute a report DataFrame once and store it as a reliable checkpoint.

    This is faster than :func:`materialize`, but unsuitable for iterative algorithms: a checkpoint inherits its plan's
    size estimate, which every join multiplies, until query planning takes longer than execution.
    """
    _get_run_dir(rows.sparkSession)
    return rows.checkpoint()
