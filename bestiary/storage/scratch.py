"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is put there survives the loss of any executor. It lies in a subfolder that this application
made for itself, and that goes when the application ends.
"""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bestiary.storage.folder import Folder

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_application_folders: dict[tuple[str, str], str] = {}
_folder_creation_lock = Lock()
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_current_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize ``rows`` as a scratch table to truncate lineage and provide size statistics.

    ``options`` are passed to the Parquet writer.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and have Spark clean up the shuffle files immediately.

    Use this for steps that shuffle as much data as they read but produce a much smaller result.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, True)
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created in this context on exit, as long-running streams require."""
    with Folder(spark, application_folder(spark)).temporary(
        "scope"
    ) as folder, _use_scope_folder(folder):
        yield


class RollingCheckpoint:
    """Checkpoint each step of a long job, retaining only the latest result to bound storage use."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = Folder(spark, _current_folder(spark))
        self._remove_previous: Callable[[], object] = lambda: None

    def store(self, step: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Materialize ``step(*args)``, replacing the previous checkpoint.

        The previous checkpoint and any scratch tables created by ``step`` are deleted and can no
        longer be read. The latest successful checkpoint is retained, even if a later step fails.
        """
        with scratch_scope(self._spark):
            df = step(*args)
            folder, cleanup = self._folder.disposable("relay")
            with _use_scope_folder(folder):
                checkpoint_df = materialize_and_release(df)
        self._remove_previous()
        self._remove_previous = cleanup
        return checkpoint_df


def application_folder(spark: SparkSession) -> str:
    """Return the application-scoped scratch directory, creating it on first use."""
    shared_root = _shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_root)
    with _folder_creation_lock:
        if cache_key not in _application_folders:
            _application_folders[cache_key] = Folder(
                spark, shared_root
            ).create_until_exit("bestiary")
        return _application_folders[cache_key]


def _current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or application_folder(spark)


@contextmanager
def _use_scope_folder(folder: str) -> Iterator[None]:
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()
