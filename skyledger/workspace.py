"""Shared storage for intermediate results, so that they survive executor loss."""

import copy
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FOLDER_LOCK = threading.Lock()

# Folders created in the innermost active ``scratch_scope``.
_scratch_folders: ContextVar[list["TemporaryFolder"]] = ContextVar("scratch_scope")


class SharedPath:
    """A path on any file system that the session can access (HDFS, an object store, a mount)."""

    def __init__(self, spark: SparkSession, path: str):
        raw_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self.file_system = raw_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.hadoop_path = self.file_system.makeQualified(raw_path)

    def __str__(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self.hadoop_path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        child = copy.copy(self)
        child.hadoop_path = self.hadoop_path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        entries = self.file_system.listStatus(self.hadoop_path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size of this file or folder in bytes, or 0 if it does not exist."""
        if not self.exists():
            return 0
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def touch(self) -> None:
        """Create a marker file. It is empty, so it cannot be partially written."""
        self.file_system.create(self.hadoop_path, True).close()


class TemporaryFolder:
    """A new, uniquely named folder under ``parent``. The library only deletes these folders."""

    def __init__(self, parent: SharedPath, prefix: str):
        self.path = parent / make_unique_name(prefix)
        self._files = parent.file_system
        self.path.make_folder()

    def remove(self, first: str | None = None) -> None:
        """Recursively delete the folder, starting with the file named by ``first``, if given."""
        if first:
            self._files.delete((self.path / first).hadoop_path, False)
        self._files.delete(self.path.hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._files.deleteOnExit(self.path.hadoop_path)


def get_shared_root(spark: SparkSession) -> str:
    """The library's folder under ``spark.checkpoint.dir``, which only a local session may lack."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        with _LOCAL_FOLDER_LOCK:
            root = _get_local_folder().name
    return f"{root.rstrip('/')}/skyledger"


@cache
def _get_local_folder() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for shared storage. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="skyledger-", ignore_cleanup_errors=True)


def make_unique_name(prefix: str) -> str:
    """Generate a table, view or folder name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a path in shared storage that is unique across runs."""
    return f"{get_shared_root(spark)}/{make_unique_name(prefix)}"


def resolve_output_path(spark: SparkSession, folder: str | None, name: str) -> str:
    """Return ``<folder>/<name>``, or a unique path in shared storage if no folder is given."""
    return f"{folder}/{name}" if folder else make_unique_path(spark, name)


def save(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_once(rows: DataFrame, path: str) -> DataFrame:
    """Like ``save``, but reuse the existing table if an earlier run finished writing it."""
    completion_marker = SharedPath(rows.sparkSession, f"{path}/_COMPLETE")
    if completion_marker.exists():
        return rows.sparkSession.read.schema(rows.schema).parquet(path)
    saved_df = save(rows, path)
    completion_marker.touch()
    return saved_df


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder in shared storage, deleted when its ``scratch_scope`` or the application exits."""
    folder = TemporaryFolder(SharedPath(spark, get_shared_root(spark)), prefix)
    folder.remove_at_exit()
    _scratch_folders.get([]).append(folder)
    return str(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the ``with`` block's scratch folders on exit. Results must be written elsewhere."""
    folders: list[TemporaryFolder] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in a scratch folder and read it back.

    Downstream queries get column pruning and accurate size statistics, and nothing is recomputed
    if an executor is lost.
    """
    return save(rows, create_scratch_folder(rows.sparkSession, prefix))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Partitions lost by an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
