"""Direct file I/O from Spark tasks, on storage shared by all executors.

Each task attempt writes uniquely named files and emits their paths as rows. Spark commits the rows
of exactly one attempt to the folder's manifest, so files from failed or duplicate attempts are
never listed and stay invisible to readers that use the manifest.
"""

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

_SCHEME_AND_PATH = re.compile(r"(\w+):(?://([^/]*))?(/.*)", re.DOTALL)

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def create_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file in ``folder`` and return its path and output stream."""
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return path, filesystem.open_output_stream(fs_path, compression=None)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def write_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Commit and return a manifest with one row per file. Fails if ``folder`` already has one."""
    files.write.parquet(f"{folder}/manifest")
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of ``folder``, which lists the ``path`` of each committed file."""
    return spark.read.parquet(f"{folder}/manifest")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    uri_match = _SCHEME_AND_PATH.fullmatch(path)
    if not uri_match:
        return fs.LocalFileSystem(), path
    scheme, authority, uri_path = uri_match.groups("")
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, root.rstrip("/") + uri_path
