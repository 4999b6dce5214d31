"""Read and write binary files on shared storage from Spark tasks.

Each task attempt writes uniquely named files and reports them in rows that Spark commits. The resulting
table therefore lists exactly the files written by successful attempts. Files are never renamed or
overwritten, and orphan files left by a lost executor are never read.
"""

from __future__ import annotations

import posixpath
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext


def generate_file_name(file_index: int, extension: str) -> str:
    """Generate a unique file name for this task attempt. Names sort by partition ID, then by ``file_index``."""
    return f"{TaskContext.get().partitionId():08}-{file_index:05}-{uuid.uuid4().hex[:16]}.{extension}"


def create_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_uri(uri)
    fs.create_dir(posixpath.dirname(path))
    return fs.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
