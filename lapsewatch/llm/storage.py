"""File I/O for Spark tasks on any filesystem that PyArrow supports.

Each task attempt writes to a unique file name, and a Parquet manifest committed by Spark lists the
valid files. A failed attempt can leave an orphaned file, but never corrupts a committed one.
"""

import os
import uuid

import pyarrow as pa
from pyarrow import fs


def attempt_file_name(stem: str) -> str:
    """Return a file name unique to this task attempt."""
    return f"{stem}-{uuid.uuid4().hex[:16]}"


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    filesystem, resolved_path = _resolve_filesystem(path)
    filesystem.create_dir(resolved_path.rpartition("/")[0])
    return filesystem.open_output_stream(
        resolved_path, compression=None, buffer_size=2**20
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


def read_bytes(path: str) -> bytes:
    """Read a small file fully into memory."""
    with open_file(path) as file:
        return file.read()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), os.path.abspath(path)
