"""Direct file I/O from Spark tasks, on any file system that PyArrow supports.

Paths must come from ``Folder.location`` so that tasks resolve them to the same location as Spark.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and the path within it."""
    scheme, separator, remainder = path.partition(":/")
    if not separator:
        raise ValueError(
            f"{path} names no file system, so each machine would use its own disk"
        )
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(remainder, '/:@')}"
    )


def memory_map_file(path: str) -> pa.Buffer:
    """Return a file's bytes, memory-mapping local files so workers on a node share one copy."""
    filesystem, fs_path = resolve_filesystem(path)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(fs_path) if is_local else filesystem.open_input_file(fs_path)
    ) as file:
        return file.read_buffer(file.size())


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write via a temporary file and rename, so a failed task leaves no partial ``path``."""
    filesystem, fs_path = resolve_filesystem(path)
    folder = posixpath.dirname(fs_path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, fs_path)


def read_parquet(path: str, columns: list[str]) -> pa.Table:
    """Read the given columns from a single Parquet file."""
    with open_file(path) as file:
        return pq.ParquetFile(file).read(columns, use_threads=False)


def write_parquet(path: str, table: pa.Table) -> None:
    """Write a single Parquet file, with encodings for repeated numbers and unique byte strings."""
    primitive_columns = [
        field.name for field in table.schema if pa.types.is_primitive(field.type)
    ]
    binary_encodings = {
        name: "DELTA_LENGTH_BYTE_ARRAY"
        for name in table.column_names
        if name not in primitive_columns
    }
    encoding_options = {
        "use_dictionary": primitive_columns,
        "column_encoding": binary_encodings,
    }
    with create_file(path) as file:
        pq.write_table(
            table, file, compression="zstd", write_statistics=False, **encoding_options
        )
