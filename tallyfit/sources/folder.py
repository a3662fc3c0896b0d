"""Basic file operations on any file system that Spark supports.

PySpark does not expose the Hadoop FileSystem API, so JVM gateway access is confined to this module.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyfit.errors import StorageError
from tallyfit.session import noting_work_folders, write_and_reload, new_work_folder


class Folder:
    """A folder whose contents are addressed by relative paths."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._new_path(root).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        """Return the full path of ``name``."""
        return f"{self._root}/{name}"

    def location(self) -> str:
        """Return the folder's resolved, fully qualified path, even if it does not exist yet.

        Spark resolves paths without a scheme against its default file system and follows ViewFs
        mount tables. Tasks that open files directly have access to neither.
        """
        path = self._files.makeQualified(self._new_path(self._root or "/"))
        missing_segments = []
        while not self._files.exists(path):
            path, missing_segments = path.getParent(), [
                path.getName(),
                *missing_segments,
            ]
        return "/".join(
            [self._files.resolvePath(path).toString().rstrip("/"), *missing_segments]
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at the root path."""
        return self._files.exists(self._new_path(self._root))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        if not self._files.mkdirs(self._new_path(self._root)):
            raise StorageError(f"could not create {self._root}")

    def names(self, subfolder: str, suffix: str = "") -> list[str]:
        """List the sorted relative paths of the entries in ``subfolder`` that end in ``suffix``.

        Returns an empty list if the subfolder does not exist.
        """
        path = self._new_path(self.path(subfolder))
        statuses = self._files.listStatus(path) if self._files.exists(path) else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(f"{subfolder}/{name}" for name in names if name.endswith(suffix))

    def size(self, name: str) -> int:
        """Return the total size of a subfolder in bytes."""
        return self._files.getContentSummary(
            self._new_path(self.path(name))
        ).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._new_path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._new_path(self.path(name + ".draft"))
        stream = self._files.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._new_path(self.path(name))):
            raise StorageError(f"could not create {self.path(name)}")

    def remove_file(self, name: str) -> None:
        """Delete a single file (non-recursive)."""
        self._files.delete(self._new_path(self.path(name)), False)

    def _remove(self) -> None:
        self._files.delete(self._new_path(self._root), True)


def write_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], path: str
) -> DataFrame:
    """Write the result of ``build_df`` to a new path, then delete the work folders it created."""
    if Folder(spark, path).exists():
        raise StorageError(f"{path} already exists")
    with noting_work_folders() as work_folders:
        result_df = write_and_reload(build_df(), path)
    for folder in work_folders:
        Folder(spark, folder)._remove()
    return result_df


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Run ``write_with_cleanup`` with a new output path under the shared folder."""
    return write_with_cleanup(spark, build_df, new_work_folder(spark, prefix))
