"""Spark session setup, shared work folders, and helpers for moving data to and from the driver."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tallyfit.errors import SizeLimitError, StorageError

T = TypeVar("T")
R = TypeVar("R")

CONCURRENT_JOBS = 8
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, so Spark should split them for very wide models.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A study runs more small query plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the call site of each column expression costs several round trips to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_folder_lock = threading.Lock()
_write_session_cache: WeakKeyDictionary[SparkSession, tuple[dict, SparkSession]] = (
    WeakKeyDictionary()
)
_new_folders: ContextVar[list[str]] = ContextVar("new_folders")


def get_session(
    master: str | None = None, settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create the library's SparkSession. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("tallyfit").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not folder:
            if not sc.master.startswith("local"):
                raise StorageError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="tallyfit-")
        if not checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    _new_folders.get([]).append(path)
    return path


@contextmanager
def noting_work_folders() -> Iterator[list[str]]:
    """Yield a list that tracks the work folders allocated by this thread within the context."""
    token = _new_folders.set([])
    try:
        yield _new_folders.get()
    finally:
        _new_folders.reset(token)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _clone_session(spark: SparkSession, settings: Mapping[str, Any]) -> SparkSession:
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in settings.items():
        if defaults.get(key) != value:
            session.conf.set(key, value)
    return session


def bind_to_session(df: DataFrame, target_session: SparkSession) -> DataFrame:
    """Return ``df`` bound to another session, so that it runs with that session's settings."""
    view_name = f"tallyfit_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return target_session.table(
            f"{target_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        df.sparkSession.catalog.dropGlobalTempView(view_name)


def with_settings(df: DataFrame, settings: Mapping[str, Any]) -> DataFrame:
    """Return ``df`` bound to a clone of its session, with ``settings`` applied as overrides.

    The caller's session is not modified, so concurrently planned jobs are unaffected.
    """
    return bind_to_session(
        df, _clone_session(df.sparkSession, {**df.sparkSession.conf.getAll, **settings})
    )


def _get_write_session(spark: SparkSession) -> SparkSession:
    """Return a session for writes, with shuffle file cleanup enabled.

    Iterative jobs write many small tables, so it is cached until the caller's settings change.
    """
    settings = spark.conf.getAll | _SHUFFLE_CLEANUP_SETTINGS
    cached_settings, session = _write_session_cache.get(spark, (None, None))
    if cached_settings != settings:
        session = _clone_session(spark, settings)
        _write_session_cache[spark] = settings, session
    return session


def write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new Parquet table, free its shuffle files immediately, and read it back."""
    writer = bind_to_session(df, _get_write_session(df.sparkSession)).write.partitionBy(
        *partition_by
    )
    writer.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder so that it survives executor loss.

    Unlike a checkpoint, the result is compressed and supports column pruning.
    """
    return write_and_reload(df, new_work_folder(df.sparkSession, prefix))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the context and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


class RowCounter:
    """Counts rows by observing the first job that reads ``rows``, avoiding a separate scan."""

    def __init__(self, df: DataFrame) -> None:
        self._df, self._seen = df, Observation()
        self.rows = df.observe(self._seen, expr("count(*) AS n"))

    def count(self, expected: int) -> int:
        """Return the row count. Call this after a job has read ``rows`` in the original session.

        Upstream of a shuffle, Spark double-counts the rows of retried tasks and drops the metric
        if the shuffle is empty. Any result other than ``expected`` therefore falls back to a scan.
        """
        with suppress(Py4JJavaError):
            if self._seen.get == {"n": expected}:
                return expected
        return self._df.count()


def fetch(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table. Exceeding ``max_rows`` raises instead of truncating."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise SizeLimitError(f"more than {max_rows:,} {description}")
    return table


def create_local_df(
    spark: SparkSession,
    records: Sequence[Mapping[str, Any]],
    column_types: Mapping[str, pa.DataType],
) -> DataFrame:
    """Create a small DataFrame from records on the driver. NaN and missing fields become NULL."""
    columns = {
        name: pa.array(
            [record.get(name) for record in records], dtype, from_pandas=True
        )
        for name, dtype in column_types.items()
    }
    return spark.createDataFrame(pa.table(columns))


def run_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run a Spark action for each item in a thread pool to improve cluster utilization."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
