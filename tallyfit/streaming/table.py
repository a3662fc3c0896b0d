"""A versioned Parquet table with exactly-once writes from streaming micro-batches (increments)."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from tallyfit.errors import StorageError
from tallyfit.session import cached
from tallyfit.sources.folder import Folder

MIN_PARTS_TO_COMPACT = 8


class MergeRule(NamedTuple):
    """Deduplication rule: per key, keep the row with the highest ``newest_by`` and sum ``summed``."""

    keys: Sequence[str]
    newest_by: Sequence[str]
    summed: Sequence[str] = ()

    def apply(self, rows: DataFrame) -> DataFrame:
        """Merge to one row per key. The merge is associative, so it can be applied incrementally."""
        rule_cols = (*self.keys, *self.newest_by, *self.summed)
        record = struct(
            *self.newest_by, *(name for name in rows.columns if name not in rule_cols)
        )
        sum_exprs = (F.sum(name).alias(name) for name in self.summed)
        merged_df = rows.groupBy(*self.keys).agg(
            F.max(record).alias("_newest"), *sum_exprs
        )
        return merged_df.select(*self.keys, "_newest.*", *self.summed)


class _TableVersion(NamedTuple):
    increment: int
    parts: dict[str, int]
    """The table's data directories, oldest first, mapped to their sizes in bytes."""
    schema: dict | None
    rule: Sequence | None

    @property
    def listing(self) -> str:
        return f"versions/{self.increment:012d}.json"

    def includes(self, increment: int) -> bool:
        """Return whether the micro-batch is already committed.

        Only the last one can be replayed. An earlier ID means checkpoint data was lost and raises.
        """
        if increment < self.increment:
            raise StorageError(
                f"the table is at increment {self.increment}, ahead of its stream"
            )
        return increment == self.increment

    def due_for_compaction(self) -> list[str]:
        """Return the longest suffix of parts whose oldest part is no larger than the rest combined.

        A part is therefore rewritten only after at least as much newer data has arrived, so the
        number of parts grows logarithmically with the table size.
        """
        names = list(self.parts)
        sizes = list(self.parts.values())
        start_indices = range(len(names) - MIN_PARTS_TO_COMPACT + 1)
        return next(
            (names[i:] for i in start_indices if sizes[i] <= sum(sizes[i + 1 :])), []
        )


class StoredTable:
    """A table of Parquet directories (parts), with a manifest of the active parts per micro-batch.

    Each micro-batch writes a new part and then its manifest, so commits are atomic for readers.
    After a restart, the micro-batch is reprocessed if its manifest is missing and skipped otherwise.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._written: dict[str, list[str]] = {}

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        version = self._current()
        if version.schema is None:
            raise StorageError(
                f"no increment has been stored in {self._folder.path('')}"
            )
        df = self._read(list(version.parts), version)
        return MergeRule(*version.rule).apply(df) if len(version.parts) > 1 else df

    def replace(self, df: DataFrame, increment: int) -> None:
        """Overwrite the table with ``df``."""
        version = self._current()
        if version.includes(increment):
            # A replayed micro-batch must still be executed so that Spark commits the stream's state.
            df.write.mode("overwrite").format("noop").save()
        else:
            self._commit(df, increment, list(version.parts), version)

    def upsert(self, rows: DataFrame, increment: int, rule: MergeRule) -> None:
        """Upsert rows at a cost that scales with the input size rather than the table size.

        Rows are deduplicated and appended, and ``read`` merges keys that span several parts
        (merge-on-read). Periodically, the latest parts are compacted together with the new rows
        into files range-partitioned by key.
        """
        version = self._current()
        if version.includes(increment):
            return
        if parts_to_compact := version.due_for_compaction():
            with cached(
                rule.apply(self._read(parts_to_compact, version).unionByName(rows))
            ) as merged_df:
                self._commit(
                    merged_df.orderBy(*rule.keys),
                    increment,
                    parts_to_compact,
                    version,
                    rule,
                )
        else:
            self._commit(rule.apply(rows), increment, [], version, rule)

    def superseded(self) -> list[str]:
        """Return the directories whose files are no longer referenced by the table.

        A run only deletes superseded files that it wrote itself. Files from earlier runs are left
        for the table owner to clean up, since only they know whether readers still use them.
        """
        version = self._current()
        older_parts = (
            name
            for name in self._folder.names("data")
            if name < _part_path(version.increment)
        )
        unreferenced_parts = (name for name in older_parts if name not in version.parts)
        return [
            self._folder.path(name)
            for name in unreferenced_parts
            if self._folder.names(name, ".parquet")
        ]

    def _current(self) -> _TableVersion:
        manifests = self._folder.names("versions", ".json")
        if not manifests:
            return _TableVersion(-1, {}, None, None)
        return _TableVersion(**json.loads(self._folder.read_text(manifests[-1])))

    def _read(self, parts: Sequence[str], version: _TableVersion) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(*map(self._folder.path, parts))

    def _commit(
        self,
        df: DataFrame,
        increment: int,
        replaced_parts: Sequence[str],
        previous_version: _TableVersion,
        rule: MergeRule | None = None,
    ) -> None:
        new_part = _part_path(increment)
        df.write.mode("overwrite").parquet(self._folder.path(new_part))
        parts = {
            name: size
            for name, size in previous_version.parts.items()
            if name not in replaced_parts
        }
        parts[new_part] = self._folder.size(new_part)
        version = _TableVersion(increment, parts, df.schema.jsonValue(), rule)
        self._folder.create_text(version.listing, json.dumps(version._asdict()))
        self._written[new_part] = self._folder.names(new_part, ".parquet")
        self._written[version.listing] = [version.listing]
        self._remove_own_files_except(previous_version, version)

    def _remove_own_files_except(self, *versions: _TableVersion) -> None:
        """Delete files written by this run, except those in ``versions``, which readers may still use."""
        in_use = {
            name for version in versions for name in (*version.parts, version.listing)
        }
        for name in self._written.keys() - in_use:
            for file in self._written.pop(name):
                self._folder.remove_file(file)


def _part_path(increment: int) -> str:
    return f"data/{increment:012d}"
