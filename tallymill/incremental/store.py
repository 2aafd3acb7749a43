"""A store of Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A commit then publishes a small versioned JSON manifest listing
each table's folders. An interrupted load leaves only unreferenced folders, so readers still see
the previous snapshot and the load can safely be retried.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.errors import ConcurrentCommitError, ForeignStoreError
from tallymill.filesystem import Location, PathLike

# Maximum number of folders per table before `Store.compact` merges the most recent ones.
MAX_FOLDERS = 16

Rewrite = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    name: str
    schema: str
    # Date column used to partition the table by day.
    day_column: str | None = None
    # Merge function that reduces rows to one per key; used by `Store.upsert`.
    fold: Rewrite | None = None


@dataclass
class CommitState:
    """The contents of a commit manifest."""

    version: int = 0
    # Data folders per table, oldest first, relative to the table path.
    folders: dict[str, list[str]] = field(default_factory=dict)
    # IDs of the batch loads already processed for each table.
    loads: dict[str, list[str]] = field(default_factory=dict)
    # Writer settings that readers also need.
    settings: dict[str, float] = field(default_factory=dict)
    # The writing stream's ID, its last batch ID, and any of its writes invalidated by a crash.
    stream_id: str | None = None
    last_batch: int = -1
    abandoned: list[str] = field(default_factory=list)


class Store:
    """A store's latest snapshot plus uncommitted changes. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: PathLike) -> None:
        self.spark = spark
        self.root = str(Location(spark, root))
        version = self._latest_version()
        self.state = (
            CommitState(**json.loads(self._record(version).read_text()))
            if version
            else CommitState()
        )

    def folders(self, table: Table, days: Iterable[date] | None = None) -> list[str]:
        """Return the table's data folders, optionally limited to the partitions for `days`."""
        folders = self.state.folders.get(table.name, [])
        if days is None:
            return folders
        partition_values = {day.isoformat() for day in days}
        return [
            folder
            for folder in folders
            if folder.rpartition("=")[2] in partition_values
        ]

    def read(self, table: Table, days: Iterable[date] | None = None) -> DataFrame:
        """Read the table, or only the partitions for `days`. An unwritten table reads as empty."""
        folders = self.folders(table, days)
        rows = self._scan(table, folders)
        return table.fold(rows) if table.fold and len(folders) > 1 else rows

    def append(self, table: Table, rows: DataFrame) -> None:
        self._exchange(table, [], rows)

    def replace(
        self, table: Table, rows: DataFrame, days: Iterable[date] | None = None
    ) -> None:
        """Overwrite the table, or only the partitions for `days`, with `rows`."""
        self._exchange(table, self.folders(table, days), rows)

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Merge `rows`, which must have unique keys, into the table using its `fold` function.

        Rows are appended and merged on read until the next compaction, so a small update
        does not require rewriting the table.
        """
        self.append(table, rows)
        self.compact(table, table.fold)

    def compact(self, table: Table, rewrite: Rewrite) -> None:
        """Merge the most recent folders into one using `rewrite` once `MAX_FOLDERS` is exceeded.

        An older folder is skipped while it is larger than all newer folders combined, so each
        row is rewritten only a logarithmic number of times.
        """
        folders = self.folders(table)
        if len(folders) <= MAX_FOLDERS:
            return
        sizes = [
            Location(self.spark, self._path(table, folder)).size() for folder in folders
        ]
        start = 0
        while start < len(folders) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        self._exchange(
            table, folders[start:], rewrite(self._scan(table, folders[start:]))
        )

    def claim_load(self, table: Table, load_id: str) -> bool:
        """Return whether `load_id` is new to the table. The next commit marks it processed."""
        processed_loads = self.state.loads.setdefault(table.name, [])
        if load_id in processed_loads:
            return False
        processed_loads.append(load_id)
        return True

    def claim_batch(self, stream_id: str, batch_id: int) -> bool:
        """Return whether the micro-batch is new. The next commit marks it processed."""
        if self.state.stream_id not in (None, stream_id):
            raise ForeignStoreError(
                f"{self.root} was filled by a stream with another checkpoint"
            )
        if batch_id <= self.state.last_batch:
            return False
        self.state.stream_id, self.state.last_batch = stream_id, batch_id
        return True

    def commit(self) -> None:
        """Atomically commit all pending changes and claims."""
        self.state.version += 1
        manifest = self._record(self.state.version)
        if not manifest.publish_text(json.dumps(asdict(self.state))):
            raise ConcurrentCommitError(f"another writer committed {manifest} first")

    def unused_folders(self, table: Table) -> list[str]:
        """List folders unreferenced by this snapshot, for a retention job to delete between loads.

        The store never deletes data itself, since a reader may still be using an older snapshot.
        """
        referenced = set(self.folders(table))
        all_folders = self._leaf_folders(table, "write=*")
        return [
            self._path(table, folder)
            for folder in all_folders
            if folder not in referenced
        ]

    def _record(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/commits/{version:012}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; contiguous versions need no listing."""
        upper_bound = 1
        while self._record(upper_bound).exists():
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates, True, key=lambda v: not self._record(v).exists()
        )

    def _path(self, table: Table, folder: str = "") -> str:
        return f"{self.root}/{table.name}/{folder}"

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(table.schema)
        reader = reader.option("basePath", self._path(table)) if folders else reader
        return _cast_to_schema(
            reader.parquet(*(self._path(table, folder) for folder in folders)), table
        )

    def _exchange(self, table: Table, old_folders: list[str], rows: DataFrame) -> None:
        """Write `rows` to a new folder that replaces `old_folders` in the pending state."""
        new_folder = generate_write_folder_name()
        rows = _cast_to_schema(rows, table)
        if table.day_column:
            # Rebalance to write one file per small partition and split large ones across tasks.
            rows = rows.hint("rebalance", table.day_column)
        rows.write.parquet(self._path(table, new_folder), partitionBy=table.day_column)
        replaced = set(old_folders)
        retained = [folder for folder in self.folders(table) if folder not in replaced]
        self.state.folders[table.name] = retained + self._leaf_folders(
            table, new_folder
        )

    def _leaf_folders(self, table: Table, write_glob: str) -> list[str]:
        pattern = (
            f"{write_glob}/{table.day_column}=*" if table.day_column else write_glob
        )
        paths = Location(self.spark, self._path(table, pattern)).matches()
        return [path.removeprefix(self._path(table)) for path in paths]


def generate_write_folder_name() -> str:
    """Generate a unique partition-style folder name, so Spark can scan several writes at once."""
    return f"write=w{uuid.uuid4().hex}"


def collect_distinct_days(rows: DataFrame, day_column: str = "day") -> list[date]:
    """Return the sorted distinct days in `rows`. Safe to collect, as dates have low cardinality."""
    return sorted(row[0] for row in rows.select(day_column).distinct().collect())


def _cast_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    schema = StructType.fromDDL(table.schema)
    return rows.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()})" for f in schema)
    )
