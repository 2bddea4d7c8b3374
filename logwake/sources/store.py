"""Partitioned Parquet tables with atomic multi-table commits.

Overwriting Parquet in place loses data if the job fails between the delete and the rename. Instead,
every write goes to a new directory, and a small versioned manifest, written last, lists the current
directories. An interrupted job leaves the previous manifest in effect, and no data is ever deleted.

    <folder>/<table>/<write id>/part=<partition>/*.parquet
    <folder>/_manifests/<version>.json

A store supports a single writer and any number of concurrent readers.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StructType

from logwake.sources.folders import Folder

NULL_PARTITION = "none"
MAX_PARTITION_FOLDERS = 64

_PARTITION_COLUMN = "part"

# Table name -> partition name -> data directories.
Layout = dict[str, dict[str, list[str]]]


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    ``partition_by`` is a low-cardinality SQL expression, such as a date; data is read and replaced
    by partition. ``key`` lists the columns that identify a row in an upsert.
    ``combine`` optionally aggregates appended rows during compaction.
    """

    name: str
    schema: str
    partition_by: str | None = None
    key: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names

    def partition(self) -> Column:
        """Return an expression for each row's partition name."""
        value = expr(self.partition_by or "NULL").cast("string")
        return coalesce(value, lit(NULL_PARTITION))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition names of the rows in ``df``."""
        return {name for (name,) in df.select(self.partition()).distinct().collect()}


class Store:
    """A snapshot of a directory's tables at the latest commit, plus this instance's own changes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._manifests = self._folder / "_manifests"
        names = [name for name in self._manifests.names() if name.endswith(".json")]
        self.version = max(
            (int(name.removesuffix(".json")) for name in names), default=0
        )
        manifest = self._manifest(self.version) if self.version else {}
        self._tables: Layout = manifest.get("tables", {})
        self.last_batch: int = manifest.get("last_batch", -1)

    def partitions(self, table: Table) -> set[str]:
        """Return the names of the table's non-empty partitions."""
        return set(self._tables.get(table.name, {}))

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table, pruning the scan to ``partitions`` if given."""
        layout = self._tables.get(table.name, {})
        names = sorted(layout if partitions is None else set(partitions))
        return self._read(
            table, [path for name in names for path in layout.get(name, [])]
        )

    def append(self, table: Table, df: DataFrame, shuffle: bool = True) -> None:
        """Append rows, first compacting small directories in partitions that have too many."""
        layout = self._tables.get(table.name, {})
        fragmented = [
            name for name in layout if len(layout[name]) >= MAX_PARTITION_FOLDERS
        ]
        if to_compact := {
            path for name in fragmented for path in self._small_folders(layout[name])
        }:
            self.replace(
                table,
                table.combine(self._read(table, sorted(to_compact))),
                partitions=(),
            )
            for name in fragmented:
                layout[name] = [path for path in layout[name] if path not in to_compact]
        self.replace(table, df, partitions=(), shuffle=shuffle)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        shuffle: bool = True,
    ) -> None:
        """Overwrite the given partitions, or by default the whole table, with ``df``.

        Disable ``shuffle`` if all rows belong to one partition.
        """
        new_paths = self._write(table, df, shuffle)
        layout = self._tables.setdefault(table.name, {})
        for name in list(layout if partitions is None else partitions):
            layout.pop(name, None)
        for name, path in new_paths.items():
            layout.setdefault(name, []).append(path)

    def upsert(self, table: Table, df: DataFrame, keep: Column | None = None) -> None:
        """Upsert rows by key, rewriting only the affected partitions.

        The key must determine the partition. Rows that fail the ``keep`` predicate act as deletes.
        ``df`` is evaluated several times, so it should be cached or cheap to recompute.
        """
        affected = table.partitions_of(df)
        join_condition = [expr(f"stored.{name} <=> given.{name}") for name in table.key]
        existing = self.read(table, affected).alias("stored")
        unchanged = existing.join(df.alias("given"), join_condition, "left_anti")
        upserts = df if keep is None else df.filter(keep)
        self.replace(
            table, unchanged.unionByName(upserts.select(table.columns)), affected
        )

    def accumulate(self, table: Table, df: DataFrame) -> None:
        """Upsert rows by key, adding their non-key columns to the stored values."""
        affected = table.partitions_of(df)
        sums = [
            F.sum(name).alias(name) for name in table.columns if name not in table.key
        ]
        combined = self.read(table, affected).unionByName(df.select(table.columns))
        self.replace(table, combined.groupBy(*table.key).agg(*sums), affected)

    def revise(self, table: Table, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, in a table without duplicates.

        Only partitions with deleted rows are rewritten, and new rows are appended. Both inputs are
        evaluated several times, so they should be cached or cheap to recompute.
        """
        old_df = old_df.select(table.columns)
        new_df = new_df.select(table.columns)
        deletes = old_df.subtract(new_df)
        if affected := table.partitions_of(deletes):
            self.replace(table, self.read(table, affected).subtract(deletes), affected)
        self.append(table, new_df.subtract(old_df))

    def commit(self, batch_id: int | None = None) -> None:
        """Atomically publish all changes to new readers, recording ``batch_id`` if given."""
        self.version += 1
        if batch_id is not None:
            self.last_batch = batch_id
        manifest = {
            "version": self.version,
            "last_batch": self.last_batch,
            "tables": self._tables,
        }
        self._manifests.publish_text(f"{self.version}.json", json.dumps(manifest))

    def superseded(self) -> list[str]:
        """List the directories from earlier commits that no table references any more.

        They are safe to delete once all readers that started before the last commit have finished.
        """
        old_paths = set()
        for version in range(1, self.version):
            old_paths |= _referenced_folders(self._manifest(version)["tables"])
        return [
            f"{self._folder}/{path}"
            for path in sorted(old_paths - _referenced_folders(self._tables))
        ]

    def _manifest(self, version: int) -> dict:
        return json.loads(self._manifests.read_text(f"{version}.json"))

    def _read(self, table: Table, paths: list[str]) -> DataFrame:
        root = str(self._folder)
        return self._spark.read.schema(table.schema).parquet(
            *(f"{root}/{path}" for path in paths)
        )

    def _small_folders(self, paths: list[str]) -> list[str]:
        """Select directories to compact, skipping the largest while it exceeds the rest combined.

        This limits write amplification: a rewrite should double the size of a row's directory.
        """
        sizes = {path: (self._folder / path).size() for path in paths}
        to_compact = sorted(paths, key=sizes.get)
        while len(to_compact) > 2 and sizes[to_compact[-1]] > sum(
            map(sizes.get, to_compact[:-1])
        ):
            to_compact.pop()
        return to_compact

    def _write(self, table: Table, df: DataFrame, shuffle: bool) -> dict[str, str]:
        """Write ``df`` to a new directory and return a mapping of partition name to path."""
        path = f"{table.name}/{uuid.uuid4().hex}"
        target = self._folder / path
        # The union moves the write to the store's session. A micro-batch's session has AQE
        # disabled, so it could neither rebalance nor split a skewed join key.
        df = self._read(table, []).union(df.to(StructType.fromDDL(table.schema)))
        df = df.withColumn(_PARTITION_COLUMN, table.partition())
        if shuffle and table.partition_by:
            # Rebalance to write one file per small partition and spread large ones across tasks.
            df = df.hint("rebalance", _PARTITION_COLUMN)
        df.write.partitionBy(_PARTITION_COLUMN).parquet(str(target))
        prefix = f"{_PARTITION_COLUMN}="
        return {
            unquote(name.removeprefix(prefix)): f"{path}/{name}"
            for name in target.names()
            if name.startswith(prefix)
        }


def _referenced_folders(layout: Layout) -> set[str]:
    return {
        path for table in layout.values() for paths in table.values() for path in paths
    }
