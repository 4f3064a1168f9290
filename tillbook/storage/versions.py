"""Versioned table sets with atomic multi-table commits.

Spark writes each change to its own folder, ``data/<id>/``. The change is committed by renaming a small
manifest, ``versions/<number>.json``, into place. The manifest lists the folders that make up each table.
Files are never overwritten, so readers keep a consistent snapshot, and output from an aborted run is
never referenced by a manifest. Assumes a single writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.errors import StoreError
from tillbook.operators.joins import join_on
from tillbook.session import create_literal_df
from tillbook.storage.formats import read_options, write_options
from tillbook.storage.paths import StoragePath, escape_glob

logger = logging.getLogger(__name__)

_PARTITION = "part"
_WHOLE_TABLE = "all"

# Partitions with this many folders are compacted before an append, so streams do not accumulate small files.
MAX_FOLDERS = 32


@dataclass(frozen=True)
class StoredTable:
    """A table's entry in the manifest.

    ``partitioning`` is a low-cardinality date or integer SQL expression, such as a month or batch ID.
    ``folders`` maps each partition value to the folders containing its rows.
    """

    schema: dict
    file_format: str = "parquet"
    partitioning: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)


def month_partition_expr(timestamp: str) -> str:
    """Return a SQL expression for partitioning by the month of a timestamp column."""
    return f"trunc(CAST({timestamp} AS DATE), 'month')"


class Version:
    """A snapshot of the tables under ``root`` at version ``number``, which defaults to the latest.

    ``marks`` holds JSON metadata committed together with the tables. Jobs use it to detect input that they
    have already processed.
    """

    def __init__(self, spark: SparkSession, root: str, number: int | None = None):
        self.spark = spark
        self.root = StoragePath(spark, root).uri
        self.number = self._latest_number() if number is None else number
        self.tables: dict[str, StoredTable] = {}
        self.marks: dict[str, Any] = {}
        if self.number:
            manifest = self._read_manifest()
            self.tables = {
                name: StoredTable(**entry) for name, entry in manifest["tables"].items()
            }
            self.marks = manifest["marks"]

    def _latest_number(self) -> int:
        names = StoragePath(self.spark, f"{self.root}/versions").child_names()
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def _manifest_path(self, number: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.root}/versions/{number:010d}.json")

    def _read_manifest(self) -> dict:
        path = self._manifest_path(self.number)
        if not path.exists():
            raise StoreError(f"There is no version {self.number} of {self.root}.")
        return json.loads(path.read_text())

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the data folders for a table or the given partitions. External tools can read them directly."""
        if name not in self:
            raise StoreError(
                f"Version {self.number} of {self.root} has no table {name!r}."
            )
        return [
            f"{self.root}/{folder}"
            for partition, folders in self.tables[name].folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partitions."""
        return self._scan(self.folders(name, partitions), self.tables[name])

    def _scan(self, folders: Sequence[str], table: StoredTable) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not folders:
            return create_literal_df(self.spark, [], schema)
        paths = [escape_glob(folder) for folder in folders]
        return self.spark.read.load(
            paths, table.file_format, schema, **read_options(table.file_format)
        )

    def partitions_of(self, name: str, rows: DataFrame) -> set[str]:
        """Return the table partitions that ``rows`` would be written to."""
        partitioning = self.tables[name].partitioning
        if partitioning is None:
            return {_WHOLE_TABLE}
        partition_values = rows.select(
            F.expr(partitioning).alias(_PARTITION)
        ).distinct()
        return {
            row[0]
            for row in partition_values.select(
                F.col(_PARTITION).cast("string")
            ).collect()
        }


class Change(Version):
    """A transaction that builds the next version. It reads its own writes, which others see only after commit.

    Use it as a context manager: a normal exit commits, and an exception rolls back the writes.
    After a commit, the ``after_commit`` callbacks are called with the new version.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._own_folder = f"data/{uuid.uuid4().hex}"
        self._opening_state = (dict(self.tables), dict(self.marks))
        self.after_commit: list[Callable[[Version], None]] = []

    def __enter__(self) -> "Change":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error_type is None and (self.tables, self.marks) != self._opening_state:
            self._commit()
            for callback in self.after_commit:
                callback(self)
        else:
            self._discard()

    def create(
        self,
        name: str,
        rows: DataFrame,
        partitioning: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Create or replace a table with ``rows``."""
        table = StoredTable(
            rows.schema.toNullable().jsonValue(), file_format, partitioning
        )
        self.tables[name] = replace(table, folders=self._write(name, table, rows))

    def append(
        self, name: str, rows: DataFrame, partitioning: str | None = None
    ) -> DataFrame:
        """Append rows to a table and return them as stored. ``partitioning`` only applies if the table is new."""
        if name not in self:
            self.create(name, rows, partitioning)
            return self.read(name)
        self._gather_crowded(name)
        existing_folders = set(self.folders(name))
        self.rewrite(name, rows, partitions=())
        return self._scan(
            [folder for folder in self.folders(name) if folder not in existing_folders],
            self.tables[name],
        )

    def rewrite(self, name: str, rows: DataFrame, partitions: Collection[str]) -> None:
        """Truncate the given partitions and append ``rows``. Existing files in other partitions are unchanged."""
        table = self.tables[name]
        folders = {
            partition: paths
            for partition, paths in table.folders.items()
            if partition not in partitions
        }
        for partition, new_paths in self._write(
            name, table, rows.to(StructType.fromJson(table.schema))
        ).items():
            folders[partition] = folders.get(partition, []) + new_paths
        self.tables[name] = replace(table, folders=folders)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        partitioning: str | None = None,
    ) -> None:
        """Insert ``rows``, replacing existing rows with the same keys. The keys must determine the partition.

        ``rows`` is evaluated more than once, so checkpoint it if it is expensive to compute.
        """
        if name not in self:
            self.create(name, rows, partitioning)
        elif not rows.isEmpty():
            partitions = self.partitions_of(name, rows)
            unmatched_rows = join_on(
                self.read(name, partitions),
                rows.select(*keys).distinct(),
                keys,
                "left_anti",
            )
            self.rewrite(name, unmatched_rows.unionByName(rows), partitions)

    def _gather_crowded(self, name: str) -> None:
        """Compact each partition that has reached ``MAX_FOLDERS``, skipping its first folder (the bulk history)."""
        table = self.tables[name]
        if fragmented := {
            partition: paths
            for partition, paths in table.folders.items()
            if len(paths) >= MAX_FOLDERS
        }:
            base_folders = {
                partition: paths[:1] for partition, paths in fragmented.items()
            }
            folders_to_compact = [
                f"{self.root}/{folder}"
                for paths in fragmented.values()
                for folder in paths[1:]
            ]
            self.tables[name] = replace(table, folders=table.folders | base_folders)
            self.rewrite(name, self._scan(folders_to_compact, table), partitions=())

    def _write(
        self, name: str, table: StoredTable, rows: DataFrame
    ) -> dict[str, list[str]]:
        folder = f"{self._own_folder}/{name}-{uuid.uuid4().hex[:8]}"
        target = f"{self.root}/{folder}"
        options = write_options(table.file_format)
        if table.partitioning is None:
            rows.write.save(target, table.file_format, **options)
            return {_WHOLE_TABLE: [folder]}
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        rebalanced = rows.withColumn(_PARTITION, F.expr(table.partitioning)).hint(
            "rebalance", _PARTITION
        )
        rebalanced.write.save(
            target, table.file_format, partitionBy=_PARTITION, **options
        )
        children = StoragePath(self.spark, target).child_names()
        return {
            child.partition("=")[2]: [f"{folder}/{child}"]
            for child in children
            if "=" in child
        }

    def _commit(self) -> None:
        tables = {name: asdict(table) for name, table in self.tables.items()}
        staged_manifest = StoragePath(
            self.spark, f"{self.root}/{self._own_folder}/manifest.json"
        )
        staged_manifest.create_text(
            json.dumps({"tables": tables, "marks": self.marks}, sort_keys=True)
        )
        if not staged_manifest.rename_if_absent(self._manifest_path(self.number + 1)):
            self._discard()
            raise StoreError(
                f"Another writer committed version {self.number + 1} of {self.root} first."
            )
        self.number += 1
        logger.info("Committed version %d of %s.", self.number, self.root)

    def _discard(self) -> None:
        StoragePath(self.spark, f"{self.root}/{self._own_folder}").remove()
