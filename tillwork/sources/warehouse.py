"""An output folder that supports atomic commits across multiple Parquet tables.

Parquet has no transactions, so nothing is overwritten. Every write goes to a new folder, and a small
numbered release file then lists the folders that make up each table::

    tables/shop_orders/write=5f0c.../part-....parquet
    _releases/0000000002.json

Readers use the highest-numbered release. A job that fails before writing its release file has no visible effect.
A warehouse supports one writer at a time; if two jobs race, the later commit fails.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillwork import files
from tillwork.plans.parallel import run_concurrently
from tillwork.plans.scratch import new_scratch_path
from tillwork.sources.catalog import register_view
from tillwork.sources.versions import file_version

log = logging.getLogger(__name__)

# The folder name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partitions = Collection[date | int | None]


@dataclass(frozen=True)
class Write:
    """A pending write that overwrites a table, appends to it, or overwrites only the given ``partitions``.

    ``sorted_by`` is metadata only: it records the sort order so that later writes can preserve it.
    """

    rows: DataFrame
    append: bool = False
    partition_by: str | None = None
    sorted_by: str | None = None
    partitions: Partitions | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def surviving(self, folders: list[str]) -> list[str]:
        """Return the existing folders that remain part of the table after this write."""
        if self.partitions is None:
            return folders if self.append else []
        overwritten = set(_prune_folders(folders, self.partitions))
        return [folder for folder in folders if folder not in overwritten]


Writes = Mapping[str, Write]


@dataclass(frozen=True)
class StoredTable:
    schema: dict
    partition_by: str | None
    sorted_by: str | None
    folders: list[str]


@dataclass(frozen=True)
class Release:
    """An immutable snapshot of a warehouse.

    ``marks`` records completed work so that a restarted job can skip it.
    ``source`` is the fallback folder for shop tables that no job has modified yet.
    ``names`` maps tables to their views in the Spark catalog, which are kept up to date across releases.
    """

    warehouse: Warehouse
    number: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)
    source: str | None = None
    names: Mapping[str, str] = field(default_factory=dict)

    def read(
        self,
        name: str,
        default: DataFrame | None = None,
        partitions: Partitions | None = None,
    ) -> DataFrame:
        """Read a table with its stored schema, optionally pruned to ``partitions``.

        Falls back to ``default``, if given, when the table is not in this release.
        """
        if name not in self.tables and default is not None:
            return default
        spark = self.warehouse.spark
        stored_table = self.tables[name]
        schema = StructType.fromJson(stored_table.schema)
        folders = (
            stored_table.folders
            if partitions is None
            else _prune_folders(stored_table.folders, partitions)
        )
        if not folders:
            return empty_dataframe(spark, schema)
        base_path = self.warehouse.table_folder(name)
        reader = spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            schema.names
        )

    def register(self, tables: Collection[str] | None = None) -> None:
        """Point the catalog views of the given tables (all by default) at this release."""

        def register_table(name: str) -> None:
            stored_table = self.tables[name]
            base_path = self.warehouse.table_folder(name)
            columns = [
                column
                for column in StructType.fromJson(stored_table.schema)
                if column.name != stored_table.partition_by
            ]
            register_view(
                self.warehouse.spark,
                self.names[name],
                StructType(columns),
                base_path,
                stored_table.folders,
            )

        run_concurrently(
            self.warehouse.spark,
            register_table,
            (name for name in self.names if tables is None or name in tables),
        )


ReleaseCheck = Callable[[Release], None]


class Warehouse:
    """Manages the releases under ``root``, which defaults to a new folder in the shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(
            spark, str(root or new_scratch_path(spark, "output"))
        )

    def table_folder(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def latest(self) -> Release:
        """Return the latest release. Numbers are contiguous, so exponential search avoids listing a long history."""
        number, stride = 0, 1
        while stride:
            if files.exists(self.spark, self._release_file(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return self.release(number)

    def release(self, number: int) -> Release:
        """Load a release by number. Release 0 is the empty warehouse."""
        if number == 0:
            return Release(self)
        metadata = json.loads(files.read_text(self.spark, self._release_file(number)))
        tables = {
            name: StoredTable(**table) for name, table in metadata["tables"].items()
        }
        return Release(
            self,
            number,
            tables,
            metadata["marks"],
            metadata["source"],
            metadata.get("names", {}),
        )

    def stage(self, writes: Writes, base: Release) -> Release:
        """Write the tables and return ``base`` updated with them. Other readers cannot see them until published."""
        staged_tables = run_concurrently(
            self.spark, lambda name: self._store(name, writes[name], base), writes
        )
        return replace(base, tables={**base.tables, **staged_tables})

    def publish(
        self,
        writes: Writes,
        base: Release | None = None,
        marks: Mapping[str, int] | None = None,
        check: ReleaseCheck | None = None,
    ) -> Release:
        """Write all tables, then commit them atomically as the release after ``base``.

        ``check`` validates the staged release before the commit. If it raises, nothing is published.
        """
        base = base or self.latest()
        release = replace(
            self.stage(writes, base),
            number=base.number + 1,
            marks={**base.marks, **(marks or {})},
        )
        if check:
            check(release)
        metadata = {
            "tables": {name: asdict(table) for name, table in release.tables.items()},
            "marks": release.marks,
            "source": release.source,
            "names": release.names,
        }
        files.create_text(
            self.spark, self._release_file(release.number), json.dumps(metadata)
        )
        log.info(
            "published %s as release %d of %s",
            ", ".join(writes),
            release.number,
            self.root,
        )
        release.register(writes)
        return release

    def publish_once(
        self,
        step: str,
        build_writes: Callable[[Release], Writes],
        check: ReleaseCheck | None = None,
    ) -> Release:
        """Publish ``build_writes(latest)`` idempotently. If ``step`` has already run, return the release it produced."""
        base = self.latest()
        if step in base.marks:
            log.info("skipped %r, which is in release %d", step, base.marks[step])
            return self.release(base.marks[step])
        return self.publish(build_writes(base), base, {step: base.number + 1}, check)

    def save(self, name: str, write: Write) -> DataFrame:
        """Publish one table and read it back."""
        return self.publish({name: write}).read(name)

    def save_copy(
        self, name: str, source_df: DataFrame, build_write: Callable[[DataFrame], Write]
    ) -> DataFrame:
        """Return a copy of a table in a new layout, writing it only if none was published from the same files."""
        return self.publish_once(
            f"copy {name} {file_version(source_df)}",
            lambda _: {name: build_write(source_df)},
        ).read(name)

    def superseded_folders(self, oldest_kept: int) -> list[str]:
        """List the folders referenced only by releases before ``oldest_kept``, for a retention policy to delete.

        Once they are deleted, jobs that produced or read those releases can no longer be rerun.
        """

        def get_referenced_folders(release_numbers: range) -> set[str]:
            tables = (
                table
                for number in release_numbers
                for table in self.release(number).tables.items()
            )
            return {
                f"{self.table_folder(name)}/{folder}"
                for name, stored_table in tables
                for folder in stored_table.folders
            }

        # Once a release drops a folder, no later release references it.
        return sorted(
            get_referenced_folders(range(1, oldest_kept))
            - get_referenced_folders(range(oldest_kept, oldest_kept + 1))
        )

    def _release_file(self, number: int) -> str:
        return f"{self.root}/_releases/{number:010}.json"

    def _store(self, name: str, write: Write, base: Release) -> StoredTable:
        folder = f"write=w{uuid4().hex}"
        path = f"{self.table_folder(name)}/{folder}"
        write.rows.write.options(**write.options).parquet(
            path, partitionBy=write.partition_by
        )
        new_folders = (
            [f"{folder}/{partition}" for partition in files.list_dir(self.spark, path)]
            if write.partition_by
            else [folder]
        )
        retained_folders = (
            write.surviving(base.tables[name].folders) if name in base.tables else []
        )
        return StoredTable(
            write.rows.schema.jsonValue(),
            write.partition_by,
            write.sorted_by,
            retained_folders + new_folders,
        )


def _prune_folders(folders: list[str], partitions: Partitions) -> list[str]:
    """Return the folders that may contain rows for ``partitions``, including all folders from unpartitioned writes."""
    values = {_NULL_PARTITION if value is None else str(value) for value in partitions}
    return [
        folder
        for folder in folders
        if "/" not in folder or folder.rpartition("=")[2] in values
    ]


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and can prune from joins and unions."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(
            [lit(None).cast(column.dataType).alias(column.name) for column in fields]
        )
        .limit(0)
    )
