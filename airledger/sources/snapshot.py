"""Atomic updates for plain Parquet tables.

Overwriting a table that is also the job's input loses data if the job fails midway. An update
therefore writes only to new folders, then commits by creating a small version file that lists the
active folders. Until the commit, readers and restarted jobs see the complete previous version.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.types import StructType

from airledger.session import configure, temporary_setting
from airledger.sources import filesystem
from airledger.sources.tables import empty_table

_PARTITION_COLUMN = "part"
_DEFAULT_TABLE = "rows"
# With one open writer per partition, a task avoids buffering and sorting its rows by partition.
_MAX_WRITERS_SETTING = ("spark.sql.maxConcurrentOutputFileWriters", "64")


def input_folder_key() -> Column:
    """Return the :func:`folder_key` of each row's source folder."""
    return substring_index(substring_index("_metadata.file_path", "/", -3), "/", 2)


def folder_key(folder: str) -> str:
    """Return a key that identifies a folder within its table, regardless of table location."""
    return "/".join(folder.split("/")[-2:])


class Snapshot:
    """The latest committed version of the tables under a folder, plus any staged changes.

    A table may be partitioned by a value, such as a month, so that an update reads and
    rewrites only the affected partitions. Only one writer per folder is supported at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = configure(spark)
        self._folder = folder
        names = filesystem.list_names(spark, f"{folder}/versions")
        self._version = max(
            (int(n[:-5]) for n in names if n.endswith(".json")), default=0
        )
        state = {"batch": -1, "tables": {}}
        if self._version:
            state = json.loads(filesystem.read_text(spark, self._version_file()))
        self.last_batch: int = state["batch"]
        self.generation: int = state.get("generation", 0)
        self._tables: dict[str, dict[str, list[str]]] = state["tables"]

    def is_loaded(self) -> bool:
        """Return whether any version has been committed."""
        return self._version > 0

    def loaded(self) -> Self:
        """Return self, or raise if nothing was committed, to avoid mistaking that for no rows."""
        if not self.is_loaded():
            raise RuntimeError(f"no load into {self._folder} has finished")
        return self

    def holding_only(self, *names: str) -> Self:
        """Validate that the folder has only the named tables and version files, and return self."""
        if unexpected := set(filesystem.list_names(self._spark, self._folder)) - {
            "versions",
            *names,
        }:
            raise ValueError(
                f"{self._folder} has another layout: it holds {min(unexpected)}"
            )
        return self

    def tables(self) -> list[str]:
        """Return the sorted table names."""
        return sorted(self._tables)

    def parts(self, table: str) -> list[str]:
        """Return the table's sorted partition values."""
        return sorted(self._tables.get(table, {}))

    def touched_parts(
        self, table: str, df: DataFrame, partition_expr: Column
    ) -> list[str]:
        """Return the existing partitions that rows of ``df`` would be written to."""
        existing = self.parts(table)
        if not existing:
            return []
        affected = (
            df.select(partition_expr.alias(_PARTITION_COLUMN))
            .distinct()
            .filter(col(_PARTITION_COLUMN).isin(existing))
        )
        return sorted(row[_PARTITION_COLUMN] for row in affected.collect())

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's Parquet folders, optionally limited to the given partitions."""
        return [
            f"{self._folder}/{path}"
            for partition, paths in self._tables.get(table, {}).items()
            if partitions is None or partition in partitions
            for path in paths
        ]

    def superseded(self) -> list[str]:
        """Return the paths used only by older versions or aborted updates.

        Nothing is deleted here, since a reader may still be using an older version. The owner can
        remove these paths when no job is accessing the folder.
        """

        def list_paths(folder: str) -> list[str]:
            return [
                f"{folder}/{name}"
                for name in filesystem.list_names(self._spark, folder)
            ]

        unused = set(list_paths(f"{self._folder}/versions")) - {self._version_file()}
        for table in self._tables:
            write_dirs = list_paths(f"{self._folder}/{table}")
            active = set(self.folders(table))
            active_write_dirs = {path.rpartition("/")[0] for path in active}
            for write_dir in write_dirs:
                unused |= (
                    set(list_paths(write_dir)) - active
                    if write_dir in active_write_dirs
                    else {write_dir}
                )
        return sorted(unused)

    def read(
        self,
        table: str,
        schema: StructType | str,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table or the given partitions; return an empty DataFrame if never written."""
        return self.read_folders(self.folders(table, partitions), schema)

    def read_folders(
        self, folders: Sequence[str], schema: StructType | str
    ) -> DataFrame:
        """Read the given Parquet folders of a table."""
        if not folders:
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*folders)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        gather: bool = True,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Stage an append of ``df``, partitioned by ``partition_expr``; return the written rows.

        With ``gather``, rows are rebalanced by partition into evenly sized tasks, to avoid every
        task writing a small file to every partition. Skip it if rows are already clustered by
        partition. A table that is always written in full can use ``partition_by`` for Spark's
        native partitioning instead.
        """
        path = f"{table}/{uuid.uuid4().hex}"
        output_df = df.withColumn(
            _PARTITION_COLUMN, lit("all") if partition_expr is None else partition_expr
        )
        if gather and partition_expr is not None:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        with temporary_setting(df.sparkSession, *_MAX_WRITERS_SETTING):
            output_df.write.parquet(
                f"{self._folder}/{path}", partitionBy=[_PARTITION_COLUMN, *partition_by]
            )
        names = filesystem.list_names(self._spark, f"{self._folder}/{path}")
        new_paths = [
            f"{path}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        paths_by_partition = self._tables.setdefault(table, {})
        for partition_path in new_paths:
            paths_by_partition.setdefault(partition_path.rpartition("=")[2], []).append(
                partition_path
            )
        folders = [f"{self._folder}/{partition_path}" for partition_path in new_paths]
        return self.read_folders(folders, df.schema).select(df.columns)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Stage an overwrite of the table or the given partitions; return the written rows."""
        self.retire(table, self.folders(table, partitions))
        return self.append(table, df, partition_expr)

    def retire(self, table: str, folders: Collection[str]) -> None:
        """Stage the removal of folders from a table without deleting their files."""
        removed_keys = set(map(folder_key, folders))
        self._tables[table] = {
            partition: remaining
            for partition, paths in self._tables.get(table, {}).items()
            if (
                remaining := [
                    path for path in paths if folder_key(path) not in removed_keys
                ]
            )
        }

    def clear(self) -> None:
        """Stage a truncation of all tables and increment ``generation``."""
        self.generation += 1
        self._tables = {table: {} for table in self._tables}

    def commit(self, batch: int | None = None) -> None:
        """Atomically commit all staged changes, recording the streaming batch ID if given."""
        if batch is not None:
            self.last_batch = batch
        self._version += 1
        state = {
            "batch": self.last_batch,
            "generation": self.generation,
            "tables": self._tables,
        }
        filesystem.create_text(self._spark, self._version_file(), json.dumps(state))

    def _version_file(self) -> str:
        return f"{self._folder}/versions/{self._version:010d}.json"


def overwrite_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a folder's only table and return the written rows; keep the old data on failure."""
    snapshot = Snapshot(df.sparkSession, folder).holding_only(_DEFAULT_TABLE)
    snapshot.clear()
    written_df = snapshot.append(_DEFAULT_TABLE, df, partition_by=partition_by)
    snapshot.commit()
    return written_df


def read_stored_table(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the table that :func:`overwrite_table` last wrote to a folder."""
    return Snapshot(spark, folder).loaded().read(_DEFAULT_TABLE, schema)
