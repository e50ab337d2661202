"""Parquet table store with atomic multi-table commits.

Overwriting a Parquet directory deletes the old data before the new data exists, and a load must update two
tables. Jobs therefore only write new directories, ``<root>/<table>/part=<label>/write=<id>``, and then
publish a small manifest, ``<root>/_commits/<number>.json``, that lists the active directories. A job
that fails before publishing makes no visible changes and is safe to rerun.

Nothing is deleted, so concurrent readers are unaffected. ``Store.superseded`` lists the paths a retention
policy may remove. A store supports one writer at a time. On file systems where rename does not overwrite,
such as HDFS, a second writer fails at commit; on object stores, the scheduler must prevent concurrent writers.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cabpulse.session import new_run_folder
from cabpulse.sources.files import Folder

WHOLE_TABLE_PARTITION = "all"

_COMMITS_GLOB = "_commits/*.json"


class Store:
    """The tables under a root path, as of the latest commit when the store was opened or last written to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        latest_commit_file = next(self.folder.matching(_COMMITS_GLOB), None)
        empty_manifest = {"version": 0, "tables": {}, "notes": {}}
        self._contents = (
            json.loads(self.folder.read_text(latest_commit_file))
            if latest_commit_file
            else empty_manifest
        )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._contents["version"]

    @property
    def notes(self) -> dict:
        """Small metadata values committed with the tables, such as job progress."""
        return self._contents["notes"]

    def has(self, table: str) -> bool:
        """Return whether the table has been committed."""
        return table in self._contents["tables"]

    def parts(self, table: str) -> list[str]:
        """Return a table's committed partition labels in ascending order. Partitions may be empty."""
        return (
            sorted(self._contents["tables"][table]["parts"]) if self.has(table) else []
        )

    def read(
        self,
        table: str,
        partitions: Iterable[str] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions. If ``schema`` is given, a missing table is read as empty."""
        if self.has(table):
            return _read_partitions(
                self.spark, self.folder, self._contents["tables"][table], partitions
            )
        if schema is None:
            raise KeyError(f"{self.folder.root} has no table {table!r}.")
        return empty_dataframe(self.spark, schema)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Stage changes and publish them atomically if the block exits without an error."""
        commit = Commit(
            self.spark,
            self.folder,
            copy.deepcopy(self._contents) | {"version": self.version + 1},
        )
        yield commit
        self.folder.publish_text(
            _commit_name(self.version + 1), json.dumps(commit.contents)
        )
        self._contents = commit.contents

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the stored result. ``df`` may be derived from the same table."""
        with self.commit() as commit:
            commit.replace(table, df)
        return self.read(table)

    def superseded(self) -> list[str]:
        """List unreferenced data directories and old commit files. Call only while no job is writing."""
        latest_store = Store(self.spark, self.folder.root)
        table_entries = latest_store._contents["tables"].values()
        active_paths = {
            path
            for entry in table_entries
            for paths in entry["parts"].values()
            for path in paths
        }
        all_paths = {
            *self.folder.matching("*/part=*/write=*"),
            *self.folder.matching(_COMMITS_GLOB),
        }
        return sorted(
            map(
                self.folder.location,
                all_paths - active_paths - {_commit_name(latest_store.version)},
            )
        )


class Commit:
    """Staged changes to a store, written but not yet visible to readers.

    In methods that take ``partition_expr``, the expression computes each row's partition label, and ``labels``
    must include every label it produces. Labels consist of letters, digits and hyphens.
    """

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict):
        self._spark = spark
        self._folder = folder
        self.contents = manifest
        self.notes = manifest["notes"]

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table or selected partitions, including this commit's staged changes."""
        return _read_partitions(
            self._spark, self._folder, self.contents["tables"][table], partitions
        )

    def adopt(self, table: str, location: str, schema: str) -> None:
        """Register existing Parquet files as a table's initial data. The files are never copied or modified."""
        entry = self._entry(table, StructType.fromDDL(schema))
        entry["adopted"] = sorted({*entry["adopted"], self._folder.resolve(location)})

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite an entire table."""
        self.contents["tables"].pop(table, None)
        self.append(table, df)

    def append(
        self, table: str, df: DataFrame, label: str = WHOLE_TABLE_PARTITION
    ) -> None:
        """Append rows to a single partition."""
        self.append_parts(table, df, lit(label), [label])

    def replace_parts(
        self, table: str, df: DataFrame, partition_expr: Column, labels: Iterable[str]
    ) -> None:
        """Overwrite only the partitions in ``labels``, including those for which ``df`` has no rows."""
        labels = list(labels)
        self._entry(table, df.schema)["parts"].update({label: [] for label in labels})
        self.append_parts(table, df, partition_expr, labels)

    def drop_parts(self, table: str, labels: Iterable[str]) -> None:
        """Drop partitions from a table. Their directories are not deleted and are reported as superseded."""
        for label in labels:
            del self.contents["tables"][table]["parts"][label]

    def append_parts(
        self, table: str, df: DataFrame, partition_expr: Column, labels: Iterable[str]
    ) -> None:
        """Append rows to multiple partitions in a single write."""
        partitions = self._entry(table, df.schema)["parts"]
        write_id = uuid.uuid4().hex
        paths_by_label = {
            label: f"{table}/part={label}/write={write_id}" for label in labels
        }
        if len(paths_by_label) == 1:
            df.write.parquet(self._folder.location(*paths_by_label.values()))
        elif paths_by_label:
            labelled_df = df.withColumns(
                {"part": partition_expr, "write": lit(write_id)}
            )
            labelled_df.write.mode("append").partitionBy("part", "write").parquet(
                self._folder.location(table)
            )
        for label, path in paths_by_label.items():
            if self._folder.exists(path):
                partitions.setdefault(label, []).append(path)

    def _entry(self, table: str, schema: StructType) -> dict:
        entry = self.contents["tables"].setdefault(
            table, {"schema": schema.jsonValue(), "parts": {}, "adopted": []}
        )
        stored_schema = StructType.fromJson(entry["schema"])
        if {field.simpleString() for field in stored_schema} != {
            field.simpleString() for field in schema
        }:
            raise ValueError(
                f"Table {table!r} has the columns {stored_schema.simpleString()}, not {schema.simpleString()}."
            )
        return entry


def create_run_store(spark: SparkSession, job_name: str) -> Store:
    """Create an empty store for a single job run in the session's shared directory."""
    return Store(spark, new_run_folder(spark, job_name))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune it from joins and unions."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in fields])
        .limit(0)
    )


def _read_partitions(
    spark: SparkSession, folder: Folder, entry: dict, partitions: Iterable[str] | None
) -> DataFrame:
    labels = entry["parts"] if partitions is None else set(partitions)
    locations = [
        folder.location(path)
        for label in labels
        for path in entry["parts"].get(label, [])
    ]
    locations += entry["adopted"] if partitions is None else []
    stored_schema = StructType.fromJson(entry["schema"])
    if not locations:
        return empty_dataframe(spark, stored_schema)
    return spark.read.schema(stored_schema).parquet(
        *locations, recursiveFileLookup=True
    )


def _commit_name(version: int) -> str:
    return f"_commits/{version:010d}.json"
