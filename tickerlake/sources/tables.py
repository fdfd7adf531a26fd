"""Saved tables and views in one namespace under a shared root folder.

Tables are external Parquet tables. Each lies in a folder of its own version, ``<root>/<table>/<version>``.
Replacing a table writes a new version beside the old one, records it, and only then switches the
catalog entry to it. Readers see the old table or the new one, and a stop before the switch loses nothing.
The record, a small file in ``<root>/<table>/_versions``, also lets a new session with an empty catalog find
the table. Old versions stay until someone clears them.

Plain Parquet has no MERGE: an upsert rewrites only the partitions a batch touches (dynamic partition
overwrite) after the new contents are checkpointed, so the write never reads the files it replaces.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.session import ensure_checkpoint_dir

# Off: tables find their partitions by listing their folder, so one change of location switches all of them.
TRACKED_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


class Warehouse:
    """Tables and views of one namespace, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "market"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace

    def create_namespace(self) -> None:
        """Creates the namespace if it is missing."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote(self.namespace)} "
            f"LOCATION '{self.root}'"
        )

    def qualified(self, table: str) -> str:
        return f"{_quote(self.namespace)}.{_quote(table)}"

    def _registered(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{table}")

    def _file(self, path: str):
        """A path in Hadoop's terms, and the file system it lies in."""
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def file_exists(self, path: str) -> bool:
        found, files = self._file(path)
        return files.exists(found)

    def version(self, table: str) -> str | None:
        """The folder of the table's newest finished version, or None if there is none in storage."""
        folder, files = self._file(f"{self.root}/{table}/_versions")
        if not files.exists(folder):
            return None
        names = [entry.getPath().getName() for entry in files.listStatus(folder)]
        names = [name for name in names if not name.startswith(".")]
        return f"{self.root}/{table}/{max(names)}" if names else None

    def _record(self, folder: str, schema: StructType, partition_by: Sequence[str]) -> None:
        """Marks a version as finished. The record appears under its name only when it is complete."""
        parent, name = folder.rsplit("/", 1)
        draft, files = self._file(f"{parent}/_versions/.{name}")
        out = files.create(draft)
        try:
            out.write(bytearray(json.dumps({"schema": schema.jsonValue(), "partition_by": list(partition_by)}).encode()))
        finally:
            out.close()
        if not files.rename(draft, self._file(f"{parent}/_versions/{name}")[0]):
            raise OSError(f"could not record the table version {folder}")

    def exists(self, table: str) -> bool:
        """Whether the table is in storage. A new session's catalog does not know it yet, so it is registered."""
        if self._registered(table):
            return True
        folder = self.version(table)
        if folder is None:
            return False
        parent, name = folder.rsplit("/", 1)
        record = json.loads(self.spark.read.text(f"{parent}/_versions/{name}", wholetext=True).first()[0])
        self.create_namespace()
        self._create(table, folder, StructType.fromJson(record["schema"]), record["partition_by"])
        return True

    def read(self, table: str) -> DataFrame:
        self.exists(table)
        return self.spark.table(self.qualified(table))

    def _create(self, table: str, folder: str, schema: StructType, partition_by: Sequence[str]) -> None:
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        partitioned = f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_by)})" if partition_by else ""
        tracked = self.spark.conf.get(TRACKED_PARTITIONS)
        self.spark.conf.set(TRACKED_PARTITIONS, "false")
        try:
            self.spark.sql(f"CREATE TABLE {self.qualified(table)} ({columns}) USING parquet{partitioned} LOCATION '{folder}'")
        finally:
            self.spark.conf.set(TRACKED_PARTITIONS, tracked)

    def refresh(self, table: str) -> None:
        """Picks up files written since the table was last read."""
        self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")

    def partition_columns(self, table: str) -> list[str]:
        cols = self.spark.catalog.listColumns(f"{self.namespace}.{table}")
        return [c.name for c in cols if c.isPartition]

    def _write(self, df: DataFrame, folder: str, mode: str, partition_by: Sequence[str], overwrite: str = "static") -> int:
        obs = Observation()
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = counted.write.mode(mode).option("partitionOverwriteMode", overwrite)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        return int(obs.get["rows"])

    def replace(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> int:
        """Replaces the table with ``df``, which may read the table itself; returns the number of rows written."""
        self.create_namespace()
        folder = f"{self.root}/{table}/{time.time_ns():020}-{uuid.uuid4().hex[:8]}"
        rows = self._write(df, folder, "error", partition_by)
        self._record(folder, df.schema, partition_by)
        self._switch(table, folder, df.schema, partition_by)
        return rows

    def _switch(self, table: str, folder: str, schema: StructType, partition_by: Sequence[str]) -> None:
        if self._registered(table):
            types = [(f.name, f.dataType) for f in self.spark.table(self.qualified(table)).schema.fields]
            # A table lists its partition columns last.
            columns = [f for f in schema.fields if f.name not in partition_by] + [schema[c] for c in partition_by]
            if types == [(f.name, f.dataType) for f in columns] and self.partition_columns(table) == list(partition_by):
                self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET LOCATION '{folder}'")
                self.refresh(table)
                return
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")
        self._create(table, folder, schema, partition_by)

    def _add(self, df: DataFrame, table: str, partition_by: Sequence[str], mode: str) -> int:
        if not self.exists(table):
            return self.replace(df, table, partition_by)
        rows = self._write(df, self.version(table), mode, partition_by, overwrite="dynamic")
        self.refresh(table)
        return rows

    def append(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> int:
        """Appends ``df`` without deduplication; returns the number of rows appended."""
        return self._add(df, table, partition_by, "append")

    def put(self, df: DataFrame, table: str, partition_by: Sequence[str]) -> int:
        """Writes ``df`` in place of the partitions it holds and keeps the others; returns the rows written.

        ``df`` must not read the table. Repeating a write changes nothing, unlike ``append``.
        """
        return self._add(df, table, partition_by, "overwrite")

    def overwrite_partitions(self, df: DataFrame, table: str) -> int:
        """Replaces exactly the partitions present in ``df`` (an upsert by partition).

        ``df`` may be derived from the table itself: it is checkpointed first,
        which cuts the lineage to the files about to be replaced.
        """
        ensure_checkpoint_dir(self.spark)
        target = self.read(table)
        staged = df.select(*target.columns).checkpoint(eager=True)
        return self.put(staged, table, self.partition_columns(table))

    def publish_view(self, view: str, select_sql: str) -> None:
        """Publishes ``select_sql`` as a view, evaluated on each read.

        ``{ns}`` in the SQL stands for this namespace.
        """
        self.create_namespace()
        body = select_sql.replace("{ns}", _quote(self.namespace))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {body}")

    def count(self, table: str) -> int:
        return self.read(table).count()
