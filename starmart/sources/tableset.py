"""Several stored tables that change together.

The rows of each table lie in parts, one for each value of a column.  A change writes new
folders first, which no reader looks at, and then publishes a version: one small record of
the folders that make up every table.  The record appears in a single step, so readers see
all tables before the change or all of them after it, and a change that was stopped leaves
the tables as they were.  A reader keeps the version it began with.  One job at a time may
change the tables.

Small changes add folders.  ``compact`` gathers the rows of each part into one folder again,
and ``clean`` then removes what no current reader needs, as far as this process wrote it;
what earlier runs left behind is for the owner of the storage to clear.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Version records that stay behind the newest one, for readers that are about to open them.
KEPT_RECORDS = 5

#: Folders that this process wrote; nothing else is ever removed.
_written: set[str] = set()


@dataclass
class Staged:
    """Rows written for a table but not published yet."""

    table: str
    column: str | None
    rows: DataFrame
    parts: list[dict]
    replaced: set[str] = field(default_factory=set)

    def changes_something(self) -> bool:
        return bool(self.parts or self.replaced)


class Snapshot:
    """One version of all tables; reading it is not disturbed by later changes."""

    def __init__(self, spark: SparkSession, path: str, record: dict):
        self.spark = spark
        self.path = path
        self.record = record

    def parts(self, table: str) -> list[dict]:
        """Part, folder and row count of each piece of a table."""
        return self.record["tables"].get(table, {"parts": []})["parts"]

    def n_rows(self, table: str) -> int:
        return sum(p["n_rows"] for p in self.parts(table))

    def read(self, table: str, parts: Iterable[object] | None = None) -> DataFrame:
        """A table, or only these parts of it."""
        entry = self.record["tables"][table]
        schema = StructType.fromJson(entry["schema"])
        wanted = None if parts is None else {str(p) for p in parts}
        folders = [f"{self.path}/{table}/{p['folder']}" for p in entry["parts"] if wanted is None or p["part"] in wanted]
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/{table}")
        return reader.parquet(*folders).select(*schema.names)

    def after(self, *changes: Staged) -> Snapshot:
        """The tables as they will be once these changes are published."""
        tables = dict(self.record["tables"])
        for change in changes:
            kept = [p for p in self.parts(change.table) if p["part"] not in change.replaced]
            tables[change.table] = {"schema": change.rows.schema.jsonValue(), "column": change.column,
                                    "parts": kept + change.parts}
        return Snapshot(self.spark, self.path, {**self.record, "tables": tables})

    def changed_parts(self, table: str, later: Snapshot) -> list[str]:
        """Parts of a table that do not consist of the same folders in a later version."""
        folders = [{(p["part"], p["folder"]) for p in s.parts(table)} for s in (self, later)]
        return sorted({part for part, _ in folders[0] ^ folders[1]})


class TableSet:
    """Tables below ``path`` that are changed and read together."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _storage(self):
        """The file system that holds the tables, and its class of paths."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path
        return path(self.path).getFileSystem(context._jsc.hadoopConfiguration()), path

    def current(self) -> Snapshot:
        """The newest version; it has no tables before the first change."""
        storage, path = self._storage()
        records = storage.globStatus(path(f"{self.path}/versions/*/part-*")) or []
        if not records:
            return Snapshot(self.spark, self.path, {"version": 0, "tables": {}, "applied": {}})
        newest = max(r.getPath().toString() for r in records)
        return Snapshot(self.spark, self.path, json.loads(self.spark.read.text(newest).first()[0]))

    def stage(self, table: str, rows: DataFrame, column: str | None = None, replaced: Iterable[object] = (),
              arranged: bool = False, options: dict[str, str] | None = None) -> Staged:
        """Write rows that will join a table, in place of all its rows in the parts ``replaced``.

        The values of ``column`` are plain words or numbers, never NULL; without a column, the table has one
        part, named ``all``.  ``arranged`` rows keep their partitions and their order in the files.
        """
        write = uuid4().hex
        folder = f"{self.path}/{table}/write={write}"
        # Gather each part's rows into few files; adaptive execution splits a large part.
        writer = (rows if arranged or column is None else rows.hint("rebalance", column)).write.options(**(options or {}))
        (writer.partitionBy(column) if column else writer).parquet(folder)
        _written.add(folder)
        written = self.spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)
        if column:
            parts = [{"part": str(r[0]), "folder": f"write={write}/{column}={r[0]}", "n_rows": r[1]}
                     for r in written.groupBy(column).count().collect()]
        else:
            parts = [{"part": "all", "folder": f"write={write}", "n_rows": written.count()}]
        return Staged(table, column, written, parts, {str(p) for p in replaced})

    def replace(self, table: str, rows: DataFrame, column: str | None = None, arranged: bool = False,
                options: dict[str, str] | None = None) -> Staged:
        """Write rows that will take the place of a whole table."""
        return self.stage(table, rows, column, [p["part"] for p in self.current().parts(table)], arranged, options)

    def publish(self, *changes: Staged, applied: dict[str, int] | None = None) -> Snapshot:
        """Make changes visible, all at once; without any, the version stays as it is.

        ``applied`` notes the number of the last delivery taken from a source, by its name.
        """
        before = self.current()
        changes = tuple(c for c in changes if c.changes_something())
        if not changes and not applied:
            return before
        snapshot = before.after(*changes)
        number = before.record["version"] + 1
        snapshot.record |= {"version": number, "applied": before.record["applied"] | (applied or {})}
        folder = f"{self.path}/versions/{number:012d}"
        (self.spark.range(0, 1, numPartitions=1).select(F.lit(json.dumps(snapshot.record)).alias("value"))
         .write.mode("append").text(folder))
        _written.add(folder)
        self._remove(f"{self.path}/versions/{old:012d}" for old in [number - KEPT_RECORDS - 1])
        return snapshot

    def _remove(self, folders: Iterable[str]) -> None:
        storage, path = self._storage()
        for folder in folders:
            if folder in _written:
                storage.delete(path(folder), True)
                _written.discard(folder)

    def compact(self) -> Snapshot:
        """Gather every part that lies in several folders into one; no row changes.

        A second run finds nothing to do.  Readers see each row once throughout.
        """
        now = self.current()
        changes = []
        for table, entry in now.record["tables"].items():
            parts = [p["part"] for p in entry["parts"]]
            scattered = {p for p in parts if parts.count(p) > 1}
            if scattered:
                changes.append(self.stage(table, now.read(table, scattered), entry["column"], scattered))
        return self.publish(*changes)

    def clean(self) -> None:
        """Remove superseded folders and records that this process wrote.

        Call it when no reader of an earlier version is left.
        """
        now = self.current()
        needed = {f"{self.path}/{table}/{p['folder'].split('/')[0]}" for table in now.record["tables"] for p in now.parts(table)}
        needed.add(f"{self.path}/versions/{now.record['version']:012d}")
        self._remove([f for f in _written if f.startswith(f"{self.path}/") and f not in needed])
