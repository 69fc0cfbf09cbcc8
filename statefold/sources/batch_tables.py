"""Tables that a streaming query writes batch by batch, with one manifest of what is finished.

A batch writes its rows of each table to a folder of its own and at last the manifest, which names the
folders that readers need. A batch reads only what the manifest of the batch before names, so a batch
that is retried, after whatever failure, replaces its own folders and gives the same tables. The manifest
lies in two files that are written in turn: a torn write leaves the one before.

Whenever a table has ``FANOUT`` folders of about one size, they are merged into one. A reader thus opens a
number of folders that grows with the logarithm of the number of batches, and no folder is listed to find
out what exists. Merged folders stay until an operator removes them.

A table can be cut into parts by an integer column; a reader then names the parts that it needs.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statefold.sources.sinks import file_system, read_text, write_text

FANOUT = 8

#: The only part of a table that has none.
WHOLE = "all"


@dataclass(frozen=True)
class Table:
    """``key``: of rows that agree in it, the one of the newest batch counts; without a key all do.
    ``part``: the column that names a row's part. ``location``: where the table lies, if not with the others."""

    schema: T.StructType
    key: tuple[str, ...] = ()
    part: str | None = None
    location: str | None = None


def newest(rows: DataFrame, key: Iterable[str]) -> DataFrame:
    """Of rows that agree in ``key``, the one of the newest ``batch``."""
    order = Window.partitionBy(*key).orderBy(F.col("batch").desc())
    return rows.withColumn("_n", F.row_number().over(order)).where("_n = 1").drop("_n")


class BatchTables:
    """The tables as they were before ``batch``, and what that batch writes; as they are now without a batch."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, Table], batch: int | None = None) -> None:
        self.spark, self.root, self.tables, self.batch = spark, root.rstrip("/"), tables, batch
        found = [self._manifest(slot) for slot in (0, 1)]
        usable = [(m["batch"], slot) for slot, m in enumerate(found) if m and (batch is None or m["batch"] < batch)]
        self.last, slot = max(usable, default=(None, 1))
        self.next_slot = 1 - slot
        #: By table and part: folders with their level, the newest last.
        self.folders: dict[str, dict[str, list[list]]] = found[slot]["tables"] if usable else {}
        self.written: dict[str, list[str]] = {}

    def _manifest(self, slot: int) -> dict | None:
        text = read_text(self.spark, f"{self.root}/_manifest-{slot}")
        try:
            return json.loads(text) if text else None
        except json.JSONDecodeError:  # the write was interrupted
            return None

    def _path(self, name: str, folder: str, part: str) -> str:
        top = (self.tables[name].location or f"{self.root}/{name}").rstrip("/")
        return f"{top}/{folder}" if part == WHOLE else f"{top}/{folder}/shard={part}"

    def _load(self, name: str, paths: list[str]) -> DataFrame:
        schema = T.StructType([*self.tables[name].schema.fields, T.StructField("batch", T.LongType())])
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def paths(self, name: str, parts: Iterable[int] | None = None, since: int | None = None) -> list[str]:
        """The folders that hold a table, or the given parts of it, or those from ``since`` on."""
        kept = self.folders.get(name, {})
        wanted = kept if parts is None else [str(p) for p in parts if str(p) in kept]
        wanted = [p for p in wanted if since is None or int(p) >= since]
        return [self._path(name, folder, p) for p in wanted for folder, _ in kept[p]]

    def read(self, name: str, parts: Iterable[int] | None = None, since: int | None = None) -> DataFrame:
        """All rows of earlier batches, with their ``batch``; ``newest`` picks those that count."""
        return self._load(name, self.paths(name, parts, since))

    def _save(self, name: str, folder: str, rows: DataFrame) -> list[str]:
        """Write rows, which have their batch, to a folder; returns the parts written."""
        table, columns = self.tables[name], [*self.tables[name].schema.names, "batch"]
        if not table.part:
            rows.select(*columns).write.mode("overwrite").parquet(self._path(name, folder, WHOLE))
            return [WHOLE]
        rows = rows.select(*columns, F.col(table.part).alias("shard"))
        rows.write.mode("overwrite").partitionBy("shard").parquet(self._path(name, folder, WHOLE))
        path, fs = file_system(self.spark, self._path(name, folder, WHOLE))
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        return [n.partition("=")[2] for n in names if n.startswith("shard=")]

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write this batch's rows of a table and read them back; other batches see them after ``finish``."""
        folder = f"batch={self.batch}"
        self.written[name] = self._save(name, folder, rows.withColumn("batch", F.lit(self.batch).cast("long")))
        return self._load(name, [self._path(name, folder, p) for p in self.written[name]])

    def _merge(self, name: str, level: int) -> bool:
        """Merge the folders of a level in all parts that have enough of them."""
        kept = self.folders[name]
        due = {p: [f for f in folders if f[1] == level] for p, folders in kept.items()}
        due = {p: folders for p, folders in due.items() if len(folders) >= FANOUT}
        if due:
            rows = self._load(name, [self._path(name, folder, p) for p, folders in due.items() for folder, _ in folders])
            merged = f"merged={self.batch}-{level}"
            key = self.tables[name].key
            self._save(name, merged, newest(rows, key) if key else rows)
            for part in due:  # older folders have higher levels
                kept[part] = [f for f in kept[part] if f[1] > level] + [[merged, level + 1]] + [f for f in kept[part] if f[1] < level]
        return bool(due)

    def finish(self) -> None:
        """Merge what is due and let later batches and readers see this batch."""
        for name, parts in self.written.items():
            for part in parts:
                self.folders.setdefault(name, {}).setdefault(part, []).append([f"batch={self.batch}", 0])
            level = 0
            while self._merge(name, level):
                level += 1
        write_text(self.spark, f"{self.root}/_manifest-{self.next_slot}", json.dumps({"batch": self.batch, "tables": self.folders}))
