"""Target databases: catalog tables written by the jobs, with checked swaps and per-run ownership.

A target is a catalog database whose tables live in a folder the caller names (on a cluster, a
shared folder). A replacement is written under a new name, checked, and only then renamed into
place, so at any moment the old or the new table is complete. A ``TargetDatabase`` drops only tables
it wrote itself in the same run; a table of an earlier run that it replaces stays under another name.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ferry.session import new_run_dir

_NAME = re.compile(r"^[a-z_][a-z0-9_]*$")
# A replaced table's name goes on with the time of its replacement.
_RETIRED = re.compile(r"^(.+)__old_(\d{20})$")


class TargetDatabase:
    def __init__(self, spark: SparkSession, name: str, location: str):
        if not _NAME.match(name):
            raise ValueError(f"invalid database name {name!r}")
        self.spark = spark
        self.name = name
        self.location = location
        self._written: set[str] = set()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
        self._recover()

    def _recover(self) -> None:
        """Give tables their names back that a stopped run had retired without putting the new ones in place."""
        latest = dict(sorted((m[1], m[0]) for m in map(_RETIRED.match, self._names()) if m))
        for table, retired in latest.items():
            if not self.exists(table):
                self.rename(retired, table)

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "TargetDatabase":
        """A new, empty database for one run of ``job``, stored under the work folder."""
        name = f"{job}_{uuid.uuid4().hex[:10]}".lower()
        return cls(spark, name, new_run_dir(spark, job))

    def qualified(self, table: str) -> str:
        return f"`{self.name}`.`{table.lower()}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.name}.{table.lower()}")

    def _names(self) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(self.name) if not t.isTemporary)

    def tables(self) -> list[str]:
        """The current tables, without replaced ones."""
        return [t for t in self._names() if not _RETIRED.match(t)]

    def replaced_tables(self) -> list[str]:
        """Tables of earlier runs that were replaced, oldest first. Drop them once they are no longer needed."""
        return sorted(filter(_RETIRED.match, self._names()), key=lambda t: _RETIRED.match(t)[2])

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def write(self, table: str, df: DataFrame, mode: str = "overwrite", **options) -> DataFrame:
        writer = df.write.mode(mode).format("parquet")
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.saveAsTable(self.qualified(table))
        self._written.add(table.lower())
        return self.read(table)

    def rename(self, old: str, new: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(old)} RENAME TO {self.qualified(new)}")
        if old.lower() in self._written:
            self._written.discard(old.lower())
            self._written.add(new.lower())

    def drop(self, table: str) -> None:
        """Drop a table this object wrote in this run; other tables are never removed."""
        if table.lower() not in self._written:
            raise PermissionError(f"{table} was not written by this run and is left in place")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        self._written.discard(table.lower())

    def owns(self, table: str) -> bool:
        return table.lower() in self._written

    def commit(self, staged: str, table: str) -> DataFrame:
        """Put the staged table in place of ``table`` by renames alone.

        The old table is dropped if this run wrote it, and otherwise listed in ``replaced_tables``. Should the run end
        between the two renames, the old table gets its name back when the database is opened again.
        """
        if not self.exists(table):
            self.rename(staged, table)
            return self.read(table)
        retired, own = f"{table}__old_{time.time_ns():020d}", self.owns(table)
        self.rename(table, retired)
        try:
            self.rename(staged, table)
        except Exception:
            self.rename(retired, table)
            raise
        if own:
            self.drop(retired)
        return self.read(table)

    def replace(self, table: str, df: DataFrame, check: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Write ``df`` under a new name, run ``check`` on the stored rows, then swap it in.

        The old table stays untouched until the check passes; if it raises, the new rows are dropped
        and the error propagates.
        """
        staged = f"{table}__new"
        stored = self.write(staged, df)
        try:
            if check is not None:
                check(stored)
        except Exception:
            self.drop(staged)
            raise
        return self.commit(staged, table)
