"""Published tables that change from one complete version to the next in a single catalog step.

Every version is a table of its own, which Spark manages; the published name is a view of one of them.  Readers see the old rows
until the new version is complete, a publish that fails changes nothing for them, and an earlier version can return without being built again.
The catalog remembers versions across sessions if it is a persistent one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from retrospect.sources.sinks import ensure_database, quote, text_literal


@dataclass(frozen=True)
class Version:
    number: int
    table: str
    label: str
    run: str


class VersionedTable:
    def __init__(self, spark: SparkSession, name: str):
        """``name`` is the published name, with its database."""
        self.spark, self.name = spark, name
        self.database, self.short = name.split(".")
        ensure_database(spark, self.database)

    def _properties(self, table: str) -> dict[str, str]:
        return {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {quote(table)}").collect()}

    def versions(self) -> list[Version]:
        """The complete versions that are stored, oldest first."""
        found = []
        for r in self.spark.sql(f"SHOW TABLES IN {quote(self.database)} LIKE {text_literal(self.short + '__v*')}").collect():
            table = f"{self.database}.{r.tableName}"
            p = self._properties(table)
            if "version" in p:
                found.append(Version(int(p["version"]), table, p["label"], p["run"]))
        return sorted(found, key=lambda v: v.number)

    def current(self) -> Version | None:
        """The version that readers of the published name see."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        shown = self._properties(self.name).get("shows")
        return next((v for v in self.versions() if v.table == shown), None)

    def _complete(self, table: str, label: str, run: str) -> Version:
        number = max((v.number for v in self.versions()), default=0) + 1
        self.spark.sql(
            f"ALTER TABLE {quote(table)} SET TBLPROPERTIES ('version' = '{number}', 'label' = {text_literal(label)}, 'run' = {text_literal(run)})")
        return Version(number, table, label, run)

    def show(self, version: Version) -> None:
        """Let the published name stand for ``version``."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quote(self.name)} TBLPROPERTIES ('shows' = {text_literal(version.table)}) AS SELECT * FROM {quote(version.table)}")

    def _new_name(self) -> str:
        return f"{self.name}__v_{uuid.uuid4().hex[:12]}"

    def _keep_plain_table(self) -> None:
        """A plain table that has the published name becomes the first version."""
        if self.spark.catalog.tableExists(self.name) and self.spark.catalog.getTable(self.name).tableType != "VIEW":
            table = self._new_name()
            self.spark.sql(f"ALTER TABLE {quote(self.name)} RENAME TO {quote(table)}")
            self.show(self._complete(table, "", ""))

    def publish(self, df: DataFrame, label: str = "", partition_by: Sequence[str] = ()) -> Version:
        """Write ``df`` as a new version, then show it.  If that fails, nothing of it stays and the old version remains.

        Columns of ``partition_by`` must be the last ones of ``df``.
        """
        self._keep_plain_table()
        table = self._new_name()
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        parts = f" PARTITIONED BY ({', '.join(map(quote, partition_by))})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {quote(table)} ({columns}) USING parquet{parts}")
        try:
            df.write.insertInto(table)
            version = self._complete(table, label, self.spark.sparkContext.applicationId)
        except BaseException:
            self.spark.sql(f"DROP TABLE {quote(table)}")
            raise
        self.show(version)
        return version

    def go_back(self) -> Version:
        """Show the version published before the current one."""
        now = self.current()
        earlier = [v for v in self.versions() if now and v.number < now.number]
        if not earlier:
            raise ValueError(f"{self.name} has no earlier version")
        self.show(earlier[-1])
        return earlier[-1]

    def free_others(self) -> list[Version]:
        """Remove the versions not shown, with their files; returns those left.

        Only versions that this Spark application has written are removed.  Those of earlier ones are returned
        for someone to drop who knows that nobody needs them.
        """
        now, left = self.current(), []
        for v in self.versions():
            if v != now and v.run == self.spark.sparkContext.applicationId:
                self.spark.sql(f"DROP TABLE {quote(v.table)}")
            elif v != now:
                left.append(v)
        return left
