"""An index beside a published table that finds the rows whose text contains a given one.

A text contains another if it continues with it from some character on.  So the index holds every row once for each
character of its text, in order of what follows from there, and a search reads one range of that order instead of the
whole table.  Entries carry their whole row: nothing has to be looked up in the table afterwards.  For short texts such
as names that takes a few times the room of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retrospect.sources.versions import Version, VersionedTable

#: Folders of the index, by first character, and characters of each entry that are kept in order.
PARTS, LEAD = 32, 8
PLACE, START, PART = "index_place", "index_start", "index_part"


def _part(start: Column) -> Column:
    return F.pmod(F.xxhash64(F.substring(start, 1, 1)), F.lit(PARTS)).cast("int")


class TextIndex:
    def __init__(self, table: VersionedTable, column: str):
        """Indexes the text ``column`` of ``table``."""
        self.table, self.column = table, column
        self.entries = VersionedTable(table.spark, f"{table.name}_{column}_index")

    def build(self) -> Version:
        """Index the version that the table shows now.  Null and empty texts have no entries."""
        shown = self.table.current()
        if shown is None:
            raise ValueError(f"{self.table.name} has no published version")
        rows = self.table.spark.table(shown.table)
        text = F.col(self.column)
        placed = rows.where(F.char_length(text) > 0).select("*", F.explode(F.sequence(F.lit(1), F.char_length(text))).alias(PLACE))
        entries = placed.withColumn(START, F.substring(text, F.col(PLACE), F.lit(LEAD))).withColumn(PART, _part(F.col(START)))
        # Many texts may end alike; the hash lets several tasks share them.
        ordered = entries.repartitionByRange(PART, START, F.xxhash64(*rows.columns)).sortWithinPartitions(PART, START)
        return self.entries.publish(ordered, label=shown.table, partition_by=[PART])

    def search(self, text: str) -> DataFrame:
        """Rows of the shown version that contain ``text``, character by character and without wildcards.

        A version that is not indexed yet is read whole.
        """
        if not text:
            raise ValueError("search text must be non-empty")
        shown, indexed = self.table.current(), self.entries.current()
        if shown is None:
            raise ValueError(f"{self.table.name} has no published version")
        if indexed is None or indexed.label != shown.table:
            return self.table.spark.table(shown.table).where(F.col(self.column).contains(text))
        found = self.table.spark.table(indexed.table).where(
            (F.col(PART) == _part(F.lit(text))) & F.col(START).startswith(text[:LEAD]) & (F.instr(self.column, text) == F.col(PLACE)))
        return found.drop(PLACE, START, PART)
