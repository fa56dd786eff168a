"""Source tables laid out by branch, for jobs that read a few branches or the latest rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from retrospect.sources.tables import Sources, table_path

#: The time by which the rows of a table are filtered.
TIMES = {
    "students": "create_time", "registrations": "reg_time", "refunds": "refund_time", "classes": "cla_s_date", "sessions": "cuc_date",
    "teachers": "create_time", "tutors": "create_time",
}


def store_by_branch(src: Sources, folder: str) -> Sources:
    """Write all tables into a new folder, partitioned by branch and in order of time, and read them from there.

    A filter on ``city_id`` then opens only the files of these branches, and a cutoff only the parts of
    a file that reach it.  Large branches get several files, each with a span of time of its own.
    """
    for name, rows in src.as_dict().items():
        time = TIMES[name]
        ordered = rows.repartitionByRange("city_id", F.col(time)).sortWithinPartitions("city_id", time)
        ordered.write.mode("errorifexists").partitionBy("city_id").parquet(table_path(folder, name))
    return Sources.load(src.students.sparkSession, folder)
