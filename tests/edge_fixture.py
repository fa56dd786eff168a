"""A small made-up school full of awkward rows, written as Parquet files.

Every name and id here is invented for the tests.  The rows cover: a deleted
student with attendance, a branch with only tutors, a teacher whose classes
have no enrolments, repeated registrations, one id used by a teacher and a
tutor, a substitute session teacher, a first teacher missing from the
directory, a session without a start time, row ids that collide across
branches, each class eligibility condition failing alone, all seven
delivery-mode masks, dirty counts and null flags and times.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from retrospect.sources import SOURCE_SCHEMAS
from retrospect.sources.schemas import CLASS_SEATS

ARROW = {"string": pa.string(), "int": pa.int32(), "timestamp_ntz": pa.timestamp("us"), "date": pa.date32()}


def ts(text):
    return dt.datetime.fromisoformat(text)


def d(text):
    return dt.date.fromisoformat(text)


def _class(city, cla, total, ctype, start, tea, tutor, term="1", flags=("0", "0", "0"), venue=None):
    v = venue or f"v{cla}"
    return (city, cla, total, v, v, f"j{cla}", f"j{cla}", f"l{cla}", f"l{cla}", ctype, term, d(start) if start else None,
            tea, tutor, *flags)


def edge_rows() -> dict[str, list[tuple]]:
    students = [
        ("1", "North", "s1", "Ann2(A)", ts("2015-03-01 00:00:00"), "0"),
        ("1", "North", "s1", "Ann2(A)", ts("2015-03-01 00:00:00"), "0"),
        ("1", "North ", "s2", "Bo（3）", ts("2016-05-01 00:00:00"), "0"),
        ("1", "North", "s3", None, ts("2014-01-01 00:00:00"), "0"),
        ("1", "North", "s4", "Di", ts("2013-01-01 00:00:00"), "1"),
        ("1", "North", "s5", "Eve", None, "0"),
        ("1", "North", "23", "Col,lide", ts("2016-01-01 00:00:00"), "0"),
        ("12", "East", "3", "Col（lide）", ts("2016-01-01 00:00:00"), "0"),
        ("2", "South", "s1", "Ed", ts("2018-01-08 23:59:59"), "0"),
        ("2", "South", "s6", "Fox", ts("2018-01-09 00:00:00"), "0"),
        ("2", "South", "s7", "Gil", ts("2017-02-02 00:00:00"), None),
    ]
    classes = [
        _class("1", "c1", 4, "4", "2017-09-01", "t1", None),
        _class("1", "c2", 3, "1", "2018-01-01", "t2", None),
        _class("1", "c3", 2, "2", "2016-07-01", "t1", "u1"),
        _class("1", "c4", 1, "2", "2018-02-01", "t2", "u1"),
        _class("1", "c5", 2, "4", "2017-01-01", "t3", None),
        _class("1", "d1", 2, "4", "2017-01-01", "t1", None, flags=("1", "0", "0")),
        _class("1", "d2", 2, "4", "2017-01-01", "t1", None, flags=("0", "1", "0")),
        _class("1", "d3", 2, "4", "2017-01-01", "t1", None, flags=("0", "0", "1")),
        _class("1", "d4", 2, "4", "2017-01-01", "t1", None, term="6"),
        _class("1", "d5", 2, "3", "2017-01-01", "t1", None),
        _class("1", "d6", 2, "4", None, "t1", None),
        _class("1", "d7", 2, None, "2017-01-01", "t1", None, flags=(None, "0", "0")),
        _class("1", "x1", 2, "1", "2017-03-01", "x9", None),
        _class("12", "c1", 2, "1", "2017-03-01", "t1", None),
        _class("2", "c1", 1, "1", "2018-01-08", "t9", None, venue="  long venue name  "),
        _class("2", "c2", 3, "2", "2017-05-01", None, "u2"),
        _class("2", "c3", None, "4", "2017-05-01", "t1", None),
        _class("3", "k1", 2, "2", "2017-05-01", "t8", "u3"),
    ]
    sessions = []
    for row in classes:
        city, cla, total, start, tea = row[0], row[1], row[2], row[11], row[12]
        if start is None or total is None:
            continue
        for n in range(1, total + 1):
            sessions.append((city, cla, f"{cla}-{n}", n, start + dt.timedelta(days=7 * (n - 1)), "09:00", tea))
    sessions.append(("1", "c1", "c1-2", 2, d("2017-09-08"), "09:00", "t1"))
    sessions = [
        (c, k, i, n, day, None if (k == "c3" and n == 2) else t, "t2" if (k == "c1" and n == 3) else tea)
        for c, k, i, n, day, t, tea in sessions
    ]
    registrations = [
        ("1", "North", "s1", "c1", "1", ts("2017-08-01 00:00:00"), 4),
        ("1", "North", "s1", "c1", "1", ts("2017-08-01 00:00:00"), 4),
        ("1", "North", "s1", "c2", "1", ts("2017-12-01 00:00:00"), 3),
        ("1", "North", "s1", "c4", "1", ts("2018-01-20 00:00:00"), 1),
        ("1", "North", "s2", "c3", "1", ts("2016-07-05 00:00:00"), 1),
        ("1", "North", "s3", "c1", "0", ts("2017-08-01 00:00:00"), 4),
        ("1", "North", "s3", "c3", "1", ts("2016-07-05 00:00:00"), 9),
        ("1", "North", "s4", "c1", "1", ts("2017-08-01 00:00:00"), 2),
        ("1", "North", "s5", "c1", None, ts("2017-08-01 00:00:00"), 2),
        ("1", "North", "s5", "c2", "1", None, 2),
        ("1", "North", "s5", "x1", "1", ts("2017-03-01 00:00:00"), None),
        ("1", "North", "23", "c2", "1", ts("2018-01-08 12:00:00"), 3),
        ("1", "North", "s9", "c1", "1", ts("2017-08-01 00:00:00"), 0),
        ("1", "North", "s8", "zz", "1", ts("2017-08-01 00:00:00"), 2),
        ("1", "North", "s1", "d1", "1", ts("2017-01-01 00:00:00"), 2),
        ("1", "North", "s1", "d5", "1", ts("2017-01-01 00:00:00"), 2),
        ("12", "East", "3", "c1", "1", ts("2017-03-01 00:00:00"), 2),
        ("2", "South", "s1", "c1", "1", ts("2018-01-08 08:30:00"), 1),
        ("2", "South", "s7", "c2", "1", ts("2017-05-01 00:00:00"), 3),
        ("2", "South", "s7", "c3", "1", ts("2017-05-01 00:00:00"), 3),
        ("3", "West", "w1", "k1", "1", ts("2017-05-01 00:00:00"), 2),
    ]
    refunds = [
        ("1", "North", "s2", "c1", "2", ts("2017-09-10 00:00:00"), 3, 2),
        ("1", "North", "s2", "c1", "2", ts("2017-09-10 00:00:00"), 3, 2),
        ("1", "North", "s3", "c2", "1", ts("2017-12-20 00:00:00"), 3, 3),
        ("1", "North", "s3", "c1", "2", ts("2017-09-20 00:00:00"), 4, 5),
        ("1", "North", "s4", "c3", "2", ts("2016-07-20 00:00:00"), None, 1),
        ("1", "North", "s5", "c3", "3", None, 2, 1),
        ("2", "South", "s7", "c2", "2", ts("2016-01-01 00:00:00"), 3, 1),
        ("2", "South", "s7", "c2", None, ts("2017-06-01 00:00:00"), 3, 1),
    ]
    teachers = [
        ("1", "North", "t1", "Fay1", "Fay1", "002", ts("2012-01-01 18:00:00"), "0"),
        ("1", "North", "t2", "Gus", "Gus", "003", ts("2015-06-01 00:00:00"), "0"),
        ("1", "North", "t3", "Hank", "Hank", None, ts("2015-06-01 09:00:00"), "0"),
        ("1", "North", "x9", "Xen", "Xen", "009", ts("2014-01-01 00:00:00"), "0"),
        ("2", "South", "t1", "Hal", "Hal(9)", "004", ts("2017-01-01 00:00:00"), "0"),
        ("12", "East", "t1", "Ida", "Ida", "005", ts("2016-01-01 00:00:00"), "1"),
    ]
    tutors = [
        ("1", "North", "u1", "Ivy(2)", "001", ts("2012-01-01 20:00:00"), "0"),
        ("1", "North", "x9", "Xia", "010", ts("2014-01-01 00:00:00"), "1"),
        ("2", "South", "u2", "Jo", None, ts("2016-01-01 00:00:00"), "0"),
        ("3", "West", "u3", "Kit", "011", ts("2017-01-01 00:00:00"), "0"),
    ]
    class_seats = [("1", "c1", 2), ("1", "c2", 0), ("1", "c3", None), ("2", "c1", 20), ("9", "never", 5)]
    return dict(class_seats=class_seats, students=students, registrations=registrations, refunds=refunds, classes=classes,
                sessions=sessions, teachers=teachers, tutors=tutors)


def write_tables(folder: str, rows: dict[str, list[tuple]]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, schema in {**SOURCE_SCHEMAS, "class_seats": CLASS_SEATS}.items():
        fields = [(f.name, ARROW[f.dataType.simpleString()]) for f in schema.fields]
        arrow_schema = pa.schema(fields)
        cols = list(zip(*rows.get(name, []))) if rows.get(name) else [[] for _ in fields]
        table = pa.table({n: pa.array(list(c), type=t) for (n, t), c in zip(fields, cols)}, schema=arrow_schema)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder
