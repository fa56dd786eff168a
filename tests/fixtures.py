"""A small hand-built school, with expected profiles worked out by hand.

All names and ids are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from retrospect.sources import SOURCE_SCHEMAS, Sources


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _class(city, cla, total, ctype, start, tea, tutor):
    return (city, cla, total, f"v{cla}", f"v{cla}", f"j{cla}", f"j{cla}", f"l{cla}", f"l{cla}", ctype, "1",
            d(start), tea, tutor, "0", "0", "0")


def golden_sources(spark: SparkSession) -> Sources:
    students = [
        ("1", "North", "s1", "Ann2(A)", ts("2015-03-01 00:00:00"), "0"),
        ("1", "North", "s2", "Bo（3）", ts("2016-05-01 00:00:00"), "0"),
        ("1", "North", "s3", "Cy", ts("2014-01-01 00:00:00"), "0"),
        ("1", "North", "s4", "Di", ts("2013-01-01 00:00:00"), "1"),
        ("2", "South", "s1", "Ed", ts("2018-01-08 08:00:00"), "0"),
    ]
    classes = [
        _class("1", "c1", 4, "4", "2017-09-01", "t1", None),
        _class("1", "c2", 3, "1", "2018-01-01", "t2", None),
        _class("1", "c3", 2, "2", "2016-07-01", "t1", "u1"),
        _class("1", "c4", 1, "2", "2018-02-01", "t2", "u1"),
        _class("2", "c1", 1, "1", "2018-01-08", "t1", None),
    ]
    sessions = []
    for city, cla, total, _v, _vn, _j, _jn, _l, _ln, _t, _term, start, tea, _tu, *_ in classes:
        for n in range(1, total + 1):
            sessions.append((city, cla, f"{cla}-{n}", n, start + dt.timedelta(days=7 * (n - 1)), "09:00", tea))
    registrations = [
        ("1", "North", "s1", "c1", "1", ts("2017-08-01 00:00:00"), 4),
        ("1", "North", "s1", "c2", "1", ts("2017-12-01 00:00:00"), 3),
        ("1", "North", "s1", "c4", "1", ts("2018-01-20 00:00:00"), 1),
        ("1", "North", "s2", "c3", "1", ts("2016-07-05 00:00:00"), 1),
        ("1", "North", "s3", "c1", "0", ts("2017-08-01 00:00:00"), 4),
        ("2", "South", "s1", "c1", "1", ts("2018-01-08 08:30:00"), 1),
    ]
    refunds = [
        ("1", "North", "s2", "c1", "2", ts("2017-09-10 00:00:00"), 3, 2),
        ("1", "North", "s3", "c2", "1", ts("2017-12-20 00:00:00"), 3, 3),
    ]
    teachers = [
        ("1", "North", "t1", "Fay1", "Fay1", "002", ts("2012-01-01 18:00:00"), "0"),
        ("1", "North", "t2", "Gus", "Gus", "003", ts("2015-06-01 00:00:00"), "0"),
        ("2", "South", "t1", "Hal", "Hal", "004", ts("2017-01-01 00:00:00"), "0"),
    ]
    tutors = [("1", "North", "u1", "Ivy(2)", "001", ts("2012-01-01 20:00:00"), "0")]
    rows = dict(students=students, registrations=registrations, refunds=refunds, classes=classes,
                sessions=sessions, teachers=teachers, tutors=tutors)
    return Sources(**{n: spark.createDataFrame(rows[n], SOURCE_SCHEMAS[n]) for n in SOURCE_SCHEMAS})
