"""Reference SQL (DuckDB dialect) for the branch reports, audits and streams.

Defaults: cutoff 2018-01-08, top 10 classes, search text '浩宇'.  The yearly
backfills are the single-cutoff profile SQL with the cutoff substituted for
each 8 January from 2014 to 2018.
"""

from retrospect.plans.staff_sql import STAFF_STAGES_CTE
from retrospect.plans.students_sql import STUDENT_STAGES_CTE


def _students(select: str) -> str:
    return "WITH " + STUDENT_STAGES_CTE.strip() + "\n" + select


def _staff(select: str) -> str:
    return "WITH " + STAFF_STAGES_CTE.strip() + "\n" + select


def _at(cte: str, year: int) -> str:
    """A stage CTE with its 2018-01-08 cutoff moved to 8 January of ``year``."""
    return (
        cte.replace("DATE '2018-01-08'", f"DATE '{year}-01-08'")
        .replace("2018 - year(", f"{year} - year(")
        .replace("2018 - TRY_CAST(", f"{year} - TRY_CAST(")
    )


BACKFILL_YEARS = (2014, 2015, 2016, 2017, 2018)

BRANCH_ACTIVE_STUDENTS_SQL = _students("SELECT city_id, count(*) AS students FROM live GROUP BY city_id")

BRANCH_SIGNUP_COHORTS_SQL = _students("""
SELECT city_id, CAST(year(create_time) AS INTEGER) AS signup_year,
       CAST(2018 - year(create_time) AS INTEGER) AS study_years, count(*) AS students
FROM live GROUP BY city_id, year(create_time)
""")

BRANCH_MODE_MIX_SQL = _students("""
SELECT city_id, class_type, count(*) AS students,
       count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share
FROM profile GROUP BY city_id, class_type
""")

FIRST_SUBJECT_MIX_SQL = _students("""
SELECT city_id, stu_first_class_subject_id, count(*) AS students FROM profile
GROUP BY city_id, stu_first_class_subject_id
""")

STUDY_YEARS_DISTRIBUTION_SQL = _students("""
SELECT city_id, stu_study_years, count(*) AS students, avg(stu_curriculum_amounts) AS avg_lessons
FROM profile GROUP BY city_id, stu_study_years
""")

STAFF_TENURE_DISTRIBUTION_SQL = _staff("""
SELECT tea_city_id, tea_teach_years, count(*) AS staff, CAST(sum(tea_cuc_amounts) AS BIGINT) AS sessions
FROM profile GROUP BY tea_city_id, tea_teach_years
""")

REFUND_RATE_BY_BRANCH_SQL = """
SELECT city_id, CAST(sum(p) AS BIGINT) AS paid, CAST(sum(w) AS BIGINT) AS withdrawn,
       CASE WHEN sum(p) > 0 THEN CAST(sum(w) AS DOUBLE) / CAST(sum(p) AS DOUBLE) END AS rate
FROM (
  SELECT city_id, 1 AS p, 0 AS w FROM registrations
  WHERE pay_flag = '1' AND CAST(reg_time AS DATE) <= DATE '2018-01-08'
  UNION ALL
  SELECT city_id, 0 AS p, 1 AS w FROM refunds
  WHERE ret_cla_type = '2' AND CAST(refund_time AS DATE) <= DATE '2018-01-08'
) GROUP BY city_id
"""

LATE_JOINER_SHARE_SQL = _students("""
SELECT city_id, class_type, count(*) AS enrolments, count(*) FILTER (WHERE cuc_start_no > 1) AS late,
       CAST(count(*) FILTER (WHERE cuc_start_no > 1) AS DOUBLE) / count(*) AS share
FROM paid_span GROUP BY city_id, class_type
""")

VENUE_SESSION_COUNTS_SQL = _students("""
SELECT c.city_id, c.venue_id, count(*) AS sessions, count(DISTINCT c.cla_id) AS classes
FROM held h JOIN started c ON h.city_id = c.city_id AND h.cla_id = c.cla_id
GROUP BY c.city_id, c.venue_id
""")

STAFF_MONTHLY_SESSIONS_SQL = _staff("""
SELECT a.city_id, a.tea_id, strftime(s.cuc_date, '%Y-%m') AS month, count(*) AS sessions
FROM staff_cls a JOIN sessions s ON a.city_id = s.city_id AND a.cla_id = s.cla_id
WHERE s.cuc_date <= DATE '2018-01-08'
GROUP BY a.city_id, a.tea_id, strftime(s.cuc_date, '%Y-%m')
""")

TOP_CLASSES_BY_ENROLMENT_SQL = """
SELECT t.city_id, CAST(t.rk AS INTEGER) AS rank, t.cla_id, t.enrolments, c.subj_name
FROM (
  SELECT city_id, cla_id, enrolments,
         row_number() OVER (PARTITION BY city_id ORDER BY enrolments DESC, cla_id) AS rk
  FROM (SELECT city_id, cur_cla_id AS cla_id, count(*) AS enrolments FROM registrations
        WHERE pay_flag = '1' AND CAST(reg_time AS DATE) <= DATE '2018-01-08'
        GROUP BY city_id, cur_cla_id)
) t LEFT JOIN classes c ON t.city_id = c.city_id AND t.cla_id = c.cla_id
WHERE t.rk <= 10
"""

BRANCH_LESSON_QUANTILES_SQL = _students("""
, hist AS (SELECT city_id, stu_curriculum_amounts AS v, count(*) AS n FROM stats GROUP BY city_id, stu_curriculum_amounts)
, cum AS (SELECT city_id, v, sum(n) OVER (PARTITION BY city_id ORDER BY v) AS upto, sum(n) OVER (PARTITION BY city_id) AS total FROM hist)
SELECT city_id, CAST(max(total) AS BIGINT) AS students,
       CAST(min(v) FILTER (WHERE 4 * upto >= 1 * total) AS BIGINT) AS q25,
       CAST(min(v) FILTER (WHERE 4 * upto >= 2 * total) AS BIGINT) AS q50,
       CAST(min(v) FILTER (WHERE 4 * upto >= 3 * total) AS BIGINT) AS q75,
       CAST(max(v) AS BIGINT) AS max_lessons
FROM cum GROUP BY city_id
""")

FIRST_ONLINE_DELAY_SQL = _students("""
SELECT city_id, stu_id,
       CAST(date_diff('day', CAST(substr(stu_first_class_time, 1, 10) AS DATE),
                      CAST(substr(stu_first_online_class_time, 1, 10) AS DATE)) AS INTEGER) AS days,
       (substr(stu_first_class_time, 1, 10) = substr(stu_first_online_class_time, 1, 10)
        AND stu_first_class_time = stu_first_online_class_time) AS online_first
FROM profile WHERE stu_first_class_time IS NOT NULL AND stu_first_online_class_time IS NOT NULL
""")

STAFF_DISTINCT_STUDENTS_SQL = _staff("""
SELECT a.city_id, a.tea_id, count(DISTINCT e.stu_id) AS students
FROM staff_cls a JOIN (
  SELECT city_id, cur_cla_id AS cla_id, stu_id FROM registrations
  WHERE pay_flag = '1' AND CAST(reg_time AS DATE) <= DATE '2018-01-08'
  UNION ALL
  SELECT city_id, rc_cla_id AS cla_id, stu_id FROM refunds
  WHERE ret_cla_type = '2' AND CAST(refund_time AS DATE) <= DATE '2018-01-08'
) e ON a.city_id = e.city_id AND a.cla_id = e.cla_id
GROUP BY a.city_id, a.tea_id
""")

SUBSTITUTE_SESSIONS_SQL = """
SELECT s.city_id, s.cla_id, s.cuc_id, s.cuc_no, s.cuc_date, s.tea_id AS session_tea_id, c.tea_id AS class_tea_id
FROM sessions s JOIN classes c ON s.city_id = c.city_id AND s.cla_id = c.cla_id
WHERE s.cuc_date <= DATE '2018-01-08' AND s.tea_id IS NOT NULL AND c.tea_id IS NOT NULL AND s.tea_id <> c.tea_id
"""

SESSION_HEADCOUNT_SQL = _students("""
SELECT city_id, cla_id, cuc_no, count(*) AS headcount, count(DISTINCT stu_id) AS students
FROM att GROUP BY city_id, cla_id, cuc_no
""")

CLASS_ENROLMENT_COUNTS_SQL = _students("""
SELECT e.city_id, e.cla_id, CAST(sum(e.p) AS BIGINT) AS paid, CAST(sum(e.w) AS BIGINT) AS withdrawn,
       bool_or(k.cla_id IS NOT NULL) AS known, bool_or(st.cla_id IS NOT NULL) AS eligible
FROM (
  SELECT city_id, cur_cla_id AS cla_id, 1 AS p, 0 AS w FROM registrations
  WHERE pay_flag = '1' AND CAST(reg_time AS DATE) <= DATE '2018-01-08'
  UNION ALL
  SELECT city_id, rc_cla_id AS cla_id, 0 AS p, 1 AS w FROM refunds
  WHERE ret_cla_type = '2' AND CAST(refund_time AS DATE) <= DATE '2018-01-08'
) e
LEFT JOIN classes k ON e.city_id = k.city_id AND e.cla_id = k.cla_id
LEFT JOIN started st ON e.city_id = st.city_id AND e.cla_id = st.cla_id
GROUP BY e.city_id, e.cla_id
""")


def _link(name: str, src: str, src_col: str, dst: str, dst_col: str) -> str:
    return (
        f"SELECT '{name}' AS link, count(*) AS checked, "
        f"count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {dst} t WHERE t.city_id = s.city_id AND t.{dst_col} = s.{src_col})) AS missing "
        f"FROM {src} s WHERE s.{src_col} IS NOT NULL"
    )


DANGLING_REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join([
    _link("registrations.student", "registrations", "stu_id", "students", "stu_id"),
    _link("registrations.class", "registrations", "cur_cla_id", "classes", "cla_id"),
    _link("refunds.student", "refunds", "stu_id", "students", "stu_id"),
    _link("refunds.class", "refunds", "rc_cla_id", "classes", "cla_id"),
    _link("sessions.class", "sessions", "cla_id", "classes", "cla_id"),
    _link("classes.teacher", "classes", "tea_id", "teachers", "tea_id"),
    _link("classes.tutor", "classes", "tutor_id", "tutors", "tutor_id"),
    _link("sessions.teacher", "sessions", "tea_id", "teachers", "tea_id"),
])

DUPLICATE_ENROLMENT_AUDIT_SQL = """
WITH r AS (
  SELECT city_id, stu_id, cur_cla_id AS cla_id, count(*) AS c FROM registrations WHERE pay_flag = '1'
  GROUP BY city_id, city_name, stu_id, cur_cla_id, pay_flag, reg_time, reg_cuc_cnt
), f AS (
  SELECT city_id, stu_id, rc_cla_id AS cla_id, count(*) AS c FROM refunds WHERE ret_cla_type = '2'
  GROUP BY city_id, city_name, stu_id, rc_cla_id, ret_cla_type, refund_time, reg_cuc_cnt, ret_cuc_cnt
)
SELECT city_id, stu_id, cla_id, CAST(sum(p) AS BIGINT) AS paid_rows, CAST(sum(w) AS BIGINT) AS withdrawn_rows,
       CAST(sum(rep) AS BIGINT) AS exact_repeats
FROM (SELECT city_id, stu_id, cla_id, c AS p, 0 AS w, c - 1 AS rep FROM r
      UNION ALL SELECT city_id, stu_id, cla_id, 0 AS p, c AS w, c - 1 AS rep FROM f)
GROUP BY city_id, stu_id, cla_id HAVING sum(p) + sum(w) >= 2
"""

PROFILE_ID_COLLISIONS_SQL = _students("""
SELECT id, count(*) AS pairs FROM (SELECT DISTINCT id, city_id, stu_id FROM profile) GROUP BY id HAVING count(*) > 1
""")

FIRST_TEACHER_UNKNOWN_SQL = _students("""
SELECT p.city_id, p.stu_id, p.stu_first_class_teacher_id,
       CASE WHEN p.stu_first_class_teacher_id IS NULL THEN 'null_id' ELSE 'not_in_directory' END AS reason
FROM profile p
WHERE p.stu_first_class_teacher_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM teachers t WHERE t.city_id = p.city_id AND t.tea_id = p.stu_first_class_teacher_id)
""")

UNKNOWN_START_FIRST_CLASS_SQL = _students("""
SELECT city_id, stu_id, min(class_time) AS timed_first, count(*) FILTER (WHERE class_time IS NULL) AS untimed
FROM att GROUP BY city_id, stu_id HAVING count(*) FILTER (WHERE class_time IS NULL) > 0
""")

CITY_NAME_VARIANTS_SQL = """
SELECT city_id, city_name, count(*) AS rows FROM students
WHERE city_id IN (SELECT city_id FROM (SELECT DISTINCT city_id, city_name FROM students) GROUP BY city_id HAVING count(*) >= 2)
GROUP BY city_id, city_name
"""

REGISTRATION_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT r.*, CASE WHEN c.cla_id IS NULL THEN 'no_class'
                   WHEN r.reg_cuc_cnt IS NULL OR c.total_cuc_cnt IS NULL THEN 'no_count'
                   WHEN r.reg_cuc_cnt <= 0 THEN 'non_positive'
                   WHEN r.reg_cuc_cnt > c.total_cuc_cnt THEN 'over_total' END AS reason
  FROM registrations r LEFT JOIN classes c ON r.city_id = c.city_id AND r.cur_cla_id = c.cla_id
) WHERE reason IS NOT NULL
"""

REFUND_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN ret_cla_type IS NULL OR ret_cla_type NOT IN ('1', '2') THEN 'bad_type'
                 WHEN reg_cuc_cnt IS NULL OR ret_cuc_cnt IS NULL THEN 'no_count'
                 WHEN reg_cuc_cnt <= 0 OR ret_cuc_cnt <= 0 THEN 'non_positive'
                 WHEN ret_cuc_cnt > reg_cuc_cnt THEN 'refund_over_bought'
                 WHEN refund_time IS NULL THEN 'no_time' END AS reason
  FROM refunds
) WHERE reason IS NOT NULL
"""

PROFILE_NAME_SEARCH_SQL = _students("SELECT * FROM profile WHERE contains(stu_name, '浩宇')")

STUDENT_PROFILE_BY_YEAR_SQL = "\nUNION ALL\n".join(
    "SELECT * FROM (WITH " + _at(STUDENT_STAGES_CTE, y).strip() + f"\nSELECT DATE '{y}-01-08' AS as_of, * FROM profile)"
    for y in BACKFILL_YEARS
)

STAFF_PROFILE_BY_YEAR_SQL = "\nUNION ALL\n".join(
    "SELECT * FROM (WITH " + _at(STAFF_STAGES_CTE, y).strip() + f"\nSELECT DATE '{y}-01-08' AS as_of, * FROM profile)"
    for y in BACKFILL_YEARS
)

STREAM_PAID_ENROLMENT_COUNTS_SQL = """
SELECT city_id, stu_id, count(*) AS paid, max(reg_time) AS last_reg_time FROM registrations
WHERE pay_flag = '1' GROUP BY city_id, stu_id
"""

STREAM_WITHDRAWAL_DAILY_SQL = """
SELECT city_id, CAST(refund_time AS DATE) AS day, count(*) AS withdrawals, CAST(sum(ret_cuc_cnt) AS BIGINT) AS lessons_refunded
FROM refunds WHERE ret_cla_type = '2' AND refund_time IS NOT NULL
GROUP BY city_id, CAST(refund_time AS DATE)
"""

STREAM_REGISTRATION_DEDUP_SQL = "SELECT DISTINCT * FROM registrations"

STREAM_BRANCH_SIGNUPS_SQL = """
SELECT city_id, CAST(create_time AS DATE) AS day, count(*) AS signups
FROM (SELECT DISTINCT * FROM students WHERE is_del = '0' AND create_time IS NOT NULL)
GROUP BY city_id, CAST(create_time AS DATE)
"""


def _column_profile(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
        f"count(*) - count(\"{column}\") AS nulls, count(DISTINCT \"{column}\") AS distinct_values FROM {table}"
    )


def _source_column_profile_sql() -> str:
    from retrospect.sources.schemas import SOURCE_SCHEMAS

    return "\nUNION ALL\n".join(
        _column_profile(table, f.name) for table, schema in SOURCE_SCHEMAS.items() for f in schema.fields
    )


SOURCE_COLUMN_PROFILE_SQL = _source_column_profile_sql()
