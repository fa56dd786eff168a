"""Reference SQL (DuckDB) for the reports in ``recaps``, as of 2018-01-08."""

from __future__ import annotations

from retrospect.plans.staff_sql import ELIGIBLE_CLASSES_SQL
from retrospect.plans.students_sql import STUDENT_ATTENDANCE_SQL

CLASS_FILL_RATE_SQL = """
SELECT c.city_id, c.cla_id, coalesce(r.enrolled, 0) AS enrolled, s.seat_cnt,
       CASE WHEN s.seat_cnt > 0 THEN coalesce(r.enrolled, 0)::DOUBLE / s.seat_cnt END AS fill_rate
FROM classes c
LEFT JOIN (SELECT city_id, cur_cla_id, count(DISTINCT stu_id) AS enrolled FROM registrations
           WHERE pay_flag = '1' AND reg_time::DATE <= DATE '2018-01-08' GROUP BY ALL) r
  ON r.city_id = c.city_id AND r.cur_cla_id = c.cla_id
LEFT JOIN class_seats s ON s.city_id = c.city_id AND s.cla_id = c.cla_id
WHERE c.is_del = '0' AND c.is_lvl_can = '0' AND c.is_cla_clo = '0'
  AND c.term_id IN ('1', '2', '3', '4', '5') AND c.class_type IN ('1', '2', '4')
"""

REFUND_RECONCILIATION_SQL = """
WITH f AS (SELECT *, row_number() OVER () AS k FROM refunds),
m AS (
  SELECT f.k, r.reg_time, r.pay_flag, r.reg_cuc_cnt AS enrolled_cnt, r.reg_time <= f.refund_time AS fits,
         row_number() OVER (PARTITION BY f.k ORDER BY coalesce(r.reg_time <= f.refund_time, false) DESC,
           r.reg_time DESC NULLS LAST, r.reg_cuc_cnt DESC NULLS LAST, r.pay_flag DESC NULLS LAST) AS n
  FROM f JOIN registrations r ON r.city_id = f.city_id AND r.stu_id = f.stu_id AND r.cur_cla_id = f.rc_cla_id)
SELECT f.city_id, f.stu_id, f.rc_cla_id, f.ret_cla_type, f.refund_time,
       CASE WHEN m.fits THEN m.reg_time END AS reg_time, CASE WHEN m.fits THEN m.pay_flag END AS pay_flag,
       CASE WHEN m.fits THEN m.enrolled_cnt END AS enrolled_cnt,
       CASE WHEN m.k IS NULL THEN 'no_enrolment' WHEN m.fits IS NOT TRUE THEN 'no_earlier_enrolment'
            WHEN m.enrolled_cnt IS DISTINCT FROM f.reg_cuc_cnt THEN 'count_differs' ELSE 'matched' END AS status,
       coalesce(m.fits AND m.pay_flag = '1', false) AS still_paid
FROM f LEFT JOIN m ON m.k = f.k AND m.n = 1
"""

_DATED = f"""
WITH dated AS (
  SELECT a.*, s.cuc_date FROM ({STUDENT_ATTENDANCE_SQL}) a
  JOIN (SELECT DISTINCT city_id, cla_id, cuc_no, cuc_date FROM sessions) s
    ON s.city_id = a.city_id AND s.cla_id = a.cla_id AND s.cuc_no = a.cuc_no)
"""

STUDENT_RETENTION_COHORTS_SQL = _DATED + """,
q AS (SELECT DISTINCT city_id, stu_id, date_trunc('quarter', cuc_date)::DATE AS quarter FROM dated),
c AS (SELECT *, min(quarter) OVER (PARTITION BY city_id, stu_id) AS cohort FROM q),
n AS (SELECT city_id, cohort, date_diff('quarter', cohort, quarter)::INT AS quarters_later, count(*) AS students FROM c GROUP BY ALL)
SELECT *, students::DOUBLE / max(CASE WHEN quarters_later = 0 THEN students END) OVER (PARTITION BY city_id, cohort) AS share FROM n
"""

STAFF_TIMETABLE_CLASHES_SQL = f"""
WITH t AS (
  SELECT DISTINCT s.city_id, s.tea_id, s.cuc_id, s.cuc_date + s.cuc_s_time::TIME AS start
  FROM sessions s SEMI JOIN ({ELIGIBLE_CLASSES_SQL}) c ON c.city_id = s.city_id AND c.cla_id = s.cla_id
  WHERE s.cuc_date <= DATE '2018-01-08' AND s.tea_id IS NOT NULL AND regexp_full_match(s.cuc_s_time, '([01][0-9]|2[0-3]):[0-5][0-9]'))
SELECT a.city_id, a.tea_id, a.cuc_id AS first_cuc_id, b.cuc_id AS second_cuc_id, a.start AS first_start, b.start AS second_start,
       (156 - date_diff('minute', a.start, b.start))::INT AS overlap_minutes
FROM t a JOIN t b ON a.city_id = b.city_id AND a.tea_id = b.tea_id AND a.cuc_id <> b.cuc_id
 AND (a.start < b.start OR a.start = b.start AND a.cuc_id < b.cuc_id) AND date_diff('minute', a.start, b.start) < 156
"""

STUDENT_YEAR_RECAP_SQL = _DATED + """,
y AS (SELECT *, year(cuc_date)::INT AS year FROM dated),
t AS (SELECT city_id, stu_id, year, count(*) AS lessons, count(DISTINCT subj_id) AS subjects, count(DISTINCT tea_id) AS teachers FROM y GROUP BY ALL),
s AS (SELECT city_id, stu_id, year, subj_id, row_number() OVER (PARTITION BY city_id, stu_id, year ORDER BY count(*) DESC, subj_id) AS n
      FROM y WHERE subj_id IS NOT NULL GROUP BY city_id, stu_id, year, subj_id),
p AS (SELECT city_id, stu_id, year, tea_id, row_number() OVER (PARTITION BY city_id, stu_id, year ORDER BY count(*) DESC, tea_id) AS n
      FROM y WHERE tea_id IS NOT NULL GROUP BY city_id, stu_id, year, tea_id)
SELECT t.city_id, t.stu_id, t.year, t.lessons, round(t.lessons * 2.6, 2)::DOUBLE AS hours, t.subjects, t.teachers,
       s.subj_id AS top_subj_id, p.tea_id AS top_tea_id, regexp_replace(d.tea_real_name, '[0-9,()（）]', '', 'g') AS top_tea_name
FROM t LEFT JOIN s ON s.city_id = t.city_id AND s.stu_id = t.stu_id AND s.year = t.year AND s.n = 1
LEFT JOIN p ON p.city_id = t.city_id AND p.stu_id = t.stu_id AND p.year = t.year AND p.n = 1
LEFT JOIN teachers d ON d.city_id = t.city_id AND d.tea_id = p.tea_id
"""
