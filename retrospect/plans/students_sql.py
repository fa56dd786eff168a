"""Reference SQL (DuckDB dialect) for the student stages at the default cutoff 2018-01-08.

Written the straightforward way: the per-session attendance table is built and
ranks come from plain windows, so it checks the Spark plans, which avoid both.
Rounding goes through the shortest decimal text of the double, which is how
Spark rounds doubles half-up.
"""

# Shared common table expressions, in dependency order.
STUDENT_STAGES_CTE = """
live AS (
  SELECT DISTINCT * FROM students
  WHERE is_del = '0' AND CAST(create_time AS DATE) <= DATE '2018-01-08'
),
seniority AS (
  SELECT city_id, city_name, stu_id,
         regexp_replace(stu_real_name, '[0-9,()（）]', '', 'g') AS stu_name,
         create_time AS stu_register_time,
         CAST(row_number() OVER (PARTITION BY city_id, city_name ORDER BY create_time, stu_id) AS INTEGER) AS stu_city_rank,
         CAST(2018 - year(create_time) AS INTEGER) AS stu_study_years
  FROM live
),
eligible AS (
  SELECT * FROM classes
  WHERE is_del = '0' AND is_lvl_can = '0' AND is_cla_clo = '0'
    AND term_id IN ('1', '2', '3', '4', '5') AND class_type IN ('1', '2', '4')
),
started AS (SELECT * FROM eligible WHERE cla_s_date <= DATE '2018-01-08'),
paid_span AS (
  SELECT r.city_id, r.stu_id, r.cur_cla_id,
         CAST(c.total_cuc_cnt - r.reg_cuc_cnt + 1 AS INTEGER) AS cuc_start_no,
         c.venue_id, c.venue_name, c.subj_id, c.subj_name, c.class_type
  FROM registrations r JOIN started c ON r.city_id = c.city_id AND r.cur_cla_id = c.cla_id
  WHERE r.pay_flag = '1' AND CAST(r.reg_time AS DATE) <= DATE '2018-01-08'
),
refund_span AS (
  SELECT r.city_id, r.stu_id, r.rc_cla_id,
         CAST(c.total_cuc_cnt - r.reg_cuc_cnt + 1 AS INTEGER) AS cuc_start_no,
         CAST(c.total_cuc_cnt - r.ret_cuc_cnt + 1 AS INTEGER) AS cuc_end_no,
         c.venue_id, c.venue_name, c.subj_id, c.subj_name, c.class_type
  FROM refunds r JOIN started c ON r.city_id = c.city_id AND r.rc_cla_id = c.cla_id
  WHERE r.ret_cla_type = '2' AND CAST(r.refund_time AS DATE) <= DATE '2018-01-08'
),
held AS (
  SELECT *, strftime(cuc_date, '%Y-%m-%d') || ' ' || cuc_s_time AS class_time
  FROM sessions WHERE cuc_date <= DATE '2018-01-08'
),
paid_att AS (
  SELECT s.city_id, s.stu_id, s.cur_cla_id, h.class_time, s.venue_id, s.venue_name, h.tea_id,
         s.subj_id, s.subj_name, s.class_type, h.cuc_no
  FROM paid_span s JOIN held h
    ON s.city_id = h.city_id AND s.cur_cla_id = h.cla_id AND h.cuc_no >= s.cuc_start_no
),
refund_att AS (
  SELECT s.city_id, s.stu_id, s.rc_cla_id, h.class_time, s.venue_id, s.venue_name, h.tea_id,
         s.subj_id, s.subj_name, s.class_type, h.cuc_no
  FROM refund_span s JOIN held h
    ON s.city_id = h.city_id AND s.rc_cla_id = h.cla_id
   AND h.cuc_no >= s.cuc_start_no AND h.cuc_no <= s.cuc_end_no
),
att AS (
  SELECT city_id, stu_id, cur_cla_id AS cla_id, class_time, venue_id, venue_name, tea_id, subj_id, subj_name, class_type, cuc_no FROM paid_att
  UNION ALL
  SELECT city_id, stu_id, rc_cla_id AS cla_id, class_time, venue_id, venue_name, tea_id, subj_id, subj_name, class_type, cuc_no FROM refund_att
),
first_class AS (
  SELECT city_id, stu_id, class_time AS stu_first_class_time, venue_id AS stu_first_class_venue_id,
         venue_name AS stu_first_class_venue_name, tea_id AS stu_first_class_teacher_id,
         subj_id AS stu_first_class_subject_id, subj_name AS stu_first_class_subject_name
  FROM (SELECT *, row_number() OVER (PARTITION BY city_id, stu_id
          ORDER BY class_time ASC NULLS FIRST, cla_id ASC NULLS FIRST, cuc_no ASC NULLS FIRST, tea_id ASC NULLS FIRST) AS rn
        FROM att) WHERE rn = 1
),
first_online AS (
  SELECT city_id, stu_id, class_time AS stu_first_class_time, venue_id AS stu_first_class_venue_id,
         venue_name AS stu_first_class_venue_name, tea_id AS stu_first_class_teacher_id,
         subj_id AS stu_first_class_subject_id, subj_name AS stu_first_class_subject_name
  FROM (SELECT *, row_number() OVER (PARTITION BY city_id, stu_id
          ORDER BY class_time ASC NULLS FIRST, cla_id ASC NULLS FIRST, cuc_no ASC NULLS FIRST, tea_id ASC NULLS FIRST) AS rn
        FROM att WHERE class_type = '1') WHERE rn = 1
),
stats AS (
  SELECT city_id, stu_id, CAST(count(*) AS BIGINT) AS stu_curriculum_amounts,
         CAST(count(*) * 11 AS BIGINT) AS stu_handout_numbers,
         CAST(round(CAST(CAST(count(*) * 2.6::DOUBLE AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS stu_study_time_amounts
  FROM att GROUP BY city_id, stu_id
),
population AS (SELECT city_id, count(*) AS population FROM live GROUP BY city_id),
effort AS (
  SELECT r.city_id, r.stu_id,
         CAST(CAST(round(CAST(CAST((1 - r.rk / p.population) * 100 AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS VARCHAR) || '%' AS stu_strive_ratio
  FROM (SELECT city_id, stu_id, row_number() OVER (PARTITION BY city_id ORDER BY stu_curriculum_amounts DESC, stu_id) AS rk FROM stats) r
  JOIN population p ON r.city_id = p.city_id
),
enrolments AS (
  SELECT stu_id, city_id, city_name, cur_cla_id AS cla_id FROM registrations WHERE pay_flag = '1'
  UNION
  SELECT stu_id, city_id, city_name, rc_cla_id AS cla_id FROM refunds WHERE ret_cla_type = '2'
),
mode_mask AS (
  SELECT city_id, stu_id, CAST(sum(t) AS INTEGER) AS class_type
  FROM (SELECT DISTINCT e.city_id, e.stu_id, CAST(c.class_type AS INTEGER) AS t
        FROM enrolments e JOIN eligible c ON e.city_id = c.city_id AND e.cla_id = c.cla_id)
  GROUP BY city_id, stu_id
),
mode_code AS (
  SELECT city_id, stu_id,
         CASE class_type WHEN 4 THEN '1' WHEN 1 THEN '2' WHEN 5 THEN '3' WHEN 2 THEN '4'
                         WHEN 6 THEN '5' WHEN 3 THEN '6' WHEN 7 THEN '7' END AS class_type
  FROM mode_mask
),
profile AS (
  SELECT s.city_id || s.stu_id AS id, s.stu_id, s.stu_name, s.stu_register_time, s.city_id, s.city_name,
         s.stu_city_rank, f.stu_first_class_time, m.class_type, f.stu_first_class_venue_id,
         f.stu_first_class_venue_name, f.stu_first_class_teacher_id,
         regexp_replace(t.tea_real_name, '[0-9,()（）]', '', 'g') AS stu_first_class_teacher_name,
         f.stu_first_class_subject_id, f.stu_first_class_subject_name, s.stu_study_years,
         st.stu_curriculum_amounts, st.stu_handout_numbers, o.stu_first_class_time AS stu_first_online_class_time,
         st.stu_study_time_amounts, e.stu_strive_ratio
  FROM seniority s
  JOIN first_class f ON s.city_id = f.city_id AND s.stu_id = f.stu_id
  JOIN stats st ON s.city_id = st.city_id AND s.stu_id = st.stu_id
  JOIN effort e ON s.city_id = e.city_id AND s.stu_id = e.stu_id
  JOIN mode_code m ON s.city_id = m.city_id AND s.stu_id = m.stu_id
  LEFT JOIN first_online o ON s.city_id = o.city_id AND s.stu_id = o.stu_id
  LEFT JOIN teachers t ON s.city_id = t.city_id AND f.stu_first_class_teacher_id = t.tea_id
)
"""


def _over(select: str) -> str:
    return "WITH " + STUDENT_STAGES_CTE.strip() + "\n" + select


STUDENT_SCOPE_SQL = """
SELECT stu_id, city_id, city_name, cur_cla_id AS cla_id FROM registrations
WHERE pay_flag = '1' AND CAST(reg_time AS DATE) <= DATE '2018-01-08'
UNION
SELECT stu_id, city_id, city_name, rc_cla_id AS cla_id FROM refunds
WHERE ret_cla_type = '2' AND CAST(refund_time AS DATE) <= DATE '2018-01-08'
"""
STUDENT_SENIORITY_SQL = _over("SELECT city_id, city_name, stu_id, stu_name, stu_register_time, stu_city_rank, stu_study_years FROM seniority")
PAID_SESSION_SPAN_SQL = _over("SELECT * FROM paid_span")
REFUND_SESSION_SPAN_SQL = _over("SELECT * FROM refund_span")
PAID_ATTENDANCE_SQL = _over("SELECT * FROM paid_att")
REFUND_ATTENDANCE_SQL = _over("SELECT * FROM refund_att")
STUDENT_ATTENDANCE_SQL = _over("SELECT * FROM att")
STUDENT_FIRST_CLASS_SQL = _over("SELECT * FROM first_class")
STUDENT_FIRST_ONLINE_CLASS_SQL = _over("SELECT * FROM first_online")
STUDENT_STATISTICS_SQL = _over("SELECT * FROM stats")
STUDENT_EFFORT_SQL = _over("SELECT * FROM effort")
STUDENT_ENROLMENTS_SQL = _over("SELECT * FROM enrolments")
STUDENT_MODE_MASK_SQL = _over("SELECT * FROM mode_mask")
STUDENT_MODE_CODE_SQL = _over("SELECT * FROM mode_code")
STUDENT_PROFILE_SQL = _over("SELECT * FROM profile")
