"""Reference SQL (DuckDB dialect) for the staff stages at the default cutoff 2018-01-08.

Built the straightforward way: the staff-times-sessions table is materialised
and ranks come from plain windows.
"""

STAFF_STAGES_CTE = """
collisions AS (
  SELECT t.city_id, t.tea_id AS staff_id, t.n AS teacher_rows, u.n AS tutor_rows
  FROM (SELECT city_id, tea_id, count(*) AS n FROM teachers GROUP BY city_id, tea_id) t
  JOIN (SELECT city_id, tutor_id, count(*) AS n FROM tutors GROUP BY city_id, tutor_id) u
    ON t.city_id = u.city_id AND t.tea_id = u.tutor_id
),
staff AS (
  SELECT * FROM (
    SELECT city_id, tea_id, create_time, emp_no, 'teacher' AS role FROM teachers
    WHERE tea_state = '0' AND CAST(create_time AS DATE) <= DATE '2018-01-08'
    UNION ALL
    SELECT city_id, tutor_id AS tea_id, create_time, emp_no, 'tutor' AS role FROM tutors
    WHERE is_freeze = '0' AND CAST(create_time AS DATE) <= DATE '2018-01-08'
  ) s
  WHERE NOT EXISTS (SELECT 1 FROM collisions c WHERE c.city_id = s.city_id AND c.staff_id = s.tea_id)
),
ranked AS (
  SELECT city_id, tea_id, role,
         CAST(row_number() OVER (PARTITION BY city_id
              ORDER BY CAST(create_time AS DATE), emp_no ASC NULLS FIRST, tea_id) AS INTEGER) AS tea_city_rank
  FROM staff
),
teacher_sen AS (SELECT city_id, tea_id, tea_city_rank FROM ranked WHERE role = 'teacher'),
tutor_sen AS (SELECT city_id, tea_id, tea_city_rank FROM ranked WHERE role = 'tutor'),
eligible AS (
  SELECT city_id, cla_id, tea_id, tutor_id, venue_id, venue_name, lvl_id, lvl_name FROM classes
  WHERE is_del = '0' AND is_lvl_can = '0' AND is_cla_clo = '0'
    AND term_id IN ('1', '2', '3', '4', '5') AND class_type IN ('1', '2', '4')
    AND cla_s_date <= DATE '2018-01-08'
),
teacher_cls AS (
  SELECT t.city_id, t.tea_id, t.tea_city_rank, c.cla_id, c.venue_id, c.venue_name, c.lvl_id, c.lvl_name
  FROM teacher_sen t JOIN eligible c ON t.city_id = c.city_id AND t.tea_id = c.tea_id
),
tutor_cls AS (
  SELECT t.city_id, t.tea_id, t.tea_city_rank, c.cla_id, c.venue_id, c.venue_name, c.lvl_id, c.lvl_name
  FROM tutor_sen t JOIN eligible c ON t.city_id = c.city_id AND t.tea_id = c.tutor_id
),
staff_cls AS (SELECT * FROM teacher_cls UNION ALL SELECT * FROM tutor_cls),
staff_sess AS (
  SELECT a.city_id, a.tea_id, a.cla_id, a.venue_id, a.venue_name, a.lvl_id, a.lvl_name,
         strftime(s.cuc_date, '%Y-%m-%d') || ' ' || s.cuc_s_time AS class_time, s.cuc_id, s.cuc_no
  FROM staff_cls a JOIN sessions s ON a.city_id = s.city_id AND a.cla_id = s.cla_id
  WHERE s.cuc_date <= DATE '2018-01-08'
),
first_class AS (
  SELECT city_id, tea_id, class_time AS tea_first_class_time, venue_id AS tea_first_class_venue_id,
         venue_name AS tea_first_class_venue_name, lvl_id AS tea_first_class_cuc_id, lvl_name AS tea_first_class_cuc_name,
         CAST(2018 - TRY_CAST(substr(class_time, 1, 4) AS INTEGER) AS INTEGER) AS tea_teach_years
  FROM (SELECT *, row_number() OVER (PARTITION BY city_id, tea_id
          ORDER BY class_time ASC NULLS FIRST, cla_id, cuc_no) AS rn FROM staff_sess) WHERE rn = 1
),
enrol AS (
  SELECT city_id, cur_cla_id AS cla_id FROM registrations WHERE pay_flag = '1'
  UNION ALL
  SELECT city_id, rc_cla_id AS cla_id FROM refunds WHERE ret_cla_type = '2'
),
student_count AS (
  SELECT a.city_id, a.tea_id, CAST(count(*) AS BIGINT) AS tea_stu_nums
  FROM staff_cls a JOIN enrol e ON a.city_id = e.city_id AND a.cla_id = e.cla_id
  GROUP BY a.city_id, a.tea_id
),
stats AS (
  SELECT city_id, tea_id, CAST(count(*) AS BIGINT) AS tea_cuc_amounts, CAST(count(*) * 23 AS BIGINT) AS tea_handout_numbers,
         CAST(round(CAST(CAST(count(*) * 2.6::DOUBLE AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS tea_class_hourse
  FROM staff_sess GROUP BY city_id, tea_id
),
teacher_population AS (SELECT city_id, count(*) AS population FROM teacher_sen GROUP BY city_id),
effort AS (
  SELECT r.city_id, r.tea_id,
         CAST(CAST(round(CAST(CAST((1 - r.rk / p.population) * 100 AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS VARCHAR) || '%' AS tea_strive_ratio
  FROM (SELECT city_id, tea_id, row_number() OVER (PARTITION BY city_id ORDER BY tea_cuc_amounts DESC, tea_id) AS rk FROM stats) r
  JOIN teacher_population p ON r.city_id = p.city_id
),
directory AS (
  SELECT city_id, tea_id, city_name, tea_name FROM teachers
  UNION ALL
  SELECT city_id, tutor_id AS tea_id, city_name, tutor_real_name AS tea_name FROM tutors
),
profile AS (
  SELECT s.city_id || s.tea_id AS id, s.tea_id,
         regexp_replace(d.tea_name, '[0-9,()（）]', '', 'g') AS tea_name,
         s.city_id AS tea_city_id, d.city_name AS tea_city_name, s.tea_city_rank,
         f.tea_first_class_time, f.tea_first_class_venue_id, f.tea_first_class_venue_name,
         f.tea_first_class_cuc_id, f.tea_first_class_cuc_name, f.tea_teach_years,
         c.tea_stu_nums AS tea_teach_student_amounts, st.tea_cuc_amounts, st.tea_handout_numbers,
         st.tea_class_hourse, e.tea_strive_ratio
  FROM (SELECT * FROM teacher_sen UNION ALL SELECT * FROM tutor_sen) s
  JOIN first_class f ON s.city_id = f.city_id AND s.tea_id = f.tea_id
  JOIN student_count c ON s.city_id = c.city_id AND s.tea_id = c.tea_id
  JOIN stats st ON s.city_id = st.city_id AND s.tea_id = st.tea_id
  JOIN effort e ON s.city_id = e.city_id AND s.tea_id = e.tea_id
  LEFT JOIN directory d ON s.city_id = d.city_id AND s.tea_id = d.tea_id
)
"""


def _over(select: str) -> str:
    return "WITH " + STAFF_STAGES_CTE.strip() + "\n" + select


STAFF_ID_COLLISION_CHECK_SQL = _over("SELECT * FROM collisions")
STAFF_SENIORITY_SQL = _over("SELECT city_id, tea_id, tea_city_rank FROM ranked")
TEACHER_SENIORITY_SQL = _over("SELECT * FROM teacher_sen")
TUTOR_SENIORITY_SQL = _over("SELECT * FROM tutor_sen")
ELIGIBLE_CLASSES_SQL = _over("SELECT * FROM eligible")
TEACHER_CLASSES_SQL = _over("SELECT * FROM teacher_cls")
TUTOR_CLASSES_SQL = _over("SELECT * FROM tutor_cls")
STAFF_CLASSES_SQL = _over("SELECT * FROM staff_cls")
STAFF_SESSIONS_SQL = _over("SELECT * FROM staff_sess")
STAFF_FIRST_CLASS_SQL = _over("SELECT * FROM first_class")
STAFF_STUDENT_COUNT_SQL = _over("SELECT * FROM student_count")
STAFF_STATISTICS_SQL = _over("SELECT * FROM stats")
STAFF_EFFORT_SQL = _over("SELECT * FROM effort")
STAFF_PROFILE_SQL = _over("SELECT * FROM profile")
