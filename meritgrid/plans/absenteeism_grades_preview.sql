-- Preview absenteeism letters: per-pool absolute bands and reduction targets with a lower bound.
WITH ranked AS (
  SELECT *,
         rank() OVER (
           PARTITION BY school_year, district_no, school_no, student_key, grade, begin_date, end_date
           ORDER BY isp_days DESC, coalesce(cnt_total, 0) DESC, instructional_program_num DESC) AS rk
  FROM attendance_spells
  WHERE student_key IS NOT NULL AND school_year IN (2016, 2017)
    AND grade IN ('K', '01', '02', '03', '04', '05', '06', '07', '08', '09', '10', '11', '12')),
spells AS (
  SELECT school_year, district_no, school_no, student_key, grade, begin_date, end_date,
         max(isp_days) AS isp_days, max(coalesce(cnt_total, 0)) AS n_absences,
         coalesce(max(ethnic_origin) FILTER (ethnic_origin IN ('A', 'B', 'H', 'N', 'P', 'W')) = 'B', false) AS b, coalesce(max(ethnic_origin) FILTER (ethnic_origin IN ('A', 'B', 'H', 'N', 'P', 'W')) = 'H', false) AS h,
         coalesce(max(ethnic_origin) FILTER (ethnic_origin IN ('A', 'B', 'H', 'N', 'P', 'W')) = 'N', false) AS n, coalesce(max(ethnic_origin) FILTER (ethnic_origin IN ('A', 'B', 'H', 'N', 'P', 'W')) = 'P', false) AS p,
         coalesce(max(ethnic_origin) FILTER (ethnic_origin IN ('A', 'B', 'H', 'N', 'P', 'W')) = 'A', false) AS a, coalesce(max(ethnic_origin) FILTER (ethnic_origin IN ('A', 'B', 'H', 'N', 'P', 'W')) = 'W', false) AS w
  FROM ranked WHERE rk = 1
  GROUP BY school_year, district_no, school_no, student_key, grade, begin_date, end_date),
students AS (
  SELECT school_year, district_no, school_no, grade, student_key,
         sum(n_absences) AS n_absences, sum(isp_days) AS isp_days,
         bool_or(b) AS b, bool_or(h) AS h, bool_or(n) AS n, bool_or(p) AS p, bool_or(a) AS a,
         bool_or(w) AS w
  FROM spells GROUP BY school_year, district_no, school_no, grade, student_key),
cal AS (
  SELECT DISTINCT school_year, district_no, school_no, instructional_days FROM school_calendars),
demo AS (
  SELECT student_key,
         bool_or(coalesce(direct_cert_econ_dis = 'Y', false)) AS ed,
         bool_or(coalesce(english_learner = 'Y', false) OR coalesce(transitional_1 = 'Y', false)
                 OR coalesce(transitional_2 = 'Y', false)) AS el,
         bool_or(coalesce('Y' IN (p01, p02, p04, p05, p06, p07, p08, p09, p10, p11, p12, p13, p14,
                                  p15, p17, p18), false)) AS swd
  FROM student_demographics GROUP BY student_key),
counted AS (
  SELECT s.*, coalesce(d.ed, false) AS ed, coalesce(d.el, false) AS el,
         coalesce(d.swd, false) AS swd,
         CASE WHEN s.isp_days > 0 THEN 10 * s.n_absences >= s.isp_days END AS chronic
  FROM students s
  JOIN cal c ON c.school_year = s.school_year AND c.district_no = s.district_no
            AND c.school_no = s.school_no
  LEFT JOIN demo d ON d.student_key = s.student_key
  WHERE 2 * s.isp_days >= c.instructional_days),
fanned AS (
  SELECT school_year, district_no, school_no, chronic, g.subgroup
  FROM counted,
       (VALUES ('All Students'), ('Black'), ('Hispanic'), ('Native American'),
               ('Hawaiian/Pacific Islander'), ('Asian'), ('White'),
               ('Black/Hispanic/Native American'), ('Economically Disadvantaged'),
               ('English Learners'), ('Students with Disabilities')) AS g(subgroup)
  WHERE CASE g.subgroup
          WHEN 'All Students' THEN true WHEN 'Black' THEN b WHEN 'Hispanic' THEN h
          WHEN 'Native American' THEN n WHEN 'Hawaiian/Pacific Islander' THEN p
          WHEN 'Asian' THEN a WHEN 'White' THEN w
          WHEN 'Black/Hispanic/Native American' THEN b OR h OR n
          WHEN 'Economically Disadvantaged' THEN ed WHEN 'English Learners' THEN el
          WHEN 'Students with Disabilities' THEN swd END),
rates AS (
  SELECT school_year, district_no AS system, school_no AS school, subgroup,
         count(*) AS n_students, count(*) FILTER (WHERE chronic) AS n_chronically_absent,
         ((2000 * count(*) FILTER (WHERE chronic) + count(*)) // (2 * count(*))) / 10.0
           AS pct_chronically_absent
  FROM fanned GROUP BY school_year, district_no, school_no, subgroup),
base AS (
  SELECT year, system, school, subject, grade, subgroup,
         max(enrolled) AS enrolled, max(tested) AS tested, max(valid_tests) AS valid_tests,
         max(n_below) AS n_below, max(n_approaching) AS n_approaching,
         max(n_on_track) AS n_on_track, max(n_mastered) AS n_mastered,
         max(grad_cohort) AS grad_cohort, max(grad_count) AS grad_count,
         max(n_ready_grad) AS n_ready_grad, max(n_21_and_above) AS n_21_and_above
  FROM school_base GROUP BY year, system, school, subject, grade, subgroup),
hs AS (SELECT DISTINCT system, school FROM base
       WHERE year = 2017 AND subject = 'Graduation Rate' AND subgroup = 'All Students'
         AND grad_cohort >= 30),
pools AS (SELECT r.system, r.school, CASE WHEN hs.school IS NOT NULL THEN 'HS' ELSE 'K8' END AS pool,
                 r.designation_ineligible
          FROM roster r LEFT JOIN hs ON hs.system = r.system AND hs.school = r.school),
targets AS (
  SELECT system, school, subgroup, pct_chronically_absent AS pct_prior,
         CASE WHEN n_students >= 30 THEN round(CAST(pct_chronically_absent AS DECIMAL(10, 1)) * 0.9375, 1) END AS t,
         CASE WHEN n_students >= 30 THEN round(CAST(pct_chronically_absent AS DECIMAL(10, 1)) * 0.875, 1) END AS t2
  FROM rates WHERE school_year = 2016),
cur AS (
  SELECT r.system, r.school, r.subgroup, p.pool, r.n_students, r.pct_chronically_absent AS pct,
         t.pct_prior, t.t, t.t2,
         CASE WHEN r.n_students > 0 AND r.pct_chronically_absent IS NOT NULL THEN round(100 * (r.pct_chronically_absent / 100 + 3.8416 / (2 * r.n_students)
            - 1.96 * sqrt((r.pct_chronically_absent / 100) * (1 - r.pct_chronically_absent / 100) / r.n_students + 3.8416 / (4 * r.n_students * r.n_students))) / (1 + 3.8416 / r.n_students) + 1e-9, 1) + 0.0 END AS lower_bound_ci
  FROM rates r
  LEFT JOIN targets t USING (system, school, subgroup)
  LEFT JOIN pools p USING (system, school)
  WHERE r.school_year = 2017),
graded AS (
  SELECT *,
    CASE WHEN n_students >= 30 THEN
      CASE WHEN pool = 'K8' THEN CASE WHEN pct <= 6 THEN 'A' WHEN pct <= 9 THEN 'B' WHEN pct <= 13 THEN 'C'
                                      WHEN pct <= 20 THEN 'D' ELSE 'F' END
           WHEN pool = 'HS' THEN CASE WHEN pct <= 10 THEN 'A' WHEN pct <= 14 THEN 'B' WHEN pct <= 20 THEN 'C'
                                      WHEN pct <= 30 THEN 'D' ELSE 'F' END END END AS grade_absolute,
    CASE WHEN n_students >= 30 THEN
      CASE WHEN pct <= t2 THEN 'A' WHEN pct < t THEN 'B' WHEN lower_bound_ci <= t THEN 'C'
           WHEN lower_bound_ci < pct_prior THEN 'D' WHEN lower_bound_ci >= pct_prior THEN 'F' END END
      AS grade_reduction
  FROM cur)
SELECT system, school, subgroup, pool, n_students, pct AS pct_chronically_absent, pct_prior,
       lower_bound_ci, grade_absolute, grade_reduction,
       CASE WHEN grade_absolute IS NOT NULL AND grade_reduction IS NOT NULL
            THEN least(grade_absolute, grade_reduction) END AS grade_absenteeism
FROM graded
