-- 2017 chronic-absence rates on the full grid of observed schools and observed subgroups.
WITH ranked AS (
  SELECT *,
         rank() OVER (
           PARTITION BY school_year, district_no, school_no, student_key, grade, begin_date, end_date
           ORDER BY isp_days DESC, coalesce(cnt_total, 0) DESC, instructional_program_num DESC) AS rk
  FROM attendance_spells
  WHERE student_key IS NOT NULL AND school_year IN (2017)
    AND grade IN ('K', '01', '02', '03', '04', '05', '06', '07', '08', '09', '10', '11', '12')),
spells AS (
  SELECT school_year, district_no, school_no, student_key, grade, begin_date, end_date,
         max(isp_days) AS isp_days, max(coalesce(cnt_total, 0)) AS n_absences,
         bool_or(coalesce(ethnic_origin = 'B', false)) AS b, bool_or(coalesce(ethnic_origin = 'H', false)) AS h,
         bool_or(coalesce(ethnic_origin = 'N', false)) AS n, bool_or(coalesce(ethnic_origin = 'P', false)) AS p,
         bool_or(coalesce(ethnic_origin = 'A', false)) AS a, bool_or(coalesce(ethnic_origin = 'W', false)) AS w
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
schools AS (SELECT DISTINCT system, school FROM rates),
labels AS (SELECT DISTINCT subgroup FROM rates)
SELECT s.system, s.school, l.subgroup, r.n_students, r.n_chronically_absent, r.pct_chronically_absent
FROM schools s CROSS JOIN labels l
LEFT JOIN rates r ON r.system = s.system AND r.school = s.school AND r.subgroup = l.subgroup
