-- Proficiency of chronically absent students and of the others in 2017, per school and subject.
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY district_no, school_no, student_key, grade, begin_date, end_date
           ORDER BY isp_days DESC, coalesce(cnt_total, 0) DESC, instructional_program_num DESC) AS rk
  FROM attendance_spells
  WHERE student_key IS NOT NULL AND school_year = 2017
    AND grade IN ('K', '01', '02', '03', '04', '05', '06', '07', '08', '09', '10', '11', '12')),
totals AS (
  SELECT district_no, school_no, student_key, grade, sum(coalesce(cnt_total, 0)) AS away, sum(isp_days) AS days
  FROM ranked WHERE rk = 1 GROUP BY ALL),
students AS (
  SELECT district_no AS system, school_no AS school, student_key, bool_or(days > 0 AND 10 * away >= days) AS chronic
  FROM totals SEMI JOIN school_calendars c
    ON c.school_year = 2017 AND c.district_no = totals.district_no AND c.school_no = totals.school_no
       AND 2 * days >= instructional_days
  GROUP BY ALL),
results AS (
  SELECT system, school, student_key, subject, bool_or(performance_level IN ('On Track', 'Mastered')) AS good
  FROM student_tests WHERE test_year = 2017 AND performance_level IN ('Below', 'Approaching', 'On Track', 'Mastered')
  GROUP BY ALL),
counts AS (
  SELECT system, school, subject, count(*) FILTER (chronic) AS n_chronic, count(*) FILTER (NOT chronic) AS n_other,
         count(*) FILTER (chronic AND good) AS gc, count(*) FILTER (NOT chronic AND good) AS go
  FROM results JOIN students USING (system, school, student_key) GROUP BY system, school, subject),
rates AS (
  SELECT *, CASE WHEN n_chronic > 0 THEN ((2000 * gc + n_chronic) // (2 * n_chronic)) / 10.0 END AS pct_chronic,
         CASE WHEN n_other > 0 THEN ((2000 * go + n_other) // (2 * n_other)) / 10.0 END AS pct_other
  FROM counts)
SELECT system, school, subject, n_chronic, n_other, pct_chronic, pct_other, round(pct_other - pct_chronic, 1) AS gap
FROM rates
