-- Per student, school and grade absence totals over kept spells, with calendar flags.
WITH ranked AS (
  SELECT *,
         row_number() OVER (
           PARTITION BY school_year, district_no, school_no, student_key, grade, begin_date, end_date
           ORDER BY isp_days DESC, coalesce(cnt_total, 0) DESC, instructional_program_num DESC) AS rn
  FROM attendance_spells
  WHERE student_key IS NOT NULL
    AND grade IN ('K', '01', '02', '03', '04', '05', '06', '07', '08', '09', '10', '11', '12')),
totals AS (
  SELECT school_year, district_no, school_no, grade, student_key,
         CAST(sum(coalesce(cnt_total, 0)) AS BIGINT) AS n_absences,
         CAST(sum(isp_days) AS BIGINT) AS isp_days
  FROM ranked WHERE rn = 1
  GROUP BY school_year, district_no, school_no, grade, student_key),
cal AS (
  SELECT DISTINCT school_year, district_no, school_no, instructional_days FROM school_calendars)
SELECT t.school_year, t.district_no AS system, t.school_no AS school, t.grade, t.student_key,
       t.n_absences, t.isp_days, c.instructional_days,
       2 * t.isp_days >= c.instructional_days AS counted,
       CASE WHEN t.isp_days > 0 THEN 10 * t.n_absences >= t.isp_days END AS chronic
FROM totals t
JOIN cal c ON c.school_year = t.school_year AND c.district_no = t.district_no
          AND c.school_no = t.school_no
