-- The surviving record of every enrollment spell, written independently of the Spark job.
WITH ranked AS (
  SELECT *,
         row_number() OVER (
           PARTITION BY school_year, district_no, school_no, student_key, grade, begin_date, end_date
           ORDER BY isp_days DESC, coalesce(cnt_total, 0) DESC, instructional_program_num DESC) AS rn
  FROM attendance_spells
  WHERE student_key IS NOT NULL
    AND grade IN ('K', '01', '02', '03', '04', '05', '06', '07', '08', '09', '10', '11', '12'))
SELECT school_year, district_no, school_no, student_key, grade, begin_date, end_date,
       isp_days, CAST(coalesce(cnt_total, 0) AS BIGINT) AS n_absences, instructional_program_num
FROM ranked WHERE rn = 1
