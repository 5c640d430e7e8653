-- Students of grades 3-8 in 2017, at their last school, without a record in one of three areas.
WITH enrolled AS (
  SELECT district_no AS system, school_no AS school, student_key, max(end_date) AS last_day
  FROM attendance_spells
  WHERE school_year = 2017 AND student_key IS NOT NULL AND grade IN ('03', '04', '05', '06', '07', '08')
  GROUP BY ALL),
tested AS (
  SELECT student_key, CASE WHEN subject IN ('Algebra I','Algebra II','Geometry','Integrated Math I','Integrated Math II','Integrated Math III') THEN 'Math'
                           WHEN subject IN ('English I','English II','English III','RLA') THEN 'ELA'
                           WHEN subject IN ('Biology I','Chemistry') THEN 'Science' ELSE subject END AS area
  FROM student_tests WHERE test_year = 2017),
found AS (
  SELECT system, school, student_key,
         NOT EXISTS (FROM tested t WHERE t.student_key = e.student_key AND area = 'Math') AS missing_math,
         NOT EXISTS (FROM tested t WHERE t.student_key = e.student_key AND area = 'ELA') AS missing_ela,
         NOT EXISTS (FROM tested t WHERE t.student_key = e.student_key AND area = 'Science') AS missing_science
  FROM enrolled e
  WHERE last_day = (SELECT max(last_day) FROM enrolled o WHERE o.student_key = e.student_key))
SELECT * FROM found WHERE missing_math OR missing_ela OR missing_science
