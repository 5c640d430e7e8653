-- 2017 English-proficiency records at their per-student top composite, with the 2016 score.
WITH cur AS (
  SELECT TRY_CAST(substr(district_code, 3) AS BIGINT) AS system, school_code AS school, student_id,
         TRY_CAST(trim(literacy_level) AS DECIMAL(18, 6)) AS literacy,
         TRY_CAST(trim(composite_level) AS DECIMAL(18, 6)) AS composite
  FROM elpa_results WHERE test_year = 2017 AND student_id IS NOT NULL),
scored AS (SELECT * FROM cur WHERE literacy IS NOT NULL OR composite IS NOT NULL),
marked AS (
  SELECT *, max(composite) OVER w AS top,
         count(*) FILTER (WHERE composite IS NULL) OVER w AS gaps
  FROM scored WINDOW w AS (PARTITION BY system, school, student_id)),
prior AS (
  SELECT student_id,
         CASE WHEN count(*) FILTER (WHERE c IS NULL) = 0 THEN max(c) END AS composite_prior
  FROM (SELECT student_id, TRY_CAST(trim(composite_level) AS DECIMAL(18, 6)) AS c
        FROM elpa_results WHERE test_year = 2016 AND student_id IS NOT NULL)
  GROUP BY student_id)
SELECT m.system, m.school, m.student_id, CAST(m.literacy AS DOUBLE) AS literacy,
       CAST(m.composite AS DOUBLE) AS composite, CAST(p.composite_prior AS DOUBLE) AS composite_prior
FROM marked m LEFT JOIN prior p USING (student_id)
WHERE m.gaps > 0 OR m.composite = m.top
