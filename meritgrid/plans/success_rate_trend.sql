-- All Students on-track-or-mastered rate for 2015-2017 per school, RLA counted as ELA.
WITH base AS (
  SELECT year, system, school, subject, grade, subgroup,
         max(enrolled) AS enrolled, max(tested) AS tested, max(valid_tests) AS valid_tests,
         max(n_below) AS n_below, max(n_approaching) AS n_approaching,
         max(n_on_track) AS n_on_track, max(n_mastered) AS n_mastered,
         max(grad_cohort) AS grad_cohort, max(grad_count) AS grad_count,
         max(n_ready_grad) AS n_ready_grad, max(n_21_and_above) AS n_21_and_above
  FROM school_base GROUP BY year, system, school, subject, grade, subgroup),
cells AS (
  SELECT year, system, school,
         CASE WHEN subject = 'RLA' THEN 'ELA' ELSE CASE WHEN grade IN ('3','4','5','6','7','8') AND subject IN ('Algebra I','Algebra II','Geometry','Integrated Math I','Integrated Math II','Integrated Math III') THEN 'Math'
            WHEN grade IN ('3','4','5','6','7','8') AND subject IN ('English I','English II','English III') THEN 'ELA'
            WHEN grade IN ('3','4','5','6','7','8') AND subject IN ('Biology I','Chemistry') THEN 'Science'
            ELSE subject END END AS area,
         sum(coalesce(valid_tests, 0)) AS vt,
         sum(coalesce(n_on_track, 0) + coalesce(n_mastered, 0)) AS om
  FROM base WHERE subgroup = 'All Students' AND year IN (2015, 2016, 2017)
    AND grade IN ('3','4','5','6','7','8','9','10','11','12') AND (subject IN ('Math','ELA','Science','Algebra I','Algebra II','Geometry','Integrated Math I','Integrated Math II','Integrated Math III','English I','English II','English III','Biology I','Chemistry') OR subject = 'RLA')
  GROUP BY ALL),
yearly AS (
  SELECT year, system, school,
         CASE WHEN sum(CASE WHEN vt < 30 THEN 0 ELSE vt END) > 0 THEN
           ((2000 * sum(CASE WHEN vt < 30 THEN 0 ELSE om END) + sum(CASE WHEN vt < 30 THEN 0 ELSE vt END))
            // (2 * sum(CASE WHEN vt < 30 THEN 0 ELSE vt END))) / 10.0 END AS pct
  FROM cells GROUP BY year, system, school),
wide AS (
  SELECT system, school, max(pct) FILTER (WHERE year = 2015) AS pct_2015,
         max(pct) FILTER (WHERE year = 2016) AS pct_2016, max(pct) FILTER (WHERE year = 2017) AS pct_2017
  FROM yearly GROUP BY system, school)
SELECT system, school, pct_2015, pct_2016, pct_2017,
       CAST(round(CAST(pct_2017 AS DECIMAL(10, 1)) - CAST(pct_2015 AS DECIMAL(10, 1)), 1) AS DOUBLE)
         AS change
FROM wide
