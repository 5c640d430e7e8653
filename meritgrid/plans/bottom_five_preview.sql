-- Bottom five percent of each pool by the two-year All Students on-track-or-mastered rate.
WITH base AS (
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
cells AS (
  SELECT year, system, school, CASE WHEN subject = 'RLA' THEN 'ELA'
            WHEN grade IN ('3','4','5','6','7','8') AND subject IN ('Algebra I','Algebra II','Geometry','Integrated Math I','Integrated Math II','Integrated Math III') THEN 'Math'
            WHEN grade IN ('3','4','5','6','7','8') AND subject IN ('English I','English II','English III') THEN 'ELA'
            WHEN grade IN ('3','4','5','6','7','8') AND subject IN ('Biology I','Chemistry') THEN 'Science'
            ELSE subject END AS area,
         sum(coalesce(valid_tests, 0)) AS vt, sum(coalesce(n_on_track, 0) + coalesce(n_mastered, 0)) AS om
  FROM base WHERE subgroup = 'All Students' AND year IN (2016, 2017) AND grade IN ('3','4','5','6','7','8','9','10','11','12')
    AND subject IN ('Math','ELA','Science','Algebra I','Algebra II','Geometry','Integrated Math I','Integrated Math II','Integrated Math III','English I','English II','English III','Biology I','Chemistry') GROUP BY ALL),
school AS (
  SELECT system, school, sum(CASE WHEN vt < 30 THEN 0 ELSE vt END) AS valid_tests,
         sum(CASE WHEN vt < 30 THEN 0 ELSE om END) AS om
  FROM cells GROUP BY system, school),
quota AS (SELECT pool, (count(*) + 19) // 20 AS quota FROM pools GROUP BY pool),
rows AS (
  SELECT s.system, s.school, p.pool, p.designation_ineligible, CAST(s.valid_tests AS BIGINT) AS valid_tests,
         CASE WHEN s.valid_tests > 0 THEN ((2000 * s.om + s.valid_tests) // (2 * s.valid_tests)) / 10.0 END
           AS pct_on_mastered, q.quota
  FROM school s JOIN pools p USING (system, school) JOIN quota q USING (pool)),
ranked AS (
  SELECT a.*, (SELECT 1 + count(*) FROM rows b WHERE b.pool = a.pool
                 AND b.designation_ineligible = a.designation_ineligible AND b.valid_tests >= 30
                 AND b.pct_on_mastered < a.pct_on_mastered) AS rk
  FROM rows a)
SELECT system, school, pool, designation_ineligible, valid_tests, pct_on_mastered,
       CASE WHEN designation_ineligible = 0 AND valid_tests >= 30 THEN CASE WHEN rk <= quota THEN 1 ELSE 0 END
            WHEN designation_ineligible = 0 THEN NULL ELSE 0 END AS bottom_five
FROM ranked
