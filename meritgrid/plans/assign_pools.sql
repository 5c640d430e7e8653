-- HS when the 2017 All Students graduating cohort is at least 30, else K8; roster schools only.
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
         AND grad_cohort >= 30)
SELECT r.system, r.school, CASE WHEN hs.school IS NOT NULL THEN 'HS' ELSE 'K8' END AS pool,
       r.designation_ineligible
FROM roster r LEFT JOIN hs ON hs.system = r.system AND hs.school = r.school
