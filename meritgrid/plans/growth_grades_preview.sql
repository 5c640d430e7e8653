-- Preview growth letter per roster school: HS pooled EOC index, K8 school-wide composite index.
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
eoc AS (
  SELECT system, school,
         CASE WHEN count(*) FILTER (WHERE number_of_students IS NULL OR growth_measure IS NULL OR standard_error IS NULL) = 0
                   AND sum(number_of_students) > 0 AND sqrt(sum(power(number_of_students * standard_error, 2))) <> 0
              THEN sum(number_of_students * growth_measure) / sqrt(sum(power(number_of_students * standard_error, 2))) END
           AS idx
  FROM growth_estimates WHERE test = 'EOC' AND year = 2017 AND subject <> 'US History'
  GROUP BY system, school),
wide AS (
  SELECT system, school, max(composite_index) AS idx FROM growth_estimates
  WHERE year = 2017 AND test = 'School-Wide' AND subject = 'Composite' GROUP BY system, school),
joined AS (
  SELECT p.system, p.school, p.pool, e.idx AS growth_index FROM pools p JOIN eoc e USING (system, school) WHERE p.pool = 'HS'
  UNION ALL
  SELECT p.system, p.school, p.pool, w.idx FROM pools p JOIN wide w USING (system, school) WHERE p.pool = 'K8')
SELECT *, CASE WHEN growth_index IS NULL THEN NULL WHEN growth_index >= 2 THEN 'A' WHEN growth_index >= 1 THEN 'B'
               WHEN growth_index >= -1 THEN 'C' WHEN growth_index >= -2 THEN 'D' ELSE 'F' END AS grade_growth
FROM joined
