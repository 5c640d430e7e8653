-- Graduation letters: absolute band and improvement against targets with an upper bound.
WITH base AS (
  SELECT year, system, school, subject, grade, subgroup,
         max(enrolled) AS enrolled, max(tested) AS tested, max(valid_tests) AS valid_tests,
         max(n_below) AS n_below, max(n_approaching) AS n_approaching,
         max(n_on_track) AS n_on_track, max(n_mastered) AS n_mastered,
         max(grad_cohort) AS grad_cohort, max(grad_count) AS grad_count,
         max(n_ready_grad) AS n_ready_grad, max(n_21_and_above) AS n_21_and_above
  FROM school_base GROUP BY year, system, school, subject, grade, subgroup),
grad AS (
  SELECT year, system, school, label AS subgroup, sum(grad_cohort) AS cohort,
         sum(grad_count) AS grads, sum(n_ready_grad) AS ready
  FROM (SELECT *, CASE subgroup
           WHEN 'All Students' THEN 'All Students'
           WHEN 'Black/Hispanic/Native American' THEN 'Black/Hispanic/Native American'
           WHEN 'Economically Disadvantaged' THEN 'Economically Disadvantaged'
           WHEN 'Students with Disabilities' THEN 'Students with Disabilities'
           WHEN 'Super Subgroup' THEN 'Super Subgroup'
           WHEN 'Hispanic' THEN 'Hispanic' WHEN 'Asian' THEN 'Asian' WHEN 'White' THEN 'White'
           WHEN 'Black or African American' THEN 'Black'
           WHEN 'English Language Learners with T1/T2' THEN 'English Learners'
           WHEN 'English Learners with T1/T2' THEN 'English Learners'
           WHEN 'American Indian or Alaska Native' THEN 'Native American'
           WHEN 'Native Hawaiian or Other Pacific Islander' THEN 'Hawaiian/Pacific Islander' END AS label FROM base WHERE subject = 'Graduation Rate' AND year IN (2016, 2017))
  WHERE label IS NOT NULL GROUP BY year, system, school, label),
rates AS (SELECT *, CASE WHEN cohort > 0 THEN ((2000 * grads + cohort) // (2 * cohort)) / 10.0 END AS rate FROM grad),
cur AS (
  SELECT c.system, c.school, c.subgroup, c.cohort AS grad_cohort, c.rate AS grad_rate,
         CASE WHEN p.cohort >= 30 THEN p.rate END AS prior
  FROM rates c LEFT JOIN rates p ON p.year = 2016 AND p.system = c.system AND p.school = c.school
                                AND p.subgroup = c.subgroup
  WHERE c.year = 2017),
t AS (
  SELECT *, CAST(round(CAST(prior AS DECIMAL(10, 1)) + (100 - CAST(prior AS DECIMAL(10, 1))) * 0.0625, 1) AS DOUBLE) AS AMO_target,
         CAST(round(CAST(prior AS DECIMAL(10, 1)) + (100 - CAST(prior AS DECIMAL(10, 1))) * 0.125, 1) AS DOUBLE) AS AMO_target_double,
         CASE WHEN grad_cohort > 0 AND grad_rate IS NOT NULL THEN round(100 * (grad_rate / 100 + 3.8416 / (2 * grad_cohort)
            + 1.96 * sqrt((grad_rate / 100) * (1 - grad_rate / 100) / grad_cohort + 3.8416 / (4 * grad_cohort * grad_cohort))) / (1 + 3.8416 / grad_cohort) + 1e-9, 1) + 0.0 END AS upper_bound_ci
  FROM cur),
g AS (
  SELECT *,
    CASE WHEN grad_cohort >= 30 AND grad_rate IS NOT NULL THEN
      CASE WHEN grad_rate >= 95 THEN 'A' WHEN grad_rate >= 90 THEN 'B' WHEN grad_rate >= 80 THEN 'C'
           WHEN grad_rate >= 67 THEN 'D' ELSE 'F' END END AS grade_grad_abs,
    CASE WHEN grad_cohort >= 30 THEN
      CASE WHEN grad_rate >= AMO_target_double THEN 'A' WHEN grad_rate > AMO_target THEN 'B'
           WHEN upper_bound_ci >= AMO_target THEN 'C' WHEN upper_bound_ci > prior THEN 'D'
           WHEN upper_bound_ci <= prior THEN 'F' END END AS grade_grad_target
  FROM t)
SELECT system, school, subgroup, grad_cohort, grad_rate, prior AS grad_rate_prior, AMO_target,
       AMO_target_double, upper_bound_ci, grade_grad_abs, grade_grad_target,
       CASE WHEN grade_grad_abs IS NOT NULL AND grade_grad_target IS NOT NULL
            THEN least(grade_grad_abs, grade_grad_target) END AS grade_graduation
FROM g
