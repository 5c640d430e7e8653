-- Model ready-graduate rate: graduation rate times ACT 21-or-higher rate, with targets and letters.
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
act AS (
  SELECT year, system, school, label AS subgroup, sum(valid_tests) AS takers,
         sum(n_21_and_above) AS high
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
           WHEN 'Native Hawaiian or Other Pacific Islander' THEN 'Hawaiian/Pacific Islander' END AS label FROM base WHERE subject = 'ACT Composite' AND year IN (2016, 2017))
  WHERE label IS NOT NULL GROUP BY year, system, school, label),
both_ AS (
  SELECT coalesce(g.year, a.year) AS year, coalesce(g.system, a.system) AS system,
         coalesce(g.school, a.school) AS school, coalesce(g.subgroup, a.subgroup) AS subgroup,
         g.cohort,
         CASE WHEN g.cohort >= 30 THEN ((2000 * g.grads + g.cohort) // (2 * g.cohort)) END AS g10,
         CASE WHEN a.takers >= 30 THEN ((2000 * a.high + a.takers) // (2 * a.takers)) END AS a10
  FROM grad g FULL JOIN act a ON a.year = g.year AND a.system = g.system AND a.school = g.school
                              AND a.subgroup = g.subgroup),
ready AS (SELECT *, CAST(round(CAST(g10 * a10 AS DECIMAL(38, 0)) / 1000, 0) AS BIGINT) AS r10 FROM both_),
cur AS (
  SELECT c.system, c.school, c.subgroup, c.cohort, c.r10 / 10.0 AS ready_grad, p.r10 / 10.0 AS prior
  FROM ready c LEFT JOIN ready p ON p.year = 2016 AND p.system = c.system AND p.school = c.school
                                AND p.subgroup = c.subgroup
  WHERE c.year = 2017),
t AS (
  SELECT *,
    CASE WHEN cohort >= 30 THEN CAST(round(CAST(prior AS DECIMAL(10, 1)) + (100 - CAST(prior AS DECIMAL(10, 1))) * 0.0625, 1) AS DOUBLE) END AS AMO_target,
    CASE WHEN cohort >= 30 THEN CAST(round(CAST(prior AS DECIMAL(10, 1)) + (100 - CAST(prior AS DECIMAL(10, 1))) * 0.125, 1) AS DOUBLE) END AS AMO_target_4
  FROM cur),
g AS (
  SELECT *,
    CASE WHEN ready_grad IS NULL THEN NULL WHEN ready_grad >= 50 THEN 'A' WHEN ready_grad >= 40 THEN 'B'
         WHEN ready_grad >= 30 THEN 'C' WHEN ready_grad >= 25 THEN 'D' ELSE 'F' END AS grade_ready_abs,
    CASE WHEN ready_grad >= AMO_target_4 THEN 'A' WHEN ready_grad >= AMO_target THEN 'B'
         WHEN ready_grad > prior THEN 'C' WHEN ready_grad = prior THEN 'D' WHEN ready_grad < prior THEN 'F' END
      AS grade_ready_target
  FROM t)
SELECT system, school, subgroup, prior AS ready_grad_prior, ready_grad, AMO_target, AMO_target_4,
       grade_ready_abs, grade_ready_target,
       CASE WHEN grade_ready_abs IS NOT NULL AND grade_ready_target IS NOT NULL
            THEN least(grade_ready_abs, grade_ready_target) END AS grade_ready_grad
FROM g
