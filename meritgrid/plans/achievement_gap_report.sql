-- Gap between the All Students success rate and each subgroup's, per school, for 2017.
WITH base AS (
  SELECT year, system, school, subject, grade, subgroup,
         max(enrolled) AS enrolled, max(tested) AS tested, max(valid_tests) AS valid_tests,
         max(n_below) AS n_below, max(n_approaching) AS n_approaching,
         max(n_on_track) AS n_on_track, max(n_mastered) AS n_mastered,
         max(grad_cohort) AS grad_cohort, max(grad_count) AS grad_count,
         max(n_ready_grad) AS n_ready_grad, max(n_21_and_above) AS n_21_and_above
  FROM school_base GROUP BY year, system, school, subject, grade, subgroup),
mapped AS (
  SELECT b.*, CASE subgroup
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
           WHEN 'Native Hawaiian or Other Pacific Islander' THEN 'Hawaiian/Pacific Islander' END AS label FROM base b
  JOIN roster r ON r.system = b.system AND r.school = b.school
  WHERE b.year IN (2016, 2017)),
rows AS (
  SELECT year, system, school, label AS subgroup, CASE WHEN grade IN ('3','4','5','6','7','8') AND subject IN ('Algebra I','Algebra II','Geometry','Integrated Math I','Integrated Math II','Integrated Math III') THEN 'Math'
            WHEN grade IN ('3','4','5','6','7','8') AND subject IN ('English I','English II','English III') THEN 'ELA'
            WHEN grade IN ('3','4','5','6','7','8') AND subject IN ('Biology I','Chemistry') THEN 'Science'
            ELSE subject END AS subj,
         coalesce(valid_tests, 0) AS vt, coalesce(n_on_track, 0) + coalesce(n_mastered, 0) AS np
  FROM mapped
  WHERE label IS NOT NULL AND grade IN ('3','4','5','6','7','8','9','10','11','12') AND subject NOT IN ('ACT Composite', 'Graduation Rate')
  UNION ALL
  SELECT year, system, school, label, 'ACT Composite', coalesce(valid_tests, 0),
         coalesce(n_21_and_above, 0)
  FROM mapped WHERE label IS NOT NULL AND subject = 'ACT Composite'),
cells AS (
  SELECT year, system, school, subgroup, subj,
         CASE WHEN sum(vt) < 30 THEN 0 ELSE sum(vt) END AS vt,
         CASE WHEN sum(vt) < 30 THEN 0 ELSE sum(np) END AS np
  FROM rows GROUP BY year, system, school, subgroup, subj),
rates AS (
  SELECT system, school, subgroup, sum(vt) AS vt,
         CASE WHEN sum(vt) > 0 THEN ((2000 * sum(np) + sum(vt)) // (2 * sum(vt))) / 10.0 END AS pct
  FROM cells WHERE year = 2017 GROUP BY system, school, subgroup)
SELECT r.system, r.school, r.subgroup, CAST(r.vt AS BIGINT) AS valid_tests, r.pct AS pct_prof_adv,
       a.pct AS all_students_pct,
       CAST(round(CAST(a.pct AS DECIMAL(10, 1)) - CAST(r.pct AS DECIMAL(10, 1)), 1) AS DOUBLE) AS gap
FROM rates r LEFT JOIN rates a ON a.system = r.system AND a.school = r.school AND a.subgroup = 'All Students'
WHERE r.subgroup <> 'All Students'
