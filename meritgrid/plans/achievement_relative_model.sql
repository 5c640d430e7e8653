-- The model's achievement letter: the better of the percentile quintile and the target letter.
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
  SELECT CAST(year AS VARCHAR) AS year, system, school, subgroup, 'Success Rate' AS subject,
         sum(vt) AS valid_tests,
         CASE WHEN sum(vt) > 0 THEN ((2000 * sum(np) + sum(vt)) // (2 * sum(vt))) / 10.0 END AS pct
  FROM cells GROUP BY year, system, school, subgroup),
measures AS (
  SELECT CAST(year AS VARCHAR) AS year, system, school, label AS subgroup, subject,
         sum(CASE WHEN subject = 'ACT Composite' THEN coalesce(valid_tests, 0) ELSE coalesce(grad_cohort, 0) END)
           AS valid_tests,
         sum(CASE WHEN subject = 'ACT Composite' THEN coalesce(n_21_and_above, 0) ELSE coalesce(grad_count, 0) END)
           AS np
  FROM mapped WHERE label IS NOT NULL AND subject IN ('ACT Composite', 'Graduation Rate')
  GROUP BY year, system, school, label, subject),
measure_rates AS (
  SELECT year, system, school, subgroup, subject, valid_tests,
         CASE WHEN valid_tests > 0 THEN ((2000 * np + valid_tests) // (2 * valid_tests)) / 10.0 END AS pct
  FROM measures),
yearly AS (SELECT * FROM rates UNION ALL SELECT * FROM measure_rates),
cur AS (
  SELECT c.year, c.system, c.school, c.subgroup, c.subject, c.valid_tests, c.pct,
         p.valid_tests AS vtp, p.pct AS prior
  FROM yearly c LEFT JOIN yearly p ON p.year = '2016' AND p.system = c.system AND p.school = c.school
                                   AND p.subgroup = c.subgroup AND p.subject = c.subject
  WHERE c.year = '2017'),
pooled AS (
  SELECT '3 Year' AS year, system, school, subgroup, 'Success Rate' AS subject, sum(vt) AS valid_tests,
         CASE WHEN sum(vt) > 0 THEN ((2000 * sum(np) + sum(vt)) // (2 * sum(vt))) / 10.0 END AS pct,
         NULL AS vtp, NULL AS prior
  FROM cells GROUP BY system, school, subgroup),
rows_ AS (SELECT * FROM cur UNION ALL SELECT * FROM pooled),
hs AS (SELECT DISTINCT system, school FROM base
       WHERE year = 2017 AND subject = 'Graduation Rate' AND subgroup = 'All Students' AND grad_cohort >= 30),
pools AS (SELECT r.system, r.school, CASE WHEN hs.school IS NOT NULL THEN 'HS' ELSE 'K8' END AS pool,
                 r.designation_ineligible
          FROM roster r LEFT JOIN hs ON hs.system = r.system AND hs.school = r.school),
scored AS (SELECT x.*, p.pool, p.designation_ineligible FROM rows_ x JOIN pools p USING (system, school)),
ranked AS (
  SELECT a.*,
         (SELECT count(*) FROM scored b WHERE b.year = a.year AND b.subject = a.subject AND b.subgroup = a.subgroup
            AND b.pool = a.pool AND b.designation_ineligible = a.designation_ineligible AND b.valid_tests >= 30
            AND b.pct <= a.pct) AS rk,
         (SELECT count(*) FROM scored b WHERE b.year = a.year AND b.subject = a.subject AND b.subgroup = a.subgroup
            AND b.pool = a.pool AND b.designation_ineligible = a.designation_ineligible AND b.valid_tests >= 30) AS n
  FROM scored a),
levels AS (
  SELECT year, system, school, max(level) AS level FROM growth_estimates
  WHERE test = 'School-Wide' AND subject = 'Composite' GROUP BY year, system, school),
file_rows AS (
SELECT r.year, r.system, r.school, r.pool, r.subject, r.subgroup, r.designation_ineligible,
       CAST(r.vtp AS BIGINT) AS valid_tests_prior, CAST(r.valid_tests AS BIGINT) AS valid_tests,
       CAST(r.prior AS DOUBLE) AS pct_prof_adv_prior, r.pct AS pct_prof_adv,
       CASE WHEN r.valid_tests > 0 AND r.pct IS NOT NULL THEN round(100 * (r.pct / 100 + 3.8416 / (2 * r.valid_tests)
            + 1.96 * sqrt((r.pct / 100) * (1 - r.pct / 100) / r.valid_tests + 3.8416 / (4 * r.valid_tests * r.valid_tests)))
            / (1 + 3.8416 / r.valid_tests) + 1e-9, 1) + 0.0 END AS upper_bound_ci_PA,
       CASE WHEN r.vtp >= 30 AND r.prior IS NOT NULL THEN CAST(round(CAST(r.prior AS DECIMAL(10, 1))
            + (100 - CAST(r.prior AS DECIMAL(10, 1))) * 0.0625, 1) AS DOUBLE) END AS AMO_target_PA,
       CASE WHEN r.vtp >= 30 AND r.prior IS NOT NULL THEN CAST(round(CAST(r.prior AS DECIMAL(10, 1))
            + (100 - CAST(r.prior AS DECIMAL(10, 1))) * 0.125, 1) AS DOUBLE) END AS AMO_target_PA_4,
       CASE WHEN r.valid_tests >= 30 AND r.designation_ineligible = 0
            THEN ((2000 * r.rk + r.n) // (2 * r.n)) / 10.0 END AS pctile_rank_PA,
       CASE WHEN r.year = '2017' AND r.subject = 'Success Rate' AND r.subgroup = 'All Students' THEN lc.level END
         AS growth_level,
       CASE WHEN r.year = '2017' AND r.subject = 'Success Rate' AND r.subgroup = 'All Students' THEN lp.level END
         AS growth_level_prior
FROM ranked r
LEFT JOIN levels lc ON lc.year = 2017 AND lc.system = r.system AND lc.school = r.school
LEFT JOIN levels lp ON lp.year = 2016 AND lp.system = r.system AND lp.school = r.school
),
letters AS (
SELECT system, school, subgroup, pool,
       CASE WHEN pctile_rank_PA IS NULL THEN NULL WHEN pctile_rank_PA >= 80 THEN 'A' WHEN pctile_rank_PA >= 60 THEN 'B'
            WHEN pctile_rank_PA >= 40 THEN 'C' WHEN pctile_rank_PA >= 20 THEN 'D' ELSE 'F' END AS grade_relative,
       CASE WHEN valid_tests < 30 THEN NULL WHEN pct_prof_adv >= AMO_target_PA_4 THEN 'A'
            WHEN pct_prof_adv > AMO_target_PA THEN 'B' WHEN upper_bound_ci_PA >= AMO_target_PA THEN 'C'
            WHEN upper_bound_ci_PA > pct_prof_adv_prior THEN 'D' WHEN upper_bound_ci_PA <= pct_prof_adv_prior THEN 'F'
       END AS grade_amo
FROM file_rows
  WHERE year = '2017' AND subject = 'Success Rate')
SELECT *, CASE WHEN grade_relative IS NOT NULL AND grade_amo IS NOT NULL
            THEN least(grade_relative, grade_amo) END AS grade_achievement FROM letters
