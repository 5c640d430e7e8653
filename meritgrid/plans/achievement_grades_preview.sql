-- Preview achievement letters over the grid of 2017 schools and the twelve subgroups.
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
  SELECT year, system, school, subgroup, CASE WHEN subject = 'RLA' THEN 'ELA'
            WHEN grade IN ('3','4','5','6','7','8') AND subject IN ('Algebra I','Algebra II','Geometry','Integrated Math I','Integrated Math II','Integrated Math III') THEN 'Math'
            WHEN grade IN ('3','4','5','6','7','8') AND subject IN ('English I','English II','English III') THEN 'ELA'
            WHEN grade IN ('3','4','5','6','7','8') AND subject IN ('Biology I','Chemistry') THEN 'Science'
            ELSE subject END AS area,
         sum(coalesce(valid_tests, 0)) AS vt, sum(coalesce(n_on_track, 0) + coalesce(n_mastered, 0)) AS om
  FROM base WHERE grade IN ('3','4','5','6','7','8','9','10','11','12')
    AND (subject IN ('Math','ELA','Science','Algebra I','Algebra II','Geometry','Integrated Math I','Integrated Math II','Integrated Math III','English I','English II','English III','Biology I','Chemistry') OR (subject = 'RLA' AND year = 2015))
  GROUP BY ALL),
roll AS (
  SELECT year, system, school, subgroup,
         sum(CASE WHEN vt < 30 THEN 0 ELSE vt END) AS vt, sum(CASE WHEN vt < 30 THEN 0 ELSE om END) AS om
  FROM cells GROUP BY year, system, school, subgroup),
mapped AS (
  SELECT year, system, school, CASE subgroup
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
           WHEN 'Native Hawaiian or Other Pacific Islander' THEN 'Hawaiian/Pacific Islander' END AS subgroup, vt, om,
         CASE WHEN vt > 0 THEN ((2000 * om + vt) // (2 * vt)) / 10.0 END AS pct
  FROM roll),
peers AS (
  SELECT c.system, c.school, c.subgroup, p.pct AS pct_prior, c.pct AS pct_current
  FROM mapped c JOIN mapped p ON p.year = 2015 AND p.system = c.system AND p.school = c.school
                             AND p.subgroup = c.subgroup
  JOIN pools k ON k.system = c.system AND k.school = c.school AND k.pool = 'K8'
  WHERE c.year = 2017 AND c.subgroup IS NOT NULL AND c.pct IS NOT NULL AND p.pct IS NOT NULL),
ranked AS (
  SELECT a.*,
         (SELECT count(*) FROM peers b WHERE b.subgroup = a.subgroup AND b.pct_current <= a.pct_current) AS rc,
         (SELECT count(*) FROM peers b WHERE b.subgroup = a.subgroup AND b.pct_prior <= a.pct_prior) AS rp,
         (SELECT count(*) FROM peers b WHERE b.subgroup = a.subgroup) AS n
  FROM peers a),
change AS (
  SELECT system, school, subgroup,
         ((2000 * rc + n) // (2 * n)) AS c10, ((2000 * rp + n) // (2 * n)) AS p10
  FROM ranked),
k8letter AS (
  SELECT system, school, subgroup,
         CASE WHEN c10 >= 950 AND p10 >= 950 THEN 'B' WHEN c10 - p10 >= 100 THEN 'A' WHEN c10 - p10 > 0 THEN 'B'
              WHEN c10 - p10 >= -20 THEN 'C' WHEN c10 - p10 >= -100 THEN 'D' ELSE 'F' END AS grade_change
  FROM change),
cur AS (
  SELECT c.system, c.school, c.subgroup, c.vt AS valid_tests, c.pct,
         CASE WHEN p.vt >= 30 AND p.pct IS NOT NULL THEN p.pct END AS prior
  FROM mapped c LEFT JOIN mapped p ON p.year = 2016 AND p.system = c.system AND p.school = c.school
                                  AND p.subgroup = c.subgroup
  WHERE c.year = 2017 AND c.subgroup IS NOT NULL),
t AS (
  SELECT cur.*, pools.pool,
         CAST(round(CAST(prior AS DECIMAL(10, 1)) + (100 - CAST(prior AS DECIMAL(10, 1))) * 0.0625, 1) AS DOUBLE) AS t1,
         CAST(round(CAST(prior AS DECIMAL(10, 1)) + (100 - CAST(prior AS DECIMAL(10, 1))) * 0.125, 1) AS DOUBLE) AS t2,
         CASE WHEN valid_tests > 0 AND pct IS NOT NULL THEN round(100 * (pct / 100 + 3.8416 / (2 * valid_tests)
            + 1.96 * sqrt((pct / 100) * (1 - pct / 100) / valid_tests + 3.8416 / (4 * valid_tests * valid_tests)))
            / (1 + 3.8416 / valid_tests) + 1e-9, 1) + 0.0 END AS upper,
         k.grade_change
  FROM cur LEFT JOIN pools USING (system, school) LEFT JOIN k8letter k USING (system, school, subgroup)),
g AS (
  SELECT *,
    CASE WHEN pct IS NULL THEN NULL WHEN pct >= 50 THEN 'A' WHEN pct >= 45 THEN 'B' WHEN pct >= 35 THEN 'C'
         WHEN pct >= 25 THEN 'D' ELSE 'F' END AS grade_abs,
    CASE WHEN pool = 'HS' THEN
           CASE WHEN pct >= t2 THEN 'A' WHEN pct > t1 THEN 'B' WHEN upper >= t1 THEN 'C'
                WHEN upper > prior THEN 'D' WHEN upper <= prior THEN 'F' END
         WHEN pool = 'K8' THEN grade_change END AS grade_target
  FROM t),
schools AS (SELECT DISTINCT system, school FROM cur),
grid AS (
  SELECT s.system, s.school, l.subgroup FROM schools s,
    (VALUES ('All Students'), ('Black/Hispanic/Native American'), ('Economically Disadvantaged'),
            ('Students with Disabilities'), ('English Learners'), ('Super Subgroup'), ('Black'), ('Hispanic'),
            ('Native American'), ('Hawaiian/Pacific Islander'), ('Asian'), ('White')) AS l(subgroup))
SELECT grid.system, grid.school, grid.subgroup, g.pool, CAST(g.valid_tests AS BIGINT) AS valid_tests,
       g.pct AS pct_on_mastered, g.grade_abs, g.grade_target,
       CASE WHEN g.grade_abs IS NOT NULL AND g.grade_target IS NOT NULL THEN least(g.grade_abs, g.grade_target) END
         AS grade_achievement
FROM grid
LEFT JOIN g ON g.system = grid.system AND g.school = grid.school AND g.subgroup = grid.subgroup
