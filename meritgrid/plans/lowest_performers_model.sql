-- Model bottom five per pool on the pooled All Students success rate, with the growth safe harbor.
WITH base AS (
  SELECT year, system, school, subject, grade, subgroup,
         max(valid_tests) AS valid_tests, max(n_on_track) AS n_on_track, max(n_mastered) AS n_mastered,
         max(grad_cohort) AS grad_cohort, max(n_21_and_above) AS n_21_and_above
  FROM school_base GROUP BY year, system, school, subject, grade, subgroup),
hs AS (SELECT DISTINCT system, school FROM base
       WHERE year = 2017 AND subject = 'Graduation Rate' AND subgroup = 'All Students' AND grad_cohort >= 30),
pools AS (SELECT r.system, r.school, CASE WHEN hs.school IS NOT NULL THEN 'HS' ELSE 'K8' END AS pool,
                 r.designation_ineligible
          FROM roster r LEFT JOIN hs ON hs.system = r.system AND hs.school = r.school),
rows AS (
  SELECT b.year, b.system, b.school,
         CASE WHEN b.subject = 'ACT Composite' THEN 'ACT Composite'
              WHEN b.grade IN ('3','4','5','6','7','8') AND b.subject IN ('Algebra I','Algebra II','Geometry','Integrated Math I','Integrated Math II','Integrated Math III') THEN 'Math'
              WHEN b.grade IN ('3','4','5','6','7','8') AND b.subject IN ('English I','English II','English III') THEN 'ELA'
              WHEN b.grade IN ('3','4','5','6','7','8') AND b.subject IN ('Biology I','Chemistry') THEN 'Science'
              ELSE b.subject END AS subj,
         coalesce(b.valid_tests, 0) AS vt,
         CASE WHEN b.subject = 'ACT Composite' THEN coalesce(b.n_21_and_above, 0)
              ELSE coalesce(b.n_on_track, 0) + coalesce(b.n_mastered, 0) END AS np
  FROM base b JOIN roster r ON r.system = b.system AND r.school = b.school
  WHERE b.subgroup = 'All Students' AND b.year IN (2016, 2017)
    AND (b.subject = 'ACT Composite' OR (b.grade IN ('3','4','5','6','7','8','9','10','11','12')
                                          AND b.subject NOT IN ('ACT Composite', 'Graduation Rate')))),
cells AS (
  SELECT year, system, school, subj, CASE WHEN sum(vt) < 30 THEN 0 ELSE sum(vt) END AS vt,
         CASE WHEN sum(vt) < 30 THEN 0 ELSE sum(np) END AS np
  FROM rows GROUP BY year, system, school, subj),
yearly AS (SELECT DISTINCT system, school FROM cells WHERE year = 2017),
pooled AS (
  SELECT system, school, CASE WHEN sum(vt) > 0 THEN ((2000 * sum(np) + sum(vt)) // (2 * sum(vt))) / 10.0 END AS pct
  FROM cells GROUP BY system, school),
levels AS (
  SELECT year, system, school, max(level) AS level FROM growth_estimates
  WHERE test = 'School-Wide' AND subject = 'Composite' GROUP BY year, system, school),
harbor AS (
  SELECT c.system, c.school, c.level IN ('Level 4', 'Level 5') AND p.level IN ('Level 4', 'Level 5') AS sh
  FROM levels c JOIN levels p ON p.year = 2016 AND p.system = c.system AND p.school = c.school
  WHERE c.year = 2017),
quota AS (
  SELECT p.pool, (count(*) + 19) // 20 AS quota FROM yearly y JOIN pools p USING (system, school) GROUP BY p.pool),
scored AS (
  SELECT x.system, x.school, p.pool, p.designation_ineligible, coalesce(h.sh, false) AS safe_harbor,
         x.pct AS pct_prof_adv, q.quota
  FROM pooled x JOIN pools p USING (system, school) LEFT JOIN harbor h USING (system, school)
  LEFT JOIN quota q USING (pool)),
ranked AS (
  SELECT a.*, (SELECT 1 + count(*) FROM scored b WHERE b.pool = a.pool
                 AND b.designation_ineligible = a.designation_ineligible AND b.safe_harbor = a.safe_harbor
                 AND b.pct_prof_adv < a.pct_prof_adv) AS rk
  FROM scored a)
SELECT system, school, pool, designation_ineligible, safe_harbor, pct_prof_adv,
       CASE WHEN designation_ineligible = 0 AND NOT safe_harbor AND pct_prof_adv IS NOT NULL
                 AND rk <= quota THEN 1 ELSE 0 END AS bottom_five
FROM ranked
